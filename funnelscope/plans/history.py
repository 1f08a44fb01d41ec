"""What past weekly runs would have reported, from the events that had arrived by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.config import LOOKBACK_WEEKS, Funnel, Thresholds
from funnelscope.functions import pipeline_rate, utc_date
from funnelscope.operators import evidence, kpis
from funnelscope.operators import funnel as fn
from funnelscope.operators.common import WEIGHT, materialize, merchant_counts
from funnelscope.operators.rollup import merchants_from_partials, merge_partials, step_events, value_partials

# Runs are numbered by week.  Run 0 was on the first Monday after 1970-01-01.
_FIRST_MONDAY = 4
_MICROS_PER_HOUR = 3_600_000_000
EVENTS = 250_000  # events of a task, which bounds the copies that it sorts
COHORT = ("run_date", "channel")


def _next_run(received_at: Column, hour: int) -> Column:
    """The first run after an arrival; an event that arrives as a run starts waits for the next one."""
    since_first = F.unix_micros(received_at) - (24 * _FIRST_MONDAY + hour) * _MICROS_PER_HOUR
    return (F.floor(since_first / (7 * 24 * _MICROS_PER_HOUR)) + 1).cast("int")


def merchants_by_run(events: DataFrame, funnel: Funnel, weeks: int = LOOKBACK_WEEKS, hour: int = 8) -> DataFrame:
    """The merchant table of every past run: ``run_date`` and the columns of the event rollup.

    One run each Monday at ``hour`` UTC, up to the first after the last arrival.  All runs
    are replayed in one pass: events shrink to one partial per merchant, event week and
    first run that sees them, and each partial is copied to the runs whose lookback still
    covers it, ``weeks`` + 1 at most unless the event lies in the future.  A merchant's
    partials are brought together first, so that no copy is shuffled.
    """
    last_run = events.agg(_next_run(F.max("received_at"), hour)).scalar()
    week = F.floor((F.unix_date(utc_date(F.col("event_ts"))) - _FIRST_MONDAY) / 7).cast("int")
    kept = step_events(events, funnel).withColumns({"seen": _next_run(F.col("received_at"), hour), "event_week": week})
    keys = "user_id", "seen", "event_week"
    together = value_partials(kept, funnel, keys).repartition(events.count() // EVENTS + 1, "user_id")
    partials = merge_partials(together, keys)
    until = F.least(F.col("event_week") + weeks, last_run)
    runs = partials.filter(F.col("seen") <= until).withColumn("run", F.explode(F.sequence("seen", until)))
    dated = merge_partials(runs, ("run", "user_id")).withColumn(
        "run_date", F.date_from_unix_date(F.col("run") * 7 + _FIRST_MONDAY))
    return merchants_from_partials(dated, funnel)


def weekly_report_history(events: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds(),
                          weeks: int = LOOKBACK_WEEKS, hour: int = 8) -> DataFrame:
    """The cohort insights of every past weekly run, and how activation moved since the run before.

    One row per run and channel with merchants.  ``activation_change`` is NULL where the
    channel has no row a week earlier.  An event counts from the first run after its
    arrival and changes no earlier one; repeated events change nothing.
    """
    merchants = merchants_by_run(events, funnel, weeks, hour).filter(F.col("channel").isNotNull())
    counts = materialize(merchant_counts(merchants, (*COHORT, "cohort_week", "days_to_activate")), "run_counts")
    stats = fn.cohort_stats(counts, funnel, COHORT).select(
        *COHORT, "n", pipeline_rate(F.col(f"reached_{funnel.size}"), F.col("n")).alias("activation_rate"))
    tiers = evidence.evidence_tier_by(counts, COHORT, thresholds).select(*COHORT, "evidence_tier")
    medians = kpis.days_medians(counts, COHORT, WEIGHT).filter(F.col("scope") == "channel").select(
        *COHORT, F.col("median").alias("median_days_to_activate"))
    earlier = Window.partitionBy("channel").orderBy("run_date")
    before = F.when(F.datediff("run_date", F.lag("run_date").over(earlier)) == 7, F.lag("activation_rate").over(earlier))
    joined = stats.join(fn.biggest_drop(counts, funnel, COHORT), list(COHORT)).join(tiers, list(COHORT)).join(
        medians, list(COHORT), "left")
    return joined.select(
        *COHORT, "n", "activation_rate", "biggest_drop_step", "drop_percentage", "evidence_tier", "median_days_to_activate",
        (F.col("activation_rate") - before).alias("activation_change"))
