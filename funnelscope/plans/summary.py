"""One mergeable summary row per channel, from which the dashboard's results follow.

All figures of the scorecard, the summary and the alerts depend on a few counts per
channel: by funnel step, by week and activation, by segment and by days to launch.  These
add up, so a further export joins a stored summary without the earlier merchants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.config import Assumptions, Funnel, Thresholds
from funnelscope.functions import week_bucket
from funnelscope.operators.common import COUNT_DIMENSIONS, WEIGHT, materialize, merchant_counts
from funnelscope.plans import insights
from funnelscope.sources.published import new_run, publish, published_dir

SEGMENTS = ("business_type", "device", "seller_type")
# What a row of the flat form counts: all merchants, those of a week, of a segment, or with some days to launch.
_KEYS = ("channel", "part", "week", "dimension", "value", "days")
_KINDS = dict(part="string", week="string", dimension="string", value="string", days="double")


def _key(**given: Column) -> Column:
    return F.struct(*[given.get(k, F.lit(None)).cast(t).alias(k) for k, t in _KINDS.items()])


def _flat(merchants: DataFrame, funnel: Funnel) -> DataFrame:
    """Counts per channel and part, from merchant rows."""
    counts = merchant_counts(merchants, (*COUNT_DIMENSIONS, "days_to_activate"))
    week = week_bucket(F.col("cohort_week"))
    parts = F.array(
        _key(part=F.lit("all")),
        F.when(week.isNotNull(), _key(part=F.lit("week"), week=week)),
        F.when(F.col("days_to_activate").isNotNull(), _key(part=F.lit("days"), days=F.col("days_to_activate"))),
        *[F.when(F.col(d) != "", _key(part=F.lit("segment"), dimension=F.lit(d), value=F.col(d))) for d in SEGMENTS])
    steps = F.array(*[F.when(F.col("steps_completed") >= s.order, F.col(WEIGHT)).otherwise(0) for s in funnel.steps])
    return counts.select("channel", F.col(WEIGHT).alias("merchants"), F.when(F.col("activated"), F.col(WEIGHT)).otherwise(0).alias("activated"),
                         steps.alias("reached"), F.inline(F.array_compact(parts)))


def _unfolded(summary: DataFrame) -> DataFrame:
    """The flat form of summary rows."""
    none = F.lit(None)
    count = lambda key, merchants, activated=none, reached=none: F.struct(
        key.alias("key"), merchants.alias("merchants"), F.coalesce(activated, F.lit(0)).cast("long").alias("activated"),
        reached.cast("array<long>").alias("reached"))
    rows = F.concat(
        F.array(count(_key(part=F.lit("all")), F.col("merchants"), F.col("activated"), F.col("reached"))),
        F.transform("weeks", lambda w: count(_key(part=F.lit("week"), week=w["week"]), w["merchants"], w["activated"])),
        F.transform("segments", lambda s: count(
            _key(part=F.lit("segment"), dimension=s["dimension"], value=s["value"]), s["merchants"], none, s["reached"])),
        F.transform("days", lambda d: count(_key(part=F.lit("days"), days=d["days"]), d["merchants"])))
    return summary.select("channel", F.inline(rows)).select("channel", "merchants", "activated", "reached", "key.*")


def _folded(flat: DataFrame, funnel: Funnel) -> DataFrame:
    """One row per channel from flat counts, whose equal keys are added up."""
    step = lambda s: F.sum(F.get("reached", F.lit(s.order - 1)))
    sums = flat.groupBy(*_KEYS).agg(F.sum("merchants").alias("merchants"), F.sum("activated").alias("activated"),
                                    F.array(*[step(s) for s in funnel.steps]).alias("reached"))
    listed = lambda part, *fields: F.sort_array(F.collect_list(F.when(F.col("part") == part, F.struct(*fields))))
    whole = lambda column: F.max(F.when(F.col("part") == "all", F.col(column))).alias(column)
    return sums.groupBy("channel").agg(
        whole("merchants"), whole("activated"), whole("reached"),
        listed("week", "week", "merchants", "activated").alias("weeks"),
        listed("segment", "dimension", "value", "merchants", "reached").alias("segments"),
        listed("days", "days", "merchants").alias("days"))


def channel_summary(merchants: DataFrame, funnel: Funnel) -> DataFrame:
    """Per channel: merchants, activated, ``reached`` by step, and lists by week, segment and days to launch.

    Weeks are snapped to their Monday.  Missing and empty segments are in no list.
    """
    return _folded(_flat(merchants, funnel), funnel)


def add_export(merchants: DataFrame, funnel: Funnel, place: str) -> DataFrame:
    """Add an export's merchants to the summary stored at ``place``, and return the whole summary.

    Earlier merchants are not read again.  Readers see the summary before or after the
    export, never in between.  An export that is added twice counts twice.
    """
    spark = merchants.sparkSession
    flat = _flat(merchants, funnel)
    try:
        flat = flat.unionByName(_unfolded(stored_summary(spark, place)))
    except FileNotFoundError:
        pass  # the first export
    run_dir = new_run(place)
    _folded(flat, funnel).write.parquet(f"{run_dir}/summary")
    publish(spark, place, run_dir)
    return stored_summary(spark, place)


def stored_summary(spark: SparkSession, place: str) -> DataFrame:
    """The summary at ``place``; ``FileNotFoundError`` before the first export."""
    return spark.read.parquet(f"{published_dir(spark, place)}/summary")


def _counts(summary: DataFrame, funnel: Funnel) -> DataFrame:
    """A merchant count table with the summary's totals by step, by week and activation, and by each segment.

    Each of these splits a channel's merchants into runs, laid side by side; where any run
    ends, a row of the table ends.  How steps, weeks and segments go together is made up,
    so only results that look at one of them at a time may read it.
    """
    rest = lambda lists, total: total - F.aggregate(lists, F.lit(0).cast("long"), lambda a, x: a + x)
    weekly = F.concat(F.col("weeks"), F.array(F.struct(
        F.lit(None).cast("string").alias("week"), rest(F.col("weeks.merchants"), F.col("merchants")).alias("merchants"),
        rest(F.col("weeks.activated"), F.col("activated")).alias("activated"))))
    run = lambda value, n: F.struct(value.alias("value"), n.alias("n"))
    week = lambda w, on: F.struct(w["week"].alias("cohort_week"), F.lit(on).alias("activated"))
    runs = {"weekly": F.concat(F.transform(weekly, lambda w: run(week(w, True), w["activated"])),
                               F.transform(weekly, lambda w: run(week(w, False), w["merchants"] - w["activated"])))}
    reached = lambda s: F.col("merchants") if s == 0 else F.lit(0).cast("long") if s > funnel.size else F.get("reached", F.lit(s - 1))
    runs["steps"] = F.array(*[run(F.struct(F.lit(s).alias("steps")), reached(s) - reached(s + 1)) for s in range(funnel.size + 1)])
    of = lambda dimension: F.filter("segments", lambda s: s["dimension"] == dimension)
    for d in SEGMENTS:
        own = of(d)
        runs[d] = F.concat(F.transform(own, lambda s: run(F.struct(s["value"].alias("text")), s["merchants"])), F.array(run(
            F.struct(F.lit(None).cast("string").alias("text")), rest(F.transform(own, lambda s: s["merchants"]), F.col("merchants")))))

    marks = None
    for name, listed in runs.items():
        # Each run with the number of merchants before it.
        placed = summary.select("channel", F.col("merchants").alias("total"), F.posexplode(listed).alias("at", "run")).select(
            "channel", "total", "run.value", (F.sum("run.n").over(Window.partitionBy("channel").orderBy("at")) - F.col("run.n")).alias("start"),
            F.col("run.n").alias("n")).filter("n > 0").select("channel", "total", "start", F.col("value").alias(name))
        marks = placed if marks is None else marks.unionByName(placed, allowMissingColumns=True)
    ends = marks.groupBy("channel", "total", "start").agg(*[F.max(name).alias(name) for name in runs])
    order = Window.partitionBy("channel").orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select("channel", (F.coalesce(F.lead("start").over(order), "total") - F.col("start")).alias(WEIGHT),
                       *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in runs]).select(
        "channel", "weekly.cohort_week", *[F.col(f"{d}.text").alias(d) for d in SEGMENTS],
        F.col("steps.steps").alias("steps_completed"), "weekly.activated", WEIGHT)


@dataclass(frozen=True)
class SummaryResults:
    """The dashboard's results from a stored summary."""

    scorecard: DataFrame
    summary: DataFrame
    alerts: DataFrame


def results_of(summary: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds(),
               assumptions: Assumptions = Assumptions()) -> SummaryResults:
    """Scorecard, executive summary and alerts from a summary alone; no merchant rows are read."""
    counts = materialize(_counts(summary, funnel))
    # A channel without any known days keeps its row in the medians.
    days = summary.select("channel", F.inline_outer("days")).select(
        "channel", F.col("days").alias("days_to_activate"), F.coalesce("merchants", F.lit(0)).alias("c"))
    return SummaryResults(
        scorecard=insights.cohort_scorecard(None, counts, funnel, thresholds, assumptions, snap_weeks=False, day_counts=days),
        summary=insights.executive_summary(None, counts, funnel, thresholds, assumptions, snap_weeks=False),
        alerts=insights.alerts(counts, funnel, thresholds, assumptions, snap_weeks=False))
