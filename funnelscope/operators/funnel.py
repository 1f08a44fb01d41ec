"""Funnel counts, step drop rates and the steps where cohorts lose merchants.

Input is a merchant count table (``common.merchant_counts``): weighted rows
with at least the cohort columns, ``steps_completed`` and ``activated``.
Progress is the highest step reached, so ``reached(s)`` counts rows with
``steps_completed >= s``; ``at_risk(s) = reached(s - 1)`` with ``reached(0)``
the whole cohort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.config import Funnel, Thresholds
from funnelscope.functions import half_even_1, half_up_1, pipeline_rate, rate_or_zero, shown_rate
from funnelscope.operators.common import first_max, weighted, WEIGHT

BY_CHANNEL = ("channel",)


def cohort_stats(counts: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """One row per cohort: ``n``, ``activated`` and ``reached_1 .. reached_K``."""
    aggs = [
        F.sum(WEIGHT).alias("n"),
        weighted(F.col("activated")).alias("activated"),
    ] + [
        weighted(F.col("steps_completed") >= s).alias(f"reached_{s}")
        for s in range(1, funnel.size + 1)
    ]
    return counts.groupBy(*by).agg(*aggs)


def _reached(s: int) -> Column:
    return F.col("n") if s == 0 else F.col(f"reached_{s}")


def _drop_rate(s: int) -> Column:
    return rate_or_zero(_reached(s - 1) - _reached(s), _reached(s - 1))


def _pipeline_pct(s: int) -> Column:
    return pipeline_rate(_reached(s), F.col("n"))


def step_rows(stats: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Long form of ``cohort_stats``: one row per cohort and step."""
    per_step = F.array(*[
        F.struct(
            F.lit(st.order).alias("step_order"),
            F.lit(st.key).alias("step_key"),
            F.lit(st.label).alias("label"),
            _reached(st.order).alias("reached"),
            _reached(st.order - 1).alias("at_risk"),
        )
        for st in funnel.steps
    ])
    return stats.select(*by, "n", F.inline(per_step))


def funnel_pipeline(counts: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Reached count and percent per cohort and step, rounded half-to-even."""
    rows = step_rows(cohort_stats(counts, funnel, by), funnel, by)
    return rows.select(
        *by, "step_order", "step_key", "n", "reached",
        half_even_1(F.try_divide(F.col("reached"), F.col("n")) * 100).alias("pct"),
    )


def funnel_dashboard(counts: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Reached count and percent per cohort and step, halves rounded up."""
    rows = step_rows(cohort_stats(counts, funnel, by), funnel, by)
    return rows.select(
        *by, "step_order", "step_key", "label", "n", "reached",
        F.coalesce(shown_rate(F.col("reached"), F.col("n")), F.lit(0.0)).alias("pct"),
    )


def step_drop_rates(counts: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Conditional drop per cohort and step: share of those at risk who stop there."""
    rows = step_rows(cohort_stats(counts, funnel, by), funnel, by)
    dropped = F.col("at_risk") - F.col("reached")
    return rows.select(
        *by, "step_order", "step_key", "at_risk",
        dropped.alias("dropped"),
        rate_or_zero(dropped, F.col("at_risk")).alias("drop_rate"),
    )


def peer_average_drop(counts: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Per step, the unweighted mean drop rate over cohorts with someone at risk."""
    rates = step_drop_rates(counts, funnel, by)
    agg = rates.groupBy("step_order").agg(
        F.count_if(F.col("at_risk") > 0).alias("channels"),
        F.avg(F.when(F.col("at_risk") > 0, F.col("drop_rate"))).alias("avg_drop_rate"),
    )
    steps = funnel.steps_frame(counts.sparkSession).select("step_order", "step_key")
    return steps.join(agg, "step_order", "left").select(
        "step_order", "step_key",
        F.coalesce("channels", F.lit(0)).alias("channels"),
        F.coalesce("avg_drop_rate", F.lit(0.0)).alias("avg_drop_rate"),
    )


def biggest_drop(counts: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Per cohort, the largest fall between consecutive rounded funnel percents.

    Steps 2..K; the earliest step wins a tie; the fall is rounded half-to-even.
    """
    stats = cohort_stats(counts, funnel, by)
    best = first_max([
        (_pipeline_pct(st.order - 1) - _pipeline_pct(st.order), st.order, F.lit(st.key))
        for st in funnel.steps[1:]
    ])
    return stats.select(
        *by,
        best["payload"].alias("biggest_drop_step"),
        half_even_1(best["value"]).alias("drop_percentage"),
    )


def worst_step(counts: DataFrame, funnel: Funnel, by: Sequence[str] = BY_CHANNEL) -> DataFrame:
    """Per cohort, the step (2..K) with the highest conditional drop rate; earliest wins."""
    stats = cohort_stats(counts, funnel, by)
    worst = first_max([(_drop_rate(st.order), st.order, F.lit(st.key)) for st in funnel.steps[1:]])
    return stats.select(
        *by,
        worst["payload"].alias("worst_step"),
        worst["value"].alias("worst_drop"),
        half_up_1(worst["value"]).alias("worst_drop_shown"),
    )


def drop_severity(
    counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds(),
    by: Sequence[str] = BY_CHANNEL,
) -> DataFrame:
    """Per cohort, its worst-step drop over the cross-cohort average at that step."""
    worst = worst_step(counts, funnel, by)
    peers = peer_average_drop(counts, funnel, by).select(
        F.col("step_key").alias("worst_step"), "avg_drop_rate"
    )
    severity = F.when(F.col("avg_drop_rate") == 0, F.lit(1.0)).otherwise(
        F.col("worst_drop") / F.col("avg_drop_rate")
    )
    return worst.join(peers, "worst_step", "left").select(
        *by, "worst_step",
        severity.alias("severity"),
        (severity >= thresholds.severity_ratio).alias("severe"),
    )


def abandonment_share(counts: DataFrame, funnel: Funnel) -> DataFrame:
    """Over all cohorts, the step that loses most merchants and its share of all losses."""
    totals = cohort_stats(counts, funnel, by=())
    reached = [F.coalesce(_reached(s), F.lit(0)) for s in range(funnel.size + 1)]
    lost = [F.lit(0).cast("bigint")] + [
        F.greatest(reached[s - 1] - reached[s], F.lit(0)) for s in range(2, funnel.size + 1)
    ]
    top = first_max([
        (lost[i], st.order, F.struct(F.lit(st.key).alias("key"), lost[i].alias("lost")))
        for i, st in enumerate(funnel.steps)
    ])
    total = sum(lost[1:], lost[0])
    share = F.coalesce(F.floor(F.try_divide(top["payload"]["lost"], total) * 100 + 0.5), F.lit(0))
    return totals.select(
        top["payload"]["key"].alias("top_step"),
        top["payload"]["lost"].alias("top_lost"),
        total.alias("total_lost"),
        share.cast("bigint").alias("top_share_pct"),
    )
