"""Segment drill-down and segment-level views of the merchant table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.config import Funnel, Thresholds
from funnelscope.functions import half_up_1, non_empty, percent, pipeline_rate, rate_or_zero
from funnelscope.operators.common import WEIGHT, weighted

DRILL_DIMENSIONS = ("device", "business_type")
FILTER_DIMENSIONS = ("channel", "device", "business_type", "seller_type")

# Channels selected when a caller gives no channel selection.
DEFAULT_CHANNELS = ("Paid Social", "Search Ads", "Organic")
DEFAULT_DEVICES = ("Mobile",)


def _segment_rows(counts: DataFrame, funnel: Funnel, dimensions=DRILL_DIMENSIONS) -> DataFrame:
    """At-risk and dropped merchants per channel, step and segment, plus the baseline."""
    k = funnel.size
    # A row with progress p is at risk at steps 1..p+1 and drops at step p+1.
    expanded = counts.filter(F.col("steps_completed") >= 0).select(
        "channel", "steps_completed", WEIGHT, *dimensions,
        F.explode(F.sequence(F.lit(1), F.least(F.col("steps_completed") + 1, F.lit(k)))).alias("step_order"),
    )
    segments = F.array(
        F.struct(F.lit("overall").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions],
    )
    rows = (
        expanded.select("channel", "step_order", "steps_completed", WEIGHT, F.inline(segments))
        .filter((F.col("dimension") == "overall") | non_empty(F.col("value")))
        .groupBy("channel", "step_order", "dimension", "value")
        .agg(
            F.sum(WEIGHT).alias("at_risk"),
            weighted(F.col("steps_completed") == F.col("step_order") - 1).alias("dropped"),
        )
        .withColumn("drop_rate", rate_or_zero(F.col("dropped"), F.col("at_risk")))
    )
    # The baseline is one row per (channel, step); the window spans that pair's segments.
    pair = Window.partitionBy("channel", "step_order")
    baseline = F.max(F.when(F.col("dimension") == "overall", F.col("drop_rate"))).over(pair)
    return rows.withColumn("baseline", baseline).withColumn(
        "step_key", F.get(funnel.key_array(), F.col("step_order") - 1)
    )


def segment_drop_off(counts: DataFrame, funnel: Funnel, dimensions=DRILL_DIMENSIONS) -> DataFrame:
    """Per channel and step: at risk, dropped and drop rate per value of each dimension.

    The baseline row (dimension ``overall``, value NULL) covers every at-risk
    row; a NULL or empty segment value counts in the baseline only.
    """
    rows = _segment_rows(counts, funnel, dimensions)
    return rows.select(
        "channel", F.col("step_order").cast("int").alias("step_order"), "step_key", "dimension", "value",
        "at_risk", "dropped", "drop_rate", (F.col("drop_rate") - F.col("baseline")).alias("delta_points"),
    )


def _anomalies(counts: DataFrame, funnel: Funnel, thresholds: Thresholds) -> DataFrame:
    t = thresholds
    rows = _segment_rows(counts, funnel).filter(F.col("dimension") != "overall")
    delta = F.col("drop_rate") - F.col("baseline")
    ratio = F.when(F.col("baseline") == 0, F.lit(1.0)).otherwise(F.col("drop_rate") / F.col("baseline"))
    tier = (
        F.when(ratio >= t.segment_ratio, "abnormal")
        .when(F.abs(delta) >= t.segment_points, "elevated")
        .otherwise("normal")
    )
    shown = rows.select(
        "channel", F.col("step_order").cast("int").alias("step_order"), "dimension", "value",
        "at_risk", "dropped", "baseline",
        half_up_1(F.col("drop_rate")).alias("rate_shown"),
        half_up_1(delta).alias("delta_shown"),
        tier.alias("tier"),
    )
    order = Window.partitionBy("channel", "step_order", "dimension").orderBy(
        F.desc("rate_shown"), F.asc("value")
    )
    return shown.withColumn("rank", F.row_number().over(order).cast("int"))


def segment_anomaly(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Classify each segment of each channel and step against its baseline drop rate."""
    return _anomalies(counts, funnel, thresholds).select(
        "channel", "step_order", "dimension", "value", "at_risk", "dropped",
        "rate_shown", "delta_shown", "tier", "rank",
    )


def top_abnormal_segment(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Per channel and step, the abnormal segment with the highest shown drop rate."""
    abnormal = _anomalies(counts, funnel, thresholds).filter(F.col("tier") == "abnormal")
    dim_order = F.when(F.col("dimension") == "device", 0).otherwise(1)
    best = abnormal.groupBy("channel", "step_order").agg(
        F.min_by(
            F.struct("dimension", "value", "rate_shown", "baseline"),
            F.struct(-F.col("rate_shown"), dim_order, F.col("value")),
        ).alias("b")
    )
    baseline_shown = half_up_1(F.col("b.baseline"))
    return best.select(
        "channel", "step_order",
        F.col("b.dimension").alias("dimension"), F.col("b.value").alias("value"),
        F.col("b.rate_shown").alias("rate_shown"), baseline_shown.alias("baseline_shown"),
        F.try_divide(F.col("b.rate_shown"), baseline_shown).alias("ratio"),
    )


def activation_by_segment(counts: DataFrame) -> DataFrame:
    """Activation % by business type and device (rounded half-to-even) and by channel (unrounded)."""
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
        for d in ("business_type", "device", "channel")
    ])
    per = (
        counts.select(WEIGHT, "activated", F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.sum(WEIGHT).alias("merchants"), weighted(F.col("activated")).alias("activated"))
    )
    pct = F.when(F.col("dimension") == "channel", percent(F.col("activated"), F.col("merchants"))).otherwise(
        pipeline_rate(F.col("activated"), F.col("merchants"))
    )
    return per.select("dimension", "value", "merchants", pct.alias("activation_pct"))


def dimension_values(counts: DataFrame, dimensions=FILTER_DIMENSIONS) -> DataFrame:
    """Distinct non-empty values of each filter dimension, and whether any row has a week."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    has_week = counts.agg(weighted(F.col("cohort_week").isNotNull()) > 0).scalar()
    return (
        counts.select(F.inline(pairs))
        .filter(non_empty(F.col("value")))
        .distinct()
        .select("dimension", "value", has_week.alias("has_week"))
    )


def filter_segments(
    merchants: DataFrame,
    channels: Iterable[str] = DEFAULT_CHANNELS,
    devices: Iterable[str] | None = DEFAULT_DEVICES,
    business_types: Iterable[str] | None = None,
    seller_types: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows of the selected channels whose other segments are selected or missing.

    ``None`` for a dimension selects every value.  Matching is exact text; a
    selection may not be empty.
    """
    def chosen(name, values):
        values = list(values)
        if not values:
            raise ValueError(f"the {name} selection is empty")
        return values

    cond = F.col("channel").isin(chosen("channel", channels))
    for name, values in (("device", devices), ("business_type", business_types), ("seller_type", seller_types)):
        if values is not None:
            cond = cond & (F.col(name).isNull() | F.col(name).isin(chosen(name, values)))
    return merchants.filter(cond)
