"""Evidence behind a cohort's explanation: tiers, concentration signals, bullets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.config import HYPOTHESIS, NEEDS_VALIDATION, OBSERVED, Funnel, Thresholds
from funnelscope.functions import half_up_1, non_empty, one_decimal, percent
from funnelscope.operators.common import WEIGHT, weighted
from funnelscope.operators import funnel as fn
from funnelscope.operators import trends

SEGMENT_DIMENSIONS = ("device", "business_type")

# Labels of the five evidence checks, in display order.
SIGNAL_LABELS = (
    "Sample Size",
    "Device Concentration",
    "First-time Sellers",
    "Business Type Concentration",
    "Worst-Step Drop",
)


def channel_sizes(counts: DataFrame) -> DataFrame:
    return counts.groupBy("channel").agg(F.sum(WEIGHT).alias("n"))


def _tier(n: Column, hypothesis: Column, thresholds: Thresholds) -> Column:
    return (
        F.when(n < thresholds.min_sample, NEEDS_VALIDATION)
        .when(hypothesis, HYPOTHESIS)
        .otherwise(OBSERVED)
    )


def evidence_tier(counts: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Pipeline tier: small samples need validation, volatile weeks are hypotheses."""
    return _pipeline_tiers(channel_sizes(counts), trends.weekly_activation(counts), thresholds)


def evidence_tier_by(counts: DataFrame, by: Sequence[str], thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The pipeline tier of cohorts ``by`` several columns, such as a channel at one date."""
    sizes = counts.groupBy(*by).agg(F.sum(WEIGHT).alias("n"))
    # Empty weeks have no rate, so the weeks that a cohort has are enough here.
    weeks = counts.filter(F.col("cohort_week").isNotNull()).groupBy(*by, "cohort_week").agg(
        percent(weighted(F.col("activated")), F.sum(WEIGHT)).alias("rate"))
    return _pipeline_tiers(sizes, weeks, thresholds, by)


def _pipeline_tiers(sizes: DataFrame, weekly: DataFrame, thresholds: Thresholds, by: Sequence[str] = ("channel",)) -> DataFrame:
    vol = trends.weekly_volatility(weekly, sizes.select(*by), by)
    out = sizes.join(vol.select(*by, "cv"), list(by), "left")
    volatile = F.coalesce(F.col("cv") > thresholds.max_cv, F.lit(False))
    return out.select(*by, "n", "cv", _tier(F.col("n"), volatile, thresholds).alias("evidence_tier"))


def evidence_tier_dashboard(
    counts: DataFrame, thresholds: Thresholds = Thresholds(), snap_weeks: bool = True
) -> DataFrame:
    """Dashboard tier: as the pipeline, but no week anywhere or a zero mean is a hypothesis."""
    sizes = channel_sizes(counts)
    grid = trends.weekly_activation_dashboard(counts, snap_weeks)
    vol = trends.weekly_volatility_dashboard(grid, sizes.select("channel"))
    has_week = counts.agg(weighted(F.col("cohort_week").isNotNull()) > 0).scalar()
    out = sizes.join(vol.select("channel", "cv"), "channel", "left")
    hypothesis = ~F.coalesce(has_week, F.lit(False)) | (F.col("cv") > thresholds.max_cv)
    return out.select("channel", "n", "cv", _tier(F.col("n"), hypothesis, thresholds).alias("evidence_tier"))


def dominant_segment(counts: DataFrame, dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Per channel and dimension, the most frequent value and its share of all rows.

    Values are exact text and must be non-empty; ties go to the smaller text.
    The share counts rows with a missing value in the denominator.
    """
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions
    ])
    per_value = (
        counts.select("channel", WEIGHT, F.inline(pairs))
        .filter(non_empty(F.col("value")))
        .groupBy("channel", "dimension", "value")
        .agg(F.sum(WEIGHT).alias("value_rows"))
    )
    best = per_value.groupBy("channel", "dimension").agg(
        F.min_by(F.struct("value", "value_rows"), F.struct(-F.col("value_rows"), F.col("value"))).alias("best")
    )
    frame = channel_sizes(counts).select(
        "channel", "n", F.explode(F.array(*[F.lit(d) for d in dimensions])).alias("dimension")
    )
    out = frame.join(best, ["channel", "dimension"], "left")
    return out.select(
        "channel", "dimension",
        F.col("best.value").alias("value"),
        F.col("best.value_rows").alias("value_rows"),
        F.floor(F.col("best.value_rows") / F.col("n") * 100 + 0.5).alias("share_pct"),
    )


def first_time_share(counts: DataFrame) -> DataFrame:
    """Per channel, the % of all rows whose seller type mentions "first" (any case).

    NULL when no row of the channel has a seller type.
    """
    stats = counts.groupBy("channel").agg(
        F.sum(WEIGHT).alias("n"),
        weighted(F.lower(F.col("seller_type")).contains("first")).alias("first_rows"),
        F.bool_or(non_empty(F.col("seller_type"))).alias("has_seller_type"),
    )
    has = F.col("has_seller_type")
    return stats.select(
        "channel",
        F.when(has, F.col("first_rows")).alias("first_time_rows"),
        F.when(has, F.floor(F.col("first_rows") / F.col("n") * 100 + 0.5)).alias("first_time_pct"),
    )


def evidence_inputs(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Per channel: n, dominant device and business type with shares, first-time %, severity."""
    dom = dominant_segment(counts)
    dev = dom.filter(F.col("dimension") == "device").select(
        "channel", F.col("value").alias("device"), F.col("share_pct").alias("device_pct")
    )
    biz = dom.filter(F.col("dimension") == "business_type").select(
        "channel", F.col("value").alias("business_type"), F.col("share_pct").alias("business_pct")
    )
    first = first_time_share(counts).select("channel", "first_time_pct")
    sev = fn.drop_severity(counts, funnel, thresholds).select("channel", "worst_step", "severity")
    return (
        channel_sizes(counts)
        .join(dev, "channel", "left")
        .join(biz, "channel", "left")
        .join(first, "channel", "left")
        .join(sev, "channel", "left")
    )


def _pct_text(pct: Column) -> Column:
    return F.when(pct.isNull(), F.lit("N/A")).otherwise(F.concat(pct.cast("string"), F.lit("%")))


def signal_checks(thresholds: Thresholds):
    """The five checks as ``(threshold text, actual text, passed)`` over evidence inputs.

    Shares are compared after their whole-number rounding; a missing share
    shows ``N/A`` and fails.
    """
    t = thresholds
    return [
        (F.lit(f"≥ {t.min_sample}"), F.format_number(F.col("n"), 0), F.col("n") >= t.min_sample),
        (F.lit(f"≥ {t.device_share}%"), _pct_text(F.col("device_pct")), F.col("device_pct") >= t.device_share),
        (F.lit(f"≥ {t.first_time_share}%"), _pct_text(F.col("first_time_pct")),
         F.col("first_time_pct") >= t.first_time_share),
        (F.lit(f"≥ {t.business_share}%"), _pct_text(F.col("business_pct")),
         F.col("business_pct") >= t.business_share),
        (F.lit(f"≥ {t.severity_ratio}× Avg"),
         F.concat(one_decimal(half_up_1(F.col("severity"))), F.lit("×")),
         F.col("severity") >= t.severity_ratio),
    ]


def signal_count(thresholds: Thresholds) -> Column:
    """How many of the five checks pass, over evidence inputs."""
    passed = [F.coalesce(p, F.lit(False)).cast("int") for _, _, p in signal_checks(thresholds)]
    return sum(passed[1:], passed[0])


def evidence_signals(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Five evidence checks per channel with threshold, actual value and pass flag."""
    inputs = evidence_inputs(counts, funnel, thresholds)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(label).alias("label"), threshold.alias("threshold"),
            actual.alias("actual"), F.coalesce(passed, F.lit(False)).alias("passed"),
        )
        for i, (label, (threshold, actual, passed)) in enumerate(zip(SIGNAL_LABELS, signal_checks(thresholds)))
    ])
    return inputs.select("channel", F.inline(rows), signal_count(thresholds).alias("signal_count"))


def bullets_column(channel: Column, device: Column, device_pct: Column, first_pct: Column,
                   business: Column, business_pct: Column, worst_label: Column,
                   severity: Column, thresholds: Thresholds) -> Column:
    """Evidence sentences for the passed checks (sample size excluded), in fixed order."""
    t = thresholds
    return F.array_compact(F.array(
        F.when(device_pct >= t.device_share,
               F.format_string("%d%% of %s traffic is %s", device_pct, channel, device)),
        F.when(first_pct >= t.first_time_share,
               F.format_string("%d%% are first-time sellers", first_pct)),
        F.when(business_pct >= t.business_share,
               F.format_string("%d%% of %s merchants are %s", business_pct, channel, business)),
        F.when(severity >= t.severity_ratio,
               F.format_string("%s's drop at %s is %sx the cross-channel average",
                               channel, worst_label, one_decimal(half_up_1(severity)))),
    ))


def bullets(funnel: Funnel, thresholds: Thresholds) -> Column:
    """The evidence sentences over evidence inputs."""
    return bullets_column(
        F.col("channel"), F.col("device"), F.col("device_pct"), F.col("first_time_pct"),
        F.col("business_type"), F.col("business_pct"), funnel.label_of(F.col("worst_step")),
        F.col("severity"), thresholds,
    )


def evidence_bullets(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """One plain sentence per passed evidence check, per channel."""
    inputs = evidence_inputs(counts, funnel, thresholds)
    return inputs.select("channel", bullets(funnel, thresholds).alias("bullets"))
