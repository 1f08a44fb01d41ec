"""Headline figures: totals, worst channel, medians and investigation counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.config import OBSERVED, Funnel, Thresholds
from funnelscope.functions import percent, pipeline_rate
from funnelscope.operators.common import WEIGHT, materialize, weighted
from funnelscope.operators import evidence, trends
from funnelscope.operators import funnel as fn


def worst_channel(counts: DataFrame, funnel: Funnel) -> DataFrame:
    """The channel with the lowest rounded pipeline rate (share reaching the last step)."""
    stats = fn.cohort_stats(counts, funnel)
    rates = stats.select("channel", "n", pipeline_rate(F.col(f"reached_{funnel.size}"), F.col("n")).alias("activation_rate"))
    return rates.orderBy("activation_rate", "channel").limit(1)


def worst_channel_dashboard(counts: DataFrame) -> DataFrame:
    """The channel with the lowest unrounded rate by the activation flag."""
    stats = counts.groupBy("channel").agg(F.sum(WEIGHT).alias("n"), weighted(F.col("activated")).alias("a"))
    rates = stats.select("channel", "n", F.coalesce(percent(F.col("a"), F.col("n")), F.lit(0.0)).alias("rate"))
    return rates.orderBy("rate", "channel").limit(1)


def cumulative_counts(values: DataFrame, keys: Sequence[str], value: str, count: str = "c") -> DataFrame:
    """Running count of ``count`` in ``value`` order within each key, computed in parallel.

    A key's values are counted in blocks of one whole number each; a block's
    offset is the total of the blocks before it.  No task ever holds more than
    one block, however large a key is, and the blocks depend on the values
    alone.  Adds ``cum`` (count up to and including the row) and ``k`` (the
    key's total).  A NULL value comes first.
    """
    blocked = values.withColumn("_block", F.floor(value))
    totals = blocked.groupBy(*keys, "_block").agg(F.sum(count).alias("_total"))
    per_key = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys, "_block",
        F.coalesce(
            F.sum("_total").over(per_key.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_total").over(per_key).alias("k"),
    )
    local = Window.partitionBy(*keys, "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    k, o = offsets.alias("o"), blocked.withColumn("_local", F.sum(count).over(local)).alias("r")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in (*keys, "_block")]
    return o.join(k, cond).select(
        *[F.col(f"r.{c}").alias(c) for c in (*keys, value, count)],
        (F.col("o._before") + F.col("r._local")).alias("cum"),
        F.col("o.k").alias("k"),
    )


def days_medians(merchants: DataFrame, by: Sequence[str] = ("channel",), weight: str | None = None) -> DataFrame:
    """Exact medians of ``days_to_activate``, overall and per cohort, in both dialects.

    The values are first counted per distinct value (a partial aggregation,
    so a hot cohort or a huge table never gathers its rows in one task); the
    medians are then read off running counts (``cumulative_counts``), which
    split a cohort with many distinct values across tasks.  ``median``
    averages the two middle values for an even count; ``upper_median`` takes
    the value at 0-based position ``floor(k / 2)``.  Missing values stay in the
    counts with weight 0 so every cohort keeps its row.  With ``weight`` the
    input holds counts per value (that column) instead of one row per merchant.
    """
    days = F.col("days_to_activate")
    # One pass computes both scopes: grouping sets (cohort, value) and (value).
    values = merchants.groupingSets(
        [[*by, "days_to_activate"], ["days_to_activate"]], *by, "days_to_activate"
    ).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("c"), F.grouping_id().alias("g"))
    scope = F.when(F.col("g") == 0, F.lit("channel")).otherwise(F.lit("overall"))
    scoped = values.select(
        scope.alias("scope"), *by, "days_to_activate",
        F.when(days.isNotNull(), F.col("c")).otherwise(F.lit(0)).alias("c"),
    )
    # The overall row exists even without merchants.
    types = {f.name: f.dataType for f in scoped.schema.fields}
    scoped = scoped.union(merchants.sparkSession.range(1).select(
        F.lit("overall"), *[F.lit(None).cast(types[c]) for c in (*by, "days_to_activate")], F.lit(0).cast(types["c"])))
    # Running counts read the values twice; once written, both reads spare the merchant rows.
    ranked = cumulative_counts(materialize(scoped, "day_counts"), ("scope", *by), "days_to_activate")
    lo = F.floor((F.col("k") - 1) / 2)
    hi = F.floor(F.col("k") / 2)

    def at(pos):
        return F.max(F.when((F.col("cum") - F.col("c") <= pos) & (pos < F.col("cum")), days))

    med = ranked.groupBy("scope", *by).agg(F.max("k").alias("value_count"), at(lo).alias("lo"), at(hi).alias("hi"))
    return med.select(
        "scope", *by, "value_count",
        ((F.col("lo") + F.col("hi")) / 2).alias("median"),
        F.col("hi").alias("upper_median"),
    )


def median_days(merchants: DataFrame, weight: str | None = None) -> DataFrame:
    """Interpolated median days to launch, overall and per channel."""
    return days_medians(merchants, weight=weight).select("scope", "channel", "value_count", "median")


def median_days_dashboard(merchants: DataFrame, weight: str | None = None) -> DataFrame:
    """Upper-middle median days to launch, overall and per channel."""
    return days_medians(merchants, weight=weight).select(
        "scope", "channel", "value_count", F.col("upper_median").alias("median")
    )


def overall_median(merchants: DataFrame, upper: bool = False):
    """The overall median (a scalar column) in either dialect."""
    col = "upper_median" if upper else "median"
    return days_medians(merchants).filter(F.col("scope") == "overall").select(col).scalar()


def investigation_count(counts: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Cohorts and how many of them are not ``observed`` (pipeline tiers)."""
    tiers = evidence.evidence_tier(counts, thresholds)
    return tiers.agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.count_if(F.col("evidence_tier") != OBSERVED).alias("to_investigate"),
    )


def investigation_count_dashboard(counts: DataFrame, thresholds: Thresholds = Thresholds(),
                                  snap_weeks: bool = True) -> DataFrame:
    """Cohorts not ``observed`` (dashboard tiers) plus detected spikes."""
    tiers = evidence.evidence_tier_dashboard(counts, thresholds, snap_weeks)
    spikes = trends.detect_spikes_dashboard(trends.weekly_activation_dashboard(counts, snap_weeks), thresholds)
    n_spikes = spikes.agg(F.count(F.lit(1))).scalar()
    return tiers.agg(F.count_if(F.col("evidence_tier") != OBSERVED).alias("cohorts_not_observed")).select(
        "cohorts_not_observed",
        n_spikes.alias("spikes"),
        (F.col("cohorts_not_observed") + n_spikes).alias("needs_investigation"),
    )


def overall_kpis(merchants: DataFrame, counts: DataFrame, funnel: Funnel,
                 thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Overview page figures: totals, rate, worst channel, median days, cohorts to validate."""
    worst = worst_channel(counts, funnel).select("channel").scalar()
    to_validate = investigation_count(counts, thresholds).select("to_investigate").scalar()
    totals = counts.agg(F.sum(WEIGHT).alias("total"), weighted(F.col("activated")).alias("activated"))
    return totals.select(
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("activated", F.lit(0)).alias("activated"),
        percent(F.col("activated"), F.col("total")).alias("activation_rate"),
        worst.alias("worst_channel"),
        overall_median(merchants).alias("median_days"),
        to_validate.alias("cohorts_to_validate"),
    )


def overall_kpis_dashboard(merchants: DataFrame, counts: DataFrame) -> DataFrame:
    """Dashboard headline figures; no row for an empty table."""
    worst = worst_channel_dashboard(counts)
    w = worst.select(F.struct("channel", "rate").alias("w")).scalar()
    totals = counts.agg(F.sum(WEIGHT).alias("total"), weighted(F.col("activated")).alias("activated"))
    return totals.filter(F.col("total") > 0).select(
        "total", "activated",
        percent(F.col("activated"), F.col("total")).alias("activation_rate"),
        w["channel"].alias("worst_channel"),
        w["rate"].alias("worst_rate"),
        overall_median(merchants, upper=True).alias("median_days"),
    )
