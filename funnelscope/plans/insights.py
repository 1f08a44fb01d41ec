"""Cohort results of the batch pipeline and of the dashboard, plus summary and alerts.

Every plan takes the merchant rows (for medians) and a merchant count table
built from them once (``operators.common.merchant_counts``); the operators
below all read that count table, so Spark scans the merchant rows once for
the counts and once for the medians, and reuses the count shuffle across the
many sub-results of a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.config import HYPOTHESIS, NEEDS_VALIDATION, OBSERVED, Assumptions, Funnel, Thresholds
from funnelscope.functions import one_decimal, half_up_1, pipeline_rate, shown_rate
from funnelscope.operators import evidence, kpis, opportunity, trends
from funnelscope.operators import funnel as fn
from funnelscope.operators.common import scalar_struct

# Columns and types of the pipeline's cohort insights.
INSIGHTS_SCHEMA = (
    "channel string, n bigint, activation_rate double, biggest_drop_step string, drop_percentage double, "
    "evidence_tier string, median_days_to_activate double"
)

# How each evidence tier reads in a delivered report.
TIER_LABELS = {
    OBSERVED: "✅ Observed pattern",
    HYPOTHESIS: "🟡 AI hypothesis",
    NEEDS_VALIDATION: "🔴 Needs validation",
}


def cohort_insights(merchants: DataFrame | None, counts: DataFrame, funnel: Funnel,
                    thresholds: Thresholds = Thresholds(), day_counts: DataFrame | None = None) -> DataFrame:
    """Pipeline result per channel: size, activation, biggest drop, tier, median days.

    The activation rate here is the rounded share reaching the last step (the
    activation flag is not used).  Rows without a channel form no cohort.
    Medians come from the merchant rows, or from ``day_counts`` (``channel,
    days_to_activate, c``: merchants per value) when those are kept instead.
    """
    stats = fn.cohort_stats(counts, funnel).select(
        "channel", "n", pipeline_rate(F.col(f"reached_{funnel.size}"), F.col("n")).alias("activation_rate")
    )
    drops = fn.biggest_drop(counts, funnel)
    tiers = evidence.evidence_tier(counts, thresholds).select("channel", "evidence_tier")
    days = kpis.median_days(merchants) if day_counts is None else kpis.median_days(day_counts, weight="c")
    medians = days.filter(F.col("scope") == "channel").select(
        "channel", F.col("median").alias("median_days_to_activate")
    )
    return (
        stats.filter(F.col("channel").isNotNull())
        .join(drops, "channel", "left")
        .join(tiers, "channel", "left")
        .join(medians, "channel", "left")
        .select("channel", "n", "activation_rate", "biggest_drop_step", "drop_percentage",
                "evidence_tier", "median_days_to_activate")
    )


def cohort_scorecard(merchants: DataFrame | None, counts: DataFrame, funnel: Funnel,
                     thresholds: Thresholds = Thresholds(), assumptions: Assumptions = Assumptions(),
                     snap_weeks: bool = True, day_counts: DataFrame | None = None) -> DataFrame:
    """Dashboard result per channel: activation, worst step, tier, evidence, priority, opportunity.

    As in ``cohort_insights``, medians come from the merchant rows or from ``day_counts``.
    """
    inputs = evidence.evidence_inputs(counts, funnel, thresholds).select(
        "channel",
        evidence.signal_count(thresholds).alias("signal_count"),
        evidence.bullets(funnel, thresholds).alias("bullets"),
    )
    stats = counts.groupBy("channel").agg(
        F.sum("weight").alias("n"), F.sum(F.when(F.col("activated"), F.col("weight")).otherwise(0)).alias("a")
    ).select("channel", "n", F.coalesce(shown_rate(F.col("a"), F.col("n")), F.lit(0.0)).alias("activation_rate"))
    worst = fn.worst_step(counts, funnel).select("channel", "worst_step", F.col("worst_drop_shown").alias("worst_drop"))
    tiers = evidence.evidence_tier_dashboard(counts, thresholds, snap_weeks).select("channel", "evidence_tier")
    days = kpis.median_days_dashboard(merchants) if day_counts is None else kpis.median_days_dashboard(day_counts, weight="c")
    medians = days.filter(F.col("scope") == "channel").select(
        "channel", F.col("median").alias("median_days")
    )
    prio = opportunity.priority_score(counts, funnel, thresholds).select("channel", "impact", "effort", "priority")
    opp = opportunity.channel_opportunity(counts, assumptions).select(
        "channel", "potential_lift", "expected_merchants", "expected_gmv"
    )
    return (
        stats.join(worst, "channel", "left")
        .join(tiers, "channel", "left")
        .join(inputs, "channel", "left")
        .join(medians, "channel", "left")
        .join(prio, "channel", "left")
        .join(opp, "channel", "left")
        .select("channel", "n", "activation_rate", "worst_step", "worst_drop", "evidence_tier",
                "signal_count", "bullets", "median_days", "impact", "effort", "priority",
                "potential_lift", "expected_merchants", "expected_gmv")
    )


def executive_summary(merchants: DataFrame | None, counts: DataFrame, funnel: Funnel,
                      thresholds: Thresholds = Thresholds(), assumptions: Assumptions = Assumptions(),
                      snap_weeks: bool = True) -> DataFrame:
    """One row: weekly change, weakest channel, top abandonment, opportunity, investigation, contrast.

    No row when there are no merchants.
    """
    grid = trends.weekly_activation_dashboard(counts, snap_weeks)
    wow = trends.week_over_week_delta(grid).select("delta_points").scalar()
    weakest = kpis.worst_channel_dashboard(counts).select("channel").scalar()
    abandon = scalar_struct(fn.abandonment_share(counts, funnel))
    invest = kpis.investigation_count_dashboard(counts, thresholds, snap_weeks).select("needs_investigation").scalar()
    insight = opportunity.channel_contrast(counts, funnel, thresholds).select("text").scalar()
    total = opportunity.total_opportunity(counts, assumptions)
    return total.filter(F.col("total") > 0).select(
        wow.alias("wow_delta"),
        weakest.alias("weakest_channel"),
        abandon["top_step"].alias("top_abandon_step"),
        abandon["top_share_pct"].alias("top_abandon_pct"),
        "opportunity_merchants", "opportunity_gmv",
        invest.alias("needs_investigation"),
        insight.alias("insight"),
    )


def alerts(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds(),
           assumptions: Assumptions = Assumptions(), snap_weeks: bool = True) -> DataFrame:
    """Spikes, cohorts needing more data and cohorts well below the industry rate."""
    a = assumptions
    spikes = trends.detect_spikes_dashboard(trends.weekly_activation_dashboard(counts, snap_weeks), thresholds)
    dropped = F.col("direction") == "drop"
    spike_alerts = spikes.select(
        F.when(dropped, "critical").otherwise("info").alias("type"),
        F.format_string(
            "%s activation %s %s pts in %s", F.col("channel"),
            F.when(dropped, "dropped").otherwise("rose"),
            one_decimal(half_up_1(F.abs(F.col("to_rate") - F.col("from_rate")))), F.col("week"),
        ).alias("text"),
        "channel",
        F.lit(None).cast("string").alias("step"),
    )
    per_channel = (
        counts.groupBy("channel")
        .agg(F.sum("weight").alias("n"), F.sum(F.when(F.col("activated"), F.col("weight")).otherwise(0)).alias("a"))
        .select("channel", "n", F.coalesce(shown_rate(F.col("a"), F.col("n")), F.lit(0.0)).alias("rate"))
        .join(evidence.evidence_tier_dashboard(counts, thresholds, snap_weeks).select("channel", "evidence_tier"),
              "channel", "left")
        .join(fn.worst_step(counts, funnel).select("channel", "worst_step"), "channel", "left")
    )
    small = per_channel.filter(F.col("evidence_tier") == NEEDS_VALIDATION).select(
        F.lit("warning").alias("type"),
        F.format_string("%s needs more data before its explanation can be trusted (n=%d)",
                        F.col("channel"), F.col("n")).alias("text"),
        "channel", F.col("worst_step").alias("step"),
    )
    gap = F.lit(float(a.industry_rate)) - F.col("rate")
    below = per_channel.filter(F.col("rate") < a.industry_rate - a.benchmark_margin).select(
        F.lit("warning").alias("type"),
        F.format_string("%s is %s pts below the industry benchmark", F.col("channel"),
                        one_decimal(half_up_1(gap))).alias("text"),
        "channel", F.col("worst_step").alias("step"),
    )
    return spike_alerts.unionByName(small).unionByName(below)


def nul(dtype: str):
    """A typed NULL literal."""
    return F.lit(None).cast(dtype)


def report_rows(merchants: DataFrame, counts: DataFrame, funnel: Funnel, explanations: DataFrame,
                thresholds: Thresholds = Thresholds(), insights: DataFrame | None = None) -> DataFrame:
    """Delivery table: one row per cohort insight with its explanation, one text row per spike.

    Pass ``insights`` when the cohort insights were already computed (for
    example read back from where a run saved them).
    """
    if insights is None:
        insights = cohort_insights(merchants, counts, funnel, thresholds)
    labels = F.create_map(*[x for k, v in TIER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    expl = explanations.select("channel", "why", "fix", "metric")
    na = F.lit("N/A")
    cohort_rows = insights.join(expl, "channel", "left").select(
        F.lit("cohort").alias("kind"), "channel", "n", "activation_rate", "biggest_drop_step",
        "drop_percentage",
        F.try_element_at(labels, F.col("evidence_tier")).alias("tier_label"),
        F.coalesce("why", na).alias("why"), F.coalesce("fix", na).alias("fix"),
        F.coalesce("metric", na).alias("metric"),
        F.lit(None).cast("string").alias("text"),
    )
    spikes = trends.detect_spikes(trends.weekly_activation(counts), thresholds)
    spike_rows = spikes.select(
        F.lit("spike").alias("kind"), "channel", nul("bigint").alias("n"), nul("double").alias("activation_rate"),
        nul("string").alias("biggest_drop_step"), nul("double").alias("drop_percentage"),
        nul("string").alias("tier_label"), nul("string").alias("why"), nul("string").alias("fix"),
        nul("string").alias("metric"),
        F.format_string("%s: activation %s from %s%% to %s%% (week %s)", F.col("channel"), F.col("direction"),
                        one_decimal(F.col("from_rate")), one_decimal(F.col("to_rate")), F.col("week")).alias("text"),
    )
    return cohort_rows.unionByName(spike_rows)
