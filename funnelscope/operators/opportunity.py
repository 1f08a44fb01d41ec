"""Priority, revenue opportunity, benchmarks and channel contrast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.config import Assumptions, Funnel, Thresholds
from funnelscope.functions import half_up_1, one_decimal, percent, shown_rate
from funnelscope.operators.common import WEIGHT, scalar_struct, weighted
from funnelscope.operators import funnel as fn

# Stars for (impact, effort): a high-impact, low-effort fix comes first.
PRIORITY_STARS = {
    ("High", "Low"): 5, ("High", "Medium"): 4, ("High", "High"): 3,
    ("Medium", "Low"): 4, ("Medium", "Medium"): 3, ("Medium", "High"): 2,
    ("Low", "Low"): 2, ("Low", "Medium"): 1, ("Low", "High"): 1,
}


def priority_score(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Impact of the worst step's drop, effort of fixing that step, and 1-5 stars."""
    t = thresholds
    worst = fn.worst_step(counts, funnel)
    impact = (
        F.when(F.col("worst_drop") >= t.impact_high, "High")
        .when(F.col("worst_drop") >= t.impact_medium, "Medium")
        .otherwise("Low")
    )
    level = funnel.effort_of(F.col("worst_step"))
    effort = F.when(level <= 1, "Low").when(level >= 3, "High").otherwise("Medium")
    stars = F.create_map(*[
        x for (i, e), s in PRIORITY_STARS.items() for x in (F.lit(f"{i}/{e}"), F.lit(s))
    ])
    scored = worst.select("channel", "worst_step", impact.alias("impact"), effort.alias("effort"))
    return scored.select(
        "channel", "worst_step", "impact", "effort",
        F.try_element_at(stars, F.concat_ws("/", "impact", "effort")).alias("priority"),
    )


def channel_opportunity(counts: DataFrame, assumptions: Assumptions = Assumptions()) -> DataFrame:
    """Lift each channel needs to reach the target rate, and what it would add."""
    a = assumptions
    stats = counts.groupBy("channel").agg(
        F.sum(WEIGHT).alias("n"), weighted(F.col("activated")).alias("activated")
    )
    rate = F.coalesce(percent(F.col("activated"), F.col("n")), F.lit(0.0))  # an emptied channel counts as 0
    lift = F.greatest(F.lit(0.0), F.lit(float(a.target_rate)) - rate)
    merchants = F.floor(lift / 100 * F.col("n") + 0.5)
    return stats.select(
        "channel", "n",
        half_up_1(lift).alias("potential_lift"),
        merchants.alias("expected_merchants"),
        F.floor(merchants * a.order_value + 0.5).alias("expected_gmv"),
    )


def total_opportunity(counts: DataFrame, assumptions: Assumptions = Assumptions()) -> DataFrame:
    """Merchants and sales gained if the whole business reached the target rate.

    Computed from the overall rate, so it is not the sum of the channel figures.
    """
    a = assumptions
    totals = counts.agg(F.sum(WEIGHT).alias("total"), weighted(F.col("activated")).alias("activated"))
    total = F.coalesce("total", F.lit(0))
    overall = percent(F.col("activated"), total)
    merchants = F.greatest(F.lit(0), F.floor((F.lit(float(a.target_rate)) - overall) / 100 * total + 0.5))
    return totals.select(
        total.alias("total"),
        merchants.alias("opportunity_merchants"),
        F.floor(merchants * a.order_value + 0.5).alias("opportunity_gmv"),
    )


def company_average(counts: DataFrame):
    """Activation % over all merchants (weighted by merchant), as a scalar column."""
    return counts.agg(percent(weighted(F.col("activated")), F.sum(WEIGHT))).scalar()


def benchmark_comparison(counts: DataFrame, assumptions: Assumptions = Assumptions()) -> DataFrame:
    """Each channel's rounded rate beside the company average, target and industry rate."""
    a = assumptions
    stats = counts.groupBy("channel").agg(
        F.sum(WEIGHT).alias("n"), weighted(F.col("activated")).alias("activated")
    )
    return stats.select(
        "channel",
        F.coalesce(shown_rate(F.col("activated"), F.col("n")), F.lit(0.0)).alias("rate"),
        company_average(counts).alias("company_average"),
        F.lit(float(a.target_rate)).alias("target"),
        F.lit(float(a.industry_rate)).alias("industry"),
    )


def priority_ranking(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds(),
                     assumptions: Assumptions = Assumptions()) -> DataFrame:
    """Channels ordered by stars (ties by name) with step, impact, effort and merchants."""
    scores = priority_score(counts, funnel, thresholds)
    opp = channel_opportunity(counts, assumptions).select("channel", "expected_merchants")
    # One row per channel: the ranking window runs over the aggregated channels only.
    rank = F.row_number().over(Window.orderBy(F.desc("priority"), F.asc("channel")))
    return scores.join(opp, "channel", "left").select(
        rank.cast("int").alias("rank"), "channel", "priority", "worst_step", "impact", "effort",
        "expected_merchants",
    )


def weakest_benchmark_gap(counts: DataFrame, funnel: Funnel, bullets: DataFrame,
                          assumptions: Assumptions = Assumptions()) -> DataFrame:
    """The channel with the lowest rounded rate, its gaps, worst step and first bullet."""
    bench = benchmark_comparison(counts, assumptions)
    weakest = bench.orderBy("rate", "channel").limit(1)
    worst = fn.worst_step(counts, funnel).select("channel", "worst_step", "worst_drop_shown")
    out = weakest.join(worst, "channel", "left").join(bullets.select("channel", "bullets"), "channel", "left")
    return out.select(
        "channel", "rate",
        F.greatest(F.lit(0.0), F.col("company_average") - F.col("rate")).alias("gap_to_average"),
        F.greatest(F.lit(0.0), F.col("industry") - F.col("rate")).alias("gap_to_industry"),
        "worst_step",
        F.col("worst_drop_shown").alias("worst_drop"),
        F.lower(F.get("bullets", 0)).alias("first_bullet"),
    )


def channel_contrast(counts: DataFrame, funnel: Funnel, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The channel with the worst step drop against the channel losing fewest at that step.

    No row when there is no other channel, when that channel loses nobody at
    the step (the next one is not tried) or when the ratio is below the
    contrast threshold.
    """
    worst = fn.worst_step(counts, funnel)
    top = scalar_struct(
        worst.orderBy(F.desc("worst_drop_shown"), F.asc("channel"))
        .limit(1)
        .select("channel", "worst_step", "worst_drop_shown")
    )
    rates = fn.step_drop_rates(counts, funnel)
    lowest = (
        rates.filter((F.col("step_key") == top["worst_step"]) & (F.col("channel") != top["channel"]))
        .orderBy("drop_rate", "channel")
        .limit(1)
    )
    ratio = top["worst_drop_shown"] / F.col("drop_rate")
    text = F.format_string(
        "%s merchants abandon %s %sx more often than %s merchants.",
        top["channel"], funnel.label_of(top["worst_step"]), one_decimal(half_up_1(ratio)), F.col("channel"),
    )
    return (
        lowest.filter(F.col("drop_rate") > 0)
        .select(
            top["channel"].alias("worst_channel"), top["worst_step"].alias("step"),
            F.col("channel").alias("lowest_channel"), ratio.alias("ratio"), text.alias("text"),
        )
        .filter(F.col("ratio") >= thresholds.contrast_ratio)
    )
