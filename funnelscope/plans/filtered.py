"""The dashboard's headline figures after its segment filters are set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.config import Assumptions, Funnel, Thresholds
from funnelscope.functions import non_empty
from funnelscope.operators import kpis, segments
from funnelscope.operators.common import channels_of, materialize, merchant_counts, scalar_struct, with_cohorts
from funnelscope.plans import insights


def filtered_dashboard(merchants: DataFrame, funnel: Funnel, channels=segments.DEFAULT_CHANNELS,
                       devices=segments.DEFAULT_DEVICES, business_types=None, seller_types=None,
                       thresholds: Thresholds = Thresholds(), assumptions: Assumptions = Assumptions()) -> DataFrame:
    """One row of headline figures, summary and alert texts over the selected merchants; none if no merchant is kept.

    The selections are those of ``filter_segments``; an empty text counts as a missing value.
    A selected channel that the other filters empty stays as a cohort without merchants.
    """
    present = channels_of(merchant_counts(merchants.filter(F.col("channel").isin(list(channels))), ("channel",)))
    blank = {d: F.when(non_empty(F.col(d)), F.col(d)) for d in ("device", "business_type", "seller_type")}
    kept = segments.filter_segments(merchants.withColumns(blank), channels, devices, business_types, seller_types)
    counts = materialize(with_cohorts(merchant_counts(kept), present))

    summary = scalar_struct(insights.executive_summary(None, counts, funnel, thresholds, assumptions))
    texts = insights.alerts(counts, funnel, thresholds, assumptions).agg(F.sort_array(F.collect_list("text"))).scalar()
    shown = ("wow_delta", "top_abandon_step", "top_abandon_pct", "opportunity_merchants", "opportunity_gmv",
             "needs_investigation", "insight")
    return kpis.overall_kpis_dashboard(kept, counts).drop("worst_rate").withColumn("summary", summary).select(
        "total", "activated", "activation_rate", "worst_channel", "median_days",
        *[F.col(f"summary.{name}").alias(name) for name in shown], texts.alias("alerts"))
