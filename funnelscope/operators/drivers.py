"""Which segments drove a channel's change in activation between two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.config import Thresholds
from funnelscope.functions import week_bucket
from funnelscope.operators.common import WEIGHT, weighted
from funnelscope.operators.trends import detect_spikes_dashboard, weekly_activation_dashboard

DIMENSIONS = ("device", "business_type", "seller_type")


def spike_drivers(counts: DataFrame, thresholds: Thresholds = Thresholds(), dimensions=DIMENSIONS) -> DataFrame:
    """Per dashboard spike and segment: merchants and activated before and after, and its contribution in points.

    A segment contributes by how much its activated merchants differ from what the
    channel's earlier rate would give it, as a share of the channel, after less before.
    So one that activates at that rate in both weeks contributes 0 whatever its size, and
    the contributions of a dimension add up to the channel's unrounded change.  Missing
    and empty values are one segment, NULL.
    """
    grid = weekly_activation_dashboard(counts)
    # The grid has every week for every channel, so a channel's row before is the week before.
    before = grid.select("channel", "week", F.lag("week").over(Window.partitionBy("channel").orderBy("week")).alias("before"))
    sides = F.array(F.struct(F.col("before").alias("at"), F.lit(False).alias("after")),
                    F.struct(F.col("week").alias("at"), F.lit(True).alias("after")))
    spikes = detect_spikes_dashboard(grid, thresholds).join(before, ["channel", "week"]).select(
        "channel", "week", "direction", F.inline(sides))

    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.nullif(F.col(d), F.lit("")).alias("value")) for d in dimensions])
    cells = counts.select("channel", week_bucket(F.col("cohort_week")).alias("at"), "activated", WEIGHT, F.inline(values)).groupBy(
        "channel", "at", "dimension", "value").agg(F.sum(WEIGHT).alias("merchants"), weighted(F.col("activated")).alias("activated"))
    side = lambda column, after: F.sum(F.when(F.col("after") == after, F.col(column)).otherwise(0))
    segments = spikes.join(cells, ["channel", "at"]).groupBy("channel", "week", "direction", "dimension", "value").agg(
        side("merchants", False).alias("merchants_before"), side("activated", False).alias("activated_before"),
        side("merchants", True).alias("merchants_after"), side("activated", True).alias("activated_after"))

    whole = Window.partitionBy("channel", "week", "dimension")
    n_before, n_after = F.sum("merchants_before").over(whole), F.sum("merchants_after").over(whole)
    rate = F.sum("activated_before").over(whole) / n_before
    points = 100 * ((F.col("activated_after") - rate * F.col("merchants_after")) / n_after
                    - (F.col("activated_before") - rate * F.col("merchants_before")) / n_before)
    return segments.withColumn("points", points).select(
        "channel", "week", "direction", "dimension", "value", "merchants_before", "activated_before", "merchants_after",
        "activated_after", F.when(F.abs("points") <= 1e-9, 0.0).otherwise(F.col("points")).alias("contribution"))
