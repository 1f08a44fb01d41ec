"""How long merchants take from one funnel step to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.config import Funnel
from funnelscope.operators.common import materialize
from funnelscope.operators.kpis import cumulative_counts
from funnelscope.operators.rollup import step_events

_MICROS_PER_HOUR = 3_600_000_000


def step_times(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Per merchant with a channel: user_id, channel and when it first reached each step (``reached_1`` and on, or NULL).

    The channel is the greatest one on the merchant's step events; no lookback.
    Only times are compared before the events have shrunk to a few rows per merchant.
    """
    firsts = [F.min(F.when(F.col("step_order") == s.order, F.col("event_ts"))).alias(f"reached_{s.order}") for s in funnel.steps]
    kept = step_events(events, funnel).filter(F.col("user_id").isNotNull())
    by_channel = kept.groupBy("user_id", "channel").agg(*firsts)
    return by_channel.groupBy("user_id").agg(
        F.max("channel").alias("channel"), *[F.min(f"reached_{s.order}").alias(f"reached_{s.order}") for s in funnel.steps]
    ).filter(F.col("channel").isNotNull())


def step_waiting_times(events: DataFrame, funnel: Funnel, share: float = 0.9) -> DataFrame:
    """Per channel and step from the second on: merchants with a wait, and its median and 90th percentile in hours.

    A wait runs from first reaching the step before to first reaching the step; it is
    negative if the step came first, and missing if either was skipped.  The median is
    the mean of the two middle waits for an even number; the percentile is the smallest
    wait that ``share`` of the waits don't exceed.  Waits are counted by value and added
    up hour by hour, so no task holds all waits of a channel.
    """
    wait = lambda s: (F.unix_micros(f"reached_{s}") - F.unix_micros(f"reached_{s - 1}")) / _MICROS_PER_HOUR
    pairs = F.array(*[
        F.struct(F.lit(s.order).alias("step_order"), F.lit(s.key).alias("step_key"), wait(s.order).alias("hours"))
        for s in funnel.steps[1:]
    ])
    waits = step_times(events, funnel).select("channel", F.inline(pairs)).filter(F.col("hours").isNotNull())
    by = ("channel", "step_order", "step_key")
    # Written once, since running counts read it twice.
    values = materialize(waits.groupBy(*by, "hours").agg(F.count(F.lit(1)).alias("c")), "waits")
    ranked = cumulative_counts(values, by, "hours")

    def at(position):
        return F.max(F.when((F.col("cum") - F.col("c") <= position) & (position < F.col("cum")), F.col("hours")))

    return ranked.groupBy(*by).agg(
        F.max("k").alias("merchants"),
        ((at(F.floor((F.col("k") - 1) / 2)) + at(F.floor(F.col("k") / 2))) / 2).alias("median_hours"),
        at(F.ceil(F.col("k") * F.lit(share).cast("decimal(9,6)")) - 1).alias("p90_hours"),
    )
