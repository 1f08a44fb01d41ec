"""The broadest segments behind a channel's losses at a step."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.config import Funnel
from funnelscope.functions import non_empty, percent
from funnelscope.operators.common import WEIGHT, weighted

DIMENSIONS = ("device", "business_type", "seller_type")
_KEY = ("channel", "step_order", *DIMENSIONS)


def _subsets(sizes: range):
    """One struct per choice of dimensions; dimensions left out are NULL."""
    return [
        F.struct(*[(F.col(d) if d in chosen else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS])
        for size in sizes for chosen in combinations(DIMENSIONS, size)
    ]


def _named(segment):
    """How many dimensions of a segment have a value."""
    return sum(segment[d].isNotNull().cast("int") for d in DIMENSIONS)


def root_cause_segments(counts: DataFrame, funnel: Funnel, least: int = 50, times: tuple[int, int] = (3, 2)) -> DataFrame:
    """Per channel and step, segments that lose far more merchants than the channel, broadest first causes only.

    A segment fixes one, two or all three of ``DIMENSIONS``.  It is abnormal if at least
    ``least`` merchants are at risk and its drop rate is at least ``times`` (a fraction) the
    channel's, compared exactly.  It is left out if a segment with only some of its values
    is abnormal at the same step, since that one explains it.  ``excess`` is the number of
    merchants lost beyond the channel's rate.  ``counts`` is read twice; write it once before.
    """
    clean = counts.filter(F.col("steps_completed") >= 0).select(
        "channel", "steps_completed", WEIGHT, *[F.when(non_empty(F.col(d)), F.col(d)).alias(d) for d in DIMENSIONS])
    # Choosing a missing value would repeat a broader segment, which array_distinct removes.
    segments = clean.select("channel", "steps_completed", WEIGHT,
                            F.inline(F.array_distinct(F.array(*_subsets(range(len(DIMENSIONS) + 1))))))
    steps = F.sequence(F.lit(1), F.least(F.col("steps_completed") + 1, F.lit(funnel.size)))
    rows = segments.groupBy("channel", *DIMENSIONS, "steps_completed").agg(F.sum(WEIGHT).alias(WEIGHT)).select(
        "*", F.explode(steps).alias("step_order")
    ).groupBy(*_KEY).agg(F.sum(WEIGHT).alias("at_risk"),
                         weighted(F.col("steps_completed") == F.col("step_order") - 1).alias("dropped"))
    whole = F.coalesce(*DIMENSIONS).isNull()
    base = rows.filter(whole & (F.col("dropped") > 0)).select(
        "channel", "step_order", F.col("at_risk").alias("all_at_risk"), F.col("dropped").alias("all_dropped"))
    exact = lambda a, b, factor: (F.col(a) * factor).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    abnormal = rows.filter(~whole & (F.col("at_risk") >= least)).join(base, ["channel", "step_order"]).filter(
        exact("dropped", "all_at_risk", times[1]) >= exact("all_dropped", "at_risk", times[0]))

    # Every abnormal segment names the narrower ones it could explain by looking up its own parts.
    own = F.struct(*DIMENSIONS)
    broader = F.filter(F.array_distinct(F.array(*_subsets(range(1, len(DIMENSIONS))))),
                       lambda s: (_named(s) > 0) & (_named(s) < _named(own)))
    parts = abnormal.select("channel", "step_order", own.alias("segment"), F.explode(broader).alias("part"))
    known = abnormal.select("channel", "step_order", own.alias("part"))
    explained = parts.join(known, ["channel", "step_order", "part"], "left_semi").select("channel", "step_order", "segment")
    baseline = percent(F.col("all_dropped"), F.col("all_at_risk"))
    return abnormal.withColumn("segment", own).join(explained, ["channel", "step_order", "segment"], "left_anti").select(
        "channel", F.col("step_order").cast("int").alias("step_order"),
        F.get(funnel.key_array(), F.col("step_order") - 1).alias("step_key"), *DIMENSIONS, "at_risk", "dropped",
        percent(F.col("dropped"), F.col("at_risk")).alias("drop_rate"), baseline.alias("baseline_rate"),
        (F.col("dropped") - F.col("at_risk") * baseline / 100).alias("excess"),
    )
