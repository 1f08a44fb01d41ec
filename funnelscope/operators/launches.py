"""How fast each signup week's merchants launch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.config import Funnel
from funnelscope.functions import utc_date
from funnelscope.operators.waiting import step_times

_MICROS_PER_DAY = 86_400_000_000


def launch_curves(events: DataFrame, funnel: Funnel, as_of: date, days: int = 56) -> DataFrame:
    """Per channel, signup week and day: the share of the week's merchants launched within that many days.

    A merchant signs up on first reaching the first step and launches on reaching the last;
    one that launched before signing up counts from day 1.  A day is listed only once all
    merchants of the week have been watched that long by ``as_of``, so curves of young and
    old weeks compare fairly and a later ``as_of`` only adds rows.  Merchants shrink to one
    row per channel, week and day of launch before the curves are drawn.
    """
    signup, launch = F.col("reached_1"), F.col(f"reached_{funnel.size}")
    elapsed = F.floor((F.unix_micros(launch) - F.unix_micros(signup)) / _MICROS_PER_DAY)
    by_day = step_times(events, funnel).filter(signup.isNotNull()).groupBy(
        "channel", F.trunc(utc_date(signup), "week").alias("signup_week"),
        F.when(elapsed < days, F.greatest(elapsed, F.lit(0)) + 1).alias("launch_day"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # A week lists at most one entry for each of the ``days`` days.
    weeks = by_day.groupBy("channel", "signup_week").agg(
        F.sum("n").alias("merchants"),
        F.collect_list(F.when(F.col("launch_day").isNotNull(), F.struct("launch_day", "n"))).alias("launches"),
    )
    watched = F.least(F.datediff(F.lit(as_of), "signup_week") - 7, F.lit(days))
    launched = F.aggregate(
        "launches", F.lit(0).cast("long"),
        lambda total, x: total + F.when(x["launch_day"] <= F.col("day"), x["n"]).otherwise(0),
    )
    return weeks.filter(watched >= 1).withColumn("day", F.explode(F.sequence(F.lit(1), watched))).select(
        "channel", "signup_week", "day", "merchants", launched.alias("launched"),
    ).withColumn("launched_pct", F.col("launched") / F.col("merchants") * 100)
