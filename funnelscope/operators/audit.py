"""Faults of an event log: repeats, missing ids and times, and misspelt step names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.config import Funnel

STEP, MISSPELT, OTHER = "step", "misspelt", "other"
ROWS = 500_000  # rows that a task groups, which bounds its memory
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _plain(name: Column) -> Column:
    """A name without spaces, tabs and line breaks at its ends, and with A-Z in lower case."""
    return F.translate(F.btrim(name, F.lit(" \t\n\x0b\x0c\r")), _CAPITALS, _CAPITALS.lower())


def with_meaning(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Adds ``kind`` (step, misspelt or other) and the ``step_order`` and ``step_key`` that an event's name means."""
    names = F.create_map(*[x for s in funnel.steps for x in (_plain(F.lit(s.event_name)), F.lit(s.order))])
    order = F.try_element_at(names, _plain(F.col("event_name")))
    exact = F.col("event_name").isin(funnel.event_names)
    return events.withColumns({
        "step_order": order,
        "step_key": F.get(funnel.key_array(), order - 1),
        "kind": F.when(exact, STEP).when(order.isNotNull(), MISSPELT).otherwise(OTHER),
    })


def misspelt_events(events: DataFrame, funnel: Funnel) -> DataFrame:
    """The rows that a rollup misses because their step name is misspelt, unchanged."""
    return with_meaning(events, funnel).filter(F.col("kind") == MISSPELT).select(events.columns)


def _behind(events: DataFrame, funnel: Funnel, tasks: int) -> DataFrame:
    """Per misspelt name: merchants whose highest rightly named step lies below the one meant, or who have none."""
    named = events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select("user_id", "event_name", "event_ts")
    # Dealt by time as well, as one merchant can have a large share of all events.
    known = with_meaning(named.repartition(tasks, "user_id", "event_ts"), funnel).filter(F.col("kind") != OTHER)
    names = known.groupBy("user_id", "event_name", "kind", "step_order").agg(F.count(F.lit(1)).alias("rows"))
    highest = F.max(F.when(F.col("kind") == STEP, F.col("step_order"))).over(Window.partitionBy("user_id"))
    behind = names.withColumn("highest", F.coalesce(highest, F.lit(0))).filter(
        (F.col("kind") == MISSPELT) & (F.col("highest") < F.col("step_order")))
    return behind.groupBy("event_name").agg(F.count(F.lit(1)).alias("merchants_behind"))


def event_log_audit(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Per event name: what the rollup takes it for, its rows and repeats, rows without id or time, merchants behind.

    ``replays`` are rows beyond the distinct ones, all columns compared and NULL equal
    to NULL.  ``merchants_behind`` counts merchants that a misspelt name leaves behind.
    The whole log counts, with no lookback.

    Rows are dealt to tasks before they are grouped.  Grouping them where they are read
    would hold all distinct rows of a file's part in memory, which can be many millions.
    """
    tasks = events.count() // ROWS + 1
    distinct = events.repartition(tasks, *events.columns).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    missing = lambda column: F.sum(F.when(F.col(column).isNull(), F.col("copies")).otherwise(0))
    names = distinct.groupBy("event_name").agg(
        F.sum("copies").alias("row_count"), F.sum(F.col("copies") - 1).alias("replays"),
        missing("user_id").alias("without_user"), missing("event_ts").alias("without_time"))
    return with_meaning(names, funnel).join(_behind(events, funnel, tasks), "event_name", "left").select(
        "event_name", "kind", "step_key", "row_count", "replays", "without_user", "without_time",
        F.coalesce("merchants_behind", F.lit(0)).alias("merchants_behind"))
