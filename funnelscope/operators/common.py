"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns a merchant count table is grouped by, besides progress and the flag.
COUNT_DIMENSIONS = ("channel", "cohort_week", "device", "business_type", "seller_type")
WEIGHT = "weight"


def merchant_counts(merchants: DataFrame, dims=COUNT_DIMENSIONS) -> DataFrame:
    """Collapse merchant rows into weighted rows.

    One row per distinct ``(dims, steps_completed, activated)`` with ``weight``
    = the number of merchant rows (repeats count).  Every funnel, trend,
    evidence and segment figure is a weighted sum over this table, so the
    merchant table is scanned once and the only large shuffle carries at most
    one row per combination per map task (partial aggregation happens before
    the exchange, so a hot channel or week costs nothing extra).  Its size is
    bounded by the number of distinct segment combinations, not by the data.
    """
    return merchants.groupBy(*dims, "steps_completed", "activated").agg(
        F.count(F.lit(1)).alias(WEIGHT)
    )


def channels_of(counts: DataFrame, column: str = "channel", weight: str = WEIGHT) -> DataFrame:
    """Distinct cohort values of a count table.

    Written as a sum rather than ``distinct()``: Catalyst folds a
    duplicate-insensitive aggregate over another aggregate into the scan
    below, which would re-read the merchant table instead of reusing the
    count table's shuffle.
    """
    return counts.groupBy(column).agg(F.sum(weight).alias("_rows")).select(column)


def materialize(df: DataFrame, name: str = "counts") -> DataFrame:
    """Write a small, reused intermediate once to the shared folder and read it back.

    Composite results read the merchant count table many times; writing it
    once (its size is bounded by the number of segment combinations) cuts the
    lineage, so the merchant rows are scanned exactly once, a lost executor
    re-reads the table instead of recomputing the scan, and the planner sees
    the table's real (small) size.  Each call writes a new folder under the
    cluster's ``spark.checkpoint.dir``.
    """
    from funnelscope.session import new_run_dir

    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_cohorts(counts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add a zero-weight row for every cohort of ``cohorts`` missing from ``counts``.

    A channel that segment filters emptied stays in every per-channel result
    with ``n = 0`` (the dashboard shows it with rate 0 and can name it worst);
    zero weights change no sum, rate or average of the other channels.
    ``cohorts`` holds one ``channel`` column with at most one row per channel.
    """
    missing = cohorts.select("channel").join(counts.select("channel"), "channel", "left_anti")
    cols = []
    for f in counts.schema.fields:
        if f.name == "channel":
            cols.append(F.col("channel"))
        elif f.name == "steps_completed":
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        elif f.name == "activated":
            cols.append(F.lit(False).alias(f.name))
        elif f.name == WEIGHT:
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return counts.unionByName(missing.select(*cols))


def weighted(cond: Column) -> Column:
    """Sum of weights of the rows where ``cond`` holds (0 when none)."""
    return F.sum(F.when(cond, F.col(WEIGHT)).otherwise(F.lit(0)))


def first_max(items) -> Column:
    """Among ``(value, order, payload)`` items, the struct with the largest value.

    Ties go to the smallest ``order``.  Items are compared as structs
    ``(value, -order)`` inside one ``array_max`` so no shuffle or sort is needed.
    """
    return F.array_max(F.array(*[
        F.struct(v.cast("double").alias("value"), F.lit(-o).alias("neg_order"), p.alias("payload"))
        for v, o, p in items
    ]))


def scalar_struct(one_row: DataFrame) -> Column:
    """All columns of a one-row DataFrame as a struct-valued scalar subquery.

    NULL when the frame has no row.  This attaches global figures to rows
    without a join: Spark runs the subquery once and inlines its value.
    """
    return one_row.select(F.struct(*one_row.columns).alias("s")).scalar()
