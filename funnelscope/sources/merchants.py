"""The merchant table: one row per merchant, the input of every analytic."""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERCHANT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("business_type", T.StringType()),
    T.StructField("seller_type", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("cohort_week", T.StringType()),
    T.StructField("steps_completed", T.IntegerType()),
    T.StructField("dropped_at_step", T.StringType()),
    T.StructField("activated", T.BooleanType()),
    T.StructField("days_to_activate", T.DoubleType()),
])
MERCHANT_COLUMNS = [f.name for f in MERCHANT_SCHEMA.fields]

# CSV options that make a write/read pair lossless: NULL is written as the
# marker \N (so empty text stays distinct from NULL; a text cell holding exactly
# \N would read back as NULL), white space is kept and quoted cells may contain
# separators, quotes and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Environment setting consulted by ``load_merchants`` when no source is given.
SOURCE_ENV = "FUNNELSCOPE_MERCHANT_SOURCE"


def _as_flag(c: Column, dtype: T.DataType) -> Column:
    """The activation flag as a boolean: 1, and as text also ``true`` in any case, is true."""
    if isinstance(dtype, T.BooleanType):
        return c
    if isinstance(dtype, T.StringType):
        return F.lower(F.trim(c)).isin("1", "true")
    return c == 1


def canonical_merchants(df: DataFrame, keep=()) -> DataFrame:
    """Select and cast the canonical merchant columns by name.

    ``activated`` becomes true when it is 1 and false otherwise; a date
    ``cohort_week`` is rendered as ``yyyy-MM-dd`` text.  Extra columns (such as
    ``last_completed_step``) are dropped unless named in ``keep``; text is
    neither trimmed nor re-cased.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in MERCHANT_SCHEMA.fields:
        name = field.name
        if name not in types:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
        elif name == "activated":
            cols.append(F.coalesce(_as_flag(F.col(name), types[name]), F.lit(False)).alias(name))
        elif name == "cohort_week" and isinstance(types[name], (T.DateType, T.TimestampType)):
            cols.append(F.date_format(F.col(name), "yyyy-MM-dd").alias(name))
        else:
            cols.append(F.col(name).cast(field.dataType).alias(name))
    return df.select(*keep, *cols)


def read_merchants_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a merchant table stored in any Spark format and make it canonical."""
    return canonical_merchants(spark.read.format(fmt).load(path))


def read_merchants_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed merchant CSV export (every column as text) and make it canonical.

    NULL is read as ``sinks.write_table_csv`` writes it; an empty number is NULL too.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", True).csv(path)
    numbers = [f.name for f in MERCHANT_SCHEMA.fields if f.name in raw.columns and f.name in ("steps_completed", "days_to_activate")]
    raw = raw.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in numbers})
    return canonical_merchants(raw)


def load_merchants(
    spark: SparkSession,
    source: str | None,
    *,
    merchants_path: str,
    events_path: str,
    funnel,
    as_of: date,
    merchants_format: str = "parquet",
    events_format: str = "parquet",
    events_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pick the merchant source and return the canonical merchant table.

    The source is the argument when given, else the ``FUNNELSCOPE_MERCHANT_SOURCE``
    environment setting, else ``csv``.  ``csv`` reads the exported merchant
    table; ``warehouse`` rolls the raw event log up in Spark (see
    ``operators.rollup.events_to_merchants``) so every warehouse gets one
    behaviour; ``events_format`` and ``events_options`` say how to read it.  Any
    other name raises ``ValueError``.
    """
    from funnelscope.operators.rollup import events_to_merchants
    from funnelscope.sources.events import read_events

    chosen = (source or os.environ.get(SOURCE_ENV) or "csv").strip().lower()
    if chosen == "csv":
        if merchants_format == "csv":
            return read_merchants_csv(spark, merchants_path)
        return read_merchants_table(spark, merchants_path, merchants_format)
    if chosen == "warehouse":
        merchants = events_to_merchants(read_events(spark, events_path, events_format, events_options), funnel, as_of)
        return canonical_merchants(merchants)
    raise ValueError(f"unknown merchant source {chosen!r}; use 'csv' or 'warehouse'")
