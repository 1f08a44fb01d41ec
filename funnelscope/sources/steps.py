"""The funnel definition table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from funnelscope.config import Funnel


def read_funnel(spark: SparkSession, path: str, fmt: str = "parquet") -> Funnel:
    """Load the ``funnel_steps`` table into a ``Funnel`` (size-checked)."""
    return Funnel.from_frame(spark.read.format(fmt).load(path))
