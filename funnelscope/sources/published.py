"""Results at a place that the caller names, replaced as a whole by each finished run.

Each run writes into a folder of its own under ``<place>/runs``.  When all of it is there,
one line is added to ``<place>/published``, and readers follow the latest line.  So they
see the results of one finished run or of the next, never half of one, and a run that
stops midway leaves the earlier results as they were.  Folders of earlier runs are kept;
delete them when no reader is left.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = "run string, published_at long"


def new_run(place: str) -> str:
    """A folder for the results of one run, not yet visible to readers."""
    return f"{place.rstrip('/')}/runs/{uuid.uuid4().hex}"


def publish(spark: SparkSession, place: str, run_dir: str) -> None:
    """Make a finished run's folder the one that readers see.  Writing the line is a single step."""
    lines = _lines(spark, place)
    latest = lines.agg(F.max("published_at")).first()[0] if lines is not None else None
    now = max(time.time_ns() // 1000, (latest or 0) + 1)
    line = spark.range(1).select(F.lit(run_dir.rstrip("/").rsplit("/", 1)[-1]).alias("run"), F.lit(now).alias("published_at"))
    line.coalesce(1).write.mode("append").json(f"{place.rstrip('/')}/published")


def published_dir(spark: SparkSession, place: str) -> str:
    """The folder of the latest finished run; ``FileNotFoundError`` without one."""
    lines = _lines(spark, place)
    latest = None if lines is None else lines.orderBy(F.desc("published_at"), F.desc("run")).first()
    if latest is None:
        raise FileNotFoundError(f"no finished run at {place}")
    return f"{place.rstrip('/')}/runs/{latest['run']}"


def _lines(spark: SparkSession, place: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LINE).json(f"{place.rstrip('/')}/published")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
