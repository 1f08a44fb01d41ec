"""Uploaded exports: CSV files with arbitrary headers, every cell as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions import non_empty

# Bookkeeping columns of an upload line; they never count as content.
UPLOAD_ID_COLUMNS = ("upload_row", "upload_name")


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV exports as all-text columns, with file name and a line id.

    No type inference, no trimming and no change of case; quoted cells may
    span lines.  An empty cell reads as NULL (a quoted empty cell may read as
    empty text); every later rule treats the two alike.  ``upload_name`` is the file the line came from and
    ``upload_row`` a unique id.  Lines with no content are removed (see
    ``non_empty_lines``).
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    content = [c for c in raw.columns if c not in UPLOAD_ID_COLUMNS]
    lines = raw.select(
        F.monotonically_increasing_id().alias("upload_row"),
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("upload_name"),
        *[F.col(f"`{c}`") for c in content],
    )
    return non_empty_lines(lines)


def non_empty_lines(lines: DataFrame, id_columns=UPLOAD_ID_COLUMNS) -> DataFrame:
    """Keep lines with at least one content cell that is neither NULL nor empty.

    White space alone counts as content here; all columns pass unchanged.
    """
    content = [c for c in lines.columns if c not in id_columns]
    if not content:
        return lines.limit(0)
    has_content = reduce(lambda a, b: a | b, [non_empty(F.col(f"`{c}`")) for c in content])
    return lines.filter(has_content)
