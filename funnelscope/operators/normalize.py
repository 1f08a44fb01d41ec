"""Turn loosely formatted upload lines into canonical merchant rows.

An upload line holds text cells under whatever headers the export used.
Each merchant field is resolved per line from the first non-empty cell among
its header aliases; the week is snapped to its Monday when it is a date; the
progress fields are reconciled into steps completed, the failed step and the
activation flag.  Everything is one projection over the lines, so it runs
as a single map-only stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.config import Funnel
from funnelscope.functions import WHITESPACE, blank_to_null, non_empty, plain_number, strip_ws
from funnelscope.functions.dates import monday_text, parse_date_text

# Header aliases of each merchant field, tried left to right.
FIELD_ALIASES = {
    "channel": ("channel", "acquisition_channel", "source", "utm_source"),
    "business_type": ("business_type", "businesstype", "category", "vertical"),
    "seller_type": ("seller_type", "sellertype", "merchant_type", "merchant_size"),
    "device": ("device", "platform", "device_type"),
    "week": ("week", "cohort_week", "signup_week", "signup_date", "date"),
    "steps": ("steps_completed", "stepscompleted", "funnel_step_count"),
    "drop_step": ("dropped_at_step", "droppedatstep", "drop_step", "last_step_before_drop"),
    "flag": ("activated", "is_activated", "launched", "store_launched"),
    "days": ("days_to_activate", "daystoactivate", "time_to_activate", "days_to_launch"),
}

# Spellings of the activation flag (after trimming and lower-casing).
TRUE_WORDS = ("1", "true", "yes", "y", "activated")
FALSE_WORDS = ("0", "false", "no", "n")

RESOLVED_FIELDS = tuple(FIELD_ALIASES)
ID_COLUMNS = ("upload_row", "upload_name")


def header_map(columns) -> dict[str, str]:
    """Normalised header (trimmed, lower-cased) to column name; a later duplicate wins."""
    out: dict[str, str] = {}
    for c in columns:
        out[c.strip().lower()] = c
    return out


def _resolve(headers: dict[str, str], aliases) -> Column:
    cells = [blank_to_null(F.col(f"`{headers[a]}`")) for a in aliases if a in headers]
    if not cells:
        return F.lit(None).cast("string")
    return F.coalesce(*cells) if len(cells) > 1 else cells[0]


def resolve_aliases(lines: DataFrame, keep=("upload_row",)) -> DataFrame:
    """Resolve the nine merchant fields per line (trimmed text, case kept, NULL if none).

    ``keep`` names bookkeeping columns passed through unchanged.
    """
    headers = header_map([c for c in lines.columns if c not in ID_COLUMNS])
    return lines.select(
        *keep,
        *[_resolve(headers, aliases).alias(field) for field, aliases in FIELD_ALIASES.items()],
    )


def parse_flag(flag: Column) -> Column:
    """Activation flag text as true, false or NULL (case and padding ignored)."""
    return _flag_of_trimmed(strip_ws(flag))


def _flag_of_trimmed(flag: Column) -> Column:
    word = F.lower(flag)
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def _staged(lines: DataFrame, funnel: Funnel, keep=("upload_row",)) -> DataFrame:
    """Resolved fields plus everything derived from them, one projection per step.

    Each step computes a value once and the next step reads it as a column,
    so no regular expression is evaluated twice for a cell and the generated
    code stays small.  The resolved fields are already stripped.
    """
    k = float(funnel.size)
    r = resolve_aliases(lines, keep=keep)
    names = list(r.columns)
    a = r.select(
        *names,
        parse_date_text(F.col("week"), trimmed=True).alias("_week_date"),
        _flag_of_trimmed(F.col("flag")).alias("flag_b"),
        plain_number(F.col("steps")).alias("_count"),
        F.array_position(
            funnel.key_array(), F.regexp_replace(F.lower(F.col("drop_step")), f"{WHITESPACE}+", "_")
        ).alias("_position"),
        plain_number(F.col("days")).alias("_days"),
    )
    b = a.select(
        *names, "flag_b", "_week_date",
        F.coalesce(
            F.col("_count"),
            F.when(F.col("_position") > 0, F.col("_position") - 1).cast("double"),
            F.when(F.col("flag_b"), F.lit(k)),
        ).alias("_raw"),
        F.when(F.abs(F.col("_days")) < F.lit(float("inf")), F.col("_days")).alias("days_n"),
    )
    c = b.select(
        *names, "flag_b", "days_n",
        F.when(F.col("_week_date").isNotNull(), monday_text(F.col("_week_date")))
        .otherwise(F.col("week")).alias("week_n"),
        F.when(F.col("_raw").isNotNull(), F.floor(F.least(F.greatest(F.col("_raw"), F.lit(0.0)), F.lit(k))))
        .cast("int").alias("steps_n"),
    )
    steps = F.col("steps_n")
    return c.select(
        *names, "flag_b", "days_n", "week_n", "steps_n",
        F.when(steps < funnel.size, F.get(funnel.key_array(), steps)).alias("dropped_n"),
        F.when(steps.isNotNull(), F.coalesce(F.col("flag_b"), steps >= funnel.size)).alias("activated_n"),
        (F.col("channel").isNotNull() & steps.isNotNull()).alias("kept"),
    )


def normalized_lines(lines: DataFrame, funnel: Funnel) -> DataFrame:
    """Every line in canonical form, with ``kept`` telling whether it is usable.

    Steps come from a plain number (floored), else the 0-based position of the
    failed step among the step keys (lower-cased, white space to ``_``), else
    the full funnel when the flag is true; the result is clamped to 0..K.  The
    flag wins over the count for ``activated``; without a flag a line is
    activated when it completed every step.  A line without derivable steps
    gets NULL in all three and is not kept; nor is a line without a channel.
    For the ingest report, ``has_<alias>`` tells whether the line fills each
    week column present in the export.
    """
    headers = header_map([c for c in lines.columns if c not in ID_COLUMNS])
    week_aliases = [a for a in FIELD_ALIASES["week"] if a in headers]
    flags = [non_empty(F.col(f"`{headers[a]}`")).alias(f"has_{a}") for a in week_aliases]
    d = _staged(lines, funnel, keep=(*ID_COLUMNS, *flags))
    return d.select(
        "upload_row", "upload_name",
        "channel", "business_type", "seller_type", "device",
        F.col("week_n").alias("cohort_week"),
        F.col("steps_n").alias("steps_completed"),
        F.col("dropped_n").alias("dropped_at_step"),
        F.col("activated_n").alias("activated"),
        F.col("days_n").alias("days_to_activate"),
        "kept",
        *[f"has_{a}" for a in week_aliases],
    )


NORMALIZED_COLUMNS = (
    "upload_row", "channel", "business_type", "seller_type", "device", "cohort_week",
    "steps_completed", "dropped_at_step", "activated", "days_to_activate",
)


def week_buckets(lines: DataFrame) -> DataFrame:
    """Per line: the resolved week text and its Monday bucket (or trimmed label)."""
    r = resolve_aliases(lines).select(
        "upload_row", "week", parse_date_text(F.col("week"), trimmed=True).alias("_d")
    )
    return r.select(
        "upload_row", F.col("week").alias("raw_week"),
        F.when(F.col("_d").isNotNull(), monday_text(F.col("_d"))).otherwise(F.col("week")).alias("week"),
    )


def flags(lines: DataFrame) -> DataFrame:
    """Per line: the resolved activation flag text and its boolean reading."""
    return resolve_aliases(lines).select(
        "upload_row", F.col("flag").alias("raw_flag"), _flag_of_trimmed(F.col("flag")).alias("flag")
    )


def infer_progress(lines: DataFrame, funnel: Funnel) -> DataFrame:
    """Per line: steps completed, first failed step and activation derived from its fields."""
    return _staged(lines, funnel).select(
        "upload_row",
        F.col("steps_n").alias("steps_completed"),
        F.col("dropped_n").alias("dropped_at_step"),
        F.col("activated_n").alias("activated"),
    )


def normalize_export(lines: DataFrame, funnel: Funnel) -> DataFrame:
    """Canonical merchant rows of the usable lines (a channel and derivable steps)."""
    return normalized_lines(lines, funnel).filter("kept").select(*NORMALIZED_COLUMNS)


def ingest_report(lines: DataFrame, funnel: Funnel) -> DataFrame:
    """Per upload: lines total, used and skipped, and the week column it matched.

    An upload's header holds the columns with at least one non-empty cell in
    its lines.  ``week_column`` is the first week alias in that header and
    ``other_week_columns`` the competing ones, in alias order.  ``usable`` is
    false for an upload with no usable line (see ``require_usable``).
    """
    return ingest_report_of(normalized_lines(lines, funnel))


def ingest_report_of(normalized: DataFrame) -> DataFrame:
    """The ingest report from ``normalized_lines`` output (one aggregation per upload)."""
    week_aliases = [a for a in FIELD_ALIASES["week"] if f"has_{a}" in normalized.columns]
    per = normalized.groupBy("upload_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("kept")).alias("used_rows"),
        *[F.bool_or(F.col(f"has_{a}")).alias(f"has_{a}") for a in week_aliases],
    )
    found = F.filter(
        F.array(*[F.when(F.col(f"has_{a}"), F.lit(a)) for a in week_aliases]), lambda x: x.isNotNull()
    ) if week_aliases else F.array().cast("array<string>")
    return per.select(
        "upload_name", "total_rows", "used_rows",
        (F.col("total_rows") - F.col("used_rows")).alias("skipped_rows"),
        F.get(found, 0).alias("week_column"),
        F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))).alias("other_week_columns"),
        (F.col("used_rows") > 0).alias("usable"),
    )


def checked_report(report: DataFrame) -> DataFrame:
    """``report``, failing on evaluation at an upload that has no usable line."""
    failure = F.raise_error(F.concat(F.lit("upload without a usable line: "), F.col("upload_name")))
    return report.filter(F.when(F.col("usable"), F.lit(True)).otherwise(failure.cast("boolean")))


def require_usable(report: DataFrame, data: DataFrame) -> DataFrame:
    """``data`` that fails on evaluation when some upload of ``report`` has no usable line."""
    bad = report.filter(~F.col("usable")).agg(F.min("upload_name")).scalar()
    failure = F.raise_error(F.concat(F.lit("upload without a usable line: "), bad))
    return data.filter(F.when(bad.isNull(), F.lit(True)).otherwise(failure.cast("boolean")))
