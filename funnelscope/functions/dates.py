"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelscope.functions.text import strip_ws

_MICROS_PER_DAY = 86_400_000_000

# Text forms accepted as dates by ``week_bucket``: pattern guard and parse format.
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$", "MMM d yyyy"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    day = F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(day)


def monday_text(d: Column) -> Column:
    """The Monday on or before a date, as ``yyyy-MM-dd``."""
    return F.date_format(F.trunc(d, "week"), "yyyy-MM-dd")


def parse_date_text(text: Column, trimmed: bool = False) -> Column:
    """A date parsed from one of ``DATE_FORMS``; NULL for anything else.

    Pass ``trimmed=True`` for text already stripped of white space.
    """
    s = text if trimmed else strip_ws(text)
    return F.coalesce(*[
        F.when(s.rlike(pattern), F.try_to_date(s, fmt))
        for pattern, fmt in DATE_FORMS
    ])


def week_bucket(text: Column) -> Column:
    """Snap a week value to its Monday when it is a date, else keep the trimmed label."""
    d = parse_date_text(text)
    return F.when(d.isNotNull(), monday_text(d)).otherwise(strip_ws(text))
