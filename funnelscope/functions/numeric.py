"""Rounding and ratio helpers.

Two rounding rules are in use and they disagree on halves:

* the batch pipeline rounds a double half-to-even at one decimal, which is
  ``rint(x * 10) / 10`` (Spark's ``round`` is half-up on the decimal value and
  differs on some fractions);
* the dashboard rounds halves up, ``floor(x * 10 + 0.5) / 10``, so -2.25
  becomes -2.2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.  Anything
# else (``4d``, ``NaN``, ``1e1``, ``six``) is not a number for ingest purposes.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def half_even_1(x: Column) -> Column:
    """Round to one decimal, halves to even."""
    return F.rint(x * 10) / 10


def half_up_1(x: Column) -> Column:
    """Round to one decimal, halves up."""
    return F.floor(x * 10 + 0.5) / 10


def half_up_0(x: Column) -> Column:
    """Round to a whole number (bigint), halves up."""
    return F.floor(x + 0.5)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0."""
    return F.try_divide(part, whole) * 100


def rate_or_zero(part: Column, whole: Column) -> Column:
    """``part / whole * 100``, and 0 when ``whole`` is 0."""
    return F.coalesce(percent(part, whole), F.lit(0.0))


def plain_number(text: Column) -> Column:
    """Text that is a plain decimal number, as a double; otherwise NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def shown_rate(part: Column, whole: Column) -> Column:
    """Dashboard percent with one decimal, halves up: ``floor(part / whole * 1000 + 0.5) / 10``."""
    return F.floor(F.try_divide(part, whole) * 1000 + 0.5) / 10


def pipeline_rate(part: Column, whole: Column) -> Column:
    """Pipeline percent with one decimal, halves to even: ``rint(part / whole * 100 * 10) / 10``."""
    return half_even_1(percent(part, whole))
