"""Text helpers: white-space stripping, emptiness and number printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: tab, line feed, vertical
# tab, form feed, carriage return, space, the information separators U+001C to
# U+001F, next line U+0085, no-break space U+00A0, ogham space U+1680, the
# spaces U+2000 to U+200A, line and paragraph separators U+2028 and U+2029,
# narrow no-break space U+202F, medium mathematical space U+205F and
# ideographic space U+3000 (the set Python's ``str.strip`` removes).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class, for splitting and replacing runs.
WHITESPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_ws(c: Column) -> Column:
    """Remove white space (tabs, carriage returns, Unicode spaces) at both ends.

    ``btrim`` with a character set needs no regular expression per value.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column) -> Column:
    """Stripped text, or NULL when the text is NULL or only white space."""
    return F.nullif(strip_ws(c), F.lit(""))


def non_empty(c: Column) -> Column:
    """True when the cell holds text other than the empty string."""
    return c.isNotNull() & (c != "")


def one_decimal(x: Column) -> Column:
    """Print a number with exactly one decimal (apply the rounding rule first)."""
    return F.format_string("%.1f", x.cast("double"))
