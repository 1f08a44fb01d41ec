"""Column-expression helpers shared by the operators (all JVM-side, no UDFs)."""

from funnelscope.functions.numeric import (
    half_even_1,
    half_up_0,
    half_up_1,
    percent,
    pipeline_rate,
    plain_number,
    rate_or_zero,
    shown_rate,
)
from funnelscope.functions.text import (
    WHITESPACE,
    blank_to_null,
    non_empty,
    one_decimal,
    strip_ws,
)
from funnelscope.functions.dates import monday_text, utc_date, week_bucket

__all__ = [
    "WHITESPACE", "blank_to_null", "half_even_1", "half_up_0", "half_up_1",
    "monday_text", "non_empty", "one_decimal", "percent", "pipeline_rate",
    "plain_number", "rate_or_zero", "shown_rate", "strip_ws", "utc_date", "week_bucket",
]
