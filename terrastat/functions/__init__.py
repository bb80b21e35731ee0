"""Column expressions.  All of them stay inside the JVM (no Python UDF)."""

from terrastat.functions.numeric import (
    parse_decimal,
    parse_number,
    parse_number_strict,
    pct_change,
    rescale,
    round_half_even,
    safe_divide,
    share_pct,
    to_integer,
    is_number_text,
)
from terrastat.functions.text import null_sentinels, recode

__all__ = [
    "parse_decimal",
    "parse_number",
    "parse_number_strict",
    "pct_change",
    "rescale",
    "round_half_even",
    "safe_divide",
    "share_pct",
    "to_integer",
    "is_number_text",
    "null_sentinels",
    "recode",
]
