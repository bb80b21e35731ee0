"""Text column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    col = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return col
    expr = F.when(col == F.lit(next(iter(mapping))), F.lit(mapping[next(iter(mapping))]))
    for old, new in list(mapping.items())[1:]:
        expr = expr.when(col == F.lit(old), F.lit(new))
    return expr.otherwise(col)


def null_sentinels(c: Column | str, sentinels: tuple[str, ...] = ("…", "")) -> Column:
    """Turn placeholder text (an ellipsis, empty text by default) into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(list(sentinels)), col)
