"""Validation: checks return a DataFrame of violations (empty means pass);
:func:`ensure_empty` turns a non-empty result into an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """A validation found violating rows."""


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "column") -> None:
    """Fail while building the plan when a requested column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown {what}: {', '.join(missing)}; available: {', '.join(df.columns)}")


def member_counts(found: DataFrame, expected: Sequence[str], base: str, member_col: str = "member") -> DataFrame:
    """``member, rows, base_rows`` for each expected member: its row count in
    ``found`` (0 when absent) and the base member's.  One aggregate over
    ``found`` computes every count; no join is needed."""
    names = list(expected) + ([] if base in expected else [base])
    col = F.col(member_col)
    counts = found.agg(*[F.count_if(col == F.lit(m)).alias(f"_{i}") for i, m in enumerate(names)])
    base_rows = F.col(f"_{names.index(base)}")
    pairs = F.array(*[F.struct(F.lit(m).alias("member"), F.col(f"_{i}").alias("rows")) for i, m in enumerate(expected)])
    return counts.select(F.explode(pairs).alias("_m"), base_rows.alias("base_rows")).select(
        F.col("_m.member").alias("member"), F.col("_m.rows").cast("long").alias("rows"), F.col("base_rows").cast("long").alias("base_rows")
    )


def missing_members(found: DataFrame, expected: Sequence[str], member_col: str = "member") -> DataFrame:
    """Expected members that no row of ``found`` carries (exact match)."""
    counts = member_counts(found, expected, expected[0], member_col)
    return counts.where(F.col("rows") == 0).select("member")


def row_count_mismatches(
    found: DataFrame, expected: Sequence[str], base: str, member_col: str = "member"
) -> DataFrame:
    """Members whose row count differs from the base member's; an absent
    member counts 0 rows.  Keys are not compared, only counts."""
    counts = member_counts(found, expected, base, member_col)
    return counts.where(F.col("rows") != F.col("base_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with ``n`` = their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def ensure_empty(violations: DataFrame, message: str, show: int = 20) -> None:
    """Raise :class:`ValidationError` listing up to ``show`` violating rows."""
    rows = violations.limit(show).collect()
    if rows:
        listed = "; ".join(str(r.asDict()) for r in rows)
        raise ValidationError(f"{message}: {listed}")
