"""Projections, filters and row-wise predicates."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column by its literal name, safe for names with spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_rename(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep the given columns in order, renaming ``{old: new}`` pairs."""
    if isinstance(columns, Mapping):
        return df.select(*[q(old).alias(new) for old, new in columns.items()])
    return df.select(*[q(c) for c in columns])


def select_by_position(
    df: DataFrame, positions: Sequence[int], names: Sequence[str] | None = None
) -> DataFrame:
    """Pick columns by index and optionally name them."""
    cols = [q(df.columns[i]) for i in positions]
    if names is not None:
        cols = [c.alias(n) for c, n in zip(cols, names, strict=True)]
    return df.select(*cols)


def latest_year_column(df: DataFrame, key: str, name: str, key_alias: str | None = None) -> DataFrame:
    """Keep the key and the physically last column, renamed to ``name``.

    There is deliberately no fallback to an earlier year when the last cell
    is missing: the index is published as of its newest year.
    """
    last = df.columns[-1]
    return df.select(q(key).alias(key_alias or key), q(last).cast("double").alias(name))


UNNAMED = re.compile(r"(^Unnamed)|(^_c[0-9]+$)|(^\s*$)")


def unnamed_columns(columns: Iterable[str]) -> list[str]:
    """Names a reader gives to columns with a blank header: pandas' ``Unnamed: n``,
    Spark's ``_c<n>``, or an empty / white-space name."""
    return [c for c in columns if "Unnamed" in c or UNNAMED.search(c)]


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop the columns whose names mark them as unnamed by the reader."""
    drop = unnamed_columns(df.columns)
    return df.select(*[q(c) for c in df.columns if c not in drop])


def filter_rows(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    isin: Mapping[str, Sequence] | None = None,
    between: Mapping[str, tuple] | None = None,
) -> DataFrame:
    """Keep rows matching every condition: ``column == value``, ``column IN
    values`` and inclusive ``low <= column <= high`` bounds."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (q(c) == F.lit(v))
    for c, vs in (isin or {}).items():
        cond = cond & q(c).isin(list(vs))
    for c, (lo, hi) in (between or {}).items():
        cond = cond & q(c).between(lo, hi)
    return df.where(cond)


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows where the column is null stay."""
    return df.where(~q(column).eqNullSafe(F.lit(value)))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null."""
    return df.dropna(subset=list(subset))


def fill_missing(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace nulls in the listed (measure) columns only."""
    return df.withColumns({c: F.coalesce(q(c), F.lit(value)) for c in columns})


def highlight_category(
    df: DataFrame, column: str, keep_value: str, new_column: bool = False
) -> DataFrame:
    """Keep one category and null the others, in place or in a new column
    named after the kept value (for chart highlighting)."""
    target = keep_value if new_column else column
    return df.withColumn(target, F.when(q(column) == F.lit(keep_value), q(column)))


def flag_members(df: DataFrame, key: str, members: Sequence[str], label: str, column: str) -> DataFrame:
    """Label rows whose key is in ``members``; null otherwise."""
    return df.withColumn(column, F.when(q(key).isin(list(members)), F.lit(label)))


def mask_rows(df: DataFrame, predicate: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Null the chosen cells (all by default) of rows matching ``predicate``;
    the rows themselves stay.  A null predicate does not mask."""
    chosen = set(df.columns if columns is None else columns)
    keep = ~F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(keep, q(c)).alias(c) if c in chosen else q(c) for c in df.columns])
