"""Latest-value, newest-pull and keep-first reductions.

All of them are plain aggregates (``max`` / ``max_by`` / ``min``), so Spark
combines partial results map side before the shuffle: a hot group costs one
row per map task on the wire, never the whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.operators.columns import q


def latest(
    df: DataFrame,
    by: Sequence[str],
    date_col: str = "year",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per group, the newest non-null value of each column, chosen separately.

    ``date_col`` becomes the newest date of the group, so one result row may
    mix years.  A column that is null in every row of the group stays null.
    Rows with a null group key are dropped.
    """
    by = list(by)
    df = df.dropna(subset=by)
    measures = [c for c in (columns or df.columns) if c not in by and c != date_col]
    date = q(date_col)
    aggs = [F.max(date).alias(date_col)]
    aggs += [F.max_by(q(c), F.when(q(c).isNotNull(), date)).alias(c) for c in measures]
    return df.groupBy(*[q(b) for b in by]).agg(*aggs)


def latest_row(
    df: DataFrame, by: Sequence[str], date_col: str, columns: Sequence[str], tie: Sequence[str] = ()
) -> DataFrame:
    """Per group, the columns of the row with the greatest ``date_col``
    (rows with a null date never win).

    Without ``tie`` the date must be unique within a group; each column is
    then picked with ``max_by`` on the date, which keeps numeric payloads in
    a hash aggregate.  With ``tie``, rows sharing the newest date are
    ordered by the ``tie`` columns (greatest wins) so the pick is
    deterministic."""
    date = q(date_col)
    order = F.struct(date, *[q(t) for t in tie]) if tie else date
    picks = [F.max_by(q(c), F.when(date.isNotNull(), order)).alias(c) for c in columns]
    return df.groupBy(*[q(b) for b in by]).agg(F.max(date).alias(date_col), *picks)


def latest_as_of(
    df: DataFrame,
    by: Sequence[str],
    min_year: int,
    target_year: int,
    date_col: str = "year",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Latest value within ``[min_year, target_year]``; groups with none vanish."""
    return latest(df.where(q(date_col).between(min_year, target_year)), by, date_col, columns)


def keep_first(df: DataFrame, by: Sequence[str], ordinal: str) -> DataFrame:
    """One row per key: the one with the smallest ``ordinal``.  Null keys form
    one group (grouping treats nulls as equal)."""
    others = [c for c in df.columns if c not in by]
    w = F.min(F.struct(*[q(ordinal)] + [q(c) for c in others if c != ordinal])).alias("_w")
    return df.groupBy(*[q(b) for b in by]).agg(w).select(
        *[q(c) if c in by else F.col("_w").getField(c).alias(c) for c in df.columns]
    )


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key from the row with the greatest ``order`` tuple.

    Used to merge repeated pulls of a series: order by retrieval time and then
    pull id, so the arrival order of files plays no part.  Exact copies of a
    row collapse to one.  Text in the order or payload makes Spark sort the
    rows, which the keys' hash in front of them makes faster.
    """
    w = F.max(F.struct(*[q(c) for c in list(order) + list(payload)])).alias("_w")
    keys = [q(k) for k in keys]
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(w).select(
        *keys, *[F.col("_w").getField(c).alias(c) for c in list(payload) + list(order)]
    )
