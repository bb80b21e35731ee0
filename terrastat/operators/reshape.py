"""Pivot, melt and tagged union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.operators.columns import q


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    labels: Sequence,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide without aggregation.

    One output column per label (named ``str(label)`` unless ``names`` is
    given); an absent cell is null.  A cell that would receive two rows stops
    the job with an error instead of silently picking one.  The check lives
    in the same aggregate as the pivot, so the table is read once.
    """
    names = [str(x) for x in labels] if names is None else list(names)
    cols = []
    for label, name in zip(labels, names, strict=True):
        hit = q(column) == F.lit(label)
        dup = F.count_if(hit) > 1
        msg = F.concat(
            F.lit(f"pivot cell {column}={label} repeats for "),
            F.to_json(F.struct(*[q(i) for i in index])),
        )
        cols.append(F.when(dup, F.raise_error(msg)).otherwise(F.max(F.when(hit, q(value)))).alias(name))
    return df.groupBy(*[q(i) for i in index]).agg(*cols)


def melt_long(
    df: DataFrame,
    id_vars: Sequence[str],
    value_vars: Sequence[str] | None = None,
    var_name: str = "variable",
    value_name: str = "value",
    cast: str | None = "double",
) -> DataFrame:
    """Wide to long; nulls are kept (drop them explicitly if wanted).  Value
    columns are cast to one type first so mixed types cannot fail."""
    value_vars = [c for c in df.columns if c not in id_vars] if value_vars is None else list(value_vars)
    src = df.select(
        *[q(c) for c in id_vars], *[(q(c).cast(cast) if cast else q(c)).alias(c) for c in value_vars]
    )
    return src.unpivot(
        [q(c) for c in id_vars], [q(c) for c in value_vars], var_name, value_name
    )


def melt_years(
    df: DataFrame,
    id_vars: Sequence[str],
    year_columns: Mapping[str, int],
    year_name: str = "year",
    value_name: str = "value",
    cast: str | None = "double",
) -> DataFrame:
    """Melt year-named columns (``{"y1995": 1995, ...}``) into an integer year
    and a value (double unless ``cast`` says otherwise), nulls included."""
    long = melt_long(df, id_vars, list(year_columns), "_ycol", value_name, cast)
    mapping = F.create_map(*[x for k, v in year_columns.items() for x in (F.lit(k), F.lit(v))])
    return long.select(
        *[q(c) for c in id_vars], mapping[F.col("_ycol")].cast("int").alias(year_name), q(value_name)
    )


def melt_indicator_wide(df: DataFrame, names: Sequence[str] = ("iso_code", "country_name")) -> DataFrame:
    """Melt a series table laid out as two id columns followed by one column
    per year (``1960``, ``1961``, ... or ``y1960``) into ``iso_code,
    country_name, year, value``; the year is always an integer."""
    ids = df.columns[:2]
    years = {}
    for c in df.columns[2:]:
        digits = c[1:] if c[:1].isalpha() else c
        if len(digits) == 4 and digits.isdigit():
            years[c] = int(digits)
    renamed = df.select(*[q(i).alias(n) for i, n in zip(ids, names)], *[q(c) for c in years])
    return melt_years(renamed, list(names), years)


def year_columns(columns: Sequence[str], prefix: str = "y") -> dict[str, int]:
    """``{"y1995": 1995, ...}`` for columns named by a prefix and four digits."""
    out = {}
    for c in columns:
        rest = c[len(prefix):] if c.startswith(prefix) else None
        if rest is not None and len(rest) == 4 and rest.isdigit():
            out[c] = int(rest)
    return out


def union_tagged(frames: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Append tables by column name, tagging each with its key; duplicates stay."""
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_tagged needs at least one table")
    return out
