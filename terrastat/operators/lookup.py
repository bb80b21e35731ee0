"""Lookups, country attributes and name resolution.

Dimension tables (countries, income classes, debt ratings) are small and do
not grow with the facts.  No join here carries a hint: Spark broadcasts a side
whose known size is below ``spark.sql.autoBroadcastJoinThreshold`` and
shuffles both sides otherwise, so building a plan starts no job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.operators.checks import require_columns
from terrastat.operators.columns import q

NOT_FOUND = "not found"

def lookup(
    df: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    value: str,
    out: str | None = None,
    order_by: str | None = None,
) -> DataFrame:
    """Add (or overwrite) one column by key; unmatched keys give null and rows
    never multiply.

    ``right`` must be unique on ``right_key`` unless ``order_by`` is given, in
    which case the row with the greatest ``order_by`` wins per key.
    """
    out = out or value
    if order_by is None:
        side = right.select(q(right_key).alias("_lk"), q(value).alias("_lv"))
    else:
        side = right.groupBy(q(right_key).alias("_lk")).agg(F.max_by(q(value), q(order_by)).alias("_lv"))
    joined = df.join(side, q(left_key) == F.col("_lk"), "left")
    cols = [q(c) for c in df.columns if c != out]
    return joined.select(*cols, F.col("_lv").alias(out))


def keep_countries(df: DataFrame, countries: DataFrame, key: str = "iso_code", by: str = "iso3") -> DataFrame:
    """Keep rows whose ``key`` is a country of the dimension (by ISO3 or ISO
    numeric).  A semi join never multiplies rows, so the dimension needs no
    de-duplication."""
    dim = countries.select(q(by).alias("_ck"))
    return df.join(dim, q(key) == F.col("_ck"), "left_semi")


def filter_countries(
    df: DataFrame,
    countries: DataFrame,
    by: str = "continent",
    values: Sequence[str] = ("Africa",),
    key: str = "iso_code",
) -> DataFrame:
    """Keep rows whose country has ``by`` in ``values``; the attribute itself is
    not added, and the caller's own columns are untouched."""
    require_columns(countries, [by], what="country attribute")
    dim = countries.where(q(by).isin(list(values))).select(F.col("iso3").alias("_ck"))
    return df.join(dim, q(key) == F.col("_ck"), "left_semi")


def country_attribute(
    df: DataFrame,
    countries: DataFrame,
    attr: str,
    key: str = "iso_code",
    out: str | None = None,
    not_found: str | None = None,
) -> DataFrame:
    """ISO3 code to a dimension attribute (``name_short``, ``continent``, ...).

    Codes absent from the dimension give ``not_found`` (null by default); a
    code that is present keeps its attribute even when that is null.
    """
    require_columns(countries, [attr], what="country attribute")
    out = out or attr
    dim = countries.select(F.col("iso3").alias("_ck"), q(attr).alias("_cv"))
    joined = df.join(dim, q(key) == F.col("_ck"), "left")
    val = F.col("_cv") if not_found is None else F.when(F.col("_ck").isNull(), F.lit(not_found)).otherwise(F.col("_cv"))
    return joined.select(*[q(c) for c in df.columns if c != out], val.alias(out))


def resolve_names(names: DataFrame, countries: DataFrame, name_col: str = "name") -> DataFrame:
    """Resolve distinct free-text names to ISO3 codes with the dimension's patterns.

    A country matches a name when its ``name_regex`` is found anywhere in the
    name, ignoring case.  Of several matches the one whose ``name_short``
    equals the trimmed name (ignoring case) wins, else the smallest ISO3.  No
    match gives ``'not found'`` and a null ``name_short``.

    Only distinct names meet the patterns: the names are de-duplicated with a
    partial aggregate, matched against the broadcast dimension, and reduced to
    one winner per name without another shuffle (the match keeps the
    partitioning by name).
    Returns ``name, iso_code, name_short``.
    """
    distinct = names.select(q(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    pats = countries.select(
        F.col("iso3").alias("_iso"),
        F.col("name_short").alias("_short"),
        F.concat(F.lit("(?iu)"), F.col("name_regex")).alias("_rx"),
    )
    matched = distinct.join(pats, F.regexp_like(F.col("name"), F.col("_rx")), "left")
    exact = F.upper(F.trim(F.col("name"))) == F.upper(F.col("_short"))
    cand = F.when(F.col("_iso").isNotNull(), F.struct((~exact).alias("not_exact"), F.col("_iso").alias("iso"), F.col("_short").alias("short")))
    best = matched.groupBy("name").agg(F.min(cand).alias("_w"))
    return best.select(
        "name",
        F.coalesce(F.col("_w.iso"), F.lit(NOT_FOUND)).alias("iso_code"),
        F.col("_w.short").alias("name_short"),
    )


def attach_resolved(
    df: DataFrame, countries: DataFrame, name_col: str, out: str = "iso_code", short: str | None = None
) -> DataFrame:
    """Add the resolved ISO3 code (and optionally the short name) of ``name_col``."""
    res = resolve_names(df.select(q(name_col)), countries, name_col)
    side = res.select(F.col("name").alias("_rn"), F.col("iso_code").alias("_ri"), F.col("name_short").alias("_rs"))
    joined = df.join(side, q(name_col).eqNullSafe(F.col("_rn")), "left")
    keep = [q(c) for c in df.columns if c not in (out, short)]
    extra = [F.coalesce(F.col("_ri"), F.lit(NOT_FOUND)).alias(out)]
    if short:
        extra.append(F.col("_rs").alias(short))
    return joined.select(*keep, *extra)


def per_capita(
    df: DataFrame,
    target: str,
    population: DataFrame,
    key: str = "iso_code",
    new_column: bool = True,
    percent: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Divide ``target`` by the entity's latest population (``population`` is
    a table of ``iso_code, population``, one row per code), optionally x 100.

    The result goes to ``<target>_per_capita`` (or ``out``), or replaces
    ``target``.  The caller's own ``population`` column, if any, is kept.
    Null when the population is null or 0.
    """
    side = population.select(F.col("iso_code").alias("_pk"), F.col("population").alias("_pop"))
    joined = df.join(side, q(key) == F.col("_pk"), "left")
    ratio = F.try_divide(q(target).cast("double"), F.col("_pop"))
    if percent:
        ratio = ratio * F.lit(100.0)
    name = out or (f"{target}_per_capita" if new_column else target)
    return joined.select(*[q(c) for c in df.columns if c != name], ratio.alias(name))


def add_income_level(df: DataFrame, levels: DataFrame, key: str = "iso_code") -> DataFrame:
    """Adds ``income_level`` from a table of ``iso_code, income_level``."""
    return lookup(df, levels, key, "iso_code", "income_level", order_by="income_level")


def add_population(df: DataFrame, population: DataFrame, key: str = "iso_code") -> DataFrame:
    """Adds the entity's latest ``population`` (``iso_code, population``),
    whatever the year of the row."""
    return lookup(df, population, key, "iso_code", "population")


def add_gdp(df: DataFrame, gdp: DataFrame, key: str = "iso_code", out: str = "gdp") -> DataFrame:
    """Adds a GDP value (``iso_code, value``) as ``out`` (``gdp`` or ``gdp_per_capita``)."""
    return lookup(df, gdp, key, "iso_code", "value", out=out)


def add_debt_distress(df: DataFrame, ratings: DataFrame, key: str = "iso_code") -> DataFrame:
    """Adds ``debt_distress`` from a table of ``iso_code, debt_distress``.  The
    caller's key column may have any name; the ratings keep ``iso_code``."""
    return lookup(df, ratings, key, "iso_code", "debt_distress")


def join_indices(base: DataFrame, others: dict[str, DataFrame], key: str) -> DataFrame:
    """Left-join many one-measure tables (``key, <measure>``) onto ``base``.

    The measures are stacked into one long table and pivoted once, so there is
    one join and one shuffle however many measures there are.
    """
    if not others:
        return base
    long = None
    for name, frame in others.items():
        part = frame.select(q(key).alias("_k"), F.lit(name).alias("_m"), q(name).cast("double").alias("_v"))
        long = part if long is None else long.unionByName(part)
    wide = long.groupBy("_k").agg(*[F.max(F.when(F.col("_m") == F.lit(n), F.col("_v"))).alias(n) for n in others])
    joined = base.join(wide, q(key).eqNullSafe(F.col("_k")), "left")
    return joined.select(*[q(c) for c in base.columns], *[F.col(n) for n in others])


def merge_measures(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join of two aggregates on shared keys; null keys match each other."""
    cond = None
    for k in on:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    rest = [b[c] for c in b.columns if c not in on]
    return a.join(b, cond, "inner").select(*[a[c] for c in a.columns], *rest)


def add_geometries(df: DataFrame, shapes: DataFrame, key: str = "iso_code", shape_key: str = "iso_code") -> DataFrame:
    """Keep every shape and attach the data row of the same code; data rows
    without a shape are lost.  Null codes match each other."""
    data = df.select(*[q(c).alias("_d_" + c) for c in df.columns])
    joined = shapes.join(data, q(shape_key).eqNullSafe(F.col("_d_" + key)), "left")
    cols = [q(c) for c in shapes.columns] + [F.col("_d_" + c).alias(c) for c in df.columns if c != key]
    return joined.select(*cols)


def eq_null_safe_all(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
