"""The persisted current indicator table, versioned (see
:mod:`terrastat.sources.versions`).  For each series the current rows are
those of the newest committed version that has it, so writers rewrite only
the series they touch.

A version's marker names its series and its files are sorted by series: the
number of files grows with the rows and not with the number of series, and
readers skip the parts of a file without the series they want.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.versions import attempt_path, committed_series, write_version

SNAPSHOT_COLUMNS = ["iso_code", "indicator", "year", "country_name", "value", "retrieved_at", "pull_id"]

# Column metadata that marks rows as already reduced to one per key, so the
# current-table reductions pass them through instead of reducing again.
CURRENT_TAG = "terrastat.current"
SNAPSHOT_SCHEMA = (
    "iso_code string, indicator string, year int, country_name string, value double, "
    "retrieved_at timestamp_ntz, pull_id bigint"
)


def touched_series(rows: DataFrame) -> list[str | None]:
    """The series that have rows, for reading and writing only those."""
    return [r.indicator for r in rows.select("indicator").distinct().collect()]


def read_current(
    spark: SparkSession, table: str, before: int | None = None, series: Sequence[str] | None = None
) -> DataFrame:
    """The current table (as of the versions older than ``before``), for the
    given ``series`` only when asked: other series are not read at all."""
    return tag_current(read_series(spark, table, SNAPSHOT_SCHEMA, before, series).select(*SNAPSHOT_COLUMNS))


def read_series(
    spark: SparkSession, table: str, schema: str, before: int | None = None, series: Sequence[str | None] | None = None
) -> DataFrame:
    """Each series' rows from the newest committed version that has it."""
    newest: dict[str | None, str] = {}
    held: dict[str, list[str | None]] = {}
    for version, attempt, names in committed_series(spark, table):
        if before is not None and version >= before:
            continue
        path = attempt_path(table, version, attempt)
        if names is None:  # written before markers named their series
            names = touched_series(spark.read.schema(schema).parquet(path))
        held[path] = names
        newest |= dict.fromkeys(names, path)
    wanted = newest.keys() if series is None else newest.keys() & set(series)
    out = None
    for path, names in held.items():
        if not (current := [s for s in names if s in wanted and newest[s] == path]):
            continue
        part = spark.read.schema(schema).parquet(path)
        if len(current) < len(names):
            part = part.where(_is_one_of(current))
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


def _is_one_of(series: Sequence[str | None]) -> Column:
    """Rows of the given series; those without a series are one of their own."""
    known = F.col("indicator").isin([s for s in series if s is not None])
    return known | F.col("indicator").isNull() if None in series else known


def write_series(
    spark: SparkSession, rows: DataFrame, table: str, version: int, series: Sequence[str | None], source: str | None = None
) -> None:
    """Write ``rows``, all current rows of ``series``, as a version of ``table``."""
    write_version(spark, rows.sortWithinPartitions("indicator"), table, version, source, series)


def tag_current(df: DataFrame) -> DataFrame:
    """Mark a table holding one row per (iso_code, indicator, year) as current."""
    return df.withColumn("pull_id", F.col("pull_id").alias("pull_id", metadata={CURRENT_TAG: True}))


def untag_current(df: DataFrame) -> DataFrame:
    """Drop the mark, e.g. before mixing current rows with new pulls (a union
    keeps the first input's column metadata)."""
    return df.withColumn("pull_id", F.col("pull_id").alias("pull_id", metadata={}))


def is_current(df: DataFrame) -> bool:
    """True when ``df`` carries the current-table mark."""
    return "pull_id" in df.columns and bool(df.schema["pull_id"].metadata.get(CURRENT_TAG))
