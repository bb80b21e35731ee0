"""Versioned tables: every write is a new folder, nothing is deleted.

A version is written as ``<table>/v=<number>/a=<attempt id>``; once that
write has committed, a one-row marker ``<table>/_commits/v=<number>/a=<attempt
id>`` is written.  Readers take the greatest version with a marker, and any
marked attempt of it (a replayed micro-batch writes a new attempt with the
same content, so attempts of one version are interchangeable).  A write that
was stopped leaves an unmarked attempt that no reader sees.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.sinks import write_table

MARKER = re.compile(r"/_commits/v=([0-9]{12})/a=([0-9a-f]{32})/")


MARKER_SCHEMA = "version long, attempt string, source string, series array<string>"


def _marker_root(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def attempt_path(table: str, version: int, attempt: str) -> str:
    return f"{table.rstrip('/')}/v={version:012d}/a={attempt}"


def committed(spark: SparkSession, table: str) -> dict[int, str]:
    """``{version: attempt}`` of every committed version of ``table``."""
    try:
        files = spark.read.parquet(_marker_root(table)).inputFiles()
    except AnalysisException:
        return {}
    out: dict[int, str] = {}
    for f in files:
        m = MARKER.search(f)
        if m:
            out.setdefault(int(m.group(1)), m.group(2))
    return out


def has_source(spark: SparkSession, table: str, source: str) -> bool:
    """Whether a committed version was made from ``source``."""
    if not committed(spark, table):
        return False
    return not spark.read.schema(MARKER_SCHEMA).parquet(_marker_root(table)).where(F.col("source") == source).isEmpty()


def committed_series(spark: SparkSession, table: str) -> list[tuple[int, str, list[str | None] | None]]:
    """Version, attempt and series of every committed version, oldest first."""
    if not (marks := committed(spark, table)):
        return []
    found = spark.read.schema(MARKER_SCHEMA).parquet(_marker_root(table)).select("version", "attempt", "series").collect()
    return sorted((tuple(r) for r in found if marks.get(r.version) == r.attempt), key=lambda r: r[0])


def next_version(spark: SparkSession, table: str) -> int:
    """The number after the newest committed version, 0 for a new table."""
    versions = committed_versions(spark, table)
    return versions[-1] + 1 if versions else 0


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(committed(spark, table))


def write_version(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    version: int,
    source: str | None = None,
    series: Sequence[str | None] | None = None,
) -> str:
    """Write ``df`` as a new attempt of ``version`` and mark it committed.
    The marker keeps ``source``, which names what the version was made from,
    and the ``series`` it holds, for tables whose versions hold only some."""
    attempt = uuid.uuid4().hex
    path = attempt_path(table, version, attempt)
    write_table(df, path)
    marker = spark.createDataFrame([(version, attempt, source, None if series is None else list(series))], MARKER_SCHEMA)
    write_table(marker.coalesce(1), f"{_marker_root(table)}/v={version:012d}/a={attempt}")
    return path


def _read(spark: SparkSession, table: str, version: int | None, schema: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    attempt = committed(spark, table)[version]
    return spark.read.schema(schema).parquet(attempt_path(table, version, attempt))


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest committed version, or an empty table of ``schema``."""
    versions = committed_versions(spark, table)
    return _read(spark, table, versions[-1] if versions else None, schema)


def read_before(spark: SparkSession, table: str, version: int, schema: str) -> DataFrame:
    """The newest committed version older than ``version`` (the state a
    replayed batch starts from), or an empty table."""
    older = [v for v in committed_versions(spark, table) if v < version]
    return _read(spark, table, older[-1] if older else None, schema)
