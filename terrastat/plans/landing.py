"""Landing jobs that persist clean tables and quarantine bad rows.

Outputs go to new folders given by the caller; a rerun writes the same
tables again.  The current indicator table is versioned: an upsert writes a
new version from the previous one and the new pulls, and a stopped upsert
leaves the previous version current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.plans.disasters import land_records
from terrastat.plans.indicators import classify_pull_rows, current_snapshot
from terrastat.plans.outlook import bad_cells
from terrastat.sources.catalog import Tables
from terrastat.sources.sinks import write_table
from terrastat.sources.current_table import read_current, touched_series, write_series
from terrastat.streaming.indicator_snapshot import upsert
from terrastat.sources.versions import next_version, write_version


def write_current_table(spark: SparkSession, folder: str, table: str, series: Sequence[str] | None = None) -> DataFrame:
    """Build the current indicator table from every landed pull, of the given
    ``series`` only when asked, and write it as the next version of ``table``."""
    cur = current_snapshot(obs := Tables(spark, folder).indicator_observations, series)
    held = [s for s in touched_series(obs) if series is None or s in series]
    write_series(spark, cur, table, next_version(spark, table), held)
    return read_current(spark, table)


def upsert_current_table(spark: SparkSession, table: str, pulls: DataFrame) -> DataFrame:
    """Merge later pulls into the current table by key, newest pull winning,
    as the next version.  Upserting the same pulls again changes no row."""
    upsert(spark, table, pulls)
    return read_current(spark, table)


def quarantine_pulls(obs: DataFrame, quarantine: str) -> DataFrame:
    """Write distinct rows that break a rule (with ``reason``) to ``quarantine``
    and return the other landed rows unchanged."""
    tagged = classify_pull_rows(obs)
    write_table(tagged.where(F.col("reason").isNotNull()).distinct(), quarantine)
    return tagged.where(F.col("reason").isNull()).drop("reason")


def land_disaster_records(spark: SparkSession, folder: str, records: str, quarantine: str) -> DataFrame:
    """Write the clean record table (all source columns plus ``in_countries``)
    and the quarantined records with their reason, each as its table's next
    version; returns the clean table.  A rerun writes the same tables again."""
    t = Tables(spark, folder)
    good, bad = land_records(t.disaster_records, t.countries)
    write_version(spark, bad, quarantine, next_version(spark, quarantine))
    return spark.read.parquet(write_version(spark, good, records, next_version(spark, records)))


def quarantine_outlook_cells(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Write outlook cells that are neither numbers nor missing markers."""
    write_table(bad_cells(Tables(spark, folder).economic_outlook), quarantine)
    return spark.read.parquet(quarantine)
