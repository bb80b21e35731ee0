"""Every earlier state of the indicator table, for rebuilding past releases.

The history table holds one row per (iso_code, indicator, year) and moment of
retrieval, with the value from then on.  A row that ``begins`` a new value
carries the moment the value was replaced, so reading the history is a plain
filter.  The rows that only repeat a value stay in the table: a pull that
lands late can fall between two of them and split their period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.plans.indicators import KEY
from terrastat.runtime import new_run_folder
from terrastat.sources.catalog import Tables
from terrastat.sources.current_table import read_series, touched_series, write_series
from terrastat.sources.versions import next_version

MOMENT = ["retrieved_at", "pull_id", "value"]
HISTORY_SCHEMA = (
    "iso_code string, indicator string, year int, retrieved_at timestamp_ntz, pull_id bigint, value double, "
    "begins boolean, valid_to timestamp_ntz"
)


def with_periods(pulls: DataFrame) -> DataFrame:
    """One row per key and moment, from the pull with the greatest id, with
    ``begins`` where the value differs from the one before (null is a value)
    and ``valid_to``, the next moment at which it changes.

    Rows are shuffled once, by key, and all windows keep that partitioning; a
    key has one row per pull of its series at most.  The key's hash goes first,
    as sorting by a number takes a fraction of the time that text takes.
    """
    rows = pulls.select(*KEY, *MOMENT).repartition(*KEY).withColumn("_hash", F.xxhash64(*KEY))
    key = Window.partitionBy("_hash", *KEY)
    by_pull = key.orderBy("retrieved_at", "pull_id", "value")
    moment = F.struct("retrieved_at")
    moments = rows.withColumn("_last", ~F.lead(moment).over(by_pull).eqNullSafe(moment)).where("_last")
    forward = key.orderBy("retrieved_at")
    same = (F.row_number().over(forward) > 1) & F.lag("value").over(forward).eqNullSafe(F.col("value"))
    after = key.orderBy(F.desc("retrieved_at")).rowsBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("begins"), F.col("retrieved_at"))
    return moments.withColumn("begins", ~same).withColumn("valid_to", F.min(change).over(after)).drop("_hash", "_last")


def add_pulls(spark: SparkSession, table: str, pulls: DataFrame) -> DataFrame:
    """Add landed pulls, older or newer than those in it, to the history
    ``table`` and return the history.

    Only the series in ``pulls`` are written again, as the table's next
    version; a stopped run leaves the version before it in force, and adding
    the same pulls again changes no row.
    """
    series = touched_series(pulls)
    known = read_series(spark, table, HISTORY_SCHEMA, series=series).select(*KEY, *MOMENT)
    rows = with_periods(known.unionByName(pulls.select(*KEY, *MOMENT)))
    write_series(spark, rows, table, next_version(spark, table), series)
    return read_history(spark, table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per key and unbroken period with the same value; ``valid_to``
    is null for the value still in force."""
    rows = read_series(spark, table, HISTORY_SCHEMA).where("begins")
    return rows.select(*KEY, "value", F.col("retrieved_at").alias("valid_from"), "valid_to")


def state_at(history: DataFrame, moment: str) -> DataFrame:
    """Keys and values of the indicator table as they were at ``moment``."""
    t = F.lit(moment).cast("timestamp_ntz")
    there = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(there).select(*KEY, "value")


# -------------------------------------------------------------------- jobs


def indicator_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Adds all landed pulls to the history ``table`` (by default a new one
    under the shared folder) and returns every period of every value."""
    table = table or new_run_folder(spark, "indicator_history")
    return add_pulls(spark, table, Tables(spark, folder).indicator_observations)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

INDICATOR_HISTORY_SQL = """
WITH m AS (
  SELECT iso_code, indicator, year, retrieved_at, arg_max(struct_pack(v := value), pull_id).v AS value
  FROM indicator_observations GROUP BY ALL),
b AS (
  SELECT * FROM m WINDOW w AS (PARTITION BY iso_code, indicator, year ORDER BY retrieved_at)
  QUALIFY row_number() OVER w = 1 OR lag(value) OVER w IS DISTINCT FROM value)
SELECT iso_code, indicator, year, value, retrieved_at AS valid_from,
  lead(retrieved_at) OVER (PARTITION BY iso_code, indicator, year ORDER BY retrieved_at) AS valid_to
FROM b
"""
