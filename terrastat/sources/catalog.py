"""Landed tables by name.

A folder of landed tables holds one Parquet dataset per source, named
``<table>.parquet`` (a file or a directory of parts).  Jobs receive the
folder as an argument and read only the columns and rows they need; the
scan receives the projection and the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "countries",
    "indicator_observations",
    "disaster_records",
    "owid_panel",
    "adaptation_index",
    "economic_outlook",
    "population_prospects",
    "income_classes",
    "debt_grid",
    "mineral_production",
    "geometries",
    "temperature_series",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).countries`` reads on first use and
    hands out the same DataFrame afterwards, so one job reads each table once
    and joins can reuse it.

    ``current`` optionally names a persisted current indicator table (see
    :mod:`terrastat.sources.current_table`); jobs that need only current
    values then read it instead of reducing every landed pull again.
    """

    def __init__(self, spark: SparkSession, folder: str, current: str | None = None):
        self.spark = spark
        self.folder = folder
        self.current = current
        self._cache: dict[str, DataFrame] = {}

    def current_source(self) -> DataFrame:
        """The persisted current table when one was given, else the landed pulls."""
        if self.current is None:
            return self.indicator_observations
        if "_current" not in self._cache:
            from terrastat.sources.current_table import read_current

            self._cache["_current"] = read_current(self.spark, self.current)
        return self._cache["_current"]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder", "current"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
