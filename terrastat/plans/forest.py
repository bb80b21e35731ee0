"""Forest area: the Congo-basin map and cover change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators.latest import keep_first, latest_row
from terrastat.operators.lookup import add_geometries, filter_countries, keep_countries
from terrastat.plans.indicators import CURRENT_SQL, FOREST, current_snapshot, current_values
from terrastat.sources.catalog import Tables

# Countries of the Congo basin, flagged on the map.
CONGO_BASIN = ("CMR", "CAF", "COD", "COG", "GAB", "GNQ")


def shapes(geometries: DataFrame) -> DataFrame:
    """Map shapes keyed by code: the header line (smallest ordinal) is dropped
    and the first shape per code kept; null codes form one group."""
    first = geometries.agg(F.min("ordinal").alias("_first"))
    body = geometries.join(F.broadcast(first), F.col("ordinal") == F.col("_first"), "left_anti")
    kept = keep_first(body.select("ordinal", "flourish_geom", "iso_code"), ["iso_code"], "ordinal")
    return kept.select("flourish_geom", "iso_code")


def forest_latest(obs: DataFrame) -> DataFrame:
    """Latest current forest share per (iso_code, country_name)."""
    cur = current_snapshot(obs, [FOREST]).where(F.col("value").isNotNull())
    return latest_row(cur, ["iso_code", "country_name"], "year", ["value"])


def forest_map(
    geometries: DataFrame, obs: DataFrame, countries: DataFrame, continent: str = "Africa",
    basin: Sequence[str] = CONGO_BASIN,
) -> DataFrame:
    """Every shape of one continent with its latest forest share; shapes
    without data stay, data without a shape is lost."""
    joined = add_geometries(forest_latest(obs), shapes(geometries))
    kept = filter_countries(joined, countries, "continent", [continent])
    flag = F.when(F.col("iso_code").isin(list(basin)), F.lit("congo_basin"))
    return kept.select("flourish_geom", "iso_code", "country_name", "year", "value", flag.alias("congo_basin"))


def cover_change(obs: DataFrame, countries: DataFrame) -> DataFrame:
    """Change in forest share between each country's first and latest year."""
    cur = keep_countries(current_values(obs, [FOREST]).where(F.col("value").isNotNull()), countries)
    agg = cur.groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max_by("value", "year").alias("last_value"),
    )
    change = F.col("last_value") - F.col("first_value")
    return agg.where(F.col("_n") >= 2).select(
        "iso_code", "first_year", "last_year", "first_value", "last_value",
        change.alias("change_points"),
        (F.try_divide(change, F.col("first_value")) * F.lit(100.0)).alias("change_pct"),
    )


# -------------------------------------------------------------------- jobs


def forest_area(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Latest forest share with its map shape for every African country with a shape."""
    t = Tables(spark, folder, current)
    return forest_map(t.geometries, t.current_source(), t.countries)


def forest_cover_change(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Change in forest share per country between its first and latest year."""
    t = Tables(spark, folder, current)
    return cover_change(t.current_source(), t.countries)


def load_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Map shapes keyed by country code, first shape per code."""
    return shapes(Tables(spark, folder).geometries)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

LOAD_GEOMETRIES_SQL = """
SELECT arg_min(flourish_geom, ordinal) AS flourish_geom, iso_code FROM geometries
WHERE ordinal > (SELECT min(ordinal) FROM geometries) GROUP BY iso_code
"""

FOREST_AREA_SQL = CURRENT_SQL + """,
f AS (SELECT iso_code, country_name, max(year) AS year, arg_max(value, year) AS value FROM current
      WHERE indicator = 'AG.LND.FRST.ZS' AND value IS NOT NULL GROUP BY iso_code, country_name),
s AS (""" + LOAD_GEOMETRIES_SQL + """)
SELECT s.flourish_geom, s.iso_code, f.country_name, f.year, f.value,
  CASE WHEN s.iso_code IN ('CMR', 'CAF', 'COD', 'COG', 'GAB', 'GNQ') THEN 'congo_basin' END AS congo_basin
FROM s LEFT JOIN f ON s.iso_code IS NOT DISTINCT FROM f.iso_code
WHERE s.iso_code IN (SELECT iso3 FROM countries WHERE continent = 'Africa')
"""

FOREST_COVER_CHANGE_SQL = CURRENT_SQL + """,
f AS (SELECT iso_code, year, value FROM current WHERE indicator = 'AG.LND.FRST.ZS' AND value IS NOT NULL
        AND iso_code IN (SELECT iso3 FROM countries))
SELECT iso_code, min(year) AS first_year, max(year) AS last_year, arg_min(value, year) AS first_value,
  arg_max(value, year) AS last_value, arg_max(value, year) - arg_min(value, year) AS change_points,
  (arg_max(value, year) - arg_min(value, year)) / nullif(arg_min(value, year), 0) * 100 AS change_pct
FROM f GROUP BY iso_code HAVING count(*) >= 2
"""
