"""Population projections: growth from 2022 to 2050.

Projections list countries and aggregates (numeric codes 900 and up); the
country dimension's numeric codes decide what is a country.  The year pivot
refuses to pick between two values for one cell: the duplicate check runs in
the pivot's own aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numeric import pct_change, round_half_even
from terrastat.functions.text import recode
from terrastat.operators.checks import duplicate_keys
from terrastat.operators.columns import q
from terrastat.operators.lookup import keep_countries, resolve_names
from terrastat.operators.ranking import top_k
from terrastat.operators.reshape import pivot_wide
from terrastat.sources.archives import read_zip_csv
from terrastat.sources.catalog import Tables

# Location names shortened for the chart, as published.
LOCATION_ALIASES = {
    "China, Hong Kong SAR": "Hong Kong",
    "China, Taiwan Province of China": "Taiwan",
    "China, Macao SAR": "Macao",
}


# The archive member that holds the projections, and its columns with their names and types here.
PROSPECTS_MEMBER = "WPP2022_Demographic_Indicators_Medium.csv"
PROSPECTS_COLUMNS = {
    "LocID": ("loc_id", "int"),
    "Location": ("location", "string"),
    "ISO3_code": ("iso3_code", "string"),
    "Variant": ("variant", "string"),
    "Time": ("time", "int"),
    "TPopulation1Jan": ("tpopulation1jan", "double"),
    "TPopulation1July": ("tpopulation1july", "double"),
    "PopGrowthRate": ("pop_growth_rate", "double"),
}


def read_prospects_archive(
    spark: SparkSession, path: str, member: str = PROSPECTS_MEMBER, glob: str = "*.zip"
) -> DataFrame:
    """Population projections from the CSV member of the landed archives, as a
    typed table: one row per line, populations in thousands, empty fields null.
    Columns are found by their header.  An archive without the member stops
    the job, and so does text where a number should stand."""
    rows = read_zip_csv(spark, path, list(PROSPECTS_COLUMNS), [member], glob=glob, require_members=True)
    cells = [F.nullif(q(source), F.lit("")).cast(kind).alias(name) for source, (name, kind) in PROSPECTS_COLUMNS.items()]
    return rows.select(*cells)


def growth_table(
    prospects: DataFrame, countries: DataFrame, variant: str = "Medium", start: int = 2022, end: int = 2050
) -> DataFrame:
    """``Location, <start>, <end>, change`` per country location."""
    rows = prospects.where((F.col("variant") == variant) & F.col("time").isin(start, end))
    rows = keep_countries(rows, countries, key="loc_id", by="iso_numeric")
    rows = rows.select(recode("location", LOCATION_ALIASES).alias("Location"), "time", "tpopulation1jan")
    wide = pivot_wide(rows, ["Location"], "time", "tpopulation1jan", [start, end])
    return wide.select("Location", str(start), str(end), pct_change(F.col(str(start)), F.col(str(end))).alias("change"))


def fastest_growing(growth: DataFrame, countries: DataFrame, k: int = 20, start: int = 2022, end: int = 2050) -> DataFrame:
    """The k fastest-growing locations with whole millions and short names."""
    top = top_k(growth, "change", k, tie=["Location"])
    res = resolve_names(top.select("Location"), countries, "Location")
    named = top.join(res.select(F.col("name").alias("Location"), "iso_code", "name_short"), "Location", "left")
    out = named.select(
        F.when(F.col("iso_code") == "not found", F.lit("not found")).otherwise(F.col("name_short")).alias("Location"),
        str(start),
        str(end),
        "change",
        round_half_even(F.col(str(start)) / F.lit(1000.0)).cast("long").alias(f"pop_{start}"),
        round_half_even(F.col(str(end)) / F.lit(1000.0)).cast("long").alias(f"pop_{end}"),
    )
    return out.orderBy(F.col("change").desc_nulls_last(), F.col("Location").asc_nulls_last())


def growth_by_continent(prospects: DataFrame, countries: DataFrame, variant: str = "Medium", start: int = 2022, end: int = 2050) -> DataFrame:
    """Summed projected population per continent in two years, and the change."""
    rows = prospects.where((F.col("variant") == variant) & F.col("time").isin(start, end))
    dim = countries.select(F.col("iso_numeric").alias("loc_id"), "continent")
    rows = rows.join(dim, "loc_id")
    agg = rows.groupBy("continent").agg(
        F.sum(F.when(F.col("time") == start, F.col("tpopulation1jan"))).alias("pop_2022"),
        F.sum(F.when(F.col("time") == end, F.col("tpopulation1jan"))).alias("pop_2050"),
        F.count_distinct("loc_id").alias("countries"),
    )
    return agg.select("continent", "pop_2022", "pop_2050", pct_change("pop_2022", "pop_2050").alias("change"), "countries")


def pivot_duplicates(prospects: DataFrame, variant: str = "Medium") -> DataFrame:
    """(location, time) cells that more than one projection row would fill."""
    rows = prospects.where(F.col("variant") == variant)
    return duplicate_keys(rows, ["location", "time"]).select("location", "time", F.col("n").cast("long").alias("n"))


# -------------------------------------------------------------------- jobs


def prepare_population_growth(spark: SparkSession, folder: str, variant: str = "Medium") -> DataFrame:
    """Projected population in 2022 and 2050 and percent change per country."""
    t = Tables(spark, folder)
    return growth_table(t.population_prospects, t.countries, variant)


def population_growth_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 countries with the fastest projected growth from 2022 to 2050."""
    t = Tables(spark, folder)
    return fastest_growing(growth_table(t.population_prospects, t.countries), t.countries, k)


def population_growth_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Projected population in 2022 and 2050 and percent change per continent."""
    t = Tables(spark, folder)
    return growth_by_continent(t.population_prospects, t.countries)


def population_pivot_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Location and year cells that would receive more than one value."""
    return pivot_duplicates(Tables(spark, folder).population_prospects)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

_GROWTH = """
WITH r AS (
  SELECT CASE location WHEN 'China, Hong Kong SAR' THEN 'Hong Kong'
           WHEN 'China, Taiwan Province of China' THEN 'Taiwan'
           WHEN 'China, Macao SAR' THEN 'Macao' ELSE location END AS Location, time, tpopulation1jan
  FROM population_prospects
  WHERE variant = 'Medium' AND time IN (2022, 2050) AND loc_id IN (SELECT iso_numeric FROM countries)),
g AS (
  SELECT Location, max(CASE WHEN time = 2022 THEN tpopulation1jan END) AS "2022",
    max(CASE WHEN time = 2050 THEN tpopulation1jan END) AS "2050"
  FROM r GROUP BY Location)
"""

PREPARE_POPULATION_GROWTH_SQL = _GROWTH + """
SELECT Location, "2022", "2050", ("2050" - "2022") / nullif("2022", 0) * 100 AS change FROM g
"""

POPULATION_GROWTH_BY_CONTINENT_SQL = """
WITH r AS (SELECT c.continent, p.loc_id, p.time, p.tpopulation1jan FROM population_prospects p
           JOIN countries c ON c.iso_numeric = p.loc_id
           WHERE p.variant = 'Medium' AND p.time IN (2022, 2050))
SELECT continent, sum(CASE WHEN time = 2022 THEN tpopulation1jan END) AS pop_2022,
  sum(CASE WHEN time = 2050 THEN tpopulation1jan END) AS pop_2050,
  (pop_2050 - pop_2022) / nullif(pop_2022, 0) * 100 AS change, count(DISTINCT loc_id)::BIGINT AS countries
FROM r GROUP BY continent
"""

POPULATION_PIVOT_DUPLICATES_SQL = """
SELECT location, time, count(*)::BIGINT AS n FROM population_prospects WHERE variant = 'Medium'
GROUP BY location, time HAVING count(*) > 1
"""
