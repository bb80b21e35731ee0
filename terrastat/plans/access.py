"""Electricity and clean-cooking access (the access chart) and country profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numeric import round_half_even
from terrastat.operators.lookup import keep_countries
from terrastat.plans.indicators import (
    COOKING,
    ELECTRICITY,
    FOREST,
    POPULATION,
    POPULATION_SQL,
    current_values,
    latest_values,
    trend_slopes,
)
from terrastat.plans.names import debt_distress, income_levels
from terrastat.plans.outlook import (
    GDP,
    GDP_PER_CAPITA,
    OUTLOOK_LONG_PARITY_SQL,
    OUTLOOK_LONG_SQL,
    outlook_latest,
    outlook_latest_wide,
    outlook_long,
)
from terrastat.sources.catalog import Tables


def latest_wide(current: DataFrame, series: dict[str, str]) -> DataFrame:
    """Latest non-null current value of a few series side by side per code
    (``{column: code}``), in one aggregate over the current table; the years
    may differ.  The current table holds one row per code, series and year,
    so the newest year of a series is unique."""
    known = current.where(F.col("value").isNotNull() & F.col("indicator").isin(list(series.values())))
    cols = [
        F.max_by("value", F.when(F.col("indicator") == code, F.col("year"))).alias(name) for name, code in series.items()
    ]
    return known.groupBy("iso_code").agg(*cols)


def access_table(
    obs: DataFrame, countries: DataFrame, gdp_per_capita: DataFrame, round_cooking: bool = True
) -> DataFrame:
    """Latest electricity and cooking access per country with name, continent,
    GDP per person and population; shares and GDP rounded to 2 places.

    Access shares and population come from one pass over the pulls: one
    current-table reduction and one latest-value reduction for the three
    series together."""
    series = {"cooking": COOKING, "electricity": ELECTRICITY, "population": POPULATION}
    wide = latest_wide(current_values(obs, list(series.values())), series)
    wide = keep_countries(wide.where(F.col("cooking").isNotNull() | F.col("electricity").isNotNull()), countries)
    dim = countries.select(F.col("iso3").alias("iso_code"), F.col("name_short").alias("country_name"), "continent")
    gdp = gdp_per_capita.select("iso_code", F.col("value").alias("gdp_per_capita"))
    rows = wide.join(dim, "iso_code", "left").join(gdp, "iso_code", "left")
    cooking = round_half_even("cooking", 2) if round_cooking else F.col("cooking")
    return rows.select(
        "iso_code",
        cooking.alias("cooking"),
        round_half_even("electricity", 2).alias("electricity"),
        "country_name",
        "continent",
        round_half_even("gdp_per_capita", 2).alias("gdp_per_capita"),
        "population",
        round_half_even(F.col("population") / F.lit(1e6), 2).alias("population_annotation"),
    )


def profile_table(
    obs: DataFrame, countries: DataFrame, outlook: DataFrame, income: DataFrame, grid: DataFrame
) -> DataFrame:
    """One row per country with its latest population, forest, access shares,
    GDP, income group and debt risk (null where a source has nothing)."""
    series = {"population": POPULATION, "forest": FOREST, "electricity": ELECTRICITY, "cooking": COOKING}
    wide = latest_wide(current_values(obs, list(series.values())), series)
    long = outlook_long(outlook, subjects=[GDP, GDP_PER_CAPITA], years=(2018, 2022))
    gdp = outlook_latest_wide(long, {"gdp": (GDP, 1e9), "gdp_per_capita": (GDP_PER_CAPITA, 1.0)})
    inc = income_levels(income).groupBy("iso_code").agg(F.max("income_level").alias("income_level"))
    debt = debt_distress(grid, countries)
    base = countries.select(F.col("iso3").alias("iso_code"), "name_short", "continent")
    out = base.join(wide, "iso_code", "left").join(gdp, "iso_code", "left").join(inc, "iso_code", "left").join(debt, "iso_code", "left")
    return out.select(
        F.col("iso_code").alias("iso3"), "name_short", "continent", "population", "forest", "electricity",
        "cooking", "gdp", "gdp_per_capita", "income_level", "debt_distress",
    )


def access_by_income(obs: DataFrame, countries: DataFrame, income: DataFrame) -> DataFrame:
    """Population-weighted electricity and clean-cooking access per income
    group, over countries with a latest population; a share counts only
    where the country has that series."""
    series = {"population": POPULATION, "electricity": ELECTRICITY, "cooking": COOKING}
    wide = keep_countries(latest_wide(current_values(obs, list(series.values())), series), countries)
    wide = wide.where(F.col("population").isNotNull())
    inc = income_levels(income).groupBy("iso_code").agg(F.max("income_level").alias("income_level"))
    rows = wide.join(inc, "iso_code", "left").withColumn("income_level", F.coalesce("income_level", F.lit("Unclassified")))

    def weighted(share: str) -> Column:
        num = F.sum(F.col(share) * F.col("population"))
        den = F.sum(F.when(F.col(share).isNotNull(), F.col("population")))
        return F.try_divide(num, den)

    return rows.groupBy("income_level").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("population").alias("population"),
        weighted("electricity").alias("electricity"),
        weighted("cooking").alias("cooking"),
    )


SERVICES = {ELECTRICITY: "electricity", COOKING: "cooking"}


def access_outlook(
    current: DataFrame, countries: DataFrame, prospects: DataFrame, target: int = 2030, last_year: int = 2100
) -> DataFrame:
    """Access in the ``target`` year on a straight line through the latest
    value with the slope of the trend since 2000, and the first year up to
    ``last_year`` in which that line reaches everyone."""
    known = latest_values(current).withColumnsRenamed({"year": "latest_year", "value": "latest_access"})
    rows = trend_slopes(current, countries).select("iso_code", "indicator", "slope").join(known, ["iso_code", "indicator"])
    people = prospects.where((F.col("variant") == "Medium") & (F.col("time") == target)).groupBy("loc_id").agg(
        (F.max("tpopulation1jan") * F.lit(1000.0)).alias("_people")
    )
    codes = countries.select(F.col("iso3").alias("iso_code"), F.col("iso_numeric").alias("loc_id"))
    rows = rows.join(codes.join(people, "loc_id").select("iso_code", "_people"), "iso_code", "left")

    def line(year: Column) -> Column:
        return F.col("latest_access") + F.col("slope") * (year - F.col("latest_year"))

    service = F.create_map(*[F.lit(x) for pair in SERVICES.items() for x in pair])[F.col("indicator")]
    access = F.greatest(F.lit(0.0), F.least(F.lit(100.0), line(F.lit(target))))
    reached = F.filter(F.sequence("latest_year", F.lit(last_year)), lambda year: line(year) >= 100)
    return rows.select(
        "iso_code", service.alias("service"), "latest_year", "latest_access", "slope", access.alias(f"access_{target}"),
        F.get(reached, F.lit(0)).alias("universal_year"), F.col("_people").alias(f"population_{target}"),
        (F.col("_people") * (F.lit(100.0) - access) / F.lit(100.0)).alias(f"without_access_{target}"),
    )


# -------------------------------------------------------------------- jobs


def electricity_cooking(
    spark: SparkSession, folder: str, min_year: int = 2018, target_year: int = 2022, current: str | None = None
) -> DataFrame:
    """Latest electricity and clean-cooking access per country with GDP per person and population."""
    t = Tables(spark, folder, current)
    long = outlook_long(t.economic_outlook, subjects=[GDP_PER_CAPITA], years=(min_year, target_year))
    gdppc = outlook_latest(long, GDP_PER_CAPITA, min_year, target_year)
    return access_table(t.current_source(), t.countries, gdppc)


def electricity_cooking_parity(
    spark: SparkSession, folder: str, min_year: int = 2018, target_year: int = 2022, current: str | None = None
) -> DataFrame:
    """The access table as originally published: cooking unrounded and outlook
    numbers read with hyphens stripped."""
    t = Tables(spark, folder, current)
    long = outlook_long(t.economic_outlook, strip_hyphens=True, subjects=[GDP_PER_CAPITA], years=(min_year, target_year))
    gdppc = outlook_latest(long, GDP_PER_CAPITA, min_year, target_year)
    return access_table(t.current_source(), t.countries, gdppc, round_cooking=False)


def access_by_income_group(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Population-weighted electricity and clean-cooking access per income group."""
    t = Tables(spark, folder, current)
    return access_by_income(t.current_source(), t.countries, t.income_classes)


def country_profile(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """One snapshot row per country joining its latest indicators, GDP, income and debt risk."""
    t = Tables(spark, folder, current)
    return profile_table(t.current_source(), t.countries, t.economic_outlook, t.income_classes, t.debt_grid)


def universal_access_2030(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """People who will still lack electricity or clean cooking in 2030 at the present pace."""
    t = Tables(spark, folder, current)
    values = current_values(t.current_source(), list(SERVICES))
    return access_outlook(values, t.countries, t.population_prospects)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

_ROUND2 = "round_even({x} * 100, 0) / 100"


def _access_sql(outlook_sql: str, round_cooking: bool) -> str:
    cooking = _ROUND2.format(x="w.cooking") if round_cooking else "w.cooking"
    return POPULATION_SQL + "," + outlook_sql.replace("WITH cells", "cells", 1) + """,
w AS (SELECT iso_code,
        max(CASE WHEN indicator = 'EG.CFT.ACCS.ZS' THEN value END) AS cooking,
        max(CASE WHEN indicator = 'EG.ELC.ACCS.ZS' THEN value END) AS electricity
      FROM latest WHERE indicator IN ('EG.CFT.ACCS.ZS', 'EG.ELC.ACCS.ZS') GROUP BY iso_code),
gdp AS (SELECT iso_code, max_by(value, (year, value)) AS gdp_per_capita FROM long
        WHERE value IS NOT NULL AND indicator = 'NGDPDPC' AND year BETWEEN 2018 AND 2022 GROUP BY iso_code)
SELECT w.iso_code, """ + cooking + """ AS cooking, """ + _ROUND2.format(x="w.electricity") + """ AS electricity,
  c.name_short AS country_name, c.continent, """ + _ROUND2.format(x="g.gdp_per_capita") + """ AS gdp_per_capita,
  p.population, """ + _ROUND2.format(x="(p.population / 1e6)") + """ AS population_annotation
FROM w JOIN countries c ON c.iso3 = w.iso_code
LEFT JOIN gdp g ON g.iso_code = w.iso_code LEFT JOIN population p ON p.iso_code = w.iso_code
"""


ELECTRICITY_COOKING_SQL = _access_sql(OUTLOOK_LONG_SQL, True)
ELECTRICITY_COOKING_PARITY_SQL = _access_sql(OUTLOOK_LONG_PARITY_SQL, False)

ACCESS_BY_INCOME_GROUP_SQL = POPULATION_SQL + """,
w AS (SELECT iso_code,
        max(CASE WHEN indicator = 'SP.POP.TOTL' THEN value END) AS population,
        max(CASE WHEN indicator = 'EG.ELC.ACCS.ZS' THEN value END) AS electricity,
        max(CASE WHEN indicator = 'EG.CFT.ACCS.ZS' THEN value END) AS cooking
      FROM latest WHERE iso_code IN (SELECT iso3 FROM countries) GROUP BY iso_code),
inc AS (SELECT code AS iso_code, max(income_group) AS income_level FROM income_classes
        WHERE code IS NOT NULL AND income_group IS NOT NULL GROUP BY code),
r AS (SELECT coalesce(inc.income_level, 'Unclassified') AS income_level, w.* FROM w LEFT JOIN inc USING (iso_code)
      WHERE w.population IS NOT NULL)
SELECT income_level, count(*)::BIGINT AS countries, sum(population) AS population,
  sum(electricity * population) / nullif(sum(CASE WHEN electricity IS NOT NULL THEN population END), 0) AS electricity,
  sum(cooking * population) / nullif(sum(CASE WHEN cooking IS NOT NULL THEN population END), 0) AS cooking
FROM r GROUP BY income_level
"""

UNIVERSAL_ACCESS_2030_SQL = POPULATION_SQL + """,
trend AS (
  SELECT iso_code, indicator, regr_slope(value, year::DOUBLE) AS slope FROM current
  WHERE value IS NOT NULL AND year BETWEEN 2000 AND 2022 AND iso_code IN (SELECT iso3 FROM countries)
    AND indicator IN ('EG.ELC.ACCS.ZS', 'EG.CFT.ACCS.ZS')
  GROUP BY iso_code, indicator HAVING count(DISTINCT year) >= 2),
people AS (
  SELECT iso3 AS iso_code, max(tpopulation1jan) * 1000 AS people FROM population_prospects JOIN countries ON loc_id = iso_numeric
  WHERE variant = 'Medium' AND time = 2030 GROUP BY iso3),
o AS (
  SELECT *, greatest(0, least(100, value + slope * (2030 - year))) AS access
  FROM trend JOIN latest USING (iso_code, indicator) LEFT JOIN people USING (iso_code))
SELECT iso_code, CASE indicator WHEN 'EG.ELC.ACCS.ZS' THEN 'electricity' ELSE 'cooking' END AS service, year AS latest_year,
  value AS latest_access, slope, access AS access_2030,
  (SELECT min(y) FROM range(1960, 2101) t(y) WHERE y >= o.year AND o.value + o.slope * (y - o.year) >= 100)::INT AS universal_year,
  people AS population_2030, people * (100 - access) / 100 AS without_access_2030
FROM o
"""
