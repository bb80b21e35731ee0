"""Who causes climate change and who bears it.

Every job here first brings its sources down to one row per country, so all
joins and windows work on a few hundred countries per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.plans.country_years import ADAPTATION, combine_by_key
from terrastat.plans.disasters import CLIMATE_TYPES, climate_records
from terrastat.plans.indicators import POPULATION_SQL, current_values, latest_values, population_by_code
from terrastat.plans.names import income_levels
from terrastat.plans.outlook import GDP, OUTLOOK_LONG_SQL, outlook_long
from terrastat.operators.lookup import keep_countries
from terrastat.sources.catalog import Tables

VULNERABILITY_YEAR = "y2021"


def vulnerability_scores(index: DataFrame) -> DataFrame:
    """``iso_code, vulnerability`` of the countries that have a score."""
    rows = index.where((F.col("member") == ADAPTATION["vulnerability"]) & F.col(VULNERABILITY_YEAR).isNotNull())
    return rows.groupBy(F.col("iso3").alias("iso_code")).agg(F.max(VULNERABILITY_YEAR).alias("vulnerability"))


def share_of_all(measure: str) -> Column:
    """A row's percent of the column's sum; for tables of a few groups."""
    return F.try_divide(F.col(measure), F.sum(measure).over(Window.partitionBy(F.lit(0)))) * F.lit(100.0)


def burden_by_income(t: Tables, start_year: int = 2000) -> DataFrame:
    """People, emissions and disaster victims of each income group, with its
    share of all groups'.  Countries without data still count."""
    panel = t.owid_panel.groupBy("iso_code").agg(F.sum("co2").alias("co2"))
    struck = climate_records(t.disaster_records, start_year).groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("events"), F.sum("total_affected").alias("total_affected")
    )
    parts = [
        t.countries.select(F.col("iso3").alias("iso_code"), F.lit(True).alias("listed")),
        income_levels(t.income_classes), population_by_code(t.current_source()), panel, struck,
        vulnerability_scores(t.adaptation_index),
    ]
    measures = ["listed", "income_level", "population", "co2", "events", "total_affected", "vulnerability"]
    rows = combine_by_key(parts, ["iso_code"], measures).where("listed")
    sums = [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("population", "co2", "events", "total_affected")]
    groups = rows.groupBy(F.coalesce("income_level", F.lit("Unclassified")).alias("income_level")).agg(
        F.count(F.lit(1)).alias("countries"), *sums, F.avg("vulnerability").alias("vulnerability")
    )
    return groups.select(
        "income_level", "countries", "population", share_of_all("population").alias("population_pct"),
        "co2", share_of_all("co2").alias("co2_pct"), "events",
        "total_affected", share_of_all("total_affected").alias("affected_pct"), "vulnerability",
    )


def correlation(x: str, y: str) -> Column:
    """Pearson's correlation as an aggregate, null where either side is constant."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def mean_rank(column: str, within: str) -> Column:
    """Rank of a value in its group; equal values share the mean of their ranks."""
    first = F.rank().over(Window.partitionBy(within).orderBy(column))
    ties = F.count(F.lit(1)).over(Window.partitionBy(within, column))
    return first + (ties - 1) / F.lit(2.0)


def correlates(latest: DataFrame, scores: DataFrame, least: int = 3) -> DataFrame:
    """Per series, how countries' latest values go along with their
    vulnerability, where at least ``least`` countries have both."""
    rows = latest.select("iso_code", "indicator", "value").join(scores, "iso_code")
    ranked = rows.select(
        "*", mean_rank("value", "indicator").alias("_value"), mean_rank("vulnerability", "indicator").alias("_score")
    )
    return ranked.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("countries"), correlation("value", "vulnerability").alias("pearson"),
        correlation("_value", "_score").alias("spearman"),
    ).where(F.col("countries") >= least)


def losses_by_decade(records: DataFrame, countries: DataFrame, outlook: DataFrame, last_gdp_year: int = 2022) -> DataFrame:
    """Deaths and damage of climate disasters per country and decade.

    Damage is compared with the output of all years of the decade that have a
    GDP, with or without a disaster, so both come together per year first.
    Later GDP figures than ``last_gdp_year`` are forecasts and left out.
    """
    rows = records.where(F.col("disaster_type").isin(list(CLIMATE_TYPES))).select(
        "dis_no", F.col("iso").alias("iso_code"), "year", "total_deaths", "total_damage_kusd"
    )
    yearly = rows.distinct().groupBy("iso_code", "year").agg(
        F.count(F.lit(1)).alias("events"), F.sum("total_deaths").alias("deaths"),
        (F.sum("total_damage_kusd") * F.lit(1000.0)).alias("damage_usd"),
    )
    gdp = outlook_long(outlook, subjects=[GDP]).where(F.col("year") <= last_gdp_year)
    gdp = gdp.select("iso_code", "year", (F.col("value") * F.lit(1e9)).alias("gdp"))
    parts = [keep_countries(part, countries) for part in (yearly, gdp)]
    years = combine_by_key(parts, ["iso_code", "year"], ["events", "deaths", "damage_usd", "gdp"])
    compared = F.sum(F.when(F.col("gdp").isNotNull(), F.coalesce("damage_usd", F.lit(0.0))))
    decade = (F.floor(F.col("year") / F.lit(10)) * 10).cast("int")
    return years.groupBy("iso_code", decade.alias("decade")).agg(
        F.sum("events").alias("events"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("double").alias("deaths"),
        F.coalesce(F.sum("damage_usd"), F.lit(0.0)).alias("damage_usd"),
        (F.try_divide(compared, F.sum("gdp")) * F.lit(100.0)).alias("damage_pct_gdp"),
    ).where(F.col("events") > 0)


# -------------------------------------------------------------------- jobs


def emissions_and_harm_by_income(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Each income group's share of people, of emissions so far and of people hit by climate disasters."""
    return burden_by_income(Tables(spark, folder, current))


def vulnerability_correlates(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Which landed statistics go along with countries' climate vulnerability."""
    t = Tables(spark, folder, current)
    latest = keep_countries(latest_values(current_values(t.current_source())), t.countries)
    return correlates(latest, vulnerability_scores(t.adaptation_index))


def disaster_losses_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """What climate disasters cost each country per decade, also as a percent of its output."""
    t = Tables(spark, folder)
    return losses_by_decade(t.disaster_records, t.countries, t.economic_outlook)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

EMISSIONS_AND_HARM_BY_INCOME_SQL = POPULATION_SQL + """,
struck AS (
  SELECT iso, count(*) AS events, sum(total_affected) AS affected
  FROM (SELECT DISTINCT dis_no, iso, total_affected FROM disaster_records
        WHERE year >= 2000 AND disaster_type IN ('Drought', 'Storm', 'Flood')) GROUP BY iso),
g AS (
  SELECT coalesce((SELECT max(income_group) FROM income_classes WHERE code = iso3), 'Unclassified') AS income_level,
    count(*) AS countries, coalesce(sum(p.population), 0) AS population,
    coalesce(sum((SELECT sum(co2) FROM owid_panel WHERE iso_code = iso3)), 0) AS co2,
    coalesce(sum(s.events), 0)::BIGINT AS events, coalesce(sum(s.affected), 0) AS total_affected,
    avg((SELECT max(y2021) FROM adaptation_index
         WHERE member = 'resources/vulnerability/vulnerability.csv' AND adaptation_index.iso3 = c.iso3)) AS vulnerability
  FROM countries c LEFT JOIN population p ON p.iso_code = iso3 LEFT JOIN struck s ON s.iso = iso3 GROUP BY 1)
SELECT income_level, countries, population, population / nullif(sum(population) OVER (), 0) * 100 AS population_pct,
  co2, co2 / nullif(sum(co2) OVER (), 0) * 100 AS co2_pct, events,
  total_affected, total_affected / nullif(sum(total_affected) OVER (), 0) * 100 AS affected_pct, vulnerability
FROM g
"""

VULNERABILITY_CORRELATES_SQL = POPULATION_SQL + """,
r AS (
  SELECT l.indicator, l.value AS x, v.y2021 AS y FROM latest l JOIN adaptation_index v ON v.iso3 = l.iso_code
  WHERE v.member = 'resources/vulnerability/vulnerability.csv' AND v.y2021 IS NOT NULL
    AND l.iso_code IN (SELECT iso3 FROM countries)),
n AS (
  SELECT *, row_number() OVER (PARTITION BY indicator ORDER BY x) AS i, row_number() OVER (PARTITION BY indicator ORDER BY y) AS j
  FROM r),
m AS (SELECT *, avg(i) OVER (PARTITION BY indicator, x) AS rx, avg(j) OVER (PARTITION BY indicator, y) AS ry FROM n)
SELECT indicator, count(*) AS countries,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM m GROUP BY indicator HAVING count(*) >= 3
"""

DISASTER_LOSSES_BY_DECADE_SQL = OUTLOOK_LONG_SQL + """,
r AS (
  SELECT DISTINCT dis_no, iso AS iso_code, year, total_deaths, total_damage_kusd * 1000 AS damage FROM disaster_records
  WHERE disaster_type IN ('Drought', 'Storm', 'Flood') AND iso IN (SELECT iso3 FROM countries)),
d AS (
  SELECT iso_code, (year // 10 * 10)::INT AS decade, count(*) AS events, coalesce(sum(total_deaths), 0)::DOUBLE AS deaths,
    coalesce(sum(damage), 0)::DOUBLE AS damage_usd FROM r GROUP BY ALL),
g AS (
  SELECT iso_code, year, max(value) * 1e9 AS gdp FROM long
  WHERE indicator = 'NGDPD' AND value IS NOT NULL AND year <= 2022 GROUP BY ALL),
o AS (SELECT iso_code, (year // 10 * 10)::INT AS decade, sum(gdp) AS gdp FROM g GROUP BY ALL),
c AS (SELECT iso_code, (year // 10 * 10)::INT AS decade, sum(damage) AS damage FROM r JOIN g USING (iso_code, year) GROUP BY ALL)
SELECT iso_code, decade, events, deaths, damage_usd, coalesce(damage, 0) / nullif(gdp, 0) * 100 AS damage_pct_gdp
FROM d LEFT JOIN o USING (iso_code, decade) LEFT JOIN c USING (iso_code, decade)
"""
