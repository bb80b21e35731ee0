"""Annual panel (emissions, energy, population, GDP per entity and year).

The panel mixes countries, territories and aggregates; continents carry no
code.  Latest values are taken per measure independently, so one row of
:func:`latest_panel` can mix years while ``year`` shows the newest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.numeric import share_pct
from terrastat.functions.text import recode
from terrastat.operators.checks import require_columns
from terrastat.operators.latest import latest
from terrastat.operators.lookup import filter_countries, keep_countries
from terrastat.operators.reshape import melt_long, pivot_wide
from terrastat.operators.running import running_total
from terrastat.plans.names import income_levels
from terrastat.sources.catalog import Tables

PANEL_ID = ["iso_code", "country", "year"]
PANEL_MEASURES = [
    "population", "gdp", "co2", "co2_per_capita", "fossil_electricity", "renewables_electricity",
    "primary_energy_consumption",
]
ELECTRICITY_MEASURES = ("fossil_electricity", "renewables_electricity")

# Continents as the panel names them; the Americas are two here.
PANEL_CONTINENTS = ("Africa", "Asia", "Europe", "North America", "Oceania", "South America")

# Country names shortened for the chart, as published.
SHORT_NAMES = {
    "Democratic Republic of Congo": "D.R.C",
    "Sao Tome and Principe": "Sao Tome",
    "Central African Republic": "C.A.R",
}


def scan_panel(panel: DataFrame, measures: Sequence[str] | None = ELECTRICITY_MEASURES) -> DataFrame:
    """Entity, name, year and the requested measures in the order requested
    (all columns when ``measures`` is None).  An unknown measure fails while
    the plan is built, before any output."""
    if measures is None:
        return panel
    require_columns(panel, list(measures), what="panel measure")
    return panel.select(*PANEL_ID, *measures)


def latest_panel(panel: DataFrame, measures: Sequence[str] = PANEL_MEASURES) -> DataFrame:
    """Per coded entity, each measure's newest non-null value and the newest year."""
    coded = panel.where(F.col("iso_code").isNotNull()).select(*PANEL_ID, *measures)
    out = latest(coded, ["iso_code", "country"], "year", list(measures))
    return out.select("iso_code", "country", "year", *measures)


def renewables_table(panel: DataFrame, countries: DataFrame, continent: str = "Africa") -> DataFrame:
    """Latest fossil and renewable generation per country of one continent,
    the renewable share, melted to two rows per country and sorted by share."""
    lat = latest_panel(scan_panel(panel), list(ELECTRICITY_MEASURES))
    lat = filter_countries(lat, countries, "continent", [continent])
    lat = lat.withColumn("share_renewables", share_pct("renewables_electricity", "fossil_electricity"))
    lat = lat.select(
        "iso_code", "country", "year", "share_renewables",
        F.col("fossil_electricity").alias("fossil fuels"), F.col("renewables_electricity").alias("renewables"),
    )
    long = melt_long(lat, ["iso_code", "country", "year", "share_renewables"], ["fossil fuels", "renewables"])
    long = long.where(F.col("value").isNotNull()).withColumn("country", recode("country", SHORT_NAMES))
    return long.orderBy(F.col("share_renewables").desc_nulls_last(), "iso_code", "variable")


def share_trend(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Renewable share of electricity per country and year over the whole panel."""
    rows = panel.where(F.col("fossil_electricity").isNotNull() & F.col("renewables_electricity").isNotNull())
    dim = countries.select(F.col("iso3").alias("iso_code"), "continent")
    rows = rows.join(dim, "iso_code")
    return rows.select(
        "iso_code", "continent", "year", "fossil_electricity", "renewables_electricity",
        share_pct("renewables_electricity", "fossil_electricity").alias("share_renewables"),
    )


def co2_by_income(panel: DataFrame, income: DataFrame, countries: DataFrame) -> DataFrame:
    """Emissions per person by income group from countries' latest panel values."""
    lat = keep_countries(latest_panel(panel, ["co2", "population"]), countries)
    lat = lat.where(F.col("co2").isNotNull() & F.col("population").isNotNull())
    inc = income_levels(income).groupBy("iso_code").agg(F.max("income_level").alias("income_level"))
    rows = lat.join(inc, "iso_code", "left").withColumn(
        "income_level", F.coalesce("income_level", F.lit("Unclassified"))
    )
    agg = rows.groupBy("income_level").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("co2").alias("co2"), F.sum("population").alias("population")
    )
    return agg.select(
        "income_level", "countries", "co2", "population",
        F.try_divide(F.col("co2") * F.lit(1e6), F.col("population")).alias("co2_per_capita"),
    )


def co2_continents(panel: DataFrame, start_year: int = 1800, continents: Sequence[str] = PANEL_CONTINENTS) -> DataFrame:
    """Emissions per person of the six continent rows from ``start_year``, one
    column per continent in alphabetical order; values are the panel's own."""
    rows = panel.where(F.col("country").isin(list(continents)) & (F.col("year") >= start_year))
    labels = sorted(continents)
    wide = pivot_wide(rows, ["year"], "country", "co2_per_capita", labels)
    return wide.select("year", *labels).orderBy("year")


def cumulative_emissions(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's emissions added up since records began, and their share
    of all countries' total up to the same year.

    A country without a row in a year gets none, but its earlier emissions
    stay in that year's total, which therefore comes from yearly sums and not
    from the countries' running totals.
    """
    rows = keep_countries(panel.select("iso_code", "year", "co2"), countries)
    yearly = rows.groupBy("iso_code", "year").agg(F.sum(F.coalesce("co2", F.lit(0.0))).alias("co2"))
    own = Window.partitionBy("iso_code").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = yearly.withColumn("cumulative_co2", F.sum("co2").over(own))
    world = yearly.groupBy("year").agg(F.sum("co2").alias("co2"))
    decade = F.floor(F.col("year") / F.lit(10))
    world = running_total(world, F.col("co2"), ["year"], decade, "all_countries_co2").drop("co2")
    share = F.try_divide(F.col("cumulative_co2"), F.col("all_countries_co2")) * F.lit(100.0)
    return summed.join(world, "year").select(
        "iso_code", "year", "co2", "cumulative_co2", "all_countries_co2", share.alias("share_pct")
    )


def decade_drivers(panel: DataFrame, countries: DataFrame, first: int = 1970, last: int = 2020) -> DataFrame:
    """Each decade's change in a country's emissions, split by cause.

    Emissions are people x output per person x energy per output x emissions
    per energy.  The logarithmic mean Divisia method gives each factor its
    share of the change, and the shares add up to it.  A decade needs all
    measures above 0 in one row of its first and one of its last year.
    """
    measures = ["co2", "population", "gdp", "primary_energy_consumption"]
    rows = panel.where(F.col("year").isin(list(range(first, last + 1, 10)))).select("iso_code", "year", *measures)
    points = keep_countries(rows, countries).groupBy("iso_code", "year").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(m).alias(m) for m in measures]
    )
    known = points.where((F.col("_rows") == 1) & reduce(and_, [F.col(m) > 0 for m in measures]))
    later = F.lead(F.struct("year", *measures)).over(Window.partitionBy("iso_code").orderBy("year"))
    pairs = known.withColumn("_later", later).where(F.col("_later.year") == F.col("year") + 10)

    def growth(over: str, under: str | None = None) -> Column:
        ratio = F.col(f"_later.{over}") / F.col(over)
        return F.ln(ratio if under is None else ratio / (F.col(f"_later.{under}") / F.col(under)))

    change = F.col("_later.co2") - F.col("co2")
    mean = F.coalesce(F.try_divide(change, growth("co2")), F.col("co2"))
    return pairs.select(
        "iso_code", F.col("year").alias("from_year"), change.alias("co2_change"),
        (mean * growth("population")).alias("population_effect"),
        (mean * growth("gdp", "population")).alias("income_effect"),
        (mean * growth("primary_energy_consumption", "gdp")).alias("energy_effect"),
        (mean * growth("co2", "primary_energy_consumption")).alias("carbon_effect"),
    )


# -------------------------------------------------------------------- jobs


def scan_panel_indicators(
    spark: SparkSession, folder: str, measures: Sequence[str] | None = ELECTRICITY_MEASURES
) -> DataFrame:
    """The annual panel with entity, name, year and the requested measures."""
    return scan_panel(Tables(spark, folder).owid_panel, measures)


def latest_panel_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel entity, each measure's most recent non-null value."""
    return latest_panel(Tables(spark, folder).owid_panel)


def renewables_share(spark: SparkSession, folder: str, continent: str = "Africa") -> DataFrame:
    """Latest fossil and renewable electricity per African country, with the renewable share."""
    t = Tables(spark, folder)
    return renewables_table(t.owid_panel, t.countries, continent)


def renewable_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Renewable share of electricity per country and year."""
    t = Tables(spark, folder)
    return share_trend(t.owid_panel, t.countries)


def co2_per_capita_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions per person by income group."""
    t = Tables(spark, folder)
    return co2_by_income(t.owid_panel, t.income_classes, t.countries)


def co2_per_capita_continent(spark: SparkSession, folder: str, start_year: int = 1800) -> DataFrame:
    """Emissions per person of the six continents, one column each, from 1800."""
    return co2_continents(Tables(spark, folder).owid_panel, start_year)


def cumulative_emissions_share(spark: SparkSession, folder: str) -> DataFrame:
    """Historical responsibility: each country's share of all emissions so far, year by year."""
    t = Tables(spark, folder)
    return cumulative_emissions(t.owid_panel, t.countries)


def emissions_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why emissions rose or fell: people, output, energy use or dirtier energy, per country and decade."""
    t = Tables(spark, folder)
    return decade_drivers(t.owid_panel, t.countries)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

CUMULATIVE_EMISSIONS_SHARE_SQL = """
WITH yearly AS (
  SELECT iso_code, year, sum(coalesce(co2, 0)) AS co2 FROM owid_panel
  WHERE iso_code IN (SELECT iso3 FROM countries) GROUP BY iso_code, year),
world AS (
  SELECT year, sum(sum(co2)) OVER (ORDER BY year) AS all_countries_co2 FROM yearly GROUP BY year)
SELECT iso_code, year, co2, sum(co2) OVER (PARTITION BY iso_code ORDER BY year) AS cumulative_co2, all_countries_co2,
  sum(co2) OVER (PARTITION BY iso_code ORDER BY year) / nullif(all_countries_co2, 0) * 100 AS share_pct
FROM yearly JOIN world USING (year)
"""

_LATEST_PANEL = "WITH lat AS (SELECT iso_code, country, max(year) AS year, " + ", ".join(
    f"arg_max({m}, CASE WHEN {m} IS NOT NULL THEN year END) AS {m}" for m in PANEL_MEASURES
) + " FROM owid_panel WHERE iso_code IS NOT NULL GROUP BY iso_code, country)\n"

LATEST_PANEL_VALUES_SQL = _LATEST_PANEL + "SELECT iso_code, country, year, " + ", ".join(PANEL_MEASURES) + " FROM lat"

SCAN_PANEL_INDICATORS_SQL = (
    "SELECT iso_code, country, year, fossil_electricity, renewables_electricity FROM owid_panel"
)

RENEWABLES_SHARE_SQL = _LATEST_PANEL + """,
s AS (SELECT iso_code, country, year,
        renewables_electricity / nullif(fossil_electricity + renewables_electricity, 0) * 100 AS share_renewables,
        fossil_electricity, renewables_electricity
      FROM lat WHERE iso_code IN (SELECT iso3 FROM countries WHERE continent = 'Africa')),
m AS (SELECT iso_code, country, year, share_renewables, 'fossil fuels' AS variable, fossil_electricity AS value FROM s
      UNION ALL
      SELECT iso_code, country, year, share_renewables, 'renewables', renewables_electricity FROM s)
SELECT iso_code,
  CASE country WHEN 'Democratic Republic of Congo' THEN 'D.R.C' WHEN 'Sao Tome and Principe' THEN 'Sao Tome'
    WHEN 'Central African Republic' THEN 'C.A.R' ELSE country END AS country,
  year, share_renewables, variable, value
FROM m WHERE value IS NOT NULL ORDER BY share_renewables DESC NULLS LAST, iso_code, variable
"""

RENEWABLE_SHARE_TREND_SQL = """
SELECT p.iso_code, c.continent, p.year, p.fossil_electricity, p.renewables_electricity,
  p.renewables_electricity / nullif(p.fossil_electricity + p.renewables_electricity, 0) * 100 AS share_renewables
FROM owid_panel p JOIN countries c ON c.iso3 = p.iso_code
WHERE p.fossil_electricity IS NOT NULL AND p.renewables_electricity IS NOT NULL
"""

CO2_PER_CAPITA_BY_INCOME_SQL = _LATEST_PANEL + """,
inc AS (SELECT code AS iso_code, max(income_group) AS income_level FROM income_classes
        WHERE code IS NOT NULL AND income_group IS NOT NULL GROUP BY code),
r AS (SELECT coalesce(i.income_level, 'Unclassified') AS income_level, l.co2, l.population
      FROM lat l LEFT JOIN inc i USING (iso_code)
      WHERE l.iso_code IN (SELECT iso3 FROM countries) AND l.co2 IS NOT NULL AND l.population IS NOT NULL)
SELECT income_level, count(*)::BIGINT AS countries, sum(co2) AS co2, sum(population) AS population,
  sum(co2) * 1e6 / nullif(sum(population), 0) AS co2_per_capita
FROM r GROUP BY income_level
"""

CO2_PER_CAPITA_CONTINENT_SQL = """
SELECT year, """ + ", ".join(
    f"max(CASE WHEN country = '{c}' THEN co2_per_capita END) AS \"{c}\"" for c in sorted(PANEL_CONTINENTS)
) + """
FROM owid_panel WHERE country IN ('Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
  AND year >= 1800
GROUP BY year ORDER BY year
"""

EMISSIONS_DRIVERS_SQL = """
WITH p AS (
  SELECT iso_code, year, co2 AS c, population AS p, gdp AS g, primary_energy_consumption AS e FROM owid_panel
  WHERE iso_code IN (SELECT iso3 FROM countries)
  QUALIFY count(*) OVER (PARTITION BY iso_code, year) = 1),
k AS (SELECT * FROM p WHERE c > 0 AND p > 0 AND g > 0 AND e > 0),
d AS (
  SELECT a.*, b.c AS c1, b.p AS p1, b.g AS g1, b.e AS e1,
    CASE WHEN b.c = a.c THEN a.c ELSE (b.c - a.c) / ln(b.c / a.c) END AS l
  FROM k a JOIN k b ON a.iso_code = b.iso_code AND b.year = a.year + 10
  WHERE a.year IN (1970, 1980, 1990, 2000, 2010))
SELECT iso_code, year AS from_year, c1 - c AS co2_change, l * ln(p1 / p) AS population_effect,
  l * ln((g1 / p1) / (g / p)) AS income_effect, l * ln((e1 / g1) / (e / g)) AS energy_effect,
  l * ln((c1 / e1) / (c / e)) AS carbon_effect
FROM d
"""
