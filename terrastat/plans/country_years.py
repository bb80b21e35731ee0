"""Tables of one row per country and year, put together from several sources.

A full outer combination by key: every source gives rows of (code, year) and
its own measures, the rows are stacked, and one aggregate brings the measures
of a key together.  A chain of outer joins would shuffle the growing result
once for each source.  Sources that grow are reduced to one row per key first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators.columns import q
from terrastat.operators.lookup import keep_countries
from terrastat.operators.reshape import melt_years, year_columns
from terrastat.plans.indicators import COOKING, CURRENT_SQL, ELECTRICITY, FOREST, POPULATION, current_values
from terrastat.plans.outlook import GDP, outlook_long
from terrastat.sources.catalog import Tables

KEY = ["iso_code", "year"]

INDICATORS = {"population": POPULATION, "electricity": ELECTRICITY, "cooking": COOKING, "forest": FOREST}
PANEL = ["co2", "fossil_electricity", "renewables_electricity"]
ADAPTATION = {
    "gain": "resources/gain/gain.csv",
    "vulnerability": "resources/vulnerability/vulnerability.csv",
    "readiness": "resources/readiness/readiness.csv",
}
MEASURES = [*INDICATORS, *PANEL, "gdp", *ADAPTATION, "total_affected", "events"]


def combine_by_key(parts: list[DataFrame], key: list[str], measures: list[str]) -> DataFrame:
    """One row per key found in any part, with each measure's greatest value
    there, null where no part has one."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*[q(k) for k in key]).agg(*[F.max(q(m)).alias(m) for m in measures])


def count_known(measures: list[str]) -> Column:
    """How many of the columns are not null."""
    return reduce(lambda a, b: a + b, [q(m).isNotNull().cast("int") for m in measures])


def indicator_columns(obs: DataFrame, series: dict[str, str]) -> DataFrame:
    """Current values of some series, each in the column its name says."""
    cur = current_values(obs, list(series.values()))
    columns = [F.when(F.col("indicator") == code, F.col("value")).alias(name) for name, code in series.items()]
    return cur.select(*KEY, *columns)


def adaptation_columns(index: DataFrame, members: dict[str, str]) -> DataFrame:
    """Yearly scores of some members of the adaptation index, a column each."""
    rows = index.where(F.col("member").isin(list(members.values()))).withColumnRenamed("iso3", "iso_code")
    long = melt_years(rows, ["iso_code", "member"], year_columns(index.columns))
    columns = [F.when(F.col("member") == path, F.col("value")).alias(name) for name, path in members.items()]
    return long.select(*KEY, *columns)


def disaster_columns(records: DataFrame) -> DataFrame:
    """People affected (null as 0) and number of distinct records of all types."""
    rows = records.select("dis_no", F.col("iso").alias("iso_code"), "year", "total_affected").distinct()
    return rows.groupBy(*KEY).agg(
        F.sum(F.coalesce("total_affected", F.lit(0.0))).alias("total_affected"), F.count(F.lit(1)).alias("events")
    )


def country_year_table(t: Tables) -> DataFrame:
    """Every measure of each country and year that has at least one."""
    gdp = outlook_long(t.economic_outlook, subjects=[GDP])
    parts = [
        indicator_columns(t.current_source(), INDICATORS),
        t.owid_panel.select(*KEY, *PANEL),
        gdp.select(*KEY, (F.col("value") * F.lit(1e9)).alias("gdp")),
        adaptation_columns(t.adaptation_index, ADAPTATION),
        disaster_columns(t.disaster_records),
    ]
    table = combine_by_key([keep_countries(part, t.countries) for part in parts], KEY, MEASURES)
    return table.where(count_known(MEASURES) > 0)


def compare_populations(t: Tables, variant: str = "Medium") -> DataFrame:
    """Population of each country and year in the three sources that have it,
    where at least two do, and how far the figures lie apart in percent of the
    greatest."""
    codes = t.countries.select(F.col("iso3").alias("iso_code"), F.col("iso_numeric").alias("loc_id"))
    prospects = t.population_prospects.where(F.col("variant") == variant).join(codes, "loc_id")
    parts = [
        keep_countries(indicator_columns(t.current_source(), {"population_api": POPULATION}), t.countries),
        keep_countries(t.owid_panel.select(*KEY, F.col("population").alias("population_panel")), t.countries),
        prospects.select(
            "iso_code", F.col("time").alias("year"), (F.col("tpopulation1jan") * F.lit(1000.0)).alias("population_prospects")
        ),
    ]
    figures = ["population_api", "population_panel", "population_prospects"]
    table = combine_by_key(parts, KEY, figures).where(count_known(figures) >= 2)
    most, least = F.greatest(*figures), F.least(*figures)
    return table.select(*KEY, *figures, (F.try_divide(most - least, most) * F.lit(100.0)).alias("spread_pct"))


# -------------------------------------------------------------------- jobs


def country_year_panel(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """One analysis table per country and year: population, access, forest,
    emissions, electricity, GDP, disasters and adaptation scores.  Each value
    is its source's for that very year; nothing is filled or carried over."""
    return country_year_table(Tables(spark, folder, current))


def reconcile_population_sources(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Where the statistics API, the annual panel and the projections disagree
    about a country's population."""
    return compare_populations(Tables(spark, folder, current))


# ---------------------------------------- the same results in SQL (DuckDB), for tests

COUNTRY_YEAR_PANEL_SQL = CURRENT_SQL + """,
outlook AS (
  UNPIVOT (SELECT iso, COLUMNS('^y[0-9]{4}$') FROM economic_outlook WHERE weo_subject_code = 'NGDPD' AND iso IS NOT NULL)
  ON COLUMNS('^y[0-9]{4}$') INTO NAME y VALUE cell),
scores AS (
  UNPIVOT (SELECT member, iso3, COLUMNS('^y[0-9]{4}$') FROM adaptation_index) ON COLUMNS('^y[0-9]{4}$') INTO NAME y VALUE v),
measured AS (
  SELECT iso_code, year, CASE indicator WHEN 'SP.POP.TOTL' THEN 'population' WHEN 'EG.ELC.ACCS.ZS' THEN 'electricity'
      WHEN 'EG.CFT.ACCS.ZS' THEN 'cooking' WHEN 'AG.LND.FRST.ZS' THEN 'forest' END AS m, value AS v FROM current
  UNION ALL SELECT iso_code, year, 'co2', co2 FROM owid_panel
  UNION ALL SELECT iso_code, year, 'fossil', fossil_electricity FROM owid_panel
  UNION ALL SELECT iso_code, year, 'renewables', renewables_electricity FROM owid_panel
  UNION ALL SELECT iso, substr(y, 2)::INT, 'gdp', try_cast(trim(replace(cell, ',', '')) AS DOUBLE) * 1e9 FROM outlook
  UNION ALL SELECT iso3, substr(y, 2)::INT, split_part(member, '/', 3), v FROM scores
  UNION ALL SELECT iso, year, 'affected', sum(coalesce(total_affected, 0))
    FROM (SELECT DISTINCT dis_no, iso, year, total_affected FROM disaster_records) GROUP BY iso, year
  UNION ALL SELECT iso, year, 'events', count(DISTINCT dis_no) FROM disaster_records GROUP BY iso, year)
SELECT iso_code, year, max(v) FILTER (m = 'population') AS population, max(v) FILTER (m = 'electricity') AS electricity,
  max(v) FILTER (m = 'cooking') AS cooking, max(v) FILTER (m = 'forest') AS forest, max(v) FILTER (m = 'co2') AS co2,
  max(v) FILTER (m = 'fossil') AS fossil_electricity, max(v) FILTER (m = 'renewables') AS renewables_electricity,
  max(v) FILTER (m = 'gdp') AS gdp, max(v) FILTER (m = 'gain.csv') AS gain,
  max(v) FILTER (m = 'vulnerability.csv') AS vulnerability, max(v) FILTER (m = 'readiness.csv') AS readiness,
  max(v) FILTER (m = 'affected') AS total_affected, (max(v) FILTER (m = 'events'))::BIGINT AS events
FROM measured
WHERE v IS NOT NULL AND iso_code IN (SELECT iso3 FROM countries) AND m IN ('population', 'electricity', 'cooking', 'forest',
  'co2', 'fossil', 'renewables', 'gdp', 'gain.csv', 'vulnerability.csv', 'readiness.csv', 'affected', 'events')
GROUP BY iso_code, year
"""

RECONCILE_POPULATION_SOURCES_SQL = CURRENT_SQL + """,
api AS (SELECT iso_code, year, value AS population_api FROM current WHERE indicator = 'SP.POP.TOTL' AND value IS NOT NULL),
panel AS (SELECT iso_code, year, max(population) AS population_panel FROM owid_panel GROUP BY iso_code, year),
prospects AS (
  SELECT iso3 AS iso_code, time AS year, max(tpopulation1jan) * 1000 AS population_prospects
  FROM population_prospects JOIN countries ON loc_id = iso_numeric WHERE variant = 'Medium' GROUP BY iso3, time),
merged AS (
  SELECT * FROM api FULL JOIN panel USING (iso_code, year) FULL JOIN prospects USING (iso_code, year)
  WHERE iso_code IN (SELECT iso3 FROM countries)
    AND (population_api IS NOT NULL)::INT + (population_panel IS NOT NULL)::INT + (population_prospects IS NOT NULL)::INT >= 2),
spread AS (
  SELECT *, greatest(population_api, population_panel, population_prospects) AS most,
    least(population_api, population_panel, population_prospects) AS fewest FROM merged)
SELECT iso_code, year, population_api, population_panel, population_prospects,
  (most - fewest) / nullif(most, 0) * 100 AS spread_pct
FROM spread
"""
