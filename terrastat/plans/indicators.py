"""Indicator pulls: the current snapshot and what is derived from it.

``indicator_observations`` holds every value every pull returned: one
(entity, series, year) comes back from many pulls, often revised, and pulls
land out of time order, some twice.  The *current* table keeps, per
(iso_code, indicator, year), the row of the newest pull (greatest
``retrieved_at``, then greatest ``pull_id``), so landing order never matters.

Scale: the snapshot is one aggregate keyed by (iso_code, indicator, year);
partial aggregation runs map side, so a key repeated by many pulls costs one
row per map task in the shuffle.  Everything after it (latest value per
entity, population, ranks) works on the snapshot, whose size is bounded by
entities x series x years, not by the number of pulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.operators.latest import latest_row, newest_per_key
from terrastat.operators.lookup import country_attribute, keep_countries
from terrastat.operators.ranking import rank_rows, top_k
from terrastat.sources.catalog import Tables
from terrastat.sources.current_table import SNAPSHOT_COLUMNS, is_current

POPULATION = "SP.POP.TOTL"
FOREST = "AG.LND.FRST.ZS"
ELECTRICITY = "EG.ELC.ACCS.ZS"
COOKING = "EG.CFT.ACCS.ZS"

KEY = ["iso_code", "indicator", "year"]


# ---------------------------------------------------------------- builders


def current_snapshot(obs: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """One row per (iso_code, indicator, year) from the newest pull.

    ``value`` stays null when the newest pull returned null, even if an older
    pull had a number.  Restricting ``series`` filters at the scan.
    """
    if series is not None:
        obs = obs.where(F.col("indicator").isin(list(series)))
    if is_current(obs):
        return obs.select(*SNAPSHOT_COLUMNS)
    cur = newest_per_key(obs, KEY, ["retrieved_at", "pull_id"], ["country_name", "value"])
    return cur.select(*SNAPSHOT_COLUMNS)


def current_values(obs: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """The current table without names: ``iso_code, indicator, year, value,
    retrieved_at, pull_id``.  Leaving the name out of the reduction keeps its
    buffer small; most jobs need only values."""
    if series is not None:
        obs = obs.where(F.col("indicator").isin(list(series)))
    if is_current(obs):
        return obs.select(*KEY, "value", "retrieved_at", "pull_id")
    cur = newest_per_key(obs, KEY, ["retrieved_at", "pull_id"], ["value"])
    return cur.select(*KEY, "value", "retrieved_at", "pull_id")


def latest_values(current: DataFrame) -> DataFrame:
    """Latest non-null current value of every series per entity, with its year."""
    known = current.where(F.col("value").isNotNull())
    return latest_row(known, ["iso_code", "indicator"], "year", ["value"])


def population_latest(obs: DataFrame) -> DataFrame:
    """Latest population per (iso_code, country_name): ``iso_code, country_name, year, value``."""
    cur = current_snapshot(obs, [POPULATION]).where(F.col("value").isNotNull())
    return latest_row(cur, ["iso_code", "country_name"], "year", ["value"])


def population_by_code(obs: DataFrame) -> DataFrame:
    """An entity's latest population, one row per iso_code (``iso_code,
    population``), for lookups: the newest current non-null SP.POP.TOTL value.
    The snapshot holds one row per code and year, so the newest is unique."""
    cur = current_values(obs, [POPULATION]).where(F.col("value").isNotNull())
    return cur.groupBy("iso_code").agg(F.max_by("value", "year").alias("population"))


def series_latest(obs: DataFrame, code: str) -> DataFrame:
    """``iso_code, year, value`` of the latest current value of one series."""
    cur = current_values(obs, [code])
    return latest_values(cur).select("iso_code", "year", "value")


def per_capita_values(current: DataFrame, pop: DataFrame) -> DataFrame:
    """Current values of series counted in persons or money, divided by the
    entity's latest population (whatever the observation's year)."""
    cur = current.where(
        F.col("value").isNotNull()
        & ~F.col("indicator").endswith(".ZS")
        & ~F.col("indicator").endswith(".ZG")
        & (F.col("indicator") != POPULATION)
    )
    side = pop.select(F.col("iso_code").alias("_pk"), "population")
    out = cur.join(side, F.col("iso_code") == F.col("_pk"), "left")
    return out.select(
        "iso_code", "indicator", "year", "value", "population",
        F.try_divide(F.col("value"), F.col("population")).alias("per_capita"),
    )


def coverage(obs: DataFrame, current: DataFrame, countries: DataFrame) -> DataFrame:
    """Per series: countries with data, year span, non-null values, cells and pulls."""
    cur = keep_countries(current, countries)
    known = F.col("value").isNotNull()
    stats = cur.groupBy("indicator").agg(
        F.count_distinct(F.when(known, F.col("iso_code"))).alias("countries_with_data"),
        F.min(F.when(known, F.col("year"))).alias("first_year"),
        F.max(F.when(known, F.col("year"))).alias("last_year"),
        F.count("value").alias("values"),
        F.count(F.lit(1)).alias("cells"),
    )
    pulls = obs.groupBy("indicator").agg(F.count_distinct("pull_id").alias("pulls"))
    out = pulls.join(stats, "indicator", "left")
    return out.select(
        "indicator",
        F.coalesce("countries_with_data", F.lit(0)).cast("long").alias("countries_with_data"),
        "first_year",
        "last_year",
        F.coalesce("values", F.lit(0)).cast("long").alias("values"),
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.col("pulls").cast("long").alias("pulls"),
    )


def revisions(obs: DataFrame) -> DataFrame:
    """Each change of value between consecutive pulls of one (entity, series, year).

    Pulls are ordered by retrieval time, then pull id.  Rows are shuffled
    once, by key: dropping the copies and the window keep that partitioning.
    """
    rows = obs.select(*KEY, "value", "retrieved_at", "pull_id").repartition(*KEY).distinct()
    w = Window.partitionBy(*KEY).orderBy("retrieved_at", "pull_id")
    pairs = rows.select(
        "*", F.lag("value").over(w).alias("old_value"), F.lag("pull_id").over(w).alias("old_pull_id"),
        F.row_number().over(w).alias("_pos"),
    )
    changed = (F.col("_pos") > 1) & ~F.col("old_value").eqNullSafe(F.col("value"))
    return pairs.where(changed).select(
        *KEY,
        F.col("old_pull_id").cast("long").alias("old_pull_id"),
        F.col("pull_id").cast("long").alias("new_pull_id"),
        "old_value",
        F.col("value").alias("new_value"),
        F.col("retrieved_at").alias("revised_at"),
    )


def tied_newest_values(obs: DataFrame) -> DataFrame:
    """Keys whose newest-retrieval rows disagree (null counting as a value):
    there the pull-id tie-break decides the current value.

    Three aggregates, each combined map side so hot keys and copies shrink
    before they are shuffled: distinct values per retrieval time, their
    count per time, and the count at the newest time per key."""
    values = obs.select(*KEY, "retrieved_at", "value").distinct()
    per_time = values.groupBy(*KEY, "retrieved_at").agg(F.count(F.lit(1)).alias("n"))
    newest = per_time.groupBy(*KEY).agg(F.max_by("n", "retrieved_at").alias("n"))
    return newest.where(F.col("n") > 1).select(*KEY, F.col("n").cast("long").alias("n"))


def release_changes(obs: DataFrame, release: str) -> DataFrame:
    """Latest values that differ, in year or value, from what they were when
    only the pulls retrieved up to ``release`` had landed.

    Both states come out of the same two aggregates over one scan: a pull
    counts for today's state always, and for the earlier one if it was there.
    """
    pull = F.struct("retrieved_at", "pull_id", "value")
    then = F.col("retrieved_at") <= F.lit(release).cast("timestamp_ntz")
    current = obs.groupBy(*KEY).agg(F.max(F.when(then, pull)).alias("_old"), F.max(pull).alias("_new"))
    sides = [
        F.max(F.when(F.col(f"_{side}.value").isNotNull(), F.struct("year", f"_{side}.value"))).alias(side)
        for side in ("old", "new")
    ]
    latest = current.groupBy("iso_code", "indicator").agg(*sides)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return latest.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "iso_code", "indicator", change.alias("change"),
        F.col("old.year").alias("old_year"), F.col("old.value").alias("old_value"),
        F.col("new.year").alias("new_year"), F.col("new.value").alias("new_value"),
    )


def validation_rules() -> list[tuple[str, Column]]:
    """Basic rules for landed indicator rows, in the order they are reported.
    A null value breaks no rule; aggregates are not errors."""
    return [
        ("empty_code", F.col("iso_code") == F.lit("")),
        ("year_range", ~F.col("year").between(1960, 2022)),
        ("negative_value", F.col("value") < 0),
        ("percent_range", F.col("indicator").endswith(".ZS") & (F.col("value") > 100)),
    ]


def classify_pull_rows(obs: DataFrame) -> DataFrame:
    """Landed rows with ``reason`` = the first rule they break, null if none."""
    reason = None
    for name, rule in validation_rules():
        hit = F.coalesce(rule, F.lit(False))
        reason = F.when(hit, F.lit(name)) if reason is None else reason.when(hit, F.lit(name))
    return obs.withColumn("reason", reason)


def invalid_pull_rows(obs: DataFrame) -> DataFrame:
    """Distinct landed rows breaking a rule, with the first broken rule."""
    bad = classify_pull_rows(obs).where(F.col("reason").isNotNull())
    return bad.select("pull_id", "iso_code", "country_name", "indicator", "year", "value", "reason").distinct()


def fill_gaps(current: DataFrame) -> DataFrame:
    """Complete each series per entity between its first and last known year.

    Each known year emits itself and the missing years up to the next known
    one, interpolated on the straight line between the two, so the whole job
    is one window over (iso_code, indicator) with no join back.
    """
    known = current.where(F.col("value").isNotNull()).select("iso_code", "indicator", "year", "value")
    w = Window.partitionBy("iso_code", "indicator").orderBy("year")
    nxt = known.withColumn("_ny", F.lead("year").over(w)).withColumn("_nv", F.lead("value").over(w))
    span = F.sequence(F.col("year"), F.coalesce(F.col("_ny") - 1, F.col("year")))
    rows = nxt.select("iso_code", "indicator", "year", "value", "_ny", "_nv", F.explode(span).alias("_y"))
    step = (F.col("_y") - F.col("year")).cast("double") / (F.col("_ny") - F.col("year")).cast("double")
    interp = F.col("value") + (F.col("_nv") - F.col("value")) * step
    filled = F.col("_y") != F.col("year")
    return rows.select(
        "iso_code",
        "indicator",
        F.col("_y").cast("int").alias("year"),
        F.when(filled, interp).otherwise(F.col("value")).alias("value"),
        filled.alias("filled"),
    )


def trend_slopes(current: DataFrame, countries: DataFrame, start: int = 2000, end: int = 2022) -> DataFrame:
    """Ordinary least-squares line of value on year per (iso_code, indicator)."""
    cur = current.where(F.col("value").isNotNull() & F.col("year").between(start, end))
    cur = keep_countries(cur, countries)
    x = F.col("year").cast("double")
    agg = cur.groupBy("iso_code", "indicator").agg(
        F.count_distinct("year").alias("n"),
        F.regr_slope(F.col("value"), x).alias("slope"),
        F.regr_intercept(F.col("value"), x).alias("intercept"),
        F.max("year").alias("last_year"),
    )
    return agg.where(F.col("n") >= 2).select(
        "iso_code", "indicator", F.col("n").cast("long").alias("n"), "slope", "intercept", "last_year"
    )


def ranked_latest(latest: DataFrame, countries: DataFrame) -> DataFrame:
    """Per series, 1-based rank of countries by latest value (desc, ties by code)."""
    vals = keep_countries(latest, countries).select("indicator", "iso_code", "value")
    return rank_rows(vals, "value", ["iso_code"], partition_by=["indicator"])


def top_countries(latest: DataFrame, countries: DataFrame, indicator: str = POPULATION, k: int = 20) -> DataFrame:
    """The k countries with the greatest latest value of one series."""
    vals = keep_countries(latest.where(F.col("indicator") == indicator), countries)
    top = top_k(vals.select("iso_code", "year", "value"), "value", k, tie=["iso_code"])
    named = country_attribute(top, countries, "name_short")
    ranked = rank_rows(named, "value", ["iso_code"], name="position")
    return ranked.select("position", "iso_code", "name_short", "year", "value")


def distinct_entities_estimate(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per series, a HyperLogLog estimate of distinct entities with values, and
    the exact row count."""
    known = obs.where(F.col("value").isNotNull())
    return known.groupBy("indicator").agg(
        F.approx_count_distinct("iso_code", rsd).cast("long").alias("entities"),
        F.count(F.lit(1)).alias("rows"),
    )


def quantiles_estimate(latest: DataFrame, countries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per series, approximate median and 90th percentile of countries' latest values."""
    vals = keep_countries(latest, countries)
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    agg = vals.groupBy("indicator").agg(F.count("value").alias("n"), q.alias("_q"))
    return agg.select("indicator", F.col("n").cast("long").alias("n"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def access_gap(latest: DataFrame, pop: DataFrame, countries: DataFrame) -> DataFrame:
    """People without electricity per country, and summed per continent."""
    acc = latest.where(F.col("indicator") == ELECTRICITY).select("iso_code", F.col("value").alias("access"))
    dim = countries.select(F.col("iso3").alias("iso_code"), "continent")
    rows = acc.join(pop, "iso_code").join(dim, "iso_code")
    rows = rows.withColumn("without_access", F.col("population") * (F.lit(100.0) - F.col("access")) / F.lit(100.0))
    per_country = rows.select(
        F.lit("country").alias("level"), F.col("iso_code").alias("name"), "population", "access", "without_access"
    )
    cont = rows.groupBy("continent").agg(
        F.sum("population").alias("population"), F.sum("without_access").alias("without_access")
    )
    per_continent = cont.select(
        F.lit("continent").alias("level"),
        F.col("continent").alias("name"),
        "population",
        ((F.lit(1.0) - F.try_divide(F.col("without_access"), F.col("population"))) * F.lit(100.0)).alias("access"),
        "without_access",
    )
    return per_country.unionByName(per_continent)


# -------------------------------------------------------------------- jobs
#
# Jobs that need only current values take ``current``: the path of a
# persisted current table to read instead of reducing every landed pull.


def current_indicator_snapshot(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """The current indicator table: newest pull per (entity, series, year)."""
    return current_snapshot(Tables(spark, folder, current).current_source())


def prepare_population(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Latest population per entity from current SP.POP.TOTL values."""
    return population_latest(Tables(spark, folder, current).current_source())


def latest_indicator_values(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Latest non-null current value of every series per entity."""
    return latest_values(current_values(Tables(spark, folder, current).current_source()))


def indicator_per_capita(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Series counted in persons or money, per person of the entity's latest population."""
    src = Tables(spark, folder, current).current_source()
    return per_capita_values(current_values(src), population_by_code(src))


def indicator_coverage(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Per series: how many countries have current data, over which years."""
    t = Tables(spark, folder, current)
    return coverage(t.indicator_observations, current_values(t.current_source()), t.countries)


def indicator_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every value revision between consecutive pulls."""
    return revisions(Tables(spark, folder).indicator_observations)


def duplicate_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose newest pulls, retrieved at the same time, disagree."""
    return tied_newest_values(Tables(spark, folder).indicator_observations)


def validate_indicator_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Landed indicator rows that break a basic rule, with the reason."""
    return invalid_pull_rows(Tables(spark, folder).indicator_observations)


def fill_series_gaps(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Every current series completed by straight-line interpolation."""
    return fill_gaps(current_values(Tables(spark, folder, current).current_source()))


def indicator_trend_slope(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Least-squares yearly trend of each series per country since 2000."""
    t = Tables(spark, folder, current)
    return trend_slopes(current_values(t.current_source()), t.countries)


def rank_by_indicator(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Global ranking of countries by their latest value of each series."""
    t = Tables(spark, folder, current)
    return ranked_latest(latest_values(current_values(t.current_source())), t.countries)


def top_countries_by_indicator(
    spark: SparkSession, folder: str, indicator: str = POPULATION, k: int = 20, current: str | None = None
) -> DataFrame:
    """The k countries with the largest latest value of one series."""
    t = Tables(spark, folder, current)
    latest = latest_values(current_values(t.current_source(), [indicator]))
    return top_countries(latest, t.countries, indicator, k)


def approx_distinct_entities_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct entities with data per series, over all pulls."""
    return distinct_entities_estimate(Tables(spark, folder).indicator_observations)


def approx_indicator_quantiles(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of countries' latest values per series."""
    t = Tables(spark, folder, current)
    return quantiles_estimate(latest_values(current_values(t.current_source())), t.countries)


def electricity_access_gap(spark: SparkSession, folder: str, current: str | None = None) -> DataFrame:
    """People without electricity per country and continent."""
    t = Tables(spark, folder, current)
    src = t.current_source()
    latest = latest_values(current_values(src, [ELECTRICITY]))
    return access_gap(latest, population_by_code(src), t.countries)


def changes_since_release(spark: SparkSession, folder: str, release: str = "2022-11-14 10:03:10") -> DataFrame:
    """Latest values added, removed or changed since the charts of ``release``."""
    return release_changes(Tables(spark, folder).indicator_observations, release)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

CURRENT_SQL = """
WITH current AS (
  SELECT iso_code, indicator, year, country_name, value, retrieved_at, pull_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY iso_code, indicator, year ORDER BY retrieved_at DESC, pull_id DESC) AS rn
    FROM indicator_observations) WHERE rn = 1)
"""

POPULATION_SQL = CURRENT_SQL + """,
population_latest AS (
  SELECT iso_code, country_name, max(year) AS year, arg_max(value, year) AS value
  FROM current WHERE indicator = 'SP.POP.TOTL' AND value IS NOT NULL
  GROUP BY iso_code, country_name),
population AS (
  SELECT iso_code, arg_max(value, year) AS population FROM current
  WHERE indicator = 'SP.POP.TOTL' AND value IS NOT NULL GROUP BY iso_code),
latest AS (
  SELECT iso_code, indicator, max(year) AS year, arg_max(value, year) AS value
  FROM current WHERE value IS NOT NULL GROUP BY iso_code, indicator)
"""

CURRENT_INDICATOR_SNAPSHOT_SQL = CURRENT_SQL + "SELECT * FROM current"

PREPARE_POPULATION_SQL = POPULATION_SQL + "SELECT iso_code, country_name, year, value FROM population_latest"

LATEST_INDICATOR_VALUES_SQL = POPULATION_SQL + "SELECT iso_code, indicator, year, value FROM latest"

INDICATOR_PER_CAPITA_SQL = POPULATION_SQL + """
SELECT c.iso_code, c.indicator, c.year, c.value, p.population, c.value / nullif(p.population, 0) AS per_capita
FROM current c LEFT JOIN population p USING (iso_code)
WHERE c.value IS NOT NULL AND c.indicator NOT LIKE '%.ZS' AND c.indicator NOT LIKE '%.ZG'
  AND c.indicator <> 'SP.POP.TOTL'
"""

INDICATOR_COVERAGE_SQL = CURRENT_SQL + """,
stats AS (
  SELECT indicator,
    count(DISTINCT CASE WHEN value IS NOT NULL THEN iso_code END) AS countries_with_data,
    min(CASE WHEN value IS NOT NULL THEN year END) AS first_year,
    max(CASE WHEN value IS NOT NULL THEN year END) AS last_year,
    count(value) AS values, count(*) AS cells
  FROM current WHERE iso_code IN (SELECT iso3 FROM countries) GROUP BY indicator),
pulls AS (SELECT indicator, count(DISTINCT pull_id) AS pulls FROM indicator_observations GROUP BY indicator)
SELECT p.indicator, coalesce(countries_with_data, 0)::BIGINT AS countries_with_data, first_year, last_year,
  coalesce(values, 0)::BIGINT AS values, coalesce(cells, 0)::BIGINT AS cells, pulls::BIGINT AS pulls
FROM pulls p LEFT JOIN stats s USING (indicator)
"""

INDICATOR_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT iso_code, indicator, year, value, retrieved_at, pull_id FROM indicator_observations),
o AS (SELECT *, lag(value) OVER w AS old_value, lag(pull_id) OVER w AS old_pull_id,
        row_number() OVER w AS pos
      FROM d WINDOW w AS (PARTITION BY iso_code, indicator, year ORDER BY retrieved_at, pull_id))
SELECT iso_code, indicator, year, old_pull_id, pull_id AS new_pull_id, old_value, value AS new_value,
  retrieved_at AS revised_at
FROM o WHERE pos > 1 AND old_value IS DISTINCT FROM value
"""

DUPLICATE_SNAPSHOT_KEYS_SQL = """
WITH t AS (SELECT *, max(retrieved_at) OVER (PARTITION BY iso_code, indicator, year) AS newest
           FROM indicator_observations),
v AS (SELECT DISTINCT iso_code, indicator, year, value FROM t WHERE retrieved_at = newest)
SELECT iso_code, indicator, year, count(*) AS n FROM v GROUP BY ALL HAVING count(*) > 1
"""

VALIDATE_INDICATOR_PULLS_SQL = """
SELECT DISTINCT pull_id, iso_code, country_name, indicator, year, value,
  CASE WHEN iso_code = '' THEN 'empty_code'
       WHEN year NOT BETWEEN 1960 AND 2022 THEN 'year_range'
       WHEN value < 0 THEN 'negative_value'
       WHEN indicator LIKE '%.ZS' AND value > 100 THEN 'percent_range' END AS reason
FROM indicator_observations
WHERE iso_code = '' OR year NOT BETWEEN 1960 AND 2022 OR value < 0
   OR (indicator LIKE '%.ZS' AND value > 100)
"""

FILL_SERIES_GAPS_SQL = CURRENT_SQL + """,
known AS (SELECT iso_code, indicator, year, value FROM current WHERE value IS NOT NULL),
span AS (SELECT iso_code, indicator, min(year) AS y0, max(year) AS y1 FROM known GROUP BY ALL),
grid AS (SELECT iso_code, indicator, unnest(range(y0, y1 + 1)) AS year FROM span),
j AS (SELECT g.iso_code, g.indicator, g.year, k.value,
        (SELECT max(year) FROM known k2 WHERE k2.iso_code = g.iso_code AND k2.indicator = g.indicator AND k2.year <= g.year) AS py,
        (SELECT min(year) FROM known k3 WHERE k3.iso_code = g.iso_code AND k3.indicator = g.indicator AND k3.year >= g.year) AS ny
      FROM grid g LEFT JOIN known k USING (iso_code, indicator, year))
SELECT j.iso_code, j.indicator, j.year::INT AS year,
  CASE WHEN j.value IS NOT NULL THEN j.value
       ELSE pv.value + (nv.value - pv.value) * (j.year - j.py)::DOUBLE / (j.ny - j.py)::DOUBLE END AS value,
  j.value IS NULL AS filled
FROM j
LEFT JOIN known pv ON pv.iso_code = j.iso_code AND pv.indicator = j.indicator AND pv.year = j.py
LEFT JOIN known nv ON nv.iso_code = j.iso_code AND nv.indicator = j.indicator AND nv.year = j.ny
"""

INDICATOR_TREND_SLOPE_SQL = CURRENT_SQL + """
SELECT iso_code, indicator, count(DISTINCT year)::BIGINT AS n,
  regr_slope(value, year::DOUBLE) AS slope, regr_intercept(value, year::DOUBLE) AS intercept,
  max(year) AS last_year
FROM current
WHERE value IS NOT NULL AND year BETWEEN 2000 AND 2022 AND iso_code IN (SELECT iso3 FROM countries)
GROUP BY iso_code, indicator HAVING count(DISTINCT year) >= 2
"""

RANK_BY_INDICATOR_SQL = POPULATION_SQL + """
SELECT indicator, iso_code, value,
  row_number() OVER (PARTITION BY indicator ORDER BY value DESC NULLS LAST, iso_code) AS rank
FROM latest WHERE iso_code IN (SELECT iso3 FROM countries)
"""

TOP_COUNTRIES_BY_INDICATOR_SQL = POPULATION_SQL + """
SELECT row_number() OVER (ORDER BY value DESC NULLS LAST, iso_code) AS position, l.iso_code,
  c.name_short, l.year, l.value
FROM latest l LEFT JOIN countries c ON c.iso3 = l.iso_code
WHERE l.indicator = 'SP.POP.TOTL' AND l.iso_code IN (SELECT iso3 FROM countries)
ORDER BY value DESC NULLS LAST, iso_code LIMIT 20
"""

ELECTRICITY_ACCESS_GAP_SQL = POPULATION_SQL + """,
rows AS (
  SELECT l.iso_code, c.continent, p.population, l.value AS access,
    p.population * (100 - l.value) / 100 AS without_access
  FROM latest l JOIN population p USING (iso_code) JOIN countries c ON c.iso3 = l.iso_code
  WHERE l.indicator = 'EG.ELC.ACCS.ZS')
SELECT 'country' AS level, iso_code AS name, population, access, without_access FROM rows
UNION ALL
SELECT 'continent', continent, sum(population), (1 - sum(without_access) / nullif(sum(population), 0)) * 100,
  sum(without_access)
FROM rows GROUP BY continent
"""

CHANGES_SINCE_RELEASE_SQL = """
WITH pulls AS (
  SELECT *, false AS is_old FROM indicator_observations
  UNION ALL SELECT *, true FROM indicator_observations WHERE retrieved_at <= TIMESTAMP '2022-11-14 10:03:10'),
current AS (
  SELECT * FROM pulls
  QUALIFY row_number() OVER (PARTITION BY is_old, iso_code, indicator, year ORDER BY retrieved_at DESC, pull_id DESC) = 1),
latest AS (
  SELECT * FROM current WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY is_old, iso_code, indicator ORDER BY year DESC) = 1),
o AS (SELECT iso_code, indicator, year AS old_year, value AS old_value FROM latest WHERE is_old),
n AS (SELECT iso_code, indicator, year AS new_year, value AS new_value FROM latest WHERE NOT is_old)
SELECT iso_code, indicator,
  CASE WHEN old_year IS NULL THEN 'added' WHEN new_year IS NULL THEN 'removed' ELSE 'changed' END AS change,
  old_year, old_value, new_year, new_value
FROM o FULL JOIN n USING (iso_code, indicator)
WHERE old_year IS DISTINCT FROM new_year OR old_value IS DISTINCT FROM new_value
"""
