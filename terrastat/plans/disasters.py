"""Disaster records: cleaning, yearly totals and the climate-events chart.

The export repeats about one record in seventy, so every job first reduces
to distinct records.  Copies are whole-row identical, so a ``distinct`` over
the few columns a job needs is exact, runs as a map-side hash aggregate, and
partitions by record id, which no hot country can skew.  Country filters on
a grouping key (the continent of the code) run before any shuffle; filters
on totals (share of population, the Storm exclusion) run after, because the
per-country Total must still count every type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.operators.lookup import country_attribute, filter_countries, keep_countries
from terrastat.plans.indicators import POPULATION_SQL, population_by_code
from terrastat.sources.catalog import Tables
from terrastat.sources.workbooks import read_workbook_sheets

CLIMATE_TYPES = ("Drought", "Storm", "Flood")
TOTAL = "Total"


# The export's header names of the columns read from its workbooks, with their names and types here.
EXPORT_COLUMNS = {
    "Dis No": ("dis_no", "string"),
    "Year": ("year", "int"),
    "Disaster Type": ("disaster_type", "string"),
    "ISO": ("iso_code", "string"),
    "Total Affected": ("total_affected", "double"),
}
EXPORT_BANNER_ROWS = 6


def read_export_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Disaster records from the export's workbooks, as typed rows: one per
    data row below the six banner rows, copies included.  Text keeps its case
    and white space; blank cells and empty text are null."""
    rows = read_workbook_sheets(spark, path, list(EXPORT_COLUMNS), skip_rows=EXPORT_BANNER_ROWS, glob=glob)

    def typed(source: str, name: str, kind: str) -> Column:
        cell = F.nullif(F.col(source), F.lit(""))
        return (cell.cast("double").cast(kind) if kind == "int" else cell.cast(kind)).alias(name)

    return rows.select(*[typed(source, name, kind) for source, (name, kind) in EXPORT_COLUMNS.items()])


def distinct_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct records, keeping ``columns`` (which should include ``dis_no``)."""
    return records.select(*columns).distinct()


def climate_records(
    records: DataFrame, start_year: int | None, types: Sequence[str] | None = CLIMATE_TYPES
) -> DataFrame:
    """Distinct records of the listed types (matched exactly) from ``start_year``
    on, with a code: ``dis_no, year, disaster_type, iso_code, total_affected``."""
    cond = F.col("iso").isNotNull()
    if start_year is not None:
        cond = cond & (F.col("year") >= start_year)
    if types is not None:
        cond = cond & F.col("disaster_type").isin(list(types))
    rows = records.where(cond).select(
        "dis_no", "year", "disaster_type", F.col("iso").alias("iso_code"), "total_affected"
    )
    return rows.distinct()


def yearly_totals(records: DataFrame, start_year: int = 2000, types: Sequence[str] = CLIMATE_TYPES) -> DataFrame:
    """People affected (missing as 0) and record counts per year, type and code."""
    rows = climate_records(records, start_year, types)
    return rows.groupBy("year", "disaster_type", "iso_code").agg(
        F.sum(F.coalesce("total_affected", F.lit(0.0))).alias("total_affected"),
        F.count(F.lit(1)).alias("events"),
    )


def with_totals(
    rows: DataFrame, key: str = "iso_code", kind: str = "disaster_type", events: str | None = None
) -> DataFrame:
    """Sum and count per (key, kind) plus one ``Total`` row per key, in one
    grouping-sets aggregate (no grand total).  Rows are records, or partial
    totals when ``events`` names their count column (then counts are summed)."""
    count = F.count(F.lit(1)) if events is None else F.sum(events)
    agg = rows.groupingSets([[key, kind], [key]], key, kind).agg(
        F.sum(F.coalesce("total_affected", F.lit(0.0))).alias("total_affected"),
        count.alias("events"),
        F.grouping(kind).alias("_g"),
    )
    return agg.select(
        key,
        F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(kind)).alias(kind),
        "total_affected",
        F.col("events").cast("long").alias("events"),
    )


def collapse_years(yearly: DataFrame) -> DataFrame:
    """Re-sum yearly totals per code and type (events are summed, not recounted)."""
    return yearly.groupBy("iso_code", "disaster_type").agg(
        F.sum("total_affected").alias("total_affected"), F.sum("events").cast("long").alias("events")
    )


def affected_share(totals: DataFrame, pop: DataFrame) -> DataFrame:
    """Adds ``total_affected_per_capita`` = affected / latest population x 100."""
    side = pop.select(F.col("iso_code").alias("_pk"), "population")
    joined = totals.join(side, F.col("iso_code") == F.col("_pk"), "left")
    share = F.try_divide(F.col("total_affected"), F.col("population")) * F.lit(100.0)
    return joined.select(*totals.columns, share.alias("total_affected_per_capita"))


def climate_events_table(
    records: DataFrame,
    countries: DataFrame,
    pop: DataFrame,
    start_year: int = 2020,
    types: Sequence[str] = CLIMATE_TYPES,
    continent: str = "Africa",
    threshold: float = 1.0,
    drop_type: str = "Storm",
) -> DataFrame:
    """People affected and events per country and type, plus Total, for one
    continent, kept where at least ``threshold`` % of the population was
    affected; ``drop_type`` rows are removed only after totalling."""
    rows = filter_countries(climate_records(records, start_year, types), countries, "continent", [continent])
    totals = affected_share(with_totals(rows), pop)
    named = country_attribute(totals, countries, "name_short", out="country")
    kept = named.where((F.col("total_affected_per_capita") >= threshold) & (F.col("disaster_type") != drop_type))
    return kept.select(
        "iso_code",
        "disaster_type",
        F.col("total_affected").cast("long").alias("total_affected"),
        "events",
        "country",
        "total_affected_per_capita",
    )


def affected_share_world(records: DataFrame, countries: DataFrame, pop: DataFrame, start_year: int = 2000) -> DataFrame:
    """Per country (any continent), affected people per type and in total as a
    percent of population, without threshold."""
    rows = keep_countries(climate_records(records, start_year), countries)
    totals = affected_share(with_totals(rows), pop)
    with_cont = country_attribute(totals, countries, "continent")
    return with_cont.select(
        "iso_code", "continent", "disaster_type", "total_affected", "events", "total_affected_per_capita"
    )


def subtotals(records: DataFrame, start_year: int = 2000) -> DataFrame:
    """Per code and (trimmed) type, and a Total per code, for all types."""
    rows = climate_records(records, start_year, types=None).withColumn(
        "disaster_type", F.btrim(F.col("disaster_type"), F.lit(" \t\n\r\x0b\x0c"))
    )
    return with_totals(rows)


def trend_by_continent(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Yearly affected people, events and countries per continent and type."""
    rows = climate_records(records, None)
    dim = countries.select(F.col("iso3").alias("iso_code"), "continent")
    rows = rows.join(dim, "iso_code")
    return rows.groupBy("continent", "year", "disaster_type").agg(
        F.sum(F.coalesce("total_affected", F.lit(0.0))).alias("total_affected"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("iso_code").alias("countries"),
    )


def recovery_time(records: DataFrame, countries: DataFrame, types: Sequence[str] = CLIMATE_TYPES) -> DataFrame:
    """Records and mean months since the record before, per country and decade.

    The gaps of neighbouring records add up to the time from the record before
    the decade to the decade's last one.  So a decade's count, first and last
    month are enough, and no task has to order a country's records.
    """
    rows = records.where(F.col("disaster_type").isin(list(types))).select(
        "dis_no", F.col("iso").alias("iso_code"), "start_year", "start_month"
    )
    month = F.col("start_year") * 12 + F.coalesce("start_month", F.lit(1)) - 1
    decade = (F.floor(F.col("start_year") / F.lit(10)) * 10).cast("int")
    per_decade = keep_countries(rows, countries).distinct().groupBy("iso_code", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("events"), F.min(month).alias("_first"), F.max(month).alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("iso_code").orderBy("decade"))
    gaps = F.col("events") - F.col("_before").isNull().cast("int")
    months = F.col("_last") - F.coalesce("_before", "_first")
    return per_decade.withColumn("_before", before).select(
        "iso_code", "decade", "events", F.try_divide(months.cast("double"), gaps).alias("mean_gap_months")
    )


def hotspots(records: DataFrame, countries: DataFrame, types: Sequence[str] = CLIMATE_TYPES) -> DataFrame:
    """Places named in records' locations, with the records that name them.

    A location lists places between commas and semicolons.  A place is
    compared without regard to case and white space, and counts once a record.
    """
    rows = records.where(F.col("disaster_type").isin(list(types)) & F.col("location").isNotNull()).select(
        "dis_no", F.col("iso").alias("iso_code"), "year", "location"
    )
    spaced = F.lower(F.regexp_replace("location", r"[\s\x0B\p{Z}]+", " "))
    places = F.array_distinct(F.transform(F.split(spaced, "[,;]"), lambda part: F.trim(part)))
    named = keep_countries(rows, countries).distinct().select("iso_code", "year", F.explode(places).alias("place"))
    return named.where(F.col("place") != "").groupBy("iso_code", "place").agg(
        F.count(F.lit(1)).alias("events"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def late_entries(records: DataFrame, min_lag_days: int = 365) -> DataFrame:
    """Records entered more than ``min_lag_days`` after the event began."""
    rows = distinct_records(
        records, ["dis_no", "iso", "disaster_type", "year", "start_year", "start_month", "start_day", "entry_date"]
    )
    start = F.to_date(
        F.try_make_timestamp_ntz(
            F.col("start_year"),
            F.coalesce("start_month", F.lit(1)),
            F.coalesce("start_day", F.lit(1)),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        )
    )
    lag = F.datediff(F.to_date("entry_date"), start).cast("long")
    return rows.select("dis_no", "iso", "disaster_type", "year", "entry_date", lag.alias("lag_days")).where(
        F.col("lag_days") > min_lag_days
    )


def top_countries_by_records(records: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Codes holding at least ``min_share`` % of distinct records.

    Counts are exact: a per-code count is a map-side combined aggregate whose
    shuffle carries at most one row per code and map task, however skewed the
    codes are, so no sketch is needed to bound the cost."""
    rows = distinct_records(records.where(F.col("iso").isNotNull()), ["dis_no", "iso"])
    per = rows.groupBy("iso").agg(F.count(F.lit(1)).alias("records"))
    total = per.agg(F.sum("records").alias("_n")).withColumn("_one", F.lit(1))
    out = per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    share = F.col("records") / F.col("_n") * F.lit(100.0)
    return out.select("iso", F.col("records").cast("long").alias("records"), share.alias("share")).where(
        F.col("share") >= min_share
    )


RECORD_COLUMNS = [
    "dis_no", "year", "disaster_type", "disaster_subtype", "iso", "country", "continent",
    "total_affected", "total_deaths", "total_damage_kusd", "entry_date", "last_update",
]


def land_records(records: DataFrame, countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct records into clean rows (all source columns plus
    ``in_countries``) and quarantined rows (with ``reason``)."""
    rows = records.distinct()
    reason = F.when(F.col("iso").isNull(), F.lit("null_iso")).when(F.col("year").isNull(), F.lit("null_year"))
    tagged = rows.withColumn("reason", reason)
    dim = countries.select(F.col("iso3").alias("_ck")).distinct()
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    good = good.join(dim, F.col("iso") == F.col("_ck"), "left").select(
        *[F.col(c) for c in rows.columns], F.col("_ck").isNotNull().alias("in_countries")
    )
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


# -------------------------------------------------------------------- jobs


def _population(t: Tables) -> DataFrame:
    return population_by_code(t.current_source())


def climate_events(
    spark: SparkSession,
    folder: str,
    start_year: int = 2020,
    continent: str = "Africa",
    threshold: float = 1.0,
    current: str | None = None,
) -> DataFrame:
    """African countries where droughts or floods affected at least 1 % of people."""
    t = Tables(spark, folder, current)
    return climate_events_table(
        t.disaster_records, t.countries, _population(t), start_year, continent=continent, threshold=threshold
    )


def prepare_disasters(spark: SparkSession, folder: str, start_year: int = 2000) -> DataFrame:
    """Yearly totals of affected people and records per country and climate type."""
    return yearly_totals(Tables(spark, folder).disaster_records, start_year)


def disaster_subtotals(spark: SparkSession, folder: str, start_year: int = 2000) -> DataFrame:
    """Affected people and records per country and type with a Total per country."""
    return subtotals(Tables(spark, folder).disaster_records, start_year)


def disaster_affected_share_world(
    spark: SparkSession, folder: str, start_year: int = 2000, current: str | None = None
) -> DataFrame:
    """Affected people per type and in total as a percent of population, all countries."""
    t = Tables(spark, folder, current)
    return affected_share_world(t.disaster_records, t.countries, _population(t), start_year)


def disaster_trend_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly affected people and records per continent and climate type."""
    t = Tables(spark, folder)
    return trend_by_continent(t.disaster_records, t.countries)


def late_disaster_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Records entered more than a year after the event began."""
    return late_entries(Tables(spark, folder).disaster_records)


def approx_top_disaster_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries holding at least 1 % of all distinct disaster records."""
    return top_countries_by_records(Tables(spark, folder).disaster_records)


def ingest_disaster_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean record table (one row per record); quarantined rows are left out."""
    t = Tables(spark, folder)
    good, _ = land_records(t.disaster_records, t.countries)
    return good.select(*RECORD_COLUMNS, "in_countries")


def disaster_recovery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Months countries have between one climate disaster and the next, per decade."""
    t = Tables(spark, folder)
    return recovery_time(t.disaster_records, t.countries)


def disaster_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Places within countries that climate disasters strike again and again."""
    t = Tables(spark, folder)
    return hotspots(t.disaster_records, t.countries)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

_CLIMATE_ROWS = """,
recs AS (SELECT DISTINCT dis_no, year, disaster_type, iso AS iso_code, total_affected
         FROM disaster_records
         WHERE iso IS NOT NULL AND year >= {start} AND disaster_type IN ('Drought', 'Storm', 'Flood')),
totals AS (
  SELECT iso_code, CASE WHEN grouping(disaster_type) = 1 THEN 'Total' ELSE disaster_type END AS disaster_type,
    sum(coalesce(total_affected, 0)) AS total_affected, count(*)::BIGINT AS events
  FROM recs GROUP BY GROUPING SETS ((iso_code, disaster_type), (iso_code)))
"""

CLIMATE_EVENTS_SQL = POPULATION_SQL + _CLIMATE_ROWS.format(start=2020) + """
SELECT t.iso_code, t.disaster_type, trunc(t.total_affected)::BIGINT AS total_affected, t.events,
  c.name_short AS country, t.total_affected / nullif(p.population, 0) * 100 AS total_affected_per_capita
FROM totals t LEFT JOIN population p USING (iso_code) JOIN countries c ON c.iso3 = t.iso_code
WHERE c.continent = 'Africa' AND t.total_affected / nullif(p.population, 0) * 100 >= 1
  AND t.disaster_type <> 'Storm'
"""

DISASTER_AFFECTED_SHARE_WORLD_SQL = POPULATION_SQL + _CLIMATE_ROWS.format(start=2000) + """
SELECT t.iso_code, c.continent, t.disaster_type, t.total_affected, t.events,
  t.total_affected / nullif(p.population, 0) * 100 AS total_affected_per_capita
FROM totals t LEFT JOIN population p USING (iso_code) JOIN countries c ON c.iso3 = t.iso_code
"""

PREPARE_DISASTERS_SQL = """
WITH recs AS (SELECT DISTINCT dis_no, year, disaster_type, iso AS iso_code, total_affected
              FROM disaster_records
              WHERE iso IS NOT NULL AND year >= 2000 AND disaster_type IN ('Drought', 'Storm', 'Flood'))
SELECT year, disaster_type, iso_code, sum(coalesce(total_affected, 0)) AS total_affected, count(*)::BIGINT AS events
FROM recs GROUP BY ALL
"""

DISASTER_SUBTOTALS_SQL = """
WITH recs AS (SELECT DISTINCT dis_no, trim(disaster_type) AS disaster_type, iso AS iso_code, total_affected
              FROM disaster_records WHERE iso IS NOT NULL AND year >= 2000)
SELECT iso_code, CASE WHEN grouping(disaster_type) = 1 THEN 'Total' ELSE disaster_type END AS disaster_type,
  sum(coalesce(total_affected, 0)) AS total_affected, count(*)::BIGINT AS events
FROM recs GROUP BY GROUPING SETS ((iso_code, disaster_type), (iso_code))
"""

DISASTER_TREND_BY_CONTINENT_SQL = """
WITH recs AS (SELECT DISTINCT dis_no, year, disaster_type, iso, total_affected FROM disaster_records
              WHERE disaster_type IN ('Drought', 'Storm', 'Flood'))
SELECT c.continent, r.year, r.disaster_type, sum(coalesce(total_affected, 0)) AS total_affected,
  count(*)::BIGINT AS events, count(DISTINCT iso)::BIGINT AS countries
FROM recs r JOIN countries c ON c.iso3 = r.iso GROUP BY ALL
"""

LATE_DISASTER_ENTRIES_SQL = """
WITH recs AS (SELECT DISTINCT dis_no, iso, disaster_type, year, start_year, start_month, start_day, entry_date
              FROM disaster_records),
d AS (SELECT *, try_cast(printf('%04d-%02d-%02d', start_year, coalesce(start_month, 1), coalesce(start_day, 1)) AS DATE) AS start
      FROM recs)
SELECT dis_no, iso, disaster_type, year, entry_date, date_diff('day', start, entry_date::DATE)::BIGINT AS lag_days
FROM d WHERE date_diff('day', start, entry_date::DATE) > 365
"""

INGEST_DISASTER_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT * FROM disaster_records)
SELECT dis_no, year, disaster_type, disaster_subtype, iso, country, continent, total_affected, total_deaths,
  total_damage_kusd, entry_date, last_update, iso IN (SELECT iso3 FROM countries) AS in_countries
FROM recs WHERE iso IS NOT NULL AND year IS NOT NULL
"""

DISASTER_RECOVERY_TIME_SQL = """
WITH r AS (
  SELECT DISTINCT dis_no, iso AS iso_code, start_year, start_year * 12 + coalesce(start_month, 1) AS month FROM disaster_records
  WHERE disaster_type IN ('Drought', 'Storm', 'Flood') AND iso IN (SELECT iso3 FROM countries)),
g AS (SELECT *, month - lag(month) OVER (PARTITION BY iso_code ORDER BY month, dis_no) AS gap FROM r)
SELECT iso_code, (floor(start_year / 10) * 10)::INT AS decade, count(*) AS events, avg(gap) AS mean_gap_months
FROM g GROUP BY ALL
"""

DISASTER_HOTSPOTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT dis_no, iso AS iso_code, year, location FROM disaster_records
  WHERE disaster_type IN ('Drought', 'Storm', 'Flood') AND iso IN (SELECT iso3 FROM countries)),
parts AS (SELECT dis_no, iso_code, year, unnest(string_split(replace(location, ';', ','), ',')) AS part FROM r),
p AS (
  SELECT DISTINCT dis_no, iso_code, year, lower(trim(regexp_replace(part, '[\s\x0B\pZ]+', ' ', 'g'))) AS place FROM parts)
SELECT iso_code, place, count(*) AS events, min(year) AS first_year, max(year) AS last_year
FROM p WHERE place <> '' GROUP BY iso_code, place
"""
