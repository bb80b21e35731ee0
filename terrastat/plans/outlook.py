"""Economic outlook database: reshape, parse and latest values.

The outlook is published wide (one text column per year, ``y1980`` ...
``y2027``) with printed numbers (``1,854.626``), missing markers (``--``,
``n/a``) and footer lines.  Everything downstream reads the long numeric
form built by :func:`outlook_long`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numeric import is_number_text, parse_number, parse_number_strict, pct_change
from terrastat.operators.columns import drop_unnamed
from terrastat.operators.latest import latest_row
from terrastat.operators.lookup import keep_countries
from terrastat.operators.reshape import melt_years, year_columns
from terrastat.sources.catalog import Tables

GDP = "NGDPD"
GDP_PER_CAPITA = "NGDPDPC"
MISSING_MARKERS = ("--", "n/a", "NA", "nan")
ID_COLUMNS = ["iso", "weo_subject_code", "subject_descriptor", "units", "scale"]


def outlook_cells(
    outlook: DataFrame, subjects: Sequence[str] | None = None, years: tuple[int, int] | None = None
) -> DataFrame:
    """Data rows melted to one text cell per year: ``iso, weo_subject_code,
    subject_descriptor, units, scale, year, cell``.

    ``subjects`` and ``years`` (inclusive bounds) restrict the rows and the
    year columns before the melt, so the scan reads only those columns."""
    cols = year_columns(outlook.columns)
    if years is not None:
        cols = {c: y for c, y in cols.items() if years[0] <= y <= years[1]}
    rows = outlook.where(F.col("iso").isNotNull())
    if subjects is not None:
        rows = rows.where(F.col("weo_subject_code").isin(list(subjects)))
    return melt_years(rows, ID_COLUMNS, cols, "year", "cell", cast="string")


def outlook_long(
    outlook: DataFrame,
    strip_hyphens: bool = False,
    subjects: Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """One numeric value per country, subject and year; unparsable and empty
    cells are dropped.  ``strip_hyphens`` reproduces the original tables,
    which removed every hyphen (so negative numbers turned positive).
    ``subjects`` and ``years`` limit what is read and melted."""
    cells = outlook_cells(outlook, subjects, years)
    value = parse_number(F.col("cell"), strip_hyphens=strip_hyphens)
    out = cells.select(
        F.col("iso").alias("iso_code"),
        F.col("weo_subject_code").alias("indicator"),
        F.col("subject_descriptor").alias("indicator_name"),
        "units",
        "scale",
        "year",
        value.alias("value"),
    )
    return out.where(F.col("value").isNotNull())


def outlook_latest(long: DataFrame, subject: str, min_year: int = 2018, target_year: int = 2022, scale: float = 1.0) -> DataFrame:
    """Latest value of one subject per country in ``[min_year, target_year]``:
    ``iso_code, value`` (times ``scale``)."""
    rows = long.where((F.col("indicator") == subject) & F.col("year").between(min_year, target_year))
    latest = latest_row(rows, ["iso_code"], "year", ["value"], tie=["value"])
    return latest.select("iso_code", (F.col("value") * F.lit(float(scale))).alias("value"))


def outlook_latest_wide(
    long: DataFrame, subjects: dict[str, tuple[str, float]], min_year: int = 2018, target_year: int = 2022
) -> DataFrame:
    """Latest value of several subjects per country side by side, in one
    aggregate: ``{column: (subject, scale)}``."""
    rows = long.where(F.col("indicator").isin([s for s, _ in subjects.values()]) & F.col("year").between(min_year, target_year))
    order = F.struct("year", "value")
    cols = [
        (F.max_by("value", F.when(F.col("indicator") == subject, order)) * F.lit(float(scale))).alias(name)
        for name, (subject, scale) in subjects.items()
    ]
    return rows.groupBy("iso_code").agg(*cols)


def latest_subjects(long: DataFrame, min_year: int = 2018, target_year: int = 2022) -> DataFrame:
    """Latest value of every subject per country within the window, with its year."""
    rows = long.where(F.col("year").between(min_year, target_year))
    return latest_row(rows, ["iso_code", "indicator"], "year", ["value"], tie=["value"])


def gdp_growth(long: DataFrame, countries: DataFrame, start: int = 2022, end: int = 2027) -> DataFrame:
    """Percent change of GDP (billions of US dollars) between two years."""
    rows = keep_countries(long.where((F.col("indicator") == GDP) & F.col("year").isin(start, end)), countries)
    wide = rows.groupBy("iso_code").agg(
        F.max(F.when(F.col("year") == start, F.col("value"))).alias("gdp_start"),
        F.max(F.when(F.col("year") == end, F.col("value"))).alias("gdp_end"),
    )
    return wide.select("iso_code", "gdp_start", "gdp_end", pct_change("gdp_start", "gdp_end").alias("change_pct"))


def bad_cells(outlook: DataFrame) -> DataFrame:
    """Year cells that are neither a number nor a known missing marker."""
    cells = outlook_cells(outlook)
    t = F.trim(F.col("cell"))
    good = F.col("cell").isNull() | (t == F.lit("")) | t.isin(list(MISSING_MARKERS)) | is_number_text(F.col("cell"))
    return cells.where(~good).select("iso", "weo_subject_code", "year", "cell")


def strict_values(outlook: DataFrame, missing: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """Year cells converted strictly: commas stripped, known missing markers
    and empty text null, and any other non-number stops the job."""
    cells = outlook_cells(outlook)
    label = F.concat_ws("/", F.col("iso"), F.col("weo_subject_code"), F.col("year").cast("string"))
    value = parse_number_strict(F.col("cell"), missing, label)
    return cells.select(
        F.col("iso").alias("iso_code"), F.col("weo_subject_code").alias("indicator"), "year", value.alias("value")
    )


# -------------------------------------------------------------------- jobs


def prepare_economic_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """The outlook as one numeric value per country, subject and year."""
    return outlook_long(Tables(spark, folder).economic_outlook)


def prepare_economic_outlook_parity(spark: SparkSession, folder: str) -> DataFrame:
    """The outlook reshape with every hyphen removed before parsing, as originally published."""
    return outlook_long(Tables(spark, folder).economic_outlook, strip_hyphens=True)


def latest_gdp(spark: SparkSession, folder: str, min_year: int = 2018, target_year: int = 2022) -> DataFrame:
    """Latest GDP in US dollars per country within the year window."""
    long = outlook_long(Tables(spark, folder).economic_outlook, subjects=[GDP], years=(min_year, target_year))
    return outlook_latest(long, GDP, min_year, target_year, scale=1e9)


def latest_gdp_per_capita(spark: SparkSession, folder: str, min_year: int = 2018, target_year: int = 2022) -> DataFrame:
    """Latest GDP per person in US dollars per country within the year window."""
    long = outlook_long(Tables(spark, folder).economic_outlook, subjects=[GDP_PER_CAPITA], years=(min_year, target_year))
    return outlook_latest(long, GDP_PER_CAPITA, min_year, target_year)


def latest_outlook_as_of(spark: SparkSession, folder: str, min_year: int = 2018, target_year: int = 2022) -> DataFrame:
    """Latest value of every outlook subject per country as of a target year."""
    long = outlook_long(Tables(spark, folder).economic_outlook, years=(min_year, target_year))
    return latest_subjects(long, min_year, target_year)


def outlook_gdp_growth(spark: SparkSession, folder: str, start: int = 2022, end: int = 2027) -> DataFrame:
    """Percent change of GDP per country between two outlook years."""
    t = Tables(spark, folder)
    long = outlook_long(t.economic_outlook, subjects=[GDP], years=(min(start, end), max(start, end)))
    return gdp_growth(long, t.countries, start, end)


def outlook_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Outlook year cells that are neither a number nor a known missing marker."""
    return bad_cells(Tables(spark, folder).economic_outlook)


def parse_outlook_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Outlook cells as numbers, failing on any text that is not a number."""
    return strict_values(Tables(spark, folder).economic_outlook)


def drop_unnamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The outlook without reader-unnamed columns (blank trailing headers)."""
    return drop_unnamed(Tables(spark, folder).economic_outlook)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

_YEARS = ", ".join(f"y{y}" for y in range(1980, 2028))

OUTLOOK_CELLS_SQL = f"""
WITH cells AS (
  SELECT iso, weo_subject_code, subject_descriptor, units, scale, substr(ycol, 2)::INT AS year, cell
  FROM (UNPIVOT (SELECT iso, weo_subject_code, subject_descriptor, units, scale, {_YEARS}
                 FROM economic_outlook WHERE iso IS NOT NULL)
        ON {_YEARS} INTO NAME ycol VALUE cell))
"""

_PARSE = """CASE WHEN regexp_full_match(trim({x}), '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN trim({x})::DOUBLE END"""

OUTLOOK_LONG_SQL = OUTLOOK_CELLS_SQL + """,
long AS (
  SELECT iso AS iso_code, weo_subject_code AS indicator, subject_descriptor AS indicator_name, units, scale, year,
    """ + _PARSE.format(x="replace(cell, ',', '')") + """ AS value
  FROM cells)
"""

OUTLOOK_LONG_PARITY_SQL = OUTLOOK_CELLS_SQL + """,
long AS (
  SELECT iso AS iso_code, weo_subject_code AS indicator, subject_descriptor AS indicator_name, units, scale, year,
    """ + _PARSE.format(x="replace(replace(cell, ',', ''), '-', '')") + """ AS value
  FROM cells)
"""

PREPARE_ECONOMIC_OUTLOOK_SQL = OUTLOOK_LONG_SQL + "SELECT * FROM long WHERE value IS NOT NULL"

PREPARE_ECONOMIC_OUTLOOK_PARITY_SQL = OUTLOOK_LONG_PARITY_SQL + "SELECT * FROM long WHERE value IS NOT NULL"

LATEST_GDP_SQL = OUTLOOK_LONG_SQL + """
SELECT iso_code, max_by(value, (year, value)) * 1e9 AS value FROM long
WHERE value IS NOT NULL AND indicator = 'NGDPD' AND year BETWEEN 2018 AND 2022 GROUP BY iso_code
"""

LATEST_GDP_PER_CAPITA_SQL = OUTLOOK_LONG_SQL + """
SELECT iso_code, max_by(value, (year, value)) AS value FROM long
WHERE value IS NOT NULL AND indicator = 'NGDPDPC' AND year BETWEEN 2018 AND 2022 GROUP BY iso_code
"""

LATEST_OUTLOOK_AS_OF_SQL = OUTLOOK_LONG_SQL + """
SELECT iso_code, indicator, max(year) AS year, max_by(value, (year, value)) AS value FROM long
WHERE value IS NOT NULL AND year BETWEEN 2018 AND 2022 GROUP BY iso_code, indicator
"""

OUTLOOK_GDP_GROWTH_SQL = OUTLOOK_LONG_SQL + """,
g AS (SELECT iso_code, max(CASE WHEN year = 2022 THEN value END) AS gdp_start,
        max(CASE WHEN year = 2027 THEN value END) AS gdp_end
      FROM long WHERE value IS NOT NULL AND indicator = 'NGDPD' AND year IN (2022, 2027)
        AND iso_code IN (SELECT iso3 FROM countries) GROUP BY iso_code)
SELECT iso_code, gdp_start, gdp_end, (gdp_end - gdp_start) / nullif(gdp_start, 0) * 100 AS change_pct FROM g
"""

OUTLOOK_BAD_CELLS_SQL = OUTLOOK_CELLS_SQL + """
SELECT iso, weo_subject_code, year, cell FROM cells
WHERE NOT (trim(cell) = '' OR trim(cell) IN ('--', 'n/a', 'NA', 'nan')
  OR (regexp_full_match(trim(cell), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)?(\\.[0-9]+)?')
      AND regexp_matches(cell, '[0-9]')))
"""
