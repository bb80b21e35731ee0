"""Country names, income classes and debt-distress ratings.

Free-text names (disaster records, mining sheets, the debt report, the
income sheet) are resolved to ISO3 codes with the country dimension's own
case-insensitive patterns; see :func:`terrastat.operators.lookup.resolve_names`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.text import null_sentinels
from terrastat.operators.lookup import NOT_FOUND, resolve_names
from terrastat.sources.catalog import Tables
from terrastat.sources.workbooks import read_workbook_sheets

# Where free-text country names occur: (table, column).
NAME_SOURCES = (
    ("disaster_records", "country"),
    ("mineral_production", "country"),
    ("debt_grid", "c0"),
    ("income_classes", "economy"),
)


def source_names(t: Tables) -> DataFrame:
    """Every name occurrence tagged by its source table: ``source, name``."""
    out = None
    for table, column in NAME_SOURCES:
        part = getattr(t, table).select(F.lit(table).alias("source"), F.col(column).alias("name"))
        out = part if out is None else out.unionByName(part)
    return out


def unresolved(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (source, name) that matches no country, its number of rows.

    Occurrences are counted first (a partial aggregate), so only the
    distinct names reach the pattern match."""
    counts = names.where(F.col("name").isNotNull()).groupBy("source", "name").agg(F.count(F.lit(1)).alias("n"))
    res = resolve_names(counts.select("name"), countries)
    lost = res.where(F.col("iso_code") == NOT_FOUND).select("name")
    return counts.join(lost, "name", "left_semi").select("source", "name", "n")


def income_levels(income: DataFrame) -> DataFrame:
    """``iso_code, income_level`` for economies with a group (note lines drop out)."""
    return income.where(F.col("code").isNotNull() & F.col("income_group").isNotNull()).select(
        F.col("code").alias("iso_code"), F.col("income_group").alias("income_level")
    )


def debt_distress(grid: DataFrame, countries: DataFrame) -> DataFrame:
    """Debt-distress rating per resolved country code; the latest line wins.

    Banner, header, subtotal and footnote lines resolve to no country and drop
    out; ``…`` and empty ratings become null."""
    lines = grid.select("line_no", F.col("c0").alias("name"), F.col("c2").alias("rating"))
    res = resolve_names(lines.select("name"), countries).where(F.col("iso_code") != NOT_FOUND)
    joined = lines.join(res.select("name", "iso_code"), "name")
    best = joined.groupBy("iso_code").agg(F.max_by("rating", "line_no").alias("rating"))
    return best.select("iso_code", null_sentinels("rating").alias("debt_distress"))


def crosstab(debt: DataFrame, income: DataFrame) -> DataFrame:
    """Countries per (income level, debt rating)."""
    inc = income_levels(income).groupBy("iso_code").agg(F.max("income_level").alias("income_level"))
    rows = debt.join(inc, "iso_code", "left").select(
        F.coalesce("income_level", F.lit("Unclassified")).alias("income_level"),
        F.coalesce("debt_distress", F.lit("Unrated")).alias("debt_distress"),
        "iso_code",
    )
    return rows.groupBy("income_level", "debt_distress").agg(F.count_distinct("iso_code").alias("countries"))


INCOME_SHEET = "List of economies"
INCOME_COLUMNS = ("Economy", "Code", "Region", "Income group", "Lending category")


def read_income_sheet(spark: SparkSession, path: str, sheet: str = INCOME_SHEET, glob: str = "*.xlsx") -> DataFrame:
    """The lines of :func:`read_income_workbook` with their ``workbook, sheet, row_no``."""
    raw = read_workbook_sheets(spark, path, INCOME_COLUMNS, sheets=[sheet], glob=glob)
    return raw.select(
        "workbook", "sheet", "row_no", F.col("Economy").alias("economy"), F.col("Code").alias("code"), F.col("Region").alias("region"),
        F.col("Income group").alias("income_group"), F.col("Lending category").alias("lending_category"),
    )


def read_income_workbook(spark: SparkSession, path: str, sheet: str = INCOME_SHEET, glob: str = "*.xlsx") -> DataFrame:
    """The income classification sheet as ``economy, code, region,
    income_group, lending_category`` (note lines carry only ``economy``)."""
    return read_income_sheet(spark, path, sheet, glob).drop("workbook", "sheet", "row_no")


# -------------------------------------------------------------------- jobs


def prepare_income_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Income group per economy code, for economies that have one."""
    return income_levels(Tables(spark, folder).income_classes)


def resolve_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct free-text country name in the sources, resolved to a code."""
    t = Tables(spark, folder)
    return resolve_names(source_names(t).select("name"), t.countries)


def unresolved_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the sources that match no country, per source, with counts."""
    t = Tables(spark, folder)
    return unresolved(source_names(t), t.countries)


def prepare_debt_distress(spark: SparkSession, folder: str) -> DataFrame:
    """Debt-distress rating per country code from the extracted report grid."""
    t = Tables(spark, folder)
    return debt_distress(t.debt_grid, t.countries)


def debt_income_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Number of countries per income group and debt-distress rating."""
    t = Tables(spark, folder)
    return crosstab(debt_distress(t.debt_grid, t.countries), t.income_classes)




PREPARE_INCOME_LEVELS_SQL = """
SELECT code AS iso_code, income_group AS income_level FROM income_classes
WHERE code IS NOT NULL AND income_group IS NOT NULL
"""
