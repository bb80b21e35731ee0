"""Mining statistics: transition minerals and producer concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.text import recode
from terrastat.operators.columns import exclude_value
from terrastat.operators.lookup import NOT_FOUND, attach_resolved, country_attribute
from terrastat.functions.numeric import parse_decimal
from terrastat.sources.catalog import Tables
from terrastat.sources.workbooks import ALL_SHEETS, read_workbook_sheets

# Sheets of the minerals needed for the energy transition, as the workbook names them.
TRANSITION_MINERALS = (
    "Cobalt", "Copper", "Chromium (Cr2O3)", "Manganese", "Platinum", "Aluminium", "Lithium (Li2O)",
)

# Printed names the dimension's patterns do not expect.
NAME_ALIASES = {"Congo, D.R.": "Congo, Dem. Rep."}


def stack_sheets(production: DataFrame, sheets: Sequence[str] = TRANSITION_MINERALS) -> DataFrame:
    """The chosen sheets as one table without their ``Total`` lines (lines
    with no country stay): ``country, unit, prod_2020, share_pct, mineral``."""
    rows = exclude_value(production.where(F.col("sheet").isin(list(sheets))), "country", "Total")
    return rows.select(
        "country", "unit", F.col("production_2020").alias("prod_2020"), "share_pct", F.col("sheet").alias("mineral")
    )


def transition_table(production: DataFrame, countries: DataFrame, sheets: Sequence[str] = TRANSITION_MINERALS) -> DataFrame:
    """2020 production per country and mineral with resolved code and continent."""
    rows = stack_sheets(production, sheets).withColumn("country", recode("country", NAME_ALIASES))
    coded = attach_resolved(rows, countries, "country")
    with_cont = country_attribute(coded, countries, "continent", not_found=NOT_FOUND)
    return with_cont.select("country", "unit", "prod_2020", "share_pct", "mineral", "iso_code", "continent")


def top_producers(production: DataFrame, k: int = 3) -> DataFrame:
    """Per mineral, the share of production held by its ``k`` largest producers.

    The window holds one sheet's lines; a sheet lists producing countries, so
    its size is bounded by the number of countries."""
    rows = exclude_value(production, "country", "Total").where(F.col("production_2020").isNotNull())
    w = Window.partitionBy("sheet").orderBy(F.col("production_2020").desc(), F.col("country").asc())
    ranked = rows.withColumn("_pos", F.row_number().over(w))
    agg = ranked.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("producers"),
        F.sum("production_2020").alias("_total"),
        F.sum(F.when(F.col("_pos") <= k, F.col("production_2020"))).alias("_top"),
        F.max(F.when(F.col("_pos") == 1, F.col("country"))).alias("top1_country"),
    )
    return agg.select(
        F.col("sheet").alias("mineral"),
        F.col("producers").cast("long").alias("producers"),
        "top1_country",
        (F.try_divide(F.col("_top"), F.col("_total")) * F.lit(100.0)).alias("top3_share"),
    )


SHEET_COLUMNS = ("Country", "unit", "Production 2020", "Share in %")


def read_mineral_workbooks(
    spark: SparkSession, path: str, sheets: Sequence[str] = ALL_SHEETS, banner_rows: int = 1, glob: str = "*.xlsx"
) -> DataFrame:
    """Mining sheets read from the landed workbooks under ``path`` in the
    stacked form: ``workbook, sheet, row_no, country, unit,
    production_2020, share_pct``."""
    raw = read_workbook_sheets(spark, path, SHEET_COLUMNS, sheets=sheets, skip_rows=banner_rows, glob=glob)
    return raw.select(
        "workbook", "sheet", "row_no", F.col("Country").alias("country"), "unit",
        parse_decimal(F.col("Production 2020")).alias("production_2020"),
        parse_decimal(F.col("Share in %")).alias("share_pct"),
    )


# -------------------------------------------------------------------- jobs


def prepare_minerals(spark: SparkSession, folder: str, sheets: Sequence[str] = TRANSITION_MINERALS) -> DataFrame:
    """Chosen mineral sheets stacked into one table of production and share."""
    return stack_sheets(Tables(spark, folder).mineral_production, sheets)


def transition_minerals(spark: SparkSession, folder: str) -> DataFrame:
    """2020 production by country for seven transition minerals, with code and continent."""
    t = Tables(spark, folder)
    return transition_table(t.mineral_production, t.countries)


def mineral_top_producers_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per mineral, the combined share of its three largest producers."""
    return top_producers(Tables(spark, folder).mineral_production)


# ---------------------------------------- the same results in SQL (DuckDB), for tests

PREPARE_MINERALS_SQL = """
SELECT country, unit, production_2020 AS prod_2020, share_pct, sheet AS mineral FROM mineral_production
WHERE sheet IN ('Cobalt', 'Copper', 'Chromium (Cr2O3)', 'Manganese', 'Platinum', 'Aluminium', 'Lithium (Li2O)')
  AND country IS DISTINCT FROM 'Total'
"""

MINERAL_TOP_PRODUCERS_SHARE_SQL = """
WITH r AS (SELECT sheet, country, production_2020,
             row_number() OVER (PARTITION BY sheet ORDER BY production_2020 DESC, country) AS pos
           FROM mineral_production WHERE country IS DISTINCT FROM 'Total' AND production_2020 IS NOT NULL)
SELECT sheet AS mineral, count(*)::BIGINT AS producers, max(CASE WHEN pos = 1 THEN country END) AS top1_country,
  sum(CASE WHEN pos <= 3 THEN production_2020 END) / nullif(sum(production_2020), 0) * 100 AS top3_share
FROM r GROUP BY sheet
"""
