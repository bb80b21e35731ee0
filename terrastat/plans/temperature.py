"""Global temperature anomaly against 1850-1900."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.catalog import Tables


def temperature_table(series: DataFrame) -> DataFrame:
    """``year, temp_change``: the anomaly as published, every row kept."""
    return series.select("year", F.col("hadcrut5_degc").alias("temp_change"))


def rolling_mean(series: DataFrame, years: int = 10) -> DataFrame:
    """Trailing mean over the ``years`` years up to each year that are present;
    null when fewer than ``years`` of them are present.

    Each year's sum and count are combined map-side, then handed to the
    ``years`` years whose window holds it and summed again per year, so no
    task sees more than one year's share of the series.  Rows without a year
    form their own window, as they do in an ordered range frame.
    """
    per_year = series.groupBy("year").agg(
        F.sum("hadcrut5_degc").alias("_s"), F.count("hadcrut5_degc").alias("_n")
    )
    reach = F.when(F.col("year").isNull(), F.array(F.lit(None).cast(series.schema["year"].dataType))).otherwise(
        F.sequence(F.col("year"), F.col("year") + F.lit(years - 1))
    )
    windows = (
        per_year.select(F.explode(reach).alias("_y"), "_s", "_n")
        .groupBy("_y")
        .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    )
    joined = series.join(windows, series["year"].eqNullSafe(windows["_y"]), "left")
    return joined.select(
        "year",
        F.col("hadcrut5_degc").alias("temp_change"),
        F.when(F.col("_n") >= years, F.col("_s") / F.col("_n")).alias("mean_10y"),
    )


def temperature_change(spark: SparkSession, folder: str) -> DataFrame:
    """The annual global temperature anomaly, one row per year."""
    return temperature_table(Tables(spark, folder).temperature_series)


def temperature_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-year trailing mean of the global temperature anomaly."""
    return rolling_mean(Tables(spark, folder).temperature_series)


TEMPERATURE_CHANGE_SQL = "SELECT year, hadcrut5_degc AS temp_change FROM temperature_series"

TEMPERATURE_ROLLING_MEAN_SQL = """
SELECT year, hadcrut5_degc AS temp_change,
  CASE WHEN count(hadcrut5_degc) OVER w >= 10 THEN avg(hadcrut5_degc) OVER w END AS mean_10y
FROM temperature_series WINDOW w AS (ORDER BY year RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)
"""
