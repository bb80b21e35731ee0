"""Edge cases of the enrichment and preparation steps on invented rows."""

import datetime as dt

import duckdb
from pyspark.sql import types as T

from terrastat.operators.lookup import add_debt_distress, filter_countries
from terrastat.plans.access import access_table
from terrastat.plans.outlook import outlook_latest
from terrastat.plans.population import growth_table
from terrastat.plans.temperature import TEMPERATURE_ROLLING_MEAN_SQL, rolling_mean
from tests.oracle import assert_same

OBS = "pull_id long, retrieved_at timestamp_ntz, indicator string, iso_code string, country_name string, year int, value double"


def _countries(spark):
    return spark.createDataFrame(
        [("AAA", 1, "Aland", "Africa", "aland"), ("BBB", 2, "Beland", "Europe", "beland")],
        "iso3 string, iso_numeric int, name_short string, continent string, name_regex string",
    )


def test_custom_key_name_and_existing_columns_survive(spark):
    df = spark.createDataFrame([("AAA", "mine", 7.0), ("BBB", "mine", 1.0)], "code string, continent string, population double")
    ratings = spark.createDataFrame([("AAA", "High")], "iso_code string, debt_distress string")
    out = add_debt_distress(df, ratings, key="code").orderBy("code").collect()
    assert [(r.code, r.continent, r.population, r.debt_distress) for r in out] == [("AAA", "mine", 7.0, "High"), ("BBB", "mine", 1.0, None)]
    kept = filter_countries(df, _countries(spark), key="code").collect()
    assert [(r.code, r.continent) for r in kept] == [("AAA", "mine")]


def test_growth_uses_the_variant_asked_for(spark):
    rows = [(1, "Aland", "Medium", 2022, 10.0), (1, "Aland", "Medium", 2050, 20.0), (1, "Aland", "High", 2022, 10.0),
            (1, "Aland", "High", 2050, 40.0), (900, "World", "High", 2022, 1.0)]
    pp = spark.createDataFrame(rows, "loc_id int, location string, variant string, time int, tpopulation1jan double")
    got = [tuple(r) for r in growth_table(pp, _countries(spark), variant="High").collect()]
    assert got == [("Aland", 10.0, 40.0, 300.0)]


def test_gdp_window_bounds_are_both_honoured(spark):
    long = spark.createDataFrame(
        [("AAA", "NGDPD", 1996, 2.0), ("AAA", "NGDPD", 2001, 3.0)], "iso_code string, indicator string, year int, value double"
    )
    assert [tuple(r) for r in outlook_latest(long, "NGDPD", 1995, 2000, scale=1e9).collect()] == [("AAA", 2e9)]


def test_cooking_rounding_modes(spark):
    ts = dt.datetime(2022, 8, 1)
    obs = spark.createDataFrame(
        [(1, ts, "EG.CFT.ACCS.ZS", "AAA", "Aland", 2020, 8.456), (1, ts, "EG.ELC.ACCS.ZS", "AAA", "Aland", 2019, 50.125),
         (1, ts, "SP.POP.TOTL", "AAA", "Aland", 2021, 1234567.0), (1, ts, "EG.CFT.ACCS.ZS", "ZZZ", "Zed", 2020, 1.0)],
        OBS,
    )
    gdp = spark.createDataFrame([("AAA", 1234.5678)], "iso_code string, value double")
    rounded = access_table(obs, _countries(spark), gdp).collect()
    raw = access_table(obs, _countries(spark), gdp, round_cooking=False).collect()
    assert [(r.iso_code, r.cooking, r.electricity, r.gdp_per_capita, r.population_annotation) for r in rounded] == [
        ("AAA", 8.46, 50.12, 1234.57, 1.23)
    ]
    assert raw[0].cooking == 8.456 and raw[0].population == 1234567.0


def test_rolling_mean_with_gaps_repeats_and_null_years(spark):
    schema = T.StructType([T.StructField("year", T.LongType()), T.StructField("hadcrut5_degc", T.DoubleType())])
    rows = [(y, y / 100.0) for y in range(1850, 1880) if y % 7]
    rows += [(1862, 0.5), (1862, None), (1875, None), (None, 1.0), (None, 2.0), (None, None)]
    series = spark.createDataFrame(rows, schema)
    con = duckdb.connect()
    con.register("temperature_series", series.toPandas())
    assert_same(rolling_mean(series), con, TEMPERATURE_ROLLING_MEAN_SQL)
