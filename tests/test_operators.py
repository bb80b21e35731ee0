"""Operator semantics on small invented rows, including awkward ones."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from terrastat.functions import is_number_text, parse_number, parse_number_strict, round_half_even, share_pct
from terrastat.operators.checks import ValidationError, ensure_empty, missing_members, require_columns, row_count_mismatches
from terrastat.operators.columns import drop_unnamed, exclude_value, highlight_category, mask_rows
from terrastat.operators.latest import keep_first, latest, latest_as_of, newest_per_key
from terrastat.operators.lookup import add_geometries, lookup, per_capita
from terrastat.operators.reshape import melt_long, pivot_wide
from terrastat.operators.running import running_total


def test_latest_takes_each_column_separately(spark):
    df = spark.createDataFrame(
        [("A", 2020, 1.0, 5.0), ("A", 2021, None, 6.0), (None, 2021, 3.0, 3.0)], "k string, year int, a double, b double"
    )
    assert [tuple(r) for r in latest(df, ["k"]).collect()] == [("A", 2021, 1.0, 6.0)]


def test_latest_as_of_keeps_window(spark):
    df = spark.createDataFrame([("A", 2017, 1.0), ("A", 2019, 2.0), ("A", 2023, 3.0), ("B", 2023, 9.0)], "k string, year int, v double")
    assert [tuple(r) for r in latest_as_of(df, ["k"], 2018, 2022).collect()] == [("A", 2019, 2.0)]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    vals = [0.125, 1.015, 0.545, 2.675, -0.125, 8.456, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [None if v is None else float(np.round(v, 2)) for v in vals]
    assert got[:3] == [0.12, 1.01, 0.55]


def test_exclude_keeps_nulls(spark):
    df = spark.createDataFrame([("Total",), (None,), ("X",)], "c string")
    assert sorted(r.c or "" for r in exclude_value(df, "c", "Total").collect()) == ["", "X"]


def test_lookup_last_duplicate_wins_and_rows_never_multiply(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",)], "k string")
    right = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0)], "k string, pos int, v double")
    out = lookup(df, right, "k", "k", "v", order_by="pos").collect()
    assert sorted((r.k, r.v) for r in out if r.k == "A") == [("A", 2.0), ("A", 2.0)]
    assert len(out) == 3


def test_pivot_refuses_two_values_for_one_cell(spark):
    df = spark.createDataFrame([("L", 2022, 1.0), ("L", 2022, 2.0)], "loc string, t int, v double")
    with pytest.raises(PySparkException):
        pivot_wide(df, ["loc"], "t", "v", [2022, 2050]).collect()


def test_pivot_then_melt_round_trip(spark):
    df = spark.createDataFrame([("L", 2022, 1.0), ("M", 2050, None), ("M", 2022, 3.0)], "loc string, t int, v double")
    wide = pivot_wide(df, ["loc"], "t", "v", [2022, 2050])
    long = melt_long(wide, ["loc"], ["2022", "2050"], "t", "v")
    got = {(r.loc, r.t, r.v) for r in long.collect()}
    assert got == {("L", "2022", 1.0), ("L", "2050", None), ("M", "2022", 3.0), ("M", "2050", None)}


def test_share_is_null_for_zero_or_missing(spark):
    df = spark.createDataFrame([(0.0, 0.0), (None, 4.0), (1.0, 3.0)], "fossil double, renew double")
    got = [r[0] for r in df.select(share_pct("renew", "fossil")).collect()]
    assert got == [None, None, 75.0]


def test_geometries_keep_every_shape(spark):
    shapes = spark.createDataFrame(
        [(1, "g1", "A"), (2, "g2", "A"), (3, "g3", "B"), (4, "g4", None)], "ordinal int, flourish_geom string, iso_code string"
    )
    first = keep_first(shapes, ["iso_code"], "ordinal").select("flourish_geom", "iso_code")
    data = spark.createDataFrame([("A", 1.0), ("C", 2.0), (None, 3.0)], "iso_code string, value double")
    got = {(r.flourish_geom, r.iso_code, r.value) for r in add_geometries(data, first).collect()}
    assert got == {("g1", "A", 1.0), ("g3", "B", None), ("g4", None, 3.0)}


def test_commas_that_separate_no_thousands_make_no_number(spark):
    # Misprinted cells are invented for the test.
    cells = {"12,34": None, "1,234": 1234.0, "-1,234,567.5": -1234567.5, "1.": 1.0, ".5": 0.5, ",123": None, "1,2345": None, "": None}
    df = spark.createDataFrame([(c,) for c in cells], "c string").coalesce(1)
    assert [tuple(r) for r in df.select(parse_number("c"), is_number_text("c")).collect()] == [
        (value, value is not None) for value in cells.values()
    ]


def test_running_total_over_blocks(spark):
    rows = [("a", 1999, 1), ("a", 2001, 2), ("a", 2015, None), ("a", 2016, 4), ("b", -3, 5), ("b", 2000, 6), (None, 1, 7), (None, 30, 8)]
    df = spark.createDataFrame(rows, "k string, y int, v int").repartition(3)
    out = running_total(df, F.col("v"), ["y"], F.floor(F.col("y") / 10), "total", partition_by=["k"])
    assert {(r.k, r.y, r.total) for r in out.collect()} == {
        ("a", 1999, 1), ("a", 2001, 3), ("a", 2015, 3), ("a", 2016, 7), ("b", -3, 5), ("b", 2000, 11), (None, 1, 7), (None, 30, 15)
    }
    assert out.columns == ["k", "y", "v", "total"]
    assert running_total(df.where("y > 9999"), F.col("v"), ["y"], F.col("y"), "total").count() == 0


def test_parse_number_modes(spark):
    cells = ["1,234.5", "-2.5", "--", "n/a", "nan", " 7 ", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(parse_number("c")).collect()] == [1234.5, -2.5, None, None, None, 7.0, None]
    assert [r[0] for r in df.select(parse_number("c", strip_hyphens=True)).collect()] == [1234.5, 2.5, None, None, None, 7.0, None]
    ok = df.where(F.col("c").isin("1,234.5", "-2.5") | F.col("c").isNull())
    assert [r[0] for r in ok.select(parse_number_strict("c")).collect()] == [1234.5, -2.5, None]
    with pytest.raises(PySparkException):
        df.select(parse_number_strict("c")).collect()
    markers = df.select(parse_number_strict("c", ("--", "n/a", "nan"))).collect()
    assert [r[0] for r in markers] == [1234.5, -2.5, None, None, None, 7.0, None]


def test_mask_rows_blanks_cells_but_keeps_rows(spark):
    df = spark.createDataFrame([("A", "Low"), ("B", None), ("C", "High")], "k string, d string")
    out = mask_rows(df, F.col("d").isin("Low"), ["k", "d"]).collect()
    assert [tuple(r) for r in out] == [(None, None), ("B", None), ("C", "High")]


def test_highlight_adds_named_column(spark):
    df = spark.createDataFrame([("Low income",), ("High income",)], "income_level string")
    out = highlight_category(df, "income_level", "Low income", new_column=True).collect()
    assert [r["Low income"] for r in out] == ["Low income", None]


def test_per_capita_keeps_callers_population(spark):
    df = spark.createDataFrame([("A", 50.0, 1.0)], "iso_code string, x double, population double")
    pop = spark.createDataFrame([("A", 1000.0)], "iso_code string, population double")
    out = per_capita(df, "x", pop, percent=True).collect()[0]
    assert out.population == 1.0 and out.x_per_capita == 5.0


def test_newest_pull_wins_whatever_the_landing_order(spark):
    rows = [("A", 1, "2022-01-01", 10, 1.0), ("A", 1, "2022-03-01", 11, None), ("A", 1, "2022-02-01", 12, 3.0),
            ("A", 1, "2022-03-01", 11, None)]
    df = spark.createDataFrame(rows, "k string, year int, ts string, pull long, v double").withColumn("ts", F.to_timestamp_ntz("ts"))
    for parts in (1, 3):
        out = newest_per_key(df.repartition(parts), ["k", "year"], ["ts", "pull"], ["v"]).collect()
        assert [(r.pull, r.v) for r in out] == [(11, None)]


def test_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "member string, x int")
    with pytest.raises(ValueError):
        require_columns(df, ["nope"])
    assert [r.member for r in missing_members(df, ["a", "b", "c"]).collect()] == ["c"]
    got = {(r.member, r.rows, r.base_rows) for r in row_count_mismatches(df, ["a", "b", "c"], "a").collect()}
    assert got == {("b", 1, 2), ("c", 0, 2)}
    with pytest.raises(ValidationError):
        ensure_empty(missing_members(df, ["c"]), "missing")


def test_drop_unnamed(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, `Unnamed: 1` int, _c2 int")
    assert drop_unnamed(df).columns == ["a"]


def test_filter_rows_and_melt_wide_series(spark):
    from terrastat.operators.columns import filter_rows
    from terrastat.operators.reshape import melt_indicator_wide

    df = spark.createDataFrame([("A", "x", 2019, 1.0), ("B", "y", 2021, 2.0)], "k string, c string, year int, v double")
    assert [r.k for r in filter_rows(df, equals={"c": "y"}, isin={"k": ["A", "B"]}, between={"year": (2020, 2022)}).collect()] == ["B"]
    wide = spark.createDataFrame([("AAA", "Aland", 1.0, None)], "`Country Code` string, `Country Name` string, `1960` double, `1961` double")
    got = [tuple(r) for r in melt_indicator_wide(wide).orderBy("year").collect()]
    assert got == [("AAA", "Aland", 1960, 1.0), ("AAA", "Aland", 1961, None)]


def test_collapse_years_sums_partials(spark):
    from terrastat.plans.disasters import collapse_years, with_totals

    yearly = spark.createDataFrame(
        [(2020, "Flood", "AAA", 5.0, 2), (2021, "Flood", "AAA", 1.0, 1), (2021, "Storm", "AAA", 0.0, 3)],
        "year int, disaster_type string, iso_code string, total_affected double, events long",
    )
    assert {(r.disaster_type, r.total_affected, r.events) for r in collapse_years(yearly).collect()} == {("Flood", 6.0, 3), ("Storm", 0.0, 3)}
    tot = {r.disaster_type: (r.total_affected, r.events) for r in with_totals(yearly, events="events").collect()}
    assert tot["Total"] == (6.0, 6)
