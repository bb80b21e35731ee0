import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from terrastat.plans import charts, energy, population
from terrastat.plans.indicators import classify_pull_rows
from terrastat.plans.landing import (
    land_disaster_records,
    quarantine_pulls,
    upsert_current_table,
    write_current_table,
)
from terrastat.sources.catalog import read_table

OBS = "pull_id long, retrieved_at timestamp_ntz, indicator string, iso_code string, country_name string, year int, value double"


def test_current_table_upsert_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "current")
    t1, t2, t0 = dt.datetime(2022, 9, 1), dt.datetime(2022, 10, 1), dt.datetime(2022, 8, 1)
    base = spark.createDataFrame([(1, t1, "X.ZS", "AAA", "Aland", 2020, 1.0)], OBS)
    os.makedirs(os.path.join(scratch, "landed"))
    base.write.parquet(os.path.join(scratch, "landed", "indicator_observations.parquet"))
    write_current_table(spark, os.path.join(scratch, "landed"), table)
    later = spark.createDataFrame([(2, t2, "X.ZS", "AAA", "Aland", 2020, 2.0), (3, t0, "X.ZS", "AAA", "Aland", 2020, 9.0)], OBS)
    once = sorted(tuple(r) for r in upsert_current_table(spark, table, later).collect())
    twice = sorted(tuple(r) for r in upsert_current_table(spark, table, later).collect())
    assert once == twice
    assert [(r[4], r[6]) for r in once] == [(2.0, 2)]


def test_quarantine_passes_good_rows_unchanged(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "sf0.01"), "indicator_observations")
    good = quarantine_pulls(obs, os.path.join(scratch, "bad"))
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    assert good.columns == obs.columns
    assert bad.where(F.col("reason").isNull()).count() == 0
    raw_bad = classify_pull_rows(obs).where(F.col("reason").isNotNull())
    assert good.count() + raw_bad.count() == obs.count()
    assert raw_bad.distinct().count() == bad.count()
    assert good.where((F.col("iso_code") == "") | (F.col("value") < 0)).count() == 0


def test_records_and_quarantine_written(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    out = land_disaster_records(spark, folder, os.path.join(scratch, "rec"), os.path.join(scratch, "q"))
    q = spark.read.parquet(os.path.join(scratch, "q"))
    assert out.select("dis_no").distinct().count() == out.count()
    assert q.where(F.col("iso").isNotNull() & F.col("year").isNotNull()).count() == 0
    assert "location" in out.columns and "in_countries" in out.columns


def test_landing_records_again_gives_the_same_tables(spark, data_root, scratch):
    places = os.path.join(data_root, "odd"), os.path.join(scratch, "records"), os.path.join(scratch, "bad")
    first, second = [sorted(tuple(map(str, r)) for r in land_disaster_records(spark, *places).collect()) for _ in range(2)]
    assert first == second and first


def test_population_growth_chart_replaces_the_one_before(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    want = [tuple(r) for r in population.population_growth_top(spark, folder).collect()]
    for _ in range(2):
        out = charts.publish_population_growth(spark, folder, scratch)
        assert [tuple(r) for r in out.collect()] == want
        assert [t for _, t in out.dtypes] == [t for _, t in population.population_growth_top(spark, folder).dtypes]
    assert len(out.inputFiles()) == 1 and charts.run_log(spark, scratch).count() == 2


def test_published_chart_keeps_its_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    charts.publish(spark, energy.renewables_share(spark, folder), scratch, "renewables_share", "r1")
    out = charts.chart_path(scratch, "renewables_share", "r1")
    part = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(part) == 1
    import csv

    with open(os.path.join(out, part[0])) as fh:
        shares = [r["share_renewables"] for r in csv.DictReader(fh)]
    vals = [float(s) for s in shares if s != ""]
    assert vals == sorted(vals, reverse=True)
    assert all(s == "" for s in shares[len(vals):])


def test_refresh_keeps_previous_charts_until_a_run_finishes(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = {r.analysis: r.output_rows for r in charts.refresh_charts(spark, folder, scratch).collect()}
    assert len(first) == 8 and first["temperature_change"] == 173
    # A stopped run leaves a chart folder but no log line; the finished run stays current.
    charts.publish(spark, energy.renewables_share(spark, folder).limit(1), scratch, "renewables_share", "stopped")
    assert charts.current_chart(spark, scratch, "renewables_share").count() == first["renewables_share"]
    again = {r.analysis: r.output_rows for r in charts.refresh_charts(spark, folder, scratch).collect()}
    assert again == first
    assert charts.run_log(spark, scratch).count() == 2


def test_jobs_read_a_persisted_current_table(spark, data_root, scratch):
    from terrastat.plans import access, disasters, forest, indicators
    from terrastat.sources.current_table import is_current, read_current

    folder = os.path.join(data_root, "sf0.1")
    table = os.path.join(scratch, "current")
    write_current_table(spark, folder, table)
    assert is_current(read_current(spark, table))
    assert read_current(spark, table, series=["SP.POP.TOTL"]).select("indicator").distinct().count() == 1
    for job in (indicators.latest_indicator_values, indicators.prepare_population, indicators.rank_by_indicator,
                access.electricity_cooking, forest.forest_area, disasters.climate_events):
        raw = sorted(tuple(r) for r in job(spark, folder).collect())
        persisted = sorted(tuple(r) for r in job(spark, folder, current=table).collect())
        assert raw == persisted, job.__name__
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        indicators.latest_indicator_values(spark, folder, current=table).explain()
    assert "indicator_observations" not in plan.getvalue()


def test_refreshed_charts_equal_their_jobs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    charts.refresh_charts(spark, folder, scratch)
    jobs = dict(charts.CHARTS)
    for name in charts.INDICATOR_CHARTS:
        want = jobs[name](spark, folder)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in want.schema)
        got = charts.current_chart(spark, scratch, name, schema)
        rows, expected = (sorted(map(repr, df.collect())) for df in (got, want))
        assert rows and rows == expected, name
