"""Streams over small landed files: late and repeated pulls, restarts."""

import datetime as dt
import os

from terrastat.plans.history import add_pulls
from terrastat.streaming.disaster_totals import RECORD_SCHEMA, run_totals_stream, totals_table


def _pull(pid, day, rows):
    ts = dt.datetime(2022, 8, 1) + dt.timedelta(days=day)
    return [(pid, ts, ind, iso, iso.title(), year, v) for ind, iso, year, v in rows]


def test_totals_go_on_with_a_new_checkpoint_folder(spark, scratch):
    src, table = os.path.join(scratch, "records"), os.path.join(scratch, "totals")
    t0 = dt.datetime(2021, 1, 1)
    for i in range(3):
        wave = [_record(str(i), "AAA", "Flood", 2020, 1.0, t0)]
        spark.createDataFrame(wave, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"wave={i}"))
        run_totals_stream(spark, os.path.join(src, "*"), table, os.path.join(scratch, "ckpt"))
    last = [_record("3", "AAA", "Flood", 2020, 1.0, t0)]
    spark.createDataFrame(last, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "wave=3"))
    run_totals_stream(spark, os.path.join(src, "*"), table, os.path.join(scratch, "ckpt-new"))
    assert [r.events for r in totals_table(spark, table).collect()] == [4]


def _record(dis_no, iso, kind, year, affected, entered):
    base = dict.fromkeys(
        ["disaster_group", "disaster_subgroup", "disaster_subtype", "event_name", "country", "continent", "location"], None
    )
    return {
        **base, "dis_no": dis_no, "year": year, "disaster_type": kind, "iso": iso, "start_year": year, "start_month": None,
        "start_day": None, "total_deaths": None, "no_injured": None, "no_affected": None, "no_homeless": None,
        "total_affected": affected, "total_damage_kusd": None, "entry_date": entered, "last_update": entered,
    }


def test_totals_count_late_entries_and_repeats_once(spark, scratch):
    src = os.path.join(scratch, "records")
    t0 = dt.datetime(2021, 1, 1)
    waves = [
        [_record("1", "AAA", "Flood", 2020, 10.0, t0), _record("2", "AAA", "Flood", 2020, None, t0)],
        [_record("1", "AAA", "Flood", 2020, 10.0, t0), _record("3", None, "Flood", 2020, 5.0, t0)],
        [_record("4", "AAA", "Flood", 2020, 1.0, dt.datetime(2024, 6, 1)), _record("5", "AAA", "flood", 2020, 2.0, t0)],
    ]
    table, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"wave={i}"))
        run_totals_stream(spark, os.path.join(src, "*"), table, ckpt)
    got = {(r.iso, r.disaster_type, r.year): (r.total_affected, r.events, r.last_entry) for r in totals_table(spark, table).collect()}
    assert got == {
        ("AAA", "Flood", 2020): (11.0, 3, dt.datetime(2024, 6, 1)),
        ("AAA", "flood", 2020): (2.0, 1, t0),
    }
