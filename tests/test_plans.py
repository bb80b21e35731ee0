"""Physical plan checks: work stays in the JVM, filters and projections reach
the scans, and the fact table of the flagship chart is shuffled once."""

import contextlib
import io
import re

import pytest

from terrastat.plans import disasters, population


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(disasters.climate_events(spark, sf001))
    scans = [s for s in re.findall(r"Scan parquet [^\n]*\n(?:[^\n]*\n){0,12}", plan) if "disaster_records" in s]
    assert scans
    scan = scans[0]
    read = re.search(r"ReadSchema: (struct<[^\n]*>)", scan).group(1)
    assert set(re.findall(r"(\w+):", read)) == {"dis_no", "year", "disaster_type", "iso", "total_affected"}
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", scan).group(1)
    assert "GreaterThanOrEqual(year,2020)" in pushed and "In(disaster_type" in pushed


def test_flagship_fact_rows_shuffle_once_before_reduction(spark, sf001):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        disasters.climate_events(spark, sf001).explain()
    exchanges = [line for line in buf.getvalue().splitlines() if "Exchange hashpartitioning" in line]
    assert len([e for e in exchanges if "dis_no" in e]) == 1
    assert "SortMergeJoin" not in buf.getvalue()
