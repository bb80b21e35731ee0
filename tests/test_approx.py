"""Approximate jobs against exact answers computed in DuckDB."""

import math
import os

from terrastat.plans import disasters, indicators
from terrastat.plans.indicators import POPULATION_SQL
from tests.oracle import duck


def test_distinct_entities_within_error(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT indicator, count(DISTINCT iso_code) FROM indicator_observations WHERE value IS NOT NULL GROUP BY indicator"
    ).fetchall())
    rows = indicators.approx_distinct_entities_per_series(spark, sf001).collect()
    assert {r.indicator for r in rows} == set(exact)
    errs = [abs(r.entities - exact[r.indicator]) / exact[r.indicator] for r in rows]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_are_members_near_the_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    con = duck(folder)
    vals = {}
    for ind, v in con.execute(POPULATION_SQL + "SELECT indicator, value FROM latest WHERE iso_code IN (SELECT iso3 FROM countries)").fetchall():
        vals.setdefault(ind, []).append(v)
    for r in indicators.approx_indicator_quantiles(spark, folder).collect():
        xs = sorted(vals[r.indicator])
        n = len(xs)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (r.indicator, p)


def test_top_disaster_countries_bounds(spark, sf001):
    con = duck(sf001)
    counts = dict(con.execute(
        "SELECT iso, count(*) FROM (SELECT DISTINCT dis_no, iso FROM disaster_records WHERE iso IS NOT NULL) GROUP BY iso"
    ).fetchall())
    n = sum(counts.values())
    got = {r.iso: r for r in disasters.approx_top_disaster_countries(spark, sf001).collect()}
    for iso, c in counts.items():
        if c / n >= 0.01:
            assert iso in got
        if c / n < 0.005:
            assert iso not in got
    for iso, r in got.items():
        assert counts[iso] <= r.records <= counts[iso] + 0.001 * n
        assert abs(r.share - r.records / n * 100) < 1e-9
