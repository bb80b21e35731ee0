import datetime as dt
import random

from pyspark.sql import functions as F

from terrastat.plans.indicators import current_snapshot, current_values, revisions, tied_newest_values

OBS = "pull_id long, retrieved_at timestamp_ntz, indicator string, iso_code string, country_name string, year int, value double"


def _brute_revisions(rows):
    by_key = {}
    for pid, ts, ind, iso, _, year, v in set(rows):
        by_key.setdefault((iso, ind, year), []).append((ts, pid, v))
    out = set()
    for key, seq in by_key.items():
        seq.sort(key=lambda x: (x[0], x[1]))
        for (t0, p0, v0), (t1, p1, v1) in zip(seq, seq[1:]):
            if v0 != v1:
                out.add((*key, p0, p1, v0, v1, t1))
    return out


def _rows(seed=1, n=400):
    rnd = random.Random(seed)
    start = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(n):
        ts = start + dt.timedelta(days=rnd.randrange(0, 400), hours=rnd.randrange(24))
        v = rnd.choice([None, 1.0, 2.0, 3.0])
        iso = rnd.choice(["AAA", "BBB", ""])
        rows.append((i % 37, ts, "X.ZS", iso, "n", rnd.choice([2000, 2001]), v))
    return rows + rows[:50]  # some rows land twice


def test_revisions_match_brute_force(spark):
    rows = _rows()
    got = [tuple(r) for r in revisions(spark.createDataFrame(rows, OBS)).collect()]
    want = _brute_revisions(rows)
    assert len(got) == len(want) and set(got) == want


def test_tied_newest_values(spark):
    ts = dt.datetime(2022, 5, 1)
    rows = [(1, ts, "X.ZS", "AAA", "n", 2000, 1.0), (2, ts, "X.ZS", "AAA", "n", 2000, None),
            (3, ts - dt.timedelta(days=1), "X.ZS", "BBB", "n", 2000, 1.0), (4, ts, "X.ZS", "BBB", "n", 2000, 1.0),
            (5, ts, "X.ZS", "BBB", "n", 2000, 1.0)]
    got = [tuple(r) for r in tied_newest_values(spark.createDataFrame(rows, OBS)).collect()]
    assert got == [("AAA", "X.ZS", 2000, 2)]


def test_current_tables_agree_and_ignore_partitioning(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, OBS)
    full = {(r.iso_code, r.indicator, r.year, r.value, r.pull_id) for r in current_snapshot(df).collect()}
    for parts in (1, 4, 9):
        vals = {(r.iso_code, r.indicator, r.year, r.value, r.pull_id) for r in current_values(df.repartition(parts)).collect()}
        assert vals == full
    assert current_snapshot(df).where(F.col("iso_code") == "").count() > 0
