import datetime as dt
import os

from terrastat.plans import history
from terrastat.plans.indicators import current_values
from terrastat.sources.catalog import read_table

PULLS = "pull_id long, retrieved_at timestamp_ntz, indicator string, iso_code string, year int, value double"


def day(n):
    return dt.datetime(2022, 1, n)


def pulls(spark, rows, series="X.ZS"):
    return spark.createDataFrame([(i, day(d), series, "AAA", 2020, v) for i, d, v in rows], PULLS)


def periods(df):
    rows = sorted(tuple(r) for r in df.select("indicator", "valid_from", "value", "valid_to").collect())
    return [(a.day, v, b and b.day) for _, a, v, b in rows]


def test_withdrawn_and_restored_value_gives_three_periods(spark, scratch):
    rows = [(1, 1, 5.0), (2, 2, 5.0), (3, 3, None), (4, 4, None), (5, 5, 5.0), (5, 5, 5.0)]
    assert periods(history.add_pulls(spark, scratch, pulls(spark, rows))) == [(1, 5.0, 3), (3, None, 5), (5, 5.0, None)]


def test_late_pull_splits_a_period_and_reruns_change_nothing(spark, scratch):
    history.add_pulls(spark, scratch, pulls(spark, [(1, 1, 5.0), (3, 5, 5.0)]))
    history.add_pulls(spark, scratch, pulls(spark, [(1, 1, 8.0)], "Y.ZS"))
    late = pulls(spark, [(2, 3, 7.0)])
    want = [(1, 5.0, 3), (3, 7.0, 5), (5, 5.0, None), (1, 8.0, None)]
    assert [periods(history.add_pulls(spark, scratch, late)) for _ in range(2)] == [want, want]


def test_pulls_without_a_series_keep_their_history(spark, scratch):
    history.add_pulls(spark, scratch, pulls(spark, [(1, 1, 5.0)], None))
    assert periods(history.add_pulls(spark, scratch, pulls(spark, [(2, 2, 6.0)], None))) == [(1, 5.0, 2), (2, 6.0, None)]


def test_only_the_greatest_pull_of_a_moment_counts(spark, scratch):
    rows = [(2, 1, None), (1, 1, 5.0), (4, 2, None), (3, 2, 6.0)]
    assert periods(history.add_pulls(spark, scratch, pulls(spark, rows))) == [(1, None, None)]


def test_state_at_any_moment_is_the_snapshot_of_the_pulls_until_then(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "odd"), "indicator_observations")
    newer = obs.where("pull_id % 2 = 0")
    history.add_pulls(spark, scratch, newer)
    table = history.add_pulls(spark, scratch, obs.where("pull_id % 2 = 1"))
    moments = sorted(r[0] for r in obs.select("retrieved_at").distinct().collect())
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        then = current_values(obs.where(obs.retrieved_at <= moment)).select("iso_code", "indicator", "year", "value")
        state = history.state_at(table, str(moment))
        assert state.count() == then.count() and state.exceptAll(then).isEmpty()
