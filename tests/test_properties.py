"""Properties on generated rows: totals add up, lookups never multiply rows,
melt inverts pivot, results do not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from terrastat.operators.lookup import lookup
from terrastat.operators.reshape import melt_long, pivot_wide
from terrastat.plans.disasters import with_totals

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

records = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", "CCC"]),
        st.sampled_from(["Drought", "Flood", "Storm"]),
        st.one_of(st.none(), st.integers(0, 10_000).map(float)),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(records, st.integers(1, 5))
def test_totals_equal_sum_of_parts(spark, rows, parts):
    df = spark.createDataFrame(rows, "iso_code string, disaster_type string, total_affected double").repartition(parts)
    out = with_totals(df).collect()
    by = {}
    for r in out:
        by.setdefault(r.iso_code, {})[r.disaster_type] = (r.total_affected, r.events)
    for iso, types in by.items():
        total = types.pop("Total")
        assert total == (sum(v[0] for v in types.values()), sum(v[1] for v in types.values()))
        want = [x for x in rows if x[0] == iso]
        assert total == (sum(x[2] or 0.0 for x in want), len(want))


@SETTINGS
@given(st.lists(st.sampled_from(["A", "B", "C", None]), max_size=30), st.lists(st.tuples(st.sampled_from(["A", "B", "D"]), st.integers(0, 9)), max_size=10))
def test_lookup_keeps_row_count(spark, keys, pairs):
    left = spark.createDataFrame([(k,) for k in keys], "k string")
    right = spark.createDataFrame([(k, i, float(i)) for i, (k, _) in enumerate(pairs)], "k string, pos int, v double")
    assert lookup(left, right, "k", "k", "v", order_by="pos").count() == len(keys)


@SETTINGS
@given(st.dictionaries(st.tuples(st.sampled_from(["L", "M", "N"]), st.sampled_from([2022, 2050])), st.one_of(st.none(), st.floats(-1e6, 1e6)), min_size=1))
def test_melt_inverts_pivot(spark, cells):
    df = spark.createDataFrame([(k[0], k[1], v) for k, v in cells.items()], "loc string, t int, v double")
    long = melt_long(pivot_wide(df, ["loc"], "t", "v", [2022, 2050]), ["loc"], ["2022", "2050"], "t", "v")
    got = {(r.loc, int(r.t)): r.v for r in long.collect() if r.v is not None}
    assert got == {k: v for k, v in cells.items() if v is not None}
