from pyspark.sql import Row

from terrastat.plans import disasters
from tests.oracle import assert_same, duck


def test_climate_events_matches_sql(spark, sf001):
    df = disasters.climate_events(spark, sf001)
    n = assert_same(df, duck(sf001), disasters.CLIMATE_EVENTS_SQL, keys=["iso_code", "disaster_type"])
    assert n > 0


def test_total_counts_every_type_before_threshold(spark):
    # Population 1,000; Drought 10 and null, Flood 5, Storm 100 (invented rows).
    rec = spark.createDataFrame(
        [
            Row(dis_no="1", year=2021, disaster_type="Drought", iso="AAA", total_affected=10.0),
            Row(dis_no="2", year=2021, disaster_type="Drought", iso="AAA", total_affected=None),
            Row(dis_no="3", year=2021, disaster_type="Flood", iso="AAA", total_affected=5.0),
            Row(dis_no="4", year=2021, disaster_type="Storm", iso="AAA", total_affected=100.0),
            Row(dis_no="4", year=2021, disaster_type="Storm", iso="AAA", total_affected=100.0),
            Row(dis_no="5", year=2021, disaster_type="flood", iso="AAA", total_affected=900.0),
        ]
    )
    dim = spark.createDataFrame(
        [Row(iso3="AAA", name_short="Aland", continent="Africa")]
    )
    pop = spark.createDataFrame([Row(iso_code="AAA", population=1000.0)])
    out = disasters.climate_events_table(rec, dim, pop, start_year=2020).collect()
    got = {(r.disaster_type, r.total_affected, r.events) for r in out}
    assert got == {("Drought", 10, 2), ("Total", 115, 4)}
