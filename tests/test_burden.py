import math
import os

import pytest

from terrastat.plans import access, burden, disasters, energy
from terrastat.plans.indicators import ELECTRICITY

COUNTRIES = "iso3 string, iso_numeric int"
RECORDS = "dis_no string, iso string, year int, disaster_type string, location string, total_deaths double, total_damage_kusd double"


@pytest.fixture()
def countries(spark):
    return spark.createDataFrame([("AAA", 1), ("BBB", 2), ("CCC", 3), ("DDD", 4)], COUNTRIES)


def test_places_count_once_a_record_whatever_their_case_and_spacing(spark, countries):
    rows = [
        ("1", "AAA", 1990, "Flood", " North\tCoast ,north  coast; Élan (part),,", None, None),
        ("1", "AAA", 1990, "Flood", " North\tCoast ,north  coast; Élan (part),,", None, None),
        ("2", "AAA", 2001, "Storm", "NORTH COAST", None, None),
        ("3", "AAA", 2002, "Earthquake", "North Coast", None, None),
        ("4", "BBB", 2003, "Drought", "North Coast", None, None),
        ("5", "BBB", 2003, "Drought", None, None, None),
        ("6", "ZZZ", 2003, "Drought", "Elsewhere", None, None),
    ]
    out = disasters.hotspots(spark.createDataFrame(rows, RECORDS), countries)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("AAA", "north coast", 2, 1990, 2001), ("AAA", "élan (part)", 1, 1990, 1990), ("BBB", "north coast", 1, 2003, 2003),
    ]


def test_damage_is_compared_with_all_years_that_have_a_gdp(spark, countries):
    rows = [("1", "AAA", 2010, "Flood", None, 3.0, 1e6), ("2", "AAA", 2013, "Flood", None, None, 5e6),
            ("3", "BBB", 2011, "Flood", None, None, None)]
    outlook = spark.createDataFrame(
        [("AAA", "NGDPD", "GDP", "usd", "billions", "40", "60", "--")],
        "iso string, weo_subject_code string, subject_descriptor string, units string, scale string, y2010 string, y2011 string, y2013 string",
    )
    out = burden.losses_by_decade(spark.createDataFrame(rows, RECORDS), countries, outlook)
    assert sorted(tuple(r) for r in out.collect()) == [("AAA", 2010, 2, 3.0, 6e9, 1.0), ("BBB", 2010, 1, 0.0, 0.0, None)]


def test_emission_effects_add_up_to_the_change(spark, data_root):
    rows = energy.emissions_drivers(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    for r in rows:
        effects = r.population_effect + r.income_effect + r.energy_effect + r.carbon_effect
        assert math.isclose(effects, r.co2_change, rel_tol=1e-6, abs_tol=1e-6)


def test_emission_drivers_need_both_ends_of_a_decade(spark, countries):
    rows = [("AAA", 1990, 2.0, 10.0, 5.0, 4.0), ("AAA", 2000, 2.0, 20.0, 5.0, 4.0), ("AAA", 2020, 9.0, 20.0, 5.0, 4.0),
            ("BBB", 1990, 2.0, 1.0, 1.0, 1.0), ("BBB", 2000, 3.0, 1.0, 1.0, 1.0), ("BBB", 2000, 3.0, 1.0, 1.0, 1.0)]
    schema = "iso_code string, year int, co2 double, population double, gdp double, primary_energy_consumption double"
    (row,) = energy.decade_drivers(spark.createDataFrame(rows, schema), countries).collect()
    assert (row.iso_code, row.from_year, row.co2_change) == ("AAA", 1990, 0.0)
    assert math.isclose(row.population_effect, 2 * math.log(2)) and math.isclose(row.income_effect, -2 * math.log(2))


def test_universal_access_year_is_the_first_on_the_line(spark, countries):
    values = {"AAA": (90.0, 92.0), "BBB": (50.0, 40.0), "CCC": (98.0, 100.0), "DDD": (10.0, 10.5)}
    rows = [(code, ELECTRICITY, 2018 + i, v) for code, pair in values.items() for i, v in enumerate(pair)]
    current = spark.createDataFrame(rows, "iso_code string, indicator string, year int, value double")
    prospects = spark.createDataFrame([(2, "Medium", 2030, 3.0)], "loc_id int, variant string, time int, tpopulation1jan double")
    out = {r.iso_code: r for r in access.access_outlook(current, countries, prospects).collect()}
    assert {c: r.universal_year for c, r in out.items()} == {"AAA": 2023, "BBB": None, "CCC": 2019, "DDD": None}
    assert out["AAA"].access_2030 == 100.0 and out["AAA"].without_access_2030 is None
    assert (out["BBB"].access_2030, out["BBB"].population_2030, out["BBB"].without_access_2030) == (0.0, 3000.0, 3000.0)


def test_correlations_share_ranks_and_turn_with_the_sign(spark):
    scores = spark.createDataFrame([("AAA", 0.1), ("BBB", 0.2), ("CCC", 0.2), ("DDD", 0.9)], "iso_code string, vulnerability double")
    up = {"AAA": 1.0, "BBB": 2.0, "CCC": 2.0, "DDD": 3.0, "EEE": 99.0}
    series = {"up": up, "down": {c: -v for c, v in up.items()}, "flat": dict.fromkeys(up, 0.1), "few": {"AAA": 1.0, "BBB": 2.0}}
    rows = [(c, name, v) for name, values in series.items() for c, v in values.items()]
    latest = spark.createDataFrame(rows, "iso_code string, indicator string, value double")
    out = {r.indicator: r for r in burden.correlates(latest, scores).collect()}
    assert set(out) == {"up", "down", "flat"} and {r.countries for r in out.values()} == {4}
    assert math.isclose(out["up"].spearman, 1.0) and math.isclose(out["down"].spearman, -1.0)
    assert math.isclose(out["up"].pearson, -out["down"].pearson)
    assert out["flat"].pearson is None and out["flat"].spearman is None


def test_income_groups_add_up_to_everyone(spark, data_root):
    rows = burden.emissions_and_harm_by_income(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sum(r.countries for r in rows) == 197
    for column in ("population_pct", "co2_pct", "affected_pct"):
        assert math.isclose(sum(r[column] for r in rows), 100.0)
