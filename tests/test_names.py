import collections
import os

import pytest

from pyspark.sql import Row

from terrastat.operators.lookup import resolve_names
from terrastat.plans import minerals, names, population
from tests.brute import NAME_SOURCES, resolver, table


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_resolution_matches_python_regex(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    countries = table(sf001, "countries")
    resolve = resolver(countries)
    expected = set()
    for t, c in NAME_SOURCES:
        for n in table(sf001, t)[c].dropna().unique():
            expected.add((n,) + resolve(n))
    got = {tuple(r) for r in names.resolve_country_names(spark, sf001).collect()}
    assert got == expected


def test_shared_stems_resolve_apart(spark):
    dim = spark.createDataFrame(
        [
            Row(iso3="NOV", name_short="Norvel", name_regex="norvel(?!ia)"),
            Row(iso3="NOE", name_short="Norvelia", name_regex="norvelia"),
            Row(iso3="COD", name_short="Kaldor, Dem. Rep.", name_regex="kaldor.*(dem|d\\.r)"),
            Row(iso3="COG", name_short="Kaldor, Rep.", name_regex="^(?!.*dem).*kaldor"),
            Row(iso3="AAA", name_short="Aland", name_regex="land"),
            Row(iso3="ZZZ", name_short="Zaland", name_regex="zaland"),
        ]
    )
    src = spark.createDataFrame(
        [("NORVEL",), ("Norvelia",), ("Kaldor, D.R.",), ("Kaldor, Rep.",), ("Footnote 1",), ("zaland",), (None,)], "name string"
    )
    got = {r.name: (r.iso_code, r.name_short) for r in resolve_names(src, dim).collect()}
    assert got == {
        "NORVEL": ("NOV", "Norvel"),
        "Norvelia": ("NOE", "Norvelia"),
        "Kaldor, D.R.": ("COD", "Kaldor, Dem. Rep."),
        "Kaldor, Rep.": ("COG", "Kaldor, Rep."),
        "Footnote 1": ("not found", None),
        "zaland": ("ZZZ", "Zaland"),
    }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_unresolved_names_match_python(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    resolve = resolver(table(sf001, "countries"))
    expected = collections.Counter()
    for t, c in NAME_SOURCES:
        for n in table(sf001, t)[c].dropna():
            if resolve(n)[0] == "not found":
                expected[(t, n)] += 1
    got = {(r.source, r.name): r.n for r in names.unresolved_country_names(spark, sf001).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_debt_distress_matches_python(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    resolve = resolver(table(sf001, "countries"))
    grid = table(sf001, "debt_grid").sort_values("line_no")
    expected = {}
    for r in grid.itertuples():
        iso = resolve(r.c0)[0]
        if iso != "not found":
            expected[iso] = None if r.c2 in ("…", "") else r.c2
    got = {r.iso_code: r.debt_distress for r in names.prepare_debt_distress(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_transition_minerals_match_python(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    countries = table(sf001, "countries")
    resolve = resolver(countries)
    cont = dict(zip(countries.iso3, countries.continent))
    prod = table(sf001, "mineral_production")
    prod = prod[prod.sheet.isin(minerals.TRANSITION_MINERALS) & (prod.country != "Total")]
    expected = collections.Counter()
    for r in prod.itertuples():
        country = "Congo, Dem. Rep." if r.country == "Congo, D.R." else r.country
        iso = resolve(country)[0] if country is not None else "not found"
        unit = None if r.unit is None else r.unit
        value = None if r.production_2020 != r.production_2020 else r.production_2020
        expected[(country, unit, value, r.share_pct, r.sheet, iso, cont.get(iso, "not found"))] += 1
    got = collections.Counter(tuple(r) for r in minerals.transition_minerals(spark, sf001).collect())
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_population_growth_top_matches_python(spark, data_root, name):
    sf001 = os.path.join(data_root, name)
    countries = table(sf001, "countries")
    resolve = resolver(countries)
    pp = table(sf001, "population_prospects")
    pp = pp[(pp.variant == "Medium") & pp.time.isin([2022, 2050]) & pp.loc_id.isin(countries.iso_numeric)]
    pp = pp.assign(location=pp.location.replace(population.LOCATION_ALIASES))
    wide = pp.pivot(index="location", columns="time", values="tpopulation1jan")
    wide["change"] = (wide[2050] - wide[2022]) / wide[2022] * 100
    wide = wide.reset_index().sort_values(["change", "location"], ascending=[False, True], na_position="last").head(20)
    exp = set()
    for r in wide.itertuples():
        iso, short = resolve(r.location)
        exp.add((short if iso != "not found" else "not found", round(r.change, 9)))
    got = {(r.Location, round(r.change, 9)) for r in population.population_growth_top(spark, sf001).collect()}
    assert got == exp


def test_crosstab_counts_every_resolved_code(spark, sf001):
    out = names.debt_income_crosstab(spark, sf001).collect()
    debt = names.prepare_debt_distress(spark, sf001).count()
    assert sum(r.countries for r in out) == debt
