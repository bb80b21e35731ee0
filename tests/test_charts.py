"""Chart analyses on small invented tables: default and original-behaviour modes."""

import datetime as dt
from terrastat.plans.energy import renewables_table


def _dims(spark):
    countries = spark.createDataFrame(
        [("AAA", 1, "Aland", "Africa", "aland"), ("BBB", 2, "Beland", "Europe", "beland")],
        "iso3 string, iso_numeric int, name_short string, continent string, name_regex string",
    )
    income = spark.createDataFrame(
        [("Aland", "AAA", "Low income"), ("Beland", "BBB", "High income")], "economy string, code string, income_group string"
    )
    # Debt report lines are invented for the test.
    grid = spark.createDataFrame(
        [(1, "Aland", "", "Low"), (2, "BELAND 1/", "", "High")], "line_no int, c0 string, c1 string, c2 string"
    )
    ts = dt.datetime(2022, 8, 1)
    obs = spark.createDataFrame(
        [(1, ts, "SP.POP.TOTL", "AAA", "Aland", 2021, 2_000_000.0), (1, ts, "SP.POP.TOTL", "BBB", "Beland", 2021, 5_000_000.0)],
        "pull_id long, retrieved_at timestamp_ntz, indicator string, iso_code string, country_name string, year int, value double",
    )
    return countries, income, grid, obs


def test_renewables_melt_drops_missing_values(spark):
    countries, _, _, _ = _dims(spark)
    panel = spark.createDataFrame(
        [("AAA", "Central African Republic", 2020, 0.0, 0.0), ("AAA", "Central African Republic", 2021, None, 4.0)],
        "iso_code string, country string, year int, fossil_electricity double, renewables_electricity double",
    )
    out = renewables_table(panel, countries).collect()
    assert [(r.country, r.year, r.variable, r.value, r.share_renewables) for r in out] == [
        ("C.A.R", 2021, "fossil fuels", 0.0, 100.0),
        ("C.A.R", 2021, "renewables", 4.0, 100.0),
    ]


def test_country_profile_agrees_with_its_parts(spark, data_root):
    import os

    from terrastat.plans import access, names
    from terrastat.plans.indicators import POPULATION_SQL
    from terrastat.plans.outlook import OUTLOOK_LONG_SQL
    from tests.oracle import assert_same, duck

    folder = os.path.join(data_root, "odd")
    sql = POPULATION_SQL + "," + OUTLOOK_LONG_SQL.replace("WITH cells", "cells", 1) + """,
    g AS (SELECT iso_code,
            max_by(value, (year, value)) FILTER (WHERE indicator = 'NGDPD') * 1e9 AS gdp,
            max_by(value, (year, value)) FILTER (WHERE indicator = 'NGDPDPC') AS gdp_per_capita
          FROM long WHERE value IS NOT NULL AND indicator IN ('NGDPD', 'NGDPDPC') AND year BETWEEN 2018 AND 2022
          GROUP BY iso_code),
    w AS (SELECT iso_code,
            max(CASE WHEN indicator = 'AG.LND.FRST.ZS' THEN value END) AS forest,
            max(CASE WHEN indicator = 'EG.ELC.ACCS.ZS' THEN value END) AS electricity,
            max(CASE WHEN indicator = 'EG.CFT.ACCS.ZS' THEN value END) AS cooking
          FROM latest GROUP BY iso_code),
    inc AS (SELECT code AS iso_code, max(income_group) AS income_level FROM income_classes
            WHERE code IS NOT NULL AND income_group IS NOT NULL GROUP BY code)
    SELECT c.iso3, c.name_short, c.continent, p.population, w.forest, w.electricity, w.cooking, g.gdp,
      g.gdp_per_capita, inc.income_level
    FROM countries c LEFT JOIN population p ON p.iso_code = c.iso3 LEFT JOIN w ON w.iso_code = c.iso3
    LEFT JOIN g ON g.iso_code = c.iso3 LEFT JOIN inc ON inc.iso_code = c.iso3
    """
    prof = access.country_profile(spark, folder)
    assert_same(prof.drop("debt_distress"), duck(folder), sql)
    debt = {r.iso_code: r.debt_distress for r in names.prepare_debt_distress(spark, folder).collect()}
    assert {r.iso3: r.debt_distress for r in prof.collect() if r.debt_distress is not None} == {
        k: v for k, v in debt.items() if v is not None
    }
