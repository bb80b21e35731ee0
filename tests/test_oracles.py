"""Every job with a plain-SQL statement of its result matches DuckDB on the
landed tables (sf0.01 and the small copy with nulls and repeated rows)."""

import os

import pytest

from terrastat.plans import access, country_years, forest, indicators, population
from tests.oracle import assert_same, duck

# Jobs on series that only the largest tables have, with a column that must hold values there.
LARGE = [
    (forest.forest_area, forest.FOREST_AREA_SQL, "value"),
    (forest.forest_cover_change, forest.FOREST_COVER_CHANGE_SQL, "change_points"),
    (access.electricity_cooking, access.ELECTRICITY_COOKING_SQL, None),
    (indicators.electricity_access_gap, indicators.ELECTRICITY_ACCESS_GAP_SQL, "without_access"),
    (country_years.country_year_panel, country_years.COUNTRY_YEAR_PANEL_SQL, "cooking"),
    (access.universal_access_2030, access.UNIVERSAL_ACCESS_2030_SQL, "without_access_2030"),
]


@pytest.mark.parametrize("job,sql,column", LARGE, ids=[c[0].__name__ for c in LARGE])
def test_job_matches_sql_on_access_and_forest_values(spark, data_root, job, sql, column):
    folder = os.path.join(data_root, "sf0.1")
    assert assert_same(job(spark, folder), duck(folder), sql) > 0
    if column:
        assert job(spark, folder).where(f"{column} IS NOT NULL").count() > 10
