"""Compare a Spark result with the same computation in DuckDB SQL."""

import math
import os

import duckdb

TABLES = (
    "countries", "indicator_observations", "disaster_records", "owid_panel", "adaptation_index",
    "economic_outlook", "population_prospects", "income_classes", "debt_grid", "mineral_production",
    "geometries", "temperature_series",
)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    return v


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(df, con, sql, keys=None, tol=1e-9, ordered=False):
    """Spark DataFrame ``df`` equals DuckDB's ``sql`` as a multiset of rows
    (or as a list when ``ordered``), floats within ``tol``."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = _rows(expected.fetchall())
    assert list(df.columns) == names, (list(df.columns), names)
    got_rows = _rows(tuple(r) for r in df.collect())
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    if not ordered:
        idx = [names.index(k) for k in keys] if keys else list(range(len(names)))
        order = idx + [i for i in range(len(names)) if i not in idx]
        got_rows = sorted(got_rows, key=lambda r: _sort_key([r[i] for i in order]))
        exp_rows = sorted(exp_rows, key=lambda r: _sort_key([r[i] for i in order]))
    for g, e in zip(got_rows, exp_rows):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), (g, e)
    return len(got_rows)
