"""Each query with reference SQL returns the same rows as that SQL run in DuckDB.

The SQL states the result as plain set logic, written apart from the Spark
plans; both run over the same Parquet tables. Rows are compared as sorted lists,
doubles within a relative 1e-9 (sums in different orders, and the two
engines' quantiles, differ in the last bits).
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from panelcast.plans import catalog
from panelcast.plans.reference_sql import REFERENCE_SQL

TABLES = ["atm_feed", "atm_feed_test", "forecast_submissions", "atm_metadata", "atm_region_lookup"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    # Floats rounded coarsely only to order the rows; the comparison itself is finer.
    return tuple((0, "") if v is None else (1, float(f"{v:.5g}")) if isinstance(v, float) else (1, v) for v in row)


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, tables)
    cols, expected = _duck(tables, REFERENCE_SQL[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = _rows(df.collect())
    want = _rows(expected)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference SQL gives {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{name}: {len(bad)} rows differ, e.g. {bad[:2]}"
