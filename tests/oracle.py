"""Order-insensitive comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "municipalities", "facilities", "facility_beds", "facility_names", "admissions",
    "outpatient_production", "diagnosis_codes", "procedure_codes", "prompt_requests", "model_outputs",
    "admission_patients", "facility_periods",
)


def run_sql(sql: str, base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, sql: str, base_dir: str, digits: int = 6):
    """Same column names, same multiset of rows (doubles rounded)."""
    cols, ref = run_sql(sql, base_dir)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(x, digits) for x in r) for r in ref), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
