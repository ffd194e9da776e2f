"""Running reference SQL in DuckDB and comparing result sets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "stored_docs",
    "cities",
    "countries",
    "topic_messages",
    "api_responses",
    "landing_lines",
]


# DuckDB's name for each Spark type the jobs return.
DUCKDB_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "binary": "BLOB",
    "boolean": "BOOLEAN",
}


def duckdb_types(sql: str, folder: str) -> list[str]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [str(d[1]) for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered=False, label=""):
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"{label}: row width differs"
        assert all(_close(a, b) for a, b in zip(g, w)), f"{label}: row {i} differs\n got {g}\nwant {w}"
