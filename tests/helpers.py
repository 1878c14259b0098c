"""Comparison helpers: rows from Spark and DuckDB as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("flow_records", "flow_log", "detections", "uploaded_flows", "feature_catalog",
          "model_params", "threat_profiles")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("nan", 0)
        return ("n", f)
    if v is None:
        return ("null", 0)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def _sort_key(row):
    out = []
    for v in row:
        t, x = v
        if t == "n":
            out.append((t, round(x, 6)))
        else:
            out.append((t, x))
    return tuple(repr(o) for o in out)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=_sort_key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_sort_key)


def _close(a, b, rel, abs_):
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= abs_ + rel * max(abs(x), abs(y))
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel, abs_) for p, q in zip(a[1], b[1]))
    return a == b


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        ok = len(g) == len(w) and all(_close(a, b, rel, abs_) for a, b in zip(g, w))
        assert ok, f"row {i} differs:\n got  {g}\n want {w}"
