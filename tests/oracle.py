"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("wiki_lines", "rank_state", "drive_objects", "drive_requests", "upload_files", "pages", "documents")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", v)


def _key(row):
    return tuple((k, (round(v, 6) if k == "f" and not math.isnan(v) else v)) for k, v in row)


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, rel=1e-9, ordered=False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        # Sort by the non-float parts first so rounding cannot reorder rows.
        def k(row):
            return tuple(v for v in row if v[0] != "f"), _key(row)

        got, want = sorted(got, key=k), sorted(want, key=k)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
