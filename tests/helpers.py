"""Comparing Spark results with DuckDB results and with plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("submissions", "submission_payloads", "counties", "form_fields")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def assert_same_aligned(df, con, sql: str):
    """Like ``assert_same``, for tables whose columns depend on the data.

    Reference columns the job did not produce must be empty: NULL on body
    rows and 0 on the footer row.
    """
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    keep = [i for i, n in enumerate(names) if n in df.columns]
    flag = names.index("is_total")
    for r in rows:
        for i, n in enumerate(names):
            if n not in df.columns:
                assert r[i] == (0 if r[flag] else None), f"column {n} is not empty: {r[i]}"
    assert [names[i] for i in keep] == df.columns
    want = sorted((tuple(norm(r[i]) for i in keep) for r in rows), key=repr)
    got = spark_rows(df)
    assert got == want
