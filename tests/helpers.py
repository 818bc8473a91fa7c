"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "raw_lines", "weather_messages", "stream_batches", "weather_data", "data_files",
    "catalog_partitions", "ingest_progress", "landing_manifest", "source_files", "landed_objects",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, str(v))
        return (3, float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return (3, float(f"{float(v):.9g}"))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (5, bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return (6, tuple(norm(x) for x in v))
    return (7, str(v))


def rows_of(records, columns):
    return sorted(tuple(norm(r[c]) for c in columns) for r in records)


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(recs, columns)


def assert_same(df, con, sql):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
