"""Comparing Spark results with DuckDB reference SQL and with plain Python."""

from __future__ import annotations

import datetime
import math
import os

TABLES = (
    "source_files", "file_rows", "detect_requests", "forest_models", "forest_nodes", "bench_runs", "bench_datasets",
    "embeddings", "events", "lineitem", "orders", "customer", "supplier",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str, float_tol: float = 1e-9) -> None:
    """Spark result and SQL result hold the same rows, floats within ``float_tol``."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = normalise(spark_df.collect())
    exp = normalise(expected)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    for g, e in zip(got, exp):
        assert _close(g, e, float_tol), f"Spark {g!r} != SQL {e!r}"


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
