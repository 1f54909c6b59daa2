"""Comparing a Spark result with rows computed another way (DuckDB or Python)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "movies", "members", "ratings", "event_messages", "raw_events", "movie_vectors",
    "api_requests", "training_runs", "run_predictions", "user_feature_snapshots",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.5e}"))
        else:
            out.append((0 if v is None else 1, repr(v)))
    return out


def same(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def assert_rows_match(got, want, context=""):
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (x, y) in enumerate(zip(g, w)):
        assert same(x, y), f"{context}: row {i} differs\n got  {x}\n want {y}"


def assert_matches_sql(spark_df, con, sql, context=""):
    cols, want = rows_of_duck(con, sql)
    assert spark_df.columns == cols, f"{context}: columns {spark_df.columns} != {cols}"
    assert_rows_match(rows_of_spark(spark_df), want, context)
