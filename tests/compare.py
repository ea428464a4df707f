"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["subscriber_records", "account_updates", "scoring_batch", "model_scores", "consistency_rules"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, round(value, 6))
    if isinstance(value, bool):
        return (2, int(value))
    if isinstance(value, (int,)):
        return (2, value)
    return (3, str(value))


def _norm_ts(value):
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm_ts(a), _norm_ts(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "__len__") and not isinstance(a, str):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    assert names == spark_df.columns, (names, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=lambda r: [_key(_norm_ts(v)) for v in r])
    exp_sorted = sorted(expected, key=lambda r: [_key(_norm_ts(v)) for v in r])
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
