"""Order-insensitive comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["topic_archive", "txn_history", "offset_commits", "product_catalog", "disputes",
          "dispute_closures", "exchange_rates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _coarse(row: tuple) -> str:
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_coarse)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_coarse)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal row lists, with floats equal to a relative 1e-9 (sums may run in another order)."""
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)) for x, y in zip(a, b)
    )


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    return f"only spark: {sorted(sa - sb, key=repr)[:limit]}\nonly sql: {sorted(sb - sa, key=repr)[:limit]}"
