"""Run a Spark query and a DuckDB statement over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("click_events", "click_messages", "return_changes", "order_returns", "stored_sessions",
          "stored_orders", "legacy_sessions", "legacy_orders")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql):
    got = rows_key([tuple(r) for r in spark_df.collect()])
    want = rows_key(con.execute(sql).fetchall())
    return got, want
