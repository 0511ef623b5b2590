"""Run a job and its reference SQL over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from bankwatch.plans.state import FEED_TABLES


def normalize(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (int, float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(tables_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, tables_dir: str, sql: str) -> tuple[list, Counter, Counter]:
    """Column names and the row differences (only in Spark, only in SQL)."""
    cols, sql_rows = duckdb_rows(tables_dir, sql)
    got = Counter(tuple(normalize(v) for v in r) for r in spark_df.select(*cols).collect())
    want = Counter(tuple(normalize(v) for v in r) for r in sql_rows)
    return cols, got - want, want - got
