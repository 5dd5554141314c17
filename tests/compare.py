"""Helpers comparing Spark results with SQL statements run by DuckDB or with plain-Python expectations."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from resync.sources.tables import SCHEMAS, table_path


def canon(v):
    """A hashable, type-normalised form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canon(x) for x in row) for row in cur.fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:limit]}")
