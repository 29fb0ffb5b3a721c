"""Comparing Spark results with DuckDB expected results as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "supply_events",
    "event_messages",
    "supplier_registry",
    "sku_registry",
    "orders_created_daily",
    "orders_delayed_daily",
    "inventory_alerts_daily",
]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the TEST_DATA_DIR folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (decimal.Decimal, float)):
        return ("n", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", round(float(v), 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v).hex())
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset; otherwise a short report."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    ea = sorted(only_a.elements(), key=_key)[:limit]
    eb = sorted(only_b.elements(), key=_key)[:limit]
    return (
        f"spark rows {len(spark_rows)}, expected rows {len(duck_rows)}; "
        f"only in spark ({sum(only_a.values())}): {ea}; only in expected ({sum(only_b.values())}): {eb}"
    )
