"""Compare a Spark DataFrame with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("click_log", "item_feed", "click_messages", "item_messages", "staged_clicks", "prod_clicks", "partitioned_click_messages", "item_update_messages")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def bag_mismatch(left: list[tuple], right: list[tuple], limit: int = 5) -> str | None:
    a, b = Counter(left), Counter(right)
    if a == b:
        return None
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return (
        f"{len(left)} vs {len(right)} rows; "
        f"only in first ({sum((a - b).values())}): {only_l}; only in second ({sum((b - a).values())}): {only_r}"
    )
