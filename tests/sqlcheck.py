"""Compare a Spark query's rows with the rows of its reference SQL run by DuckDB."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

SHOP_TABLES = (
    "app_users", "catalog_items", "item_products", "shop_orders", "order_lines", "wishlists", "cart_lines",
    "item_actions", "stock_logs", "delivery_logs", "vouchers", "voucher_rules",
)


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        v = v.replace(tzinfo=None)
        # a date read back through pandas becomes a midnight timestamp
        return v.date() if v == datetime(v.year, v.month, v.day) else v
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    want_df = duckdb_rows(sql, tables_dir)
    missing = [c for c in cols if c not in want_df.columns]
    if missing:
        return False, f"reference SQL lacks columns {missing}"
    want = rows_of(want_df, cols)
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    extra, lost = sorted(gs - ws, key=str)[:5], sorted(ws - gs, key=str)[:5]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; only spark: {extra}; only sql: {lost}"
