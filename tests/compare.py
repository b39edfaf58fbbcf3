"""Row-set comparison of a Spark result with DuckDB SQL over the feed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

FEEDS = ["customer_feed", "product_feed", "order_feed", "load_batches", "landed_files"]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEEDS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _same_row(g: tuple, w: tuple) -> bool:
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
            if not math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-4):
                return False
        elif a != b:
            return False
    return True


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, str)) and pd.isna(x)) else x) for x in r))
    return sorted(out, key=lambda t: tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in t))


def assert_same(spark_df, sql: str, folder: str) -> None:
    cols = spark_df.columns
    got = rows(spark_df.toPandas(), cols)
    want = rows(duck(sql, folder), cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _same_row(g, w)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
