"""Helpers comparing a Spark result with a DuckDB oracle as multisets of rows."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("stock_prices", "listed_companies", "ticker_history", "industry_history", "price_feed_lines",
          "feed_ticker_history")
#: Tables of a text corpus; a data folder may lack them.
CORPUS_TABLES = ("documents", "embeddings")


def duck(data_dir):
    con = duckdb.connect()
    for t in (*TABLES, *(t for t in CORPUS_TABLES if os.path.exists(f"{data_dir}/{t}.parquet"))):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, ordered=False):
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(got)} vs {len(want)})"
