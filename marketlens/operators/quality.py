"""Data-quality profiling of the raw tables: counts, duplicates, orphans, bad bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def union_all(parts) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def missing(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, cols=None) -> Column:
    cols = cols or df.columns
    return reduce(lambda a, b: a | b, [missing(df, c) for c in cols])


def count_rows(tables: dict) -> DataFrame:
    """(table_name, n_rows) for each named table, repeats counted."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ])


def count_null_rows(df: DataFrame, cols=None) -> DataFrame:
    """(n_rows, n_null_rows): rows, and rows with at least one missing value."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(any_missing(df, cols)).alias("n_null_rows"))


def count_distinct_tickers(tables: dict) -> DataFrame:
    """(table_name, n_tickers): exact distinct non-null tickers per table."""
    return union_all([
        df.agg(F.count_distinct("ticker").alias("n_tickers"))
        .select(F.lit(name).alias("table_name"), "n_tickers")
        for name, df in tables.items()
    ])


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys with two or more rows: (keys, n_rows, n_versions).

    ``n_versions`` counts distinct whole rows (null equals null, NaN equals NaN).
    Identical rows are collapsed before they are shuffled, then versions are counted,
    so that no task gets all rows of a key.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(*keys)
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def duplicate_price_rows(prices: DataFrame) -> DataFrame:
    """(ticker, date, n_rows, n_versions) for ticker-days delivered more than once."""
    return duplicate_keys(prices, ["ticker", "date"])


def duplicate_company_tickers(companies: DataFrame) -> DataFrame:
    """(ticker, n_rows, n_versions) for tickers with more than one company row."""
    return duplicate_keys(companies, ["ticker"])


def orphan_tickers(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """(kind, ticker, n_rows): tickers priced but never listed ('price_only') and
    listed but never priced ('company_only'), with their row counts.

    Both tables are reduced to one row per ticker, materialised once, and the
    anti-joins run between those small tables.
    """
    priced = prices.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows")).checkpoint(eager=True)
    listed = companies.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows")).checkpoint(eager=True)
    price_only = priced.join(listed.select("ticker"), "ticker", "left_anti")
    company_only = listed.join(priced.select("ticker"), "ticker", "left_anti")
    return union_all([
        price_only.select(F.lit("price_only").alias("kind"), "ticker", "n_rows"),
        company_only.select(F.lit("company_only").alias("kind"), "ticker", "n_rows"),
    ])


def bar_check_reason(df: DataFrame) -> Column:
    """The first failed plausibility check of a daily bar, null when it passes."""
    prices = ["open", "close", "low", "high"]
    o, c, lo, hi, v = (F.col(x) for x in ("open", "close", "low", "high", "volume"))
    return (F.when(any_missing(df, prices + ["volume"]), "missing_value")
            .when(reduce(lambda a, b: a | b, [F.col(p) <= 0 for p in prices]), "non_positive_price")
            .when(lo > hi, "low_above_high")
            .when((o < lo) | (o > hi) | (c < lo) | (c > hi), "outside_range")
            .when(v < 0, "negative_volume"))


def bar_consistency_check(prices: DataFrame) -> DataFrame:
    """Rows whose values cannot describe a trading day, with the first failed check."""
    return prices.withColumn("reason", bar_check_reason(prices)).where(F.col("reason").isNotNull())


def passing_bars(prices: DataFrame) -> DataFrame:
    """Rows that pass every plausibility check."""
    return prices.where(bar_check_reason(prices).isNull())
