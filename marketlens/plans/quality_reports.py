"""Data-quality reports over the raw tables and row-level scalar derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    nan_to_null,
    pct_change,
    reverse_pct_change,
    round_half_up,
    strip_commas,
    trim_whitespace,
    year_of_date,
    year_prefix,
)
from marketlens.operators import quality as Q
from marketlens.operators.ranking import limit_preview
from marketlens.sources.tables import Tables, read_input

ROW_COUNT_TABLES = ("stock_prices", "listed_companies", "ticker_history", "industry_history",
                    "price_feed_lines")
TICKER_TABLES = ("stock_prices", "listed_companies", "ticker_history", "industry_history")


def count_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table."""
    t = Tables(spark, data_dir)
    return Q.count_rows({name: getattr(t, name) for name in ROW_COUNT_TABLES})


def count_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows, and those with a missing value."""
    return Q.count_null_rows(Tables(spark, data_dir).stock_prices)


def count_distinct_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers of each table that has them."""
    t = Tables(spark, data_dir)
    return Q.count_distinct_tickers({name: getattr(t, name) for name in TICKER_TABLES})


def duplicate_price_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days delivered more than once, copies told from restatements."""
    return Q.duplicate_price_rows(Tables(spark, data_dir).stock_prices)


def duplicate_company_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with more than one company row."""
    return Q.duplicate_company_tickers(Tables(spark, data_dir).listed_companies)


def orphan_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers priced but never listed, and listed but never priced."""
    t = Tables(spark, data_dir)
    return Q.orphan_tickers(t.stock_prices, t.listed_companies)


def bar_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows that cannot describe a trading day, with the reason."""
    return Q.bar_consistency_check(Tables(spark, data_dir).stock_prices)


def run_bar_check(spark: SparkSession, prices_path: str, passing_dir: str,
                  quarantine_dir: str) -> DataFrame:
    """Job entry point: split raw prices into plausible bars and a quarantine.

    Passing rows keep the price columns; quarantined rows add ``reason``, the first
    failed check.  Each output takes a pass over the prices, which is cheaper than
    storing a classified copy of them.  Returns the quarantined-row counts by reason.
    """
    prices = read_input(spark, prices_path, "stock_prices")
    checked = prices.withColumn("reason", Q.bar_check_reason(prices))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(passing_dir)
    bad = checked.where(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.schema(bad.schema).parquet(quarantine_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def limit_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten raw price rows."""
    return limit_preview(Tables(spark, data_dir).stock_prices, 10)


def year_of_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each price row's date."""
    p = Tables(spark, data_dir).stock_prices
    return p.select("ticker", "date", year_of_date("date").alias("year"))


def year_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First four characters of each price row's date text."""
    p = Tables(spark, data_dir).stock_prices
    return p.select("ticker", "date", year_prefix("date").alias("year_text"))


def pct_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-close change of each price row."""
    p = Tables(spark, data_dir).stock_prices
    return p.select("ticker", "date", "open", "close",
                    pct_change(nan_to_null("open"), nan_to_null("close")).alias("pct_change"))


def reverse_pct_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-back-to-open change of each price row."""
    p = Tables(spark, data_dir).stock_prices
    return p.select("ticker", "date", "open", "close",
                    reverse_pct_change(nan_to_null("open"), nan_to_null("close"))
                    .alias("reverse_pct_change"))


def round_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices rounded to two decimals, halves away from zero."""
    p = Tables(spark, data_dir).stock_prices
    return p.select("ticker", "date",
                    *[round_half_up(c).alias(c) for c in ("open", "close", "low", "high")])


def trim_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names with surrounding white space removed."""
    c = Tables(spark, data_dir).listed_companies
    return c.select("ticker", "name", trim_whitespace("name").alias("trimmed_name"))


def strip_commas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names and industries without commas."""
    c = Tables(spark, data_dir).listed_companies
    return c.select("ticker", "exchange", strip_commas("name").alias("name"), "sector",
                    strip_commas("industry").alias("industry"))


# Expected results in DuckDB SQL over the tables registered as views.

COUNT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in ROW_COUNT_TABLES)

COUNT_NULL_ROWS_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE ticker IS NULL OR date IS NULL OR volume IS NULL
                        OR open IS NULL OR isnan(open) OR close IS NULL OR isnan(close)
                        OR adj_close IS NULL OR isnan(adj_close)
                        OR low IS NULL OR isnan(low) OR high IS NULL OR isnan(high)) AS n_null_rows
FROM stock_prices
"""

COUNT_DISTINCT_TICKERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT ticker) AS n_tickers FROM {t}" for t in TICKER_TABLES)

DUPLICATE_PRICE_ROWS_SQL = """
SELECT ticker, date, sum(n) AS n_rows, count(*) AS n_versions FROM (
  SELECT ticker, open, close, adj_close, low, high, volume, date, count(*) AS n
  FROM stock_prices GROUP BY ALL)
GROUP BY ticker, date HAVING sum(n) >= 2
"""

DUPLICATE_COMPANY_TICKERS_SQL = """
SELECT ticker, sum(n) AS n_rows, count(*) AS n_versions FROM (
  SELECT ticker, exchange, name, sector, industry, count(*) AS n
  FROM listed_companies GROUP BY ALL)
GROUP BY ticker HAVING sum(n) >= 2
"""

ORPHAN_TICKERS_SQL = """
SELECT 'price_only' AS kind, ticker, count(*) AS n_rows FROM stock_prices p
WHERE NOT EXISTS (SELECT 1 FROM listed_companies c WHERE c.ticker = p.ticker) GROUP BY ticker
UNION ALL
SELECT 'company_only', ticker, count(*) FROM listed_companies c
WHERE NOT EXISTS (SELECT 1 FROM stock_prices p WHERE p.ticker = c.ticker) GROUP BY ticker
"""

BAR_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN open IS NULL OR isnan(open) OR close IS NULL OR isnan(close) OR low IS NULL OR isnan(low)
         OR high IS NULL OR isnan(high) OR volume IS NULL THEN 'missing_value'
    WHEN open <= 0 OR close <= 0 OR low <= 0 OR high <= 0 THEN 'non_positive_price'
    WHEN low > high THEN 'low_above_high'
    WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
    WHEN volume < 0 THEN 'negative_volume' END AS reason
  FROM stock_prices) WHERE reason IS NOT NULL
"""

YEAR_OF_DATE_SQL = "SELECT ticker, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices"

YEAR_PREFIX_SQL = """
SELECT ticker, date, substr(strftime(date, '%Y-%m-%d'), 1, 4) AS year_text FROM stock_prices
"""

PCT_CHANGE_SQL = """
SELECT ticker, date, open, close,
       CASE WHEN isnan(open) OR isnan(close) THEN NULL
            ELSE (close - open) / nullif(open, 0) * 100 END AS pct_change
FROM stock_prices
"""

REVERSE_PCT_CHANGE_SQL = """
SELECT ticker, date, open, close,
       CASE WHEN isnan(open) OR isnan(close) THEN NULL
            ELSE (open - close) / nullif(close, 0) * 100 END AS reverse_pct_change
FROM stock_prices
"""


def _round2(x: str) -> str:
    # Half away from zero on the shortest decimal text of the double; NaN gives null.
    return (f"CASE WHEN isnan({x}) THEN NULL ELSE "
            f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END")


ROUND_MEASURES_SQL = f"""
SELECT ticker, date, {_round2('open')} AS open, {_round2('close')} AS close,
       {_round2('low')} AS low, {_round2('high')} AS high
FROM stock_prices
"""

TRIM_TEXT_SQL = r"""
SELECT ticker, name, trim(name, ' ' || chr(9) || chr(13) || chr(10)) AS trimmed_name
FROM listed_companies
"""

STRIP_COMMAS_SQL = """
SELECT ticker, exchange, replace(name, ',', '') AS name, sector, replace(industry, ',', '') AS industry
FROM listed_companies
"""
