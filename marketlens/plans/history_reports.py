"""Reports on patterns in tickers' histories and on the market as a whole, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import history as H
from marketlens.operators import industry as I
from marketlens.operators.cleaning import clean_companies, nan_prices_to_null
from marketlens.plans.prepare import CLEAN_COMPANIES_SQL
from marketlens.plans.return_reports import PRICED_SQL
from marketlens.session import scratch_path
from marketlens.sources.tables import Tables


def recovery_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep falls from a record close that were later made good."""
    return H.recovery_patterns(Tables(spark, data_dir).ticker_history)


def volume_percentile_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's volume against the ticker's 250 trading days before."""
    return H.volume_percentile_rank(Tables(spark, data_dir).ticker_history)


def ticker_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady drift and volatility of every ticker."""
    return H.ticker_change_points(Tables(spark, data_dir).ticker_history)


def report_at_every_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market totals by exchange, sector, industry and year, with every subtotal."""
    tables = Tables(spark, data_dir)
    return I.report_at_every_level(nan_prices_to_null(tables.stock_prices), clean_companies(tables.listed_companies, with_exchange=True))


def store_member_sketches(history: DataFrame, path: str) -> None:
    """Write one ticker sketch per industry and month, a partition a month.

    Months that ``history`` holds are replaced, all others stay as they are.
    """
    (I.member_sketches(history).repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def read_member_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches."""
    return spark.read.schema("industry string, tickers binary, month date").parquet(path)


def stored_member_sketches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated tickers per industry and span of months, answered from stored sketches alone."""
    path = scratch_path(spark, "member-sketches")
    store_member_sketches(Tables(spark, data_dir).industry_history, path)
    return I.members_of_spans(read_member_sketches(spark, path))


#: Exact numbers of tickers; the estimates differ by a few percent at most.
MEMBERS_OF_SPANS_SQL = """
WITH h AS (
  SELECT DISTINCT industry, ticker, CAST(date_trunc('month', date) AS DATE) AS month FROM industry_history WHERE industry IS NOT NULL
), s AS (
  SELECT n AS n_months, CAST(month AS DATE) AS first_month, CAST(month + to_months(n - 1) AS DATE) AS last_month
  FROM (SELECT DISTINCT month FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM h)),
       (VALUES (1), (3), (12), (60)) v(n)
)
SELECT industry, n_months, first_month, count(DISTINCT ticker) AS n_tickers
FROM s JOIN h ON month BETWEEN first_month AND last_month
WHERE last_month <= (SELECT max(month) FROM h) GROUP BY ALL
"""

REPORT_AT_EVERY_LEVEL_SQL = f"""
SELECT c.exchange, c.sector, c.industry, CAST(year(p.date) AS INTEGER) AS year, count(DISTINCT p.ticker) AS n_tickers,
       CAST(sum(p.volume) AS BIGINT) AS total_volume,
       (sum(p.close) FILTER (ok) - sum(p.open) FILTER (ok)) / nullif(sum(p.open) FILTER (ok), 0) * 100 AS pct_change
FROM (SELECT *, NOT isnan(open) AND NOT isnan(close) AND open + close IS NOT NULL AS ok FROM stock_prices) p
JOIN ({CLEAN_COMPANIES_SQL.replace('SELECT', 'SELECT exchange,', 1)}) c ON p.ticker = c.ticker
GROUP BY CUBE (c.exchange, c.sector, c.industry, CAST(year(p.date) AS INTEGER))
"""

RECOVERY_PATTERNS_SQL = f"""
WITH c AS (
  SELECT ticker, date, max(close) AS close FROM ticker_history WHERE {PRICED_SQL} GROUP BY ticker, date
), d AS (
  SELECT *, row_number() OVER w AS n, lead(close) OVER w AS next,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date)
), r AS (
  SELECT p.ticker, p.date, p.close, p.n, min(x.n) AS back
  FROM d p JOIN d x ON x.ticker = p.ticker AND x.n > p.n AND x.close >= p.close
  WHERE p.next < p.close AND coalesce(p.before <= p.close, true) GROUP BY ALL
)
SELECT r.ticker, r.date AS peak_date, arg_min(x.date, (x.close, x.date)) AS trough_date,
       max(e.date) AS recovery_date, r.close AS peak_close, min(x.close) AS trough_close,
       round((r.close - min(x.close)) / r.close * 100, 4) AS fall_pct, r.back - r.n AS n_days
FROM r JOIN d x ON x.ticker = r.ticker AND x.n > r.n AND x.n < r.back
JOIN d e ON e.ticker = r.ticker AND e.n = r.back
GROUP BY r.ticker, r.date, r.close, r.n, r.back HAVING fall_pct >= 20
"""

VOLUME_PERCENTILE_RANK_SQL = """
WITH v AS (
  SELECT ticker, date, max(volume) AS volume, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
  FROM ticker_history WHERE volume IS NOT NULL GROUP BY ticker, date
)
SELECT a.ticker, a.date, a.volume, CAST(count(b.n) AS INTEGER) AS n_days,
       100 * (count(*) FILTER (b.volume < a.volume) + count(*) FILTER (b.volume = a.volume) / 2) / nullif(count(b.n), 0)
         AS percentile
FROM v a LEFT JOIN v b ON a.ticker = b.ticker AND b.n BETWEEN a.n - 250 AND a.n - 1
GROUP BY a.ticker, a.date, a.volume
"""
