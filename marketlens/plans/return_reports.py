"""Reports on returns over a data folder: risk per ticker, industry indexes, shared trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import returns as R
from marketlens.operators.ticker import ticker_yearly_report
from marketlens.plans.ticker_reports import TICKER_YEARLY_REPORT_SQL
from marketlens.sources.tables import Tables


def ticker_risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of daily returns and deepest fall per ticker and year."""
    return R.ticker_risk_report(Tables(spark, data_dir).ticker_history)


def industry_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price index of every industry, starting at 100."""
    return R.industry_price_index(Tables(spark, data_dir).industry_history)


def common_trend_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers grouped by the course of their yearly changes over three years."""
    return R.common_trend_groups(ticker_yearly_report(Tables(spark, data_dir).ticker_history))


def yearly_momentum_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers grouped by last year's change, with each group's mean change in the year after."""
    return R.yearly_momentum_groups(ticker_yearly_report(Tables(spark, data_dir).ticker_history))


PRICED_SQL = "close > 0 AND NOT isnan(close) AND NOT isinf(close)"

TICKER_RISK_REPORT_SQL = f"""
WITH closes AS (
  SELECT ticker, date, CAST(year(date) AS INTEGER) AS year, max(close) AS close
  FROM ticker_history WHERE {PRICED_SQL} GROUP BY ticker, date
), moves AS (
  SELECT ticker, year, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM closes
), falls AS (
  SELECT a.ticker, a.year, max((a.close - b.close) / a.close * 100) AS fall
  FROM closes a JOIN closes b ON a.ticker = b.ticker AND a.year = b.year AND a.date < b.date
  GROUP BY a.ticker, a.year
), yearly AS (
  SELECT ticker, year, count(previous) AS n_returns, stddev_samp((close - previous) / previous * 100) AS volatility
  FROM moves GROUP BY ticker, year
)
SELECT y.ticker, y.year, y.n_returns, round(y.volatility, 4) AS volatility,
       round(greatest(coalesce(f.fall, 0), 0), 4) AS max_drawdown
FROM yearly y LEFT JOIN falls f ON y.ticker = f.ticker AND y.year = f.year
"""

INDUSTRY_PRICE_INDEX_SQL = f"""
WITH closes AS (
  SELECT industry, ticker, date, max(close) AS close FROM industry_history
  WHERE industry IS NOT NULL AND {PRICED_SQL} GROUP BY industry, ticker, date
), moves AS (
  SELECT industry, date, close / lag(close) OVER (PARTITION BY industry, ticker ORDER BY date) - 1 AS change FROM closes
), days AS (
  SELECT industry, date, count(change) AS n_returns, avg(change) AS mean FROM moves GROUP BY industry, date
)
SELECT industry, date, n_returns,
       100 * product(1 + coalesce(mean, 0)) OVER (PARTITION BY industry ORDER BY date) AS index_level
FROM days
"""

COMMON_TREND_GROUPS_SQL = f"""
WITH bands AS (
  SELECT ticker, year, CAST(floor(pct_change / 10) * 10 AS BIGINT) AS band
  FROM ({TICKER_YEARLY_REPORT_SQL}) WHERE pct_change IS NOT NULL
)
SELECT a.year AS start_year, a.band AS band_1, b.band AS band_2, c.band AS band_3, count(*) AS n_tickers,
       list(a.ticker ORDER BY a.ticker) AS tickers
FROM bands a JOIN bands b ON a.ticker = b.ticker AND b.year = a.year + 1
JOIN bands c ON a.ticker = c.ticker AND c.year = a.year + 2
GROUP BY a.year, a.band, b.band, c.band
"""

YEARLY_MOMENTUM_GROUPS_SQL = f"""
WITH r AS (
  SELECT ticker, year, pct_change FROM ({TICKER_YEARLY_REPORT_SQL}) WHERE pct_change IS NOT NULL
), p AS (
  SELECT b.year, a.pct_change AS past_change, b.pct_change AS change, count(*) OVER (PARTITION BY b.year) AS n,
         row_number() OVER (PARTITION BY b.year ORDER BY a.pct_change, a.ticker) AS i
  FROM r a JOIN r b ON a.ticker = b.ticker AND b.year = a.year + 1
)
SELECT year, CAST((5 * i + n - 1) // n AS INTEGER) AS past_group, count(*) AS n_tickers,
       avg(past_change) AS mean_past_change, avg(change) AS mean_change,
       100.0 * count(*) FILTER (change > 0) / count(*) AS pct_up
FROM p GROUP BY ALL
"""
