"""Preparation: clean the company list, join it to the raw prices, cut the report inputs.

The enriched rows pair every price row with every clean company row of exactly
the same ticker.  Repeated rows multiply; nothing is de-duplicated, because the
reports count every row.  The two report inputs are projections of the enriched
rows, written once so both report families read a narrow, typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import (
    clean_companies,
    drop_columns,
    drop_null_company_rows,
    interpret_company_nulls,
    nan_prices_to_null,
)
from marketlens.operators.joins import join_prices_companies, semi_join_traded_companies
from marketlens.operators.quality import any_missing, union_all
from marketlens.schemas import ENRICHED_COLUMNS, INDUSTRY_HISTORY_COLUMNS, TICKER_HISTORY_COLUMNS
from marketlens.sources.csvio import write_csv_folder, write_single_csv
from marketlens.sources.tables import Tables, read_input


def prepare_market_data(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Enriched rows: price rows joined to clean company rows on ticker.

    Columns: ticker, date, year, open, close, low, high, volume, name, sector,
    industry.  NaN prices become null; commas are removed from name and industry.
    """
    priced = nan_prices_to_null(drop_columns(prices, "adj_close"))
    joined = priced.join(clean_companies(companies), "ticker", "inner")
    return joined.withColumn("year", F.year("date")).select(*ENRICHED_COLUMNS)


def project_ticker_history(enriched: DataFrame) -> DataFrame:
    """The ticker-report input layout: ticker, close, low, high, volume, date, name."""
    return enriched.select(*TICKER_HISTORY_COLUMNS)


def project_industry_history(enriched: DataFrame) -> DataFrame:
    """The industry-report input layout: ticker, date, close, open, industry, sector, volume."""
    return enriched.select(*INDUSTRY_HISTORY_COLUMNS)


def head_sample(df: DataFrame, order, n: int = 500) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a distributed take-ordered)."""
    return df.orderBy(*order).limit(n)


def data_quality_funnel(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """(stage, n_rows, n_tickers, n_null_rows) for each preparation stage.

    Stages: prices (without adj_close), companies, companies_traded (with at
    least one price row), companies_clean (traded, no missing column) and
    enriched.  Missing means null, NaN, or a null token in company text columns.

    The price table is scanned once and reduced to one row per ticker (rows and
    rows with a missing value).  Every enriched row is a price row paired with a
    clean company row of its ticker, and clean company rows have nothing missing,
    so the enriched counts are the per-ticker price counts times the ticker's
    number of clean company rows: no row-level join is needed.
    """
    priced = drop_columns(prices, "adj_close")
    # One scan of the prices: one row per ticker, materialised for the three stages that read it.
    per_ticker = priced.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_missing(priced)).alias("nn")).checkpoint(eager=True)
    listed = interpret_company_nulls(companies)
    traded = listed.join(per_ticker.where(F.col("ticker").isNotNull()).select("ticker"),
                         "ticker", "left_semi")
    clean = traded.where(~any_missing(traded))
    clean_rows = clean.groupBy("ticker").agg(F.count(F.lit(1)).alias("m"))
    enriched = per_ticker.join(clean_rows, "ticker", "inner")

    def company_stage(name, df):
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.count_if(any_missing(df)).alias("n_null_rows"),
        ).select(F.lit(name).alias("stage"), "n_rows", "n_tickers", "n_null_rows")

    def ticker_stage(name, df, weight):
        return df.agg(
            F.coalesce(F.sum(F.col("n") * weight), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count("ticker").alias("n_tickers"),
            F.coalesce(F.sum(F.col("nn") * weight), F.lit(0)).cast("bigint").alias("n_null_rows"),
        ).select(F.lit(name).alias("stage"), "n_rows", "n_tickers", "n_null_rows")

    return union_all([
        ticker_stage("prices", per_ticker, F.lit(1)),
        company_stage("companies", listed),
        company_stage("companies_traded", traded),
        company_stage("companies_clean", clean),
        ticker_stage("enriched", enriched, F.col("m")),
    ])


SAMPLE_ORDER = {
    "ticker_history": ["ticker", "date", "close", "low", "high", "volume", "name"],
    "industry_history": ["ticker", "date", "close", "open", "industry", "sector", "volume"],
}


def run_preparation(spark: SparkSession, prices_path: str, companies_path: str,
                    output_dir: str, sample_rows: int = 500) -> dict:
    """Write both report inputs and their head samples under ``output_dir``.

    Layout: ``ticker_history/`` and ``industry_history/`` (Parquet, which the
    report commands read) and ``ticker_history_sample/`` and
    ``industry_history_sample/`` (one headered CSV file each, the first
    ``sample_rows`` rows by ticker then date).  Reruns replace earlier output.
    Returns the written paths.
    """
    prices = read_input(spark, prices_path, "stock_prices")
    companies = read_input(spark, companies_path, "listed_companies")
    enriched = prepare_market_data(prices, companies)
    out = output_dir.rstrip("/")
    written = {}
    for name, project in (("ticker_history", project_ticker_history),
                          ("industry_history", project_industry_history)):
        project(enriched).write.mode("overwrite").parquet(f"{out}/{name}")
        table = read_input(spark, f"{out}/{name}", name)
        write_single_csv(head_sample(table, SAMPLE_ORDER[name], sample_rows),
                         f"{out}/{name}_sample", ordered=True)
        written[name] = f"{out}/{name}"
        written[f"{name}_sample"] = f"{out}/{name}_sample"
    return written


# Job functions over a data folder.

def prepare_market_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows: raw prices joined to clean company rows."""
    t = Tables(spark, data_dir)
    return prepare_market_data(t.stock_prices, t.listed_companies)


def project_ticker_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker-report input cut from the enriched rows."""
    return project_ticker_history(prepare_market_data_job(spark, data_dir))


def project_industry_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry-report input cut from the enriched rows."""
    return project_industry_history(prepare_market_data_job(spark, data_dir))


def data_quality_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tickers and rows with a missing value at each preparation stage."""
    t = Tables(spark, data_dir)
    return data_quality_funnel(t.stock_prices, t.listed_companies)


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw prices without the adjusted close."""
    return drop_columns(Tables(spark, data_dir).stock_prices, "adj_close")


def drop_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows with no missing field, values as stored."""
    return drop_null_company_rows(Tables(spark, data_dir).listed_companies)


def semi_join_traded_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows whose ticker has at least one price row."""
    t = Tables(spark, data_dir)
    return semi_join_traded_companies(t.listed_companies, t.stock_prices)


def join_prices_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row paired with every company row of the same ticker, uncleaned."""
    t = Tables(spark, data_dir)
    return join_prices_companies(t.stock_prices, t.listed_companies)


# Expected results in DuckDB SQL over the raw tables registered as views.

CLEAN_COMPANIES_SQL = """
SELECT ticker, replace(name, ',', '') AS name, sector, replace(industry, ',', '') AS industry
FROM listed_companies
WHERE ticker IS NOT NULL
  AND coalesce(exchange NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
  AND coalesce(name NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
  AND coalesce(sector NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
  AND coalesce(industry NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
"""

PREPARE_MARKET_DATA_SQL = f"""
SELECT p.ticker, p.date, CAST(year(p.date) AS INTEGER) AS year,
       CASE WHEN isnan(p.open) THEN NULL ELSE p.open END AS open,
       CASE WHEN isnan(p.close) THEN NULL ELSE p.close END AS close,
       CASE WHEN isnan(p.low) THEN NULL ELSE p.low END AS low,
       CASE WHEN isnan(p.high) THEN NULL ELSE p.high END AS high,
       p.volume, c.name, c.sector, c.industry
FROM stock_prices p JOIN ({CLEAN_COMPANIES_SQL}) c ON p.ticker = c.ticker
"""

PROJECT_TICKER_HISTORY_SQL = f"""
SELECT ticker, close, low, high, volume, date, name FROM ({PREPARE_MARKET_DATA_SQL})
"""

PROJECT_INDUSTRY_HISTORY_SQL = f"""
SELECT ticker, date, close, open, industry, sector, volume FROM ({PREPARE_MARKET_DATA_SQL})
"""

DROP_COLUMNS_SQL = """
SELECT ticker, open, close, low, high, volume, date FROM stock_prices
"""

DROP_NULL_ROWS_SQL = """
SELECT * FROM listed_companies
WHERE coalesce(ticker <> '', false)
  AND coalesce(exchange NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
  AND coalesce(name NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
  AND coalesce(sector NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
  AND coalesce(industry NOT IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), false)
"""

SEMI_JOIN_TRADED_COMPANIES_SQL = """
SELECT * FROM listed_companies c
WHERE EXISTS (SELECT 1 FROM stock_prices p WHERE p.ticker = c.ticker)
"""

JOIN_PRICES_COMPANIES_SQL = """
SELECT p.*, c.exchange, c.name, c.sector, c.industry
FROM stock_prices p JOIN listed_companies c ON p.ticker = c.ticker
"""

_TOKENS = "('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None')"

DATA_QUALITY_FUNNEL_SQL = f"""
WITH priced AS (
  SELECT ticker, open, close, low, high, volume, date FROM stock_prices
), listed AS (
  SELECT ticker,
         CASE WHEN exchange IN {_TOKENS} THEN NULL ELSE exchange END AS exchange,
         CASE WHEN name IN {_TOKENS} THEN NULL ELSE name END AS name,
         CASE WHEN sector IN {_TOKENS} THEN NULL ELSE sector END AS sector,
         CASE WHEN industry IN {_TOKENS} THEN NULL ELSE industry END AS industry
  FROM listed_companies
), traded AS (
  SELECT * FROM listed l WHERE EXISTS (SELECT 1 FROM stock_prices p WHERE p.ticker = l.ticker)
), clean AS (
  SELECT * FROM traded
  WHERE ticker IS NOT NULL AND exchange IS NOT NULL AND name IS NOT NULL
    AND sector IS NOT NULL AND industry IS NOT NULL
), enriched AS (
  SELECT p.*, c.name, c.sector, c.industry FROM priced p JOIN clean c ON p.ticker = c.ticker
)
SELECT 'prices' AS stage, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(*) FILTER (WHERE ticker IS NULL OR date IS NULL OR volume IS NULL
                        OR open IS NULL OR isnan(open) OR close IS NULL OR isnan(close)
                        OR low IS NULL OR isnan(low) OR high IS NULL OR isnan(high)) AS n_null_rows
FROM priced
UNION ALL
SELECT 'companies', count(*), count(DISTINCT ticker),
       count(*) FILTER (WHERE ticker IS NULL OR exchange IS NULL OR name IS NULL
                        OR sector IS NULL OR industry IS NULL)
FROM listed
UNION ALL
SELECT 'companies_traded', count(*), count(DISTINCT ticker),
       count(*) FILTER (WHERE ticker IS NULL OR exchange IS NULL OR name IS NULL
                        OR sector IS NULL OR industry IS NULL)
FROM traded
UNION ALL
SELECT 'companies_clean', count(*), count(DISTINCT ticker), 0 FROM clean
UNION ALL
SELECT 'enriched', count(*), count(DISTINCT ticker),
       count(*) FILTER (WHERE ticker IS NULL OR date IS NULL OR volume IS NULL
                        OR open IS NULL OR isnan(open) OR close IS NULL OR isnan(close)
                        OR low IS NULL OR isnan(low) OR high IS NULL OR isnan(high)
                        OR name IS NULL OR sector IS NULL OR industry IS NULL)
FROM enriched
"""
