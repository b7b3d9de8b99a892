"""Per-ticker yearly reports and their job functions.

The flagship report answers "how did each stock do each year": lowest low,
highest high, mean daily volume, first-to-last close change and the company
name, per ticker and calendar year.  One aggregate over (ticker, year) computes
all of it: one scan, one shuffle of partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import fixed_two_decimals, pct_change
from marketlens.operators import ticker as T
from marketlens.operators.cleaning import clean_companies
from marketlens.operators.ranking import number_rows, top_k
from marketlens.plans.prepare import PROJECT_TICKER_HISTORY_SQL
from marketlens.sources.catalog import (
    clear_partitions,
    load_table,
    open_partitioned_table,
    overwrite_partitions,
    replace_table_contents,
)
from marketlens.sources.csvio import write_csv_folder
from marketlens.sources.tables import Tables, read_input

REPORT_COLUMNS = ["ticker", "name", "year", "min_price", "max_price", "avg_volume", "pct_change"]


def ticker_yearly_report_sorted(history: DataFrame) -> DataFrame:
    """The flagship report ordered by ticker, then year."""
    return T.sort_by_ticker(T.ticker_yearly_report(history))


def ticker_report_from_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """The flagship report straight from the raw price file and company list.

    Equal to the report over the enriched rows (every price row paired with
    every clean company row of its ticker), computed without pairing rows:
    repeating all of a ticker's rows changes none of its yearly measures, and at
    the latest (date, close) every company name of the ticker is present, so the
    report's name is the greatest of them.  Prices are aggregated per ticker and
    year first; only those aggregates meet the per-ticker names.
    """
    names = clean_companies(companies).groupBy("ticker").agg(F.max("name").alias("name"))
    stats = T.ticker_year_stats(prices.select("ticker", "close", "low", "high", "volume", "date"),
                                with_name=False)
    return T.report_from_stats(stats.join(names, "ticker", "inner"))


def format_price_lines(history: DataFrame) -> DataFrame:
    """(ticker, year, line): 'TICKER,YEAR,MIN,MAX' with prices at two fixed decimals.

    Prices are rounded half to even on their exact binary value; a missing
    price is written empty.
    """
    r = T.yearly_price_range(history)

    def price(c):
        return F.coalesce(fixed_two_decimals(c), F.lit(""))

    return r.select("ticker", "year", F.concat_ws(
        ",", "ticker", F.col("year").cast("string"), price("min_price"), price("max_price")
    ).alias("line"))


def sorted_price_range(history: DataFrame) -> DataFrame:
    """(position, ticker, year, min_price, max_price), numbered by ticker then year."""
    return number_rows(T.yearly_price_range(history), ["ticker", "year"])


def year_over_year(history: DataFrame) -> DataFrame:
    """Each ticker-year next to the ticker's previous year with data.

    (ticker, year, pct_change, avg_volume, prev_year, prev_pct_change,
    prev_avg_volume, volume_change_pct): unrounded; the window runs over one row
    per ticker-year, so its partitions hold a ticker's years, not its days.
    """
    stats = T.ticker_year_stats(history, with_name=False).select(
        "ticker", "year", pct_change("first_close", "last_close").alias("pct_change"), "avg_volume")
    prior = Window.partitionBy("ticker").orderBy("year")
    return (stats
            .withColumn("prev_year", F.lag("year").over(prior))
            .withColumn("prev_pct_change", F.lag("pct_change").over(prior))
            .withColumn("prev_avg_volume", F.lag("avg_volume").over(prior))
            .withColumn("volume_change_pct", pct_change("prev_avg_volume", "avg_volume")))


def run_ticker_yearly_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Job entry point: read the ticker-report input, write the report as a
    headered CSV folder (replacing earlier output) ordered by ticker and year."""
    report = ticker_yearly_report_sorted(read_input(spark, input_path, "ticker_history"))
    write_csv_folder(report, output_dir, header=True)
    return report


def run_ticker_report_from_prices(spark: SparkSession, prices_path: str, companies_path: str,
                                  output_dir: str) -> DataFrame:
    """Job entry point: raw prices and companies in, headered report CSV folder out."""
    report = T.sort_by_ticker(ticker_report_from_prices(
        read_input(spark, prices_path, "stock_prices"),
        read_input(spark, companies_path, "listed_companies")))
    write_csv_folder(report, output_dir, header=True)
    return report


def run_ticker_yearly_report_windowed(spark: SparkSession, input_path: str, output_dir: str,
                                      table: str, table_location: str) -> DataFrame:
    """Job entry point of the catalog-table variant.

    Creates the input table when absent, replaces its contents with the input
    file, computes the report from the table and writes it as a headered CSV
    folder.  A rerun gives the same table and result.
    """
    rows = load_table(spark, read_input(spark, input_path, "ticker_history"), table, table_location)
    report = T.ticker_yearly_report_windowed(rows)
    write_csv_folder(report, output_dir, header=True)
    return report


def run_ticker_yearly_report_reverse(spark: SparkSession, input_path: str,
                                     output_dir: str) -> DataFrame:
    """Job entry point of the reversed-change variant: headerless CSV folder out."""
    report = T.ticker_yearly_report_reverse(read_input(spark, input_path, "ticker_history"))
    write_csv_folder(report, output_dir, header=False)
    return report


def build_report_table(spark: SparkSession, history: DataFrame, table: str, location: str) -> None:
    """Full build of the year-partitioned report table; years without data lose their rows."""
    report = T.ticker_yearly_report(history)
    open_partitioned_table(spark, table, report.schema, location, ["year"])
    replace_table_contents(report, table)


def rebuild_report_years(history: DataFrame, table: str, years, location: str | None = None) -> None:
    """Recompute only ``years`` of the report table, replacing those partitions.

    A chosen year that has no data left loses its rows.  With ``location`` the
    table is first opened there if the session's catalog doesn't know it.  The filter is written on ``date`` so it reaches the Parquet scan of the input.
    """
    years = sorted(set(int(y) for y in years))
    in_years = None
    for y in years:
        cond = (F.col("date") >= F.lit(f"{y:04d}-01-01").cast("date")) & (
            F.col("date") < F.lit(f"{y + 1:04d}-01-01").cast("date"))
        in_years = cond if in_years is None else in_years | cond
    report = T.ticker_yearly_report(history.where(in_years))
    if location:
        open_partitioned_table(history.sparkSession, table, report.schema, location, ["year"])
    overwrite_partitions(report, table)
    kept = {r["year"] for r in history.where(in_years).select(F.year("date").alias("year")).distinct().collect()}
    clear_partitions(history.sparkSession, table, "year", [y for y in years if y not in kept])


# Job functions over a data folder.

def _history(spark, data_dir):
    return Tables(spark, data_dir).ticker_history


def ticker_yearly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship per-ticker yearly report, ordered by ticker and year."""
    return ticker_yearly_report_sorted(_history(spark, data_dir))


def yearly_price_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest low and highest high per ticker and year."""
    return T.yearly_price_range(_history(spark, data_dir))


def yearly_avg_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily volume per ticker and year."""
    return T.yearly_avg_volume(_history(spark, data_dir))


def yearly_first_last_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last close and latest name per ticker and year."""
    return T.yearly_first_last_close(_history(spark, data_dir))


def ticker_yearly_report_windowed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, year and name, with the whole year's figures."""
    return T.ticker_yearly_report_windowed(_history(spark, data_dir))


def ticker_yearly_report_reverse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, year and name, with the change measured back from the last close."""
    return T.ticker_yearly_report_reverse(_history(spark, data_dir))


def ticker_report_from_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report straight from raw prices and companies."""
    t = Tables(spark, data_dir)
    return T.sort_by_ticker(ticker_report_from_prices(t.stock_prices, t.listed_companies))


def rename_report_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report under its Italian column labels."""
    report = ticker_yearly_report_sorted(_history(spark, data_dir))
    return T.rename_report_columns(report, T.ITALIAN_REPORT_LABELS)


def window_first_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row with its ticker-year's first close."""
    return T.window_first_close(_history(spark, data_dir))


def window_last_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row with its ticker-year's last close."""
    return T.window_last_close(_history(spark, data_dir))


def window_running_last_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row with the latest close up to it in its ticker-year."""
    return T.window_running_last_close(_history(spark, data_dir))


def window_yearly_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row with its ticker-year's extremes and mean volume."""
    return T.window_yearly_stats(_history(spark, data_dir))


def distinct_report_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ticker, year, name) combinations."""
    return T.distinct_report_rows(T.with_year(_history(spark, data_dir)), ["ticker", "year", "name"])


def sort_by_ticker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price ranges numbered by ticker, then year."""
    return sorted_price_range(_history(spark, data_dir))


def format_report_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price ranges as comma-joined text with two fixed decimals."""
    return format_price_lines(_history(spark, data_dir))


def year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker-year next to the ticker's previous year with data."""
    return year_over_year(_history(spark, data_dir))


def head_sample_job(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The first rows of the ticker-report input in full column order, numbered."""
    order = [F.col(c).asc_nulls_first() for c in
             ("ticker", "date", "close", "low", "high", "volume", "name")]
    return top_k(_history(spark, data_dir), order, n)


# Expected results in DuckDB SQL over the tables registered as views.

# Rows of ticker_history with NaN prices as null and the calendar year.
_CLEAN_HISTORY = """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, date, name, volume,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high
FROM ticker_history
"""


def _round2(x: str) -> str:
    # Half away from zero on the shortest decimal text of the double.
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


_YEARLY = f"""
SELECT ticker, year,
       min(low) AS min_price, max(high) AS max_price,
       CAST(sum(volume) AS DOUBLE) / count(volume) AS avg_volume,
       arg_min(close, (date, close)) FILTER (WHERE close IS NOT NULL) AS first_close,
       arg_max(close, (date, close)) FILTER (WHERE close IS NOT NULL) AS last_close
FROM ({_CLEAN_HISTORY}) h
GROUP BY ticker, year
"""

_NAMES = f"""
SELECT ticker, year, name FROM (
  SELECT ticker, year, name,
         row_number() OVER (PARTITION BY ticker, year
                            ORDER BY date DESC, close DESC NULLS LAST, name DESC) AS rn
  FROM ({_CLEAN_HISTORY}) h WHERE name IS NOT NULL) WHERE rn = 1
"""

TICKER_YEARLY_REPORT_SQL = f"""
SELECT y.ticker, n.name, y.year,
       {_round2('y.min_price')} AS min_price, {_round2('y.max_price')} AS max_price,
       {_round2('y.avg_volume')} AS avg_volume,
       {_round2('(y.last_close - y.first_close) / nullif(y.first_close, 0) * 100')} AS pct_change
FROM ({_YEARLY}) y LEFT JOIN ({_NAMES}) n ON y.ticker = n.ticker AND y.year = n.year
ORDER BY y.ticker, y.year
"""

YEARLY_PRICE_RANGE_SQL = f"""
SELECT ticker, year, min_price, max_price FROM ({_YEARLY})
"""

YEARLY_AVG_VOLUME_SQL = f"""
SELECT ticker, year, avg_volume FROM ({_YEARLY})
"""

YEARLY_FIRST_LAST_CLOSE_SQL = f"""
SELECT y.ticker, y.year, n.name, y.first_close, y.last_close
FROM ({_YEARLY}) y LEFT JOIN ({_NAMES}) n ON y.ticker = n.ticker AND y.year = n.year
"""

TICKER_YEARLY_REPORT_WINDOWED_SQL = f"""
SELECT d.ticker, d.name, d.year, y.min_price, y.max_price, {_round2('y.avg_volume')} AS avg_volume,
       {_round2('(y.last_close - y.first_close) / nullif(y.first_close, 0) * 100')} AS pct_change
FROM (SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year, name FROM ticker_history) d
JOIN ({_YEARLY}) y ON d.ticker = y.ticker AND d.year = y.year
"""

TICKER_YEARLY_REPORT_REVERSE_SQL = f"""
WITH per_name AS (
  SELECT ticker, year, name, min(low) AS min_price, max(high) AS max_price,
         CAST(sum(volume) AS DOUBLE) / count(volume) AS avg_volume,
         arg_max(close, (date, close)) FILTER (WHERE close IS NOT NULL) AS last_close
  FROM ({_CLEAN_HISTORY}) h GROUP BY ticker, year, name
)
SELECT p.ticker, p.name, p.year, p.min_price, p.max_price, p.avg_volume,
       (y.first_close - p.last_close) / nullif(p.last_close, 0) * 100 AS reverse_pct_change
FROM per_name p JOIN ({_YEARLY}) y ON p.ticker = y.ticker AND p.year = y.year
"""

RENAME_REPORT_COLUMNS_SQL = f"""
SELECT ticker AS "Ticker", name AS "Nome", year AS "Anno", min_price AS "PrezzoMin",
       max_price AS "PrezzoMax", avg_volume AS "VolumeMedio", pct_change AS "variazionePercentuale"
FROM ({TICKER_YEARLY_REPORT_SQL})
"""

DISTINCT_REPORT_ROWS_SQL = """
SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year, name FROM ticker_history
"""

SORT_BY_TICKER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ticker, year) AS INTEGER) AS position,
       ticker, year, min_price, max_price
FROM ({_YEARLY}) ORDER BY position
"""

WINDOW_YEARLY_STATS_SQL = f"""
SELECT t.*, CAST(year(t.date) AS INTEGER) AS year, y.min_price AS min_low, y.max_price AS max_high,
       y.avg_volume
FROM ticker_history t JOIN ({_YEARLY}) y ON t.ticker = y.ticker AND year(t.date) = y.year
"""

WINDOW_FIRST_CLOSE_SQL = f"""
SELECT t.*, CAST(year(t.date) AS INTEGER) AS year, y.first_close
FROM ticker_history t JOIN ({_YEARLY}) y ON t.ticker = y.ticker AND year(t.date) = y.year
"""

WINDOW_LAST_CLOSE_SQL = f"""
SELECT t.*, CAST(year(t.date) AS INTEGER) AS year, y.last_close
FROM ticker_history t JOIN ({_YEARLY}) y ON t.ticker = y.ticker AND year(t.date) = y.year
"""

WINDOW_RUNNING_LAST_CLOSE_SQL = """
SELECT ticker, close, low, high, volume, date, name, year,
       last_value(c IGNORE NULLS) OVER (
         PARTITION BY ticker, year ORDER BY date, c ASC NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_last_close
FROM (SELECT *, CAST(year(date) AS INTEGER) AS year,
             CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM ticker_history)
"""

FORMAT_REPORT_LINES_SQL = f"""
SELECT ticker, year,
       concat_ws(',', ticker, CAST(year AS VARCHAR),
                 coalesce(printf('%.2f', min_price), ''), coalesce(printf('%.2f', max_price), '')) AS line
FROM ({_YEARLY})
"""


TICKER_REPORT_FROM_PRICES_SQL = (
    f"WITH ticker_history AS ({PROJECT_TICKER_HISTORY_SQL}) {TICKER_YEARLY_REPORT_SQL}")

YEAR_OVER_YEAR_SQL = f"""
SELECT ticker, year, pct_change, avg_volume,
       lag(year) OVER w AS prev_year, lag(pct_change) OVER w AS prev_pct_change,
       lag(avg_volume) OVER w AS prev_avg_volume,
       (avg_volume - lag(avg_volume) OVER w) / nullif(lag(avg_volume) OVER w, 0) * 100 AS volume_change_pct
FROM (SELECT ticker, year, (last_close - first_close) / nullif(first_close, 0) * 100 AS pct_change,
             avg_volume FROM ({_YEARLY}))
WINDOW w AS (PARTITION BY ticker ORDER BY year)
"""

HEAD_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ticker NULLS FIRST, date NULLS FIRST, close NULLS FIRST,
         low NULLS FIRST, high NULLS FIRST, volume NULLS FIRST, name NULLS FIRST) AS INTEGER) AS position,
       ticker, close, low, high, volume, date, name
FROM ticker_history
ORDER BY position LIMIT 500
"""
