"""Declared schemas of the tables the jobs read.

Declaring them keeps scans free of schema inference and fixes the types the
reports rely on: double prices, 64-bit volumes (they exceed 2^31) and dates.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw daily prices as delivered.
STOCK_PRICES = _struct(
    ("ticker", StringType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("volume", LongType()),
    ("date", DateType()),
)

# Raw company list; a ticker may have several rows.
LISTED_COMPANIES = _struct(
    ("ticker", StringType()),
    ("exchange", StringType()),
    ("name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
)

# Prepared input of the per-ticker yearly report.
TICKER_HISTORY = _struct(
    ("ticker", StringType()),
    ("close", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("volume", LongType()),
    ("date", DateType()),
    ("name", StringType()),
)

# Prepared input of the per-industry yearly report.
INDUSTRY_HISTORY = _struct(
    ("ticker", StringType()),
    ("date", DateType()),
    ("close", DoubleType()),
    ("open", DoubleType()),
    ("industry", StringType()),
    ("sector", StringType()),
    ("volume", LongType()),
)

# Raw delivery feed: one row per text line of a delivered CSV file.
PRICE_FEED_LINES = _struct(
    ("line_id", LongType()),
    ("source_file", StringType()),
    ("line_no", IntegerType()),
    ("received_at", TimestampNTZType()),
    ("line", StringType()),
)

TABLE_SCHEMAS = {
    "stock_prices": STOCK_PRICES,
    "listed_companies": LISTED_COMPANIES,
    "ticker_history": TICKER_HISTORY,
    "industry_history": INDUSTRY_HISTORY,
    "price_feed_lines": PRICE_FEED_LINES,
    "feed_ticker_history": TICKER_HISTORY,
}

# Enriched rows: prices joined to clean company rows.
ENRICHED_COLUMNS = [
    "ticker", "date", "year", "open", "close", "low", "high", "volume", "name", "sector", "industry",
]
TICKER_HISTORY_COLUMNS = [f.name for f in TICKER_HISTORY.fields]
INDUSTRY_HISTORY_COLUMNS = [f.name for f in INDUSTRY_HISTORY.fields]
