"""Small made-up price and company rows, each planted to catch one rule of the reports."""

import datetime

from marketlens.schemas import LISTED_COMPANIES, STOCK_PRICES

D = datetime.date

# ticker, open, close, adj_close, low, high, volume, date
PRICES = [
    ("AAA", 14.0, 15.0, 14.5, 13.0, 16.0, 300, D(2017, 12, 29)),
    ("AAA", 9.0, 10.0, 9.5, 8.0, 11.0, 100, D(2017, 1, 3)),       # stored out of date order
    ("AAA", 12.0, 12.0, 11.5, 11.0, 13.0, 201, D(2017, 6, 15)),
    ("AAA", 16.0, 20.0, 19.5, 15.0, 21.0, 400, D(2018, 1, 2)),     # a one-day year
    ("BBB", 40.0, 40.0, 39.0, 38.0, 42.0, 301, D(2017, 1, 3)),
    ("BBB", 35.0, 30.0, 29.0, 29.0, 36.0, 300, D(2017, 12, 29)),
    ("BBB", 30.0, 33.0, 32.0, 29.5, 34.0, 900, D(2018, 1, 2)),
    ("CCC", 4.0, 5.0, 5.0, 3.5, 5.5, 2000000000, D(2017, 1, 3)),   # volumes beyond 32 bits
    ("CCC", 4.0, 4.0, 4.0, 3.0, 4.5, 3000000000, D(2017, 12, 29)),
    ("FFF", 8.0, 9.0, 9.0, 7.125, 9.5, 50, D(2017, 3, 1)),         # 7.125 rounds to 7.13
    ("DDD", 7.0, 7.0, 7.0, 6.0, 8.0, 10, D(2017, 1, 3)),           # company has N/A labels
    ("ZZZ", 1.0, 2.0, 2.0, 1.0, 2.0, 5, D(2017, 1, 3)),            # no company row
]

# ticker, exchange, name, sector, industry
COMPANIES = [
    ("AAA", "NYSE", "Alpha, Inc.", "TECH", "CHIPS, BOARDS"),
    ("BBB", "NYSE", "Beta Corp", "TECH", "CHIPS, BOARDS"),
    ("CCC", "NASDAQ", "Gamma Ltd", "ENERGY", "OIL"),
    ("DDD", "AMEX", "Delta Fund", "N/A", "N/A"),
    ("EEE", "NYSE", "Epsilon Co", "ENERGY", "OIL"),                # never priced
    ("FFF", "NYSE", "Phi plc", "UTILITIES", "OIL"),                # OIL in a second sector
]


def prices(spark):
    return spark.createDataFrame(PRICES, STOCK_PRICES)


def companies(spark):
    return spark.createDataFrame(COMPANIES, LISTED_COMPANIES)
