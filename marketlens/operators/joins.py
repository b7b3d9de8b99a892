"""Joins of the preparation step and of the industry reports.

No join here uses a hint: Catalyst and adaptive execution broadcast a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
fall back to a shuffled sort-merge join otherwise, splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.operators.industry import GROUP, industry_max_volume


def semi_join_traded_companies(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Company rows whose ticker has at least one price row; each row kept once.

    The price side is reduced to its distinct tickers first, so the shuffle
    carries one row per ticker and input partition instead of every price row.
    """
    traded = prices.select("ticker").distinct()
    return companies.join(traded, "ticker", "left_semi")


def join_prices_companies(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join of price rows and company rows with exactly equal tickers.

    Repeated company rows multiply price rows; nothing is cleaned.  Columns: all
    price columns, then the company columns other than ticker.
    """
    company_cols = [c for c in companies.columns if c != "ticker"]
    return prices.join(companies, "ticker", "inner").select(*prices.columns, *company_cols)


def join_industry_year(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join of two per-(industry, year) results."""
    return left.join(right, GROUP, "inner")


def volume_leaders_with_ties(members: DataFrame) -> DataFrame:
    """(industry, year, ticker, total_volume) of every member whose total equals
    its group's greatest; all ties kept.

    The group maxima are joined back on (industry, year, total_volume): the
    volume is part of the join key, so members of a big group spread over many
    partitions instead of one.
    """
    maxima = industry_max_volume(members).withColumnRenamed("max_volume", "total_volume")
    return (members.join(maxima, [*GROUP, "total_volume"], "inner")
            .select(*GROUP, "ticker", "total_volume"))
