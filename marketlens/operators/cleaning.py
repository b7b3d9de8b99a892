"""Cleaning of the raw price file and company list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import NULL_TOKENS, nan_to_null, null_if_token, strip_commas

PRICE_MEASURES = ("open", "close", "adj_close", "low", "high")
COMPANY_TEXT = ("exchange", "name", "sector", "industry")


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns no report uses (such as ``adj_close``); values stay as stored."""
    return df.drop(*cols)


def nan_prices_to_null(df: DataFrame, cols=PRICE_MEASURES) -> DataFrame:
    """NaN in the given double columns becomes null (columns absent are skipped)."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def interpret_company_nulls(companies: DataFrame, tokens=NULL_TOKENS,
                            blank_ticker_is_null: bool = False) -> DataFrame:
    """Company text columns with a null token become null.

    Tokens apply to exchange, name, sector and industry (exact match, no
    trimming).  A ticker is a symbol, so 'NA' stays a ticker; with
    ``blank_ticker_is_null`` an empty ticker counts as missing.
    """
    cols = {c: null_if_token(c, tokens) for c in COMPANY_TEXT if c in companies.columns}
    if blank_ticker_is_null:
        cols["ticker"] = null_if_token("ticker", ("",))
    return companies.withColumns(cols)


def any_null(cols) -> Column:
    """True when any of the columns is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _company_field_missing(col: str, tokens) -> Column:
    if col in COMPANY_TEXT:
        return null_if_token(col, tokens).isNull()
    if col == "ticker":
        return null_if_token(col, ("",)).isNull()
    return F.col(col).isNull()


def drop_null_company_rows(companies: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Company rows with no missing field, values as stored.

    Missing means a true null or, in exchange, name, sector and industry, a null
    token; in ticker only a true null or an empty text.
    """
    missing = reduce(lambda a, b: a | b,
                     [_company_field_missing(c, tokens) for c in companies.columns])
    return companies.where(~missing)


def clean_companies(companies: DataFrame, tokens=NULL_TOKENS, with_exchange: bool = False) -> DataFrame:
    """Company rows usable for the reports: no missing column, commas removed.

    Null tokens in exchange, name, sector or industry count as missing; the
    ticker is never a token.  Commas are deleted from name and industry (the
    report inputs are comma-separated), not from sector.  ``exchange`` is dropped unless asked for.
    """
    interpreted = interpret_company_nulls(companies, tokens)
    complete = interpreted.where(~any_null(interpreted.columns))
    return complete.select(
        "ticker",
        strip_commas("name").alias("name"),
        "sector",
        strip_commas("industry").alias("industry"),
        *(["exchange"] if with_exchange else []),
    )
