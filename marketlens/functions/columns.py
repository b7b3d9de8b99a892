"""Scalar column expressions: all Spark built-ins, evaluated inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" in the raw company list (the tokens a CSV reader
# would commonly turn into nulls).  Matched exactly, without trimming.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

# White space stripped from company names: space, tab, carriage return, line feed.
NAME_WHITESPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; everything else, null included, passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """Null when the text is one of ``tokens`` (exact match); null stays null."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def year_of_date(c) -> Column:
    """Calendar year of a date, as an integer."""
    return F.year(_col(c))


def year_prefix(c) -> Column:
    """First four characters of the date written as yyyy-MM-dd."""
    return F.substring(F.date_format(_col(c), "yyyy-MM-dd"), 1, 4)


def pct_change(start, end) -> Column:
    """(end - start) / start * 100, in that order; null for a null or zero start."""
    start, end = _col(start), _col(end)
    return F.try_divide(end - start, start) * F.lit(100.0)


def reverse_pct_change(start, end) -> Column:
    """(start - end) / end * 100: the change measured back from the end value."""
    start, end = _col(start), _col(end)
    return F.try_divide(start - end, end) * F.lit(100.0)


def round_half_up(c, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 7.125 gives 7.13
    and 2.675 gives 2.68.  NaN gives null.
    """
    return F.round(nan_to_null(c), scale)


def fixed_two_decimals(c) -> Column:
    """Text with exactly two decimals, rounding the exact binary value half to even.

    2.675 is stored just below the half and gives '2.67'; 0.125 gives '0.12'.
    No thousands separators.  Null stays null.
    """
    return F.call_function("format_number", _col(c), F.lit("0.00"))


def strip_commas(c) -> Column:
    """Delete every comma."""
    return F.translate(_col(c), ",", "")


def trim_whitespace(c, chars: str = NAME_WHITESPACE) -> Column:
    """Strip leading and trailing characters in ``chars``; inner text is kept."""
    return F.btrim(_col(c), F.lit(chars))
