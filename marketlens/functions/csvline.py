"""Splitting and parsing delivered CSV lines with Spark expressions.

A line is split into fields the way a CSV reader does: commas separate fields,
a field may be enclosed in double quotes (then it may hold commas) and a doubled
quote inside a quoted field stands for one quote.  The split is one regular
expression evaluated in the JVM, so the whole feed is parsed inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header line of a delivered daily-bar file, in the column order of the bars.
FEED_HEADER = "ticker,close,low,high,volume,date,name"
FEED_FIELDS = ("ticker", "close", "low", "high", "volume", "date", "name")

# One field followed by its terminating comma (a comma is appended to the line
# first): either a quoted field or a run of non-commas.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
# The patterns end in \z: $ would also match before a final line break.
# Decimal number: sign, fraction and exponent allowed.
_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
# Whole number.
_WHOLE = r"^[+-]?\d+\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
_YMD = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# Blanks and tabs trimmed around every field before it is judged.
FIELD_BLANKS = " \t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line) -> Column:
    """Remove one carriage return at the very end of the line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def unquote(field) -> Column:
    """A quoted field without its quotes and with doubled quotes made single."""
    field = _col(field)
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_tokens(line) -> Column:
    """Array of the line's CSV fields as written (quotes kept); an empty line has one.

    Lines without a double quote, nearly all of them, are split on commas
    directly; only quoted lines go through the field grammar.
    """
    line = _col(line)
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def csv_fields(line) -> Column:
    """Array of the line's CSV fields, quotes removed; an empty line has one field."""
    return F.transform(csv_tokens(line), unquote)


def trim_field(c) -> Column:
    """Strip surrounding blanks and tabs."""
    return F.btrim(_col(c), F.lit(FIELD_BLANKS))


def parse_ymd(text) -> Column:
    """Date from year-month-day text with optional zero padding; null if not a real date."""
    text = _col(text)
    return F.when(text.rlike(_YMD), F.try_to_date(text, "yyyy-M-d"))


def parse_decimal(text) -> Column:
    """Double from decimal text (sign, fraction, exponent); null otherwise."""
    text = _col(text)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_whole(text) -> Column:
    """64-bit integer from whole-number text; null for fractions or overflow."""
    text = _col(text)
    return F.when(text.rlike(_WHOLE), text.try_cast("bigint"))
