"""Validation of the raw delivery feed, one CSV text line per row.

Each line loses one trailing carriage return.  The exact header line is
dropped wherever it occurs.  Any other line is split as CSV and accepted when it
has exactly seven fields, a real year-month-day date, decimal close, low and
high and a whole 64-bit volume, every field judged after trimming blanks and
tabs.  Rejected lines carry the first failed reason: ``field_count``,
``bad_date`` or ``bad_number``.  Bad lines never stop the ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.csvline import (
    FEED_HEADER,
    csv_tokens,
    drop_trailing_cr,
    parse_decimal,
    parse_whole,
    parse_ymd,
    trim_field,
    unquote,
)

HEADER, ACCEPTED, REJECTED = "header", "accepted", "rejected"
REASONS = ("field_count", "bad_date", "bad_number")
BAR_COLUMNS = ["ticker", "close", "low", "high", "volume", "date", "name"]


def split_feed_lines(lines: DataFrame) -> DataFrame:
    """Lines plus ``is_header``, ``fields`` (CSV fields as written, quotes kept)
    and ``n_fields``."""
    text = drop_trailing_cr("line")
    return (lines.withColumn("_text", text)
            .withColumn("is_header", F.col("_text") == F.lit(FEED_HEADER))
            .withColumn("fields", csv_tokens("_text"))
            .withColumn("n_fields", F.size("fields"))
            .drop("_text"))


def _raw_field(i: int):
    return unquote(F.get(F.col("fields"), i))


def _field(i: int):
    return trim_field(_raw_field(i))


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with ``status`` (header, accepted, rejected), ``reason`` and
    the typed bar fields (null unless accepted).

    The parsed fields come out of a one-row generator over the split fields.
    The optimizer does not copy a generator's expressions into the projections
    and filters above it, so each line is split and parsed exactly once however
    many columns and predicates (such as ``status = 'accepted'``) use the result.
    """
    split = split_feed_lines(lines)
    parsed = F.struct(
        _field(0).alias("_ticker"),
        parse_decimal(_field(1)).alias("_close"),
        parse_decimal(_field(2)).alias("_low"),
        parse_decimal(_field(3)).alias("_high"),
        parse_whole(_field(4)).alias("_volume"),
        parse_ymd(_field(5)).alias("_date"),
        _field(6).alias("_name"),
    )
    typed = split.select(*lines.columns, "is_header", "n_fields", F.inline(F.array(parsed)))
    bad_number = (F.col("_close").isNull() | F.col("_low").isNull()
                  | F.col("_high").isNull() | F.col("_volume").isNull())
    reason = (F.when(F.col("is_header"), F.lit(None).cast("string"))
              .when(F.col("n_fields") != 7, "field_count")
              .when(F.col("_date").isNull(), "bad_date")
              .when(bad_number, "bad_number"))
    classified = typed.withColumn("reason", reason).withColumn(
        "status",
        F.when(F.col("is_header"), HEADER)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED))
    ok = F.col("status") == ACCEPTED
    return classified.select(
        *lines.columns, "status", "reason", "n_fields",
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in BAR_COLUMNS],
    )


def accepted_bars(lines: DataFrame, keep=("line_id", "source_file")) -> DataFrame:
    """Typed, trimmed bars of the accepted lines; re-sent lines stay separate rows."""
    return (classify_feed_lines(lines).where(F.col("status") == ACCEPTED)
            .select(*keep, *BAR_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(line_id, source_file, line_no, line, reason) of lines failing validation."""
    return (classify_feed_lines(lines).where(F.col("status") == REJECTED)
            .select("line_id", "source_file", "line_no", "line", "reason"))


def filter_header_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not the exact header (after one trailing carriage return)."""
    return lines.where(drop_trailing_cr("line") != F.lit(FEED_HEADER))


def field_counts(lines: DataFrame) -> DataFrame:
    """(line_id, n_fields, ok) for non-header lines; ok when there are seven fields."""
    split = split_feed_lines(lines).where(~F.col("is_header"))
    return split.select("line_id", F.col("n_fields").cast("int").alias("n_fields"),
                        (F.col("n_fields") == 7).alias("ok"))


def _seven_field_lines(lines: DataFrame) -> DataFrame:
    split = split_feed_lines(lines)
    return split.where(~F.col("is_header") & (F.col("n_fields") == 7))


def parse_dates(lines: DataFrame) -> DataFrame:
    """(line_id, date_text, date) for seven-field non-header lines.

    The date text is trimmed of blanks and tabs and cut at its first remaining
    blank before parsing, so a trailing time of day is ignored.
    """
    text = _raw_field(5)
    cut = F.substring_index(trim_field(text), " ", 1)
    return _seven_field_lines(lines).select(
        "line_id", text.alias("date_text"), parse_ymd(cut).alias("date"))


def parse_numbers(lines: DataFrame) -> DataFrame:
    """(line_id, close, volume) for seven-field non-header lines; null where unparsable."""
    return _seven_field_lines(lines).select(
        "line_id",
        parse_decimal(_field(1)).alias("close"),
        parse_whole(_field(4)).alias("volume"))


def latest_bar_per_day(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the line with the greatest (received_at, line_id).

    A plain aggregate with map-side combining, so repeated deliveries of one day
    are reduced before the shuffle; the result does not depend on arrival order.
    """
    order = F.struct("received_at", "line_id")
    payload = F.struct(*[c for c in bars.columns if c not in ("ticker", "date")])
    latest = bars.groupBy("ticker", "date").agg(F.max_by(payload, order).alias("_bar"))
    return latest.select("ticker", "date", "_bar.*")


def missing_bars(bars: DataFrame) -> DataFrame:
    """(ticker, gap_start, gap_end, n_missing): runs of trading days that a ticker has no bar for.

    A trading day is a date with a bar of any ticker.  Only days between a ticker's
    first and last bar can be missing.  Every trading day knows its number and its
    neighbours, so a gap follows from two bars that stand next to each other and
    missing days are never listed one by one.  The ticker-days are materialised
    once: they give both the calendar and the bars.
    """
    held = bars.select("ticker", "date").distinct().checkpoint(eager=True)
    every_day = Window.orderBy("date")  # one row per calendar day, so one task holds them easily
    calendar = held.select("date").distinct().select(
        "date", F.row_number().over(every_day).cast("bigint").alias("number"),
        F.lag("date").over(every_day).alias("day_before"), F.lead("date").over(every_day).alias("day_after"))
    last = F.lag(F.struct("number", "day_after")).over(Window.partitionBy("ticker").orderBy("date"))
    steps = held.join(calendar, "date").withColumn("last", last)
    return (steps.where(F.col("number") > F.col("last.number") + 1)
            .select("ticker", F.col("last.day_after").alias("gap_start"), F.col("day_before").alias("gap_end"),
                    (F.col("number") - F.col("last.number") - 1).alias("n_missing")))


def bar_versions(bars: DataFrame) -> DataFrame:
    """Every accepted line with the time span in which it was the bar in force: (``valid_from``, ``valid_to``].

    ``bars`` has ``received_at`` and ``line_id``.  A line is in force from its arrival
    until the next one for its ticker and day arrives; the latest has no ``valid_to``.
    Of lines that arrive together only the greatest ``line_id`` ever is.
    """
    later = Window.partitionBy("ticker", "date").orderBy("received_at", "line_id")
    return bars.withColumn("valid_from", F.col("received_at")).withColumn("valid_to", F.lead("received_at").over(later))


def bars_known_after(versions: DataFrame, days_after=(1, 7, 30, 365)) -> DataFrame:
    """The bars in force at midnight so many days after their trading day, one row for each that was.

    ``versions`` comes from :func:`bar_versions`.  What arrives at that very moment doesn't count yet.
    """
    asked = versions.withColumn("days_after", F.explode(F.array(*map(F.lit, days_after))))
    moment = F.date_add("date", F.col("days_after")).cast("timestamp_ntz")
    known = (F.col("valid_from") < moment) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment))
    return asked.where(known).select("ticker", "date", "days_after", "close", "low", "high", "volume", "name",
                                     "received_at", "line_id")
