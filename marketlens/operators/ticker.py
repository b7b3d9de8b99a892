"""Per-ticker yearly aggregates and the row-level "attach the year's value" operators.

Everything groups by (ticker, year).  Aggregates use map-side partial
aggregation, so a ticker-year with a huge number of rows is combined inside each
input partition before the shuffle.  Values attached to every daily row (the
year's first close, last close, extremes) are computed as a per-group aggregate
joined back on its key rather than with a window over all of the group's rows:
the aggregate shuffle is small, the join side is broadcast when adaptive
execution measures it small, and a hot key is split by the skew-join rule
instead of landing in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import nan_to_null, pct_change, reverse_pct_change, round_half_up
from marketlens.schemas import TICKER_HISTORY_COLUMNS

KEYS = ["ticker", "year"]


def with_year(df: DataFrame) -> DataFrame:
    """Add ``year``, the calendar year of ``date``."""
    return df.withColumn("year", F.year("date"))


def _measures(history: DataFrame) -> DataFrame:
    """Rows with NaN prices turned to null and the year added."""
    return with_year(history).withColumns(
        {c: nan_to_null(c) for c in ("close", "low", "high") if c in history.columns})


def _close_key():
    # Order of (date, close) among rows that have a close.
    return F.when(F.col("close").isNotNull(), F.struct("date", "close"))


def _name_key():
    # Order of (date, close, name) among rows that have a name; a missing close sorts lowest.
    return F.when(F.col("name").isNotNull(), F.struct("date", "close", "name"))


def avg_volume(col: str = "volume"):
    """Mean of the non-null volumes: exact 64-bit sum over their count."""
    return F.sum(col) / F.count(col)


def yearly_price_range(history: DataFrame) -> DataFrame:
    """(ticker, year, min_price, max_price): lowest low and highest high, unrounded."""
    return (_measures(history).groupBy(*KEYS)
            .agg(F.min("low").alias("min_price"), F.max("high").alias("max_price")))


def yearly_avg_volume(history: DataFrame) -> DataFrame:
    """(ticker, year, avg_volume): true division of the exact volume sum by its count."""
    return with_year(history).groupBy(*KEYS).agg(avg_volume().alias("avg_volume"))


def yearly_first_last_close(history: DataFrame) -> DataFrame:
    """(ticker, year, name, first_close, last_close).

    First and last close follow the (date, close) order, never storage order.
    The name is that of the greatest (date, close, name) among rows with a name.
    """
    return (_measures(history).groupBy(*KEYS)
            .agg(F.max_by("name", _name_key()).alias("name"),
                 F.min_by("close", _close_key()).alias("first_close"),
                 F.max_by("close", _close_key()).alias("last_close")))


def ticker_year_stats(history: DataFrame, keys=KEYS, with_name: bool = True) -> DataFrame:
    """All yearly measures of a ticker in one aggregate (one scan, one shuffle).

    Columns: keys, [name], min_price, max_price, avg_volume, first_close, last_close.
    """
    aggs = [
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        avg_volume().alias("avg_volume"),
        F.min_by("close", _close_key()).alias("first_close"),
        F.max_by("close", _close_key()).alias("last_close"),
    ]
    if with_name:
        aggs.insert(0, F.max_by("name", _name_key()).alias("name"))
    return _measures(history).groupBy(*keys).agg(*aggs)


def ticker_yearly_report(history: DataFrame) -> DataFrame:
    """The flagship report: per ticker and year, price range, mean volume and change.

    Columns: ticker, name, year, min_price, max_price, avg_volume, pct_change;
    the four measures rounded to two decimals, halves away from zero.
    ``pct_change`` is the first-to-last close change of the year in percent.
    """
    return report_from_stats(ticker_year_stats(history))


def report_from_stats(stats: DataFrame) -> DataFrame:
    """Report columns, rounded, from yearly stats carrying a ``name`` column."""
    return stats.select(
        "ticker", "name", "year",
        round_half_up("min_price").alias("min_price"),
        round_half_up("max_price").alias("max_price"),
        round_half_up("avg_volume").alias("avg_volume"),
        round_half_up(pct_change("first_close", "last_close")).alias("pct_change"),
    )


STATE_COLUMNS = ["ticker", "year", "min_low", "max_high", "sum_volume", "n_volume",
                 "first_date", "first_close", "last_date", "last_close", "name"]


def ticker_year_state(bars: DataFrame) -> DataFrame:
    """Mergeable yearly state of bars that are unique per (ticker, date).

    Keeps what the report needs and what two states need to combine: extremes,
    volume sum and count, and the dated first and last close and latest name.
    """
    close_date = F.when(F.col("close").isNotNull(), F.col("date"))
    name_date = F.when(F.col("name").isNotNull(), F.col("date"))
    return _measures(bars).groupBy(*KEYS).agg(
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.sum("volume").alias("sum_volume"),
        F.count("volume").alias("n_volume"),
        F.min(close_date).alias("first_date"),
        F.min_by("close", close_date).alias("first_close"),
        F.max(close_date).alias("last_date"),
        F.max_by("close", close_date).alias("last_close"),
        F.max_by("name", name_date).alias("name"),
    ).select(*STATE_COLUMNS)


def merge_year_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two states of disjoint trading days, key by key (full outer join)."""
    a, b = old.alias("a"), new.alias("b")

    def pick(cond, col):
        return F.when(cond, F.col(f"b.{col}")).otherwise(F.col(f"a.{col}"))

    earlier = F.col("a.first_date").isNull() | (F.col("b.first_date") < F.col("a.first_date"))
    later = F.col("a.last_date").isNull() | (F.col("b.last_date") > F.col("a.last_date"))
    both_null = F.col("a.sum_volume").isNull() & F.col("b.sum_volume").isNull()
    joined = a.join(b, (F.col("a.ticker") == F.col("b.ticker")) & (F.col("a.year") == F.col("b.year")),
                    "full_outer")
    return joined.select(
        F.coalesce("a.ticker", "b.ticker").alias("ticker"),
        F.coalesce("a.year", "b.year").alias("year"),
        F.least("a.min_low", "b.min_low").alias("min_low"),
        F.greatest("a.max_high", "b.max_high").alias("max_high"),
        F.when(~both_null, F.coalesce("a.sum_volume", F.lit(0)) + F.coalesce("b.sum_volume", F.lit(0)))
        .alias("sum_volume"),
        (F.coalesce("a.n_volume", F.lit(0)) + F.coalesce("b.n_volume", F.lit(0))).alias("n_volume"),
        pick(earlier & F.col("b.first_date").isNotNull(), "first_date").alias("first_date"),
        pick(earlier & F.col("b.first_date").isNotNull(), "first_close").alias("first_close"),
        pick(later & F.col("b.last_date").isNotNull(), "last_date").alias("last_date"),
        pick(later & F.col("b.last_date").isNotNull(), "last_close").alias("last_close"),
        pick(later & F.col("b.last_date").isNotNull(), "name").alias("name"),
    )


def report_from_state(state: DataFrame) -> DataFrame:
    """The flagship report columns from a yearly state."""
    return state.select(
        "ticker", "name", "year",
        round_half_up("min_low").alias("min_price"),
        round_half_up("max_high").alias("max_price"),
        round_half_up(F.col("sum_volume") / F.col("n_volume")).alias("avg_volume"),
        round_half_up(pct_change("first_close", "last_close")).alias("pct_change"),
    )


def sort_by_ticker(df: DataFrame) -> DataFrame:
    """Order a per-ticker yearly result by ticker, then year."""
    return df.orderBy("ticker", "year")


def ticker_yearly_report_windowed(history: DataFrame) -> DataFrame:
    """One row per distinct (ticker, year, name), each with the whole year's figures.

    Prices stay unrounded; avg_volume and pct_change are rounded.  A null name
    forms its own row.  One aggregate per (ticker, year, name) is rolled up to
    the year by a window over those few name rows of each ticker-year, so the
    input is scanned once and no window sees daily rows.
    """
    per_name = _measures(history).groupBy("ticker", "year", "name").agg(
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.sum("volume").alias("sum_volume"),
        F.count("volume").alias("n_volume"),
        F.min(_close_key()).alias("first_key"),
        F.max(_close_key()).alias("last_key"),
    )
    year = Window.partitionBy(*KEYS)
    first = F.min("first_key").over(year).getField("close")
    last = F.max("last_key").over(year).getField("close")
    return per_name.select(
        "ticker", "name", "year",
        F.min("min_low").over(year).alias("min_price"),
        F.max("max_high").over(year).alias("max_price"),
        round_half_up(F.sum("sum_volume").over(year) / F.sum("n_volume").over(year)).alias("avg_volume"),
        round_half_up(pct_change(first, last)).alias("pct_change"),
    )


def ticker_yearly_report_reverse(history: DataFrame) -> DataFrame:
    """Per (ticker, year, name): range and mean volume of that name's rows and the
    reversed change (first_close - last_close) / last_close * 100.

    ``first_close`` spans the whole ticker-year; ``last_close`` only the rows of
    the name.  Aggregated per name first, then the year-wide first close is
    taken over the few name rows of each ticker-year.  Unrounded.
    """
    per_name = _measures(history).groupBy("ticker", "year", "name").agg(
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
        avg_volume().alias("avg_volume"),
        F.min(_close_key()).alias("first_key"),
        F.max_by("close", _close_key()).alias("last_close"),
    )
    year = Window.partitionBy(*KEYS)
    first_close = F.min("first_key").over(year).getField("close")
    return per_name.select(
        "ticker", "name", "year", "min_price", "max_price", "avg_volume",
        reverse_pct_change(first_close, F.col("last_close")).alias("reverse_pct_change"),
    )


def _attach(history: DataFrame, stats: DataFrame, cols) -> DataFrame:
    rows = with_year(history)
    return rows.join(stats, KEYS, "left").select(*TICKER_HISTORY_COLUMNS, "year", *cols)


def window_first_close(history: DataFrame) -> DataFrame:
    """Every daily row plus ``year`` and the first close of its ticker-year."""
    stats = _measures(history).groupBy(*KEYS).agg(
        F.min_by("close", _close_key()).alias("first_close"))
    return _attach(history, stats, ["first_close"])


def window_last_close(history: DataFrame) -> DataFrame:
    """Every daily row plus ``year`` and the last close of its whole ticker-year."""
    stats = _measures(history).groupBy(*KEYS).agg(
        F.max_by("close", _close_key()).alias("last_close"))
    return _attach(history, stats, ["last_close"])


def window_yearly_stats(history: DataFrame) -> DataFrame:
    """Every daily row plus ``year``, min_low, max_high and avg_volume of its ticker-year."""
    stats = _measures(history).groupBy(*KEYS).agg(
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        avg_volume().alias("avg_volume"))
    return _attach(history, stats, ["min_low", "max_high", "avg_volume"])


def window_running_last_close(history: DataFrame) -> DataFrame:
    """Every daily row plus ``year`` and the latest close up to it in its ticker-year.

    Rows are ordered by (date, close) with a missing close first within its
    date.  A row with a close gets its own close; a row without one gets the
    highest close of the latest earlier date that has one.  The window holds one row
    per trading day, however often a day is repeated.
    """
    rows = with_year(history)
    before = Window.partitionBy("_ticker", "_year").orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(F.col("ticker").alias("_ticker"), F.col("year").alias("_year"), F.col("date").alias("_date"))
            .agg(F.max(nan_to_null("close")).alias("_close"))
            .select("_ticker", "_date", F.last("_close", ignorenulls=True).over(before).alias("_earlier")))
    same_day = F.col("ticker").eqNullSafe(F.col("_ticker")) & F.col("date").eqNullSafe(F.col("_date"))
    return rows.join(days, same_day, "left").select(
        *TICKER_HISTORY_COLUMNS, "year", F.coalesce(nan_to_null("close"), "_earlier").alias("running_last_close"))


def distinct_report_rows(df: DataFrame, cols) -> DataFrame:
    """One row per distinct combination of ``cols``; null equals null."""
    return df.select(*cols).distinct()


def rename_report_columns(report: DataFrame, mapping: dict) -> DataFrame:
    """Relabel and order columns: ``mapping`` is {new label: existing column}."""
    return report.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


# Italian column labels of the ticker report, in the order downstream readers expect.
ITALIAN_REPORT_LABELS = {
    "Ticker": "ticker",
    "Nome": "name",
    "Anno": "year",
    "PrezzoMin": "min_price",
    "PrezzoMax": "max_price",
    "VolumeMedio": "avg_volume",
    "variazionePercentuale": "pct_change",
}
