"""What holding a share brought: daily returns, risk, industry indexes and shared trends.

All of these first reduce the input to one close per ticker and trading day.  The
windows that follow therefore hold at most one row per calendar day, however many
rows a ticker or an industry has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import round_half_up


def daily_closes(history: DataFrame, *keys: str) -> DataFrame:
    """(keys, date, close): the greatest close of each day; only finite closes above 0 count."""
    priced = history.where((F.col("close") > 0) & (F.col("close") < F.lit(float("inf"))))
    return priced.groupBy(*keys, "date").agg(F.max("close").alias("close"))


def ticker_risk_report(history: DataFrame) -> DataFrame:
    """(ticker, year, n_returns, volatility, max_drawdown) per ticker and year with a close.

    A return is the change in percent from the ticker's previous close, which may lie
    in an earlier year.  ``volatility`` is the returns' sample standard deviation,
    null for fewer than two.  ``max_drawdown`` is the deepest fall in percent from any
    close of the year to a later one, 0 if there was none.
    """
    closes = daily_closes(history, "ticker").withColumn("year", F.year("date"))
    # one sort by ticker, year and date serves both windows
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("year", "date"))
    peak = F.max("close").over(Window.partitionBy("ticker", "year").orderBy("date")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = closes.select("ticker", "year", ((F.col("close") - previous) / previous * 100).alias("change"),
                          ((peak - F.col("close")) / peak * 100).alias("fall"))
    return moves.groupBy("ticker", "year").agg(
        F.count("change").alias("n_returns"),
        round_half_up(F.stddev_samp("change"), 4).alias("volatility"),
        round_half_up(F.max("fall"), 4).alias("max_drawdown"))


def industry_price_index(history: DataFrame) -> DataFrame:
    """(industry, date, n_returns, index_level): 100 on an industry's first day, then moved
    by the unweighted mean return of its members.

    A member's return runs from its previous close in the same industry; its first day
    has none, so a joining member doesn't move the index.  Days without any return
    leave it unchanged.
    """
    closes = daily_closes(history.where(F.col("industry").isNotNull()), "industry", "ticker")
    previous = F.lag("close").over(Window.partitionBy("industry", "ticker").orderBy("date"))
    days = (closes.withColumn("change", F.col("close") / previous - 1).groupBy("industry", "date")
            .agg(F.count("change").alias("n_returns"), F.avg("change").alias("mean")))
    upto = Window.partitionBy("industry").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.exp(F.sum(F.log1p(F.coalesce("mean", F.lit(0.0)))).over(upto))
    return days.select("industry", "date", "n_returns", (growth * 100).alias("index_level"))


def common_trend_groups(report: DataFrame, width: int = 10) -> DataFrame:
    """(start_year, band_1, band_2, band_3, n_tickers, tickers): tickers whose yearly changes
    took the same course over three consecutive years.

    ``report`` has ticker, year and ``pct_change``.  A band is the greatest multiple of
    ``width`` percent not above the change.  A year without a change breaks a trend;
    longer histories give overlapping ones.  Tickers are sorted by code point.
    """
    band = F.try_multiply(F.floor(F.col("pct_change") / width), F.lit(width))
    years = report.select("ticker", "year", band.alias("band")).where(F.col("band").isNotNull())
    order = Window.partitionBy("ticker").orderBy("year")
    trends = (years.select("ticker", F.col("year").alias("start_year"), F.col("band").alias("band_1"),
                           F.lead("band", 1).over(order).alias("band_2"), F.lead("band", 2).over(order).alias("band_3"),
                           F.lead("year", 2).over(order).alias("end_year"))
              .where(F.col("end_year") == F.col("start_year") + 2))
    return (trends.groupBy("start_year", "band_1", "band_2", "band_3")
            .agg(F.count("*").alias("n_tickers"), F.array_sort(F.collect_list("ticker")).alias("tickers")))


def yearly_momentum_groups(report: DataFrame, groups: int = 5) -> DataFrame:
    """(year, past_group, n_tickers, mean_past_change, mean_change, pct_up): whether a year's winners win again.

    ``report`` has ticker, year and ``pct_change``.  Tickers with a change in a year and
    in the one before are cut into ``groups`` of nearly equal size by the earlier
    change; the last group holds the winners, equal changes go by code point of the
    ticker.  A year's window has one row per ticker, so it grows with the market and
    not with the number of price rows.
    """
    changes = report.where(F.col("ticker").isNotNull() & F.col("pct_change").isNotNull())
    order = Window.partitionBy("ticker").orderBy("year")
    pairs = (changes.select("ticker", "year", F.col("pct_change").alias("change"),
                            F.lag("pct_change").over(order).alias("past_change"), F.lag("year").over(order).alias("past_year"))
             .where(F.col("past_year") == F.col("year") - 1))
    place = F.row_number().over(Window.partitionBy("year").orderBy("past_change", "ticker"))
    n = F.count("*").over(Window.partitionBy("year"))
    # whole numbers only: the least integer not below groups * place / n
    grouped = pairs.withColumn("past_group", ((place * groups + n - 1 - (place * groups + n - 1) % n) / n).cast("int"))
    return grouped.groupBy("year", "past_group").agg(
        F.count("*").alias("n_tickers"), F.avg("past_change").alias("mean_past_change"),
        F.avg("change").alias("mean_change"), (F.count_if(F.col("change") > 0) * 100 / F.count("*")).alias("pct_up"))
