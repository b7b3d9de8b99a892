"""Patterns in a ticker's history: recoveries, unusual volumes, changes of behaviour.

All of these work on one row per ticker and trading day, so a ticker's part is bounded
by the calendar, however often its rows repeat.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import round_half_up
from marketlens.operators.returns import daily_closes

#: Least returns of a stretch, what a stretch costs by itself, and the least variance that is told apart.
LEAST_RETURNS, STRETCH_COST, LEAST_VARIANCE = 20, 10.0, 1e-8


def recovery_patterns(history: DataFrame, least_fall: float = 20.0) -> DataFrame:
    """Falls of at least ``least_fall`` percent from a record close that were made good, one row each.

    A record is a close that no earlier one exceeds.  What follows it up to the next
    record is its fall, and that next record is the recovery.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closes = daily_closes(history, "ticker").withColumn("is_record", F.col("close") == F.max("close").over(upto))
    falls = (closes.withColumn("record", F.count_if("is_record").over(upto)).groupBy("ticker", "record").agg(
        F.min("date").alias("peak_date"), F.max("close").alias("peak_close"), F.count(F.lit(1)).alias("n_days"),
        F.min(F.struct("close", "date")).alias("trough")))
    fall = round_half_up((F.col("peak_close") - F.col("trough.close")) / F.col("peak_close") * 100, 4)
    ends = F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("record"))
    return (falls.withColumn("recovery_date", ends).withColumn("fall_pct", fall)
            .where(F.col("recovery_date").isNotNull() & (F.col("n_days") > 1) & (F.col("fall_pct") >= least_fall))
            .select("ticker", "peak_date", F.col("trough.date").alias("trough_date"), "recovery_date", "peak_close",
                    F.col("trough.close").alias("trough_close"), "fall_pct", "n_days"))


def volume_percentile_rank(history: DataFrame, days: int = 250) -> DataFrame:
    """(ticker, date, volume, n_days, percentile): each day's volume among the ticker's ``days`` volumes before.

    The percentile counts lower volumes fully and equal ones by half; the first day has none.
    """
    volumes = history.where(F.col("volume").isNotNull()).groupBy("ticker", "date").agg(F.max("volume").alias("volume"))
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(-days, -1)
    ranked = volumes.withColumn("before", F.collect_list("volume").over(before)).withColumn("n_days", F.size("before"))
    points = F.aggregate("before", F.lit(0), lambda sum_, v: sum_ + F.when(v < F.col("volume"), 2).when(
        v == F.col("volume"), 1).otherwise(0))
    return ranked.select("ticker", "date", "volume", "n_days",
                         F.when(F.col("n_days") > 0, points * 50.0 / F.col("n_days")).alias("percentile"))


def stretches(returns: np.ndarray) -> list[tuple[int, int]]:
    """Cut returns into stretches (start, end) of steady mean and deviation at the least total cost.

    A stretch of n returns with variance v costs ``STRETCH_COST + n ln v``.  The best
    division up to every place is built from all shorter ones, so it is the best there is.
    As no stretch is shorter than ``LEAST_RETURNS``, so many ends are worked out at a time.

    A stretch across a place costs at least what its two parts cost, without
    ``STRETCH_COST``.  So a start from which even a cut at that place would be cheaper is
    left out from then on.  The least variance could break this rule for parts that hardly
    vary; their starts stay.
    """
    n = len(returns)
    if n < 2 * LEAST_RETURNS:
        return [(0, n)]
    centred = returns - returns.mean()  # the variance stays, its rounding error shrinks
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    cost, count, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    rounding = 32 * n * np.finfo(float).eps * squares[-1] / LEAST_VARIANCE  # more than costs can be off by
    start = np.arange(LEAST_RETURNS)
    for first in range(LEAST_RETURNS, n + 1, LEAST_RETURNS):
        end = np.arange(first, min(first + LEAST_RETURNS, n + 1))
        size = (end[:, None] - start).astype(float)
        variance = (squares[end, None] - squares[start]) / size - ((sums[end, None] - sums[start]) / size) ** 2
        total = cost[start] + STRETCH_COST + size * np.log(np.maximum(variance, LEAST_VARIANCE))
        total[size < LEAST_RETURNS] = np.inf
        cost[end] = total.min(axis=1)
        best = start[np.where(total == cost[end, None], count[start], n).argmin(axis=1)]
        came_from[end], count[end] = best, count[best] + 1
        dearer = (size[0] >= LEAST_RETURNS) & (total[0] > cost[first] + STRETCH_COST + rounding)
        varied = size[0] * variance[0] > np.e * n * LEAST_VARIANCE
        start = np.concatenate([start[~(dearer & varied)], end])
    cuts, end = [], n
    while end:
        cuts.append((int(came_from[end]), end))
        end = int(came_from[end])
    return cuts[::-1]


def ticker_change_points(history: DataFrame) -> DataFrame:
    """Each ticker's history in stretches of steady drift and volatility of its daily log returns.

    A ticker with fewer than two closes has no return and yields nothing.
    """
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    returns = (daily_closes(history, "ticker").select("ticker", "date", F.log(F.col("close") / previous).alias("change"))
               .where(F.col("change").isNotNull()))

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date")
        changes, dates = frame["change"].to_numpy(), frame["date"].to_numpy()
        rows = [(frame["ticker"].iloc[0], dates[a], dates[b - 1], b - a, changes[a:b].mean(), changes[a:b].std())
                for a, b in stretches(changes)]
        return pd.DataFrame(rows, columns=["ticker", "start_date", "end_date", "n_returns", "drift", "volatility"])

    return returns.groupBy("ticker").applyInPandas(
        cut, "ticker string, start_date date, end_date date, n_returns bigint, drift double, volatility double")
