"""Per-industry yearly aggregates over the industry-report input.

The industry change is summed close over summed open, an open-weighted mean
intraday move rather than an annual return.  Only rows having both an open and a
close count towards those sums; rows with a null industry are ignored.

The reports share one member aggregate, one row per (industry, year, ticker),
from which every industry-level figure is rolled up: one scan of the input, one
shuffle of partially aggregated rows, then a second small shuffle of member rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import nan_to_null, pct_change, round_half_up

GROUP = ["industry", "year"]
MEMBER = ["industry", "year", "ticker"]


#: Base-2 logarithm of a ticker sketch's registers: errors of about 1.6 %.
SKETCH_BITS = 12


def with_sum_columns(rows: DataFrame) -> DataFrame:
    """Add year and ``open_sum``/``close_sum``: the open and close of rows where
    both are present and not NaN, null elsewhere."""
    o, c = nan_to_null("open"), nan_to_null("close")
    both = o.isNotNull() & c.isNotNull()
    return (rows.withColumn("year", F.year("date"))
            .withColumn("open_sum", F.when(both, o))
            .withColumn("close_sum", F.when(both, c)))


def industry_rows(history: DataFrame) -> DataFrame:
    """Rows with an industry, plus year and the open/close pair used for sums."""
    return with_sum_columns(history.where(F.col("industry").isNotNull()))


def _sums():
    return [F.sum("open_sum").alias("total_open"), F.sum("close_sum").alias("total_close")]


def member_totals(history: DataFrame) -> DataFrame:
    """(industry, year, ticker, total_open, total_close, pct_change, total_volume)."""
    return (industry_rows(history).groupBy(*MEMBER)
            .agg(*_sums(), F.sum("volume").alias("total_volume"))
            .withColumn("pct_change", pct_change("total_open", "total_close")))


def members_from_prices(prices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Member totals of the rows that pair every price row with every company row.

    ``memberships`` holds (ticker, industry, m): a ticker's company rows per
    industry.  Pairing multiplies each price row of a ticker by m, so a member's
    sums are the ticker's yearly price sums times m.  Prices are reduced to one
    row per (ticker, year) before the join, which then pairs aggregates, not rows.
    """
    sums = (with_sum_columns(prices).groupBy("ticker", "year")
            .agg(*_sums(), F.sum("volume").alias("total_volume")))
    m = F.col("m")
    return (sums.join(memberships.where(F.col("industry").isNotNull()), "ticker", "inner")
            .select("industry", "year", "ticker",
                    (F.col("total_open") * m).alias("total_open"),
                    (F.col("total_close") * m).alias("total_close"),
                    (F.col("total_volume") * m).alias("total_volume"))
            .withColumn("pct_change", pct_change("total_open", "total_close")))


def industry_yearly_change(history: DataFrame) -> DataFrame:
    """(industry, year, total_open, total_close, pct_change), straight from the rows."""
    return (industry_rows(history).groupBy(*GROUP).agg(*_sums())
            .withColumn("pct_change", pct_change("total_open", "total_close")))


def member_yearly_change(history: DataFrame) -> DataFrame:
    """(industry, year, ticker, total_open, total_close, pct_change)."""
    return (industry_rows(history).groupBy(*MEMBER).agg(*_sums())
            .withColumn("pct_change", pct_change("total_open", "total_close")))


def member_yearly_volume(history: DataFrame) -> DataFrame:
    """(industry, year, ticker, total_volume): exact 64-bit sums of non-null volumes."""
    return industry_rows(history).groupBy(*MEMBER).agg(F.sum("volume").alias("total_volume"))


def industry_max_volume(members: DataFrame) -> DataFrame:
    """(industry, year, max_volume): the largest member volume total."""
    return members.groupBy(*GROUP).agg(F.max("total_volume").alias("max_volume"))


def _smallest_ticker_with_greatest(value: str):
    # Ticker of the greatest non-null value; the smaller ticker wins ties.
    v = F.col(value)
    return F.min_by("ticker", F.when(v.isNotNull(), F.struct((-v).alias("v"), F.col("ticker"))))


def industry_top_gainer(members: DataFrame) -> DataFrame:
    """(industry, year, ticker, pct_change): the one member with the greatest change.

    The change may be a loss.  Groups without any member change are left out.
    """
    return (members.groupBy(*GROUP)
            .agg(_smallest_ticker_with_greatest("pct_change").alias("ticker"),
                 F.max("pct_change").alias("pct_change"))
            .where(F.col("ticker").isNotNull()))


def industry_volume_leader(members: DataFrame) -> DataFrame:
    """(industry, year, ticker, max_volume): the one member with the greatest volume."""
    return (members.groupBy(*GROUP)
            .agg(_smallest_ticker_with_greatest("total_volume").alias("ticker"),
                 F.max("total_volume").alias("max_volume"))
            .where(F.col("ticker").isNotNull()))


def industry_leaders(members: DataFrame) -> DataFrame:
    """Per industry and year: change, top gainer and volume leader in one aggregate.

    Columns: industry, year, industry_pct_change, top_gainer,
    top_gainer_pct_change, volume_leader, leader_volume.  Leaders are null when
    no member qualifies.  Unrounded.
    """
    return (members.groupBy(*GROUP)
            .agg(*[F.sum(c).alias(c) for c in ("total_open", "total_close")],
                 _smallest_ticker_with_greatest("pct_change").alias("top_gainer"),
                 F.max("pct_change").alias("top_gainer_pct_change"),
                 _smallest_ticker_with_greatest("total_volume").alias("volume_leader"),
                 F.max("total_volume").alias("leader_volume"))
            .select(*GROUP,
                    pct_change("total_open", "total_close").alias("industry_pct_change"),
                    "top_gainer", "top_gainer_pct_change", "volume_leader", "leader_volume"))


def value_counts(history: DataFrame, cols=("ticker", "industry")) -> DataFrame:
    """(column_name, value, n): rows per distinct non-null value of each column.

    One scan: every row yields one (column_name, value) pair per column and a
    single aggregate, combined map-side, counts them all.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return (history.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def industry_label_conflicts(history: DataFrame) -> DataFrame:
    """(ticker, n_industries, industries): tickers under two or more industry labels.

    Labels compare as exact text; the list is sorted by code point.  Distinct
    (ticker, industry) pairs are formed first, so each ticker's group holds at
    most one row per label.
    """
    pairs = history.where(F.col("industry").isNotNull()).select("ticker", "industry").distinct()
    return (pairs.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_industries"),
                 F.array_sort(F.collect_list("industry")).alias("industries"))
            .where(F.col("n_industries") >= 2))


def industry_membership_changes(history: DataFrame) -> DataFrame:
    """(ticker, industry, first_year, last_year, n_rows) for tickers filed under
    two or more industry labels: when each label was in use.

    Two aggregates, both combined map-side: per (ticker, label) spans, then the
    number of labels per ticker, joined back on ticker.
    """
    spans = (history.where(F.col("industry").isNotNull()).withColumn("year", F.year("date"))
             .groupBy("ticker", "industry")
             .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                  F.count(F.lit(1)).alias("n_rows")))
    several = spans.groupBy("ticker").agg(F.count(F.lit(1)).alias("_labels")).where(
        F.col("_labels") >= 2)
    return spans.join(several.select("ticker"), "ticker", "left_semi")


def approx_distinct_tickers(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(industry, year, n_tickers_est): HyperLogLog++ estimate of distinct tickers."""
    return (industry_rows(history).groupBy(*GROUP)
            .agg(F.approx_count_distinct("ticker", rsd=rsd).alias("n_tickers_est")))


def approx_volume_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(industry, year, n_rows, volume_p50, volume_p90) over rows with a volume.

    Quantiles come from a mergeable sketch with rank error at most n / accuracy;
    each is a volume that occurs in the group.
    """
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return (industry_rows(history).where(F.col("volume").isNotNull()).groupBy(*GROUP)
            .agg(F.count("volume").alias("n_rows"), q.alias("q"))
            .select(*GROUP, "n_rows",
                    F.col("q")[0].alias("volume_p50"), F.col("q")[1].alias("volume_p90")))


def yearly_liquidity_ranking(history: DataFrame) -> DataFrame:
    """Tickers ranked by mean daily traded value within their industry and year.

    A day's traded value is close times volume; rows without an industry, volume or
    close are passed over, repeated rows count.  The value is rounded to two
    decimals before ranking; of equal values the smaller ticker goes first, so
    places are never shared.  The window ranks one row per ticker, not daily rows.
    """
    rows = history.select("industry", F.year("date").alias("year"), "ticker",
                          (nan_to_null("close") * F.col("volume")).alias("value"))
    means = (rows.where(F.col("industry").isNotNull() & F.col("value").isNotNull())
             .groupBy("industry", "year", "ticker").agg(round_half_up(F.avg("value")).alias("mean_traded_value")))
    place = Window.partitionBy("industry", "year").orderBy(F.desc("mean_traded_value"), "ticker")
    return means.withColumn("liquidity_rank", F.row_number().over(place))


def report_at_every_level(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers, volume and change by every choice of exchange, sector, industry and year, up to the whole market.

    ``prices`` has no NaN and ``companies`` no missing value; a null level means all.
    Prices are summed per ticker and year before they meet the companies, so the 16
    levels are built from few rows.  Repeated company rows count as often as they occur.
    """
    both = F.col("open").isNotNull() & F.col("close").isNotNull()
    yearly = prices.groupBy("ticker", F.year("date").alias("year")).agg(
        F.sum("volume").alias("volume"), F.sum(F.when(both, F.col("open"))).alias("open"),
        F.sum(F.when(both, F.col("close"))).alias("close"))
    levels = ["exchange", "sector", "industry", "year"]
    sums = [F.sum(c).alias(c) for c in ("volume", "open", "close")]
    totals = yearly.join(companies.select("ticker", *levels[:3]), "ticker").cube(*levels).agg(
        F.count_distinct("ticker").alias("n_tickers"), *sums)
    change = F.when(F.col("open") != 0, (F.col("close") - F.col("open")) / F.col("open") * 100)
    return totals.select(*levels, "n_tickers", F.col("volume").alias("total_volume"), change.alias("pct_change"))


def member_sketches(history: DataFrame) -> DataFrame:
    """(month, industry, tickers): a mergeable sketch of the distinct tickers of every industry and month."""
    return (history.where(F.col("industry").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"), "industry")
            .agg(F.hll_sketch_agg("ticker", F.lit(SKETCH_BITS)).alias("tickers")))


def members_of_spans(sketches: DataFrame, months=(1, 3, 12, 60)) -> DataFrame:
    """(industry, n_months, first_month, n_tickers_est) for every span of successive months that has data.

    Spans lie between the first and the last month of ``sketches`` (see :func:`member_sketches`).
    """
    ends = sketches.agg(F.min("month").alias("first"), F.max("month").alias("last"))  # one row
    # a month belongs to the spans that start in it or up to n - 1 months before
    back = F.explode(F.array(*[F.struct(F.lit(n).alias("n_months"), F.lit(i).alias("before"))
                               for n in months for i in range(n)])).alias("span")
    spans = sketches.select("industry", "month", "tickers", back).select(
        "industry", "tickers", "span.n_months", F.add_months("month", -F.col("span.before")).alias("first_month"))
    inside = ((F.col("first_month") >= F.col("first"))
              & (F.add_months("first_month", F.col("n_months") - 1) <= F.col("last")))
    return (spans.join(F.broadcast(ends), inside).groupBy("industry", "n_months", "first_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n_tickers_est")))
