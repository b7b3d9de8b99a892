"""Properties that hold on the real tables whatever the data."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import industry as I
from marketlens.operators import ticker as T
from marketlens.operators.joins import volume_leaders_with_ties
from marketlens.plans import industry_reports as IR
from marketlens.plans import ticker_reports as TR
from marketlens.sources.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/odd")


def test_partitioning_changes_nothing(tables):
    history = tables.ticker_history
    shuffled = history.repartition(7, "date").sortWithinPartitions(F.desc("date"))
    assert_same_rows(rows_of_spark(T.ticker_yearly_report(shuffled)),
                     rows_of_spark(T.ticker_yearly_report(history)))
    ih = tables.industry_history
    assert_same_rows(rows_of_spark(IR.industry_leaders_report(ih.repartition(5))),
                     rows_of_spark(IR.industry_leaders_report(ih)))


def test_windowed_report_equals_flagship_for_single_name_years(tables):
    history = tables.ticker_history
    single = (T.with_year(history).groupBy("ticker", "year")
              .agg(F.count_distinct("name").alias("n"), F.count(F.lit(1)).alias("rows"),
                   F.count("name").alias("named"))
              .where((F.col("n") == 1) & (F.col("rows") == F.col("named"))))
    flagship = T.ticker_yearly_report(history).join(single.select("ticker", "year"), ["ticker", "year"],
                                                    "left_semi")
    windowed = T.ticker_yearly_report_windowed(history).join(
        single.select("ticker", "year"), ["ticker", "year"], "left_semi")
    rounded = windowed.withColumn("min_price", F.round("min_price", 2)).withColumn(
        "max_price", F.round("max_price", 2))
    assert_same_rows(rows_of_spark(rounded.select(*TR.REPORT_COLUMNS)),
                     rows_of_spark(flagship.select(*TR.REPORT_COLUMNS)))


def test_single_leader_is_one_of_the_tied_leaders(tables):
    members = I.member_yearly_volume(tables.industry_history)
    leaders = I.industry_volume_leader(members).select("industry", "year", "ticker")
    ties = volume_leaders_with_ties(members).select("industry", "year", "ticker")
    assert leaders.subtract(ties).count() == 0
    assert leaders.count() == ties.select("industry", "year").distinct().count()


def test_top_gainers_report_is_the_leaders_report_cut(tables):
    ih = tables.industry_history
    top = rows_of_spark(IR.industry_top_gainers_report(ih))
    leaders = (IR.industry_leaders_report(ih).where(F.col("top_gainer").isNotNull())
               .orderBy(F.desc("top_gainer_pct_change"), "industry", "year").limit(10)
               .select("industry", "year", "industry_pct_change", "top_gainer", "top_gainer_pct_change"))
    assert top == rows_of_spark(leaders)


def test_numbered_rows_follow_the_order(tables):
    numbered = TR.sorted_price_range(tables.ticker_history).collect()
    assert [r["position"] for r in numbered] == list(range(1, len(numbered) + 1))
    keys = [(r["ticker"], r["year"]) for r in numbered]
    assert keys == sorted(keys)


def test_number_rows_across_many_partitions(spark):
    from marketlens.operators.ranking import number_rows
    df = spark.range(0, 5000, numPartitions=13).withColumn("k", (F.col("id") * 7919) % 5000)
    out = number_rows(df.repartition(9), ["k"]).collect()
    assert [r["position"] for r in out] == list(range(1, 5001))
    assert [r["k"] for r in out] == list(range(5000))


def test_approximate_aggregates_within_bounds(tables):
    ih = tables.industry_history
    est = I.approx_distinct_tickers(ih)
    exact = (I.industry_rows(ih).groupBy("industry", "year")
             .agg(F.count_distinct("ticker").alias("exact")))
    rows = est.join(exact, ["industry", "year"], "full_outer").collect()
    assert all(r["n_tickers_est"] is not None and r["exact"] is not None for r in rows)
    assert all(abs(r["n_tickers_est"] - r["exact"]) <= 0.15 * r["exact"] + 1 for r in rows)
    q = I.approx_volume_quantiles(ih).collect()
    assert q and all(r["volume_p50"] <= r["volume_p90"] for r in q)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reports_from_prices_equal_reports_over_enriched_rows(spark, data_root, folder):
    from marketlens.plans import prepare as P
    t = Tables(spark, f"{data_root}/{folder}")
    enriched = P.prepare_market_data(t.stock_prices, t.listed_companies)
    assert_same_rows(rows_of_spark(TR.ticker_report_from_prices(t.stock_prices, t.listed_companies)),
                     rows_of_spark(T.ticker_yearly_report(P.project_ticker_history(enriched))))
    assert_same_rows(rows_of_spark(IR.industry_report_from_prices(t.stock_prices, t.listed_companies)),
                     rows_of_spark(IR.industry_leaders_report(P.project_industry_history(enriched))))


def test_funnel_enriched_stage_equals_the_join(spark, data_root):
    from marketlens.plans import prepare as P
    t = Tables(spark, f"{data_root}/odd")
    funnel = {r["stage"]: r for r in P.data_quality_funnel(t.stock_prices, t.listed_companies).collect()}
    enriched = P.prepare_market_data(t.stock_prices, t.listed_companies)
    assert funnel["enriched"]["n_rows"] == enriched.count()
    assert funnel["enriched"]["n_tickers"] == enriched.select("ticker").distinct().count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_aggregates_meet_their_error_bounds(spark, data_root, folder):
    import math
    ih = Tables(spark, f"{data_root}/{folder}").industry_history
    est = I.approx_distinct_tickers(ih)
    exact = I.industry_rows(ih).groupBy("industry", "year").agg(F.count_distinct("ticker").alias("exact"))
    rows = est.join(exact, ["industry", "year"], "full_outer").collect()
    assert all(r["n_tickers_est"] is not None and r["exact"] is not None for r in rows)
    close = [abs(r["n_tickers_est"] - r["exact"]) <= max(1, 0.05 * r["exact"]) for r in rows]
    assert sum(close) >= 0.99 * len(rows)
    assert all(abs(r["n_tickers_est"] - r["exact"]) <= 0.15 * r["exact"] + 1 for r in rows)

    q = {(r["industry"], r["year"]): r for r in I.approx_volume_quantiles(ih).collect()}
    volumes = (I.industry_rows(ih).where(F.col("volume").isNotNull())
               .groupBy("industry", "year").agg(F.sort_array(F.collect_list("volume")).alias("v")))
    for r in volumes.collect():
        got, v = q[(r["industry"], r["year"])], r["v"]
        n = len(v)
        assert got["n_rows"] == n
        for qq, col in ((0.5, "volume_p50"), (0.9, "volume_p90")):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_number_rows_with_tied_keys_is_consecutive(spark):
    from marketlens.operators.ranking import number_rows
    df = spark.range(0, 999, numPartitions=7).withColumn("k", F.col("id") % 3)
    out = number_rows(df, ["k"]).collect()
    assert [r["position"] for r in out] == list(range(1, 1000))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)

