"""Every query with an SQL statement of its result agrees with DuckDB on real tables."""

import pytest

from marketlens.plans import feed_reports as feed
from marketlens.plans import history_reports as history
from marketlens.plans import industry_reports as industry
from marketlens.plans import prepare
from marketlens.plans import quality_reports as quality
from marketlens.plans import return_reports as returns
from marketlens.plans import ticker_reports as ticker
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

PAIRS = {
    "yearly_liquidity_ranking": (industry.yearly_liquidity_ranking_job, industry.YEARLY_LIQUIDITY_RANKING_SQL),
    "reconciliation": (feed.reconciliation_job, feed.RECONCILIATION_SQL),
    "prepare_market_data": (prepare.prepare_market_data_job, prepare.PREPARE_MARKET_DATA_SQL),
    "project_ticker_history": (prepare.project_ticker_history_job, prepare.PROJECT_TICKER_HISTORY_SQL),
    "project_industry_history": (prepare.project_industry_history_job,
                                 prepare.PROJECT_INDUSTRY_HISTORY_SQL),
    "data_quality_funnel": (prepare.data_quality_funnel_job, prepare.DATA_QUALITY_FUNNEL_SQL),
    "drop_columns": (prepare.drop_columns_job, prepare.DROP_COLUMNS_SQL),
    "drop_null_rows": (prepare.drop_null_rows_job, prepare.DROP_NULL_ROWS_SQL),
    "semi_join_traded_companies": (prepare.semi_join_traded_companies_job,
                                   prepare.SEMI_JOIN_TRADED_COMPANIES_SQL),
    "join_prices_companies": (prepare.join_prices_companies_job, prepare.JOIN_PRICES_COMPANIES_SQL),
    "ticker_yearly_report": (ticker.ticker_yearly_report_job, ticker.TICKER_YEARLY_REPORT_SQL),
    "yearly_price_range": (ticker.yearly_price_range_job, ticker.YEARLY_PRICE_RANGE_SQL),
    "yearly_avg_volume": (ticker.yearly_avg_volume_job, ticker.YEARLY_AVG_VOLUME_SQL),
    "yearly_first_last_close": (ticker.yearly_first_last_close_job, ticker.YEARLY_FIRST_LAST_CLOSE_SQL),
    "ticker_yearly_report_windowed": (ticker.ticker_yearly_report_windowed_job,
                                      ticker.TICKER_YEARLY_REPORT_WINDOWED_SQL),
    "ticker_yearly_report_reverse": (ticker.ticker_yearly_report_reverse_job,
                                     ticker.TICKER_YEARLY_REPORT_REVERSE_SQL),
    "rename_report_columns": (ticker.rename_report_columns_job, ticker.RENAME_REPORT_COLUMNS_SQL),
    "window_first_close": (ticker.window_first_close_job, ticker.WINDOW_FIRST_CLOSE_SQL),
    "window_last_close": (ticker.window_last_close_job, ticker.WINDOW_LAST_CLOSE_SQL),
    "window_running_last_close": (ticker.window_running_last_close_job,
                                  ticker.WINDOW_RUNNING_LAST_CLOSE_SQL),
    "window_yearly_stats": (ticker.window_yearly_stats_job, ticker.WINDOW_YEARLY_STATS_SQL),
    "distinct_report_rows": (ticker.distinct_report_rows_job, ticker.DISTINCT_REPORT_ROWS_SQL),
    "sort_by_ticker": (ticker.sort_by_ticker_job, ticker.SORT_BY_TICKER_SQL),
    "format_report_lines": (ticker.format_report_lines_job, ticker.FORMAT_REPORT_LINES_SQL),
    "head_sample": (ticker.head_sample_job, ticker.HEAD_SAMPLE_SQL),
    "industry_leaders_report": (industry.industry_leaders_report_job,
                                industry.INDUSTRY_LEADERS_REPORT_SQL),
    "industry_top_gainers_report": (industry.industry_top_gainers_report_job,
                                    industry.INDUSTRY_TOP_GAINERS_REPORT_SQL),
    "industry_moves_report": (industry.industry_moves_report_job, industry.INDUSTRY_MOVES_REPORT_SQL),
    "industry_yearly_change": (industry.industry_yearly_change_job, industry.INDUSTRY_YEARLY_CHANGE_SQL),
    "member_yearly_change": (industry.member_yearly_change_job, industry.MEMBER_YEARLY_CHANGE_SQL),
    "member_yearly_volume": (industry.member_yearly_volume_job, industry.MEMBER_YEARLY_VOLUME_SQL),
    "industry_max_volume": (industry.industry_max_volume_job, industry.INDUSTRY_MAX_VOLUME_SQL),
    "industry_top_gainer": (industry.industry_top_gainer_job, industry.INDUSTRY_TOP_GAINER_SQL),
    "industry_volume_leader": (industry.industry_volume_leader_job, industry.INDUSTRY_VOLUME_LEADER_SQL),
    "volume_leaders_with_ties": (industry.volume_leaders_with_ties_job,
                                 industry.VOLUME_LEADERS_WITH_TIES_SQL),
    "join_industry_year": (industry.join_industry_year_job, industry.JOIN_INDUSTRY_YEAR_SQL),
    "sort_industries_by_change": (industry.sort_industries_by_change_job,
                                  industry.SORT_INDUSTRIES_BY_CHANGE_SQL),
    "top_k_by_change": (industry.top_k_by_change_job, industry.TOP_K_BY_CHANGE_SQL),
    "industry_report_listings": (industry.industry_report_listings_job,
                                 industry.INDUSTRY_REPORT_LISTINGS_SQL),
    "value_counts": (industry.value_counts_job, industry.VALUE_COUNTS_SQL),
    "ticker_vs_industry_change": (industry.ticker_vs_industry_change_job,
                                  industry.TICKER_VS_INDUSTRY_CHANGE_SQL),
    "industry_volume_concentration": (industry.industry_volume_concentration_job,
                                      industry.INDUSTRY_VOLUME_CONCENTRATION_SQL),
    "year_over_year": (ticker.year_over_year_job, ticker.YEAR_OVER_YEAR_SQL),
    "industry_membership_changes": (industry.industry_membership_changes_job,
                                    industry.INDUSTRY_MEMBERSHIP_CHANGES_SQL),
    "ticker_report_from_prices": (ticker.ticker_report_from_prices_job,
                                  ticker.TICKER_REPORT_FROM_PRICES_SQL),
    "industry_report_from_prices": (industry.industry_report_from_prices_job,
                                    industry.INDUSTRY_REPORT_FROM_PRICES_SQL),
    "industry_label_conflicts": (industry.industry_label_conflicts_job,
                                 industry.INDUSTRY_LABEL_CONFLICTS_SQL),
}

# Quality, feed and return jobs follow the naming rule <name>_job / <NAME>_SQL.
for _module in (quality, feed, returns, history):
    for _attr in dir(_module):
        if _attr.endswith("_job") and hasattr(_module, _attr[:-4].upper() + "_SQL"):
            _sql = getattr(_module, _attr[:-4].upper() + "_SQL")
            PAIRS[_attr[:-4]] = (getattr(_module, _attr), _sql)

ORDERED = {"ticker_yearly_report", "head_sample", "sort_by_ticker", "sort_industries_by_change",
           "top_k_by_change", "industry_top_gainers_report", "industry_moves_report"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_oracle(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert_same_rows(got, want, ordered=name in ORDERED)
