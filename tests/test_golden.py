"""Golden results on small made-up rows."""

import datetime
import math

from marketlens.operators import feed as FD
from marketlens.operators import industry as I
from marketlens.operators import returns as R
from marketlens.operators import ticker as T
from marketlens.plans import feed_reports as FR
from marketlens.plans import industry_reports as IR
from marketlens.plans import prepare as P
from marketlens.schemas import INDUSTRY_HISTORY, LISTED_COMPANIES, TICKER_HISTORY
from tests import fixtures

D = datetime.date


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _close(a, b, tol=0.005):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, abs_tol=tol)
    return a == b


def _assert_rows(got, want, tol=0.005):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)


def test_funnel(spark):
    got = _rows(P.data_quality_funnel(fixtures.prices(spark), fixtures.companies(spark)),
                "stage", "n_rows", "n_tickers", "n_null_rows")
    assert got == sorted([
        ("prices", 12, 6, 0), ("companies", 6, 6, 1), ("companies_traded", 5, 5, 1),
        ("companies_clean", 4, 4, 0), ("enriched", 10, 4, 0)])


def _enriched(spark):
    return P.prepare_market_data(fixtures.prices(spark), fixtures.companies(spark))


def test_ticker_yearly_report(spark):
    history = P.project_ticker_history(_enriched(spark))
    cols = ("ticker", "name", "year", "min_price", "max_price", "avg_volume", "pct_change")
    got = _rows(T.ticker_yearly_report(history), *cols)
    assert got == [
        ("AAA", "Alpha Inc.", 2017, 8.0, 16.0, 200.33, 50.0),
        ("AAA", "Alpha Inc.", 2018, 15.0, 21.0, 400.0, 0.0),
        ("BBB", "Beta Corp", 2017, 29.0, 42.0, 300.5, -25.0),
        ("BBB", "Beta Corp", 2018, 29.5, 34.0, 900.0, 0.0),
        ("CCC", "Gamma Ltd", 2017, 3.0, 5.5, 2500000000.0, -20.0),
        ("FFF", "Phi plc", 2017, 7.13, 9.5, 50.0, 0.0),
    ]


def test_windowed_report_keeps_prices_unrounded(spark):
    history = P.project_ticker_history(_enriched(spark))
    got = {(r["ticker"], r["year"]): r for r in T.ticker_yearly_report_windowed(history).collect()}
    assert got[("FFF", 2017)]["min_price"] == 7.125
    assert got[("AAA", 2017)]["pct_change"] == 50.0


def test_reverse_report(spark):
    history = P.project_ticker_history(_enriched(spark))
    got = {(r["ticker"], r["year"]): r["reverse_pct_change"]
           for r in T.ticker_yearly_report_reverse(history).collect()}
    assert math.isclose(got[("AAA", 2017)], -100 / 3)
    assert math.isclose(got[("BBB", 2017)], 100 / 3)
    assert math.isclose(got[("CCC", 2017)], 25.0)
    assert got[("AAA", 2018)] == 0.0


def test_industry_leaders_report(spark):
    history = P.project_industry_history(_enriched(spark))
    cols = ("industry", "year", "industry_pct_change", "top_gainer", "top_gainer_pct_change",
            "volume_leader", "leader_volume")
    got = _rows(IR.industry_leaders_report(history), *cols)
    _assert_rows(got, [
        ("CHIPS BOARDS", 2017, -2.73, "AAA", 5.71, "AAA", 601),
        ("CHIPS BOARDS", 2018, 15.22, "AAA", 25.0, "BBB", 900),
        ("OIL", 2017, 12.5, "CCC", 12.5, "CCC", 5000000000),
    ])


def test_industry_moves_report(spark):
    history = P.project_industry_history(_enriched(spark))
    got = [tuple(r) for r in IR.industry_moves_report(history).collect()]
    _assert_rows(got, [
        ("CHIPS BOARDS", "BBB", 2018, 15.22, 900, 25.0),
        ("OIL", "CCC", 2017, 12.5, 5000000000, 12.5),
        ("CHIPS BOARDS", "BBB", 2018, 15.22, 900, 10.0),
        ("CHIPS BOARDS", "AAA", 2017, -2.73, 601, 5.71),
        ("CHIPS BOARDS", "BBB", 2017, -2.73, 601, 5.71),
        ("CHIPS BOARDS", "AAA", 2017, -2.73, 601, -6.67),
        ("CHIPS BOARDS", "BBB", 2017, -2.73, 601, -6.67),
    ])


def test_moves_report_cut_is_exact_with_many_tied_leaders(spark):
    # Made-up group where every member ties on volume: the top rows must still be exact.
    rows = []
    for i in range(15):
        t = f"T{i:02d}"
        rows.append((t, D(2017, 1, 3), 10.0 + i, 10.0, "IND", "S", 100))
    history = spark.createDataFrame(rows, INDUSTRY_HISTORY)
    got = [(r["volume_leader"], r["member_pct_change"]) for r in IR.industry_moves_report(history).collect()]
    # The best change is T14's (+140%), paired with the ten smallest tied leaders.
    assert got == [(f"T{i:02d}", 140.0) for i in range(10)]


def test_moves_report_skips_groups_without_a_leader(spark):
    # Made-up rows: the best changes belong to a group whose volumes are all missing.
    rows = [(f"N{i:02d}", D(2017, 1, 3), 100.0 + i, 10.0, "NOVOL", "S", None) for i in range(12)]
    rows += [("LEAD", D(2017, 1, 3), 11.0, 10.0, "LED", "S", 5),
             ("SMALL", D(2017, 1, 3), 10.5, 10.0, "LED", "S", 1)]
    history = spark.createDataFrame(rows, INDUSTRY_HISTORY)
    got = [(r["industry"], r["volume_leader"], r["member_pct_change"])
           for r in IR.industry_moves_report(history).collect()]
    assert got == [("LED", "LEAD", 10.0), ("LED", "LEAD", 5.0)]


def test_nulls_zero_bases_and_ties(spark):
    # Made-up rows: a zero first close, a null close, two rows on one date, a name change.
    rows = [
        ("ZER", 0.0, 1.0, 2.0, 10, D(2011, 1, 3), "Zero Co"),
        ("ZER", 5.0, 1.0, 6.0, None, D(2011, 2, 3), "Zero Co"),
        ("TIE", 3.0, 1.0, 4.0, 1, D(2012, 5, 1), "Old Name"),
        ("TIE", 2.0, 1.0, 4.0, 1, D(2012, 5, 1), "Old Name"),
        ("TIE", None, 1.0, 4.0, 1, D(2012, 6, 1), "New Name"),
        ("TIE", float("nan"), float("nan"), 4.0, 1, D(2012, 6, 2), None),
        ("NA", 4.0, 1.0, 5.0, 3000000000, D(2012, 6, 1), "Not A Null"),
    ]
    history = spark.createDataFrame(rows, TICKER_HISTORY)
    got = {r["ticker"]: r for r in T.yearly_first_last_close(history).collect()}
    assert got["ZER"]["first_close"] == 0.0
    assert got["TIE"]["first_close"] == 2.0 and got["TIE"]["last_close"] == 3.0
    # The latest date's name wins even though its close is missing.
    assert got["TIE"]["name"] == "New Name"
    assert got["NA"]["name"] == "Not A Null"
    report = {r["ticker"]: r for r in T.ticker_yearly_report(history).collect()}
    assert report["ZER"]["pct_change"] is None
    assert report["ZER"]["avg_volume"] == 10.0
    assert report["TIE"]["min_price"] == 1.0 and report["TIE"]["pct_change"] == 50.0
    assert report["NA"]["avg_volume"] == 3000000000.0


def test_running_last_close(spark):
    # Made-up rows: a missing close sorts before the closes of its own date.
    rows = [
        ("RUN", 5.0, 1.0, 1.0, 1, D(2015, 1, 2), "R"),
        ("RUN", 7.0, 1.0, 1.0, 1, D(2015, 1, 2), "R"),
        ("RUN", None, 1.0, 1.0, 1, D(2015, 1, 2), "R"),
        ("RUN", None, 1.0, 1.0, 1, D(2015, 1, 5), "R"),
        ("RUN", 6.0, 1.0, 1.0, 1, D(2015, 1, 6), "R"),
        ("RUN", None, 1.0, 1.0, 1, D(2016, 1, 4), "R"),
    ]
    df = T.window_running_last_close(spark.createDataFrame(rows, TICKER_HISTORY))
    got = sorted((r["date"], r["close"] if r["close"] is not None else -1, r["running_last_close"])
                 for r in df.collect())
    assert got == [
        (D(2015, 1, 2), -1, None), (D(2015, 1, 2), 5.0, 5.0), (D(2015, 1, 2), 7.0, 7.0),
        (D(2015, 1, 5), -1, 7.0), (D(2015, 1, 6), 6.0, 6.0), (D(2016, 1, 4), -1, None)]


def test_null_tokens_and_duplicate_company_rows(spark):
    # Made-up company rows: a real 'NA' ticker, token and padded labels, a duplicate.
    companies = spark.createDataFrame([
        ("NA", "NYSE", "Nabla Corp", "TECH", "CHIPS"),
        ("AAA", "NYSE", "Alpha", " N/A", "OIL"),
        ("AAA", "NYSE", "Alpha", " N/A", "OIL"),
        ("BBB", "NYSE", "Beta", "n/a", "OIL"),
        ("CCC", None, "Gamma", "TECH", "OIL"),
        ("", "NYSE", "Blank", "TECH", "OIL"),
    ], LISTED_COMPANIES)
    from marketlens.operators.cleaning import clean_companies, drop_null_company_rows
    kept = _rows(drop_null_company_rows(companies), "ticker", "sector")
    assert kept == [("AAA", " N/A"), ("AAA", " N/A"), ("NA", "TECH")]
    assert _rows(clean_companies(companies), "ticker") == [("",), ("AAA",), ("AAA",), ("NA",)]


def test_empty_inputs(spark):
    history = spark.createDataFrame([], INDUSTRY_HISTORY)
    assert IR.industry_leaders_report(history).count() == 0
    assert I.value_counts(history).count() == 0


def test_industry_membership_changes(spark):
    # Made-up rows: one ticker moves from a title-case label to an upper-case one.
    rows = [("MOV", D(2015, 6, 1), 1.0, 1.0, "Regional Lenders", "FIN", 1),
            ("MOV", D(2016, 6, 1), 1.0, 1.0, "Regional Lenders", "FIN", 1),
            ("MOV", D(2017, 6, 1), 1.0, 1.0, "REGIONAL LENDERS", "FIN", 1),
            ("MOV", D(2018, 6, 1), 1.0, 1.0, None, "FIN", 1),
            ("STAY", D(2017, 6, 1), 1.0, 1.0, "OIL", "ENERGY", 1)]
    got = _rows(I.industry_membership_changes(spark.createDataFrame(rows, INDUSTRY_HISTORY)),
                "ticker", "industry", "first_year", "last_year", "n_rows")
    assert got == [("MOV", "REGIONAL LENDERS", 2017, 2017, 1), ("MOV", "Regional Lenders", 2015, 2016, 2)]


def test_risk_report_follows_dates_and_skips_unusable_closes(spark):
    rows = [("AAA", c, d) for c, d in [
        (100.0, D(2016, 12, 30)), (90.0, D(2017, 1, 4)), (110.0, D(2017, 1, 3)), (80.0, D(2017, 1, 4)),
        (float("nan"), D(2017, 1, 5)), (0.0, D(2017, 1, 6)), (None, D(2017, 1, 7)), (99.0, D(2017, 1, 9))]]
    got = _rows(R.ticker_risk_report(spark.createDataFrame(rows, "ticker string, close double, date date")),
                "ticker", "year", "n_returns", "volatility", "max_drawdown")
    # 2017: 110, 90 (the greater close of its day), 99 after 100: +10 %, -18.18 %, +10 %
    _assert_rows(got, [("AAA", 2016, 0, None, 0.0), ("AAA", 2017, 3, 16.2709, 18.1818)], tol=1e-4)


def test_price_index_ignores_joining_members(spark):
    rows = [("OIL", "AAA", 10.0, D(2017, 1, 2)), ("OIL", "AAA", 11.0, D(2017, 1, 3)), ("OIL", "BBB", 500.0, D(2017, 1, 3)),
            ("OIL", "BBB", 400.0, D(2017, 1, 4)), ("OIL", "AAA", 11.0, D(2017, 1, 4)), ("OIL", "CCC", 1.0, D(2017, 1, 5)),
            (None, "AAA", 1.0, D(2017, 1, 5))]
    got = _rows(R.industry_price_index(spark.createDataFrame(rows, "industry string, ticker string, close double, date date")),
                "date", "n_returns", "index_level")
    _assert_rows(got, [(D(2017, 1, 2), 0, 100.0), (D(2017, 1, 3), 1, 110.0), (D(2017, 1, 4), 2, 99.0),
                       (D(2017, 1, 5), 0, 99.0)], tol=1e-9)


def test_trends_need_three_years_in_a_row(spark):
    changes = {"B": {2010: 7.5, 2011: 20.0, 2012: -0.01, 2013: 5.0}, "A": {2010: 0.0, 2011: 29.99, 2012: -10.0},
               "C": {2010: 1.0, 2011: None, 2012: 1.0, 2014: 1.0}}
    report = spark.createDataFrame([(t, y, c) for t, ys in changes.items() for y, c in ys.items()],
                                   "ticker string, year int, pct_change double")
    assert sorted(map(tuple, R.common_trend_groups(report).collect())) == [
        (2010, 0, 20, -10, 2, ["A", "B"]), (2011, 20, -10, 0, 1, ["B"])]


def test_momentum_groups_go_by_the_year_before(spark):
    changes = {"A": (1.0, 4.0), "B": (1.0, -2.0), "C": (9.0, 3.0), "GAP": (None, 5.0)}
    report = spark.createDataFrame([(t, 2010 + i, c) for t, cs in changes.items() for i, c in enumerate(cs)],
                                   "ticker string, year int, pct_change double")
    assert sorted(map(tuple, R.yearly_momentum_groups(report, groups=2).collect())) == [
        (2011, 1, 1, 1.0, 4.0, 100.0), (2011, 2, 2, 5.0, 0.5, 50.0)]


def test_missing_bars_are_runs_of_trading_days(spark):
    days = {"ALL": [2, 3, 4, 5, 9, 10], "GAP": [2, 5, 10, 10], "LATE": [9, 10]}  # no trading on the 6th to 8th
    bars = spark.createDataFrame([(t, D(2017, 1, d)) for t, ds in days.items() for d in ds], "ticker string, date date")
    assert sorted(map(tuple, FD.missing_bars(bars).collect())) == [
        ("GAP", D(2017, 1, 3), D(2017, 1, 4), 2), ("GAP", D(2017, 1, 9), D(2017, 1, 9), 1)]


def test_liquidity_places_are_never_shared(spark):
    rows = [("OIL", t, c, v, D(2017, 1, 3)) for t, c, v in [
        ("BBB", 2.0, 10), ("AAA", 4.0, 5), ("CCC", 9.0, 9), ("CCC", None, 9), ("DDD", float("nan"), 1), ("EEE", 1.0, None)]]
    df = spark.createDataFrame([*rows, (None, "AAA", 9.0, 9, D(2017, 1, 3))],
                               "industry string, ticker string, close double, volume bigint, date date")
    assert _rows(I.yearly_liquidity_ranking(df), "liquidity_rank", "ticker", "mean_traded_value") == [
        (1, "CCC", 81.0), (2, "AAA", 20.0), (3, "BBB", 20.0)]


def test_reconciliation_tells_sides_and_differences(spark):
    schema = "ticker string, year int, min_price double, max_price double, avg_volume double, pct_change double"
    old = spark.createDataFrame([("A", 2017, 1.0, 2.0, 3.0, None), ("B", 2017, 1.0, 2.0, 3.0, 4.0), ("C", 2017, 1.0, 2.0, 3.0, 4.0)], schema)
    new = spark.createDataFrame([("A", 2017, 1.0, 2.0, 3.0, None), ("B", 2017, 1.0, 2.5, 3.0, None), ("D", 2017, 1.0, 2.0, 3.0, 4.0)], schema)
    assert _rows(FR.reconcile_reports(old, new), "ticker", "status", "max_price_diff", "pct_change_diff") == [
        ("A", "equal", 0.0, None), ("B", "different", 0.5, None), ("C", "history_only", None, None),
        ("D", "feed_only", None, None)]
