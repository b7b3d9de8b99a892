"""Reports agree with a plain-Python statement of their rules on generated rows."""

import datetime
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import ticker as T
from marketlens.plans import industry_reports as IR
from marketlens.schemas import INDUSTRY_HISTORY, TICKER_HISTORY

DAYS = [datetime.date(2015, 12, 30), datetime.date(2015, 12, 31), datetime.date(2016, 1, 4),
        datetime.date(2016, 1, 5)]
PRICES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 2.0, 2.675, 7.125, 10.0]))
TICKERS = st.sampled_from(["AA", "AB", "NA", "a"])
NAMES = st.one_of(st.none(), st.sampled_from(["X Co", "Y Co", "Z Co"]))
VOLUMES = st.one_of(st.none(), st.sampled_from([0, 1, 3000000000]))


def _clean(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _round(x):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _key(*parts):
    # Missing values sort lowest, as in the report's ordering rules.
    return tuple((p is not None, p) for p in parts)


def expected_ticker_report(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[5].year)].append(r)
    out = []
    for (ticker, year), rs in groups.items():
        lows = [_clean(r[2]) for r in rs if _clean(r[2]) is not None]
        highs = [_clean(r[3]) for r in rs if _clean(r[3]) is not None]
        vols = [r[4] for r in rs if r[4] is not None]
        closes = sorted((r[5], _clean(r[1])) for r in rs if _clean(r[1]) is not None)
        named = [r for r in rs if r[6] is not None]
        name = max(named, key=lambda r: _key(r[5], _clean(r[1]), r[6]))[6] if named else None
        first, last = (closes[0][1], closes[-1][1]) if closes else (None, None)
        change = None if first in (None, 0.0) else (last - first) / first * 100
        out.append((ticker, name, year, _round(min(lows) if lows else None),
                    _round(max(highs) if highs else None),
                    _round(sum(vols) / len(vols) if vols else None), _round(change)))
    return sorted(out, key=lambda r: (r[0], r[2]))


ROW = st.tuples(TICKERS, PRICES, PRICES, PRICES, VOLUMES, st.sampled_from(DAYS), NAMES)


@settings(max_examples=15, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=12))
def test_ticker_report_matches_rules(spark, rows):
    got = sorted((tuple(r) for r in T.ticker_yearly_report(
        spark.createDataFrame(rows, TICKER_HISTORY)).collect()), key=lambda r: (r[0], r[2]))
    assert got == expected_ticker_report(rows)


def expected_leaders(rows):
    members = defaultdict(lambda: [None, None, None])
    for ticker, date, close, open_, industry, _sector, volume in rows:
        if industry is None:
            continue
        m = members[(industry, date.year, ticker)]
        if _clean(open_) is not None and _clean(close) is not None:
            m[0] = (m[0] or 0.0) + open_
            m[1] = (m[1] or 0.0) + close
        if volume is not None:
            m[2] = (m[2] or 0) + volume
    groups = defaultdict(list)
    for (industry, year, ticker), (o, c, v) in members.items():
        chg = None if o in (None, 0.0) else (c - o) / o * 100
        groups[(industry, year)].append((ticker, o, c, chg, v))
    out = []
    for (industry, year), ms in groups.items():
        opens = [m[1] for m in ms if m[1] is not None]
        closes = [m[2] for m in ms if m[2] is not None]
        o, c = (sum(opens), sum(closes)) if opens else (None, None)
        change = None if o in (None, 0.0) else (c - o) / o * 100
        gain = min((m for m in ms if m[3] is not None), key=lambda m: (-m[3], m[0]), default=None)
        vol = min((m for m in ms if m[4] is not None), key=lambda m: (-m[4], m[0]), default=None)
        out.append((industry, year, change, gain and gain[0], gain and gain[3], vol and vol[0],
                    vol and vol[4]))
    return sorted(out, key=lambda r: (r[0], r[1]))


IROW = st.tuples(TICKERS, st.sampled_from(DAYS), PRICES, PRICES,
                 st.one_of(st.none(), st.sampled_from(["OIL", "Oil", "OIL "])), st.just("S"), VOLUMES)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@settings(max_examples=15, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(IROW, min_size=1, max_size=12))
def test_industry_leaders_match_rules(spark, rows):
    got = sorted((tuple(r) for r in IR.industry_leaders_report(
        spark.createDataFrame(rows, INDUSTRY_HISTORY)).collect()), key=lambda r: (r[0], r[1]))
    want = expected_leaders(rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\t1.-é')), max_size=8)


@settings(max_examples=10, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=9), min_size=1, max_size=20))
def test_csv_split_round_trips_written_lines(spark, records):
    import csv
    import io

    from marketlens.functions.csvline import csv_fields
    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r["f"] for r in df.select("i", csv_fields("line").alias("f")).orderBy("i").collect()]
    want = [next(csv.reader([line])) if line else [""] for line in lines]
    assert got == want


def expected_moves(rows, k=10):
    members = defaultdict(lambda: [None, None, None])
    for ticker, date, close, open_, industry, _sector, volume in rows:
        if industry is None:
            continue
        m = members[(industry, date.year, ticker)]
        if _clean(open_) is not None and _clean(close) is not None:
            m[0] = (m[0] or 0.0) + open_
            m[1] = (m[1] or 0.0) + close
        if volume is not None:
            m[2] = (m[2] or 0) + volume
    groups = defaultdict(list)
    for (industry, year, ticker), (o, c, v) in members.items():
        groups[(industry, year)].append((ticker, o, c, None if o in (None, 0.0) else (c - o) / o * 100, v))
    out = []
    for (industry, year), ms in groups.items():
        opens = [m[1] for m in ms if m[1] is not None]
        o, c = (sum(opens), sum(m[2] for m in ms if m[2] is not None)) if opens else (None, None)
        change = None if o in (None, 0.0) else (c - o) / o * 100
        vols = [m[4] for m in ms if m[4] is not None]
        leaders = [m for m in ms if vols and m[4] == max(vols)]
        for chg in {m[3] for m in ms if m[3] is not None}:
            out += [(industry, lead[0], year, change, lead[4], chg) for lead in leaders]
    out.sort(key=lambda r: (-r[5], r[0], r[2], r[1]))
    return out[:k]


MROW = st.tuples(st.sampled_from(["AA", "AB", "AC", "AD"]), st.sampled_from(DAYS),
                 st.sampled_from([1.0, 2.0, 3.0]), st.sampled_from([1.0, 2.0]),
                 st.sampled_from(["I1", "I2", "I3"]), st.just("S"),
                 st.one_of(st.none(), st.sampled_from([5, 7])))


@settings(max_examples=15, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MROW, min_size=1, max_size=30), st.sampled_from([1, 3, 10]))
def test_moves_report_matches_brute_force(spark, rows, k):
    got = [tuple(r) for r in IR.industry_moves_report(
        spark.createDataFrame(rows, INDUSTRY_HISTORY), k).collect()]
    want = expected_moves(rows, k)
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
