"""Patterns in tickers' histories against plain statements of their rules."""

import datetime
import math
import random

import numpy as np
import pytest

from marketlens.operators import history as H
from marketlens.operators.names import similar_names
from marketlens.plans import history_reports as plans
from marketlens.schemas import INDUSTRY_HISTORY, TICKER_HISTORY
from tests.compare import duck

START = datetime.date(2015, 1, 1)


def cheapest(returns):
    """Least cost of any division, and the fewest stretches that reach it, by trying every last stretch."""
    best = {0: (0.0, 0)}
    for end in range(20, len(returns) + 1):
        options = [(best[s][0] + 10 + (end - s) * math.log(max(np.var(returns[s:end]), 1e-8)), best[s][1] + 1)
                   for s in best if end - s >= 20]
        best[end] = min(options)
    return best[len(returns)]


@pytest.mark.parametrize("n", [40, 61, 150, 260])
def test_division_has_the_least_cost(n):
    rng = np.random.default_rng(n)
    returns = np.concatenate([rng.normal(0, 0.01, n // 2), rng.normal(0.002, 0.04, n - n // 2)])
    found = H.stretches(returns)
    assert [a for a, _ in found] == [0, *(b for _, b in found[:-1])] and found[-1][1] == n
    cost = sum(10 + (b - a) * math.log(max(np.var(returns[a:b]), 1e-8)) for a, b in found)
    assert cost == pytest.approx(cheapest(returns)[0]) and all(b - a >= 20 for a, b in found)


@pytest.mark.parametrize("seed", range(6))
def test_division_of_odd_returns_has_the_least_cost(seed):
    rng = np.random.default_rng(seed)
    # invented returns: closes that stand still, hardly move, swing evenly, jump once, or move as usual
    kinds = [np.zeros(70), rng.normal(0, 1e-5, 60), np.tile([0.01, -0.01], 35), np.eye(1, 50, 25)[0] * 7, rng.normal(0, 0.03, 90)]
    returns = np.concatenate([kinds[i] for i in rng.permutation(5)])
    cost = sum(10 + (b - a) * math.log(max(np.var(returns[a:b]), 1e-8)) for a, b in H.stretches(returns))
    assert cost == pytest.approx(cheapest(returns)[0])
    assert H.stretches(np.zeros(100)) == [(0, 100)]


def test_starts_that_cannot_win_are_left_out(monkeypatch):
    rng = np.random.default_rng(1)
    returns = np.concatenate([rng.normal(0, s, 200) for s in (0.005, 0.05) * 5])
    tried, log = [], np.log
    monkeypatch.setattr(np, "log", lambda x: tried.append(np.size(x)) or log(x))
    assert len(H.stretches(returns)) >= 10
    assert len(tried) <= len(returns) / 20 and sum(tried) < len(returns) ** 2 / 4


def test_change_points_of_a_table(spark):
    rng = random.Random(5)
    close, rows = 100.0, []
    for i in range(200):
        close *= math.exp(rng.gauss(0, 0.002 if i < 100 else 0.05))
        rows += [("AA", close, 1.0, 1.0, 1, START + datetime.timedelta(i), "n")] * (1 + i % 2)
    rows += [("BB", 2.0, 1.0, 1.0, 1, START, None), ("CC", 2.0, 1.0, 1.0, 1, START, None),
             ("CC", 4.0, 1.0, 1.0, 1, START + datetime.timedelta(3), None), ("CC", float("nan"), None, None, None, START, None)]
    found = sorted(H.ticker_change_points(spark.createDataFrame(rows, TICKER_HISTORY)).collect())
    steady = [r for r in found if r.ticker == "AA"]
    assert sum(r.n_returns for r in steady) == 199 and len(steady) >= 2
    assert any(abs((r.start_date - START).days - 100) <= 3 for r in steady)
    assert [tuple(r)[3:] for r in found if r.ticker != "AA"] == [(1, pytest.approx(math.log(2)), 0.0)]
    assert H.ticker_change_points(spark.createDataFrame([], TICKER_HISTORY)).count() == 0


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(1)
    # invented company names with small changes of spelling
    words = ["Alpha", "Northern", "Holdings", "Größe", "Water", "Inc", "Trust", "Élan", "Power", "42"]
    rows = [(None, "X"), ("", "X"), ("--", "X"), ("A", "A1"), ("a.", "A2"), ("ab", "A3")]
    for i in range(200):
        name = list(" ".join(rng.choices(words, k=rng.randrange(1, 5))))
        if rng.random() < 0.5:
            name[rng.randrange(len(name))] = rng.choice("xyz,-. ")
        rows.append(("".join(name), f"T{i % 70}"))

    def parts(name):
        key = "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())
        return {key[i:i + 3] for i in range(max(1, len(key) - 2))} if key else set()

    tickers = {}
    for name, ticker in rows:
        if name is not None and parts(name):
            tickers.setdefault(name, set()).add(ticker)
    names = sorted(tickers)
    want = [(a, b, len(parts(a) & parts(b)) / len(parts(a) | parts(b)), sorted(tickers[a]), sorted(tickers[b]))
            for i, a in enumerate(names) for b in names[i + 1:] if len(parts(a) & parts(b)) * 4 >= 3 * len(parts(a) | parts(b))]
    got = similar_names(spark.createDataFrame(rows + rows[:50], "name string, ticker string")).collect()
    assert sorted(tuple(r) for r in got) == want and len(want) > 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimated_members_are_close(spark, data_root, folder):
    exact = {tuple(r[:3]): r[3] for r in duck(f"{data_root}/{folder}").execute(plans.MEMBERS_OF_SPANS_SQL).fetchall()}
    found = {tuple(r[:3]): r[3] for r in plans.stored_member_sketches_job(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_a_new_month_leaves_stored_sketches_alone(spark, scratch):
    def bars(month, *tickers):
        return spark.createDataFrame([(t, datetime.date(2020, month, 5), 1.0, 1.0, "I", "S", 1) for t in tickers],
                                     INDUSTRY_HISTORY)

    path = f"{scratch}/sketches"
    plans.store_member_sketches(bars(1, "A", "B"), path)
    before = {r.month: r.tickers for r in plans.read_member_sketches(spark, path).collect()}
    plans.store_member_sketches(bars(2, "B", "C"), path)
    after = {r.month: r.tickers for r in plans.read_member_sketches(spark, path).collect()}
    assert len(after) == 2 and before.items() <= after.items()
