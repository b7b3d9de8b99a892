"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives as H

SCHEMA = "vec_id bigint, label int, embedding array<float>, id int, vector string, cell int"


def expected(rows, anchors):
    """All pairs scored; at most five positives, and five negatives for each."""
    sound = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = max((len(v) for _, _, v in sound), default=0)
    sound = [(i, label, v + [0] * (size - len(v))) for i, label, v in sound]
    firsts = {}
    for i, label, v in sound:
        if i in anchors and (i not in firsts or (label, v) < firsts[i]):
            firsts[i] = (label, v)
    out = []
    for a, (label, v) in firsts.items():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in sound)
        positives = [(i, -s) for s, i, other in scored if other == label and i != a][:5]
        for p, score in positives:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score][:5]
            out += [(a, p, rank, i, score, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def made(seed, n, size):
    """Invented clusters of vectors, a third of them equal, with ties and unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0.2, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, rng.randrange(3), list(centres[0]) if i % 3 == 0 else
             [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n, None, [1.0] * size), (n + 1, 1, None), (n + 2, 1, [None] + [1.0] * (size - 1)), (None, 1, [1.0] * size),
             (n + 3, 2, [float("nan")] * size), (n + 4, 2, [float("inf")] * size), (n + 5, 2, []), (n + 6, 0, [1.5]),
             rows[5], rows[10], (10, 2, [0.5] * size)]
    return [(*r, 1, "x", 2) for r in rows]


@pytest.mark.parametrize(("size", "block"), [(7, 4096), (40, 60)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(H, "BLOCK_ROWS", block)  # small blocks: several for the rows and for the anchors
    rows = made(size, 400, size)
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, {i for i, *_ in rows if i is not None and i % 5 == 0})


def test_hard_negatives_of_nothing(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_segment_summaries_bound_the_score():
    rng = np.random.default_rng(3)
    a, b = np.floor(rng.normal(30, 90, (50, 37))), np.floor(rng.normal(-10, 60, (70, 37)))
    x, y, at = H.summaries(a), H.summaries(b), 0
    for n in H.SEGMENTS:
        middle = x[:, at:at + n] @ y[:, at:at + n].T
        spread = x[:, at + n:at + 2 * n] @ y[:, at + n:at + 2 * n].T + 1e-6
        assert (np.abs(a @ b.T - middle) <= spread).all()
        at += 2 * n
