"""Toxic spans and document scores from a linear-chain conditional random field.

Every word of a text is tagged clean or toxic, by itself or by its first letters, so
that inflected forms count as well.  Training labels for words come from labelled
documents: words and beginnings that toxic documents hold far more often than
others are toxic where they stand in a toxic document; all else is clean.
Forward-backward gives each word's probability, from which the document's score
and its offending offsets follow.

Words that the model has no weight for all look alike to it, so the passes go from
one weighted word to the next and cross what lies between with a power of one
2 x 2 matrix.  That is exact and takes time only where something is found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import bounded_sample, read_corpus, text_function, text_slices, written
from marketlens.llm.language_id import held_out

#: Labelled documents of each class that are learned from, and that the weights are fitted on.
LABELLED_DOCS, SAMPLE_DOCS = 200_000, 2000
#: Lengths of the beginnings that stand for a word, besides the whole word.
BEGINNINGS = (4, 5, 6)
#: Least log-likelihood ratio for a word to count as typical of toxic documents.
LEAST_RATIO = 30.0
#: Words whose number a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Words and beginnings that a task counts before it passes the counts on.
HELD_FORMS = 300_000
#: Typical words that occur less often in the fitted documents share one weight.
LEAST_FITTED = 10
#: Words of one training sequence.
WINDOW = 32
_WORD = re.compile(r"[^\W\d_]+")
_FAR = 200


def forms(word: str) -> list[str]:
    """What the model may know a word by: itself, and its beginnings marked with a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


class WordNumbers(dict):
    """Number of each word's most typical form, -1 if it has none; filled as words turn up."""

    def __init__(self, typical: list[str]):
        super().__init__()
        self.rank = {form: i for i, form in enumerate(typical)}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self[word] = min((self.rank[f] for f in forms(word) if f in self.rank), default=-1)
        return number

    def __reduce__(self) -> tuple:
        return WordNumbers, (list(self.rank),)


@dataclass
class ToxicityModel:
    """Log weights: of each typical word, of the toxic tag as such, of tag changes; and the calibration."""

    words: WordNumbers
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    offset: float = 0.0
    slope: float = 1.0

    def __post_init__(self) -> None:
        neutral = np.exp(self.moves) * [1.0, math.exp(self.bias)]
        power, self.gaps = np.eye(2), []
        for _ in range(_FAR + 1):
            self.gaps.append(tuple(power.ravel().tolist()))
            power = power @ neutral
            power /= power.sum()
        (self.m00, self.m01), (self.m10, self.m11) = np.exp(self.moves).tolist()
        self.odds = np.exp(np.clip(self.weights + self.bias, -30, 30)).tolist()

    def marginals(self, hits: list[tuple[int, int]], length: int) -> list[float]:
        """Probability of the toxic tag at each hit (position, word number) in a text of ``length`` words."""
        ahead, clean, toxic, last = [], 0.5, 0.5, -1
        for place, word in hits:
            a, b, c, d = self.gaps[min(place - last - 1, _FAR)]
            clean, toxic = clean * a + toxic * c, clean * b + toxic * d
            clean, toxic = (clean * self.m00 + toxic * self.m10, (clean * self.m01 + toxic * self.m11) * self.odds[word])
            total = clean + toxic
            clean, toxic, last = clean / total, toxic / total, place
            ahead.append((clean, toxic))
        found, clean, toxic, last = [], 1.0, 1.0, length
        for (place, word), (c0, t0) in zip(reversed(hits), reversed(ahead)):
            a, b, c, d = self.gaps[min(last - place - 1, _FAR)]
            clean, toxic = a * clean + b * toxic, c * clean + d * toxic
            found.append(t0 * toxic / (c0 * clean + t0 * toxic))
            toxic *= self.odds[word]
            clean, toxic = self.m00 * clean + self.m01 * toxic, self.m10 * clean + self.m11 * toxic
            total = clean + toxic
            clean, toxic, last = clean / total, toxic / total, place
        return found[::-1]

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Expected number of toxic words, and (start, end, probability) of the likely ones."""
        if not text:
            return 0.0, []
        lower = text.lower()
        words = _WORD.findall(lower)
        hits = [(i, n) for i, n in enumerate(map(self.words.__getitem__, words)) if n >= 0]
        if not hits:
            return 0.0, []
        odds = self.marginals(hits, len(words))
        likely = {place: p for (place, _), p in zip(hits, odds) if p >= 0.5}
        # lower-casing can change a text's length: then the words are found again in the text as it is
        places = _WORD.finditer(text if len(text) != len(lower) else lower) if likely else ()
        spans = [(m.start(), m.end(), likely[i]) for i, m in enumerate(places) if i in likely]
        return sum(odds), spans

    def score(self, expected: float) -> float:
        """Probability that a document with so many expected toxic words is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.offset + self.slope * math.log1p(9 * expected)))))


def fit_chain(windows: np.ndarray, toxic: np.ndarray, counts: np.ndarray, words: int,
              rounds: int = 150, decay: float = 0.01) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and tag-change weights of greatest likelihood, by gradient ascent.

    ``windows`` holds word numbers from 1 (0: no typical word, -1: past the end),
    ``toxic`` the right tags and ``counts`` how often each row occurs.
    """
    rows, steps = windows.shape
    there = windows >= 0
    at = np.where(windows > 0, windows, 0)
    tags, each = toxic.astype(int), counts[:, None] / counts.sum()
    real_moves = np.zeros((2, 2))
    both = there[:, 1:] & there[:, :-1]
    np.add.at(real_moves, (tags[:, :-1][both], tags[:, 1:][both]), np.broadcast_to(each, both.shape)[both])
    theta = np.zeros(words + 1 + 4)  # theta[0] is the bias
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        unary = np.where(there, theta[at] * (at > 0) + theta[0], 0.0)
        moves = theta[-4:].reshape(2, 2)
        push = np.exp(moves)
        alpha, beta = np.empty((steps, rows, 2)), np.ones((steps, rows, 2))
        lift = np.stack([np.ones_like(unary), np.exp(unary)], axis=2)
        alpha[0] = lift[:, 0] / lift[:, 0].sum(1, keepdims=True)
        for i in range(1, steps):
            step = (alpha[i - 1] @ push) * lift[:, i]
            alpha[i] = np.where(there[:, i, None], step / step.sum(1, keepdims=True), alpha[i - 1])
        for i in range(steps - 2, -1, -1):
            step = (beta[i + 1] * lift[:, i + 1]) @ push.T
            beta[i] = np.where(there[:, i + 1, None], step / step.sum(1, keepdims=True), 1.0)
        tagged = alpha * beta
        tagged = (tagged / tagged.sum(2, keepdims=True))[:, :, 1].T
        gap = (tags - tagged) * there * each
        gradient = np.zeros_like(theta)
        gradient[:words + 1] = np.bincount(at.ravel(), gap.ravel(), words + 1)
        gradient[0] = gap.sum()
        pair = alpha[:-1, :, :, None] * push * (beta[1:] * lift.transpose(1, 0, 2)[1:])[:, :, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        gradient[-4:] = (real_moves - (pair * (both * each).T[:, :, None, None]).sum((0, 1))).ravel()
        gradient -= decay * theta / counts.sum()
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        theta += 0.2 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-9)
    return theta[1:words + 1], float(theta[0]), theta[-4:].reshape(2, 2)


def _one_of_each_text(known: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Of documents with the same text and label, the one with the smallest id.

    The ids that stay are sent to every executor, so that no text is shuffled.
    """
    firsts = written(known.groupBy(F.sha2(text_col, 256).alias("digest"), label_col).agg(F.min(id_col).alias(id_col))
                     .select(id_col, label_col), "labelled-ids")
    return known.join(F.broadcast(firsts), [id_col, label_col], "left_semi")


def _typical_words(known: DataFrame, text_col: str, label_col: str) -> list[str]:
    """Forms that toxic documents hold far more often than others, the surest first."""
    classes = dict(known.groupBy(label_col).count().collect())
    bad, good = classes.get(1, 0), classes.get(0, 0)
    if not bad or not good:
        return []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            words = list(held[0].keys() | held[1].keys())
            toxic = [held[1][w] for w in words]
            batch = pa.record_batch([pa.array(words, pa.string()), pa.array(toxic, pa.int64()),
                                     pa.array([n + held[0][w] for w, n in zip(words, toxic)], pa.int64())],
                                    names=["word", "bad", "all"])
            held[0].clear()
            held[1].clear()
            return batch

        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                labels = batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                for label, text in zip(labels, texts.to_pylist()):
                    held[label].update({f for w in set(_WORD.findall((text or "").lower())) for f in forms(w)})
                    if len(held[0]) + len(held[1]) > HELD_FORMS:
                        yield counted()
        yield counted()

    counts = (known.select(F.col(label_col).cast("int"), text_col).mapInArrow(count, "word string, bad bigint, all bigint")
              .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all")).where("bad > 0"))
    expected = F.col("all") * F.lit(bad / (bad + good))
    rest = F.col("all") - F.col("bad")
    ratio = 2 * (F.col("bad") * F.log(F.col("bad") / expected)
                 + F.when(rest > 0, rest * F.log(rest / (F.col("all") - expected))).otherwise(0))
    surely = (9 + bad / (bad + good)) / 10  # nine tenths of the way from the share of toxic documents to all
    typical = counts.where(F.col("bad") >= surely * F.col("all")).withColumn("ratio", ratio).where(
        F.col("ratio") >= LEAST_RATIO)
    return [r.word for r in typical.orderBy(F.desc("ratio"), "word").collect()]


def learn_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Choose the words from all labelled documents, and fit their weights on a sample.

    The sample has about ``sample_docs`` whole documents of each class (label 0 or 1).
    Copies of a text count once; rows without an id or with other labels don't.  Without
    documents of both classes the model finds nothing.  The ids of all labelled documents
    must fit in memory: of a very large set, give a draw such as ``LABELLED_DOCS`` of each class.
    """
    known = labelled.where(F.col(label_col).isin(0, 1)).select(id_col, text_col, label_col)
    single = _one_of_each_text(known, id_col, text_col, label_col)
    typical = _typical_words(single, text_col, label_col)
    words = WordNumbers(typical)
    if not typical:
        return ToxicityModel(words, np.zeros(0), -10.0, np.zeros((2, 2)), offset=-3.0)

    sample = written(bounded_sample(single, id_col, label_col, sample_docs), "labelled-sample")

    def cut(texts: list[str | None]) -> list[list[bytes]]:
        out = []
        for text in texts:
            ids = np.array([words[w] + 1 for w in _WORD.findall((text or "").lower())], np.int32)
            ids = np.pad(ids, (0, -len(ids) % WINDOW), constant_values=-1).reshape(-1, WINDOW)
            out.append([row.tobytes() for row in ids])
        return out

    # nearly all windows are alike, having no typical word: one row stands for them
    windows = (sample.select(label_col, F.explode(text_function("array<binary>", cut)(F.col(text_col))).alias("window"))
               .groupBy(label_col, "window").count().toPandas())
    ids = np.array([np.frombuffer(w, np.int32) for w in windows["window"]]).astype(np.int64)
    toxic = (ids > 0) & (windows[label_col].to_numpy() == 1)[:, None]
    often = windows["count"].to_numpy(float)
    seen = np.bincount(np.maximum(ids, 0).ravel(), np.repeat(often, WINDOW), len(typical) + 1)
    # number of each word's weight: the rare ones, all typical of toxic documents as well, have the last
    rare = seen < LEAST_FITTED
    rare[0] = False
    shared = np.where(rare, len(typical) + 1, np.arange(len(typical) + 1))
    weights, bias, moves = fit_chain(np.where(ids > 0, shared[np.maximum(ids, 0)], ids), toxic, often, len(typical) + 1)
    if rare.any() and not seen[rare].any() and not rare[1:].all():
        weights[-1] = np.median(weights[:-1][~rare[1:]])
    model = ToxicityModel(words, weights[shared[1:] - 1], bias, moves)

    expected = text_function("double", lambda texts: [model.evidence(t)[0] for t in texts])
    seen = sample.select(label_col, expected(F.col(text_col)).alias("expected")).toPandas()
    x, y = np.log1p(9 * seen["expected"].to_numpy()), seen[label_col].to_numpy(float)
    weight = 1 / len(y)
    a = b = 0.0
    for _ in range(50):  # Newton steps of a logistic regression, lightly held back
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        g0, g1 = (weight * (y - p)).sum() - 1e-4 * a, (weight * (y - p) * x).sum() - 1e-4 * b
        v = weight * p * (1 - p)
        h00, h01, h11 = v.sum() + 1e-4, (v * x).sum(), (v * x * x).sum() + 1e-4
        det = h00 * h11 - h01 * h01
        a, b = a + np.clip((h11 * g0 - h01 * g1) / det, -2, 2), b + np.clip((h00 * g1 - h01 * g0) / det, -2, 2)
    model.offset, model.slope = float(a), float(b)
    return model


def score_toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A struct of ``score`` and ``spans`` (start, end, probability; in characters) for a text column.

    Null and empty texts have no span and the score of a text without toxic words.
    """
    shared = spark.sparkContext.broadcast(model)

    def rows(texts: list[str | None]) -> list[tuple]:
        out = []
        for text in texts:
            expected, spans = shared.value.evidence(text)
            out.append((shared.value.score(expected), spans))
        return out

    return text_function("struct<score: double, spans: array<struct<start: int, end: int, p: double>>>", rows)(text)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    hidden = held_out(parts=5, part=0)
    known = labels.where(F.col("toxic").isin(0, 1) & ~hidden).select("doc_id", "toxic")
    drawn = bounded_sample(known, "doc_id", "toxic", LABELLED_DOCS)  # two classes, so a few MB at most
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    return (docs.select("doc_id", hidden.alias("held_out"), score_toxicity(spark, model, F.col("text")).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.spans"))
