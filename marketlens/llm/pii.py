"""Personal data found by patterns and by a semi-Markov conditional random field.

Patterns find the regular cases: e-mail and IP addresses, payment cards with a
valid check digit and international phone numbers.  The random field reads the
surroundings of every digit and @ sign and chooses there the segmentation of the
highest score: each candidate segment is scored as a whole (its shape, its length,
its checks, the word before it) together with its kind, and dynamic programming
over segments of bounded length picks boundaries and kinds jointly.  It learns
from the patterns' own finds in a sample, and from the same finds with their
regular marks taken away, so it also knows national phone numbers or addresses
with an unusual sign.  Its segments are added where no pattern has matched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_corpus, text_function

KINDS = ("email", "ip", "card", "phone")
#: Tasks that the regions of one kind are dealt to when a sample is drawn.
SHARES = 64
#: Regions that the weights are learned from: of each kind of personal data, and of those without any.
SAMPLE_REGIONS, SAMPLE_OTHERS = 300, 1500
#: Regions of each kind that one text can give to the sample, and characters of a longer region that are used.
FROM_ONE_TEXT, LONGEST_EXAMPLE = 5, 600
#: Most atoms (runs of letters or digits, single other signs) of one segment.
LONGEST = 32
#: Least number of characters read on either side of a digit or @ sign; reading goes on to the next white space.
AROUND = 24
#: How much better than "no personal data" a segmentation has to be for each added segment.
MARGIN = 2.0

_SIGN = re.compile(r"[0-9@]")
_TO_BLANK = re.compile(r"\S*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a number is read from its first digit on, so long digit runs take linear time
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_CUES = re.compile(r"(?i)(mail|contact|write)|(ip|host|server|addr)|(card|visa|pay)|(tel|phone|call|mobil|fax)")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every regular case, leftmost first and without overlap within a kind."""
    found, low, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, low := match.end()))
        at = text.find("@", max(at + 1, low))
    if "." in text:
        found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and @ signs, from white space to white space."""
    out: list[list[int]] = []
    for m in _SIGN.finditer(text):
        low = out[-1][1] if out else 0
        if m.start() < low - AROUND // 2 or out and low == len(text):
            continue
        start, end = max(low, m.start() - AROUND), _TO_BLANK.match(text, min(len(text), max(low, m.end() + AROUND))).end()
        while start > low and not text[start - 1].isspace():
            start -= 1
        if out and start <= low:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def segment_features(segment: str, before: str, after: str) -> tuple[int, ...]:
    """Numbers of the features that hold for a whole candidate segment; see ``FEATURES``."""
    digits = [p for p in re.split(r"[^0-9]+", segment) if p]
    count = sum(map(len, digits))
    signs = {c for c in segment if not c.isalnum()}
    letters = any(c.isalpha() for c in segment)
    name, at, domain = segment.partition("@")
    four = len(digits) == 4 and not letters and signs == {"."}
    cue = _CUES.search(before)
    held = (
        True,
        bool(at and name and "@" not in domain and re.fullmatch(r"[\w-]+(\.[\w-]+)+", domain)),
        bool(at) and not signs - set("@._%+-"),
        four, four and all(len(d) <= 3 and int(d) <= 255 for d in digits),
        letters and not at,
        12 <= count <= 19 and not letters, 12 <= count <= 19 and not letters and luhn("".join(digits)),
        9 <= count <= 15 and not letters, count < 9 and not at and not four, count > 19,
        segment[0] == "+", segment[0] == "(", bool(signs & set("()")), "-" in signs, " " in signs,
        len(digits) == 1, len(digits) in (3, 4) and 9 <= count <= 12 and signs <= set("+() -."),
        bool(signs - set("@._%+-() ")),
        bool(after[:1].isalnum() or before[-1:].isalnum()),
        before[-1:] == "+" or before[-1:] == "(", before[-2:-1].isdigit() and before[-1:] in " .-",
        after[1:2].isdigit() and after[:1] in (" ", ".", "-"),
        bool(cue and cue[1]), bool(cue and cue[2]), bool(cue and cue[3]), bool(cue and cue[4]),
    )
    return tuple(i for i, h in enumerate(held) if h)


FEATURES = 27


def candidates(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int, tuple[int, ...]]]]:
    """Atoms of a region, and its segments: first atom, end atom, start, end, features.

    A segment begins and ends with a letter, digit, + or opening bracket and holds a
    digit or @ sign; one with blanks inside has no letter (words aren't joined).
    """
    atoms = [(m.start(), m.end()) for m in _ATOM.finditer(text, start, end)]
    found = []
    for i, (a, _) in enumerate(atoms):
        first = text[a]
        if not (first.isalnum() or first in "+("):
            continue
        letters = blanks = sign = False
        for j in range(i, min(i + LONGEST, len(atoms))):
            b, c = atoms[j]
            letters |= text[b].isalpha()
            blanks |= text[b].isspace()
            sign |= text[b] == "@" or text[b].isdigit()
            if text[b] == "\n" or letters and blanks:
                break
            if sign and text[c - 1].isalnum():
                segment = text[a:c]
                if letters and "@" not in segment:
                    continue
                found.append((i, j + 1, a, c, segment_features(segment, text[max(0, a - 16):a], text[c:c + 2])))
    return len(atoms), found


class SegmentField:
    """Weights of every feature for every kind; the score of what is outside segments is 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.known: dict[tuple[int, ...], tuple[float, int]] = {}

    def best(self, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
        """The segmentation of a region with the highest score."""
        size, segments = candidates(text, start, end)
        ending: dict[int, list[tuple[float, int, int, int, int]]] = {}
        for i, j, a, b, held in segments:
            found = self.known.get(held)
            if found is None:
                scores = self.weights[:, list(held)].sum(1)
                found = self.known[held] = (float(scores.max()) - MARGIN, int(scores.argmax()))
            if found[0] > 0:
                ending.setdefault(j, []).append((found[0], i, found[1], a, b))
        if not ending:
            return []
        value, chosen = [0.0] * (size + 1), [None] * (size + 1)
        for j in range(1, size + 1):
            value[j] = value[j - 1]
            for score, i, kind, a, b in ending.get(j, ()):
                if value[i] + score > value[j]:
                    value[j], chosen[j] = value[i] + score, (i, kind, a, b)
        out, j = [], size
        while j > 0:
            if chosen[j] is None:
                j -= 1
            else:
                j, kind, a, b = chosen[j]
                out.append((KINDS[kind], a, b))
        return out[::-1]

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """All personal data of a text: (kind, start, end, whether a pattern found it)."""
        if not text or not _SIGN.search(text):
            return []
        base = pattern_spans(text)
        merged: list[list[int]] = []  # what the patterns cover, in order and without overlap
        for _, a, b in sorted(base, key=lambda s: s[1]):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        starts = [a for a, _ in merged]

        def free(a: int, b: int) -> bool:
            i = bisect_left(starts, b)
            return not i or merged[i - 1][1] <= a

        added = [(k, a, b) for start, end in regions(text) for k, a, b in self.best(text, start, end) if free(a, b)]
        both = [(*s, True) for s in base] + [(*s, False) for s in added]
        return sorted(both, key=lambda s: (s[1], KINDS.index(s[0])))


def fit_field(examples: list[tuple[int, list, list[tuple[int, int, int]]]], rounds: int = 12,
              rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Weights of greatest likelihood by stochastic gradient ascent.

    An example is a region's number of atoms, its candidate segments and the
    right ones as (kind, first atom, end atom).  Sums over all segmentations come
    from forward and backward passes over the segments.
    """
    weights = np.zeros((len(KINDS), FEATURES))
    rows = []
    for size, segments, right in examples:
        held = np.zeros((len(segments), FEATURES))
        for row, s in zip(held, segments):
            row[list(s[4])] = 1
        spot = {(s[0], s[1]): n for n, s in enumerate(segments)}
        rows.append((size, [(s[0], s[1]) for s in segments], held,
                     [(k, spot[i, j]) for k, i, j in right if (i, j) in spot]))
    for turn in range(rounds):
        for size, places, held, right in rows:
            if not places:
                continue
            scores = np.clip(held @ weights.T, -40, 40)
            total = np.logaddexp.reduce(scores, axis=1)
            ahead, back = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
            ahead[0] = back[size] = 0
            ending, starting = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
            for n, (i, j) in enumerate(places):
                ending[j].append((i, n))
                starting[i].append((j, n))
            for j in range(1, size + 1):
                ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + total[n] for i, n in ending[j])])
            for i in range(size - 1, -1, -1):
                back[i] = np.logaddexp.reduce([back[i + 1], *(total[n] + back[j] for j, n in starting[i])])
            outer = np.array([ahead[i] + back[j] for i, j in places]) - ahead[size]
            expected = np.exp(np.minimum(scores + outer[:, None], 0))
            for kind, n in right:
                expected[n, kind] -= 1
            weights -= rate / (1 + turn) * (expected.T @ held + decay * weights)
    return weights


def _examples(texts: list[str]) -> list[tuple[int, list, list[tuple[int, int, int]]]]:
    """Training regions from the patterns' finds, and from these without their regular marks."""
    out = []

    def add(text: str, start: int, end: int, spans: list[tuple[str, int, int]]) -> None:
        size, segments = candidates(text, start, end)
        place = {(s[2], s[3]): s[:2] for s in segments}
        right, last = [], -1
        for kind, a, b in spans:
            if (a, b) in place and place[a, b][0] >= last:
                right.append((KINDS.index(kind), *place[a, b]))
                last = place[a, b][1]
        out.append((size, segments, right))

    for text in texts:
        found = pattern_spans(text)
        for start, end in regions(text):
            inside = [s for s in found if start <= s[1] and s[2] <= end]
            add(text, start, end, inside)
            for kind, a, b in inside:
                if kind == "phone" and len(inside) == 1 and (m := re.match(r"\+[0-9]{1,3}[ .-]+(?=[(0-9])", text[a:b])):
                    short = text[start:a] + text[a + m.end():end]  # the same number as written within its country
                    add(short, 0, len(short), [("phone", a - start, b - start - m.end())])
    return out


def example_regions(text: str | None) -> list[tuple[str, str]]:
    """Surroundings of digits and @ signs with the kind that a pattern finds there, or an empty kind.

    Of each kind a few are taken, spread over the whole text.
    """
    if not text or not _SIGN.search(text):
        return []
    found = pattern_spans(text)
    starts = [s[1] for s in found]
    places: dict[str, list[tuple[int, int]]] = {}
    for start, end in regions(text):
        inside = found[bisect_left(starts, start):bisect_left(starts, end)]
        for kind, a, b in inside or [("", start, start)]:
            if end - start > LONGEST_EXAMPLE:
                around = max(0, LONGEST_EXAMPLE - (b - a)) // 2
                place = max(start, a - around), min(end, b + around)
            else:
                place = start, end
            if places.setdefault(kind, [])[-1:] != [place]:
                places[kind].append(place)
    return [(kind, text[max(0, a - 20):b + 20]) for kind, all_of_it in places.items()
            for a, b in all_of_it[::-(-len(all_of_it) // FROM_ONE_TEXT)]]


def learn_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SegmentField:
    """Fit the weights on a bounded sample of each kind of personal data, drawn from all texts.

    So a kind that is rare in the corpus is learned as well.  Without any digit or @
    sign in the texts nothing is ever added to what the patterns find.
    """
    near = text_function("array<struct<kind: string, region: string>>", lambda texts: [example_regions(t) for t in texts])
    found = docs.select(id_col, F.explode(near(F.col(text_col))).alias("x")).select(id_col, "x.kind", "x.region")
    # a kind may have a third of all regions: each share of it names its first, the last choice is among those
    drawn, order = found.withColumn("order", F.xxhash64(F.lit("sample"), id_col, "region")), ("order", "region")
    for keys in (("kind", F.pmod("order", F.lit(SHARES))), ("kind",)):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        drawn = drawn.withColumn("place", place).where(F.col("place") <= SAMPLE_OTHERS)
    rows = drawn.where((F.col("kind") == "") | (F.col("place") <= SAMPLE_REGIONS)).select("region").distinct().collect()
    if not rows:
        return SegmentField(np.zeros((len(KINDS), FEATURES)))
    texts = sorted((r.region for r in rows), key=lambda t: crc32(t.encode("utf-8", "replace")))
    return SegmentField(fit_field(_examples(texts)))


SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def find_personal_data(spark: SparkSession, field: SegmentField, text: Column) -> Column:
    """All spans of personal data in a text column, by start; offsets count characters.

    Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(field)
    return text_function(SPANS, lambda texts: [shared.value.spans(t) for t in texts])(text)


def redact(text: str | None, spans: list[tuple[str, int, int, bool]]) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, such as ``[email]``.

    All rows and columns stay; a column ``n_chars`` follows the new text.  Null texts
    stay null, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_field(docs, id_col, text_col))
    clean = text_function("string", lambda texts: [redact(t, shared.value.spans(t)) for t in texts])
    out = docs.withColumn(text_col, clean(F.col(text_col)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return out


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of the patterns' finds, and all spans."""
    docs = read_corpus(spark, data_dir, "documents")
    found = docs.select("doc_id", find_personal_data(spark, learn_field(docs), F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["by_pattern"])

    def shown(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("found")).alias("spans"))
