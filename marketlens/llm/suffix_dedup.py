"""Passages that repeat across documents, found with suffix arrays and cut out.

A passage of ``LENGTH`` bytes goes when it also starts in an earlier document.  Its
*seed* is the run of ``SEED`` bytes inside it with the least hash.  Equal passages have
equal seeds at the same place, so only the surroundings of equal seeds meet in a task.
There one suffix array holds the different surroundings of many seeds: equal passages
stand side by side in it.

The suffix array is built in linear time by grouping.  All suffixes with one Lyndon
prefix (the longest prefix that is smaller than all its own suffixes) form a group.
Groups are handled from the greatest down: each suffix points to the nearest smaller
one before it, whose own prefix grows by this group's.  A second pass, from the least
suffix up, puts every group's suffixes in order; nothing is renamed or sorted again.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_corpus, text_slices, written

#: Bytes of a passage and of its seed.
LENGTH, SEED = 50, 24
#: Seeds that a passage can have.
SEEDS = LENGTH - SEED + 1
#: Bits of a filter of seeds or documents.  A fuller one lets more rows through, which costs time, never results.
FILTER_BITS = 1 << 28
#: A seed that occurs more often has its passages compared one by one, not in one task.
BUSY_SEED = 200_000
#: Different surroundings of seeds that are compared at a time (the arrays stay in the processor's cache).
ARRAY_SURROUNDINGS = 2000
#: Bytes of text that are hashed at a time.
BLOCK_BYTES = 1_000_000
#: Occurrences of seeds that a task holds until their suffix array is built.
TASK_ROWS = 200_000

_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order.

    ``text`` is one or more strings, each closed by a -1, the least symbol; suffixes that
    are equal up to there stand in the order of their strings.
    """
    n = len(text)
    symbols = np.array(text, np.int64)
    by_symbol = np.argsort(symbols, kind="stable")
    heads = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-2))
    sizes = np.diff(heads, append=n)
    labels = np.empty(n, np.int64)
    labels[by_symbol] = np.repeat(heads, sizes)
    places = np.empty(n, np.int64)
    places[by_symbol] = np.arange(n)
    # a group is a stretch of ``order``; its start is its label
    order, label, place = by_symbol.tolist(), labels.tolist(), places.tolist()
    size = [0] * n
    for head, count in zip(heads.tolist(), sizes.tolist()):
        size[head] = count
    ends = size[0]  # the closing symbols are the first group
    smaller = list(range(-1, n - 1))

    high = n
    while high > ends:
        low = label[order[high - 1]]
        if high - low == 1:  # most groups hold one suffix, and then one parent moves at most
            i = order[low]
            j = i - 1
            while label[j] >= low:
                j = smaller[j]
            smaller[i], high = j, low
            group = label[j]
            if group >= ends and size[group] > 1:
                size[group] = rest = size[group] - 1
                to, at = group + rest, place[j]
                other = order[to]
                order[at], place[other], order[to], place[j] = other, at, j, to
                label[j], size[to] = to, 1
            continue
        parents = []
        for i in order[low:high]:
            j = smaller[i]
            while label[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if label[j] >= ends:
                parents.append(j)
        high = low
        while parents:
            # those with this group's prefix once more move behind the rest of their group
            grown: dict[int, list[int]] = {}
            again: list[int] = []
            once = set()
            for p in parents:
                if p in once:
                    again.append(p)
                else:
                    once.add(p)
                    grown.setdefault(label[p], []).append(p)
            for group, moved in grown.items():
                rest = size[group] - len(moved)
                if not rest:
                    continue
                size[group], head, to = rest, group + rest, group + rest + len(moved)
                size[head] = len(moved)
                for p in moved:
                    to -= 1
                    other, at = order[to], place[p]
                    order[at], place[other] = other, at
                    order[to], place[p] = p, to
                    label[p] = head
            parents = again

    last = -1
    for i in range(ends):
        smaller[order[i]], last = last, order[i]
    ranked, free = order[:ends] + [0] * (n - ends), list(range(n))
    for i in ranked:  # grows ahead of the loop: a suffix is greater than the one that ends its prefix
        j, stop = i - 1, smaller[i]
        while j != stop:
            group = label[j]
            ranked[free[group]] = j
            free[group] += 1
            j = smaller[j]
    return ranked


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64, for every place in a block."""
    n, back = BLOCK_BYTES + LENGTH, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.array([1] + [b] * (n - 1), np.uint64)) for b in (_BASE, back))


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def passage_seeds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the seed bytes from every position, and of the seed of the passage from every position.

    ``data`` holds documents that end at ``ends``; a passage that would cross one has 0.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    power, back = (p[:len(data)] for p in _powers())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power, dtype=np.uint64)])
    hashes = (sums[SEED:] - sums[:-SEED]) * back[:len(data) - SEED + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    least = _sliding(hashes, SEEDS, np.minimum)
    crosses = np.zeros(len(least) + 1, np.int64)
    np.add.at(crosses, np.clip(ends - LENGTH + 1, 0, len(least)), 1)
    np.add.at(crosses, np.clip(ends, 0, len(least)), -1)
    # a document shorter than a passage starts after the stretch that its predecessor closes: the sums overlap
    least[np.cumsum(crosses)[:-1] > 0] = 0
    return hashes, least


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(order, row key, start, end, place in its text, data, seed hashes, passage seeds) of runs of documents.

    A longer document comes in parts of ``BLOCK_BYTES``, which share the bytes of a passage less one.
    """
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(2), BLOCK_BYTES):
            order, key = (batch.column(c).slice(at, len(texts)).to_numpy() for c in (0, 1))
            at += len(texts)
            data = b"".join(t.as_buffer() for t in texts.cast(pa.binary()))
            ends = np.cumsum(pc.binary_length(texts.cast(pa.binary())).to_numpy())
            if len(texts) > 1:
                hashes, least = passage_seeds(np.frombuffer(data, np.uint8), ends)
                starts = np.concatenate([[0], ends[:-1]])
                yield order, key, starts, ends, starts, data, hashes, least
                continue
            for begin in range(0, len(data), BLOCK_BYTES):
                part = data[begin:begin + BLOCK_BYTES + LENGTH - 1]
                end = np.array([len(part)])
                yield order, key, np.array([0]), end, np.array([-begin]), part, *passage_seeds(np.frombuffer(part, np.uint8), end)


def _chosen(hashes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Positions that are the seed of a passage around them."""
    edge = np.zeros(SEEDS - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), SEEDS, np.maximum) == hashes) if len(least) else (
        np.zeros(0, np.int64))


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for order, _, _, ends, _, _, hashes, least in _blocks(batches):
        at = _chosen(hashes, least)
        yield pa.record_batch([pa.array(hashes[at].view(np.int64)), pa.array(order[np.searchsorted(ends, at, "right")])],
                              names=["seed", "order"])


class Filter:
    """A fixed-size set of 64-bit hashes that may hold a few more than were put in."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, hashes: DataFrame) -> Filter:
        """Filter of a bigint column; two bits of one word stand for a hash."""
        hashes = hashes.toDF("hash")
        bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(63)).cast("int")) for shift in (0, 6)]
        word = F.shiftrightunsigned("hash", 12).bitwiseAND(F.lit(FILTER_BITS // 64 - 1))
        found = hashes.groupBy(word.alias("word")).agg(F.bit_or(bits[0].bitwiseOR(bits[1])).alias("bits")).toArrow()
        words = np.zeros(FILTER_BITS // 64, np.int64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        one, last = np.uint64(1), np.uint64(63)
        bits = one << (hashes & last) | one << (hashes >> np.uint64(6) & last)
        return self.words[hashes >> np.uint64(12) & np.uint64(len(self.words) - 1)] & bits == bits


def _surroundings(shared, busy):
    """Arrow function: every shared seed with the bytes that its passages can reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for order, key, starts, ends, places, data, hashes, least in _blocks(batches):
            at = _chosen(hashes, least)
            at = at[shared.value.holds(hashes[at])]
            if busy:
                at = at[~busy.value.holds(hashes[at])]
            doc = np.searchsorted(ends, at, "right")
            first, last = np.maximum(starts[doc], at - SEEDS + 1), np.minimum(ends[doc], at + LENGTH)
            around = [data[a:b] for a, b in zip(first.tolist(), last.tolist())]
            yield pa.record_batch([pa.array(hashes[at].view(np.int64)), pa.array(around, pa.binary()), pa.array(at - first),
                                   pa.array(order[doc]), pa.array(key[doc]), pa.array(at - places[doc])],
                                  names=["seed", "around", "left", "order", "key", "at"])

    return run


def _busy_passages(busy):
    """Arrow function: every passage whose seed is a busy one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for order, key, _, ends, places, data, _, least in _blocks(batches):
            at = np.flatnonzero((least != 0) & busy.value.holds(least))
            doc = np.searchsorted(ends, at, "right")
            passages = [data[a:a + LENGTH] for a in at.tolist()]
            yield pa.record_batch([pa.array(passages, pa.binary()), pa.array(order[doc]), pa.array(key[doc]),
                                   pa.array(at - places[doc])], names=["passage", "order", "key", "start"])

    return run


def _most_in_common(parts: list[bytes], seeds: list[int]) -> list[int]:
    """Per part the most leading bytes that it has in common with another part of its seed."""
    size = SEEDS - 1
    numbers = [seed << 8 * size | int.from_bytes(part.ljust(size, b"\0")) for seed, part in zip(seeds, parts)]
    order = sorted(range(len(parts)), key=numbers.__getitem__)
    found = [0] * len(parts)
    for i, j in zip(order, order[1:]):  # the closest stand side by side
        alike = size - ((numbers[i] ^ numbers[j]).bit_length() + 7) // 8
        found[i], found[j] = max(found[i], alike), max(found[j], alike)
    return [min(n, len(part)) for n, part in zip(found, parts)]


def earliest_owners(surroundings: list[tuple[int, int, bytes]], first: np.ndarray) -> np.ndarray:
    """Per surroundings and distance to the seed, the least ``first`` of all that hold the same passage there.

    ``surroundings`` are different (seed, bytes before it, bytes) in the order of their
    seeds, and ``first`` the earliest document of each.  Where no passage fits, the
    greatest number stands.
    """
    before = np.arange(SEEDS)  # bytes of the passage before the seed

    def fitting(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (before <= left[:, None]) & (SEEDS - 1 - before <= right[:, None])

    left = np.array([s[1] for s in surroundings])
    fits = fitting(left, np.array([len(s[2]) for s in surroundings]) - left - SEED)
    none = np.iinfo(np.int64).max
    owners = np.where(fits, first[:, None], none)
    seeds = np.array([s[0] for s in surroundings])
    numbers = np.cumsum(np.diff(seeds, prepend=seeds[0]) != 0)
    mixed = np.flatnonzero(np.bincount(numbers)[numbers] > 1)  # the others are alike wherever they occur
    of_seed = numbers[mixed].tolist()

    # only what at least two surroundings of a seed have in common can hold a passage of both
    lefts = [surroundings[i][2][:surroundings[i][1]] for i in mixed.tolist()]
    rights = [surroundings[i][2][surroundings[i][1] + SEED:] for i in mixed.tolist()]
    shared: dict[tuple[int, bytes, bytes], int] = {}
    members = []  # (surroundings, their shared part)
    for i, number, x, y, m, n in zip(mixed.tolist(), of_seed, lefts, rights, _most_in_common([x[::-1] for x in lefts], of_seed),
                                     _most_in_common(rights, of_seed)):
        if m + n >= SEEDS - 1:
            members.append((i, shared.setdefault((number, x[len(x) - m:], y[:n]), len(shared))))
    if not members:
        return owners
    which, part = np.array(members).T
    earliest = np.full(len(shared), none)
    np.minimum.at(earliest, part, first[which])
    fits = fitting(np.array([len(x) for _, x, _ in shared]), np.array([len(y) for _, _, y in shared]))
    found = np.where(fits, earliest[:, None], none)

    parts_of_seed = Counter(number for number, _, _ in shared)
    text: list[int] = []
    middles, compared = [], []
    for k, (number, x, y) in enumerate(shared):
        if parts_of_seed[number] > 1:
            text += x
            middles.append(len(text))
            compared.append(k)
            text.append(256 + number)  # the seed's bytes are one symbol
            text += y
            text.append(-1)
    if text:
        # the part and the distance that each suffix stands for, where it holds a whole passage
        ranked, compared = np.array(suffix_array(text)), np.array(compared)
        of = np.searchsorted(middles, ranked)
        of[of == len(middles)] = 0
        distance = np.array(middles)[of] - ranked
        whole = (distance >= 0) & (distance < SEEDS)
        whole[whole] = fits[compared[of[whole]], distance[whole]]
        ranked, of, distance = ranked[whole], compared[of[whole]], distance[whole]
        passages = np.lib.stride_tricks.sliding_window_view(np.array(text, np.int32), SEEDS)[ranked]
        heads = np.flatnonzero(np.concatenate([[True], (passages[1:] != passages[:-1]).any(axis=1)]))
        least = np.minimum.reduceat(earliest[of], heads)
        found[of, distance] = np.repeat(least, np.diff(heads, append=len(ranked)))
    owners[which] = np.minimum(owners[which], found[part])
    return owners


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by seed become the stretches (order, key, start, end) that an earlier document holds."""
    known: dict[tuple[int, int, bytes], int] = {}
    first: list[int] = []
    rows: list[tuple[int, int, int, int]] = []
    last = None

    def found() -> pa.RecordBatch:
        columns = [[], [], [], []]
        if rows:
            owners = earliest_owners(list(known), np.array(first))
            which, order, key, at = np.array(rows, np.int64).T
            gone = owners[which] < order[:, None]
            some = gone.any(axis=1)
            gone, at = gone[some], at[some]
            # the passages around one seed overlap, so they are one stretch
            nearest, farthest = gone.argmax(axis=1), SEEDS - 1 - gone[:, ::-1].argmax(axis=1)
            columns = [order[some], key[some], at - farthest, at - nearest + LENGTH]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["order", "key", "start", "end"])

    for batch in batches:
        for seed, around, left, order, key, at in zip(*(c.to_pylist() for c in batch.columns)):
            if seed != last and (len(known) > ARRAY_SURROUNDINGS or len(rows) > TASK_ROWS):
                yield found()
                known, first, rows = {}, [], []
            last = seed
            which = known.setdefault((seed, left, around), len(known))
            if which == len(first):
                first.append(order)
            elif order < first[which]:
                first[which] = order
            rows.append((which, order, key, at))
    yield found()


def repeated_stretches(rows: DataFrame) -> DataFrame:
    """(order, key, start, end) of bytes that an earlier document holds as part of a passage.

    ``rows`` has order, key and text.  Stretches of a document may overlap.
    """
    spark = rows.sparkSession
    seeds = written(rows.mapInArrow(_seed_rows, "seed bigint, order bigint").groupBy("seed")
                    .agg(F.min("order").alias("least"), F.max("order").alias("greatest"), F.count("*").alias("often"))
                    .where("least < greatest").select("seed", "often"), "shared-seeds")
    shared = spark.sparkContext.broadcast(Filter.of(seeds.select("seed")))
    often = seeds.where(F.col("often") > BUSY_SEED).select("seed")
    busy = None if often.isEmpty() else spark.sparkContext.broadcast(Filter.of(often))
    around = rows.mapInArrow(_surroundings(shared, busy), "seed bigint, around binary, left bigint, order bigint, "
                                                          "key bigint, at bigint")
    schema = "order bigint, key bigint, start bigint, end bigint"
    found = around.repartition("seed").sortWithinPartitions("seed").mapInArrow(_repeated, schema)
    if busy:
        passages = rows.mapInArrow(_busy_passages(busy), "passage binary, order bigint, key bigint, start bigint")
        # written first, so that the join can split or spare the shuffle of a passage that very many documents hold
        owners = written(passages.groupBy("passage").agg(F.min("order").alias("owner"), F.max("order").alias("last"))
                         .where("owner < last").select("passage", "owner"), "passage-owners")
        found = found.union(passages.join(owners, "passage").where("owner < order")
                            .select("order", "key", "start", (F.col("start") + LENGTH).alias("end")))
    return found


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Texts as bytes without the stretches, with the number of bytes and of stretches that went."""
    out = []
    for text, start, end in zip(texts.cast(pa.binary()), starts.to_pylist(), ends.to_pylist()):
        data = text.as_py()
        kept, at, spans, open_end = [], 0, [], -1
        for s, e in sorted(zip(start or (), end or ())):
            if s > open_end:
                spans.append([s, e])
            spans[-1][1] = open_end = max(spans[-1][1], e)
        for s, e in spans:
            kept.append(data[at:s])
            at = e
        kept.append(data[at:])
        out.append((b"".join(kept), len(data), [{"start": s, "end": e} for s, e in spans]))
    spans = pa.array([o[2] for o in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    return pa.StructArray.from_arrays([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.int64()),
                                       spans], names=["kept", "n_bytes", "spans"])


_cut.__annotations__ = {"texts": pa.Array, "starts": pa.Array, "ends": pa.Array, "return": pa.Array}


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of passages that also start in a document with a smaller id.

    One row per document: its id, ``kept`` (the remaining bytes; a cut may fall inside a
    character), ``n_bytes`` before the cut and ``spans``, the removed stretches of bytes.
    All passages are judged on the texts as they were.  A null text is empty; null ids
    come after all others; rows with equal ids take nothing from each other.  An empty
    table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1)).alias("order"),
                       F.xxhash64(text).alias("key"), text.alias("text"))
    stretches = written(repeated_stretches(rows), "repeated-stretches").groupBy("order", "key").agg(
        F.collect_set(F.struct("start", "end")).alias("s"))
    stretches = written(stretches.select("order", "key", F.col("s.start").alias("starts"), F.col("s.end").alias("ends")),
                        "stretches-by-document")
    # only texts that lose something are shuffled
    touched = spark.sparkContext.broadcast(Filter.of(stretches.select(F.xxhash64("order", "key"))))

    def loses(hashes: pa.Array) -> pa.Array:
        return pa.array(touched.value.holds(hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    loses.__annotations__ = {"hashes": pa.Array, "return": pa.Array}
    hit = F.arrow_udf(loses, returnType="boolean")(F.xxhash64("order", "key"))
    none = F.lit(None).cast("array<bigint>")
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1)).alias("order"),
                      F.xxhash64(text).alias("key"), text.alias("text")).withColumn("hit", hit)
    whole = own.where(~F.col("hit")).select("id", "text", none.alias("starts"), none.alias("ends"))
    parts = own.where("hit").join(stretches, ["order", "key"], "left").select("id", "text", "starts", "ends")
    cut: Column = F.arrow_udf(_cut, returnType="struct<kept: binary, n_bytes: bigint, spans: array<struct<start: bigint, "
                                               "end: bigint>>>").asNondeterministic()("text", "starts", "ends")
    return whole.union(parts).select(F.col("id").alias(id_col), cut.alias("c")).select(id_col, "c.*")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are gone."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return (remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))
