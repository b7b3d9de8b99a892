"""Near-duplicate documents by SimHash fingerprints, found through covering-code anchors.

Comparing all fingerprints with each other grows with the square of the corpus.
Instead every fingerprint has a *home*: the nearest codeword (anchor) of a
Hamming code over half of its bits.  The code covers the space with radius 1, so
a fingerprint that differs from another in at most ``t`` bits of that half lies
within ``1 + t`` of the other's home.  Each fingerprint therefore *visits* all
anchors within that distance and is compared only with those at home there.  Of
two fingerprints that differ in few bits, one half differs in about half as many,
which keeps the number of visits fixed (about 170 for a distance of 4).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import one_row_each, read_corpus, text_function, written
from marketlens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Bits of one block; a Hamming code of this length has 5 check bits and is perfect.
BLOCK_BITS = 31
#: Fingerprints at home that one comparison group holds; busier anchors are dealt over several groups.
GROUP_HOMES = 4096

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text; 0 for null and for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    every shingle of ``words`` words counts as often as it occurs.  A text with
    fewer words is one shingle.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a bigint; see :func:`simhash`."""
    return text_function("bigint", lambda texts: [simhash(t, words) for t in texts])(text)


def syndrome(bits: Column) -> Column:
    """0 for a codeword of the block's Hamming code, else 1 + the position to flip to reach one."""
    checks = [sum(1 << i for i in range(BLOCK_BITS) if (i + 1) >> j & 1) for j in range(5)]
    odd = [F.bit_count(bits.bitwiseAND(F.lit(mask))) % 2 * (1 << j) for j, mask in enumerate(checks)]
    return sum(odd[1:], odd[0]).cast("int")


def _visit_table(spark: SparkSession, reach: tuple[int, int]) -> DataFrame:
    """For either block and each syndrome, the bits to flip to reach the anchors in range.

    A few thousand rows, whatever the corpus: it depends on the distance alone.
    """
    rows = []
    for block, most in enumerate(reach):
        for weight in range(most + 1):
            for places in combinations(range(BLOCK_BITS), weight):
                found = 0
                for i in places:
                    found ^= i + 1
                rows.append((block, found, sum(1 << i for i in places)))
    return spark.createDataFrame(rows, "block int, syndrome int, flip bigint")


def _links(max_bits: int):
    """Arrow function: rows sorted by group, those at home first, become links of a spanning forest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, homes, parent, array = None, [], [], None

        def find(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for batch in batches:
            found: list[tuple[int, int]] = []
            for anchor, part, visits, bits in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, part) != group:
                    group, homes, parent, array = (anchor, part), [], [], None
                if not visits:
                    parent.append(len(homes))
                    homes.append(bits)
                    continue
                if len(homes) < 32:
                    near = [i for i, h in enumerate(homes) if ((h ^ bits) & 0xFFFFFFFFFFFFFFFF).bit_count() <= max_bits]
                else:
                    array = np.array(homes, dtype=np.int64) if array is None else array
                    near = np.flatnonzero(np.bitwise_count((array ^ bits).view(np.uint64)) <= max_bits).tolist()
                # one link for each set of homes that this visitor joins
                roots = {find(i): i for i in near}
                own = next((find(i) for i in near if homes[i] == bits), None)
                for root, i in roots.items():
                    if root != own:
                        found.append((bits, homes[i]))
                    parent[root] = next(iter(roots))
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return run


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` has one bigint column ``fp`` without repeats.  Not every near
    pair is returned: within a comparison group a spanning forest stands for
    them, so a cluster of n fingerprints gives about n links and not n².
    ``max_bits`` may be 0 to 6.
    """
    spark = fingerprints.sparkSession
    first = max_bits // 2
    reach = (1 + first, max(0, max_bits - first - 1) + 1)
    low = F.col("fp").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    high = F.shiftrightunsigned("fp", 64 - BLOCK_BITS)
    # each row becomes some 170 visits, so the rows are dealt out before and not merged into few tasks
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = (fingerprints.repartition(tasks, F.xxhash64("fp"))  # by fp alone it would be left out after a grouping
              .select("fp", F.explode(F.array(F.struct(F.lit(0).alias("block"), low.alias("bits")),
                                              F.struct(F.lit(1).alias("block"), high.alias("bits")))).alias("b"))
              .select("fp", "b.block", "b.bits").withColumn("syndrome", syndrome(F.col("bits"))))

    def anchor(flip: Column) -> Column:
        return (F.col("bits").bitwiseXOR(flip) * 2 + F.col("block")).alias("anchor")

    home_flip = F.when(F.col("syndrome") == 0, F.lit(0).cast("bigint")).otherwise(
        F.expr("shiftleft(1L, syndrome - 1)"))
    homes = blocks.select("fp", anchor(home_flip))
    busy = (homes.groupBy("anchor").count()
            .select("anchor", F.ceil(F.col("count") / GROUP_HOMES).cast("int").alias("parts")))
    visits = (blocks.join(F.broadcast(_visit_table(spark, reach)), ["block", "syndrome"])
              .select("fp", anchor(F.col("flip"))))
    # a busy anchor's homes and visitors are both dealt out, and every share meets every other
    own, other = F.pmod(F.xxhash64("fp"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    visitors = (visits.join(busy.hint("shuffle_hash"), "anchor").select("anchor", "fp", "parts", own.alias("own"), other.alias("other"))
                .select("anchor", (F.col("other") * F.col("parts") + F.col("own")).alias("part"), F.lit(True).alias("visits"), "fp"))
    hosts = (homes.join(busy, "anchor").select("anchor", "fp", "parts", own.alias("own"), other.alias("other"))
             .select("anchor", (F.col("own") * F.col("parts") + F.col("other")).alias("part"), F.lit(False).alias("visits"), "fp"))
    return (visitors.union(hosts).repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part", "visits")
            .mapInArrow(_links(max_bits), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its id, ``fp`` (bigint), ``component_id`` and ``root``.

    ``component_id`` is the smallest id that can be reached over fingerprints at
    most ``max_bits`` bits apart.  Null, empty and blank texts share fingerprint 0
    and are linked like any other.  Repeated ids stay separate rows.  A group whose
    ids are all null has a null ``component_id``; ``root``, one of its fingerprints,
    names every group.  An empty table gives an empty result.  Other columns are
    ignored.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fp")),
                     "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(classes.select("fp"), max_bits))
    members = (classes.join(roots, classes["fp"] == roots["node"], "left")
               .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    members = written(members, "members")
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(lowest, "root").select("fp", "component_id", "root")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns kept.

    Exactly one row of a group stays, also where ids are null or repeated.
    """
    members = near_duplicate_groups(docs, id_col, text_col, words, max_bits).select(
        F.col(id_col).alias("id"), F.col("component_id").alias("keep_id"), F.col("fp").alias("key"),
        F.col("root").alias("group"))
    return one_row_each(docs, members, id_col, fingerprint(F.col(text_col), words))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
