"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Tokens are compared by the bytes they stand for.  In every batch, an as-of merge keyed
by document finds for each token's start the token of the other side that covers it.
Of two tokens that overlap, one starts inside the other or both start together, so the
union of the two directions holds every overlap.  Where tokens of both sides end
together, the text falls into groups that correspond as a whole.

How often two ids are linked in the corpus is counted per block of documents first.
Blocks then ask for the totals of the id pairs they hold, so no link travels alone.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_corpus, text_slices, written
from marketlens.llm.packing import RANKS_FILE, ByteBpe

PIECES_FILE = "piece_bpe_32k.model"
#: Bytes of text whose links are counted together.
BLOCK_BYTES = 2_000_000
#: Ids of the second tokenizer take so many bits in the number of an id pair.
ID_BITS = 20

SCHEMA = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, groups string, "
          "links binary, pairs array<bigint>, linked array<bigint>")


class PlainByteBpe(ByteBpe):
    """The byte-level tokenizer without special tokens: their strings are ordinary text."""

    def __init__(self, ranks: bytes):
        super().__init__(ranks)
        self.bytes = [token for token, _ in sorted(((base64.b64decode(t), int(r)) for t, r in
                                                    map(bytes.split, ranks.splitlines())), key=lambda pair: pair[1])]

    def _plain(self, text: str) -> np.ndarray:
        return self.texts.encode_to_numpy(text, disallowed_special=())


class Side:
    """One tokenizer's view of a block: ids, byte ends and documents of all its tokens."""

    def __init__(self, token_bytes: list[bytes]):
        self.bytes = token_bytes
        self.sizes = np.array([len(t) for t in token_bytes])
        names = [str(i) for i in range(len(token_bytes))]
        self.inner = np.array([n + "," for n in names], object)
        self.numbers = np.array(names, object)

    def take(self, ids: list[np.ndarray]) -> None:
        self.counts = np.array([len(i) for i in ids])
        self.ids = np.concatenate(ids).astype(np.int64)
        self.docs = np.repeat(np.arange(len(ids)), self.counts)
        self.ends = np.cumsum(self.sizes[self.ids])
        self.starts = self.ends - self.sizes[self.ids]

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"doc": self.docs, "start": self.starts, name: np.arange(len(self.ids))})

    def named(self, last: np.ndarray, mark: str) -> np.ndarray:
        """Decimal ids, each with a comma, or with ``mark`` where a group ends."""
        names = self.inner[self.ids]
        names[last] = self.numbers[self.ids[last]] + mark
        return names


class Aligner:
    """Both tokenizers, from the content of their files."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.byte_bpe = PlainByteBpe(ranks)
        self.piece_bpe = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a, self.b = Side(self.byte_bpe.bytes), Side([self._piece(i) for i in range(len(self.piece_bpe))])

    def _piece(self, i: int) -> bytes:
        piece = self.piece_bpe.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.piece_bpe.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where a side doesn't give back a blank and the text."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        a, b = self.byte_bpe.encode(" " + text), np.array(self.piece_bpe.encode(text), np.int64)
        want = b" " + text.encode()
        same = all(b"".join(map(side.bytes.__getitem__, ids.tolist())) == want for side, ids in ((self.a, a), (self.b, b)))
        return (a, b) if same else (none, none)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens, one of each side, whose bytes overlap, in the order of the text."""
        a, b = self.a.frame("i"), self.b.frame("j")
        from_a = pd.merge_asof(a, b, on="start", by="doc")
        from_b = pd.merge_asof(b, a.assign(a_start=a["start"]), on="start", by="doc")
        from_b = from_b[from_b["a_start"] < from_b["start"]]  # equal starts are in the other direction already
        both = pd.concat([from_a[["i", "j"]], from_b[["i", "j"]]]).to_numpy(np.int64)
        both = both[np.argsort(both.sum(axis=1), kind="stable")]
        return both[:, 0], both[:, 1]

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Columns of the documents' rows, and the block's id pairs with their number of links."""
        a, b = self.a, self.b
        found = [self.tokens(t) for t in texts]
        a.take([f[0] for f in found])
        b.take([f[1] for f in found])
        i, j = self.overlaps()
        pairs, place, linked = np.unique(a.ids[i] << ID_BITS | b.ids[j], return_inverse=True, return_counts=True)
        place = place.astype("<u2" if len(pairs) <= 1 << 16 else "<u4")

        ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a.ends), np.searchsorted(ends, b.ends)
        written_out = np.empty(len(a.ids) + len(b.ids), object)
        written_out[np.arange(len(a.ids)) + np.searchsorted(b_group, a_group)] = a.named(np.isin(a.ends, ends), "|")
        written_out[np.arange(len(b.ids)) + np.searchsorted(a_group, b_group, "right")] = b.named(np.isin(b.ends, ends), ";")
        cuts = np.concatenate([[0], np.cumsum(a.counts + b.counts)]).tolist()
        names = written_out.tolist()
        groups = ["".join(names[s:e])[:-1] for s, e in zip(cuts, cuts[1:])]

        of_doc = a.docs[i]
        link_cuts = np.searchsorted(of_doc, np.arange(len(texts) + 1)).tolist()
        return {"n_a": a.counts, "n_b": b.counts, "groups": groups,
                "n_groups": np.bincount(a.docs[np.isin(a.ends, ends)], minlength=len(texts)),
                "links": [place[s:e].tobytes() for s, e in zip(link_cuts, link_cuts[1:])],
                "pairs": pairs, "linked": linked}


@functools.lru_cache(maxsize=1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def aligned_blocks(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                   with_groups: bool = False) -> DataFrame:
    """One row per document in ``SCHEMA``, written to the scratch folder.

    ``links`` are places in the id pairs of the document's block, which the block's
    first row holds in ``pairs`` with their number of links in ``linked``.
    """
    content = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(tokenizer_dir, name), "rb") as f:
            content.append(f.read())
    files = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), BLOCK_BYTES):
                n = len(texts)
                if not n:
                    continue
                found = aligner.align(texts.to_pylist())
                groups, rest = found["groups"], [None] * (n - 1)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                counts = [pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups")]
                yield pa.record_batch([
                    pa.array([block] * n, pa.int64()), batch.column(0).slice(at, n), *counts, pa.array(digests, pa.string()),
                    pa.array(groups if with_groups else [None] * n, pa.string()), pa.array(found["links"], pa.binary()),
                    pa.array([found["pairs"], *rest], pa.list_(pa.int64())),
                    pa.array([found["linked"], *rest], pa.list_(pa.int64()))],
                    names=[field.split()[0] for field in SCHEMA.split(", ")])
                at, block = at + n, block + 1

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return written(rows.mapInArrow(run, SCHEMA), "aligned-tokens")


def linked_ids(blocks: DataFrame) -> DataFrame:
    """Which ids stand for the same text: (a_id, b_id, count, is_best) of every id pair that is linked.

    ``count`` is the number of links in the corpus, ``is_best`` whether no other id of
    the first tokenizer is linked with ``b_id`` more often.
    """
    counted = (blocks.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "linked")).alias("p"))
               .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.linked").alias("count")))
    counts = written(counted.select(F.shiftright("pair", ID_BITS).alias("a_id"),
                                    F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b_id"), "count"), "linked-ids")
    best = counts.groupBy("b_id").agg(F.max("count").alias("most"))
    return counts.join(best, "b_id").select("a_id", "b_id", "count", (F.col("count") == F.col("most")).alias("is_best"))


def _summed(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Per document of a block its number of links, of best links, and the sum of their counts."""
    order = np.argsort(totals["place"].to_numpy())
    counts, best = (totals[c].to_numpy(zero_copy_only=False)[order] for c in ("count", "is_best"))
    kind, rows = "<u2" if len(counts) <= 1 << 16 else "<u4", []
    for links in docs["links"]:
        at = np.frombuffer(links.as_buffer(), kind)
        rows.append((len(at), int(best[at].sum()), int(counts[at].sum())))
    sums = [pa.array(c, pa.int64()) for c in zip(*rows)]
    kept = docs.drop_columns(["block", "links"])
    return pa.table([*kept.columns, *sums], names=[*kept.column_names, "n_links", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                     with_groups: bool = False) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    One row per document: its id, the numbers of tokens ``n_a`` and ``n_b``, of groups
    and of links; ``n_best``, the links between ids that no other pair of the same second
    id exceeds in the corpus; ``count_sum``, the corpus-wide counts summed over the
    links; the groups' SHA-256 and, if asked for, the groups themselves as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer doesn't give back, have no tokens:
    zeros and empty strings.  Repeated rows count as often as they occur.  An empty
    table gives no rows; other columns are ignored.
    """
    blocks = aligned_blocks(docs, tokenizer_dir, id_col, text_col, with_groups)
    asked = (blocks.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair"))
             .select("block", "place", F.shiftright("pair", ID_BITS).alias("a_id"),
                     F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b_id")))
    totals = asked.join(linked_ids(blocks), ["a_id", "b_id"]).select(F.col("block").alias("of_block"), "place", "count", "is_best")
    kept = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, groups string"
    found = (blocks.drop("pairs", "linked").groupBy("block").cogroup(totals.groupBy("of_block"))
             .applyInArrow(_summed, kept + ", n_links bigint, n_best bigint, count_sum bigint"))
    return (found if with_groups else found.drop("groups")).withColumnRenamed("doc_id", id_col)


def align_tokenizers_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece tokenizer over all documents."""
    found = align_tokenizers(read_corpus(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
