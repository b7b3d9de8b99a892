"""Packing of tokenized documents into training sequences of several context sizes.

Each task packs the documents that it tokenizes, so no text or token is shuffled.
What fills a whole longest window becomes one.  The rest of each document is
routed to the smallest context size that holds it, and windows are filled from the
largest size down: the longest waiting piece opens a window, the longest pieces
that fit close its gap, and what is then still open is filled by cutting a piece.
Only the last window of a task can have padding.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_corpus, text_slices

#: Context sizes in tokens; each divides the next.
CONTEXT_SIZES = (256, 512, 1024, 2048)
#: Tokens of one training step; a step holds sequences of one context size.
STEP_TOKENS = 16_384
#: Id that closes every document.
END_ID = 1
#: Tokens that wait in a task until they are packed together.
WAITING_TOKENS = 2_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, context_size int, step_id bigint")


END_MARK = "<|endoftext|>"
#: White space by Unicode's definition in runs so long that the split pattern would run out of stack.
_LONG_BLANKS = re.compile(r"(?<![{0}])[{0}]{{100000,}}".format(
    r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))


class ByteBpe:
    """Byte-level tokenizer, from the content of its file of ranks."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.texts = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                       special_tokens={END_MARK: len(table)})
        self.table = table

    @functools.cached_property
    def blanks(self) -> tiktoken.Encoding:
        """The encoding of long runs of white space; few corpora have any, so it is made when one turns up."""
        return tiktoken.Encoding("byte_bpe_blanks", pat_str=r"\s+", mergeable_ranks=self.table, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text.

        A very long run of white space is encoded apart, without its last character
        where a word follows, as the split pattern leaves that one to the word.
        """
        parts, done = [], 0
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text) and not text.startswith(END_MARK, run.end()))
            parts += [self._plain(text[done:run.start()]), self.blanks.encode_to_numpy(text[run.start():end])]
            done = end
        return np.concatenate([*parts, self._plain(text[done:])]) if parts else self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        return self.texts.encode_to_numpy(text, allowed_special="all")


@functools.lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


class Packer:
    """Packs pieces of token arrays into windows; pieces wait in one stack per length."""

    def __init__(self, first_id: int, sizes: tuple[int, ...] = CONTEXT_SIZES, step_tokens: int = STEP_TOKENS):
        self.sizes, self.step_tokens, self.longest = sizes, step_tokens, sizes[-1]
        self.next_sequence = self.next_step = first_id
        self.steps: dict[int, list[int]] = {}  # context size: [step id, sequences it still takes]
        self.waiting: list[list] = [[] for _ in range(self.longest + 1)]
        self.lengths = 0  # bit n is set while a piece of length n waits
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Take a whole document: full windows at once, its rest waits."""
        whole = len(ids) // self.longest * self.longest
        for start in range(0, whole, self.longest):
            self._emit([(doc_id, start, ids[start:start + self.longest], len(ids))], self.longest)
        if len(ids) > whole:
            self._wait((doc_id, whole, ids[whole:], len(ids)))

    def pack(self, last: bool = False) -> None:
        """Fill windows while more waits than the longest takes; the last call leaves nothing."""
        while self.tokens >= self.longest or last and self.tokens:
            size = next(s for s in self.sizes if s >= self.lengths.bit_length() - 1)
            while size > self.tokens and size > self.sizes[0]:
                size = self.sizes[self.sizes.index(size) - 1]
            window, gap = [], size
            while gap and self.tokens:
                fits = (self.lengths & ((2 << gap) - 1)).bit_length() - 1
                if fits > 0:
                    piece = self._take(fits)
                else:
                    longer = self.lengths >> (gap + 1)
                    doc_id, start, ids, total = self._take(gap + (longer & -longer).bit_length())
                    piece = (doc_id, start, ids[:gap], total)
                    self._wait((doc_id, start + gap, ids[gap:], total))
                window.append(piece)
                gap -= len(piece[2])
            self._emit(window, size if not gap else self.longest)

    def _wait(self, piece: tuple) -> None:
        n = len(piece[2])
        self.waiting[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def _take(self, n: int) -> tuple:
        piece = self.waiting[n].pop()
        if not self.waiting[n]:
            self.lengths &= ~(1 << n)
        self.tokens -= n
        return piece

    def _emit(self, window: list[tuple], size: int) -> None:
        step = self.steps.get(size)
        if not step or not step[1]:
            step = self.steps[size] = [self.next_step, max(1, self.step_tokens // size)]
            self.next_step += 1
        step[1] -= 1
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_sequence, offset, size, step[0]))
            offset += len(ids)
        self.next_sequence += 1

    def drain(self) -> Iterator[pa.RecordBatch]:
        """The finished rows in batches; they are forgotten."""
        rows, self.rows = self.rows, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                 pa.int64()]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for i in range(0, len(rows), 20_000):
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows[i:i + 20_000]), kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents; one row per piece of a document, in ``SCHEMA``.

    ``ids`` are little-endian unsigned 32-bit token ids; ``start`` counts the
    document's ids before the piece and ``offset`` the sequence's.
    ``context_size`` is the length the sequence is trained at: it is full, or
    padded to the longest size.  ``step_id`` groups sequences of one size into
    steps of equal token counts.  A null or empty text is the end id alone;
    repeated rows are packed as often as they occur; an empty table gives no
    rows; other columns are ignored.

    Sequence ids hold the number of the task's partition in the upper bits, so
    they are unique and a repeated task gives its own ids again.
    """
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(ranks.value).encode
        packer = Packer(TaskContext.get().partitionId() << 32)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                for doc_id, text in zip(batch.column(0).slice(at, len(texts)).to_pylist(), texts.to_pylist()):
                    packer.add(doc_id, np.append(encode(text or ""), END_ID).astype("<u4", copy=False))
                at += len(texts)
                if packer.tokens >= WAITING_TOKENS:
                    packer.pack()
                yield from packer.drain()
        packer.pack(last=True)
        yield from packer.drain()

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context_size", "step_id")
