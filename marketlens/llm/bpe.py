"""BPE encoding and decoding with forced-boundary splitting.

Merging never joins two bytes that stand side by side in no token of the
vocabulary.  Such pairs are certain cuts: a word is split there and its fragments,
which recur far more often than whole words, are encoded on their own and
concatenated.  Texts are lower-cased and split into pieces (words, digits, runs of
marks) first, and what a piece came to is remembered: it is merged once, whatever
its case and the marks around it.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import repeat

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_corpus, text_function

VOCABULARY_FILE = "word_bpe_49k.json"
#: Pieces, and fragments of pieces, that a worker remembers before it starts anew.
REMEMBERED = 250_000
#: Length from which on neither is remembered.
TOO_LONG = 64
#: Symbols from which on a fragment's merges are kept in a queue.
LONG_FRAGMENT = 100


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onward.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def joined(parts: list[tuple[bytes, str]]) -> tuple[bytes, str]:
    """Packed ids and decoded form of successive parts; those without tokens leave no blank."""
    return b"".join([ids for ids, _ in parts]), " ".join([shown for _, shown in parts if shown])


class Remembered(dict):
    """What ``encode`` returned for each key, worked out when a key is first looked up."""

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode = encode

    def __missing__(self, key):
        found = self.encode(key)
        if len(key) < TOO_LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class WordBpe:
    """Byte-pair encoding of lower-cased words, from the JSON text of a vocabulary file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.merged = [left + right for left, right in model["merges"]]
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.chars = byte_characters()
        self.inside = {pair for token in map(self.symbols, self.ids) for pair in zip(token, token[1:])}
        self.pieces, self.fragments = Remembered(self.piece), Remembered(self.fragment)

    def symbols(self, token: str) -> list[str]:
        """A token's byte characters, the last joined with the end-of-word mark if it has one."""
        if not token.endswith(self.end):
            return list(token)
        body = token[:-len(self.end)]
        return [*body[:-1], body[-1:] + self.end]

    def fragment_bounds(self, symbols: list[str]) -> list[int]:
        """Start of each fragment, and the end: cuts where a pair occurs in no token."""
        inside = self.inside
        cuts = [i for i, pair in enumerate(zip(symbols, symbols[1:]), 1) if pair not in inside]
        return [0, *cuts, len(symbols)]

    def merge(self, fragment: tuple[str, ...]) -> tuple[str, ...]:
        """Apply the merges to one fragment, the lowest rank first and of equals the leftmost."""
        if len(fragment) > LONG_FRAGMENT:
            return self.merge_long(fragment)
        parts, rank, none = list(fragment), self.ranks.get, len(self.ranks)
        found = [*map(rank, zip(parts, parts[1:]), repeat(none))]
        while found and (best := min(found)) < none:
            at = found.index(best)
            parts[at] = self.merged[best]
            del parts[at + 1], found[at]
            if at:  # only the pairs on both sides have changed
                found[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(found):
                found[at] = rank((parts[at], parts[at + 1]), none)
        return tuple(parts)

    def merge_long(self, fragment: tuple[str, ...]) -> tuple[str, ...]:
        """The same with a queue of possible merges, whose time doesn't grow with the square of the length."""
        parts: list[str | None] = list(fragment)
        size, rank = len(parts), self.ranks.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapify(queue)
        while queue:
            best, i = heappop(queue)
            j = after[i]
            if parts[i] is None or j == size or rank((parts[i], parts[j])) != best:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (r := rank((parts[left], parts[right]))) is not None:
                    heappush(queue, (r, left))
        return tuple(p for p in parts if p is not None)

    def fragment(self, symbols: tuple[str, ...]) -> tuple[bytes, str]:
        """Packed ids and decoded form of a fragment."""
        tokens = self.merge(symbols)
        return array("I", map(self.ids.__getitem__, tokens)).tobytes(), " ".join(tokens)

    def piece(self, piece: str) -> tuple[bytes, str]:
        """The same of a lower-cased piece, from its fragments."""
        symbols = [*map(self.chars.__getitem__, piece.encode())]
        symbols[-1] += self.end
        bounds = self.fragment_bounds(symbols)
        if len(bounds) == 2:  # remembered as a piece
            return self.fragment(tuple(symbols))
        return joined([self.fragments[tuple(symbols[start:stop])] for start, stop in zip(bounds, bounds[1:])])

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text as little-endian unsigned 32-bit integers, and the text they decode to."""
        if "<|" in text and (parts := self.cut_special.split(text))[1:]:
            done = [(array("I", [self.special[p]]).tobytes(), p) if p in self.special else self.encode(p)
                    for p in parts if p]
        else:
            pieces = self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
            done = [*map(self.pieces.__getitem__, pieces)]
        return joined(done)


@functools.lru_cache(maxsize=1)
def _codec(source: str) -> WordBpe:
    return WordBpe(source)


def encode_and_decode(spark: SparkSession, vocabulary: str, text: Column) -> Column:
    """A struct of ``ids`` (binary, 4 bytes an id) and ``decoded`` for a text column.

    ``vocabulary`` is the path of a tokenizer file that the submitting machine can
    read; the executors get its content.  Null and empty texts give no ids and an
    empty decoded text.  The decoded text shows the tokens, joined by blanks, as
    the tokenizer has no rule for joining them otherwise.
    """
    with open(vocabulary, encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())

    def rows(texts: list[str | None]) -> list[tuple[bytes, str]]:
        codec = _codec(source.value)
        return [codec.encode(t or "") for t in texts]

    return text_function("struct<ids: binary, decoded: string>", rows)(text)


def bpe_round_trip_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    coded = read_corpus(spark, data_dir, "documents").select(
        "doc_id", encode_and_decode(spark, vocabulary, F.col("text")).alias("bpe"))
    return coded.select("doc_id", F.expr("octet_length(bpe.ids) div 4").alias("n_tokens"),
                        F.sha2("bpe.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("bpe.decoded").cast("binary"), 256).alias("decoded_sha256"))
