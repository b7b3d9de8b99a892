"""Language identification with bit-sliced Bloom filters over n-grams.

One table of bit masks serves as a Bloom filter for 64 languages at once: row r
holds bit l if language l set position r.  There are as many tables as the languages need.  Looking an n-gram up is one AND over a
few rows and gives the mask of all languages that contain it.  Counting the bits
over a text gives each language's matches; the share that a filter as full as
this one matches by chance is taken off before the languages are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import bounded_sample, read_corpus, text_function, text_slices

#: Documents per language that the filters are filled from.
SAMPLE_DOCS = 1500
#: An n-gram belongs to a language if it occurs there so often, and at this share or more
#: of its rate in the language that uses it most (stray quotes in another language don't).
LEAST_COUNT, LEAST_RATE = 5, 0.2
#: Of a language with less text, fewer occurrences are enough: one more for so many n-grams.
GRAMS_PER_COUNT = 100_000
ROWS = 1 << 20
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_FOLD = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def ngrams(text: str) -> np.ndarray:
    """Every run of 4 bytes of the lower-cased text as an integer; what isn't a letter is a blank."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_FOLD), np.uint8).astype(np.uint32)
    if len(data) < 4:
        data = np.pad(data, (0, 4 - len(data)), constant_values=32)
    return data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24


def _positions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two table rows for each n-gram."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int64), (mixed >> np.uint64(20)).astype(np.int64) & (ROWS - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """The tables, one for every 64 languages; bit b of table t belongs to ``languages[64 * t + b]``."""

    languages: list[str]
    tables: np.ndarray

    @classmethod
    def build(cls, members: dict[str, np.ndarray]) -> LanguageFilters:
        """From the n-grams of each language."""
        languages = sorted(members)
        tables = np.zeros((-(-len(languages) // 64), ROWS), np.uint64)
        for number, language in enumerate(languages):
            for rows in _positions(members[language]):
                tables[number // 64, rows] |= np.uint64(1 << number % 64)
        return cls(languages, tables)

    def _counts(self, masks: list[np.ndarray] | np.ndarray) -> np.ndarray:
        """Per language, how many of the masks hold its bit."""
        return np.array([np.count_nonzero(masks[number // 64] & np.uint64(1 << number % 64))
                         for number in range(len(self.languages))])

    def by_chance(self) -> np.ndarray:
        """Per language, the share of foreign n-grams that its filter matches."""
        return np.minimum((self._counts(self.tables) / ROWS) ** 2, 0.99)

    def identify(self, text: str | None, chance: np.ndarray) -> tuple[str, float, float]:
        """Language, its share of all languages' matches, and the share of the n-grams that it explains.

        Without a letter, or without any language to choose from, the text is
        undetermined.  Ties go to the first language in alphabetical order.
        """
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0
        first, second = _positions(ngrams(text))
        matches = self._counts([table[first] & table[second] for table in self.tables])
        evidence = np.maximum((matches / len(first) - chance) / (1 - chance), 0)
        best = int(evidence.argmax())
        return self.languages[best], float(evidence[best] / max(evidence.sum(), 1e-9)), float(evidence[best])


def learn_filters(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Fill the filters from about ``sample_docs`` whole documents of every language.

    Rows without a text or a language are passed over.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sample = bounded_sample(rows, id_col, lang_col, sample_docs).select(lang_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                langs = np.array(batch.column(0).slice(at, len(texts)).to_pylist(), dtype=object)
                at += len(texts)
                grams = [ngrams(t) for t in texts.to_pylist()]
                for lang in set(langs):
                    found, n = np.unique(np.concatenate([g for g, x in zip(grams, langs) if x == lang]),
                                         return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()),
                                           pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    counts = (sample.mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    size = counts.groupBy("lang").agg(F.sum("n").alias("size"))
    counts = (counts.join(size, "lang").where(F.col("n") >= F.least(F.lit(LEAST_COUNT), 1 + F.col("size") / GRAMS_PER_COUNT))
              .select("lang", "gram", "n").toArrow())
    # each language's name is held once, not with every n-gram
    counts = counts.set_column(0, "lang", counts["lang"].dictionary_encode()).to_pandas()
    counts["rate"] = counts["n"] / counts.groupby("lang", observed=True)["n"].transform("sum")
    counts = counts[counts["rate"] >= LEAST_RATE * counts.groupby("gram")["rate"].transform("max")]
    return LanguageFilters.build({lang: g["gram"].to_numpy(np.uint32) for lang, g in counts.groupby("lang", observed=True)})


def identify_language(spark: SparkSession, filters: LanguageFilters, text: Column) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``explained`` (0 to 1) for a text column.

    Null texts and texts without a letter give the language ``und`` with 0.
    """
    shared, chance = spark.sparkContext.broadcast(filters), filters.by_chance()
    return text_function("struct<lang: string, score: double, explained: double>",
                         lambda texts: [shared.value.identify(t, chance) for t in texts])(text)


def in_language(docs: DataFrame, least_explained: float = 0.1, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang") -> DataFrame:
    """The documents written in one of the languages that the labelled ones are in, all columns kept.

    Rejected are texts without a letter and those of whose n-grams no language
    explains a share of ``least_explained``.  Where there is nothing to judge by, no
    labelled document at all or too little text in a document's own language, all
    texts with a letter stay.
    """
    filters = learn_filters(docs, id_col, text_col, lang_col)
    found = identify_language(docs.sparkSession, filters, F.col(text_col))
    explained = (F.col("found.lang") != UNDETERMINED) & (F.col("found.explained") >= least_explained)
    unjudged = ~F.coalesce(F.col(f"row.{lang_col}").isin(filters.languages), F.lit(bool(filters.languages)))
    return (docs.select(F.struct(*docs.columns).alias("row"), found.alias("found"))
            .where(explained | unjudged & F.col(f"row.{text_col}").rlike(r"\p{L}")).select("row.*"))


def held_out(id_col: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a document's label is kept from the model: a fixed part by checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def predict_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = read_corpus(spark, data_dir, "documents")
    found = identify_language(spark, learn_filters(docs.where(~held_out())), F.col("text"))
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.explained"))
