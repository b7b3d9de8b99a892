"""Document fingerprints from spot signatures.

Very common words (*anchors*) stand between the content words of running text but
hardly in menus or lists.  Wherever one or more anchors occur, the chain of content
words that follows is a signature; a document's fingerprint is the set of these.
Anchors are learned: the commonest words of every language in the corpus.  Two sets
are compared by Jaccard similarity.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_corpus

#: Few enough that a text repeated very often can't bring its own words among them.
ANCHORS_PER_LANGUAGE = 12
#: A word met less often isn't known to be common, or the content words of a language
#: with a handful of texts would all be anchors.
LEAST_OCCURRENCES = 20
CHAIN_WORDS = 2
#: Documents that stand together in one window when neighbours are looked up: so many,
#: or more where there would be over ``MOST_RANGES`` windows.
WINDOW_DOCS, MOST_RANGES = 4096, 10_000

#: Thai, Japanese and Chinese put no blanks between words: each character counts as a word.
_UNSPACED = r"\x{E00}-\x{E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_BREAK = r"[\n。！？]|[.!?](?=\s)"
_BREAKS = list("\n。！？.!?")
_TOKEN = rf"[{_UNSPACED}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+|{_BREAK}"


def _tokens(text: Column) -> Column:
    """Lower-case words and the marks that end sentences and lines."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), F.lit(0))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 per_language: int = ANCHORS_PER_LANGUAGE, least: int = LEAST_OCCURRENCES) -> list[str]:
    """The ``per_language`` commonest words of each language that occur ``least`` times, counted over all texts.

    Documents without a language count as one language.  Equally common words come in
    alphabetical order.
    """
    words = docs.select(F.col(lang_col).alias("lang"), F.explode(_tokens(F.col(text_col))).alias("word"))
    counts = (words.where(~F.col("word").isin(_BREAKS)).groupBy("lang", "word").count()
              .where(F.col("count") >= least))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= per_language)
    return sorted(r.word for r in top.select("word").distinct().collect())


def signatures(text: Column, anchors: list[str], chain_words: int = CHAIN_WORDS) -> Column:
    """Sorted distinct hashes (int) of the chains after each run of anchors.

    The beginning of the text, of a line or of a sentence acts as an anchor too, so
    that texts in which none occurs have signatures.  At the end of the text a chain
    may be shorter.  Of a text that has anchors only, each counts by itself.  A null
    text and one without letters and digits have no signature.
    """
    def chosen(tokens: Column) -> Column:
        spots = F.transform(tokens, lambda w: F.when(w.isin(_BREAKS + anchors), "~").otherwise(w))
        marked = F.regexp_replace(F.concat(F.lit("~ "), F.array_join(spots, " "), F.lit(" ")), "~ [~ ]*", "~")
        # the look-ahead lets chains overlap
        chains = F.regexp_extract_all(marked, F.lit(rf"~(?=([^ ~]+(?: ~?[^ ~]+){{0,{chain_words - 1}}}) )"), F.lit(1))
        return F.transform(F.array(chains), lambda c: F.when(F.size(c) > 0, c).otherwise(
            F.filter(tokens, lambda w: ~w.isin(_BREAKS))))[0]

    # bound to a variable, tokens and chains are extracted once and not for every use
    hashes = F.transform(F.array(_tokens(text)), lambda tokens: F.transform(chosen(tokens), lambda c: F.hash(c)))[0]
    return F.array_sort(F.array_distinct(hashes))


def fingerprint(signature_set: Column) -> Column:
    """The set as text: 8 hexadecimal digits for each signature."""
    return F.array_join(F.transform(signature_set, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    together = F.size(a) + F.size(b) - common
    return F.when(together == 0, F.lit(1.0)).otherwise(common / together)


def _cuts_below(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are smaller than ``value``, by bisection."""
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    table = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda found, step: F.when(
        F.get(table, found + step - 1) < value, found + step).otherwise(found))


def with_next(rows: DataFrame, id_col: str, columns: list[str], prefix: str = "next_",
              window_docs: int = WINDOW_DOCS) -> DataFrame:
    """Attach to every row ``columns`` of the row with the next smaller id; the last is followed by the first.

    Ids are cut into ranges of about ``window_docs`` rows each, however unevenly they
    are spread, and each range is a window of its own.  The first row of a range also
    visits the range before it, where it follows the last row.  What is worked out
    over all ranges at once, and sent to the rows, is two numbers a range, for at most
    ``MOST_RANGES`` ranges; so the rows are shuffled once.  Null ids come after all
    others; rows with the same id follow each other in the order of a hash of
    ``columns``.
    """
    low, count = rows.agg(F.min(id_col), F.count("*")).first()
    if not count:
        return rows.select("*", *(F.col(c).alias(prefix + c) for c in columns))
    known = f"coalesce(`{id_col}`, {(low or 0) - 1}L)"
    ranges = min(MOST_RANGES, -(-count // window_docs))
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    cuts = rows.agg(F.percentile_approx(F.expr(known), shares, 20 * ranges)).first()[0]
    part = -_cuts_below(F.expr(known), sorted(set(cuts)))
    everything = Window.orderBy("part")
    guests = (rows.groupBy(part.alias("part")).agg(F.max(F.expr(known)).alias("head"))
              .withColumn("last", F.max("part").over(Window.partitionBy(F.lit(0))))
              .select("head", F.coalesce(F.lag("part").over(everything), "last").alias("visits")))
    own, visit = F.struct(part.alias("part"), F.lit(False).alias("guest")), F.struct(
        F.col("visits").alias("part"), F.lit(True).alias("guest"))
    placed = (rows.join(F.broadcast(guests), F.expr(known) == guests["head"], "left")
              .select(*rows.columns, F.explode(F.when(F.col("visits").isNull(), F.array(own))
                                               .otherwise(F.array(own, visit))).alias("place")))
    order = Window.partitionBy("place.part").orderBy("place.guest", F.expr(known).desc(), F.xxhash64(*columns))
    following = F.lead(F.struct(*columns)).over(order)
    return (placed.withColumn("following", following).where(~F.col("place.guest"))
            .select(*rows.columns, *(F.col(f"following.{c}").alias(prefix + c) for c in columns)))


def edited_text(text: Column, donor: Column) -> Column:
    """The text with its last third replaced by as much of the donor's beginning, or by all of it."""
    third = F.expr("n_chars div 3").cast("int")
    return F.concat(F.substring(text, F.lit(1), (F.col("n_chars") - third).cast("int")), F.substring(donor, F.lit(1), third))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and how well it withstands an edit.

    Each document is compared with a copy whose last third comes from the next
    document, to which it should stay alike, and with that next document.
    """
    corpus = read_corpus(spark, data_dir, "documents")
    anchors = common_words(corpus)
    text = F.coalesce("text", F.lit(""))
    docs = corpus.select("doc_id", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"),
                         signatures(text, anchors).alias("spots"))
    edited = (with_next(docs, "doc_id", ["text", "spots"])
              .withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
              .select("doc_id", "n_chars", "spots", "next_spots", F.sha2("edited", 256).alias("edited_sha256"),
                      signatures(F.col("edited"), anchors).alias("edited_spots")))
    return edited.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("spots")).alias("fingerprint"),
                         fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
                         likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
                         likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
