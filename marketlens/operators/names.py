"""Companies whose names are written in different ways, found by a similarity join.

Names are compared by their pieces: the runs of three letters or digits they hold.  Two
sets that are similar enough share one of their rarest pieces, so only names that do
are compared, and no similar pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3
LEAST_PERCENT = 75


def comparable(name: Column) -> Column:
    """The name's letters and decimal digits in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def pieces(text: Column) -> Column:
    """Distinct runs of ``PIECE`` characters; a shorter text is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (PIECE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


def similar_names(names: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(name_1, name_2, similarity, tickers_1, tickers_2) of all pairs of different names that are similar enough.

    ``names`` has name and ticker, repeats included.  The similarity is the number of
    pieces in both names by that in either.  Names without letters and digits take no part.
    """
    written_as = (names.where(F.col("name").isNotNull()).groupBy("name")
                  .agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
                  .withColumn("key", comparable(F.col("name"))).where("key <> ''").checkpoint(eager=True))
    # names that differ in case, blanks or marks alone are one key
    keys = written_as.select("key").distinct().withColumn("pieces", pieces(F.col("key")))
    each = keys.select("key", F.explode("pieces").alias("piece"))
    often = each.groupBy("piece").agg(F.count(F.lit(1)).alias("often"))
    ranked = each.join(often, "piece").groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("often", "piece")))["piece"].alias("pieces"))
    # of n pieces, all but the last ceil(share * n) - 1 are enough to meet every similar set
    size = F.size("pieces")
    first = size - F.ceil(size * least_percent / 100).cast("int") + 1
    sets = ranked.select("key", "pieces", size.alias("size"), F.slice("pieces", 1, first).alias("rare")).checkpoint(eager=True)
    left, right = (sets.select(F.explode("rare").alias("piece"), F.struct("key", "pieces", "size", "rare").alias(side))
                   for side in ("a", "b"))
    both = F.size(F.array_intersect("a.pieces", "b.pieces"))
    met = (left.join(right, "piece")
           .where((F.col("a.key") < F.col("b.key")) & (F.col("a.size") * 100 >= F.col("b.size") * least_percent)
                  & (F.col("b.size") * 100 >= F.col("a.size") * least_percent)
                  # a pair that shares several rare pieces is compared at the first
                  & (F.array_intersect("a.rare", "b.rare")[0] == F.col("piece")))
           .select(F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"), both.alias("both"),
                   (F.col("a.size") + F.col("b.size") - both).alias("either"))
           .where(F.col("both") * 100 >= F.col("either") * least_percent)
           .select("key_a", "key_b", (F.col("both") / F.col("either")).alias("similarity")))
    same = sets.select(F.col("key").alias("key_a"), F.col("key").alias("key_b"), F.lit(1.0).alias("similarity"))
    a, b = (written_as.select(F.col("key").alias(f"key_{side}"), F.struct("name", "tickers").alias(side)) for side in "ab")
    pairs = (met.union(same).join(a, "key_a").join(b, "key_b")
             .where((F.col("key_a") != F.col("key_b")) | (F.col("a.name") < F.col("b.name")))
             .select("similarity", F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")))
    return pairs.select(F.col("x.name").alias("name_1"), F.col("y.name").alias("name_2"), "similarity",
                        F.col("x.tickers").alias("tickers_1"), F.col("y.tickers").alias("tickers_2"))
