"""Ordering, top-k and row numbering.

Top-k is an ``orderBy().limit(k)``, which Spark runs as a distributed
take-ordered: every partition keeps its own k best rows and only those are
merged.  Numbering a whole sorted result does not go through one task either:
the range-partitioned sort is materialised once (reliable checkpoint), each
partition's row count gives its starting offset, and rows are numbered inside
their own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_ID = "_row_id"
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order, name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with ``name`` = 1, 2, ... in that order.

    The result is returned in that order.  Ties in ``order`` get distinct,
    arbitrary consecutive numbers.
    """
    ordered = df.orderBy(*order).withColumn(_ROW_ID, F.monotonically_increasing_id())
    # One materialisation keeps partition boundaries identical for both uses below.
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col(_ROW_ID), _PART_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_ROW_ID).alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: small by construction.
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        name, (F.col("_before") + F.col(_ROW_ID) - F.col("_first") + 1).cast("int"))
    return numbered.select(name, *df.columns).orderBy(name)


def top_k(df: DataFrame, order, k: int, name: str | None = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k when ``name`` is given."""
    best = df.orderBy(*order).limit(k)
    if name is None:
        return best
    # At most k rows reach this window.
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order))).select(
        name, *df.columns).orderBy(name)


def limit_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of ``df`` for a quick look."""
    return df.limit(n)
