"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import written


def _stars(links: DataFrame) -> DataFrame:
    """Attach to every link (a, b) the least node among ``a`` and its neighbours.

    The least node is an aggregate joined back on ``a``: it is combined before the
    shuffle, and adaptive execution can split the join for a node with very many
    links, which a window over ``a`` could not be.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its ``root``, the least node of its component.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Each round links every node's larger neighbours to
    the least one around it, then does the same for the smaller ones, until all
    nodes hang from their root: a logarithmic number of rounds, each of which
    writes its links to the shared scratch folder.  Nodes without a link to
    another are not returned.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = (_stars(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        small = _stars(large)
        edges = written(small.select("a", F.col("least").alias("b"))
                        .union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                        .where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
