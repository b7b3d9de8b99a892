"""Hard negatives for contrastive training: rows of other classes that score almost as high as a positive.

Every anchor is compared with every row, in blocks of bounded size.  Each vector is
cut into segments, and each segment's mean and deviation are stored with it.  The
product of two segments' means, plus or minus the product of their deviations,
bounds what the segments add to the inner product.  Few long segments are tried
first, then more and shorter ones; only what can still matter is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import written

#: Numbers of segments a vector is cut into, from the coarsest summary to the finest.
SEGMENTS = (1, 4, 16)
#: Components are counted in steps of one part in ``SCALE``, so scores are whole numbers.
SCALE = 256
#: Positives of an anchor, and negatives of a positive.
POSITIVES = NEGATIVES = 5
#: A negative has at least so many percent of its positive's score, and at most all of it.
LEAST_PERCENT = 80
#: Most rows, and most anchors, that are compared at a time.
BLOCK_ROWS = 4096


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Per vector the means, then the deviations, of its segments at every level of ``SEGMENTS``.

    Both are multiplied by the root of the segment's length: the inner product of two
    segments is then the product of the means, give or take that of the deviations.
    """
    parts = []
    for segments in SEGMENTS:
        bounds = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
        cuts = [vectors[:, a:b] for a, b in zip(bounds, bounds[1:]) if b > a] or [vectors]
        width = [max(1, c.shape[1]) ** 0.5 for c in cuts]
        for measure in (np.mean, np.std):
            columns = [measure(c, axis=1) * w if c.shape[1] else np.zeros(len(c)) for c, w in zip(cuts, width)]
            parts.append(np.pad(np.stack(columns, axis=1), ((0, 0), (0, segments - len(cuts)))))
    return np.concatenate(parts, axis=1)


class Block:
    """Rows of one comparison, ordered by id."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        order = np.argsort(self.ids, kind="stable")
        self.ids, self.labels = self.ids[order], self.labels[order]
        self.vectors, self.summary = (self._matrix(table[c])[order] for c in ("vector", "summary"))
        self.order = order

    @staticmethod
    def _matrix(column: pa.ChunkedArray) -> np.ndarray:
        flat = pa.concat_arrays(column.chunks).flatten() if column.num_chunks else pa.array([], pa.float64())
        return flat.to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def filtered_scores(anchors: Block, rows: Block, of: np.ndarray, among: np.ndarray,
                    wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores of the anchors ``of`` with those of the rows ``among`` that can matter, and these rows.

    ``wanted`` gets the least and greatest possible scores and tells which pairs are
    still of interest.  A row leaves once no anchor wants it.
    """
    at = 0
    for segments in SEGMENTS:
        if not len(among):
            break
        a, b = anchors.summary[of, at:at + 2 * segments], rows.summary[among, at:at + 2 * segments]
        middle = a[:, :segments] @ b[:, :segments].T
        spread = a[:, segments:] @ b[:, segments:].T
        spread += 0.5 + 1e-9 * np.abs(middle)  # scores are whole numbers, so this covers rounding
        among = among[wanted(middle - spread, middle + spread).any(axis=0)]
        at += 2 * segments
    return anchors.vectors[of] @ rows.vectors[among].T, among


def best(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` greatest finite scores, the greatest first and equal ones in order."""
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    else:
        places = np.arange(len(scores))
    places = places[np.argsort(-scores[places], kind="stable")][:most]
    return places[np.isfinite(scores[places])]


def _positives(most: int):
    """Cell function: the best rows of each anchor's own label in one block of rows."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, rows, found = Block(left), Block(right), []
        for label in np.unique(anchors.labels):
            of, among = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)

            def wanted(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
                # the anchor itself may be among the rows, hence one more
                if least.shape[1] <= most + 1:
                    return np.ones(least.shape, bool)
                return greatest >= np.partition(least, -most - 1, axis=1)[:, -most - 1, None]

            scores, kept = filtered_scores(anchors, rows, of, among, wanted)
            for anchor, own in zip(anchors.ids[of].tolist(), scores):
                own = np.where(rows.ids[kept] == anchor, -np.inf, own)
                found += [(anchor, int(rows.ids[kept[i]]), int(own[i])) for i in best(own, most)]
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return run


def _negatives(most: int, least_percent: int):
    """Cell function: the best rows of other labels within the range of each positive."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, rows, found = Block(left), Block(right), []
        positives = [left["positives"][int(i)].as_py() for i in anchors.order]
        for label in np.unique(anchors.labels):
            of = np.flatnonzero(anchors.labels == label)
            high = np.array([max(p["positive_score"] for p in positives[i]) for i in of], float)[:, None]
            low = np.array([min(p["positive_score"] for p in positives[i]) for i in of])[:, None] * least_percent / 100
            scores, kept = filtered_scores(anchors, rows, of, np.flatnonzero(rows.labels != label),
                                           lambda least, greatest: (greatest >= low) & (least <= high))
            for i, own in zip(of, scores):
                for p in positives[i]:
                    score = p["positive_score"]
                    near = np.flatnonzero((100 * own >= least_percent * score) & (own <= score))
                    found += [(int(anchors.ids[i]), p["nth"], p["positive_id"], score, int(rows.ids[kept[near[j]]]),
                               int(own[near[j]])) for j in best(own[near], most)]
        return _table(found, ("anchor_id", "nth", "positive_id", "positive_score", "negative_id", "negative_score"))

    return run


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=list(names))


def _compare(anchors: DataFrame, rows: DataFrame, run, schema: str) -> DataFrame:
    """``run`` over every pair of a block of anchors and a block of rows."""
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    anchor_blocks = -(-anchors.count() // BLOCK_ROWS) or 1

    def dealt(df: DataFrame, own: int, other: int, cell: Column) -> DataFrame:
        return (df.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own)))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1)))).withColumn("cell", cell)
                .drop("own", "other"))

    left = dealt(anchors, anchor_blocks, blocks, F.col("other") * anchor_blocks + F.col("own"))
    right = dealt(rows, blocks, anchor_blocks, F.col("own") * anchor_blocks + F.col("other"))
    return left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(run, schema)


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        found = summaries(batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1))
        summary = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.record_batch([*batch.columns, summary], names=[*batch.schema.names, "summary"])


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """The hardest negatives of each anchor's best positives.

    A score is the inner product of two vectors whose components are rounded down to
    steps of ``1 / scale`` and counted in these steps; it is exact below 2^53.  The
    ``positives`` rows of the anchor's label that score highest are its positives.
    Each gets the ``negatives`` highest rows of other labels among those with at most
    its score and at least ``least_percent`` of it, so a positive with a score below 0
    has none.  Equal scores go by id.

    One row per anchor, positive and ``rank`` (from 1).  Rows with a null id, label or
    vector, or with a null or non-finite component, take no part.  Shorter vectors
    count as filled up with zeros.  A repeated id counts as often as it occurs, but as
    an anchor once, with its least label and vector, and never as its own positive.
    An empty table gives no rows; other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    taken = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    size = taken.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = taken.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(max(size, 1)) - F.size("vector"))))
    table = written(filled.mapInArrow(_summarised, "id bigint, label bigint, vector array<double>, is_anchor boolean, "
                                                   "summary array<double>"), "summarised-vectors")
    rows = table.drop("is_anchor")
    anchors = (table.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "summary")).alias("row"))
               .select("id", "row.*"))

    # every block names its best; few of them are left for the last choice
    near = _compare(anchors, rows, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (near.withColumn("nth", F.row_number().over(first).cast("bigint")).where(F.col("nth") <= positives)
              .groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("nth", "positive_id", "positive_score")).alias("positives")))
    matched = written(anchors.join(chosen, "id"), "anchors-with-positives")
    found = _compare(matched, rows, _negatives(negatives, least_percent),
                     "anchor_id bigint, nth bigint, positive_id bigint, positive_score bigint, negative_id bigint, "
                     "negative_score bigint")
    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
