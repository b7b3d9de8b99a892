"""Helpers shared by the corpus operators: table access, scratch tables, text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketlens.session import scratch_path

#: Characters of text that a task turns into Python strings at a time.
SLICE_CHARS = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table (documents, labels, pages) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared scratch folder, read back.

    This cuts the lineage: what reads the table later survives lost executors
    without recomputing it.  The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove a scratch folder of this run when the JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def text_slices(texts: pa.Array, most: int = SLICE_CHARS) -> Iterator[pa.Array]:
    """Cut a batch of texts into runs of about ``most`` bytes, at least one text each."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if held and held + size > most:
            yield texts.slice(start, i - start)
            start, held = i, 0
        held += size
    yield texts.slice(start)


def text_function(returns: str, rows: Callable[[list], list]) -> Callable[[Column], Column]:
    """A column function that calls ``rows`` on lists of texts (``None`` for null).

    It runs in Arrow batches and holds a bounded slice of a batch as Python
    objects at a time.  It is marked non-deterministic only to keep the optimizer
    from evaluating it again for every field or filter that uses its result.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(rows(part.to_pylist()), type=kind)
                                 for part in text_slices(texts)])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returnType=returns).asNondeterministic()


def one_row_each(docs: DataFrame, members: DataFrame, id_col: str, key: Column) -> DataFrame:
    """The row of every group that stays, with all columns of ``docs``.

    ``members`` has a row per document: its ``id``, the ``key`` that column ``key``
    gives for it, its ``group``, and the group's ``keep_id``.  Where an id is null or
    repeated, the key tells which of its rows are meant; of several that could
    stay one does, whichever comes first.
    """
    stays = F.col("id").eqNullSafe(F.col("keep_id"))
    # far fewer ids go than stay, so their table can be small enough to spare the texts a shuffle
    ids = written(members.groupBy("id").agg(F.count("*").alias("rows"), F.max(stays).alias("stays"))
                  .where("NOT stays OR rows > 1 OR id IS NULL"), "dropped-ids")
    kept = (docs.where(F.col(id_col).isNotNull()).join(ids.select(F.col("id").alias(id_col)), id_col, "left_anti")
            .select(docs.columns))
    unclear = ids.where("stays AND (rows > 1 OR id IS NULL)").select(F.col("id").alias("unclear"))
    if unclear.isEmpty():
        return kept
    meant = (members.where(stays).join(unclear, F.col("id").eqNullSafe(F.col("unclear")), "left_semi")
             .select(F.col("id").alias("own_id"), F.col("key").alias("own_key"), "group").distinct())
    rows = (docs.join(unclear, docs[id_col].eqNullSafe(unclear["unclear"]), "left_semi")
            .select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), key.alias("key")))
    picked = rows.join(meant, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("key") == F.col("own_key")))
    return kept.union(picked.dropDuplicates(["group"]).select("row.*"))


def bounded_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all if there are fewer; rows without a label are left out.

    Rows are drawn by a hash of their id: the same rows every time, and only the
    labels' counts are shuffled.  For fitting models only.
    """
    share = F.least(F.lit(1.0), F.lit(float(per_label)) / F.count("*"))
    limits = rows.groupBy(label_col).agg(F.floor(share * (1 << 30)).alias("draw_below"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) < F.col("draw_below")
    return rows.join(F.broadcast(limits), label_col).where(drawn).select(rows.columns)
