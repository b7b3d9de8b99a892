"""Exact duplicates through a stream of content digests with keyed state on disk.

The texts are read once to make a delivery of small rows: digest, document id and
the file that holds the content.  A streaming aggregation keeps one state entry
per digest, without expiry, in RocksDB on the executors' disks: the id that stays,
where its content lies and how many rows had the digest.  For digests that were
hit more than once the full texts are compared before their rows count as copies.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import delete_at_exit, one_row_each, read_corpus, written
from marketlens.session import scratch_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with only A-Z lower-cased; null becomes empty.

    ``lower`` does the same on pure ASCII texts and is many times faster.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _state_session(spark: SparkSession) -> SparkSession:
    """A session of the same cluster whose streaming state lives in RocksDB with bounded memory."""
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "300")
    # else every partition's store reserves several MB of disk, however little it holds
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # else an executor keeps the stores of all its partitions open, long after the stream has ended
    own.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    return own


def digest_state(spark: SparkSession, deliveries: str, state: str, updates: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Feed delivered digests through the keyed state; per digest ``keep_id``, ``keep_file``, ``rows``.

    ``deliveries`` is a folder of Parquet files with digest, id and file.  The
    run takes what is new there, in batches of ``files_per_batch`` files (all at
    once by default), and ends.  ``state`` holds progress and state: calling this
    again after more deliveries, or after a failure, goes on from there.
    ``updates`` collects the entries that each batch changed, one folder a batch,
    which a repeated batch replaces.
    """
    session = _state_session(spark)
    reader = session.readStream.schema("digest binary, id bigint, file string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    entries = (reader.parquet(deliveries).groupBy("digest")
               .agg(F.max(F.struct("id", "file")).alias("keep"), F.count("*").alias("rows"))
               .select("digest", F.col("keep.id").alias("keep_id"), F.col("keep.file").alias("keep_file"), "rows"))

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")

    query = (entries.writeStream.outputMode("update").option("checkpointLocation", state)
             .trigger(availableNow=True).foreachBatch(publish).start())
    query.awaitTermination()
    # an entry only ever grows, so its latest version has the largest values
    schema = "digest binary, keep_id bigint, keep_file string, rows bigint, batch bigint"
    return (spark.read.schema(schema).parquet(updates).groupBy("digest")
            .agg(F.max(F.struct("rows", "keep_id", "keep_file")).alias("e"))
            .select("digest", "e.keep_id", "e.keep_file", "e.rows"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per document: its id, ``keep_id``, ``keep_file``, ``group_size`` and ``digest``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the largest id stays; a null id does only where the
    others are null as well.  Repeated rows count as often as they occur.  ``keep_file`` names the file that
    holds the text that stays, where the input comes from files.  An empty table
    gives an empty result; other columns are ignored.  ``digest`` may be any
    function: texts that share a digest but differ are told apart by their bytes.
    """
    spark = docs.sparkSession
    text = normalised(F.col(text_col))
    deliveries = scratch_path(spark, "digests")
    state, updates = scratch_path(spark, "digest-state"), scratch_path(spark, "digest-updates")
    docs.select(digest(text).alias("digest"), F.col(id_col).alias("id"),
                F.input_file_name().alias("file")).write.parquet(deliveries)
    for path in (deliveries, state, updates):
        delete_at_exit(spark, path)
    rows = spark.read.schema("digest binary, id bigint, file string").parquet(deliveries)
    if rows.isEmpty():
        return rows.select(F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.col("file").alias("keep_file"),
                           F.lit(1).cast("bigint").alias("group_size"), "digest")
    entries = written(digest_state(spark, deliveries, state, updates), "digest-entries")

    # full bytes of every hit: the least and greatest text of a digest are combined before the shuffle
    texts = docs.select(digest(text).alias("digest"), text.alias("text"), F.col(id_col).alias("id"),
                        F.input_file_name().alias("file"))
    differ = written(texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
                     .where("least <> greatest").select("digest"), "digest-clashes")
    result = (rows.join(entries, "digest")
              .select("id", "keep_id", "keep_file", F.col("rows").alias("group_size"), "digest"))
    if not differ.isEmpty():
        apart = texts.join(differ, "digest", "left_semi")
        groups = apart.groupBy("digest", "text").agg(F.max(F.struct("id", "file")).alias("keep"),
                                                     F.count("*").alias("group_size"))
        result = result.join(differ, "digest", "left_anti").unionByName(
            apart.join(groups, ["digest", "text"])
            .select("id", F.col("keep.id").alias("keep_id"), F.col("keep.file").alias("keep_file"), "group_size",
                    "digest"))
    return result.withColumnRenamed("id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each text, with all its columns; see :func:`exact_duplicates`.

    Exactly one row of a text stays, also where ids are null or repeated.
    """
    members = exact_duplicates(docs, id_col, text_col).select(
        F.col(id_col).alias("id"), "keep_id", F.col("digest").alias("key"), F.col("digest").alias("group"))
    return one_row_each(docs, members, id_col, sha256(normalised(F.col(text_col))))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document which copy of its text stays, how many there are, and the text's SHA-256."""
    return (exact_duplicates(read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


#: The same result in DuckDB SQL (``translate`` lower-cases A-Z alone).
EXACT_DUPLICATES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM t
"""
