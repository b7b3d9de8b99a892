"""Catalog tables: create when absent, replace contents, rebuild chosen partitions.

Tables are external Parquet tables at an explicit location, so they survive a
new session and a rerun simply replaces their contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table_if_absent(spark: SparkSession, table: str, schema: StructType, location: str,
                           partition_by=()) -> None:
    """Create ``table`` with ``schema`` at ``location`` unless it already exists."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{parts} "
        f"LOCATION '{location}'")


def replace_table_contents(df: DataFrame, table: str) -> None:
    """Replace every row of ``table`` with the rows of ``df`` (by column name)."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=True)


def load_table(spark: SparkSession, df: DataFrame, table: str, location: str,
               partition_by=()) -> DataFrame:
    """Create the table when absent, replace its contents with ``df``, return it."""
    create_table_if_absent(spark, table, df.schema, location, partition_by)
    replace_table_contents(df, table)
    return spark.table(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for.

    The new files are staged and moved in at job commit.  A failure before that
    leaves the previous partitions in place; one during it can leave a partition
    missing, which running the job again restores.
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    # Catalog inserts take the mode from the session, so set it for this write only.
    spark.conf.set(key, "dynamic")
    try:
        df.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def open_partitioned_table(spark: SparkSession, table: str, schema: StructType, location: str,
                           partition_by) -> None:
    """Create ``table`` unless the catalog knows it, with the partitions found at ``location``."""
    known = spark.catalog.tableExists(table)
    create_table_if_absent(spark, table, schema, location, partition_by)
    if not known:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
        spark.sql(f"MSCK REPAIR TABLE {table}")


def clear_partitions(spark: SparkSession, table: str, column: str, values) -> None:
    """Remove the rows of the given partitions, files included."""
    schema = spark.table(table).schema
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != column)
    for value in values:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {value}) SELECT {nothing} WHERE false")
