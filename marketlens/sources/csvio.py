"""CSV scans and sinks.

Writers quote a field holding a comma or a double quote and double the quotes
inside; null is an empty field and dates are written as yyyy-MM-dd.  Leading and
trailing blanks are kept on both read and write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.columns import NULL_TOKENS

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def _writer(df: DataFrame, header: bool):
    return (df.write.mode("overwrite").options(**_COMMON)
            .option("header", header).option("nullValue", "").option("emptyValue", '""'))


def write_csv_folder(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as CSV part files in parallel, replacing what the folder held."""
    _writer(df, header).csv(path)


def write_single_csv(df: DataFrame, path: str, header: bool = True, ordered: bool = False) -> None:
    """Write ``df`` as exactly one CSV data file in the folder ``path``.

    The writing task is single, so this suits hand-off tables such as samples
    and reports.  Upstream work stays parallel: rows are moved into one
    partition by a shuffle, or, with ``ordered`` for a sorted ``df``, by joining
    its partitions in order, which keeps the sort.
    """
    one = df.coalesce(1) if ordered else df.repartition(1)
    _writer(one, header).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   header: bool = True) -> DataFrame:
    """Read CSV by position with a declared schema, skipping one header line."""
    return (spark.read.schema(schema).options(**_COMMON)
            .option("header", header).option("nullValue", "").option("mode", "PERMISSIVE")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, null_tokens=NULL_TOKENS,
                      keep_tokens_in=("ticker",)) -> DataFrame:
    """Read a headered CSV with inferred column types and several null tokens.

    Every column is first read as text, the null tokens are turned into nulls
    (in ``keep_tokens_in`` only the empty text is), and then column types are
    inferred from what is left: whole numbers become bigint, other numbers
    double, and a column whose every value is a yyyy-MM-dd date becomes date.
    The files are read twice, as the types are known only after the last row.
    """
    # Empty fields already read as null; the other tokens are mapped below.
    raw = spark.read.options(**_COMMON).option("header", True).option("inferSchema", False).csv(path)
    cleaned = raw.select(*[
        F.when(~F.col(c).isin(*(("",) if c in keep_tokens_in else null_tokens)), F.col(c)).alias(c)
        for c in raw.columns
    ])
    # Infer each column's type from the non-null texts in one pass.
    checks = []
    for c in raw.columns:
        col = F.col(c)
        checks.append(F.count(col).alias(f"{c}__n"))
        if c in keep_tokens_in:
            continue
        # A failed date costs far more than any other check, so only texts with both hyphens are tried.
        checks += [
            F.count_if(col.rlike(r"^[+-]?\d+$") & col.try_cast("bigint").isNotNull()).alias(f"{c}__whole"),
            F.count_if(col.rlike(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$")).alias(f"{c}__num"),
            F.count_if(col.rlike("-.*-") & F.try_to_date(col, "yyyy-MM-dd").isNotNull()).alias(f"{c}__date"),
        ]
    stats = cleaned.agg(*checks).first().asDict()
    typed = []
    for c in raw.columns:
        n = stats[f"{c}__n"]
        if c in keep_tokens_in or n == 0:
            typed.append(F.col(c))
        elif stats[f"{c}__date"] == n:
            typed.append(F.try_to_date(c, "yyyy-MM-dd").alias(c))
        elif stats[f"{c}__whole"] == n:
            typed.append(F.col(c).try_cast("bigint").alias(c))
        elif stats[f"{c}__num"] == n:
            typed.append(F.col(c).try_cast("double").alias(c))
        else:
            typed.append(F.col(c))
    return cleaned.select(*typed)


def read_csv_folders(spark: SparkSession, paths: dict, schema: StructType) -> DataFrame:
    """Read several headered CSV folders with one schema, tagged by their key."""
    parts = [read_csv_typed(spark, p, schema).withColumn("result", F.lit(k)) for k, p in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
