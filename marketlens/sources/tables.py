"""Read the input tables of a data folder with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a declared schema skips inference; Catalyst prunes the columns a
query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` by name, with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_input(spark: SparkSession, path: str, name: str, fmt: str | None = None) -> DataFrame:
    """A report input given by path: a headered CSV file or folder, or Parquet.

    ``name`` selects the declared schema and ``fmt`` the format ("csv" or
    "parquet"; by default CSV when the path ends in ``.csv``).  CSV is read by
    position with that schema, skipping one header line; fields may be quoted,
    with doubled quotes inside.
    """
    schema = TABLE_SCHEMAS[name]
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True)
                .option("escape", '"')
                .option("mode", "PERMISSIVE")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The tables of one data folder, read lazily on attribute access."""

    spark: SparkSession
    data_dir: str

    @property
    def stock_prices(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "stock_prices")

    @property
    def listed_companies(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "listed_companies")

    @property
    def ticker_history(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ticker_history")

    @property
    def industry_history(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "industry_history")

    @property
    def price_feed_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "price_feed_lines")
