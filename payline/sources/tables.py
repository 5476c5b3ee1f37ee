"""Table readers.

Tables are Parquet datasets named after the table under one base folder
(``<base>/<name>.parquet``). Readers return lazy DataFrames, so column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payline.schemas import STAGING_SCHEMA, USER_LIST_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the compensation store."""
    return spark.read.parquet(table_path(base, name))


def read_staging(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read staged upload lines with the declared all-text schema (no inference).

    ``fmt`` is ``parquet`` for exported tables or ``csv`` for sheets saved as
    comma-separated text with a header line.
    """
    reader = spark.read.schema(STAGING_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    return reader.parquet(path)


def read_user_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless UTF-8 tab-separated list of (id, first name, last name)."""
    return (
        spark.read.schema(USER_LIST_SCHEMA)
        .option("sep", "\t")
        .option("header", False)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


class Tables:
    """The compensation store under one base folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def staging(self) -> DataFrame:
        return read_staging(self.spark, table_path(self.base, "comp_staging"))
