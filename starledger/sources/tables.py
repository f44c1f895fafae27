"""Typed reads of a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LANDED_SCHEMAS, WAREHOUSE_COLUMNS, columns, warehouse_schema


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], warehouse_schema(table))


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads one stored warehouse table with its declared schema; absent reads as empty."""
    if not path_exists(spark, path):
        return empty_table(spark, table)
    return spark.read.schema(warehouse_schema(table)).parquet(path).select(*columns(table))


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = LANDED_SCHEMAS[name]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class TableDir:
    """A folder holding ``<table>.parquet`` for warehouse and landed tables.

    This is the read-only starting point of a warehouse: the stored history and
    the landed input of the coming runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in WAREHOUSE_COLUMNS:
            return read_parquet_table(self.spark, self.path(name), name)
        return read_landed(self.spark, self.path(name), name)

    # Convenience accessors used throughout the jobs.
    def pages(self) -> DataFrame:
        return self.table("listing_pages")

    def payloads(self) -> DataFrame:
        return self.table("language_payloads")

    def accounts(self) -> DataFrame:
        return self.table("tracked_accounts")

