"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starledger.session import scratch_path

#: Where saved() has written the tables that are still in use here.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and read it back.

    The result no longer depends on the steps that made it, so a lost executor
    costs a read and not a recomputation, and later plans know its true size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Free the disk that a result of saved() takes, once nothing reads it any more; other tables are left alone."""
    if path := _folders.pop(table, None):
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def dealt(df: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """df dealt out by columns over so many tasks, if the session's number of shuffle partitions is smaller."""
    return df.repartition(tasks, *columns) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def saved_once(spark: SparkSession, make: Callable[[], DataFrame], folder: str) -> DataFrame:
    """The table that an earlier call finished in folder, or else that of make, written there.

    Each attempt has a folder of its own, and only a finished one holds the mark
    of success, so what a broken attempt left behind is never read.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    if found:
        return spark.read.parquet(found[0].getPath().getParent().toString())
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    made = make()
    made.write.parquet(path)
    return spark.read.schema(made.schema).parquet(path)
