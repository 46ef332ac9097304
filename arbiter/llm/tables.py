"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.config import fresh_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a corpus folder, stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Work before this point is never repeated, a lost executor costs only its running tasks, and
    Spark knows the table's real size when it plans the next join.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a key that is unique per row, also where ids are NULL or repeat."""
    return df.withColumn(name, F.monotonically_increasing_id())
