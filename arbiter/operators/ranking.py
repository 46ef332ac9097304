"""Dense 1..N ranks over a whole table without moving it into one task.

A window without ``partitionBy`` sends every row to a single task. Instead the
table is range-partitioned by the ordering (a distributed sort), each partition
numbers its own rows, and a tiny table of per-partition counts (one row per
partition, so its size is bounded by the partition count) gives every partition
its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbiter.config import fresh_folder


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 for the first row under ``order``, dense with no gaps.

    ``order`` must break every tie (end it with a unique key) so the ranking is
    deterministic however the data is split.
    """
    parted = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    # Rows and counts must come from one and the same split, so the numbered rows are stored once.
    path = fresh_folder(df.sparkSession, "ranked")
    local.write.parquet(path)
    local = df.sparkSession.read.schema(local.schema).parquet(path)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = local.join(offsets, "_part", "left")
    return ranked.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    ).drop("_part", "_local", "_offset")
