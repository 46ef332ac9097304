"""Exact summary statistics per group from the counts of distinct values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(values: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
    """``n``, ``mean``, ``std`` (of a sample), ``min``, interpolated ``quantiles`` and ``max`` of ``value`` per group.

    Equal values are counted before they are shuffled, and quantiles are picked by running totals over the sorted
    counts, so no aggregation state grows with the number of values. NULL values count for nothing; a group
    with no other has a count of 0 and NULL statistics.
    """
    x, n = F.col(value), F.col("_n")
    counts = values.groupBy(*keys, value).agg(F.count(value).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy(x.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"_upto": F.sum("_n").over(upto), "_total": F.sum("_n").over(group)})
    counts = counts.withColumn("_mean", F.sum(x * n).over(group) / F.nullif("_total", F.lit(0)))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - n), x))

    picked = []
    for name, share in quantiles.items():
        place = F.lit(float(share)) * (F.col("_total") - 1)
        picked += [at(F.floor(place)).alias(f"{name}_low"), at(F.ceil(place)).alias(f"{name}_high")]
    groups = counts.groupBy(*keys).agg(
        F.max("_total").alias("n"), F.max("_mean").alias("mean"), F.sum(n * (x - F.col("_mean")) ** 2).alias("_squares"),
        F.min(x).alias("min"), F.max(x).alias("max"), *picked)
    between = {
        name: F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * F.pmod(F.lit(float(share)) * (F.col("n") - 1), F.lit(1.0))
        for name, share in quantiles.items()
    }
    return groups.select(
        *keys, "n", "mean", F.when(F.col("n") >= 2, F.sqrt(F.col("_squares") / (F.col("n") - 1))).alias("std"), "min",
        *[c.alias(name) for name, c in between.items()], "max")
