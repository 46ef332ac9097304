"""Model calls in waves, so that a failure repeats few of them.

A call costs money, and a task that fails repeats all of its calls. Requests are therefore dealt into waves that give
each task a bounded number of calls. The results of a wave are stored before the next one starts; together they are the
ledger of all calls made. A job that is started again with the same folder makes only the calls of unfinished waves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.operators.inference import REQUEST_KEY, RESULT_SCHEMA, Backend, ChatBackend, generate
from arbiter.storage import committed_versions, next_version

#: Calls of one task, and so the most that its failure repeats (give or take the spread of a hash).
CALLS_PER_TASK = 200


def _written_once(make: Callable[[], DataFrame], folder: str, partition_by: tuple[str, ...] = ()) -> str:
    """Where the complete copy of a table lies below ``folder``; it is made and written if there is none yet.

    Every attempt has a folder of its own, so what a failed one left behind is neither used nor removed.
    """
    spark = SparkSession.active()
    done = committed_versions(spark, folder, "attempt")
    if done:
        return f"{folder}/attempt={done[0]}"
    path = f"{folder}/attempt={next_version(spark, folder, 'attempt')}"
    make().write.partitionBy(*partition_by).mode("errorifexists").parquet(path)
    return path


def call_in_waves(requests: DataFrame, backend: Backend, folder: str, calls_per_task: int = CALLS_PER_TASK) -> DataFrame:
    """The results of all ``requests``, each wave stored below ``folder``."""
    spark = requests.sparkSession

    def dealt() -> DataFrame:
        at_once = calls_per_task * (backend.n_tasks if isinstance(backend, ChatBackend) else 1)
        n_waves = max(1, -(-requests.count() // at_once))
        return requests.withColumn("wave", F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(n_waves))).repartition("wave")

    stored = spark.read.parquet(_written_once(dealt, f"{folder}/requests", ("wave",)))
    waves = sorted(r.wave for r in stored.select("wave").distinct().collect())
    made = [_written_once(lambda: generate(stored.where(F.col("wave") == n), backend), f"{folder}/results/{n}") for n in waves]
    return spark.read.schema(RESULT_SCHEMA).parquet(*made) if made else spark.createDataFrame([], RESULT_SCHEMA)
