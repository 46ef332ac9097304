"""Session-level settings shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Token cap sent with every answer and judge request unless the caller overrides it.
DEFAULT_MAX_COMPLETION_TOKENS = 32678

#: Settings the jobs expect; callers building their own session may apply them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Model calls are not idempotent: a speculative copy of a task would call twice.
    "spark.speculation": "false",
}


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored model stages, result tables and streaming checkpoints live below it, so
    that a lost executor never takes the only copy of a stage with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for stored stages")
        # A local session has one machine, so a fresh local folder is shared by every task.
        root = tempfile.mkdtemp(prefix="arbiter-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
