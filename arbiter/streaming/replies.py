"""Streaming jobs over arriving model replies.

Replies arrive as files of rows (any order, late rows included, redelivered
copies repeating a whole row). Every job keeps its progress in a checkpoint
folder, so it can be stopped and restarted - on another cluster if need be -
without losing or repeating a reply:

* ``ingest_replies``: exactly one stored row per reply id. The de-duplication
  state lives in the state store, and the file sink commits each micro-batch
  exactly once. No watermark is set, because a redelivery may come at any time
  and no late row may be dropped; the state holds one key per reply.
* ``quarantine_replies``: valid replies and dead letters written to two tables
  per micro-batch; a replayed micro-batch whose output is committed is skipped.
* ``track_progress``: per-run counts kept current through de-duplicated facts
  about calls and records, whose per-batch counts update a per-run table.
* ``upsert_scores_stream``: each micro-batch merged into a stored scores table
  (``arbiter.plans.upsert``), which is idempotent on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbiter.functions.replies import with_decoded
from arbiter.operators.status import JUDGE_ERROR_PREFIX
from arbiter.schemas import REPLIES, REPLY_COLUMNS
from arbiter.storage import committed, committed_versions
from arbiter.workers import ship_by_value

ship_by_value(__name__)


#: Size of the files that a micro-batch takes. Every batch has fixed costs, so their number must not follow that of the files.
BYTES_PER_BATCH = 1 << 30


def read_reply_stream(spark: SparkSession, source: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Reply files below ``source`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(REPLIES)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source)
    )


def write_batch_once(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output; a replayed batch whose output is committed is skipped.

    A replay after a failed attempt appends into the attempt's folder, which holds
    no committed data files (Spark moves files in only when a write commits).
    """
    spark = df.sparkSession
    if committed(spark, path):
        return
    df.write.mode("append").parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_replies(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append each distinct reply once to the Parquet table at ``target``."""
    distinct = stream.select(*REPLY_COLUMNS).dropDuplicates(["reply_id"])
    _run(distinct.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def quarantine_replies(stream: DataFrame, valid_target: str, dead_target: str, checkpoint: str) -> None:
    """Dead letters (success, content present, not valid JSON) apart from the valid replies."""
    distinct = stream.select(*REPLY_COLUMNS).dropDuplicates(["reply_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        d = with_decoded(batch, F.col("content"), "_d", ("valid", "error"))
        bad = F.col("success") & F.col("content").isNotNull() & ~F.col("_d.valid")
        message = F.when(F.col("stage") == "judge", F.concat(F.lit(JUDGE_ERROR_PREFIX), F.col("_d.error"))).otherwise(
            F.col("_d.error")
        )
        # Kept for both writes: reading the batch again would repeat the de-duplication and the decoding.
        d = d.withColumn("_bad", F.coalesce(bad, F.lit(False))).persist()
        dead = d.where("_bad").select("reply_id", "run_id", "record_index", "stage", "content", message.alias("error"))
        write_batch_once(dead, f"{dead_target}/batch={batch_id}")
        write_batch_once(d.where(~F.col("_bad")).select(*REPLY_COLUMNS), f"{valid_target}/batch={batch_id}")
        d.unpersist()

    _run(distinct.writeStream.foreachBatch(write_batch), checkpoint)


PROGRESS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("n_calls", T.LongType()),
        T.StructField("n_answered", T.LongType()),
        T.StructField("n_judged", T.LongType()),
        T.StructField("last_received_at", T.TimestampNTZType()),
    ]
)


def latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest committed ``batch=<n>`` snapshot below ``folder`` (n < ``before``), or an empty table."""
    done = [n for n in committed_versions(spark, folder, "batch") if before is None or n < before]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={max(done)}")


def track_progress(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep ``target`` (snapshots ``batch=<n>``) at the per-run progress of all replies seen.

    Each reply states facts: a call was made, a record has an answer of a stage, or of either, or a verdict. A fact
    counts when it is first seen. Records with both answers are those of one stage plus those of the other, less
    those with either.
    """
    record, stage = F.col("record_index"), F.col("stage")
    judged = (stage == "judge") & F.col("success") & F.col("content").isNotNull()
    facts = F.array(
        F.struct(F.lit("call").alias("fact"), F.col("reply_id").alias("id")),
        F.when(stage.isin("fine_tuned", "base"), F.struct(stage.alias("fact"), record.alias("id"))),
        F.when(stage.isin("fine_tuned", "base"), F.struct(F.lit("either").alias("fact"), record.alias("id"))),
        F.when(judged, F.struct(F.lit("judged").alias("fact"), record.alias("id"))),
    )
    known = stream.select("run_id", "received_at", F.inline(F.filter(facts, lambda x: x.isNotNull())))
    new = known.dropDuplicates(["run_id", "fact", "id"])

    def count(fact: str) -> F.Column:
        return F.count_if(F.col("fact") == fact)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        old = latest_snapshot(batch.sparkSession, target, PROGRESS, before=batch_id)
        inc = batch.groupBy("run_id").agg(
            count("call").alias("c"), (count("fine_tuned") + count("base") - count("either")).alias("a"),
            count("judged").alias("j"), F.max("received_at").alias("t"),
        )
        merged = old.join(inc, "run_id", "full_outer").select(
            "run_id",
            (F.coalesce("n_calls", F.lit(0)) + F.coalesce("c", F.lit(0))).alias("n_calls"),
            (F.coalesce("n_answered", F.lit(0)) + F.coalesce("a", F.lit(0))).alias("n_answered"),
            (F.coalesce("n_judged", F.lit(0)) + F.coalesce("j", F.lit(0))).alias("n_judged"),
            F.greatest("last_received_at", "t").alias("last_received_at"),
        )
        write_batch_once(merged, f"{target}/batch={batch_id}")

    _run(new.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def upsert_scores_stream(stream: DataFrame, store, checkpoint: str) -> None:
    """Merge every micro-batch of replies into ``store`` (a ``ScoresStore``)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    _run(stream.select(*REPLY_COLUMNS).writeStream.foreachBatch(write_batch), checkpoint)
