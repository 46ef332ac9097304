"""Stored model replies: redeliveries, retries and the final reply of each call.

``model_replies`` keeps every call result as it arrived. A redelivered result
repeats the whole row (same ``reply_id``); a retried call is a new ``reply_id``
with a higher ``attempt``. The *final* reply of a (run, record, stage) is the one
with the highest attempt, then the latest arrival, then the highest reply id.

Partitioning: replies are hash-partitioned once on ``(run_id, record_index)``.
That one shuffle satisfies every later step keyed by a superset of those
columns - collapsing copies per reply id, choosing the final reply per stage,
and pivoting the three stages of a record - and it is the partitioning the join
with the records needs. The large run spreads over all partitions because the
record index is part of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.functions.replies import ANSWER_PART, with_decoded
from arbiter.schemas import REPLY_COLUMNS

CALL_KEY = ("run_id", "record_index", "stage")
RECORD_KEY = ("run_id", "record_index")


def _final_order() -> F.Column:
    return F.struct("attempt", "received_at", "reply_id")


def final_replies(replies: DataFrame) -> DataFrame:
    """One row per (run_id, record_index, stage): the final reply and its counts.

    ``n_attempts`` is the number of distinct reply ids of the call and
    ``n_deliveries`` the number of stored copies of the final one.
    """
    cols = [c for c in REPLY_COLUMNS if c not in ("reply_id",) + CALL_KEY]
    per_reply = (
        replies.repartition(*RECORD_KEY)
        .groupBy(*CALL_KEY, "reply_id")
        .agg(F.count(F.lit(1)).alias("n_deliveries"), *[F.any_value(c).alias(c) for c in cols])
    )
    payload = F.struct("reply_id", *cols, "n_deliveries")
    finals = per_reply.groupBy(*CALL_KEY).agg(
        F.max_by(payload, _final_order()).alias("r"), F.count(F.lit(1)).alias("n_attempts")
    )
    return finals.select(
        *CALL_KEY,
        F.col("r.reply_id").alias("reply_id"),
        *[F.col(f"r.{c}").alias(c) for c in cols],
        "n_attempts",
        F.col("r.n_deliveries").alias("n_deliveries"),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """The final reply of every call, in the column order of the replies table."""
    f = final_replies(replies)
    return f.select(*CALL_KEY, *[c for c in REPLY_COLUMNS if c not in CALL_KEY], "n_attempts", "n_deliveries")


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply id; rows sharing a reply id are copies of one result."""
    return replies.dropDuplicates(["reply_id"])


def decoded_final_replies(replies: DataFrame) -> DataFrame:
    """Final replies with their strictly decoded content in ``decoded``."""
    return with_decoded(final_replies(replies), F.col("content"), "decoded", ANSWER_PART)


def answer_outcome(success: F.Column, content: F.Column, decoded: F.Column) -> F.Column:
    """Decoding outcome of an answer reply: call_failed, no_content, bad_json, missing or ok."""
    return (
        F.when(~success, "call_failed")
        .when(content.isNull(), "no_content")
        .when(~decoded.getField("valid"), "bad_json")
        .when(~decoded.getField("has_answer"), "missing")
        .otherwise("ok")
    )


def judge_outcome(success: F.Column, content: F.Column, decoded: F.Column) -> F.Column:
    """Decoding outcome of a judge reply: call_failed, no_content, bad_json, not_object or ok."""
    return (
        F.when(~success, "call_failed")
        .when(content.isNull(), "no_content")
        .when(~decoded.getField("valid"), "bad_json")
        .when(decoded.getField("kind") != "object", "not_object")
        .otherwise("ok")
    )


# Reference SQL (DuckDB) of ``latest_replies``, over a view named ``model_replies``.
FINAL_REPLIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_replies),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, record_index, stage
                                   ORDER BY attempt DESC, received_at DESC, reply_id DESC) AS rn,
             count(*) OVER (PARTITION BY run_id, record_index, stage) AS n_attempts FROM d),
c AS (SELECT reply_id, count(*) AS n_deliveries FROM model_replies GROUP BY reply_id)
SELECT r.run_id, r.record_index, r.stage, r.reply_id, r.deployment_id, r.attempt, r.requested_at, r.received_at,
       r.success, r.content, r.error, r.latency_ms, r.n_attempts, c.n_deliveries
FROM r JOIN c ON c.reply_id = r.reply_id WHERE rn = 1
"""
