"""Finishing a stopped evaluation, and retrying failed calls.

A call is *done* once any reply is stored for its (run, record, stage), failed
or not. Resuming asks only for calls that are not done: both answers of every
taken record, and the judge where both answers parsed. Because the list is
derived from the stored replies alone, rerunning after another stop returns
only what is still missing, and new replies are appended beside the stored
ones, never rewriting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.config import fresh_folder
from arbiter.operators import inference, records, status
from arbiter.operators.replies import answer_outcome, final_replies
from arbiter.schemas import REPLY_COLUMNS


def pending_calls(runs: DataFrame, records_df: DataFrame, replies: DataFrame) -> DataFrame:
    """The calls each run still needs: (run_id, record_index, stage, deployment_id)."""
    taken = records.taken_records(runs, records_df).select("run_id", "record_index")
    o = status.outcomes_from_results(taken, final_replies(replies))
    ok = {
        s: F.coalesce(answer_outcome(F.col(f"{s}.success"), F.col(f"{s}.content"), F.col(f"{s}.decoded")) == "ok", F.lit(False))
        for s in ("F", "B")
    }
    stages = F.array(
        F.when(F.col("F").isNull(), F.lit("fine_tuned")),
        F.when(F.col("B").isNull(), F.lit("base")),
        F.when(F.col("J").isNull() & ok["F"] & ok["B"], F.lit("judge")),
    )
    needed = o.select("run_id", "record_index", F.explode(F.filter(stages, lambda x: x.isNotNull())).alias("stage"))
    ids = runs.select("run_id", "ft_deployment_id", "pv_deployment_id", "judge_deployment_id")
    j = needed.join(ids, "run_id", "inner")
    dep = (
        F.when(F.col("stage") == "fine_tuned", F.col("ft_deployment_id"))
        .when(F.col("stage") == "base", F.col("pv_deployment_id"))
        .otherwise(F.col("judge_deployment_id"))
    )
    return j.select("run_id", "record_index", "stage", dep.alias("deployment_id"))


def new_replies(results: DataFrame, requests: DataFrame, attempt: F.Column | int = 1) -> DataFrame:
    """Call results shaped as stored replies, with ids derived from the call and attempt."""
    now = F.current_timestamp().cast("timestamp_ntz")
    att = attempt if isinstance(attempt, F.Column) else F.lit(attempt)
    j = results.join(requests.select("run_id", "record_index", "stage", "deployment_id"),
                     ["run_id", "record_index", "stage"], "inner").withColumn("attempt", att.cast("int"))
    rid = F.abs(F.xxhash64("run_id", "record_index", "stage", "attempt", F.lit("reply")))
    return j.select(
        rid.alias("reply_id"), "run_id", "record_index", "stage", "deployment_id", "attempt",
        now.alias("requested_at"), now.alias("received_at"), "success", "content", "error",
        F.lit(None).cast("bigint").alias("latency_ms"),
    ).select(*REPLY_COLUMNS)


def resume(spark: SparkSession, runs: DataFrame, records_df: DataFrame, deployments: DataFrame,
           replies_path: str, backend: inference.Backend) -> DataFrame:
    """Make the pending calls with ``backend`` and append their replies at ``replies_path``.

    Answer calls are made first and stored, so judge calls newly made necessary
    by them are found by the next resume.
    """
    replies = spark.read.parquet(replies_path)
    todo = pending_calls(runs, records_df, replies)
    taken = records.with_sections(records.taken_records(runs, records_df))
    answer_req = inference.chat_requests(runs, taken, deployments).join(
        todo.where(F.col("stage") != "judge").select("run_id", "record_index", "stage"),
        ["run_id", "record_index", "stage"], "left_semi",
    )
    o = status.record_outcomes(runs, records_df, replies)
    judge_req = inference.judge_requests(runs, status.judge_inputs(o), deployments).join(
        todo.where(F.col("stage") == "judge").select("run_id", "record_index"), ["run_id", "record_index"], "left_semi"
    )
    requests = answer_req.unionByName(judge_req)
    # Stored before anything else reads them: a second evaluation would make every call again.
    made = _store(new_replies(inference.generate(requests, backend), requests), fresh_folder(spark, "resumed"))
    made.write.mode("append").parquet(replies_path)
    return made


def retry_failed_calls(spark: SparkSession, runs: DataFrame, records_df: DataFrame, replies: DataFrame,
                       max_rounds: int = 3) -> DataFrame:
    """Replay the stored history of retries round by round, then re-evaluate.

    Round 0 holds each call's first attempt only. In each later round, every
    call whose latest result failed or came back empty is retried: its next
    stored attempt becomes its result; a call without one is settled. Rounds stop
    when no attempt is left or at ``max_rounds``. Each round is written to storage
    to cut the lineage. Returns one row per round and run with that run's calls
    retried and recovered and its records that end ``ok``.
    """
    folder = fresh_folder(spark, "retries")
    distinct = replies.dropDuplicates(["reply_id"])
    by_attempt = distinct.groupBy("run_id", "record_index", "stage", "attempt").agg(
        F.max_by(F.struct("success", "content", "error", "reply_id"), F.struct("received_at", "reply_id")).alias("r")
    ).select("run_id", "record_index", "stage", "attempt", "r.*")
    current = by_attempt.where(F.col("attempt") == 1).drop("attempt").withColumn("tries", F.lit(1))
    current = _store(current, f"{folder}/round=0")
    taken = records.taken_records(runs, records_df).select("run_id", "record_index")
    summaries = [_round_summary(taken, current, 0)]
    for rnd in range(1, max_rounds + 1):
        failed = ~F.col("success") | F.col("content").isNull()
        retry = current.where(failed).select("run_id", "record_index", "stage", (F.col("tries") + 1).alias("attempt"))
        answers = by_attempt.join(retry, ["run_id", "record_index", "stage", "attempt"], "inner")
        replaced = current.join(answers.select("run_id", "record_index", "stage", F.lit(True).alias("_new")),
                                ["run_id", "record_index", "stage"], "left")
        kept = replaced.where(F.col("_new").isNull()).drop("_new")
        got = answers.select("run_id", "record_index", "stage", "success", "content", "error", "reply_id",
                             F.col("attempt").alias("tries"))
        nxt = _store(kept.unionByName(got), f"{folder}/round={rnd}")
        if nxt.where(F.col("tries") == rnd + 1).isEmpty():
            break
        summaries.append(_round_summary(taken, nxt, rnd))
        current = nxt
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _round_summary(taken: DataFrame, current: DataFrame, rnd: int) -> DataFrame:
    """Records and retried calls per run after a round, whose results have one try more than rounds so far."""
    retried = (F.col("tries") == rnd + 1) if rnd else F.lit(False)
    calls = current.groupBy("run_id").agg(
        F.count_if(retried).alias("calls_retried"),
        F.count_if(retried & F.col("success") & F.col("content").isNotNull()).alias("calls_recovered"))
    o = status.outcomes_from_results(taken, current).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("status") == "ok").alias("n_ok"))
    return o.join(calls, "run_id", "left").select(
        F.lit(rnd).alias("round"), "run_id", "n_records", "n_ok",
        F.coalesce("calls_retried", F.lit(0)).alias("calls_retried"), F.coalesce("calls_recovered", F.lit(0)).alias("calls_recovered"))
