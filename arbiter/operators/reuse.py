"""Asking each distinct request once: stored answers that serve every record with the same request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.functions import text
from arbiter.operators.replies import answer_outcome


def answer_requests(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Both answer requests of every record, with what came of them.

    Requests with equal ``request`` ask the same endpoint the same with the same system prompt. ``turn`` is their order:
    by start of the run, run, record, and the fine-tuned model before the base model.
    """
    asked = runs.select("run_id", "started_at", "system_prompt", "ft_deployment_id", "pv_deployment_id")
    both = []
    for place, (stage, endpoint, reply) in enumerate((("fine_tuned", "ft_deployment_id", "F"), ("base", "pv_deployment_id", "B"))):
        r = F.col(reply)
        parsed = F.coalesce(r.isNotNull() & (answer_outcome(r.success, r.content, r.decoded) == "ok"), F.lit(False))
        both.append(F.struct(
            F.lit(stage).alias("stage"), F.lit(place).alias("place"), F.col(endpoint).alias("endpoint"), parsed.alias("parsed"),
            F.when(parsed, r.decoded.answer).alias("answer")))
    rows = outcomes.join(asked, "run_id").select(
        "run_id", "record_index", "started_at", "system_prompt", text.full_message(F.col("messages")).alias("message"), F.inline(F.array(*both)))
    whole = F.to_json(F.struct("endpoint", "system_prompt", "message"), {"ignoreNullFields": "false"})
    return rows.select(
        "run_id", "record_index", "stage", F.sha2(whole, 256).alias("request"),
        F.struct("started_at", "run_id", "record_index", "place").alias("turn"), "parsed", "answer")


def first_answers(requests: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The first usable answer to every distinct request: ``request``, ``source`` (its turn) and ``answer``.

    ``known`` holds answers stored by earlier evaluations. Equal requests are reduced before they are shuffled, so one
    that most records share is no burden to any task.
    """
    found = requests.where("parsed").select("request", F.col("turn").alias("source"), "answer")
    if known is not None:
        found = found.unionByName(known)
    return found.groupBy("request").agg(F.min("source").alias("source"), F.min_by(F.struct("answer"), "source").alias("a")).select(
        "request", "source", "a.answer")


def reuse_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Which requests have to be sent, and the answer that all equal ones share.

    Requests are sent in turn until one is answered usably; later ones take its answer. If none is, all are sent.
    """
    j = requests.select("run_id", "record_index", "stage", "request", "turn").join(answers, "request", "left")
    return j.select(
        "run_id", "record_index", "stage", (F.col("source").isNull() | (F.col("turn") <= F.col("source"))).alias("sent"),
        F.col("source.run_id").alias("source_run_id"), F.col("source.record_index").alias("source_record_index"), "answer")
