"""Model calls: chat requests, backends and ``generate``.

A backend turns a table of chat requests into a table of call results
``(success, content, error)``:

* ``RecordedBackend`` answers from stored replies (the final reply of each
  call). It is a join, so a whole evaluation can be replayed, audited or
  re-scored at any scale without calling a model.
* ``ChatBackend`` calls a live model through a picklable factory of clients with
  a ``complete(request) -> str | None`` method. Requests are spread over
  ``tasks`` partitions and each task makes its calls from ``threads`` threads,
  so at most ``tasks * threads`` calls are in flight across the cluster. One
  client is built per task. Any exception becomes ``success = False`` with its
  message. A task retry repeats its calls (at-least-once delivery), so calls are
  made in stored waves (``arbiter.plans.waves``) and speculative execution must
  stay off.
* ``EchoBackend`` is a deterministic ``ChatBackend`` client for tests and dry
  runs: answers echo the question, verdicts are derived from a hash.
"""

from __future__ import annotations

import hashlib
import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbiter.config import DEFAULT_MAX_COMPLETION_TOKENS
from arbiter.operators.replies import final_replies
from arbiter.workers import ship_by_value

ship_by_value(__name__)

REQUEST_KEY = ("run_id", "record_index", "stage")
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("record_index", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("content", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _message(role: str, content: F.Column) -> F.Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def chat_requests(
    runs: DataFrame,
    taken: DataFrame,
    deployments: DataFrame,
    max_completion_tokens: int = DEFAULT_MAX_COMPLETION_TOKENS,
) -> DataFrame:
    """Two requests per taken record, fine-tuned then base, with the run's system prompt.

    ``taken`` carries ``full_message`` (the extracted prompt; '' when the marker is
    missing, and such records are still asked).
    """
    names = F.broadcast(deployments.select("deployment_id", "deployment_name"))
    r = runs.select("run_id", "system_prompt", "ft_deployment_id", "pv_deployment_id")
    j = taken.select("run_id", "record_index", "full_message").join(r, "run_id", "inner")
    stages = F.array(
        F.struct(F.lit("fine_tuned").alias("stage"), F.col("ft_deployment_id").alias("deployment_id")),
        F.struct(F.lit("base").alias("stage"), F.col("pv_deployment_id").alias("deployment_id")),
    )
    both = j.select("run_id", "record_index", "system_prompt", "full_message", F.inline(stages))
    both = both.join(names, "deployment_id", "left")
    return both.select(
        "run_id", "record_index", "stage", "deployment_id",
        F.col("deployment_name").alias("model"),
        F.array(_message("system", F.col("system_prompt")), _message("user", F.col("full_message"))).alias("messages"),
        F.lit(max_completion_tokens).cast("int").alias("max_completion_tokens"),
    )


def judge_requests(
    runs: DataFrame,
    judge_inputs: DataFrame,
    deployments: DataFrame,
    max_completion_tokens: int = DEFAULT_MAX_COMPLETION_TOKENS,
) -> DataFrame:
    """One judge request per record: the run's rubric as system text, the judge input as user text."""
    names = F.broadcast(deployments.select("deployment_id", "deployment_name"))
    r = runs.select("run_id", "evaluation_prompt", F.col("judge_deployment_id").alias("deployment_id"))
    j = judge_inputs.join(r, "run_id", "inner").join(names, "deployment_id", "left")
    return j.select(
        "run_id", "record_index", F.lit("judge").alias("stage"), "deployment_id",
        F.col("deployment_name").alias("model"),
        F.array(_message("system", F.col("evaluation_prompt")), _message("user", F.col("judge_input"))).alias("messages"),
        F.lit(max_completion_tokens).cast("int").alias("max_completion_tokens"),
    )


class Backend:
    """Turns requests into call results; see the module docstring."""

    def results(self, requests: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass
class RecordedBackend(Backend):
    """Answers each request with the stored final reply of that (run, record, stage)."""

    replies: DataFrame
    #: True when ``replies`` already holds one final reply per call (see ``final_results``).
    already_final: bool = False

    def final_results(self) -> DataFrame:
        """The final result of every stored call: key, success, content, error."""
        if self.already_final:
            return self.replies.select(*REQUEST_KEY, "success", "content", "error")
        return final_replies(self.replies).select(*REQUEST_KEY, "success", "content", "error")

    def results(self, requests: DataFrame) -> DataFrame:
        """Requests (their columns kept) with the stored result; NULL result when none is stored."""
        finals = self.final_results()
        kept = [c for c in requests.columns if c not in ("messages", "success", "content", "error")]
        return requests.select(*kept).join(finals, list(REQUEST_KEY), "left")


def _call_one(client, request: dict) -> tuple:
    try:
        text = client.complete(request)
        return True, text, None
    except Exception as e:  # every failure of a call is kept as data
        return False, None, f"{type(e).__name__}: {e}" if str(e) else type(e).__name__


@dataclass
class ChatBackend(Backend):
    """A live model behind ``client_factory() -> client`` with ``client.complete(request)``.

    ``max_workers`` bounds calls in flight across the whole cluster; ``pause_seconds``
    is slept by a thread after each successful call, as a simple rate limit.
    """

    client_factory: Callable[[], object]
    max_workers: int = 8
    threads_per_task: int = 4
    pause_seconds: float = 0.0

    @property
    def n_threads(self) -> int:
        return max(1, min(self.threads_per_task, self.max_workers))

    @property
    def n_tasks(self) -> int:
        return max(1, self.max_workers // self.n_threads)

    def results(self, requests: DataFrame) -> DataFrame:
        threads, tasks = self.n_threads, self.n_tasks
        factory, pause = self.client_factory, self.pause_seconds

        def run_partition(batches):
            client = factory()

            def one(row):
                ok, text, err = _call_one(client, row)
                if ok and pause:
                    time.sleep(pause)
                return ok, text, err

            with ThreadPoolExecutor(max_workers=threads) as pool:
                for pdf in batches:
                    rows = pdf.to_dict("records")
                    out = list(pool.map(one, rows))
                    yield pd.DataFrame(
                        {
                            "run_id": pdf["run_id"], "record_index": pdf["record_index"], "stage": pdf["stage"],
                            "success": [o[0] for o in out], "content": [o[1] for o in out],
                            "error": [o[2] for o in out],
                        }
                    )

        cols = ["run_id", "record_index", "stage", "model", "messages", "max_completion_tokens"]
        return requests.select(*cols).repartition(tasks).mapInPandas(run_partition, RESULT_SCHEMA)


def generate(requests: DataFrame, backend: Backend) -> DataFrame:
    """One call result per request: ``run_id, record_index, stage, success, content, error``."""
    return backend.results(requests).select(*[f.name for f in RESULT_SCHEMA.fields])


def generate_pair(results: DataFrame, taken: DataFrame) -> DataFrame:
    """The fine-tuned and base call results of every taken record side by side."""
    fields = ("success", "content", "error")
    per = results.groupBy("run_id", "record_index").agg(
        *[
            F.first(F.when(F.col("stage") == stage, F.struct(*fields)), ignorenulls=True).alias(p)
            for stage, p in (("fine_tuned", "ft"), ("base", "pv"))
        ]
    )
    j = taken.select("run_id", "record_index").join(per, ["run_id", "record_index"], "left")
    return j.select(
        "run_id", "record_index",
        *[F.col(f"{p}.{f}").alias(f"{p}_{f}") for p in ("ft", "pv") for f in fields],
    )


class EchoClient:
    """Deterministic replies: the answer echoes the user text, the verdict comes from a hash."""

    def __init__(self, fail_every: int = 0):
        self.fail_every = fail_every

    def complete(self, request: dict) -> str | None:
        messages = list(request["messages"])
        user = messages[-1]["content"] or ""
        digest = int(hashlib.md5(user.encode("utf-8")).hexdigest()[:8], 16)
        if self.fail_every and digest % self.fail_every == 0:
            raise TimeoutError("model endpoint timed out")
        if request.get("stage") == "judge" or user.startswith("question: "):
            ref, base, ft = (50 + digest % 51) / 100, (30 + (digest >> 7) % 71) / 100, (40 + (digest >> 14) % 61) / 100
            best = max((ref, "reference_answer"), (ft, "fine_tuned_answer"), (base, "base_answer"))[1]
            return json.dumps({
                "best_answer": best,
                "reference_answer_score": ref, "base_answer_score": base, "fine_tuned_answer_score": ft,
                "reference_answer_scoring_reasoning": "echo", "base_answer_scoring_reasoning": "echo",
                "fine_tuned_answer_scoring_reasoning": "echo",
            })
        return json.dumps({"answer": f"[{request['model']}] {user[:60]}"})


def echo_backend(max_workers: int = 4, fail_every: int = 0) -> ChatBackend:
    return ChatBackend(client_factory=lambda: EchoClient(fail_every), max_workers=max_workers, threads_per_task=2)
