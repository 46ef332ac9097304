"""The whole evaluation over a table of question records.

1. Take the records: run limits applied, negative limits rejected.
2. Ask the fine-tuned and base models (two calls per record), then, for records whose two answers parsed, the judge
   (at most one call). Calls of a live model are made in waves, each **stored** before the next, so that a failure
   repeats few of them. A recorded backend has all results at hand, and the three stages are decoded in one pass.
3. Store every record with its decoded replies and its status, and from that the scores, the answers (every taken
   record), the dead letters and the run metrics.

Stored tables live in a folder below ``spark.checkpoint.dir`` (or one the caller names); a lost executor loses no
stage. They are not partitioned by run: a store may hold millions of runs, and one folder per run would drown the
file system in small files. Per-run folders exist only in the CSV/JSON export (``arbiter.sources.results``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arbiter.config import DEFAULT_MAX_COMPLETION_TOKENS, fresh_folder
from arbiter.operators import inference, records, status
from arbiter.plans.artifacts import answers_with_nested
from arbiter.plans.waves import call_in_waves
from arbiter.storage import next_version
from arbiter.tables import EvalTables


@dataclass(frozen=True)
class EvaluationOutput:
    outcomes: DataFrame
    scores: DataFrame
    answers: DataFrame
    dead_letters: DataFrame
    metrics: DataFrame
    statuses: DataFrame
    calls: DataFrame
    folder: str


def store(df: DataFrame, path: str, partition_by: tuple = ()) -> DataFrame:
    """Write ``df`` once as Parquet to a new ``path`` and continue from the stored copy.

    The write fails if ``path`` exists: a stored stage is never replaced.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def evaluate_records(
    spark: SparkSession,
    tables: EvalTables,
    backend: inference.Backend,
    folder: str,
    max_completion_tokens: int = DEFAULT_MAX_COMPLETION_TOKENS,
    separator: str = "",
) -> tuple[DataFrame, str]:
    """Every taken record with its decoded replies and status, stored in a new version below ``folder``, which is named too."""
    taken = records.taken_records(tables.runs, tables.records)
    if isinstance(backend, inference.RecordedBackend):
        outcomes = status.outcomes_from_results(taken, backend.final_results())
    else:
        requests = inference.chat_requests(tables.runs, records.with_sections(taken), tables.deployments, max_completion_tokens)
        answers = call_in_waves(requests, backend, f"{folder}/calls/answers")
        judge_in = status.judge_inputs(status.answer_outcomes(taken, answers), separator)
        requests = inference.judge_requests(tables.runs, judge_in, tables.deployments, max_completion_tokens)
        judged = call_in_waves(requests, backend, f"{folder}/calls/judge")
        outcomes = status.outcomes_from_results(taken, answers.unionByName(judged))

    folder = f"{folder}/version={next_version(spark, folder, 'version')}"
    return store(outcomes, f"{folder}/outcomes"), folder


def evaluate(
    spark: SparkSession,
    tables: EvalTables,
    backend: inference.Backend,
    folder: str | None = None,
    max_completion_tokens: int = DEFAULT_MAX_COMPLETION_TOKENS,
    separator: str = "",
) -> EvaluationOutput:
    """Run the evaluation with ``backend`` and write its outputs below ``folder``.

    After a failure, a live evaluation of the same records with the same ``folder`` goes on where it stopped.
    """
    outcomes, folder = evaluate_records(
        spark, tables, backend, folder or fresh_folder(spark, "evaluation"), max_completion_tokens, separator)
    scores = store(status.scores(outcomes), f"{folder}/scores")
    answers_table = store(answers_with_nested(outcomes), f"{folder}/answers")
    dead = store(status.dead_letters(outcomes), f"{folder}/bad_responses")
    statuses = status.record_status(outcomes)
    metrics = store(status.run_summary(tables.runs, statuses), f"{folder}/metrics")
    return EvaluationOutput(outcomes, scores, answers_table, dead, metrics, statuses, status.calls_made(outcomes), folder)
