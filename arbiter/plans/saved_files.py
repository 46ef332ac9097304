"""Evaluating question files, and reporting on results that were saved as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbiter.config import fresh_folder
from arbiter.operators import inference, reports, status
from arbiter.plans.artifacts import save_run_results
from arbiter.plans.evaluate import evaluate_records, store
from arbiter.schemas import SCORE_SERIES
from arbiter.sources import jsonl, results
from arbiter.tables import EvalTables

#: Names of the files in a run's result folder.
SCORES_FILE, ANSWERS_FILE, BAD_RESPONSES_FILE = "answer_scores.csv", "df_with_answers.csv", "bad_responses.json"
#: The run's id in the name of its result folder.
RUN_FOLDER = r"/results_(-?\d+)/"


def evaluate_files(
    spark: SparkSession,
    paths: list[str] | str,
    runs: DataFrame,
    deployments: DataFrame,
    backend: inference.Backend,
    results_root: str,
) -> DataFrame:
    """Evaluate JSON Lines files of questions and save each run's results; return what came of every record.

    Records are known by the run id in their file's path and their line position. All files are read and stored
    before any model is called, so a missing file or a malformed line fails the job before it costs or saves anything.
    Scores, answers, bad responses and closing metrics are saved below ``results_root`` as a new version that
    counts only once it is complete (``arbiter.plans.artifacts``).
    """
    folder = fresh_folder(spark, "file-evaluation")
    records = store(jsonl.scan_records(spark, paths), f"{folder}/records")
    tables = EvalTables(deployments=deployments, runs=runs, records=records)
    outcomes, _ = evaluate_records(spark, tables, backend, f"{folder}/evaluation")
    save_run_results(spark, outcomes, results_root, status.run_summary(runs, status.record_status(outcomes)))
    return status.record_results(outcomes)


def report_saved_results(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, comparisons and error counts of every run that has a result folder below ``root``.

    A folder is named ``results_<run id>`` and holds any of the files that an evaluation saves. A missing or
    unreadable file is logged and only its own rows are lacking.
    """
    scores, unreadable = results.read_scores_csv(spark, f"{root}/results_*/{SCORES_FILE}", run_id_pattern=RUN_FOLDER)
    missing = results.folders_without(spark, root, SCORES_FILE, "no scores file")
    results.log_problems(unreadable.unionByName(missing))
    scores = store(scores.select("run_id", "record_index", "best_answer", *SCORE_SERIES), fresh_folder(spark, "saved-scores"))
    dead = results.read_bad_responses(spark, f"{root}/results_*/{BAD_RESPONSES_FILE}", "*", RUN_FOLDER)
    return reports.saved_results_report(scores, dead)
