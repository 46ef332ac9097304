"""Result artifacts of each run written to storage and read back.

``scores`` (CSV with a header), ``answers`` (CSV, nested columns as JSON text)
and ``bad_responses`` (JSON) are written per run below one root. Runs without
verdicts or without dead letters get no scores or bad-response files. Saving
again writes a new version; nothing stored is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.config import fresh_folder
from arbiter.operators import status
from arbiter.sources import results
from arbiter.storage import committed, next_version
from arbiter.tables import read_tables

ARTIFACTS = ("scores", "answers", "bad_responses")


def answers_with_nested(outcomes: DataFrame) -> DataFrame:
    """Attached answers plus each record's original nested columns."""
    return status.attach_answers(outcomes, also=("messages", "reference_answer"))


def save_run_results(spark: SparkSession, outcomes: DataFrame, root: str, metrics: DataFrame | None = None) -> DataFrame:
    """Write the three artifacts of every run as a new version below ``root``; count rows read back.

    Closing ``metrics`` per run are saved as well if given. ``outcomes`` is read once per artifact and should be stored.

    Each save goes to ``<root>/version=<n>/<artifact>/run_id=<id>/`` with ``n`` one more
    than any earlier version, and ends by writing ``manifest`` (the returned counts),
    which marks the version complete. A rerun therefore replaces every run's results
    - readers take the newest complete version (``current_results``) - while nothing
    stored earlier is deleted.
    """
    base = f"{root.rstrip('/')}/version={next_version(spark, root, 'version')}"
    results.write_scores_csv(status.scores(outcomes), f"{base}/scores")
    results.write_answers_csv(answers_with_nested(outcomes), f"{base}/answers")
    results.write_bad_responses(status.dead_letters(outcomes), f"{base}/bad_responses")
    if metrics is not None:
        metrics.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{base}/metrics")
    scores, _ = results.read_scores_csv(spark, f"{base}/scores")
    answers = spark.read.options(**results.CSV_READ).csv(f"{base}/answers")
    bad = results.read_bad_responses(spark, f"{base}/bad_responses")
    parts = [
        scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("artifact", F.lit("scores")),
        answers.groupBy(F.col("run_id").cast("bigint").alias("run_id")).agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("artifact", F.lit("answers")),
        bad.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("artifact", F.lit("bad_responses")),
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("run_id", "artifact", "n_rows")
    counts.write.mode("errorifexists").parquet(f"{base}/manifest")
    return spark.read.parquet(f"{base}/manifest")


def current_results(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder below ``root``, or None."""
    for n in range(next_version(spark, root, "version") - 1, -1, -1):
        path = f"{root.rstrip('/')}/version={n}"
        if committed(spark, f"{path}/manifest"):
            return path
    return None


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return status.record_outcomes(t.runs, t.records, t.replies)


def sink_scores_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Scores written as one headed CSV per run, then read back."""
    root = fresh_folder(spark, "scores-csv")
    results.write_scores_csv(status.scores(_outcomes(spark, folder)), root)
    rows, _ = results.read_scores_csv(spark, root)
    return rows


def sink_answers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of every taken record written as CSV per run, then read back."""
    root = fresh_folder(spark, "answers-csv")
    results.write_answers_csv(answers_with_nested(_outcomes(spark, folder)), root)
    back = spark.read.options(**results.CSV_READ).csv(root)
    cols = [c for c in results.answers_for_export_columns() if c not in ("run_id", "record_index")]
    return back.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("record_index").cast("bigint").alias("record_index"),
        *cols,
    )


def sink_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters written as JSON per run, then read back."""
    root = fresh_folder(spark, "bad-responses")
    results.write_bad_responses(status.dead_letters(_outcomes(spark, folder)), root)
    return results.read_bad_responses(spark, root)


def save_run_results_job(spark: SparkSession, folder: str) -> DataFrame:
    outcomes = _outcomes(spark, folder)
    outcomes.write.parquet(stored := fresh_folder(spark, "outcomes"))
    return save_run_results(spark, spark.read.schema(outcomes.schema).parquet(stored), fresh_folder(spark, "run-results"))
