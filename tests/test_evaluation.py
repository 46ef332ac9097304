"""The record outcomes, scores and dead letters against the plain-Python evaluator."""

import pytest

from arbiter.operators import status
from arbiter.plans import jobs
from arbiter.tables import read_tables
from tests.helpers import rows_of

VERDICT = [
    "best_answer", "reference_answer_score", "base_answer_score", "fine_tuned_answer_score",
    "reference_answer_scoring_reasoning", "base_answer_scoring_reasoning", "fine_tuned_answer_scoring_reasoning",
]


def test_same_result_on_one_partition(spark, data_dir):
    folder = f"{data_dir}/odd"
    t = read_tables(spark, folder)
    many = rows_of(jobs.evaluate_scores(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = rows_of(status.scores(status.record_outcomes(t.runs.coalesce(1), t.records.coalesce(1), t.replies.coalesce(1))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert many == one
