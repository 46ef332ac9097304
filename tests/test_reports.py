"""Reports over the scores table against pandas and NumPy on the brute-force scores."""

import math

import numpy as np
import pandas as pd
import pytest

from arbiter.operators import distributions, reports

SERIES = ["reference_answer_score", "base_answer_score", "fine_tuned_answer_score"]


def close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) <= tol


def test_bootstrap_interval_has_the_expected_width(spark):
    rows = spark.range(10_000).selectExpr("id % 2 as run_id", "id as record_index", "1.0 as fine_tuned_answer_score",
                                          "case when id % 10 < 4 then 0.5 when id % 10 < 9 then 1.5 end as base_answer_score")
    for r in distributions.win_rate_bootstrap(rows).collect():
        half = 1.96 * math.sqrt(0.4 * 0.6 / 5000)
        assert r.n_rows == 5000 and r.win_rate == 0.4 and r.n_resamples == 1000
        assert abs(r.ci_low - (0.4 - half)) < 0.003 and abs(r.ci_high - (0.4 + half)) < 0.003


def test_density_of_scores_with_many_decimals(spark):
    rows = spark.range(100_000).selectExpr("1L as run_id", "id as record_index", "pow(rand(5), 2) as reference_answer_score",
                                           "cast(null as double) as base_answer_score", "cast(null as double) as fine_tuned_answer_score").persist()
    got = sorted((r.j, r.x, r.density) for r in distributions.score_density(rows).collect())
    x = np.array([r[0] for r in rows.select("reference_answer_score").collect()])
    h = x.std(ddof=1) * len(x) ** -0.2
    assert len(got) == 200
    for _, at, density in got[::20]:
        want = np.exp(-(((at - x) / h) ** 2) / 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert abs(density - want) <= 1e-5 * want


def test_global_rank_dense(spark):
    from pyspark.sql import functions as F
    from arbiter.operators.ranking import global_rank

    df = spark.range(0, 1000).select((F.col("id") % 37).alias("g"), "id").repartition(7)
    ranked = global_rank(df, [F.desc("g"), F.asc("id")]).collect()
    want = sorted(((r.g, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.id) for r in sorted(ranked, key=lambda r: r.rank)] == want
    assert sorted(r.rank for r in ranked) == list(range(1, 1001))


def test_length_score_correlation_of_equal_lengths_or_scores(spark):
    import json

    from arbiter.operators import status

    # Made-up runs: equal lengths, equal scores, a single record, and scores that rise with length.
    runs = {1: [("aa", 0.1), ("bb", 0.9)], 2: [("a", 0.5), ("bbb", 0.5)], 3: [("a", 0.5)], 4: [("a", 0.2), ("bb", 0.4), ("ccc", 0.6)]}
    cases = [(run, i, *case) for run, rows in runs.items() for i, case in enumerate(rows)]
    results = [(run, i, stage, True, json.dumps({"answer": a, "base_answer_score": s, "fine_tuned_answer_score": s}), None)
               for run, i, a, s in cases for stage in ("fine_tuned", "base", "judge")]
    outcomes = status.outcomes_from_results(
        spark.createDataFrame([c[:2] for c in cases], "run_id long, record_index long"),
        spark.createDataFrame(results, "run_id long, record_index long, stage string, success boolean, content string, error string"))
    got = {(r.run_id, r.candidate): (r.n, r.corr_chars_score) for r in reports.length_score_correlation(outcomes).collect()}
    assert got == {(run, c): (len(rows), pytest.approx(1.0) if run == 4 else None)
                   for run, rows in runs.items() for c in ("base_answer", "fine_tuned_answer")}
