"""Approximate reports within their stated error, exact where promised."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbiter.operators import records
from arbiter.plans import jobs
from arbiter.tables import read_tables


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_distinct_questions(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    q = records.questions(read_tables(spark, folder).records)
    exact = {r.run_id: r.n for r in q.groupBy("run_id").agg(F.countDistinct("question").alias("n")).collect()}
    exact[None] = q.select(F.countDistinct("question")).first()[0]
    rows = jobs.approx_distinct_questions(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[r.run_id]
        assert r.approx_distinct == e if e < 100 else abs(r.approx_distinct - e) <= 0.05 * e


def test_distinct_counts_empty_question(spark):
    # The prompts are made up for the test.
    df = spark.createDataFrame(
        [(1, 1, 0, [{"role": "u", "content": "Question:\n\nAnswer"}], None),
         (2, 1, 1, [{"role": "u", "content": "Question:\nWhy?\nAnswer"}], None),
         (3, 1, 2, None, None)],
        "record_id bigint, run_id bigint, record_index bigint, "
        "messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>",
    )
    got = {r.run_id: (r.n_records, r.approx_distinct) for r in records.approx_distinct_questions(df).collect()}
    assert got == {1: (3, 2), None: (3, 2)}


def test_latency_percentiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    replies = read_tables(spark, folder).replies.dropDuplicates(["reply_id"]).where("latency_ms is not null").toPandas()
    for r in jobs.latency_percentiles(spark, folder).collect():
        v = np.sort(replies[(replies.deployment_id == r.deployment_id) & (replies.stage == r.stage)]["latency_ms"].to_numpy())
        n = len(v)
        assert r.n_calls == n
        for p, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = np.searchsorted(v, x, side="left") + 1
            hi = np.searchsorted(v, x, side="right")
            assert hi >= p * n - 0.01 * n - 1 and lo <= p * n + 0.01 * n + 1
