"""Ranks over many partitions, malformed input lines, unusual paths and replies. All inputs are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from arbiter.functions.replies import decode_text, with_decoded
from arbiter.operators.ranking import global_rank

LINE = json.dumps({"messages": [{"role": "user", "content": "made up"}], "reference_answer": {"answer": "a"}})


def test_ranks_have_no_gaps_over_many_partitions(spark, scratch):
    n = 200_000
    wide = spark.range(0, n, 1, 20).select("id", F.hash("id").alias("score"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    wide.write.parquet(f"{scratch}/t")
    ranked = global_rank(spark.read.parquet(f"{scratch}/t"), [F.desc("score"), F.col("id")])
    assert tuple(ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()) == (1, n, n)


def test_integers_of_any_length_decode_on_workers(spark):
    digits = "-" + "9" * 5000
    replies = ['{"answer": %s}' % digits, '{"answer": ["a", {"b": %s}]}' % digits, digits,
               '{"best_answer": %s, "base_answer_score": %s, "reference_answer_score": 0.5}' % (digits, digits)]
    df = spark.createDataFrame(list(enumerate(replies)), "i int, content string").repartition(4)
    rows = [r.d for r in with_decoded(df, F.col("content"), "d").orderBy("i").collect()]
    assert [r.valid for r in rows] == [True] * 4
    assert [r.kind for r in rows] == ["object", "object", "number", "object"]
    assert rows[0].answer == digits and rows[1].answer == '["a",{"b":%s}]' % digits
    assert (rows[3].best_answer, rows[3].base_answer_score, rows[3].reference_answer_score) == (None, None, 0.5)


def test_lone_surrogates_decode():
    assert decode_text('{"answer": "a\\ud800b", "x": NaN}')["answer"] == "a?b"
