"""Strict reply decoding: the JVM path agrees with Python's json on every reply."""

import pytest
from pyspark.sql import functions as F

from arbiter.functions.replies import DECODED_FIELDS, decode, decode_python_only, decode_text

# Made-up replies for the test, in the shapes models actually return.
CASES = [
    '{"answer":"a"}', ' \n{"answer":"a"}\t ', '{"answer":null}', '{"answer":"a","answer":"b"}', '{"x":1}',
    '{"Answer":"a"}', "[]", '"a"', "null", "", '```json\n{"answer":"a"}\n```', "{'answer':'a'}",
    '{"answer":"a"} tail', '{"answer":[1,"é",{"b":2.50}]}', '{"answer":1.0}', '{"answer":1e2}', '{"answer":true}',
    '{"answer":NaN}', "NaN", "﻿{}", '{"a":"x\u0001y"}', "\x0c{}", '{"a":1,}',
    '{"best_answer":"base_answer","reference_answer_score":0.63,"base_answer_score":"0.89",'
    '"fine_tuned_answer_score":NaN,"reference_answer_scoring_reasoning":"ok"}',
    '{"reference_answer_score":"0.5 ","base_answer_score":"1e-1","fine_tuned_answer_score":1e400}',
    '{"reference_answer_score":true,"base_answer_score":null,"fine_tuned_answer_score":7}',
    '{\n  "best_answer": "reference_answer",\n  "reference_answer_score": 1.0\n}',
]


def test_reply_cases(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CASES)], "i int, c string")
    got = {r.i: r.d.asDict() for r in df.select("i", decode(F.col("c")).alias("d")).collect()}
    for i, c in enumerate(CASES):
        assert got[i] == decode_text(c), c


def test_messages_match_python(spark):
    assert decode_text("")["error"] == "Expecting value: line 1 column 1 (char 0)"
    assert decode_text("{'answer':'a'}")["error"] == (
        "Expecting property name enclosed in double quotes: line 1 column 2 (char 1)"
    )
    assert decode_text('{"answer":"a"} tail')["error"] == "Extra data: line 1 column 16 (char 15)"
    assert decode_text('{"answer":"a","answer":"b"}')["answer"] == "b"


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_jvm_path_agrees_on_all_replies(spark, data_dir, name):
    r = spark.read.parquet(f"{data_dir}/{name}/model_replies.parquet").select("reply_id", "content").dropDuplicates(["reply_id"])
    both = r.select(decode(F.col("content")).alias("a"), decode_python_only(F.col("content")).alias("b"))
    diff = both.where(~F.col("a").eqNullSafe(F.col("b")) & F.col("a").isNotNull())
    assert diff.count() == 0
    assert set(DECODED_FIELDS) >= {"valid", "answer", "error"}


def test_all_stages_are_decoded_in_one_python_step(spark):
    from arbiter.operators.status import outcomes_from_results

    taken = spark.createDataFrame([(1, 0)], "run_id long, record_index long")
    results = spark.createDataFrame([], "run_id long, record_index long, stage string, success boolean, content string, error string")
    plan = outcomes_from_results(taken, results)._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert len(steps) == 1 and steps[0].count("_decode_batch(") == 3
