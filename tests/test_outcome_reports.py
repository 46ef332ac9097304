"""Record-level and run-level reports on the odd store against the plain-Python evaluator."""

import json
import math

import pytest

from arbiter.operators import calls, records, reports, status
from tests.brute import answer_text, decode, read

CANDS = ("reference_answer", "base_answer", "fine_tuned_answer")
SERIES = ("reference_answer_score", "base_answer_score", "fine_tuned_answer_score")


def _answer(reply):
    if not reply["success"]:
        return "call_failed", None
    if reply["content"] is None:
        return "no_content", None
    ok, v, _ = decode(reply["content"])
    if not ok:
        return "bad_json", None
    if not isinstance(v, dict) or "answer" not in v:
        return "missing", None
    return "ok", answer_text(v)


def test_records_without_a_verdict_get_a_judge_input(spark):
    # Made-up record and replies: both answers parse, and the judge was never asked.
    record = (1, 7, 0, [("user", "Do it.\nQuestion:\nWhy?\nAnswer")], ("Because.",))
    records = spark.createDataFrame([record], "record_id long, run_id long, record_index long, "
                                    "messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>")
    answers = spark.createDataFrame([(7, 0, s, True, '{"answer": "%s"}' % s, None) for s in ("fine_tuned", "base")],
                                    "run_id long, record_index long, stage string, success boolean, content string, error string")
    o = status.outcomes_from_results(records, answers)
    assert [r.status for r in o.collect()] == ["pending"]
    assert [r.judge_input for r in status.judge_inputs(o).collect()] == [
        "question: Why?reference_answer: Because.base_answer: basefine_tuned_answer: fine_tunedcontext: Question:\nWhy?\nAnswer"]
