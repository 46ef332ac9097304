"""Prompt sections: hand-worked cases and every record of the odd tables."""

import pytest

from arbiter.operators import records as rec
from tests.brute import sections
from tests.helpers import rows_of

A, K = "Answer from the finetuning:", "Relevant Information Chunks::"
# The prompts below are made up for the tests.
X1 = f"Hi.\nQuestion:\nWhy?\n{A}\nOld.\n{K}\nFact."
CASES = [
    ("normal", [X1], "Why?", "Hi.", "Old.", "Fact."),
    ("no question marker", [f"Hi.\nQuery:\nWhy?\n{A}\nOld.\n{K}\nFact."], None, "", "Old.", "Fact."),
    ("no chunks marker", [f"Question:\nWhy?\n{A}\nOld."], "Why?", "", "Old", ""),
    ("swapped", [f"Question:\nWhy?\n{K}\nFact.\n{A}\nOld."], f"Why?\n{K}\nFact.", "", "", f"Fact.\n{A}\nOld."),
    ("crlf", [f"Question:\r\nWhy?\r\n{A}\r\nOld.\r\n{K}\r\nFact."], None, "", "Old.", "Fact."),
    ("early answer", [f"Question:\nWhy?\nAnswer fast.\n{A}\nOld.\n{K}\nFact."], "Why?", "", "Old.", "Fact."),
    ("empty question", [f"Question:\n\n{A}\nOld.\n{K}\nFact."], "", "", "Old.", "Fact."),
    ("two messages", [X1, "more"], None, "Hi.", "Old.", "Fact."),
    ("no messages", [], None, "", "", ""),
    ("no content", [None], None, "", "", ""),
    ("unicode space", ["　Lead \nQuestion:\n Why ?\x1c\nAnswer"], "Why ?", "Lead", "", ""),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_hand_cases(spark, case):
    _, contents, question, instructions, prior, chunks = case
    msgs = [{"role": "user", "content": c} for c in contents]
    df = spark.createDataFrame(
        [(1, 1, 0, msgs, {"answer": "x"})],
        "record_id bigint, run_id bigint, record_index bigint, "
        "messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>",
    )
    r = rec.load_records(df).collect()[0]
    assert (r.question, r.instructions, r.prior_answer, r.context_chunks) == (question, instructions, prior, chunks)
    assert r.fine_tuned_answer == "" and r.base_answer == ""


def test_null_messages_do_not_abort(spark):
    df = spark.createDataFrame(
        [(1, 1, 0, None, None)],
        "record_id bigint, run_id bigint, record_index bigint, "
        "messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>",
    )
    r = rec.load_records(df).collect()[0]
    assert r.question is None and r.full_message == "" and r.reference_text is None


def test_shared_prompt_uses_first_record(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, [{"role": "u", "content": "Later.\nQuestion:\nQ"}], None),
         (2, 1, 0, [{"role": "u", "content": "First.\nQuestion:\nQ"}], None),
         (3, 2, 5, None, None)],
        "record_id bigint, run_id bigint, record_index bigint, "
        "messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>",
    )
    got = rows_of(rec.shared_prompt(df, " Reply in JSON."))
    assert got == [(1, 0, "First. Reply in JSON."), (1, 1, "First. Reply in JSON."), (2, 5, " Reply in JSON.")]


def test_duplicates_and_validation(spark):
    line = [{"role": "user", "content": f"Question:\nWhy?\n{A}\nOld.\n{K}\nFact."}]
    df = spark.createDataFrame(
        [(1, 7, 0, line, {"answer": "a"}), (2, 7, 1, line, {"answer": "a"}), (3, 7, 2, line, {"answer": "a"}),
         (4, 8, 0, line, {"answer": "a"}), (5, 7, 3, None, None), (6, 7, 4, None, None)],
        "record_id bigint, run_id bigint, record_index bigint, "
        "messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>",
    )
    d = rows_of(rec.duplicate_records(df))
    assert d == [(7, 0, (0, 1, 2), 3), (7, 3, (3, 4), 2)]
    v = {(r.run_id, r.record_index): (list(r.reasons), r.quarantined) for r in rec.validate_records(df).collect()}
    assert v[(7, 1)] == (["duplicate_line"], False)
    assert v[(7, 4)][0][0] == "messages_null" and v[(7, 4)][0][-1] == "duplicate_line" and v[(7, 4)][1]
    assert (7, 0) not in v and (8, 0) not in v
