"""File sources and sinks: round trips with awkward text, positions under many splits."""

import json
import os

import pytest

from arbiter.schemas import DEAD_LETTERS, SCORES
from arbiter.sources import results
from tests.helpers import rows_of

# Made-up verdict text for the test, with the characters CSV writers get wrong.
AWKWARD = ['say "hi", then\nleave', "  padded  ", "naïve — ünïcode ✓", "", None, 'back\\slash "q"', "a\r\nb"]


def test_scores_csv_round_trip(spark, scratch):
    rows = []
    for i, text in enumerate(AWKWARD):
        rows.append((7 + i % 2, i, text, 0.1 + i / 3, None if i == 2 else 1 / 3, 0.25, text, "x", None))
    df = spark.createDataFrame(rows, SCORES)
    results.write_scores_csv(df, f"{scratch}/scores")
    for run in (7, 8):
        files = [f for f in os.listdir(f"{scratch}/scores/run_id={run}") if f.endswith(".csv")]
        assert len(files) == 1
    back, problems = results.read_scores_csv(spark, f"{scratch}/scores")
    assert problems.count() == 0
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert rows_of(back, [f.name for f in SCORES.fields], places=17) == sorted(want, key=repr)


def test_unreadable_scores_files_are_skipped(spark, scratch):
    # The broken and partial score files below are made up for the test.
    df = spark.createDataFrame([(1, 0, "base_answer", 0.5, 0.5, 0.5, "r", "b", "f")], SCORES)
    results.write_scores_csv(df, f"{scratch}/s")
    os.makedirs(f"{scratch}/s/run_id=2")
    with open(f"{scratch}/s/run_id=2/part-0.csv", "wb") as f:
        f.write(b"\x00\x01 definitely not csv\n")
    os.makedirs(f"{scratch}/s/run_id=3")
    with open(f"{scratch}/s/run_id=3/readme.txt", "w") as f:
        f.write("no scores here\n")
    os.makedirs(f"{scratch}/s/run_id=4")
    with open(f"{scratch}/s/run_id=4/part-0.csv", "w") as f:
        f.write("best_answer,record_index\nfine_tuned_answer,5\n")
    back, problems = results.read_scores_csv(spark, f"{scratch}/s")
    got = sorted((r.run_id, r.record_index, r.best_answer, r.base_answer_score) for r in back.collect())
    assert got == [(1, 0, "base_answer", 0.5), (4, 5, "fine_tuned_answer", None)]
    assert [p.path.split("/")[-2] for p in problems.collect()] == ["run_id=2"]


def test_bad_responses_round_trip(spark, scratch):
    # Made-up dead letters: raw reply text with quotes, backslashes, newlines and non-ASCII.
    rows = [(1, 3, "Expecting value: line 1 column 1 (char 0)", "", '{"answer": "a"}', None),
            (1, 9, "Evaluation JSON error: Extra data", None, None, '{"a":1} "tail"\n\\'),
            (2, 0, None, "ünï\ncode", "x", None)]
    df = spark.createDataFrame(rows, DEAD_LETTERS)
    results.write_bad_responses(df, f"{scratch}/bad")
    text = open(next(f"{scratch}/bad/run_id=1/{f}" for f in os.listdir(f"{scratch}/bad/run_id=1") if f.endswith(".json"))).read()
    assert all("evaluation_response" not in json.loads(line) for line in text.splitlines()[:1])
    back = results.read_bad_responses(spark, f"{scratch}/bad")
    assert rows_of(back) == sorted(rows, key=repr)


def test_bad_responses_as_arrays(spark, scratch):
    os.makedirs(f"{scratch}/arr/run_id=5")
    with open(f"{scratch}/arr/run_id=5/bad_responses.json", "w") as f:
        json.dump([{"line": 1, "error": "e", "ft_response": "a\nb"}, {"line": 2, "evaluation_response": "[]"}], f, indent=2)
    back = results.read_bad_responses(spark, f"{scratch}/arr")
    assert rows_of(back) == [(5, 1, "e", "a\nb", None, None), (5, 2, None, None, None, "[]")]


def test_run_catalog(spark, scratch):
    root = f"{scratch}/cat"
    for name in ("results_1", "Test_Results", "logs", "output"):
        os.makedirs(f"{root}/{name}")
    with open(f"{root}/results_1/answer_scores.csv", "w") as f:
        f.write('record_index,best_answer\n0,"multi\nline"\n1,b\n')
    with open(f"{root}/results_1/bad_responses.json", "w") as f:
        json.dump([{"line": 1}, {"line": 2}, {"line": 3}], f, indent=1)
    with open(f"{root}/Test_Results/df_with_answers.csv", "w") as f:
        f.write("record_index\n")
    with open(f"{root}/logs/answer_scores.csv", "w") as f:
        f.write("record_index\n4\n")
    got = sorted(tuple(r) for r in results.run_catalog(spark, root).collect())
    assert got == [("Test_Results", "df_with_answers.csv", 0), ("results_1", "answer_scores.csv", 2),
                   ("results_1", "bad_responses.json", 3)]


def test_answers_csv_and_run_artifacts(spark, data_dir):
    from arbiter.operators import status
    from arbiter.plans import artifacts
    from arbiter.tables import read_tables

    folder = f"{data_dir}/odd"
    t = read_tables(spark, folder)
    o = status.record_outcomes(t.runs, t.records, t.replies)
    back = {(r.run_id, r.record_index): r for r in artifacts.sink_answers_csv(spark, folder).collect()}
    source = artifacts.answers_with_nested(o).collect()
    assert len(back) == len(source)
    text_cols = ["question", "instructions", "full_message", "context_chunks", "prior_answer", "reference_text",
                 "fine_tuned_answer", "base_answer"]
    for r in source:
        b = back[(r.run_id, r.record_index)]
        for c in text_cols:
            assert b[c] == (None if r[c] == "" else r[c]), c
        msgs = None if r.messages is None else [m.asDict() for m in r.messages]
        assert (json.loads(b.messages_json) if b.messages_json is not None else None) == msgs
        ref = None if r.reference_answer is None else r.reference_answer.asDict()
        assert (json.loads(b.reference_answer_json) if b.reference_answer_json is not None else None) == ref
    counts = {(r.run_id, r.artifact): r.n_rows for r in artifacts.save_run_results_job(spark, folder).collect()}
    per_run = lambda df: {r.run_id: r["count"] for r in df.groupBy("run_id").count().collect()}
    for kind, df in (("scores", status.scores(o)), ("answers", status.attach_answers(o)), ("bad_responses", status.dead_letters(o))):
        assert {k[0]: v for k, v in counts.items() if k[1] == kind} == per_run(df)
