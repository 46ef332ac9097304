"""Grounding, weak subjects, judge drift, panels, endpoint load and reused answers, against plain Python."""

import datetime as dt
import json
import math
import re
from collections import defaultdict
from statistics import fmean

import pytest

from arbiter.operators import calls, diagnosis, reuse, status
from arbiter.plans import jobs
from tests.brute import WS, decode, read, score

SIZES = pytest.mark.parametrize("size", ["odd", "sf0.01"])


def _words(t):
    return [w.lower() for w in re.findall(r"[^\W_]+", t or "")]


def _grounding(answer, message):
    found = []
    for line in (answer or "").split("\n"):
        for s in re.split(rf"(?<=[.!?])(?=[{WS}])", line):
            words = set(_words(s))
            if words:
                found.append((max(len(words & set(_words(p))) for p in message.split("\n")) / len(words), s.strip(WS)))
    if not found:
        return 0, None, None, None
    least = min(x for x, _ in found)
    return len(found), pytest.approx(fmean(x for x, _ in found)), least, next(s for x, s in found if x == least)


def test_grounding_of_unusual_answers(spark):
    # Made-up answers and messages: no words, breaks of several kinds, other scripts, equal supports, a long text.
    message = "Question:\nDer Satz steht HIER.\nÉté 中文 3.14\n\nwages of 2,000"
    answers = ["", None, "...", "Hier steht der Satz. Neu! été 中文?\n\n 3.14 \n", "none here. none there.", "a.b c.", "Satz steht hier. " * 3000]
    records = spark.createDataFrame([(1, i, [("user", m)], None) for m, d in ((message, 0), ("no marker", 100)) for i in range(d, d + len(answers))],
                                    "run_id long, record_index long, messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>")
    results = [(1, i + d, s, True, json.dumps({"answer": a}), None) for d in (0, 100) for i, a in enumerate(answers) for s in ("fine_tuned", "base", "judge")]
    outcomes = status.outcomes_from_results(records, spark.createDataFrame(
        results, "run_id long, record_index long, stage string, success boolean, content string, error string"))
    got = {(r.record_index, r.candidate): tuple(r)[3:] for r in diagnosis.check_grounding(outcomes).collect()}
    assert got == {(i + d, f"{m}_answer"): _grounding(a, t) for t, d in ((message, 0), ("", 100)) for i, a in enumerate(answers) for m in ("base", "fine_tuned")}


def _drift(scores):
    """``scores``: judge -> week -> list."""
    want = {}
    for judge, weeks in scores.items():
        earlier = []
        for week in sorted(weeks):
            now = weeks[week]
            apart = max(abs(sum(s <= x for s in now) / len(now) - sum(s <= x for s in earlier) / len(earlier)) for x in {*now, *earlier}) if earlier else None
            want[judge, week] = (len(now), pytest.approx(fmean(now)), len(earlier), pytest.approx(fmean(earlier)) if earlier else None,
                                 pytest.approx(apart) if earlier else None)
            earlier = earlier + now
    return want


def test_drift_of_scores_at_the_ends_and_of_any_precision(spark):
    monday = dt.date(2024, 1, 1)
    weeks = [[0.0, 0.0, 1.0], [1.0], [0.0], [0.29, 0.57, 0.58], [(i * 0.6180339887) % 1 for i in range(300)], [0.5 + i / 1e6 for i in range(50)]]
    scores = {7: {monday + dt.timedelta(weeks=3 * i): w for i, w in enumerate(weeks)}, None: {monday: [0.5], monday + dt.timedelta(weeks=1): [0.5]}}
    rows = [(j, w, s, n.count(s)) for j, by_week in scores.items() for w, n in by_week.items() for s in set(n)]
    schema = "judge_deployment_id long, week date, score double, n long"
    assert {tuple(r)[:2]: tuple(r)[2:] for r in diagnosis.judge_drift(spark.createDataFrame(rows, schema)).collect()} == _drift(scores)
    assert diagnosis.judge_drift(spark.createDataFrame([], schema)).count() == 0


def _loads(replies):
    distinct = {r["reply_id"]: r for r in replies if r["latency_ms"] is not None}.values()
    groups, by_endpoint = defaultdict(list), defaultdict(list)
    for r in distinct:
        by_endpoint[r["deployment_id"]].append(r)
    for endpoint, asked in by_endpoint.items():
        spans = [(r["requested_at"], r["requested_at"] + dt.timedelta(milliseconds=r["latency_ms"]), r) for r in asked if r["requested_at"]]
        for r in asked:
            at = r["requested_at"]
            load = 1 + sum(o is not r and start <= at < end for start, end, o in spans) if at else 1
            groups[endpoint, load].append(r)
    want = {}
    for key, g in groups.items():
        mean = fmean(r["latency_ms"] for r in g)
        want[key] = (len(g), sum(r["success"] is False for r in g), pytest.approx(mean), pytest.approx(60000 * key[1] / mean) if mean > 0 else None)
    return want


@SIZES
def test_endpoint_load(spark, data_dir, size):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.endpoint_load(spark, f"{data_dir}/{size}").collect()}
    assert got == _loads(read(f"{data_dir}/{size}", "model_replies")) and got


def test_load_of_calls_at_the_same_moment_and_over_minutes(spark):
    start = dt.datetime(2024, 3, 31, 1, 59, 58)
    cases = [(0, 1000), (0, 0), (0, -5), (1, 200_000), (1, 1000), (2, 10), (61, 5), (150, 60_000), (201, 1), (201, None), (None, 7), (202, 10)]
    rows = [(i, endpoint, start + dt.timedelta(seconds=s) if s is not None else None, i % 3 > 0 if i else None, ms)
            for i, (s, ms, endpoint) in enumerate((s, ms, e) for e in (1, None) for s, ms in cases)]
    names = ["reply_id", "deployment_id", "requested_at", "success", "latency_ms"]
    replies = spark.createDataFrame(rows + rows[:4], "reply_id long, deployment_id long, requested_at timestamp_ntz, success boolean, latency_ms long")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in calls.endpoint_load(replies).collect()} == _loads([dict(zip(names, r)) for r in rows])


def test_later_runs_take_stored_answers(spark):
    # Made-up requests: the second evaluation repeats one that was answered and one that was not.
    schema = ("run_id long, record_index long, stage string, request string, "
              "turn struct<started_at:timestamp_ntz,run_id:bigint,record_index:bigint,place:int>, parsed boolean, answer string")
    at = lambda run, i: (dt.datetime(2024, 1, run), run, i, 0)
    first = spark.createDataFrame([(1, 0, "base", "a", at(1, 0), True, None), (1, 1, "base", "b", at(1, 1), False, None)], schema)
    second = spark.createDataFrame([(2, 0, "base", "a", at(2, 0), True, "late"), (2, 1, "base", "b", at(2, 1), True, "B"), (2, 2, "base", "b", at(2, 2), False, None)], schema)
    answers = reuse.first_answers(second, reuse.first_answers(first))
    got = {r.record_index: tuple(r)[3:] for r in reuse.reuse_answers(second, answers).collect()}
    assert got == {0: (False, 1, 0, None), 1: (True, 2, 1, "B"), 2: (False, 2, 1, "B")}
