"""Position bias and retry rounds against plain Python."""

import json
from collections import defaultdict
from statistics import fmean

import pytest

from arbiter.operators.trials import CANDIDATES, judge_position_bias
from arbiter.plans.resume import retry_failed_calls
from arbiter.tables import read_table, read_tables
from tests import brute


def _expected(trials):
    cases = defaultdict(list)
    for t in trials:
        if t.shown_order is None or sorted(map(str, t.shown_order)) != sorted(CANDIDATES) or t.content is None:
            continue
        try:
            verdict = json.loads(t.content)
        except ValueError:
            continue
        if isinstance(verdict, dict):
            scores = {c: brute.score(verdict.get(f"{c}_score")) for c in CANDIDATES}
            scores = {c: s if s is not None and 0 <= s <= 1 else None for c, s in scores.items()}
            cases[t.run_id, t.record_index, t.judge_deployment_id].append((list(t.shown_order), verdict.get("best_answer"), scores))
    counts, shifts = defaultdict(lambda: [0, 0]), defaultdict(list)
    for (_, _, judge), seen in cases.items():
        if len({tuple(order) for order, _, _ in seen}) < 2:
            continue
        for p in range(3):
            counts[judge, p + 1][0] += len(seen)
            counts[judge, p + 1][1] += sum(best == order[p] for order, best, _ in seen)
            for c in CANDIDATES:
                here = [s[c] for order, _, s in seen if order[p] == c and s[c] is not None]
                other = [s[c] for order, _, s in seen if order[p] != c and s[c] is not None]
                if here and other:
                    shifts[judge, p + 1].append(fmean(here) - fmean(other))
    return {k: (n, wins, wins / n, len(shifts[k]), pytest.approx(fmean(shifts[k])) if shifts[k] else None)
            for k, (n, wins) in counts.items()}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_position_bias(spark, data_dir, size):
    trials = read_table(spark, f"{data_dir}/{size}", "judge_trials")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in judge_position_bias(trials).collect()}
    want = _expected(trials.collect())
    assert want and got == want


def test_retries_are_counted_per_run_until_no_attempt_is_left(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    rows = retry_failed_calls(spark, t.runs, t.records, t.replies, max_rounds=5).collect()
    attempts = defaultdict(dict)
    for r in t.replies.orderBy("received_at", "reply_id").collect():
        attempts[r.run_id, r.record_index, r.stage][r.attempt] = r.success and r.content is not None
    want = defaultdict(lambda: [0, 0])
    for (run, _, _), results in attempts.items():
        n = 1
        while results.get(n) is False and n + 1 in results:
            want[n, run][0] += 1
            want[n, run][1] += results[n + 1]
            n += 1
    assert want
    with_records = {r.run_id for r in rows}
    got = {(r.round, r.run_id): [r.calls_retried, r.calls_recovered] for r in rows if r.calls_retried}
    assert got == {k: v for k, v in want.items() if k[1] in with_records}
    assert max(r.round for r in rows) == max(n for n, _ in want)
