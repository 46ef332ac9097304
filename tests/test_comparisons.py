"""Comparisons across runs, against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest

from arbiter.operators import comparisons
from arbiter.schemas import SCORES
from tests.brute import decode

SERIES = ("reference_answer_score", "base_answer_score", "fine_tuned_answer_score")


def _ratings(rows):
    """Wins and comparisons per player, and strengths by simple repeated scaling; ``rows`` are (players, scores)."""
    won, met = defaultdict(float), defaultdict(int)
    for players, scores in rows:
        for i in range(3):
            for k in range(3):
                if i != k and players[i] != players[k] and None not in (scores[i], scores[k]):
                    met[players[i], players[k]] += 1
                    won[players[i], players[k]] += 1.0 if scores[i] > scores[k] else 0.5 if scores[i] == scores[k] else 0.0
    players = {p for p, _ in met}
    linked, new = {None}, {None}
    while new:
        new = {b for a, b in met if a in new} - linked
        linked |= new
    strength = dict.fromkeys(linked, 1.0)
    for _ in range(20_000):
        before = dict(strength)
        for p in linked:
            others = [o for o in linked if (p, o) in met]
            strength[p] = sum(won[p, o] + 0.5 for o in others) / sum((met[p, o] + 1) / (strength[p] + strength[o]) for o in others)
        strength = {p: s / strength[None] for p, s in strength.items()}
        if all(math.isclose(strength[p], before[p], rel_tol=1e-12) for p in linked):
            break
    return {p: (sum(n for (a, _), n in met.items() if a == p), sum(w for (a, _), w in won.items() if a == p),
                pytest.approx(strength[p], rel=1e-6) if p in linked else None) for p in players}


def test_ratings_of_unlinked_and_onesided_players(spark):
    # Made-up runs: 10-11-12 form a chain behind the reference, 20 and 21 met only each other, 30 was its own base model.
    runs = [(1, 10, 11), (2, 11, 12), (3, 20, 21), (4, 30, 30)]
    scores = [(1, 0.9, 0.1, None)] * 40 + [(2, None, 0.2, 0.8)] * 3 + [(2, None, 0.5, 0.5)] + [(3, None, 0.1, 0.2), (4, 0.3, 0.2, 0.2), (4, None, 0.1, 0.9)]
    runs_df = spark.createDataFrame(runs, "run_id long, pv_deployment_id long, ft_deployment_id long")
    rows = [(run, i, None, *s, None, None, None) for i, (run, *s) in enumerate(scores)]
    got = {r.deployment_id: (r.n_comparisons, r.wins, r.strength) for r in comparisons.model_ratings(runs_df, spark.createDataFrame(rows, SCORES)).collect()}
    players = {run: (None, pv, ft) for run, pv, ft in runs}
    assert got == _ratings([(players[run], s) for run, *s in scores])
    assert got[20][2] is None and got[10][2] < 0.1 and set(got) == {None, 10, 11, 12, 20, 21, 30}
    assert comparisons.model_ratings(runs_df, spark.createDataFrame([], SCORES)).count() == 0


def _overlap(answer, reference):
    a, r = (Counter(w.lower() for w in re.findall(r"[^\W_]+", t or "")) for t in (answer, reference))
    common = sum((a & r).values())
    if not a or not r:
        return 0, None, None, None
    p, q = common / sum(a.values()), common / sum(r.values())
    return common, pytest.approx(p), pytest.approx(q), pytest.approx(2 * p * q / (p + q) if common else 0.0)


def test_overlap_of_unusual_words(spark):
    from arbiter.operators import status

    # Made-up answers: other scripts, accents, repeated words and texts without any word.
    cases = [("Straße straße ÉTÉ 中文 ½ x_y", "STRASSE straße été été 中文 ½ X Y"), ("a a a b", "A b b c"), ("...", "a"), ("a", None), ("", ""), ("ét", "ét et")]
    records = spark.createDataFrame([(i, 1, i, None, (r,)) for i, (_, r) in enumerate(cases)], "record_id long, run_id long, record_index long, "
                                    "messages array<struct<role:string,content:string>>, reference_answer struct<answer:string>")
    import json

    results = [(1, i, s, True, json.dumps({"answer": a}), None) for i, (a, _) in enumerate(cases) for s in ("fine_tuned", "base", "judge")]
    results = spark.createDataFrame(results, "run_id long, record_index long, stage string, success boolean, content string, error string")
    got = {(r.record_index, r.candidate): tuple(r)[3:] for r in comparisons.answer_overlap(status.outcomes_from_results(records, results)).collect()}
    assert got == {(i, f"{m}_answer"): _overlap(a, r) for i, (a, r) in enumerate(cases) for m in ("base", "fine_tuned")}
