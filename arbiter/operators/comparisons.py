"""Comparing models across runs: common ratings, fine-tuning rounds on shared questions, overlap with references."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.functions import text
from arbiter.operators.status import attach_answers
from arbiter.workers import ship_by_value

ship_by_value(__name__)


def compared_pairs(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """How often each two players were compared (``n``) and how often ``a`` won (``wins``, a tie is half a win).

    Players are deployments and the reference answer, which has no deployment id. The table has at most one row for
    any two models, however many verdicts there are.
    """
    j = scores.join(runs.select("run_id", F.col("ft_deployment_id").alias("ft"), F.col("pv_deployment_id").alias("pv")), "run_id")
    reference, base, tuned = (F.col(f"{c}_answer_score") for c in ("reference", "base", "fine_tuned"))
    nobody = F.lit(None).cast("bigint")

    def pair(a: F.Column, b: F.Column, score_a: F.Column, score_b: F.Column) -> F.Column:
        won = F.when(score_a > score_b, 1.0).when(score_a == score_b, 0.5).when(score_a < score_b, 0.0)
        return F.struct(a.alias("a"), b.alias("b"), won.alias("won"))

    in_order = F.col("pv") < F.col("ft")
    models = F.when(in_order, pair(F.col("pv"), F.col("ft"), base, tuned)).otherwise(pair(F.col("ft"), F.col("pv"), tuned, base))
    pairs = F.array(pair(nobody, F.col("pv"), reference, base), pair(nobody, F.col("ft"), reference, tuned), models)
    return j.select(F.inline(pairs)).where("won is not null and b is not null and not a <=> b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("won").alias("wins"))


def _linked(start: int, a: np.ndarray, b: np.ndarray, n_players: int) -> np.ndarray:
    """Which players a chain of comparisons links to player ``start``."""
    linked = np.zeros(n_players, bool)
    linked[start] = True
    while (linked[a] != linked[b]).any():
        linked[a] |= linked[b]
        linked[b] |= linked[a]
    return linked


def fit_strengths(a: np.ndarray, b: np.ndarray, n: np.ndarray, wins: np.ndarray, n_players: int, fixed: int) -> np.ndarray:
    """Bradley-Terry strengths of linked players by maximum likelihood; player ``fixed`` has strength 1.

    ``wins`` of ``a`` in ``n`` comparisons must lie strictly between 0 and ``n``, or there is no maximum. Newton's
    method on the logarithms; each step is solved by conjugate gradients, so memory stays in proportion to the pairs.
    """

    def per_player(x: np.ndarray) -> np.ndarray:
        total = np.bincount(a, x, n_players) - np.bincount(b, x, n_players)
        total[fixed] = 0
        return total

    def likelihood(t: np.ndarray) -> float:
        d = t[a] - t[b]
        return float(-(wins * np.logaddexp(0, -d) + (n - wins) * np.logaddexp(0, d)).sum())

    log_strength = np.zeros(n_players)
    for _ in range(200):
        expected = 1 / (1 + np.exp(log_strength[b] - log_strength[a]))
        weight = n * expected * (1 - expected)
        scale = np.maximum(np.bincount(a, weight, n_players) + np.bincount(b, weight, n_players), 1e-300)
        rest = per_player(wins - n * expected)
        step, along = np.zeros(n_players), rest / scale
        size = first = rest @ along
        for _ in range(10 * n_players):
            if size <= 1e-24 * first or size <= 0:
                break
            curved = per_player(weight * (along[a] - along[b]))
            length = size / (along @ curved)
            step, rest = step + length * along, rest - length * curved
            size, before = rest @ (rest / scale), size
            along = rest / scale + size / before * along
        now, part = likelihood(log_strength), 1.0
        while part > 1e-6 and likelihood(log_strength + part * step) < now - 1e-9 * abs(now):
            part /= 2
        log_strength = log_strength + part * step
        if np.abs(step).max() < 1e-9:
            break
    return np.exp(log_strength)


def _rated(pairs: pd.DataFrame) -> pd.DataFrame:
    ids = pd.concat([pairs["a"], pairs["b"]]).astype("Int64").drop_duplicates().reset_index(drop=True)
    place = {None if pd.isna(x) else int(x): i for i, x in enumerate(ids)}
    a, b = (np.array([place[None if pd.isna(x) else int(x)] for x in pairs[c].astype("Int64")]) for c in "ab")
    n, wins = pairs["n"].to_numpy(np.float64), pairs["wins"].to_numpy(np.float64)
    strength = np.full(len(ids), np.nan)
    if None in place:
        linked = _linked(place[None], a, b, len(ids))
        number, inside = np.cumsum(linked) - 1, linked[a]
        strength[linked] = fit_strengths(
            number[a[inside]], number[b[inside]], n[inside] + 1, wins[inside] + 0.5, int(linked.sum()), int(number[place[None]]))
    return pd.DataFrame({
        "deployment_id": ids, "n_comparisons": (np.bincount(a, n, len(ids)) + np.bincount(b, n, len(ids))).astype(np.int64),
        "wins": np.bincount(a, wins, len(ids)) + np.bincount(b, n - wins, len(ids)),
        "strength": pd.Series(strength).astype(object).where(~np.isnan(strength), None)})


def model_ratings(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Every compared deployment and the reference answer (NULL id) on one scale, on which the reference has 1.

    A player of strength s beats one of strength t with probability s / (s + t). To keep strengths finite, each
    compared pair gets half an extra win each way. Players that no chain of comparisons links to the reference have
    no strength on its scale. Verdicts are reduced to pairs of models first; only those meet in one task.
    """

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = pd.concat(list(batches) or [pd.DataFrame()])
        if len(pairs):
            yield _rated(pairs.reset_index(drop=True))

    return compared_pairs(runs, scores).coalesce(1).mapInPandas(
        rate, "deployment_id bigint, n_comparisons bigint, wins double, strength double")


def compare_fine_tunes(runs: DataFrame, records: DataFrame, scores: DataFrame, equal: float = 1e-9) -> DataFrame:
    """Each two fine-tuned deployments on the questions that both were asked.

    A deployment's scores are averaged per question first. The averages of a question, one per deployment, are paired
    where they lie, so verdicts are shuffled once and never joined with each other.
    """
    asked = records.select("run_id", "record_index", text.section_columns()["question"].alias("question"))
    judged = scores.where("fine_tuned_answer_score is not null").select("run_id", "record_index", F.col("fine_tuned_answer_score").alias("score"))
    j = judged.join(asked.where("question != ''"), ["run_id", "record_index"]).join(
        runs.select("run_id", F.col("ft_deployment_id").alias("deployment")), "run_id")
    averages = j.groupBy(F.sha2("question", 256).alias("question"), "deployment").agg(F.avg("score").alias("score"))
    models = averages.groupBy("question").agg(F.array_sort(F.collect_list(F.struct("deployment", "score"))).alias("models"))
    pairs = F.flatten(F.transform("models", lambda a, i: F.transform(
        F.slice("models", i + 2, F.size("models")), lambda b: F.struct(
            a.deployment.alias("deployment_a"), b.deployment.alias("deployment_b"), (b.score - a.score).alias("diff")))))
    diff = F.col("diff")
    return models.select(F.inline(pairs)).groupBy("deployment_a", "deployment_b").agg(
        F.count(F.lit(1)).alias("n_questions"), F.count_if(diff <= -equal).alias("n_a_better"), F.count_if(diff >= equal).alias("n_b_better"),
        F.count_if(F.abs(diff) < equal).alias("n_equal"), F.avg(diff).alias("mean_diff"))


def answer_overlap(outcomes: DataFrame) -> DataFrame:
    """Words that each model's answer shares with the reference answer, for records whose evaluation went well.

    A word is a run of letters and digits, lower-cased. Each use of a word is numbered within its text, so the shared
    words are the numbered uses that both texts have. A record is compared where it lies, in memory for its own texts.
    """
    texts = {"reference": "reference_text", "base": "base_answer", "fine_tuned": "fine_tuned_answer"}
    models = ("base", "fine_tuned")
    answers = attach_answers(outcomes.where(F.col("status") == "ok")).select("run_id", "record_index", *texts.values())

    def words(text: str) -> F.Column:
        found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
        return F.array_join(F.sort_array(F.transform(found, F.lower)), " ")

    def uses(name: str) -> F.Column:
        repeats = F.regexp_extract_all(name, F.lit(r"(?<!\S)(\S+)(?: \1(?!\S))*+"), F.lit(0))
        return F.flatten(F.transform(repeats, lambda r: F.transform(F.split(r, " "), lambda w, i: F.concat_ws(" ", w, i))))

    used = answers.select("run_id", "record_index", *[words(text).alias(name) for name, text in texts.items()])
    used = used.withColumns({name: uses(name) for name in texts})
    totals = used.select(
        "run_id", "record_index", *[F.size(name).cast("bigint").alias(name) for name in texts],
        *[F.size(F.array_intersect("reference", m)).cast("bigint").alias(f"{m}_common") for m in models])

    def measures(m: str) -> F.Column:
        common, comparable = F.col(f"{m}_common"), (F.col(m) > 0) & (F.col("reference") > 0)
        return F.struct(
            F.lit(f"{m}_answer").alias("candidate"), common.alias("n_common"),
            F.when(comparable, common / F.col(m)).alias("precision"), F.when(comparable, common / F.col("reference")).alias("recall"),
            F.when(comparable, 2 * common / (F.col(m) + F.col("reference"))).alias("f1"))

    return totals.select("run_id", "record_index", F.inline(F.array(*map(measures, models))))
