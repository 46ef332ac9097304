"""Verdicts given again on the same records with the candidates shown in another order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.functions.replies import VERDICT_PART, with_decoded

CANDIDATES = ("reference_answer", "base_answer", "fine_tuned_answer")


def placed_candidates(trials: DataFrame) -> DataFrame:
    """Each candidate of each usable trial, with its place, its score (NULL outside 0 to 1) and whether it won.

    A trial is usable if it showed each candidate once and its verdict is a JSON object.
    """
    shown = trials.where(F.sort_array("shown_order") == F.array(*map(F.lit, sorted(CANDIDATES))))
    verdicts = with_decoded(shown, F.col("content"), "d", VERDICT_PART).where(F.col("d.kind") == "object")
    placed = verdicts.select(
        "run_id", "record_index", "judge_deployment_id", F.array_join("shown_order", ",").alias("order"), "d",
        F.posexplode("shown_order").alias("at", "candidate"))
    score = F.coalesce(*[F.when(F.col("candidate") == c, F.col(f"d.{c}_score")) for c in CANDIDATES])
    return placed.withColumn("score", F.when(score.between(0, 1), score)).withColumn(
        "won", F.coalesce(F.col("d.best_answer") == F.col("candidate"), F.lit(False)))


def judge_position_bias(trials: DataFrame) -> DataFrame:
    """Per judge and position in the judge input: how often it wins, and how it moves a candidate's score.

    Only trials that showed each candidate once and whose verdict is a JSON object count, and of these only
    records that one judge saw in two orders or more. ``mean_shift`` compares a candidate's mean score at the
    position with its mean score elsewhere on the same record, so better candidates do not bias it. Rows are
    grouped by record and candidate first; what is left to group by judge is already summed.
    """
    placed = placed_candidates(trials)
    here = lambda p: F.col("at") == p
    sums = [
        F.struct(
            F.lit(p + 1).alias("position"), F.count_if(here(p)).alias("trials"), F.count_if(here(p) & F.col("won")).alias("wins"),
            F.avg(F.when(here(p), F.col("score"))).alias("here"), F.avg(F.when(~here(p), F.col("score"))).alias("elsewhere"),
        )
        for p in range(len(CANDIDATES))
    ]
    cases = placed.groupBy("run_id", "record_index", "judge_deployment_id", "candidate").agg(
        F.array(*sums).alias("positions"), (F.min("order") != F.max("order")).alias("reordered")).where("reordered")
    shift = F.col("here") - F.col("elsewhere")
    return (
        cases.select("judge_deployment_id", F.inline("positions"))
        .groupBy("judge_deployment_id", "position")
        .agg(F.sum("trials").alias("n_trials"), F.sum("wins").alias("n_wins"), F.count(shift).alias("n_compared"),
             F.avg(shift).alias("mean_shift"))
        .select("judge_deployment_id", "position", "n_trials", "n_wins", (F.col("n_wins") / F.col("n_trials")).alias("win_share"),
                "n_compared", "mean_shift")
    )


def panel_verdicts(trials: DataFrame, scores: DataFrame, equal: float = 1e-9) -> DataFrame:
    """One verdict per record from all its usable trials, beside the one the evaluation saved.

    Scores are averaged per judge and place first, then over places, then over judges, so neither a judge nor an order
    gains weight by repetition. No candidate wins if one has no score or the best two are equal. All steps keep the
    partitioning by record.
    """
    record = ["run_id", "record_index"]
    mean = F.avg("score").alias("score")
    places = placed_candidates(trials).repartition(*record).groupBy(*record, "judge_deployment_id", "candidate", "at").agg(mean, F.count(F.lit(1)).alias("n"))
    judges = places.groupBy(*record, "judge_deployment_id", "candidate").agg(mean, F.sum("n").alias("n"))
    candidates = judges.groupBy(*record, "candidate").agg(mean, F.sum("n").alias("n"), F.count(F.lit(1)).alias("judges"))
    panel = candidates.groupBy(*record).agg(
        F.max("n").alias("n_trials"), F.max("judges").alias("n_judges"),
        *[F.max(F.when(F.col("candidate") == c, F.col("score"))).alias(f"{c}_score") for c in CANDIDATES])
    ranked = F.sort_array(F.array(*[F.struct(F.col(f"{c}_score").alias("score"), F.lit(c).alias("name")) for c in CANDIDATES]), asc=False)
    first, second, third = (F.get(ranked, i) for i in range(3))
    best = F.when(third.score.isNotNull() & (first.score - second.score >= equal), first.getField("name"))
    saved = scores.groupBy(*record).agg(F.max("best_answer").alias("saved_best"))
    return panel.join(saved, record, "left").select(
        *record, "n_trials", "n_judges", *[f"{c}_score" for c in CANDIDATES], best.alias("panel_best"), "saved_best")
