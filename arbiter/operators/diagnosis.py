"""Why an evaluation came out as it did: ungrounded answers, weak subjects and judges whose standards move."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbiter.functions import text
from arbiter.operators.status import attach_answers
from arbiter.workers import ship_by_value

ship_by_value(__name__)

#: Where one sentence ends and the next begins.
SENTENCE_BREAK = rf"\n|(?<=[.!?])(?=[{text.WHITESPACE}])"
#: Equal slices of the score range, each compared by its own task.
SCORE_SLICES = 100


def check_grounding(outcomes: DataFrame) -> DataFrame:
    """How far each sentence of both models' answers is backed by the material the models were given.

    A sentence's support is the largest share of its distinct words found in one line of the message. Only records
    whose evaluation went well count. An answer without words has no sentences and no support (NULL). Texts are compared
    where their record lies; nothing but the records themselves is shuffled.
    """
    answers = attach_answers(outcomes.where(F.col("status") == "ok"))
    distinct_words = lambda t: F.array_distinct(text.words(t))
    candidates = F.array(*[F.struct(F.lit(c).alias("candidate"), F.col(c).alias("answer")) for c in ("base_answer", "fine_tuned_answer")])
    each = answers.select(
        "run_id", "record_index", F.transform(F.split("full_message", "\n"), distinct_words).alias("passages"), F.inline(candidates))
    pieces = F.transform(F.split("answer", SENTENCE_BREAK), lambda s: F.struct(text.strip(s).alias("text"), distinct_words(s).alias("words")))
    each = each.withColumn("sentences", F.filter(pieces, lambda s: F.size(s.words) > 0))

    def support(sentence: Column) -> Column:
        shared = F.transform("passages", lambda p: F.size(F.array_intersect(sentence.words, p)))
        return F.coalesce(F.array_max(shared), F.lit(0)) / F.size(sentence.words)

    each = each.withColumn("supports", F.transform("sentences", support))
    total = F.aggregate("supports", F.lit(0.0), lambda a, x: a + x)
    least = F.array_min("supports")
    return each.select(
        "run_id", "record_index", "candidate", F.size("supports").cast("bigint").alias("n_sentences"),
        F.try_divide(total, F.size("supports").cast("double")).alias("mean_support"), least.alias("min_support"),
        F.get(F.col("sentences.text"), (F.array_position("supports", least) - 1).cast("int")).alias("weakest_sentence"))


def question_losses(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per fine-tuned deployment and question: its verdicts (``n``) and those the base model won (``n_lost``)."""
    tuned, base = F.col("J.decoded.fine_tuned_answer_score"), F.col("J.decoded.base_answer_score")
    judged = outcomes.where((F.col("status") == "ok") & tuned.between(0, 1) & base.between(0, 1)).select(
        "run_id", text.question(F.col("messages")).alias("question"), (tuned < base).alias("lost"))
    return judged.where("question != ''").join(runs.select("run_id", "ft_deployment_id"), "run_id").groupBy(
        "ft_deployment_id", "question").agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("n_lost"))


def find_weak_subjects(losses: DataFrame) -> DataFrame:
    """Words and two-word phrases of questions, with how much more often each fine-tuned model loses on them.

    ``losses`` is a stored ``question_losses``. ``z`` compares the share lost on questions with the term with the
    share lost on all others, in standard errors; it is NULL where there is nothing to compare.
    """
    w = F.col("words")
    phrases = F.zip_with(F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
    worded = losses.withColumn("words", text.words(F.col("question")))
    with_term = worded.select("ft_deployment_id", "n", "n_lost", F.explode(F.array_distinct(F.concat(w, phrases))).alias("term")).groupBy(
        "ft_deployment_id", "term").agg(F.sum("n").alias("n_with"), F.sum("n_lost").alias("n_lost_with"))
    totals = losses.groupBy(F.col("ft_deployment_id").alias("deployment")).agg(F.sum("n").alias("n"), F.sum("n_lost").alias("n_lost"))
    j = with_term.join(totals, F.col("ft_deployment_id").eqNullSafe(F.col("deployment"))).withColumns({
        "n_without": F.col("n") - F.col("n_with"), "n_lost_without": F.col("n_lost") - F.col("n_lost_with")})
    p = F.col("n_lost") / F.col("n")
    error = F.sqrt(p * (1 - p) * (1 / F.col("n_with") + 1 / F.col("n_without")))
    z = (F.col("n_lost_with") / F.col("n_with") - F.col("n_lost_without") / F.col("n_without")) / error
    comparable = (F.col("n_without") > 0) & (F.col("n_lost") > 0) & (F.col("n_lost") < F.col("n"))
    return j.select("ft_deployment_id", "term", "n_with", "n_lost_with", "n_without", "n_lost_without", F.when(comparable, z).alias("z"))


def reference_scores(outcomes: DataFrame) -> DataFrame:
    """How often (``n``) each judge gave the reference answers each score, per week of the judge call (its Monday)."""
    score = F.col("J.decoded.reference_answer_score")
    return outcomes.where((F.col("status") == "ok") & score.between(0, 1)).groupBy(
        F.col("J.deployment_id").alias("judge_deployment_id"), F.trunc(F.to_date("J.requested_at"), "week").alias("week"), score.alias("score")
    ).agg(F.count(F.lit(1)).alias("n"))


def _distances(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Largest distance between each week's distribution and that of all earlier weeks within a slice of scores.

    A row of score -1 holds how many of the week's scores lie below the slice, and how many there are in all.
    """
    rows = rows.sort_values("score", kind="stable")
    week, score, n = rows["week"].to_numpy("datetime64[D]"), rows["score"].to_numpy(), rows["n"].to_numpy(np.float64)
    total = rows["total"].fillna(0).to_numpy(np.float64)
    complete = np.append(score[1:] != score[:-1], True)
    out = []
    for w in np.unique(week)[1:]:
        own, earlier = week == w, week < w
        apart = np.cumsum(n * own) / total[own].sum() - np.cumsum(n * earlier) / total[earlier].sum()
        out.append((key[0], w.item(), float(np.abs(apart[complete]).max())))
    return pd.DataFrame(out, columns=["judge", "at", "distance"]).astype({"judge": "Int64"})


def judge_drift(counts: DataFrame) -> DataFrame:
    """Each judge's scores for reference answers, week by week, against those of all earlier weeks.

    ``counts`` is a stored ``reference_scores``. ``distance`` is the largest gap between the two cumulative
    distributions (Kolmogorov-Smirnov), NULL for a judge's first week. The score range is cut into slices that are
    compared apart from each other, so scores of any precision spread over many tasks.
    """
    n, so_far = F.col("n"), Window.partitionBy("judge_deployment_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = counts.where("week is not null").groupBy("judge_deployment_id", "week").agg(F.sum(n).alias("n"), F.sum(n * F.col("score")).alias("points"))
    weeks = weeks.select(
        "judge_deployment_id", "week", "n", (F.col("points") / n).alias("mean_score"),
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n_earlier"), (F.sum("points").over(so_far) / F.sum("n").over(so_far)).alias("mean_earlier"))

    slices = F.floor(F.col("score") * SCORE_SLICES).cast("int").alias("slice")
    sliced = counts.where("week is not null").select("judge_deployment_id", slices, "week", "score", "n", F.lit(None).cast("bigint").alias("total"))
    # One row per week and slice, whether or not the week has scores there.
    in_slice = sliced.groupBy("judge_deployment_id", "week").pivot("slice", list(range(SCORE_SLICES + 1))).agg(F.sum("n"))
    held = F.array(*[F.coalesce(F.col(f"`{i}`"), F.lit(0)) for i in range(SCORE_SLICES + 1)])
    sum_of = lambda a: F.aggregate(a, F.lit(0).cast("bigint"), lambda s, x: s + x)
    below = in_slice.select("judge_deployment_id", "week", held.alias("held")).select(
        "judge_deployment_id", "week", "held", F.posexplode("held").alias("slice", "here")).select(
        "judge_deployment_id", "slice", "week", F.lit(-1.0).alias("score"), sum_of(F.slice("held", F.lit(1), F.col("slice"))).alias("n"), sum_of("held").alias("total"))
    distances = sliced.unionByName(below).groupBy("judge_deployment_id", "slice").applyInPandas(
        _distances, "judge bigint, at date, distance double").groupBy("judge", "at").agg(F.max("distance").alias("distance"))
    same = F.col("judge_deployment_id").eqNullSafe(F.col("judge")) & (F.col("week") == F.col("at"))
    return weeks.join(distances, same, "left").select(
        "judge_deployment_id", "week", "n", "mean_score", "n_earlier", "mean_earlier", "distance")
