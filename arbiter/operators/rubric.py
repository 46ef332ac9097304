"""The judge's own rubric, computed and audited.

The rubric asks for four criteria (fidelity, accuracy, coverage, clarity), each
worth 0 to 0.25, summed, then capped: 0.20 for a major error, 0.50 for missing
key points, 0.80 for a minor omission, and below 0.90 unless the answer is
complete. Work is done in whole hundredths so the caps compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbiter.schemas import CANDIDATES, SCORE_SERIES

CRITERIA = ("fidelity", "accuracy", "coverage", "clarity")
#: Cap in hundredths applied when the flag holds; ``complete`` caps when it does not hold.
CAPS = {"major_error": 20, "missing_key_points": 50, "minor_omission": 80}
INCOMPLETE_CAP = 89
#: Band of a criterion mark in hundredths: 0-10, 11-18, 19-23, 24-25.
BAND_STARTS = (0, 11, 19, 24)


def _hundredths(x: F.Column) -> F.Column:
    return F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("int")


def _band(h: F.Column) -> F.Column:
    return (
        F.when(h >= BAND_STARTS[3], 4).when(h >= BAND_STARTS[2], 3).when(h >= BAND_STARTS[1], 2).otherwise(1)
    )


def latest_marks(marks: DataFrame) -> DataFrame:
    """The latest mark per (run, record, candidate): latest marked_at, then highest id."""
    cols = ["mark_id", "marked_at", *CRITERIA, *CAPS, "complete"]
    g = marks.groupBy("run_id", "record_index", "candidate").agg(
        F.max_by(F.struct(*cols), F.struct("marked_at", "mark_id")).alias("m")
    )
    return g.select("run_id", "record_index", "candidate", *[F.col(f"m.{c}").alias(c) for c in cols])


def rubric_score(marks: DataFrame) -> DataFrame:
    m = latest_marks(marks)
    hs = {c: _hundredths(F.col(c)) for c in CRITERIA}
    valid = F.lit(True)
    for h in hs.values():
        valid = valid & h.isNotNull() & (h >= 0) & (h <= 25)
    total = hs["fidelity"] + hs["accuracy"] + hs["coverage"] + hs["clarity"]
    capped = total
    for flag, cap in CAPS.items():
        capped = F.least(capped, F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit(cap)).otherwise(F.lit(100)))
    capped = F.least(capped, F.when(F.coalesce(F.col("complete"), F.lit(False)), F.lit(100)).otherwise(F.lit(INCOMPLETE_CAP)))
    return m.select(
        "run_id", "record_index", "candidate",
        valid.alias("valid"),
        F.when(valid, F.array(*[_band(hs[c]) for c in CRITERIA])).alias("bands"),
        F.when(valid, capped.cast("double") / F.lit(100.0)).alias("score"),
    )


AUDIT_ISSUES = ("score_missing", "score_out_of_range", "unknown_best", "winner_not_top")


def verdict_audit(scores: DataFrame) -> DataFrame:
    """Verdicts that break the judge's own rules, with every issue found, in order."""
    s = [F.col(c) for c in SCORE_SERIES]
    missing = s[0].isNull() | s[1].isNull() | s[2].isNull()
    out_of_range = F.lit(False)
    for c in s:
        out_of_range = out_of_range | F.coalesce((c < 0) | (c > 1), F.lit(False))
    best = F.col("best_answer")
    known = F.coalesce(best.isin(*CANDIDATES), F.lit(False))
    top = F.greatest(*s)
    winner = F.when(best == CANDIDATES[0], s[0]).when(best == CANDIDATES[1], s[1]).when(best == CANDIDATES[2], s[2])
    not_top = known & (winner.isNull() | (winner < top))
    checks = dict(zip(AUDIT_ISSUES, (missing, out_of_range, ~known, F.coalesce(not_top, F.lit(False)))))
    issues = F.filter(F.array(*[F.when(v, F.lit(k)) for k, v in checks.items()]), lambda x: x.isNotNull())
    return scores.select("run_id", "record_index", issues.alias("issues")).where(F.size("issues") > 0)


def rubric_judge_gap(marks: DataFrame, scores: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """How far the judge's scores sit from what its rubric marks imply, per run and candidate."""
    r = rubric_score(marks).where(F.col("valid"))
    j = r.join(scores, ["run_id", "record_index"], "inner")
    judge = (
        F.when(F.col("candidate") == CANDIDATES[0], F.col(SCORE_SERIES[0]))
        .when(F.col("candidate") == CANDIDATES[1], F.col(SCORE_SERIES[1]))
        .when(F.col("candidate") == CANDIDATES[2], F.col(SCORE_SERIES[2]))
    )
    pairs = j.select("run_id", "candidate", F.abs(judge - F.col("score")).alias("gap")).where(F.col("gap").isNotNull())
    return pairs.groupBy("run_id", "candidate").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("gap").alias("mean_abs_gap"),
        F.count_if(F.col("gap") > F.lit(float(tolerance))).alias("n_gap_over"),
    )


def rejudge_agreement(replies: DataFrame) -> DataFrame:
    """For records judged more than once, whether the final two verdicts agree.

    Windows are partitioned by (run, record), small groups spread evenly, and
    only the two latest object verdicts of each record are kept.
    """
    from arbiter.functions.replies import VERDICT_PART, with_decoded

    judged = (
        replies.where(F.col("stage") == "judge")
        .dropDuplicates(["reply_id"])
        .where(F.col("success") & F.col("content").isNotNull())
    )
    judged = with_decoded(judged, F.col("content"), "d", VERDICT_PART).where(F.col("d.kind") == "object")
    w = Window.partitionBy("run_id", "record_index").orderBy(
        F.desc("attempt"), F.desc("received_at"), F.desc("reply_id")
    )
    ranked = judged.select(
        "run_id", "record_index", F.row_number().over(w).alias("rn"),
        F.col("d.best_answer").alias("best"), F.col("d.reference_answer_score").alias("ref"),
    ).where(F.col("rn") <= 2)
    pair = ranked.groupBy("run_id", "record_index").agg(
        F.count(F.lit(1)).alias("k"),
        F.first(F.when(F.col("rn") == 1, F.struct("best", "ref")), ignorenulls=True).alias("a"),
        F.first(F.when(F.col("rn") == 2, F.struct("best", "ref")), ignorenulls=True).alias("b"),
    ).where(F.col("k") >= 2)
    return pair.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rejudged"),
        F.count_if(F.col("a.best").isNotNull() & (F.col("a.best") == F.col("b.best"))).alias("n_same_best"),
        F.avg(F.abs(F.col("a.ref") - F.col("b.ref"))).alias("mean_abs_ref_diff"),
    )



# Reference SQL (DuckDB) of ``rubric_score``.
RUBRIC_SCORE_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, record_index, candidate
                                              ORDER BY marked_at DESC, mark_id DESC) AS rn FROM rubric_marks)
  WHERE rn = 1),
h AS (
  SELECT run_id, record_index, candidate,
         CAST(floor(fidelity * 100.0 + 0.5) AS INTEGER) AS f, CAST(floor(accuracy * 100.0 + 0.5) AS INTEGER) AS a,
         CAST(floor(coverage * 100.0 + 0.5) AS INTEGER) AS c, CAST(floor(clarity * 100.0 + 0.5) AS INTEGER) AS k,
         coalesce(major_error, false) AS major, coalesce(missing_key_points, false) AS missing,
         coalesce(minor_omission, false) AS minor, coalesce(complete, false) AS done
  FROM l),
v AS (
  SELECT *, coalesce(f BETWEEN 0 AND 25 AND a BETWEEN 0 AND 25 AND c BETWEEN 0 AND 25 AND k BETWEEN 0 AND 25, false) AS valid
  FROM h)
SELECT run_id, record_index, candidate, valid,
       CASE WHEN valid THEN [CASE WHEN f >= 24 THEN 4 WHEN f >= 19 THEN 3 WHEN f >= 11 THEN 2 ELSE 1 END,
                             CASE WHEN a >= 24 THEN 4 WHEN a >= 19 THEN 3 WHEN a >= 11 THEN 2 ELSE 1 END,
                             CASE WHEN c >= 24 THEN 4 WHEN c >= 19 THEN 3 WHEN c >= 11 THEN 2 ELSE 1 END,
                             CASE WHEN k >= 24 THEN 4 WHEN k >= 19 THEN 3 WHEN k >= 11 THEN 2 ELSE 1 END] END AS bands,
       CASE WHEN valid THEN CAST(least(f + a + c + k,
                                       CASE WHEN major THEN 20 ELSE 100 END,
                                       CASE WHEN missing THEN 50 ELSE 100 END,
                                       CASE WHEN minor THEN 80 ELSE 100 END,
                                       CASE WHEN done THEN 100 ELSE 89 END) AS DOUBLE) / 100 END AS score
FROM v
"""
