"""Reports over the scores table: statistics, shares, win rates and comparisons.

Every report is a grouped aggregation with partial (map-side) aggregation, so a
large run costs one pre-aggregated row per task before the shuffle. Ranks within
a run are windows over the already aggregated rows, never over raw records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbiter.operators.ranking import global_rank
from arbiter.operators.statistics import describe
from arbiter.schemas import CANDIDATES, SCORE_SERIES

HIGH_QUALITY_THRESHOLD = 0.8

#: Score pairs (a, b) whose mean row-wise difference a - b is reported.
MEAN_DIFF_PAIRS = (
    ("reference_answer_score", "base_answer_score"),
    ("reference_answer_score", "fine_tuned_answer_score"),
    ("base_answer_score", "fine_tuned_answer_score"),
)

DIFFERENCES = {
    "ref_minus_ft": ("reference_answer_score", "fine_tuned_answer_score"),
    "ft_minus_base": ("fine_tuned_answer_score", "base_answer_score"),
    "ref_minus_base": ("reference_answer_score", "base_answer_score"),
}


def series_label(name: str) -> str:
    """'fine_tuned_answer_score' -> 'Fine Tuned Answer Score'."""
    return " ".join(w[:1].upper() + w[1:].lower() for w in name.split("_"))


def scores_long(scores: DataFrame, series: tuple = SCORE_SERIES) -> DataFrame:
    """One row per score row and series, NULL scores kept, with a readable label."""
    present = [s for s in series if s in scores.columns]
    items = F.array(
        *[
            F.struct(
                F.lit(s).alias("series"),
                F.lit(series_label(s)).alias("label"),
                F.lit(i + 1).alias("position"),
                F.col(s).cast("double").alias("score"),
            )
            for i, s in enumerate(present)
        ]
    )
    return scores.select("run_id", "record_index", F.inline(items)).select(
        "run_id", "record_index", "series", "label", F.col("position").cast("int"), "score"
    )


def score_differences(scores: DataFrame) -> DataFrame:
    return scores.select(
        "run_id",
        "record_index",
        *[(F.col(a) - F.col(b)).alias(name) for name, (a, b) in DIFFERENCES.items()],
    )


def differences_long(scores: DataFrame) -> DataFrame:
    d = score_differences(scores)
    items = F.array(*[F.struct(F.lit(n).alias("series"), F.col(n).alias("score")) for n in DIFFERENCES])
    return d.select("run_id", "record_index", F.inline(items))


def score_describe(scores: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per run and series."""
    return describe(scores_long(scores), ("run_id", "series"), "score")


def best_answer_distribution(scores: DataFrame) -> DataFrame:
    """Counts per chosen answer with shares of all verdicts and of named verdicts."""
    counts = scores.groupBy("run_id", "best_answer").agg(F.count(F.lit(1)).alias("n"))
    run = Window.partitionBy("run_id")
    with_totals = counts.select(
        "run_id",
        "best_answer",
        "n",
        F.sum("n").over(run).alias("rows"),
        F.sum(F.when(F.col("best_answer").isNotNull(), F.col("n"))).over(run).alias("named"),
    ).where(F.col("best_answer").isNotNull())
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("n"), F.asc("best_answer")))
    return with_totals.select(
        "run_id",
        "best_answer",
        "n",
        (F.col("n") / F.col("rows")).alias("share_of_rows"),
        (F.col("n") / F.col("named")).alias("share_of_named"),
        rank.cast("int").alias("rank"),
    )


def pairwise_mean_diff(scores: DataFrame) -> DataFrame:
    """Mean of row-wise differences a - b per run and pair, over rows carrying both."""
    aggs = []
    for i, (a, b) in enumerate(MEAN_DIFF_PAIRS):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.avg(F.col(a) - F.col(b)).alias(f"m{i}")]
    per_run = scores.groupBy("run_id").agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(a).alias("series_a"), F.lit(b).alias("series_b"),
                F.col(f"n{i}").alias("n_pairs"), F.col(f"m{i}").alias("mean_diff"),
            )
            for i, (a, b) in enumerate(MEAN_DIFF_PAIRS)
        ]
    )
    return per_run.select("run_id", F.inline(items))


def high_quality_rate(scores: DataFrame, threshold: float = HIGH_QUALITY_THRESHOLD) -> DataFrame:
    per_run = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reference_answer_score") >= F.lit(float(threshold))).alias("n_high"),
    )
    return per_run.withColumn("pct", F.lit(100.0) * F.col("n_high") / F.col("n_rows"))


def win_rate(scores: DataFrame) -> DataFrame:
    per_run = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("fine_tuned_answer_score") > F.col("base_answer_score")).alias("n_wins"),
    )
    return per_run.withColumn("pct", F.lit(100.0) * F.col("n_wins") / F.col("n_rows"))


def error_breakdown(dead: DataFrame, width: int = 50) -> DataFrame:
    """Dead letters per run and leading part of the error message, largest first."""
    key = F.coalesce(F.substring("error", 1, width), F.lit("Unknown error"))
    counts = dead.groupBy("run_id", key.alias("error_key")).agg(F.count(F.lit(1)).alias("n"))
    run = Window.partitionBy("run_id")
    return counts.select(
        "run_id",
        "error_key",
        "n",
        F.sum("n").over(run).alias("total"),
        F.row_number().over(run.orderBy(F.desc("n"), F.asc("error_key"))).cast("int").alias("rank"),
    )


def results_report(taken_runs: DataFrame, scores: DataFrame, dead: DataFrame) -> DataFrame:
    """The results viewer's numbers per run, one row per (run, metric, series).

    ``taken_runs`` holds the run ids with taken records; runs without verdicts
    still report zero counts.
    """
    aggs = []
    for s in SCORE_SERIES:
        aggs += [F.count(s).alias(f"count:{s}"), F.avg(s).alias(f"mean:{s}")]
    for a, b in MEAN_DIFF_PAIRS:
        aggs.append(F.avg(F.col(a) - F.col(b)).alias(f"diff:{a}:{b}"))
    aggs += [
        F.count_if(F.col("reference_answer_score") >= F.lit(HIGH_QUALITY_THRESHOLD)).alias("hq"),
        F.count_if(F.col("fine_tuned_answer_score") > F.col("base_answer_score")).alias("wins"),
        F.count(F.lit(1)).alias("rows"),
    ]
    per_run = scores.groupBy("run_id").agg(*aggs)
    bad = dead.groupBy("run_id").agg(F.count(F.lit(1)).alias("bad"))
    j = taken_runs.join(per_run, "run_id", "left").join(bad, "run_id", "left")

    def row(metric, series, value):
        return F.struct(F.lit(metric).alias("metric"), F.lit(series).alias("series"), value.cast("double").alias("value"))

    def zero(c):
        return F.coalesce(F.col(f"`{c}`"), F.lit(0))

    short = {"reference_answer_score": "reference", "base_answer_score": "base", "fine_tuned_answer_score": "fine_tuned"}
    items = []
    for s in SCORE_SERIES:
        items.append(row("count", s, zero(f"count:{s}")))
        items.append(row("mean", s, F.col(f"`mean:{s}`")))
    for a, b in MEAN_DIFF_PAIRS:
        items.append(row("mean_diff", f"{short[a]}-{short[b]}", F.col(f"`diff:{a}:{b}`")))
    items += [
        row("high_quality_count", "reference_answer_score", zero("hq")),
        row("win_count", "fine_tuned>base", zero("wins")),
        row("score_rows", "", zero("rows")),
        row("bad_responses", "", zero("bad")),
    ]
    fixed = j.select("run_id", F.inline(F.array(*items)))
    best = (
        scores.where(F.col("best_answer").isNotNull())
        .groupBy("run_id", "best_answer")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select("run_id", F.lit("best_answer_count").alias("metric"), F.col("best_answer").alias("series"), "value")
    )
    return fixed.unionByName(best)


def saved_results_report(scores: DataFrame, dead: DataFrame) -> DataFrame:
    """All that saved scores and bad responses tell about each run, one row per (run, metric, series).

    A run appears with the metrics of whichever of the two tables holds rows of it. Shares are in percent of the
    run's score rows; a statistic that is not defined has a NULL value. ``scores`` is read three times.
    """

    def rows(df: DataFrame, *values: tuple) -> DataFrame:
        items = [F.struct(F.lit(m).alias("metric"), F.lit(s).alias("series") if isinstance(s, str) else s.alias("series"),
                          F.col(c).cast("double").alias("value")) for m, s, c in values]
        return df.select("run_id", F.inline(F.array(*items)))

    short = {"reference_answer_score": "reference", "base_answer_score": "base", "fine_tuned_answer_score": "fine_tuned"}
    statistics = ("mean", "std", "min", "q25", "q50", "q75", "max")
    described = rows(score_describe(scores), ("count", F.col("series"), "n"), *[(s, F.col("series"), s) for s in statistics])

    better = {"high": F.col("reference_answer_score") >= HIGH_QUALITY_THRESHOLD,
              "wins": F.col("fine_tuned_answer_score") > F.col("base_answer_score")}
    per_run = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(name) for name, c in better.items()],
        *[F.avg(F.col(a) - F.col(b)).alias(f"{short[a]}-{short[b]}") for a, b in MEAN_DIFF_PAIRS])
    per_run = per_run.withColumns({f"{name}_pct": 100 * F.col(name) / F.col("rows") for name in better})
    compared = rows(
        per_run, ("score_rows", "", "rows"), ("high_quality_count", "reference_answer_score", "high"),
        ("high_quality_pct", "reference_answer_score", "high_pct"), ("win_count", "fine_tuned>base", "wins"),
        ("win_pct", "fine_tuned>base", "wins_pct"),
        *[("mean_diff", f"{short[a]}-{short[b]}", f"`{short[a]}-{short[b]}`") for a, b in MEAN_DIFF_PAIRS])

    best = best_answer_distribution(scores).withColumn("pct", 100 * F.col("share_of_rows"))
    chosen = rows(best, ("best_answer_count", F.col("best_answer"), "n"), ("best_answer_pct", F.col("best_answer"), "pct"))

    errors = error_breakdown(dead)
    failed = rows(errors, ("error_count", F.col("error_key"), "n")).unionByName(
        rows(errors.where("rank = 1"), ("bad_responses", "", "total")))
    return described.unionByName(compared).unionByName(chosen).unionByName(failed)


def run_leaderboard(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Runs ranked by fine-tuned win share, then verdict count, then run id."""
    per_run = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("reference_answer_score").alias("mean_reference"),
        F.avg("base_answer_score").alias("mean_base"),
        F.avg("fine_tuned_answer_score").alias("mean_fine_tuned"),
        F.count_if(F.col("fine_tuned_answer_score") > F.col("base_answer_score")).alias("wins"),
        F.count_if(F.col("reference_answer_score") >= F.lit(HIGH_QUALITY_THRESHOLD)).alias("hq"),
    )
    board = per_run.join(runs.select("run_id", "run_name", "ft_deployment_id"), "run_id", "inner").select(
        "run_id", "run_name", "ft_deployment_id", "n_scored", "mean_reference", "mean_base", "mean_fine_tuned",
        (F.lit(100.0) * F.col("wins") / F.col("n_scored")).alias("win_pct"),
        (F.lit(100.0) * F.col("hq") / F.col("n_scored")).alias("high_quality_pct"),
    )
    return global_rank(board, [F.desc("win_pct"), F.desc("n_scored"), F.asc("run_id")])


def deployment_head_to_head(runs: DataFrame, deployments: DataFrame, scores: DataFrame) -> DataFrame:
    """Wins, ties and losses of each fine-tuned endpoint against each base endpoint."""
    both = scores.where(F.col("fine_tuned_answer_score").isNotNull() & F.col("base_answer_score").isNotNull())
    j = both.join(runs.select("run_id", "ft_deployment_id", "pv_deployment_id"), "run_id", "inner")
    ft, pv = F.col("fine_tuned_answer_score"), F.col("base_answer_score")
    pairs = j.groupBy("ft_deployment_id", "pv_deployment_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ft > pv).alias("wins"),
        F.count_if(ft == pv).alias("ties"),
        F.count_if(ft < pv).alias("losses"),
        F.avg(ft).alias("mean_fine_tuned"),
        F.avg(pv).alias("mean_base"),
    )
    names = F.broadcast(deployments.select("deployment_id", "deployment_name"))
    ftn = names.select(F.col("deployment_id").alias("ft_deployment_id"), F.col("deployment_name").alias("ft_name"))
    pvn = names.select(F.col("deployment_id").alias("pv_deployment_id"), F.col("deployment_name").alias("pv_name"))
    out = pairs.join(ftn, "ft_deployment_id", "left").join(pvn, "pv_deployment_id", "left")
    return out.select(
        "ft_deployment_id", "pv_deployment_id", "ft_name", "pv_name",
        "n", "wins", "ties", "losses", "mean_fine_tuned", "mean_base",
    )


def best_answer_by_judge(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Winners per judge endpoint, split by whether the base endpoint judged itself."""
    j = scores.join(runs.select("run_id", "judge_deployment_id", "pv_deployment_id"), "run_id", "inner")
    j = j.withColumn("judge_is_base", F.col("judge_deployment_id") == F.col("pv_deployment_id"))
    aggs = [F.count_if(F.col("best_answer") == c).alias(c) for c in CANDIDATES]
    g = j.groupBy("judge_deployment_id", "judge_is_base").agg(*aggs)
    named = sum((F.col(c) for c in CANDIDATES), F.lit(0))
    items = F.array(*[F.struct(F.lit(c).alias("best_answer"), F.col(c).alias("n")) for c in CANDIDATES])
    return g.select("judge_deployment_id", "judge_is_base", named.alias("named"), F.inline(items)).select(
        "judge_deployment_id", "judge_is_base", "best_answer", "n",
        F.try_divide(F.col("n").cast("double"), F.col("named").cast("double")).alias("share"),
    )


def table_shape(tables: dict) -> DataFrame:
    """Row and column counts of each table, and records per run."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit("all").alias("scope"), "n_rows",
                F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
            )
        )
    records = tables["prompt_records"]
    parts.append(
        records.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("prompt_records").alias("table_name"), F.col("run_id").cast("string").alias("scope"), "n_rows",
            F.lit(len(records.columns)).cast("bigint").alias("n_columns"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def length_score_correlation(outcomes: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Verbosity check per run and answering model: does a longer answer get a higher score?

    Over records whose status is ok: Pearson correlation between the answer's length
    in characters and the judge's score for it, with the mean score of answers above
    and at or below the run's median length for that model. The correlation is NULL where
    all lengths or all scores are equal. Lengths and scores are read twice; ``store`` may keep them.
    """
    ok = outcomes.where(F.col("status") == "ok")
    items = F.array(
        F.struct(F.lit("base_answer").alias("candidate"), F.length("B.decoded.answer").alias("chars"),
                 F.col("J.decoded.base_answer_score").alias("score")),
        F.struct(F.lit("fine_tuned_answer").alias("candidate"), F.length("F.decoded.answer").alias("chars"),
                 F.col("J.decoded.fine_tuned_answer_score").alias("score")),
    )
    long = store(ok.select("run_id", F.inline(items)).where(F.col("chars").isNotNull() & F.col("score").isNotNull()))
    med = long.groupBy("run_id", "candidate").agg(F.percentile_approx("chars", 0.5, 10000).alias("median_chars"))
    j = long.join(med, ["run_id", "candidate"], "inner")
    longer = F.col("chars") > F.col("median_chars")
    # ``F.corr`` divides by a spread of zero, which is an error in ANSI mode.
    spread = F.stddev_pop("chars") * F.stddev_pop("score")
    return j.groupBy("run_id", "candidate").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("median_chars").cast("bigint").alias("median_chars"),
        F.try_divide(F.covar_pop("chars", "score"), spread).alias("corr_chars_score"),
        F.avg(F.when(longer, F.col("score"))).alias("mean_score_longer"),
        F.avg(F.when(~longer, F.col("score"))).alias("mean_score_shorter"),
    )


# Reference SQL (DuckDB) of the ``table_shape`` job over the five store tables.
TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'all' AS scope, (SELECT count(*) FROM {t}) AS n_rows, "
        f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS n_columns"
        for t in ("eval_runs", "prompt_records", "model_replies", "rubric_marks", "model_deployments")
    ]
    + [
        "SELECT 'prompt_records', CAST(run_id AS VARCHAR), count(*), "
        "(SELECT count(*) FROM information_schema.columns WHERE table_name = 'prompt_records') "
        "FROM prompt_records GROUP BY run_id"
    ]
)
