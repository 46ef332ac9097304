"""Score distributions as tables: histograms, density curves, scatter points,
approximate quantiles and a bootstrap interval.

Values are pre-aggregated to (group, bin) or (group, distinct value) counts
before anything is joined or expanded, so the work after the first partial
aggregation is proportional to the number of bins or distinct scores, not to
the number of verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.functions.bins import bin_index, edge
from arbiter.operators.reports import differences_long, scores_long
from arbiter.schemas import SCORE_SERIES
from arbiter.workers import ship_by_value

ship_by_value(__name__)

SCORE_BIN_WIDTH = 0.02
DIFF_BIN_WIDTH = 0.1


def _with_all_bins(groups: DataFrame, counts: DataFrame, n: int) -> DataFrame:
    """Every bin 0..n-1 of every group, joined with the counted bins (0 when empty)."""
    grid = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bin"))
    keys = ["run_id", "series", "bin"]
    j = grid.join(counts, keys, "left")
    return j.select(
        "run_id", "series", F.col("bin").cast("int").alias("bin"),
        edge(F.col("lo"), F.col("hi"), n, F.col("bin")).alias("lower"),
        edge(F.col("lo"), F.col("hi"), n, F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def fixed_histogram(long: DataFrame, groups: DataFrame, lo: float, hi: float, n: int) -> DataFrame:
    """Counts of ``long.score`` per (run_id, series) in ``n`` equal bins on [lo, hi]."""
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    b = long.select("run_id", "series", bin_index(F.col("score"), lo_c, hi_c, n).alias("bin"))
    counts = b.where(F.col("bin").isNotNull()).groupBy("run_id", "series", "bin").agg(F.count(F.lit(1)).alias("count"))
    g = groups.select("run_id", "series", lo_c.alias("lo"), hi_c.alias("hi"))
    return _with_all_bins(g, counts, n)


def _run_series(scores: DataFrame, series: tuple) -> DataFrame:
    runs = scores.select("run_id").distinct()
    return runs.select("run_id", F.explode(F.array(*[F.lit(s) for s in series])).alias("series"))


def score_histogram(scores: DataFrame, n: int = 50) -> DataFrame:
    return fixed_histogram(scores_long(scores), _run_series(scores, SCORE_SERIES), 0.0, 1.0, n)


def diff_histogram(scores: DataFrame, n: int = 20) -> DataFrame:
    series = ("ref_minus_ft", "ft_minus_base", "ref_minus_base")
    return fixed_histogram(differences_long(scores), _run_series(scores, series), -1.0, 1.0, n)


def auto_histogram(scores: DataFrame, n: int = 30) -> DataFrame:
    """Bins spanning each (run, series)'s own min..max; a constant series is widened by 0.5."""
    long = scores_long(scores).select("run_id", "series", "score").unionByName(
        scores.select("run_id", F.lit("ft_minus_base").alias("series"),
                      (F.col("fine_tuned_answer_score") - F.col("base_answer_score")).alias("score"))
    ).where(F.col("score").isNotNull())
    stats = long.groupBy("run_id", "series").agg(F.min("score").alias("mn"), F.max("score").alias("mx"))
    same = F.col("mn") == F.col("mx")
    groups = stats.select(
        "run_id", "series",
        F.when(same, F.col("mn") - F.lit(0.5)).otherwise(F.col("mn")).alias("lo"),
        F.when(same, F.col("mx") + F.lit(0.5)).otherwise(F.col("mx")).alias("hi"),
    )
    b = long.join(groups, ["run_id", "series"], "inner").select(
        "run_id", "series", bin_index(F.col("score"), F.col("lo"), F.col("hi"), n).alias("bin")
    )
    counts = b.groupBy("run_id", "series", "bin").agg(F.count(F.lit(1)).alias("count"))
    return _with_all_bins(groups, counts, n)


#: Cells per unit of score in which values are summed up for a density curve.
DENSITY_CELLS = 8192


def _density(long: DataFrame, lo: float, hi: float, width: float, points: int) -> DataFrame:
    """Density at ``points`` places, from the number and mean of the values in each narrow cell.

    However many different scores a run has, it has no more cells than fit the range. Scores with few decimals lie
    alone in their cells and give the exact curve; else its error, relative to the kernel's peak, is at most
    1 / (8 * (DENSITY_CELLS * bandwidth)^2): under 0.002 % for a bandwidth of 0.01.
    """
    x = F.col("score")
    inside = long.where(x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi)))
    cells = inside.groupBy("run_id", "series", F.floor(x * DENSITY_CELLS).alias("cell")).agg(F.count(F.lit(1)).alias("c"), F.avg(x).alias("xi"))
    stats = inside.groupBy("run_id", "series").agg(
        F.count(F.lit(1)).alias("m"), F.min(x).alias("mn"), F.max(x).alias("mx"), F.stddev_samp(x).alias("s"))
    st = stats.where((F.col("m") >= 2) & (F.col("mx") > F.col("mn")))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
    grid = st.select(
        "run_id", "series", "m", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"), "mn", "mx",
    ).withColumn("x", F.col("mn") + F.col("j") * (F.col("mx") - F.col("mn")) / F.lit(float(points - 1)))
    pairs = grid.join(cells, ["run_id", "series"])
    z = (F.col("x") - F.col("xi")) / F.col("h")
    kernel = F.col("c") * F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2 * math.pi))
    dens = pairs.groupBy("run_id", "series", "j", "x", "m", "h").agg(F.sum(kernel).alias("k"))
    density = F.col("k") / (F.col("m") * F.col("h"))
    return dens.select(
        "run_id", "series", F.col("j").cast("int").alias("j"), "x",
        density.alias("density"), (density * F.col("m") * F.lit(width)).alias("scaled"),
    )


def score_density(scores: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott-style bandwidth) per run and series on a 200-point grid."""
    a = _density(scores_long(scores).select("run_id", "series", "score"), 0.0, 1.0, SCORE_BIN_WIDTH, points)
    b = _density(differences_long(scores), -1.0, 1.0, DIFF_BIN_WIDTH, points)
    return a.unionByName(b)


def score_pairs(scores: DataFrame, x: str = "reference_answer_score", y: str = "base_answer_score") -> DataFrame:
    both = scores.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = both.groupBy("run_id", F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("side", F.signum(F.col("y") - F.col("x")).cast("int"))


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_score_quantiles(runs: DataFrame, scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles per series over all verdicts and per judge endpoint, in one pass.

    Each verdict is emitted under two scopes and one ``percentile_approx`` runs
    per (scope, series); its sketch is mergeable, so it pre-aggregates per task.
    """
    j = scores.join(runs.select("run_id", "judge_deployment_id"), "run_id", "inner")
    scopes = F.array(F.lit("all"), F.concat(F.lit("judge:"), F.col("judge_deployment_id").cast("string")))
    long = j.select("record_index", "run_id", F.explode(scopes).alias("scope"), *SCORE_SERIES)
    items = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("v")) for s in SCORE_SERIES])
    flat = long.select("scope", F.inline(items)).where(F.col("v").isNotNull())
    ps = F.array(*[F.lit(p) for p in DECILES])
    agg = flat.groupBy("scope", "series").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", ps, accuracy).alias("vals")
    )
    return agg.select(
        "scope", "series",
        F.inline(F.arrays_zip(ps.alias("p"), F.col("vals").alias("value"))),
        "n",
    ).select("scope", "series", "p", "n", "value")


def win_rate_bootstrap(scores: DataFrame, resamples: int = 1000, seed: int = 17, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of the fine-tuned-over-base win share per run.

    A resample draws as many verdicts as the run has, with replacement. How many of them are wins follows a binomial
    distribution, so the verdicts are reduced to one row per run first and never copied per resample.
    """
    won = F.coalesce((F.col("fine_tuned_answer_score") > F.col("base_answer_score")).cast("int"), F.lit(0))
    per_run = scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(won).alias("win_rate"))
    tail = (1.0 - level) / 2.0

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = [
                np.quantile(np.random.default_rng([seed, run % 2**64]).binomial(n, rate, resamples) / n, [tail, 1.0 - tail])
                for run, n, rate in zip(batch["run_id"].tolist(), batch["n_rows"].tolist(), batch["win_rate"].tolist())
            ]
            yield batch.assign(ci_low=[b[0] for b in bounds], ci_high=[b[1] for b in bounds], n_resamples=resamples, level=level)

    return per_run.mapInPandas(
        draw, "run_id long, n_rows long, win_rate double, ci_low double, ci_high double, n_resamples long, level double")
