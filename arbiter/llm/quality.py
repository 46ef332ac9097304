"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic fit.

A Gaussian kernel over a few dozen statistics separates prose from junk without looking at what the
text says. Random Fourier features turn the kernel into a linear model, whose normal equations are sums
over documents: each partition adds up its own and the sums are added. An isotonic fit on documents kept
from the regression turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.llm.labelled import held_out, training_rows
from arbiter.llm.tables import read, stored

#: Labelled documents used for fitting at most; the model has a few hundred weights.
MAX_TRAINING_ROWS = 40_000
#: One fitting document in this many calibrates the scores instead of fitting them.
CALIBRATION_SHARE = 4
N_FEATURES = 384
RIDGE = 1e-3
#: Partitions whose normal equations are summed.
SUM_PARTITIONS = 16

_BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:'\"-()?",
                 b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256))]
_CLASS_OF = np.zeros((256, len(_BYTE_CLASSES)))
for _k, _members in enumerate(_BYTE_CLASSES):
    _CLASS_OF[list(_members), _k] = 1
N_STATISTICS = len(_BYTE_CLASSES) + 7


def statistics(text: str) -> list[float]:
    """Length-independent statistics of a whole text; all zero for an empty one."""
    raw = text.encode("utf-8", "replace")
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = np.sqrt(counts @ _CLASS_OF / len(raw))
    n, lines = len(words), text.count("\n") + 1
    distinct = len(set(words))
    repeats = sum(map(eq, words, words[1:])) / n
    present = counts[counts > 0] / len(raw)
    return [*shares, float(np.log1p(n)), distinct / n, np.log(distinct) / np.log(n + 1), repeats, len(raw) / n / 10,
            float(np.log(n / lines + 1)), float(-(present * np.log(present)).sum())]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_steps: np.ndarray
    score_steps: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        z = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.raw_steps, self.score_steps)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of ``x`` nearest to ``y``, as the mean point of each step."""
    steps: list[list[float]] = []  # sum of x, sum of y, rows
    for a, b in sorted(zip(x.tolist(), y.tolist())):
        steps.append([a, b, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [p + q for p, q in zip(steps[-1], last)]
    s = np.array(steps)
    return s[:, 0] / s[:, 2], s[:, 1] / s[:, 2]


def _with_statistics(rows: DataFrame) -> DataFrame:
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "stats": [statistics(t) for t in batch["text"]]})

    return rows.select("doc_id", F.col("label").cast("double"), "text").mapInPandas(
        add, "doc_id long, label double, stats array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 11) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out ones.

    Without any label every score is 0.5.
    """
    rows = stored(_with_statistics(training_rows(docs, labels, "quality", max_rows)), "quality-statistics")
    each = [F.struct(F.avg(F.col("stats")[i]).alias("m"), F.stddev_pop(F.col("stats")[i]).alias("s")) for i in range(N_STATISTICS)]
    spread = rows.agg(F.array(*each).alias("a")).first()["a"]
    rng = np.random.default_rng(seed)
    model = QualityModel(
        centre=np.array([v["m"] or 0.0 for v in spread]),
        scale=np.array([v["s"] or 0.0 for v in spread]) + 1e-2,
        directions=rng.normal(size=(N_STATISTICS, N_FEATURES)) / np.sqrt(N_STATISTICS),
        phases=rng.uniform(0, 2 * np.pi, N_FEATURES),
        weights=np.zeros(N_FEATURES + 1), raw_steps=np.zeros(1), score_steps=np.full(1, 0.5))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CALIBRATION_SHARE)) == 0

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["stats"]))
                total += x.T @ np.column_stack([x, batch["label"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = rows.where(~calibrates).repartition(SUM_PARTITIONS).mapInPandas(add_up, "total binary").collect()
    total = sum(np.frombuffer(p["total"]).reshape(N_FEATURES + 1, -1) for p in parts)
    n = total[-1, -2] if parts else 0
    if not n:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(N_FEATURES + 1) / N_FEATURES, total[:, -1])

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"raw": model.raw(np.stack(batch["stats"])), "label": batch["label"]})

    kept = rows.where(calibrates).mapInPandas(raw, "raw double, label double").toPandas()
    if len(kept):
        model.raw_steps, model.score_steps = isotonic(kept["raw"].to_numpy(), kept["label"].to_numpy())
    else:
        model.raw_steps, model.score_steps = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def add_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the quality score of each whole text (0 to 1; NULL texts score as empty ones)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            stats = np.array([statistics(t or "") for t in texts]).reshape(len(texts), N_STATISTICS)
            yield pd.Series(shared.value.score(stats))

    return docs.withColumn(name, score("text"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality, as ``labels.quality`` marks it.

    One row per row of ``docs``: ``doc_id``, ``held_out`` (never used for fitting), ``score`` (how likely
    the label is 1) and ``predicted`` (1 from ``threshold`` on). Only the text enters a score.
    """
    model = fit_quality(docs, labels)
    return add_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
