"""Toxicity as an ordered severity, predicted by cumulative-link regression on sparse text features.

One weight per feature is shared by all severity thresholds: P(severity > k) = sigmoid(w.x - c_k) with
c_0 < c_1 < ... . The output is the expected severity and the chance that a text is toxic at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.llm.labelled import training_rows
from arbiter.llm.tables import read, stored

#: Labelled documents used for fitting at most.
MAX_TRAINING_ROWS = 30_000
#: Features kept: those most tied to the labels.
MAX_FEATURES = 2048
#: A feature must stand in so many fitting documents.
MIN_DOCUMENTS = 4
PREFIXES = (4, 5, 6)
_EDGES = ".,;:!?'\"()[]{}*#$%&|<>-_~"
REMEMBERED_WORDS = 500_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a lower-case word: the word without punctuation, and its first letters.

    The first letters find compounds and inflected forms of a slur.
    """
    word = word.strip(_EDGES)
    parts = {word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)} if word else ()
    return tuple(sorted(crc32(p.encode("utf-8", "replace")) for p in parts))


@dataclass
class ToxicityModel:
    features: dict[int, int]  # hashed feature: its place in weights
    weights: np.ndarray
    cuts: np.ndarray

    def exceed(self, raw: np.ndarray) -> np.ndarray:
        """Per text (row) the chance that its severity exceeds each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.cuts - raw[:, None], -500, 500)))


class _Lookup:
    """Places of the known features of a text; a word is hashed once per worker."""

    def __init__(self, known: dict[int, int]):
        self.known, self.words = known, {}

    def __call__(self, text: str) -> np.ndarray:
        words, found = self.words, set()
        if len(words) > REMEMBERED_WORDS:
            words.clear()
        for w in set(text.lower().split()):
            places = words.get(w)
            if places is None:
                places = words[w] = tuple(self.known[f] for f in word_features(w) if f in self.known)
            if places:
                found.update(places)
        return np.fromiter(sorted(found), np.int64, len(found))


def choose_features(rows: DataFrame, max_features: int = MAX_FEATURES) -> pd.DataFrame:
    """The features that tell labelled classes apart best, with how much more common each is if toxic."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, list[int]] = defaultdict(lambda: [0, 0])
        out = lambda: pd.DataFrame(([f, a, b] for f, (a, b) in seen.items()), columns=["feature", "clean", "toxic"])
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                for f in {f for w in set(text.lower().split()) for f in word_features(w)}:
                    seen[f][label > 0] += 1
                if len(seen) > REMEMBERED_WORDS:
                    yield out()
                    seen.clear()
        yield out()

    totals = rows.agg(F.count(F.when(F.col("label") > 0, 1)).alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = max(totals["toxic"], 1), max(totals["all"] - totals["toxic"], 1)
    rate = lambda c, n: (F.col(c) + 0.5) / (n + 1)
    counts = rows.mapInPandas(count, "feature long, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS)
    gain = (rate("toxic", toxic) - rate("clean", clean)) * F.log(rate("toxic", toxic) / rate("clean", clean))
    return counts.select("feature", gain.alias("gain"), F.log(rate("toxic", toxic) / rate("clean", clean)).alias("odds")).orderBy(
        F.desc("gain"), "feature").limit(max_features).toPandas()


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_features: int, n_grades: int,
                ridge: float = 1e-4, steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered cuts that maximise the likelihood of ``grades`` (0 to ``n_grades`` - 1)."""
    n = len(rows)
    of = np.repeat(np.arange(n), [len(r) for r in rows])
    at = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    shares = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    start = np.log((1 - shares) / shares)
    gaps = np.log(np.maximum(np.diff(start), 0.05))
    p = np.concatenate([np.zeros(n_features), start[:1], gaps])
    m, v = np.zeros_like(p), np.zeros_like(p)
    above = (grades[:, None] > np.arange(n_grades - 1)).astype(float)
    for step in range(1, steps + 1):
        w, cuts = p[:n_features], p[n_features] + np.concatenate([[0], np.cumsum(np.exp(p[n_features + 1:]))])
        raw = np.bincount(of, w[at], n)
        exceed = np.concatenate([np.ones((n, 1)), 1 / (1 + np.exp(np.clip(cuts - raw[:, None], -60, 60))), np.zeros((n, 1))], axis=1)
        chance = np.maximum(exceed[np.arange(n), grades] - exceed[np.arange(n), grades + 1], 1e-12)
        slope = exceed * (1 - exceed)
        lower, upper = slope[np.arange(n), grades] / chance, slope[np.arange(n), grades + 1] / chance
        by_raw = -(lower - upper) / n
        by_cut = np.array([(np.where(grades == k + 1, lower, 0) - np.where(grades == k, upper, 0)).sum() for k in range(above.shape[1])]) / n
        by_gap = [by_cut[k + 1:].sum() * np.exp(g) for k, g in enumerate(p[n_features + 1:])]
        g = np.concatenate([np.bincount(at, by_raw[of], n_features) + ridge * w, [by_cut.sum()], by_gap])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p = p - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return p[:n_features], p[n_features] + np.concatenate([[0], np.cumsum(np.exp(p[n_features + 1:]))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents (``labels.toxic`` 0 or more).

    Labels above 1 are taken as severities. Where labels only say toxic or not, the toxic documents are
    graded by how many features typical of toxic ones they hold: 1 up to the median, 2 above it.
    """
    rows = stored(training_rows(docs, labels, "toxic", max_rows).select("text", F.col("label").cast("int")), "toxic-rows")
    chosen = choose_features(rows)
    known = dict(zip(chosen["feature"].tolist(), range(len(chosen))))

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = _Lookup(known)
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "places": [places(t) for t in batch["text"]]})

    sample = rows.mapInPandas(present, "label int, places array<int>").toPandas()
    grades = sample["label"].to_numpy(dtype=np.int64).clip(0)
    if not len(sample) or not grades.any():
        return ToxicityModel({}, np.zeros(0), np.array([20.0, 21.0]))
    if grades.max() == 1:
        typical = chosen["odds"].to_numpy() > 1
        held = np.array([typical[np.asarray(p, np.int64)].sum() for p in sample["places"]])
        grades[(grades == 1) & (held > np.median(held[grades == 1]))] = 2
    weights, cuts = fit_ordinal(list(sample["places"]), grades, len(chosen), max(int(grades.max()) + 1, 3))
    return ToxicityModel(known, weights, cuts)


def add_severity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, expected ``severity``, ``toxic_score`` and ``toxic``.

    ``toxic_score`` is the chance of any severity above 0; ``toxic`` says whether it reaches
    ``threshold``. NULL and empty texts hold no feature and are as clean as texts can be.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic_score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        places = _Lookup(fitted.features)
        for texts in parts:
            raw = np.array([fitted.weights[places(t or "")].sum() for t in texts])
            exceed = fitted.exceed(raw)
            yield pd.DataFrame({"severity": exceed.sum(axis=1), "toxic_score": exceed[:, 0]})

    scored = docs.select("doc_id", predict("text").alias("p"))
    return scored.select("doc_id", "p.severity", "p.toxic_score", (F.col("p.toxic_score") >= threshold).alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, fitted on the labelled ones."""
    docs = read(spark, folder, "documents")
    return add_severity(docs, fit_toxicity(docs, read(spark, folder, "labels")))
