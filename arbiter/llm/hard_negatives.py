"""Hard negatives for contrastive training, found with an inverted multi-index.

For an anchor and each of its positives (its best rows of the same label) the negatives are the best rows of other
labels whose score lies in a window below the positive's.

1. The space is cut in two halves, each with its own small codebook. A pair of codes is a cell; cells hold all rows,
   and a directory of bounded size says how far each cell's rows lie from their codes.
2. A query's best possible score in a cell is the sum of two half scores, each with the reach of the cell's radius. A
   heap visits the cells from the best sum downwards. It stops when the next sum is below a score that the query is
   certain to reach, because a sample of the rows already does: what is left cannot enter the query's windows.
3. Cells are stored on shelves of bounded size. Each shelf meets the queries that visit it, in blocks, and delivers
   its best rows per window; the best of all shelves are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbiter.llm.blocks import in_blocks
from arbiter.llm.tables import stored, with_row_key

#: Codes per half. The directory has the square of this number of cells, whatever the number of rows.
CODES = 16
#: Rows that the codebooks are fitted on and that give each query its certain scores.
SAMPLE = 4096
#: Rows on a shelf and queries that meet them in one block.
SHELF = 8192
QUERIES = 4096
#: Queries scored at once, to bound the matrix of scores.
SCORED = 256

ROW = "key long, vec_id long, label long, vector binary"
QUERY = ROW + ", low array<long>, high array<long>"
LOWEST, HIGHEST = -(2**62), 2**62


@dataclass(frozen=True)
class Index:
    """Codebooks of both halves, the cells' radii and shelves, and the sampled rows."""

    codes: tuple[np.ndarray, np.ndarray]
    #: Per cell the largest distance of its rows from their code in each half; -1 where a cell is empty.
    radii: np.ndarray
    #: Per cell its first shelf and the number of shelves that it is dealt over.
    shelves: np.ndarray
    sample: tuple[np.ndarray, ...]


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cut = x.shape[1] // 2
    return x[:, :cut], x[:, cut:]


def _vectors(column: pd.Series | list) -> np.ndarray:
    return np.stack([np.frombuffer(v) for v in column])


def _nearest(x: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest code of each row and its distance."""
    code = ((codes**2).sum(axis=1) - 2 * x @ codes.T).argmin(axis=1)
    return code, np.linalg.norm(x - codes[code], axis=1)


def fit_codes(x: np.ndarray, seed: int = 3, rounds: int = 10) -> np.ndarray:
    """Codes of one half by k-means."""
    distinct = np.unique(x, axis=0)
    codes = np.random.default_rng(seed).permutation(distinct)[:CODES].copy()
    for _ in range(rounds):
        code, _ = _nearest(x, codes)
        for k in range(len(codes)):
            if (code == k).any():
                codes[k] = x[code == k].mean(axis=0)
    return codes


def scaled_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with components ``floor(scale * x)``; shorter vectors are filled up with zeros."""
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    usable = usable.dropna().where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            filled = [np.concatenate([np.asarray(v, np.float64), np.zeros(longest - len(v))]) for v in batch["embedding"]]
            batch["vector"] = [np.floor(scale * v).tobytes() for v in filled]
            yield batch[["key", "vec_id", "label", "vector"]]

    return stored(with_row_key(usable, "key").mapInPandas(scaled, ROW), "scaled-vectors")


def build_index(rows: DataFrame, seed: int = 3) -> tuple[Index | None, DataFrame]:
    """The index of ``rows``, and the rows with their ``shelf``."""
    # The rows with the smallest hashes are a sample of fixed size that does not depend on how the table is stored.
    sample = rows.orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(SAMPLE).toPandas().sort_values(["vec_id", "key"])
    if sample.empty:
        return None, rows.withColumn("shelf", F.lit(0))
    x = _vectors(sample["vector"])
    codes = tuple(fit_codes(half, seed) for half in _halves(x))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                (a, near_a), (b, near_b) = map(_nearest, _halves(_vectors(batch["vector"])), codes)
                yield batch.assign(cell=a * CODES + b, first=near_a, second=near_b)

    rows = stored(rows.mapInPandas(coded, ROW + ", cell long, first double, second double"), "vector-cells")
    cells = rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("first"), F.max("second")).orderBy("cell").collect()
    radii, shelves, filled = np.full((CODES**2, 2), -1.0), np.zeros((CODES**2, 2), np.int64), 0
    for cell, n, *radius in cells:
        # Distances are rounded, so each radius is a little more than the largest.
        radii[cell] = np.array(radius) * (1 + 1e-9) + 1e-6
        shelves[cell] = filled // SHELF, -(-(filled % SHELF + n) // SHELF)
        filled += n
    starts = F.create_map(*[F.lit(int(v)) for c in cells for v in (c.cell, shelves[c.cell][0])])
    spread = F.create_map(*[F.lit(int(v)) for c in cells for v in (c.cell, shelves[c.cell][1])])
    shelf = starts[F.col("cell")] + F.pmod(F.xxhash64("key"), spread[F.col("cell")])
    index = Index(codes, radii, shelves, (x, sample["label"].to_numpy(), sample["key"].to_numpy()))
    return index, rows.select("key", "vec_id", "label", "vector", shelf.alias("shelf"))


def best_in_window(scores: np.ndarray, allowed: np.ndarray, low: int, high: int, wanted: int) -> np.ndarray:
    """Places of the ``wanted`` best allowed scores from ``low`` to ``high``; of equal ones the first places."""
    at = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
    if len(at) <= wanted:
        return at
    least = np.partition(scores[at], len(at) - wanted)[len(at) - wanted]
    above = at[scores[at] > least]
    return np.concatenate([above, at[scores[at] == least][: wanted - len(above)]])


def _allowed(labels: np.ndarray, keys: np.ndarray, label: int, key: int, same: bool) -> np.ndarray:
    return (labels == label) & (keys != key) if same else labels != label


def visited_shelves(index: Index, vector: np.ndarray, floor: float, ceiling: float) -> set[int]:
    """Shelves of the cells that may hold scores from ``floor`` to ``ceiling``.

    A heap visits pairs of codes in descending order of their summed bounds and stops below ``floor``.
    """
    halves = [h[0] for h in _halves(vector[None])]
    inner = [codes @ h for codes, h in zip(index.codes, halves)]
    length = [float(np.linalg.norm(h)) for h in halves]
    radii = index.radii.reshape(CODES, CODES, 2)
    # Half bounds use a code's largest radius over its cells, so that each half can be sorted on its own.
    bounds = [inner[0] + length[0] * radii[: len(inner[0]), :, 0].max(axis=1), inner[1] + length[1] * radii[:, : len(inner[1]), 1].max(axis=0)]
    order = [np.argsort(-b) for b in bounds]
    first, second = (b[o].tolist() for b, o in zip(bounds, order))
    heap, found = [(-first[0] - second[0], 0, 0)], set()
    while heap:
        bound, i, j = heappop(heap)
        if -bound < floor:
            break
        if i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[j], i + 1, j))
        if i == 0 and j + 1 < len(second):
            heappush(heap, (-first[0] - second[j + 1], 0, j + 1))
        a, b = order[0][i], order[1][j]
        cell = int(a) * CODES + int(b)
        near, far = index.radii[cell]
        reach, middle = length[0] * near + length[1] * far, inner[0][a] + inner[1][b]
        if near >= 0 and middle + reach >= floor and middle - reach <= ceiling:
            start, n = index.shelves[cell].tolist()
            found.update(range(start, start + n))
    return found


def _route(index: Index, same: bool, wanted: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Send each query to the shelves that can improve what the sample already gives it."""
    sample, labels, keys = index.sample

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SCORED):
                part = batch.iloc[start : start + SCORED]
                vectors = _vectors(part["vector"])
                shelves = []
                for vector, scores, key, label, low, high in zip(vectors, vectors @ sample.T, part["key"], part["label"], part["low"], part["high"]):
                    allowed, certain = _allowed(labels, keys, label, key, same), []
                    for a, b in zip(low, high):
                        best = best_in_window(scores, allowed, a, b, wanted)
                        certain.append(a if len(best) < wanted else scores[best].min())
                    # Half a point more than any rounding of the bounds; scores are whole numbers.
                    shelves.append(sorted(visited_shelves(index, vector, min(certain) - 0.5, max(high) + 0.5)))
                yield part.assign(shelf=shelves)

    return route


def _meet(same: bool, wanted: int) -> Callable[[list[tuple]], list[tuple]]:
    """Best rows per query and window within one block of rows (without windows) and queries (with them)."""

    def meet(block: list[tuple]) -> list[tuple]:
        rows = sorted((r for r in block if r[5] is None), key=lambda r: (r[2], r[1]))
        queries, found = [r for r in block if r[5] is not None], []
        if not rows:
            return found
        keys, ids, labels = (np.array([r[i] for r in rows]) for i in (1, 2, 3))
        x = _vectors([r[4] for r in rows])
        for start in range(0, len(queries), SCORED):
            part = queries[start : start + SCORED]
            for (_, key, _, label, _, low, high), scores in zip(part, _vectors([q[4] for q in part]) @ x.T):
                allowed = _allowed(labels, keys, label, key, same)
                for window, (a, b) in enumerate(zip(low, high)):
                    best = best_in_window(scores, allowed, a, b, wanted)
                    found += zip([key] * len(best), [window] * len(best), keys[best].tolist(), ids[best].tolist(), scores[best].astype(np.int64).tolist())
        return found

    return meet


def search(index: Index, rows: DataFrame, queries: DataFrame, same: bool, wanted: int, n_queries: int) -> DataFrame:
    """The ``wanted`` best rows of the same or of other labels in each window of each query, with their ``rank``."""
    parts = max(1, -(-n_queries // QUERIES))
    routed = queries.mapInPandas(_route(index, same, wanted), QUERY + ", shelf array<long>").withColumn("shelf", F.explode("shelf"))
    routed = routed.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    no_window = F.lit(None).cast("array<long>")
    shelved = rows.select("*", no_window.alias("low"), no_window.alias("high"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    columns = [F.xxhash64("shelf", F.col("part").cast("long")).alias("block"), "key", "vec_id", "label", "vector", "low", "high"]
    found = in_blocks(routed.select(*columns).unionByName(shelved.select(*columns)), _meet(same, wanted),
                      "key long, window int, other_key long, other_id long, score long")
    best = Window.partitionBy("key", "window").orderBy(F.desc("score"), "other_id", "other_key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256) -> DataFrame:
    """Negatives of each anchor and positive whose score is ``least`` to ``most`` percent of the positive's.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the anchors by ``vec_id``. Components
    become whole numbers, ``floor(scale * x)``, so scores are exact as long as they stay below 2^53. A row with a NULL
    id, label or vector, or with a NULL or non-finite component, takes no part. Vectors of different length are
    compared over what both have. An anchor's positives are its ``positives`` best other rows of the same label; equal
    scores go by id. Repeated rows count as rows of their own. One row per anchor, positive and negative; pairs
    without a negative in the window give none.
    """
    rows = scaled_rows(vectors, scale)
    index, rows = build_index(rows)
    result = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if index is None:
        return rows.selectExpr(*[f"0L as {c}" if c != "rank" else "0 as rank" for c in result]).limit(0)
    anchors = rows.where(is_anchor).select("key", "vec_id", "label", "vector")
    n_anchors = anchors.count()
    everything = anchors.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    near = search(index, rows, everything, True, positives, n_anchors).select("key", "rank", "other_id", "score")
    near = near.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("positive"))
    near = stored(anchors.join(near, "key"), "anchors-with-positives")

    # Whole numbers n with least * p <= 100 * n <= most * p.
    windows = near.select(
        "key", "vec_id", "label", "vector",
        F.transform("positive", lambda p: -F.floor(-least * p.score / 100)).alias("low"),
        F.transform("positive", lambda p: F.floor(most * p.score / 100)).alias("high"))
    found = search(index, rows, windows, False, negatives, n_anchors)
    positive = F.element_at("positive", F.col("window") + 1)
    return found.join(near.select("key", F.col("vec_id").alias("anchor_id"), "positive"), "key").select(
        "anchor_id", positive.other_id.alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
        positive.score.alias("positive_score"), F.col("score").alias("negative_score"))
