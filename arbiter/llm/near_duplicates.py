"""Near-duplicate documents by min-max hashing of their word shingles.

1. Each text becomes its set of word shingles. Equal sets are one node, however many copies there are.
2. Of every permutation both the smallest and the largest hash are kept: two samples for one pass, and
   an unbiased estimate of the Jaccard similarity with less variance than as many smallest ones.
   Nodes whose samples agree on a whole band fall into one loose group.
3. Within a loose group the full sets are compared, in blocks of bounded size. Only as many links leave a
   block as connect what belongs together. In a group of several blocks, what is already connected is
   not compared again, so a huge group of near copies costs as much as its size, not its square.
4. Connected components of the confirmed links are the groups of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.llm.blocks import in_blocks
from arbiter.llm.graph import connected_components
from arbiter.llm.tables import read, stored, with_row_key

#: Permutations in a band; each gives two samples.
BAND_PERMUTATIONS = 3
#: Chance that two texts at exactly the asked similarity share no band.
MISSED = 1e-7
#: Texts compared with each other in one block.
BLOCK = 1500

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles: ``size`` successive words, A-Z lower-cased.

    Words are runs of characters other than space and tab to carriage return. A text with fewer words
    is one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    taken = min(size, len(words))
    mixed = np.full(len(words) - taken + 1, taken, np.uint64)
    for i in range(taken):
        mixed = _scrambled(mixed * _MIX + hashes[i : len(hashes) - taken + 1 + i])
    return np.unique(mixed)


def band_count(percent: int) -> int:
    agree = (percent / 100) ** (2 * BAND_PERMUTATIONS)
    return ceil(log(MISSED) / log(1 - agree))


class Bands:
    """Band keys of shingle sets."""

    def __init__(self, n_bands: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.integers(0, 2**64, shape, np.uint64)
        self.times, self.plus = draw(n_bands * BAND_PERMUTATIONS) | np.uint64(1), draw(n_bands * BAND_PERMUTATIONS)
        self.weights = draw(n_bands, 2 * BAND_PERMUTATIONS) | np.uint64(1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        low = np.full(len(self.times), 2**64 - 1, np.uint64)
        high = np.zeros(len(self.times), np.uint64)
        for start in range(0, len(hashes), 512):
            permuted = hashes[start : start + 512, None] * self.times + self.plus
            np.minimum(low, permuted.min(axis=0), out=low)
            np.maximum(high, permuted.max(axis=0), out=high)
        samples = np.hstack([low.reshape(-1, BAND_PERMUTATIONS), high.reshape(-1, BAND_PERMUTATIONS)])
        return _scrambled((_scrambled(samples) * self.weights).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _profiles(docs: DataFrame, size: int, n_bands: int) -> DataFrame:
    """Per document the number of shingles, a 128-bit digest of its set and its band keys."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands = Bands(n_bands)
        for batch in batches:
            rows = []
            for key, text in zip(batch["row_key"], batch["text"]):
                hashes = shingles(text, size)
                if len(hashes):
                    digest = xxhash.xxh3_128_digest(hashes.tobytes())
                    rows.append((len(hashes), digest, bands(hashes)))
                else:  # alone in its class
                    rows.append((0, int(key).to_bytes(8, "big"), None))
            out = batch[["row_key", "doc_id", "text_hash"]].astype({"doc_id": "Int64"})
            out["n_shingles"], out["digest"], out["bands"] = zip(*rows) if rows else ([], [], [])
            yield out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return with_row_key(texts).mapInPandas(
        profile, "row_key long, doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>")


def _linked(sets: list[np.ndarray], sides: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets, as few as connect all that are similar enough.

    Sets on different ``sides`` are compared with each other, or all if there is one side only.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    one_side = min(sides) == max(sides)
    across = np.array(sides)
    for i, own in enumerate(sets[:-1]):
        first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        lengths = last - first
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(owners[np.repeat(first, lengths) + steps], minlength=len(sets))
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        similar[: i + 1] = False
        if not one_side:
            similar &= across != across[i]
        for j in np.flatnonzero(similar).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                yield i, j


def _confirm(members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the nodes of each block, from their full sets."""

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        nodes = [r[1] for r in rows]
        found = _linked([np.frombuffer(r[3], np.uint64) for r in rows], [r[2] for r in rows], percent)
        return [(nodes[i], nodes[j]) for i, j in found]

    return in_blocks(members.select("block", "node", "side", "shingles"), links, "a long, b long")


def _first_blocks(groups: DataFrame) -> DataFrame:
    """Each loose group as one block, or cut at random into blocks of about ``BLOCK`` members, twice over.

    Most members of a large group are near copies of each other: two different cuts link nearly all of them.
    """
    deals = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("deal")
    part = F.pmod(F.xxhash64("node", "deal"), "parts")
    return groups.select("node", "root", "parts", deals).select("node", F.lit(0).alias("side"), F.xxhash64("root", "deal", part).alias("block"))


def _other_blocks(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The blocks for what the first ones left open in groups of several blocks.

    The largest part of a group that ``links`` connect is settled: its members need no more comparing with
    each other. Every other member meets the whole group. For that the group is cut by set size, where sets
    apart by more than a step (``step``) cannot be similar enough, and then at random.
    """
    pieces = groups.where("parts > 1").drop("parts").join(connected_components(links).withColumnRenamed("root", "piece"), "node", "left")
    pieces = pieces.withColumn("piece", F.coalesce("piece", "node"))
    largest = pieces.groupBy("root", "piece").agg(F.count("*").alias("n")).groupBy("root").agg(
        F.max_by("piece", F.struct("n", "piece")).alias("largest"))
    members = pieces.join(largest, "root").select("node", "root", "step", (F.col("piece") == F.col("largest")).alias("settled"))

    counts = members.groupBy("root", "step", "settled").agg(F.ceil(F.count("*") / (BLOCK // 2)).alias("parts"))
    near = counts.select("root", F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1)).alias("step"),
                         F.struct(F.col("step").alias("other"), "settled", "parts").alias("near"))
    near = near.groupBy("root", "step").agg(F.collect_list("near").alias("near"))
    side = lambda step, settled, part: (2 * step + settled.cast("long")) * 2**24 + part
    own = F.element_at(F.filter("near", lambda n: (n.other == F.col("step")) & (n.settled == F.col("settled"))), 1)
    open_to = F.filter("near", lambda n: ~(n.settled & F.col("settled")))
    others = F.flatten(F.transform(open_to, lambda n: F.transform(
        F.sequence(F.lit(0).cast("long"), n.parts - 1), lambda part: side(n.other, n.settled, part))))
    return members.join(near, ["root", "step"]).select(
        "node", "root", side(F.col("step"), F.col("settled"), F.pmod(F.xxhash64("node"), own.parts)).alias("side"),
        F.explode(others).alias("other"),
    ).select("node", "side", F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other")).alias("block"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links, its own included) and ``kept``
    (whether it is that one), then ``text_hash`` (``xxhash64`` of the text), which tells rows with equal ids
    apart. Texts without words
    (NULL, empty, white space) are linked with nothing. Of rows that share the smallest id, all are kept.
    """
    profiles = stored(_profiles(docs, words, band_count(percent)), "shingle-profiles")
    nodes = stored(profiles.groupBy("digest").agg(F.min("row_key").alias("node"), F.min("doc_id").alias("first_id")), "shingle-sets")

    bands = profiles.join(nodes.select(F.col("node").alias("row_key")), "row_key").select(
        F.col("row_key").alias("node"), F.posexplode("bands").alias("band", "key"))
    hubs = bands.groupBy("band", "key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    # Sides that grow with the corpus are joined by shuffle at every size, never broadcast.
    loose = connected_components(bands.join(hubs.hint("merge"), ["band", "key"]).where("node != hub"), "node", "hub")
    loose = loose.unionByName(loose.select(F.col("root").alias("node"), "root").distinct())
    wanted = profiles.select(F.col("row_key").alias("node"), F.col("doc_id").alias("wanted_id"), "n_shingles", "digest")
    parts = loose.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    step = F.floor(F.log("n_shingles") / -log(percent / 100)).alias("step")
    groups = stored(wanted.join(loose.join(parts, "root"), "node").select("*", step), "loose-groups")

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words).tobytes() for t in batch["text"]]
            same = [xxhash.xxh3_128_digest(s) == d for s, d in zip(sets, batch["digest"])]
            yield pd.DataFrame({"node": batch["node"], "shingles": sets})[same]

    texts = docs.select("doc_id", "text").where("text is not null").join(
        groups.select("node", "wanted_id", "digest").hint("merge"), F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    sets = stored(texts.select("node", "digest", "text").mapInPandas(again, "node long, shingles binary"), "full-sets")
    links = stored(_confirm(_first_blocks(groups).join(sets, "node"), percent), "duplicate-links")
    large = links.join(groups.where("parts > 1").select(F.col("node").alias("a")), "a", "left_semi")
    others = _confirm(_other_blocks(groups.select("node", "root", "step", "parts"), large).join(sets, "node"), percent)

    roots = connected_components(links.unionByName(others))
    classes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "root").select("digest", "component_id")
    return profiles.join(classes, "digest").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read(spark, folder, "documents"), words=3, percent=85)
