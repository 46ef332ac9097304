"""Near-duplicate embeddings by descent through a graph of nearest neighbours.

1. Equal vectors are one node. Each node gets a first list of neighbours from vectors that fall on the
   same side of random planes.
2. Neighbours of a node are likely neighbours of each other: they are compared among themselves, and each
   keeps its nearest. That settles most of a dense group at little cost.
3. Edges of the asked similarity form groups. Lists miss some neighbours, and one that is full of near copies
   lacks those further off, so vectors of different groups are compared again: under so many sets of random
   planes that two linked vectors meet with near certainty, whatever the lists hold and however many vectors
   there are. Groups with a link between them are joined.
4. Each group is compared in full, in blocks: that gives every link and its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbiter.llm.blocks import in_blocks
from arbiter.llm.graph import connected_components
from arbiter.llm.tables import read, stored, with_row_key

NEIGHBOURS = 10
#: Sets of random planes for the first lists, and vectors that share a side of all planes of a set.
PLANE_SETS = 10
PER_SIDE = 64
#: Vectors compared with each other in one block.
BLOCK = 1024
#: Vectors that share a side when groups are joined, and the most that one block then compares.
JOINED_PER_SIDE = 1024
JOINED_BLOCK = 4096
#: Chance that two vectors at exactly the asked cosine never share a side when groups are joined.
MISSED = 1e-7
#: Single precision finds candidates this far below the threshold; double precision decides.
MARGIN = 1e-4


def _unit(vector) -> np.ndarray | None:
    """The vector scaled to length 1 in double precision; None if it has no direction."""
    if vector is None:
        return None
    v = np.asarray(vector, dtype=np.float64)
    if not len(v) or not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()
    return v / np.sqrt(v @ v)


def _nodes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with the key of their direction (NULL: none), and the distinct directions."""

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [_unit(v) for v in batch["embedding"]]
            yield pd.DataFrame({"row_key": batch["row_key"], "vec_id": batch["vec_id"].astype("Int64"),
                                "unit": [None if u is None else u.tobytes() for u in units]})

    rows = with_row_key(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
    rows = stored(rows.mapInPandas(scale, "row_key long, vec_id long, unit binary"), "unit-vectors")
    rows = rows.withColumn("digest", F.sha2("unit", 256))
    nodes = rows.where("unit is not null").groupBy("digest").agg(
        F.min("row_key").alias("node"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("unit").alias("unit"))
    return rows.select("vec_id", "digest"), stored(nodes, "vector-nodes")


def _parted(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Rows with a ``block`` for each ``key``; keys with more than ``size`` rows are dealt over several."""
    parts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).alias("parts"))
    return rows.join(parts, key).withColumn("block", F.xxhash64(key, F.pmod(F.xxhash64("node", key), "parts"))).drop("parts")


def _nearest_in_blocks(rows: DataFrame) -> DataFrame:
    """For each node the nearest others of its block (``a``, ``b``, ``cosine``) that improve its list."""

    def nearest(block: list[tuple]) -> list[tuple]:
        nodes, floors = np.array([r[1] for r in block]), np.array([r[3] for r in block])
        x = np.stack([np.frombuffer(r[2]) for r in block]).astype(np.float32)
        cosines = x @ x.T
        np.fill_diagonal(cosines, -2)
        k = min(NEIGHBOURS, len(block) - 1)
        best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        values = np.take_along_axis(cosines, best, axis=1)
        at, which = np.nonzero(values > floors[:, None])
        return list(zip(nodes[at].tolist(), nodes[best[at, which]].tolist(), values[at, which].tolist()))

    return in_blocks(rows.select("block", "node", "unit", "floor"), nearest, "a long, b long, cosine float")


def _shortened(edges: DataFrame) -> DataFrame:
    """The nearest neighbours of each node among all edges found so far."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.dropDuplicates(["a", "b"]).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= NEIGHBOURS).drop("rank")


def _sides(nodes: DataFrame, n_planes: int, n_sets: int, seed: int) -> DataFrame:
    """Each node once per set of random planes; nodes on the same side of all planes of a set share a ``key``."""

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = []
            for unit in map(np.frombuffer, batch["unit"]):
                bits = (unit @ _planes(len(unit), n_planes * n_sets, seed) > 0).reshape(n_sets, n_planes)
                keys.append(bits @ (1 << np.arange(n_planes, dtype=np.int64)))
            batch["sides"] = keys
            yield batch

    dealt = nodes.select("node", "unit").mapInPandas(sides, "node long, unit binary, sides array<long>")
    return dealt.select("node", "unit", F.posexplode("sides").alias("set", "side")).select(
        "node", "unit", F.xxhash64("set", "side", F.length("unit")).alias("key"))


def _plane_count(n_nodes: int, per_side: int) -> int:
    return max(0, round(np.log2(max(n_nodes, 1) / per_side)))


def _first_lists(nodes: DataFrame, n_nodes: int, seed: int) -> DataFrame:
    dealt = _sides(nodes, _plane_count(n_nodes, PER_SIDE), PLANE_SETS, seed).withColumn("floor", F.lit(-2.0))
    return _shortened(_nearest_in_blocks(_parted(dealt, "key", 8 * PER_SIDE)))


_PLANES: dict[tuple[int, int, int], np.ndarray] = {}


def _planes(dimension: int, n_planes: int, seed: int) -> np.ndarray:
    key = (dimension, n_planes, seed)
    if key not in _PLANES:
        _PLANES[key] = np.random.default_rng(seed).normal(size=(dimension, n_planes))
    return _PLANES[key]


def _round(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compare the neighbours of every node, in either direction, among themselves."""
    floors = graph.groupBy("a").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("cosine")).otherwise(-2.0).alias("floor"))
    known = nodes.join(floors, nodes.node == floors.a, "left").select(
        "node", "unit", F.coalesce("floor", F.lit(-2.0)).alias("floor"), F.length("unit").alias("size"))
    around = graph.select(F.col("a").alias("centre"), F.col("b").alias("node")).union(
        graph.select(F.col("b").alias("centre"), F.col("a").alias("node"))).distinct()
    return _shortened(graph.unionByName(_nearest_in_blocks(_parted(around, "centre", 4 * NEIGHBOURS).join(known, "node"))))


def neighbour_graph(nodes: DataFrame, seed: int = 9) -> DataFrame:
    """Lists of near neighbours (``a``, ``b``, ``cosine``) of all nodes. They may lack some of the nearest."""
    return stored(_round(stored(_first_lists(nodes, nodes.count(), seed), "neighbours"), nodes), "neighbours")


def _spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """As few of the links in a symmetric matrix as connect all that belongs together."""
    unseen = linked.any(axis=1)
    while unseen.any():
        frontier = [int(np.argmax(unseen))]
        unseen[frontier[0]] = False
        while frontier:
            i = frontier.pop()
            new = np.flatnonzero(linked[i] & unseen).tolist()
            unseen[new] = False
            frontier += new
            yield from ((i, j) for j in new)


def plane_sets(cosine: float, n_planes: int) -> int:
    """Sets of planes after which vectors at ``cosine`` have shared a side but for a chance of ``MISSED``."""
    shared = (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** n_planes
    return 1 if shared >= 1 else ceil(log(MISSED) / log1p(-shared))


def _bridges(nodes: DataFrame, roots: DataFrame, cosine: float, seed: int = 10) -> DataFrame:
    """Links (``a``, ``b``) between nodes of different groups, enough to connect all groups that are linked.

    On a crowded side, nodes of its largest group are compared with the others only, not with each other.
    """

    def compare(block: list[tuple]) -> list[tuple]:
        names, groups = np.array([r[1] for r in block]), np.array([r[2] for r in block])
        x = np.stack([np.frombuffer(r[3], np.float32) for r in block])
        linked = (x @ x.T >= cosine - MARGIN) & (groups[:, None] != groups)
        return [(int(names[i]), int(names[j])) for i, j in _spanning(linked)]

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["unit"] = [np.frombuffer(u).astype(np.float32).tobytes() for u in batch["unit"]]
            yield batch

    n_planes = _plane_count(nodes.count(), JOINED_PER_SIDE)
    dealt = _sides(nodes, n_planes, plane_sets(cosine, n_planes), seed).select("node", "key")
    dealt = stored(dealt.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "vector-sides")
    sizes = dealt.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest")).where("n > largest.n")
    parts = lambda n: F.when(F.col("n") <= JOINED_BLOCK, 0).otherwise(F.ceil(2 * n / JOINED_BLOCK))
    sizes = sizes.select("key", F.col("largest.root").alias("largest"), parts(F.col("largest.n")).alias("settled"),
                         parts(F.col("n") - F.col("largest.n")).alias("open"))
    # Sides that grow with the corpus are joined by shuffle at every size, never broadcast.
    members = dealt.join(sizes.hint("merge"), "key")
    in_largest, draw, last = F.col("root") == F.col("largest"), F.xxhash64("node", "key"), F.col("settled") + F.col("open") - 1
    part = F.when(F.col("open") == 0, 0).when(in_largest, F.pmod(draw, "settled")).otherwise(F.col("settled") + F.pmod(draw, "open"))
    others = F.when(F.col("open") == 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.when(in_largest, F.col("settled")).otherwise(0), last))
    members = members.select("node", "root", "key", part.alias("part"), F.explode(others).alias("other"))
    block = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    units = nodes.select("node", "unit").mapInPandas(single, "node long, unit binary")
    members = members.select("node", "root", block.alias("block")).join(units, "node")
    return in_blocks(members.select("block", "node", "root", "unit"), compare, "a long, b long")


def _links(groups: DataFrame, cosine: float) -> DataFrame:
    """Compare each group in full. Rows with ``b`` are links that connect all that belongs together;
    rows without it say how many other vectors ``a`` is linked with in one block."""

    def compare(block: list[tuple]) -> list[tuple]:
        nodes, sides, copies = (np.array([r[i] for r in block]) for i in (1, 2, 4))
        x = np.stack([np.frombuffer(r[3]) for r in block])
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        if sides.min() != sides.max():
            linked &= sides[:, None] != sides
        out = [(a, None, n) for a, n in zip(nodes.tolist(), (linked @ copies).tolist()) if n]
        return out + [(int(nodes[i]), int(nodes[j]), None) for i, j in _spanning(linked)]

    parts = groups.groupBy("root").agg(F.when(F.count("*") <= BLOCK, 1).otherwise(F.ceil(2 * F.count("*") / BLOCK)).alias("parts"))
    # Each two parts of a group meet in one block; parts of a pair are also compared within themselves once.
    dealt = groups.join(parts, "root").withColumn("side", F.pmod(F.xxhash64("node"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other"))
    return in_blocks(dealt.select(block.alias("block"), "node", "side", "unit", "copies"), compare, "a long, b long, links long")


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors linked by a cosine similarity of ``cosine`` or more.

    One row per row of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored): ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable, its own
    included) and ``kept`` (whether it is that one). Vectors that are NULL, empty, all zero or hold NULL or
    non-finite parts are linked with nothing; vectors of different length are not compared.
    """
    rows, nodes = _nodes(vectors)
    graph = neighbour_graph(nodes)
    roots = connected_components(graph.where(F.col("cosine") >= cosine - MARGIN))
    bridges = _bridges(nodes, roots, cosine)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(bridges))
    roots = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    links = stored(_links(nodes.join(roots, "node"), cosine), "vector-links")
    counts = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    exact = connected_components(links.where("b is not null").select("a", "b"))
    classes = nodes.drop("unit").join(exact, "node", "left").join(counts, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "root").select(
        "digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_vectors(read(spark, folder, "embeddings"))
