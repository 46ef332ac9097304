"""Dropping lines that recur across documents, found with a tree of line templates.

Lines are sorted into leaves by their number of words and their first words; words with a digit count
as variable if most others are plain words, so rows of numbers, dates or prices recur only as they stand. Within a leaf a later word is a fixed part of a template if it stands at its place in several
different lines, else a variable field. A template recurs if it stands in enough documents that are no near
duplicates of each other: copies of a document are not boilerplate and are left to the removal of duplicates.

Whether two texts are copies is read from min-max signatures of their five-word shingles. Templates with the same
texts (as all lines of a copied document have) are settled together: one text is picked, its near duplicates are
struck out, and the template recurs if enough texts can be picked this way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType

from arbiter.llm.near_duplicates import shingles
from arbiter.llm.tables import read, stored

VARIABLE = "<*>"
#: First words that lead to a leaf.
DEPTH = 3
#: Share of a line's later words that must be fixed for the line to count as a case of a template, and share
#: of all its words that must be plain for those with a digit to count as variable.
FIXED_SHARE = 0.7

#: Permutations of a signature; each gives its smallest and its largest hash.
PERMUTATIONS = 64
#: Texts count as different below this estimate: three standard errors under the similarity of near duplicates, 0.8.
DIFFERENT = 0.7


_ONE_DIGIT = re.compile(r"\d")
_LETTER = re.compile(r"[^\W\d_]")


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def template_words(line: str) -> list[str]:
    """Words of a line, those with a digit as ``<*>`` if enough plain words are left to tell lines apart."""
    words = line.split()
    if not _ONE_DIGIT.search(line):
        return words
    masked = [VARIABLE if _ONE_DIGIT.search(w) else w for w in words]
    plain = sum(_LETTER.search(w) is not None for w in masked)
    return masked if plain >= FIXED_SHARE * len(words) else words


def _leaf(words: list[str]) -> int:
    return _key(" ".join([str(len(words)), *words[:DEPTH]]))


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per line that holds words, with its leaf."""
    for batch in batches:
        rows = []
        for doc_id, text_hash, text in zip(*(batch[c].tolist() for c in ("doc_id", "text_hash", "text"))):
            lines = [(i, words) for i, words in enumerate(map(template_words, text.split("\n"))) if words]
            masked = [" ".join(words) for _, words in lines]
            rows += [(None if doc_id != doc_id else doc_id, text_hash, i, _key(m), m, _leaf(words))
                     for (i, words), m in zip(lines, masked)]
        out = pd.DataFrame(rows, columns=["doc_id", "text_hash", "place", "line_key", "line", "leaf"])
        yield out.astype({"doc_id": "Int64"})


def _templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """The template of each distinct line: its fixed words and their places, as a hash."""
    distinct = lines.select("leaf", "line_key", "line").dropDuplicates(["leaf", "line_key"])
    # The words are split before they are exploded, or every one of them would split the line again.
    words = distinct.select("leaf", "line_key", F.split("line", " ").alias("words")).withColumn("n_later", F.size("words") - DEPTH)
    later = words.select("leaf", "line_key", "n_later", F.posexplode("words").alias("at", "word"))
    later = later.where((F.col("at") >= DEPTH) & ~F.col("word").rlike(r"\p{Nd}"))
    fixed = later.groupBy("leaf", "at", "word").agg(F.count("*").alias("lines")).where(F.col("lines") >= min_documents)
    kept = later.join(fixed.drop("lines"), ["leaf", "at", "word"]).groupBy("leaf", "line_key", "n_later").agg(
        F.sort_array(F.collect_list(F.struct("at", "word"))).alias("fixed"))
    return kept.where(F.size("fixed") >= FIXED_SHARE * F.col("n_later")).select(
        "leaf", "line_key", F.xxhash64("leaf", F.to_json("fixed")).alias("template"))


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rng = np.random.default_rng(6)
    times, plus = rng.integers(0, 2**64, (2, PERMUTATIONS), np.uint64)
    for batch in batches:
        signatures = []
        for text in batch["text"]:
            hashes, parts = shingles(text, 5), []
            for start in range(0, len(hashes), 1024):
                permuted = hashes[start : start + 1024, None] * (times | np.uint64(1)) + plus
                parts.append((permuted.min(axis=0), permuted.max(axis=0)))
            low, high = (np.array(x) for x in zip(*parts))
            signatures.append(np.concatenate([low.min(axis=0), high.max(axis=0)]).astype(np.uint32).tobytes())
        yield pd.DataFrame({"text_hash": batch["text_hash"], "signature": signatures})


@F.pandas_udf(FloatType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated similarity of two texts: the share of equal values in their signatures."""
    first, second = (np.frombuffer(b"".join(s), np.uint32).reshape(len(s), 2 * PERMUTATIONS) for s in (a, b))
    return pd.Series((first == second).mean(axis=1, dtype=np.float32))


def _in_different_texts(texts: DataFrame, holders: DataFrame, wanted: int) -> DataFrame:
    """The ``template``s of ``holders`` that stand in ``wanted`` texts of which none is a near duplicate of another."""
    group = F.xxhash64(F.count("*"), F.sum(F.xxhash64("text_hash").cast("decimal(38)")), F.bit_xor(F.xxhash64("text_hash", F.lit(1))))
    groups = stored(holders.groupBy("template").agg(F.count("*").alias("texts"), group.alias("group")).where(F.col("texts") >= wanted), "template-groups")
    # Sides that grow with the corpus are joined by shuffle at every size, never broadcast.
    one = groups.groupBy("group").agg(F.min("template").alias("template"))
    left = stored(holders.join(one.hint("merge"), "template").select("group", "text_hash"), "template-texts")
    needed = texts.select("text_hash", "text").join(left.select("text_hash").distinct().hint("merge"), "text_hash", "left_semi")
    signatures = needed.dropDuplicates(["text_hash"]).mapInPandas(_signatures, "text_hash long, signature binary")
    left = left.join(signatures.hint("merge"), "text_hash")
    for _ in range(wanted - 1):
        left = stored(left, "different-texts")
        picked = left.groupBy("group").agg(F.min_by("signature", "text_hash").alias("picked"))
        left = left.join(picked, "group").where(_similarity("signature", "picked") < DIFFERENT).drop("picked")
    return groups.join(left.select("group").distinct().hint("merge"), "group", "left_semi").select("template")


def repeated_lines(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """Places (``places``, from 0) of the lines to drop, per ``doc_id`` and ``text_hash``."""
    texts = docs.where("text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    lines = stored(texts.mapInPandas(
        _lines, "doc_id long, text_hash long, place int, line_key long, line string, leaf long"), "lines")
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("leaf")
    lines = stored(lines.join(leaves.hint("merge"), "leaf"), "recurring-lines")
    cases = lines.drop("line").join(_templates(lines, min_documents), ["leaf", "line_key"], "left").select(
        "doc_id", "text_hash", "place", F.coalesce("template", "line_key").alias("template"))
    cases = stored(cases, "template-cases")
    holders = stored(cases.groupBy("template", "text_hash").agg(F.min("doc_id").alias("first_id")), "template-holders")
    recurring = _in_different_texts(texts, holders.select("template", "text_hash"), min_documents)
    recurring = holders.join(recurring.hint("merge"), "template").groupBy("template").agg(F.min("first_id").alias("first_id"))
    return (
        cases.join(recurring, "template")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("places"))
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, places: pd.Series) -> pd.Series:
    out = []
    for text, drop in zip(texts, places):
        if text is not None and drop is not None:
            gone = set(drop.tolist())
            text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, count_as: str | None = None) -> DataFrame:
    """``docs`` with every recurring line dropped but for the document with the smallest id that holds it.

    A line recurs if its template stands in ``min_documents`` documents that are no near duplicates. All rows
    and columns stay (``text`` changes); ``count_as`` names a column for the number of dropped lines. NULL
    and empty texts stay as they are, and rows with equal id and text are treated alike.
    """
    drops = repeated_lines(docs, min_documents).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("places").alias("__places"))
    joined = docs.join(drops.hint("merge"), F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    columns = [_without("text", "__places").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if count_as:
        columns.append(F.coalesce(F.size("__places"), F.lit(0)).alias(count_as))
    return joined.select(*columns)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents, and how many those were."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_as="dropped_lines")
