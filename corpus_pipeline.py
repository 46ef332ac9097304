"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them with its decisions applied;
the last one returns the packed pieces. ``run`` stores every stage, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.llm.mixing import WEIGHTS, corpus_levels, mix
from arbiter.llm.near_duplicates import near_duplicates
from arbiter.llm.packing import pack_documents
from arbiter.llm.quality import add_quality, fit_quality
from arbiter.llm.repeated_lines import drop_repeated_lines
from arbiter.llm.tables import read, stored

#: Quality score below which a document is junk.
MIN_QUALITY = 0.3
#: Share of the remaining words that the mixture may use.
MIXED_SHARE = 0.9


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return add_quality(docs, model, "__quality").where(F.col("__quality") >= MIN_QUALITY).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents from their texts; every document stays."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of rows with equal id and text."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    once = docs.withColumn("__text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "__text_hash"])
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    return once.join(kept.hint("merge"), same, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their weights; none is repeated."""
    return mix(docs, corpus_levels(), WEIGHTS, share=MIXED_SHARE, max_epochs=1)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chosen documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
