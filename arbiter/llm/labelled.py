"""Labelled documents for fitting classifiers, and how fitted ones are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in this many is kept out of every fit, chosen by a checksum of its id.
FOLDS = 5


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept for measuring accuracy and never used for fitting."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) if isinstance(doc_id, str) else F.crc32(
        doc_id.cast("string").cast("binary"))
    return F.coalesce(fold % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts with their ``label``: at most ``max_rows`` labelled documents, drawn by a hash of the id.

    The draw is small by construction, so it is broadcast and the documents are not shuffled.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id")
