"""Token counts of whole texts without materialising their token ids.

1. Count every distinct word of the corpus once, and the tokens it encodes to.
2. Join those counts to the word frequencies of each document and sum.

Words are far from evenly used. Those with a fixed share of all uses, which cannot be many, go to every
worker as a small dictionary, so a word that stands in every document never meets in one task; all others are joined by
shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.llm.tables import read, stored, with_row_key
from arbiter.llm.words import WORD_BPE, WordEncoder, split_words

#: A word that makes up one in this many uses is common and sent to every worker. There are never more
#: such words than this number (about 100 MB), whatever the size of the corpus.
COMMON_SHARE = 1 << 20

#: Distinct words a worker gathers before it passes their counts on.
GATHERED_WORDS = 300_000


def _counted(uses: Counter[str]) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series(list(uses.keys()), dtype=object), "uses": list(uses.values())})


def _word_uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    uses: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            uses.update(split_words(text))
            if len(uses) > GATHERED_WORDS:
                yield _counted(uses)
                uses.clear()
    if uses:
        yield _counted(uses)


def word_tokens(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each distinct word of ``texts.text`` with its number of uses and of tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            batch["tokens"] = [len(encoder.encode_word(w)) // 4 for w in batch["word"]]
            yield batch

    uses = texts.select("text").mapInPandas(_word_uses, "word string, uses long")
    distinct = uses.groupBy("word").agg(F.sum("uses").alias("uses"))
    return distinct.mapInPandas(count, "word string, uses long, tokens int")


def count_tokens(docs: DataFrame, tokenizer_file: str = WORD_BPE, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text as the tokenizer gives them, without added tokens.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A NULL text
    counts as empty; repeated and NULL ids keep their rows; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    tokens = stored(word_tokens(texts, tokenizer_file), "word-tokens")
    uses = tokens.agg(F.sum("uses")).first()[0] or 0
    top = tokens.where(F.col("uses") * COMMON_SHARE >= uses).select("word", "tokens").toPandas()
    common = spark.sparkContext.broadcast(dict(zip(top["word"], top["tokens"].tolist())))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per document one row with the tokens of its common words, and one per other word."""
        known = common.value
        for batch in batches:
            keys, words, uses, firsts, ids, sizes = [], [], [], [], [], []
            for key, doc_id, size, text in zip(*(batch[c].tolist() for c in ("row_key", "doc_id", "n_bytes", "text"))):
                total, rest = 0, []
                for w in split_words(text):
                    n = known.get(w)
                    if n is None:
                        rest.append(w)
                    else:
                        total += n
                rare = Counter(rest)
                keys += [key] * (1 + len(rare))
                words += [f" {key}", *rare.keys()]  # no word holds a space, so the first row meets none in the join
                uses += [total, *rare.values()]
                firsts += [True, *[False] * len(rare)]
                ids += [doc_id, *[None] * len(rare)]
                sizes += [size, *[None] * len(rare)]
            yield pd.DataFrame({"row_key": keys, "word": pd.Series(words, dtype=object), "uses": uses, "first": firsts,
                                "doc_id": pd.array([None if i != i else i for i in ids], "Int64"), "n_bytes": pd.array(sizes, "Int64")})

    # The row that stands for a document also carries its id and size, so the texts are not read again.
    keyed = with_row_key(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text"))
    rows = keyed.mapInPandas(
        frequencies, "row_key long, word string, uses long, first boolean, doc_id long, n_bytes long")
    n_tokens = F.sum(F.when(F.col("first"), F.col("uses")).otherwise(F.col("uses") * F.col("tokens")))
    return (
        rows.join(tokens.select("word", "tokens"), "word", "left")
        .groupBy("row_key")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds one training sequence."""
    return count_tokens(read(spark, folder, "documents"))
