"""Packing token pieces into training sequences under several limits at once.

Documents are cut at multiples of the sequence length; whole chunks fill a sequence each, the rests
are packed. A sequence has room for so many tokens, segments and tokens that bear loss. The next piece
put into it is the fitting one whose demands point most along the room that is left (largest dot
product), so no limit is used up while others stay idle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.llm.tables import read, stored
from arbiter.llm.words import WORD_BPE, WordEncoder

#: Pieces packed together by one task. More pieces fill sequences better; this many leave under 0.1 %.
PIECES_PER_GROUP = 20_000


def pack(demands: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Bin numbers for items, given each item's demands and the room of an empty bin (same columns).

    An item that fits into no empty bin is an error. Items with equal demands are interchangeable, so the search
    runs over distinct demands.
    """
    if (demands > room).any():
        raise ValueError("an item exceeds the limits of an empty sequence")
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    kind_of = kind_of.reshape(-1)
    waiting = np.argsort(kind_of, kind="stable")
    left = np.bincount(kind_of, minlength=len(kinds))
    next_of = np.concatenate([[0], np.cumsum(left)[:-1]]) if len(kinds) else left
    share = kinds / room
    bins = np.empty(len(demands), dtype=np.int64)
    n_bins, placed, free = 0, 0, room.astype(np.int64)
    while placed < len(demands):
        fits = np.flatnonzero((kinds <= free).all(axis=1))
        if not len(fits):
            n_bins, free = n_bins + 1, room.astype(np.int64)
            continue
        best = fits[np.argmax(share[fits] @ (free / room))]
        bins[waiting[next_of[best]]] = n_bins
        next_of[best] += 1
        left[best] -= 1
        free = free - kinds[best]
        placed += 1
        if not left[best]:
            keep = np.arange(len(kinds)) != best
            kinds, share, left, next_of = kinds[keep], share[keep], left[keep], next_of[keep]
    return bins


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``max_tokens``."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text) + end
                total = len(ids) // 4
                for start in range(0, total, max_tokens):
                    piece = ids[4 * start : 4 * (start + max_tokens)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def cut(learn: np.ndarray, max_tokens: int, max_loss_tokens: int) -> Iterator[tuple[int, int, int]]:
    """Cut tokens into the longest pieces within both limits: start, length and loss-bearing tokens of each.

    ``learn`` says of every token whether it bears loss.
    """
    learned = np.concatenate([[0], np.cumsum(learn)])
    start = 0
    while start < len(learn):
        full = int(np.searchsorted(learned, learned[start] + max_loss_tokens, "right")) - 1
        end = min(start + max_tokens, full)
        yield start, end - start, int(learned[end] - learned[start])
        start = end


def conversation_pieces(conversations: DataFrame, tokenizer_file: str, max_tokens: int, max_loss_tokens: int, end_id: int) -> DataFrame:
    """Cut each conversation's token ids, closed by ``end_id``, where the next token would exceed a limit."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, texts, learns in zip(batch["doc_id"], batch["texts"], batch["learns"]):
                parts = [encoder.ids(t) for t in texts]
                learns = [*learns, bool(len(learns)) and learns[-1]]
                ids = b"".join([*parts, end])
                learn = np.repeat(np.array(learns, bool), [*(len(p) // 4 for p in parts), 1])
                rows += [(doc_id, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]), len(learn), loss)
                         for start, n, loss in cut(learn, max_tokens, max_loss_tokens)]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "loss_tokens"])
            yield out.astype({"doc_id": "Int64"})

    known = F.filter(F.coalesce("segments", F.array().cast(conversations.schema["segments"].dataType)), lambda s: s["text"].isNotNull())
    rows = conversations.select(F.col("doc_id").cast("long").alias("doc_id"), F.transform(known, lambda s: s["text"]).alias("texts"),
                                F.transform(known, lambda s: F.coalesce(s["learn"], F.lit(False))).alias("learns"))
    return rows.mapInPandas(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long")


def pack_pieces(pieces: DataFrame, max_tokens: int, max_segments: int, max_loss_tokens: int) -> DataFrame:
    """Assign every piece to a sequence: adds ``sequence_id`` and ``offset`` (its first position there).

    ``pieces`` has ``length`` and ``loss_tokens``, both within their limits. It must be a stored table:
    pieces are dealt out by their place in it, evenly whatever their ids are.
    """
    columns = pieces.columns
    n_groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    room = np.array([max_tokens, max_segments, max_loss_tokens])

    def pack_group(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        demands = np.stack([group["length"], np.ones(len(group), dtype=np.int64), group["loss_tokens"]], axis=1)
        group["sequence_id"] = (int(key[0]) << 32) + pack(demands, room)
        group = group.sort_values(["sequence_id", "length"], ascending=[True, False], kind="stable")
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group[[*columns, "sequence_id", "offset"]]

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_groups))
    return (
        pieces.withColumn("pack_group", place)
        .groupBy("pack_group")
        .applyInPandas(pack_group, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str = WORD_BPE,
    max_tokens: int = 2048,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``; other columns are ignored) into sequences.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``doc_tokens`` (all ids of the document with its closing ``end_id``), ``sequence_id`` and ``offset``.
    Each id lies in exactly one piece. Every token of plain text bears loss, so pieces are no longer than
    ``max_loss_tokens`` either (default: ``max_tokens``). A NULL text counts as empty: its closing id is its only piece. Rows with
    equal or NULL ids are packed as separate documents.
    """
    max_loss_tokens = max_loss_tokens or max_tokens
    pieces = stored(token_pieces(docs, tokenizer_file, min(max_tokens, max_loss_tokens), end_id), "token-pieces")
    pieces = pieces.withColumn("loss_tokens", F.col("length"))
    return pack_pieces(pieces, max_tokens, max_segments, max_loss_tokens).drop("loss_tokens")


def pack_conversations(
    conversations: DataFrame,
    tokenizer_file: str = WORD_BPE,
    max_tokens: int = 2048,
    max_segments: int = 256,
    max_loss_tokens: int = 1024,
    end_id: int = 1,
) -> DataFrame:
    """Pack formatted conversations (``doc_id``, ``segments``: array of ``text`` and ``learn``) into sequences.

    As ``pack_documents``, with each piece's ``loss_tokens``: only tokens of segments to ``learn`` bear loss, and no
    sequence holds more than ``max_loss_tokens`` of them. The closing id bears loss if the last segment does. A
    conversation that is NULL or has no segments is its closing id; segments without a text are left out, and a NULL
    ``learn`` counts as false.
    """
    pieces = conversation_pieces(conversations, tokenizer_file, max_tokens, max_loss_tokens, end_id)
    return pack_pieces(stored(pieces, "conversation-pieces"), max_tokens, max_segments, max_loss_tokens)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"))
