"""Grouping spelling variants: words one edit apart, found with a trie of letter counts.

An edit changes a word's letters by a surplus of one at most and a deficit of one at most. Words are therefore
arranged by how often they use each group of letters, one group per level of a trie. A search walks down the trie with
a budget of one surplus and one deficit and compares a word only with those in the leaves that it can reach.

The upper levels of the trie are dealt over the cluster: each stem of first counts is one block, with the words that
lie below it and those that can reach it. The number of these levels follows from the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbiter.llm.blocks import in_blocks
from arbiter.llm.tables import stored

#: Groups of letters, by level; all other letters form the last group.
GROUPS = ("e", "an", "i", "rs", "t", "o", "dl", "hu", "cm", "gp", "bfvw")
#: Words below one stem; the trie is cut as high up as this allows.
STEM = 32768
#: Distinct words a worker gathers before it passes their counts on.
GATHERED_WORDS = 300_000

#: Letters of words: A to Z and the range from U+00C0 to U+00FF. In Latin-1 each is one byte.
_RUN = rb"[a-z\xc0-\xff]+"


def letter_counts(word: str) -> bytes:
    """Letters of each group in a word, one byte per group; more than 255 count as 255."""
    counts = [sum(map(word.count, group)) for group in GROUPS]
    return bytes(min(c, 255) for c in (*counts, len(word) - sum(counts)))


def one_edit(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced code point."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def word_counts(docs: DataFrame, min_letters: int = 5, min_uses: int = 3) -> DataFrame:
    """The distinct words of all texts, A-Z lower-cased, and how often each is used (``n``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re

        run, uses = re.compile(_RUN), Counter()

        def counted() -> pd.DataFrame:
            long = {w.decode("latin-1"): n for w, n in uses.items() if len(w) >= min_letters}
            uses.clear()
            return pd.DataFrame({"word": pd.Series(list(long), dtype=object), "n": pd.Series(long.values(), dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                # Other characters become question marks, which end a word as well.
                uses.update(run.findall(text.encode("latin-1", "replace").lower()))
                if len(uses) > GATHERED_WORDS:
                    yield counted()
        yield counted()

    texts = docs.select("text").where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_uses)


class Leaf:
    """Words with equal letter counts, by their first and by their last letters.

    An edit leaves the first or the last letters of a word as they are, so only words that share either are compared.
    """

    def __init__(self):
        self.shared = 0
        self.starts: dict[str, list] = {}
        self.ends: dict[str, list] = {}

    def add(self, word: str, n: int) -> None:
        if not self.starts:  # all words of a leaf have the same length, or more than 255 letters
            self.shared = (min(len(word), 255) - 1) // 2
        self.starts.setdefault(word[: self.shared], []).append((word, n))
        self.ends.setdefault(word[len(word) - self.shared :], []).append((word, n))

    def near(self, word: str) -> list[tuple[str, int]]:
        start = word[: self.shared]
        found = [x for x in self.starts.get(start, ()) if one_edit(x[0], word)]
        ends = self.ends.get(word[len(word) - self.shared :], ())
        return found + [x for x in ends if x[0][: self.shared] != start and one_edit(x[0], word)]


class LetterTrie:
    """Words by their letter counts below a stem of first counts; each node is a dictionary by the next count."""

    def __init__(self, stem: bytes):
        self.stem, self.top = stem, {}

    def add(self, counts: bytes, word: str, n: int) -> None:
        """Add a word whose counts begin with the stem."""
        *below, last = counts[len(self.stem) :]
        node = self.top
        for count in below:
            node = node.setdefault(count, {})
        if last not in node:
            node[last] = Leaf()
        node[last].add(word, n)

    def near(self, counts: bytes, word: str) -> list[tuple[str, int]]:
        """Words one edit away, each with its number of uses; only those after ``word``, by counts and then letters.

        So each pair is found once, from its first word.
        """
        surplus = 1 - sum(max(0, own - stem) for own, stem in zip(counts, self.stem))
        deficit = 1 - sum(max(0, stem - own) for own, stem in zip(counts, self.stem))
        levels, found = len(counts), []
        waiting = [(self.top, len(self.stem), surplus, deficit, counts.startswith(self.stem))]
        while waiting:
            node, level, more, less, equal = waiting.pop()
            if level == levels:
                found += [x for x in node.near(word) if x[0] > word] if equal else node.near(word)
                continue
            own = counts[level]
            if own in node:
                waiting.append((node[own], level + 1, more, less, equal))
            if more and not equal and own - 1 in node:
                waiting.append((node[own - 1], level + 1, 0, less, False))
            if less and own + 1 in node:
                waiting.append((node[own + 1], level + 1, more, 0, False))
        return found


def reachable_stems(stem: bytes) -> set[bytes]:
    """The stem itself and those after it that differ by a surplus of one at most and a deficit of one at most."""
    more = [stem[:i] + bytes([min(c + 1, 255)]) + stem[i + 1 :] for i, c in enumerate(stem)]
    less = [stem[:i] + bytes([c - 1]) + stem[i + 1 :] for i, c in enumerate(stem) if c]
    both = [x[:i] + bytes([x[i] - 1]) + x[i + 1 :] for x in more for i, c in enumerate(stem) if c and x[i] == c]
    return {x for x in (stem, *more, *less, *both) if x >= stem}


def _levels_above(words: DataFrame) -> int:
    """Levels of the trie to deal over the cluster so that no stem holds more than ``STEM`` words, if any cut can."""
    levels = len(GROUPS) + 1
    sizes = words.rollup(*[F.substring("counts", i + 1, 1).alias(f"c{i}") for i in range(levels)]).agg(
        F.count("*").alias("n"), F.grouping_id().alias("left"))
    largest = {r.left: r.n for r in sizes.groupBy("left").agg(F.max("n").alias("n")).collect()}
    return next((k for k in range(levels) if largest.get((1 << levels - k) - 1, 0) <= STEM), levels - 1)


def _near_words(words: DataFrame, above: int) -> DataFrame:
    """Per word and stem the number of near words found there and the most used of them."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(stem, word, n, counts) for word, n, counts in zip(batch["word"], batch["n"], batch["counts"])
                    for stem in reachable_stems(counts[:above])]
            yield pd.DataFrame(rows, columns=["block", "word", "n", "counts"])

    def search(block: list[tuple]) -> list[tuple]:
        stem = bytes(block[0][0])
        trie, near = LetterTrie(stem), {}
        for _, word, n, counts in block:
            if counts.startswith(stem):
                trie.add(counts, word, n)
        for _, word, n, counts in block:
            for other, other_n in trie.near(counts, word):
                near.setdefault(word, []).append((-other_n, other))
                near.setdefault(other, []).append((-n, word))
        return [(word, len(found), min(found)[1], -min(found)[0]) for word, found in near.items()]

    dealt = words.select("word", "n", "counts").mapInPandas(deal, "block binary, word string, n long, counts binary")
    return in_blocks(dealt, search, "word string, n_near long, best string, best_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word's chain of forms. Every round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-forms")
        if longer.where("further is not null").isEmpty():
            return links
        links = longer.drop("further")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_uses: int = 3, times: int = 2) -> DataFrame:
    """Every word of the texts with the more common word that it is a variant of.

    Words are runs of letters (A to Z in either case, U+00C0 to U+00FF) of at least ``min_letters`` that are used
    ``min_uses`` times or more over all texts. ``form`` is the most used word one edit away (of equally common ones
    the first in code-point order) if it is used ``times`` as often as the word, else NULL; ``root`` is where the
    forms lead in the end, the word itself if it has none; ``n``, ``n_near`` and ``form_n`` are the uses of the word,
    the number of words one edit away and the uses of the form. Only ``text`` is read; NULL and empty texts hold no
    words and repeated rows count again.
    """
    counts = F.pandas_udf(lambda words: words.map(letter_counts), "binary")
    words = stored(word_counts(docs, min_letters, min_uses).withColumn("counts", counts("word")), "word-counts")
    near = _near_words(words, _levels_above(words)).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("top"))
    common = -F.col("top.n") >= times * F.col("n")
    near = stored(words.drop("counts").join(near, "word", "left").select(
        "word", F.when(common, F.col("top.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("top.n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
