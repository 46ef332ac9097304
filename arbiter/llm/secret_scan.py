"""Secrets in texts: known patterns, and strings that look random.

Passwords after a keyword, access keys and long hexadecimal strings are found by pattern. Keys without a known
shape give themselves away by their entropy: a window slides over every unbroken string of a character class, the
counts of its characters are updated with each step, and windows above the class's bound are joined to spans. An
allow-list keeps identifiers, digests and other harmless strings of high entropy out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbiter.llm.tables import read


class Pattern(NamedTuple):
    """A known kind of secret: its value is ``group`` of a match and counts from ``least`` characters on."""

    kind: str
    regex: re.Pattern
    group: int
    least: int


class CharacterClass(NamedTuple):
    """Windows of these characters look random from ``bits`` of entropy per character on."""

    kind: str
    characters: str
    bits: float


class Span(NamedTuple):
    """Where a secret stands, in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


#: Words that announce a secret; a text without any of their beginnings needs no search for them.
_ANNOUNCED = ("password", "passwd", "secret", "token", "api")
PATTERNS = (
    Pattern("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    Pattern("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    Pattern("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]+"), 0, 24),
)
#: Random windows of 24 characters have about 3.5 bits per hexadecimal digit and 4.3 per character of a key,
#: written words joined without spaces up to 3.8.
WINDOW = 24
CLASSES = (
    CharacterClass("random_hex", "0-9A-Fa-f", 3.0),
    CharacterClass("random_key", "A-Za-z0-9+/_=-", 4.0),
)
#: Harmless strings, matched against the text from up to ``BEFORE`` characters before a span to its end.
BEFORE = 20
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # identifiers
    r"(?i:sha-?(1|224|256|384|512)|md5|checksum|digest|integrity|commit|etag)\W{1,4}\S*",  # digests that say so
    r"://\S*",  # parts of an address
    r"(?i:example|placeholder|0123456789|abcdefgh)\S*",
)

_WEIGHT = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def random_stretches(string: str, bits: float) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of ``string`` whose windows all have ``bits`` of entropy per character."""
    counts: dict[str, int] = {}
    weight, start, end = 0.0, 0, -1
    most = WINDOW * (log2(WINDOW) - bits) + 1e-9
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        counts[c] = n + 1
        weight += _WEIGHT[n + 1] - _WEIGHT[n]
        if i >= WINDOW - 1:
            first = i - WINDOW + 1
            if weight <= most:
                if first > end:
                    if end > 0:
                        yield start, end
                    start = first
                end = i + 1
            gone = string[first]
            n = counts[gone]
            counts[gone] = n - 1
            weight += _WEIGHT[n - 1] - _WEIGHT[n]
    if end > 0:
        yield start, end


class SecretScanner:
    """Finds the secrets of a text. Patterns match from the left without overlap, each kind on its own."""

    def __init__(self, allowed: Sequence[str] = ALLOWED):
        self.allowed = re.compile("|".join(f"(?:{a})" for a in allowed)) if allowed else None
        self.strings = [(c, re.compile(f"(?<![{c.characters}])[{c.characters}]{{{WINDOW},}}")) for c in CLASSES]
        self.order = {p.kind: i for i, p in enumerate((*PATTERNS, *CLASSES))}
        self.shortest = min(WINDOW, *(p.least for p in PATTERNS if not p.group))

    def __call__(self, text: str) -> list[Span]:
        low = text.lower()
        long = any(len(w) >= self.shortest for w in text.split())
        announced = any(a in low for a in _ANNOUNCED)
        found = []
        for p in PATTERNS:
            if announced if p.group else long:
                found += [Span(p.kind, *m.span()) for m in p.regex.finditer(text) if len(m[p.group]) >= p.least]
        if long:
            for c, strings in self.strings:
                for m in strings.finditer(text):
                    for start, end in random_stretches(m[0], c.bits):
                        self._add(text, Span(c.kind, m.start() + start, m.start() + end), found)
        return sorted(found, key=lambda s: (s.start, self.order[s.kind]))

    def _add(self, text: str, span: Span, found: list[Span]) -> None:
        """Add a random stretch unless it is allowed or lies in a secret already found."""
        if any(f.start <= span.start and span.end <= f.end for f in found):
            return
        before = max(0, span.start - BEFORE)
        if self.allowed and any(m.end() > span.start for m in self.allowed.finditer(text, before, span.end)):
            return
        found.append(span)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """The ``secrets`` of every text: kind, start and end (exclusive) in code points, by start.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored), repeated rows and ids
    included. NULL and empty texts hold none. Texts are searched whole, each by itself.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = SecretScanner(allowed)
        for batch in batches:
            secrets = [[s._asdict() for s in scanner(t)] if t else [] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "secrets": secrets})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def as_text(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those found by pattern, and all spans."""
    secrets = F.col("secrets")
    of_kind = lambda *kinds: F.filter(secrets, lambda s: s.kind.isin(*kinds))
    known = of_kind(*[p.kind for p in PATTERNS])
    counts = [F.size(of_kind(p.kind)).cast("long").alias(f"n_{p.kind}") for p in PATTERNS]
    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(as_text(known), 256).alias("base_sha256"), as_text(secrets).alias("spans"))
