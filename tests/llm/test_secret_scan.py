"""Secrets found in texts. Every password, key and token here is made up for the test."""

import hashlib
import random
import re
from math import log2

import pytest

from arbiter.llm import secret_scan
from arbiter.llm.secret_scan import WINDOW, SecretScanner, find_secrets, random_stretches

KEY = "q7Rk2LxV9bTz4NwYc8HfJm3DsGpA6uEe"


def _entropy(window):
    return -sum(window.count(c) / len(window) * log2(window.count(c) / len(window)) for c in set(window))


def _found(text):
    return [(s.kind, text[s.start : s.end]) for s in SecretScanner()(text)]


def test_stretches_equal_entropy_of_each_window():
    draw = random.Random(4)
    for _ in range(60):
        string = "".join(draw.choice(draw.choice(["ab", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyzABCDEFG0123456789"]))
                         for _ in range(draw.randint(1, 120)))
        for bits in (2.5, 3.0, 4.0):
            marked = set()
            for i in range(len(string) - WINDOW + 1):
                if _entropy(string[i : i + WINDOW]) >= bits - 1e-10:
                    marked.update(range(i, i + WINDOW))
            assert {i for a, b in random_stretches(string, bits) for i in range(a, b)} == marked


def test_patterns():
    assert _found("😀 Password: 'hunter22'") == [("assign", "Password: 'hunter22")]
    assert _found("token=short, api_key=abcde") == []
    assert _found("token=token:abcdef") == []  # the first match is too short and uses up the second keyword
    assert _found("AKIA" + "Z" * 15) == [] and _found("xAKIA" + "Z" * 16) == [("access", "AKIA" + "Z" * 16)]
    assert _found("z" + "0" * 24 + " " + "0" * 23) == [("hex", "0" * 24)]
    both = _found("secret = " + "0a" * 20)
    assert both == [("assign", "secret = " + "0a" * 20), ("hex", "0a" * 20)]


@pytest.mark.parametrize("text, found", [
    (f"the key {KEY} was sent", True),
    ("D41D8CD98F00B204E9800998ECF8427E", True),
    (f"sha256: {KEY}", False),
    (f"https://host.test/{KEY}", False),
    ("3f2504e0-4f89-41d3-9a0c-0305e82c3301", False),
    ("internationalizationandlocalization", False),
    ("getApplicationContextFactoryBean", False),
    ("=" * 500, False),
])
def test_random_strings(text, found):
    assert bool(_found(text)) == found


def test_all_rows_and_odd_texts(spark):
    long = "word " * 300_000 + KEY
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "token=abcdef", "c"), (3, long, "d")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    spans = sorted(((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in got))
    assert spans == [(0, [("assign", 0, 12)]), (1, []), (2, []), (2, []),
                     (3, [("random_key", 1_500_000, 1_500_000 + len(KEY))])]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_equal_plain_search(spark, data_dir):
    """Counts and digests of whole documents against the patterns applied one by one."""
    rules = [("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    seen = 0
    for r in secret_scan.document_secrets(spark, f"{data_dir}/sf0.01").collect():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, rule, least) in enumerate(rules)
                 for m in re.finditer(rule, texts[r.doc_id]) if len(m[1]) >= least]
        text = ",".join(s for *_, s in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(i == k for _, i, _ in spans) for k in range(3)]
        assert set(filter(None, text.split(","))) <= set(r.spans.split(","))
        seen += len(spans)
    assert seen
