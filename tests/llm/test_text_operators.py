"""Operators on texts, against brute force and the tokenizer library. All texts are made up for the tests."""

import os
import zlib
from array import array
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from arbiter.llm.fingerprints import fingerprint_documents
from arbiter.llm.near_duplicates import near_duplicates
from arbiter.llm.packing import pack, pack_conversations, pack_documents
from arbiter.llm.repeated_lines import drop_repeated_lines
from arbiter.llm.token_counts import count_tokens
from arbiter.llm.words import WORD_BPE

SCHEMA = "doc_id long, text string, score string, row_key string, label string"
TEXTS = [
    None, "", "  \t\n ", "one", "The quick brown fox jumps over the lazy dog", "The quick brown fox jumps over the lazy dog",
    "<|endoftext|> don't Σας İstanbul é \x1c 　 中文字 😀", "word " * 5000, "x" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", "b", "c") for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "no id here", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.expandvars(WORD_BPE))


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(spark, docs, tokenizer):
    got = Counter(tuple(r) for r in count_tokens(docs, limit=100).collect())
    want = Counter()
    for r in docs.collect():
        n = len(_ids(tokenizer, r.text))
        want[(r.doc_id, len((r.text or "").encode()), n, n > 100)] += 1
    assert got == want
    assert count_tokens(docs.limit(0)).count() == 0


def test_packing_round_trip(spark, docs, tokenizer):
    pieces = pack_documents(docs, max_tokens=64, max_segments=5).toPandas()
    for _, sequence in pieces.groupby("sequence_id"):
        s = sequence.sort_values("offset")
        assert s.length.sum() <= 64 and len(s) <= 5
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]]
    want = Counter()
    for r in docs.collect():
        ids = [*_ids(tokenizer, r.text), 1]
        for start in range(0, len(ids), 64):
            part = ids[start : start + 64]
            want[(-1 if r.doc_id is None else r.doc_id, start, len(part), zlib.crc32(array("I", part).tobytes()), len(ids))] += 1
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    assert Counter(map(tuple, pieces[columns].fillna(-1).astype("int64").to_numpy().tolist())) == want
    assert pack_documents(docs.limit(0)).count() == 0


def test_documents_are_cut_by_the_loss_limit(spark, docs):
    pieces = pack_documents(docs, max_tokens=64, max_loss_tokens=20).toPandas()
    assert pieces.length.max() == 20 and pieces.groupby("sequence_id").length.sum().max() <= 20
    whole = docs.where("doc_id is not null").groupBy("doc_id").count().count()
    assert pieces[pieces.start == 0].doc_id.dropna().nunique() == whole


@pytest.mark.parametrize("limits", [(40, 100, 40), (100, 3, 100), (100, 100, 15)])
def test_conversations_are_packed_under_each_limit(spark, tokenizer, limits):
    # Made-up turns: questions bear no loss, answers do. Some conversations are empty, NULL or hold NULL turns.
    rng = np.random.default_rng(4)
    turns = lambda: [(" ".join(f"word{x}" for x in rng.integers(0, 50, rng.integers(1, 12))), bool(i % 2)) for i in range(rng.integers(1, 6))]
    rows = [(i, turns()) for i in range(80)] + [(80, []), (81, None), (82, [(None, True), ("one", None)]), (None, [("two", True)])]
    df = spark.createDataFrame(rows, "doc_id long, segments array<struct<text:string,learn:boolean>>")
    pieces = pack_conversations(df, max_tokens=limits[0], max_segments=limits[1], max_loss_tokens=limits[2]).toPandas()
    used = pieces.groupby("sequence_id").agg(tokens=("length", "sum"), segments=("length", "size"), loss=("loss_tokens", "sum"))
    assert (used.max() <= limits).all() and (used.max() == limits).any()
    for doc_id, segments in rows:
        known = [(t, bool(learn)) for t, learn in segments or [] if t is not None]
        ids, learn = [], []
        for t, learns in known:
            ids += _ids(tokenizer, t)
            learn += [learns] * (len(ids) - len(learn))
        ids, learn = [*ids, 1], [*learn, bool(known) and known[-1][1]]
        mine = pieces[pieces.doc_id.isna() if doc_id is None else pieces.doc_id == doc_id].sort_values("start")
        assert mine.start.tolist() == [0, *np.cumsum(mine.length)[:-1]] and mine.length.sum() == len(ids)
        for p in mine.itertuples():
            part = slice(p.start, p.start + p.length)
            assert (p.ids_crc32, p.loss_tokens) == (zlib.crc32(array("I", ids[part]).tobytes()), sum(learn[part]))


def test_pack_respects_every_limit_and_fills_bins():
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 100, 2000)
    demands = np.stack([tokens, np.ones_like(tokens), np.minimum(tokens, 70) * rng.integers(0, 2, 2000)], axis=1)
    room = np.array([100, 8, 70])
    bins = pack(demands, room)
    used = np.stack([np.bincount(bins, demands[:, k]) for k in range(3)], axis=1)
    assert (used <= room).all()
    assert len(used) <= 1.1 * max(demands.sum(axis=0) / room)


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    taken = min(size, len(words))
    return {tuple(words[i : i + taken]) for i in range(len(words) - taken + 1)} if words else set()


def _smallest_ids(texts, words, percent):
    """Brute force: per text the size of its shingle set and the smallest index its links reach."""
    sets = [_shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: group.index(g) for g in set(group)}
    return [(len(s), smallest[g]) for s, g in zip(sets, group)]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "One  two", "one two", "one"]
    for _ in range(12):
        base = [f"w{i}" for i in rng.integers(0, 500, 80)]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 3, 5, 9):
            changed = list(base)
            for at in rng.integers(0, 80, edits):
                changed[at] = f"n{rng.integers(0, 99)}"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bands string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert got == {i + 10: (n, least + 10, least == i) for i, (n, least) in enumerate(_smallest_ids(texts, 3, 85))}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("arbiter.llm.near_duplicates.BLOCK", 6)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(5, 35)]
    drifting = list(base)
    for i in range(0, 120, 4):  # each is like the one before; the last has little in common with the first
        drifting[i : i + 2] = [f"d{i}", f"e{i}"]
        texts.append(" ".join(drifting))
    texts += [" ".join([*base[:100], *[f"x{k}-{i}" for i in range(20)]]) for k in range(8)]  # like the first, not enough
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [least for _, least in _smallest_ids(texts, 3, 85)]
    assert len(set(want)) > 1
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert got == dict(enumerate(want))


def test_repeated_lines(spark):
    body = lambda i: f"body of text {'abcdefghij'[i] * 3} alone\nsecond {'klmnopqrst'[i] * 2} part"
    notice = lambda i: f"This page was printed on day {i} by the city library"
    rows = [(i, f"{notice(i)}\n{body(i)}\nAll rights reserved.") for i in range(6)]
    copies = [(10 + i, "a whole text that\nwas copied often") for i in range(5)]
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, *copies, (20, None), (21, ""), (None, "no id")]], "doc_id long, text string, place int")
    got = {r.doc_id: (r.text, r.dropped) for r in drop_repeated_lines(docs, count_as="dropped").collect()}
    want = {i: (body(i), 2) for i in range(1, 6)} | {0: (rows[0][1], 0), 20: (None, 0), 21: ("", 0), None: ("no id", 0)}
    assert got == want | {i: (t, 0) for i, t in copies}
    assert drop_repeated_lines(docs).columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def _own(name, n=12):
    return " ".join(f"{name}{'abcdefghijklmnop'[i]}" for i in range(n))


def test_a_shared_passage_of_several_lines_is_dropped(spark):
    passage = "\n".join(f"shared {w} line of a made-up licence" for w in _own("part").split())
    own = [" ".join(_own(f"{w}{i}", 16) for i in "xyz") for w in ("p", "q", "r", "s")]
    docs = spark.createDataFrame([(i, f"{passage}\n{t}") for i, t in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == dict(enumerate(own)) | {0: f"{passage}\n{own[0]}"}


def test_copies_of_one_document_do_not_keep_a_recurring_line(spark):
    own = [_own(w, 16) for w in ("p", "q", "r", "s")]
    rows = [(i, f"a shared line\n{t}") for i, t in enumerate(own)] + [(10 + i, f"a shared line\n{own[3]}") for i in range(40)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t.split("\n")[1] for i, t in rows} | {0: rows[0][1]}


def test_rows_of_numbers_are_no_recurring_line(spark):
    row = lambda i: f"{1990 + i} {7 * i} {i}\n0 0 0 {i} 0 0 0 0 0 0\n$ {i}.50"
    docs = spark.createDataFrame([(i, f"{_own(w, 16)}\n{row(i)}") for i, w in enumerate("pqrst")], "doc_id long, text string")
    assert drop_repeated_lines(docs, count_as="dropped").where("dropped > 0").count() == 0


def test_fingerprints_estimate_weighted_similarity(spark, docs):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{min(x, 400)}" for x in rng.zipf(1.3, 400)) for _ in range(60)] + [None, "", "é😀 a b c"]
    rows = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(
        [(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()}
    errors = []
    for i, text in enumerate(texts):
        own, after = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(own) // 4
        edited = own[: len(own) - quarter] + after[:quarter]
        r = rows[3 * i]
        from hashlib import sha256

        assert (r.n_chars, r.edited_sha256) == (len(own), sha256(edited.encode()).hexdigest())
        a, b = Counter(own.split()), Counter(edited.split())
        errors.append(r.near_edited - (sum((a & b).values()) / sum((a | b).values()) if a or b else 1))
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.12
    by_text = {}
    for r, t in zip(fingerprint_documents(docs).collect(), [None] * 99):
        by_text.setdefault(r.doc_id, r.fingerprint)
    assert by_text[4] == by_text[5] and fingerprint_documents(docs).count() == docs.count()
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_next_documents_of_ids_far_apart(spark):
    ids = [-(2**62), *range(500), 10**9, 2**62, 2**62, None]
    df = spark.createDataFrame([(d, f"text number {i} of many words") for i, d in enumerate(ids)], "doc_id long, text string")
    got = fingerprint_documents(df).collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == sorted(ids[:-1]) and len(got) == len(ids)
    text = [f"text number {i} of many words" for i in range(len(ids))]
    edited = {r.doc_id: r.edited_sha256 for r in got}
    from hashlib import sha256

    for i in range(502):  # the id after each is that of the next row
        quarter = len(text[i]) // 4
        assert edited[ids[i]] == sha256((text[i][: len(text[i]) - quarter] + text[i + 1][:quarter]).encode()).hexdigest()
