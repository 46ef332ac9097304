"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from arbiter.llm import spelling
from arbiter.llm.spelling import LetterTrie, letter_counts, one_edit, reachable_stems, spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts):
    uses = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            if len(word) >= 5:
                uses[word] += 1
    uses = {w: n for w, n in uses.items() if n >= 3}
    near = {w: [] for w in uses}
    for a, b in combinations(uses, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-uses[o], o), default=None)
        form[w] = best if best and uses[best] >= 2 * uses[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted(((w, form[w], root(w), n, len(near[w]), uses.get(form[w])) for w, n in uses.items()), key=repr)


def _texts():
    draw = random.Random(8)
    stems = ["brown", "Straße", "letter", "ÉCOLE", "colour", "aaaaa", "niño", "gathering", "x" * 300]
    words = []
    for stem in stems:
        words += [stem] * 60
        for _ in range(25):
            i, c = draw.randrange(len(stem) + 1), draw.choice("aeinrstzéÿ")
            variant = draw.choice([stem[:i] + c + stem[i:], stem[: max(0, i - 1)] + stem[i:], stem[: max(0, i - 1)] + c + stem[i:]])
            words += [variant] * draw.randint(1, 30)
    for word, n in (("chains", 100), ("chairs", 40), ("chairz", 15), ("chaarz", 4)):
        words += [word] * n
    draw.shuffle(words)
    texts = [draw.choice([" ", ", ", "\n", "3", "日"]).join(words[i : i + 40]) for i in range(0, len(words), 40)]
    return texts + [None, "", texts[0], "...", "ſome ſome ſome wordſ wordſ wordſ"]


@pytest.mark.parametrize("stem", [32768, 10])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, stem):
    monkeypatch.setattr(spelling, "STEM", stem)
    texts = _texts()
    df = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string").repartition(5)
    got = sorted((tuple(r[c] for c in COLUMNS) for r in spelling_variants(df).collect()), key=repr)
    want = _expected(texts)
    assert got == want
    assert len({w[2] for w in want}) < len(want) and any(w[1] and w[1] != w[2] for w in want)


def test_one_edit():
    words = ["abcde", "abcdf", "abcd", "abcdee", "bacde", "aabcde", "xbcde", "abXde", "", "a"]
    for a in words:
        for b in words:
            assert one_edit(a, b) == (a != b and _near(a, b)), (a, b)


def test_each_pair_meets_below_one_stem():
    draw = random.Random(3)
    words = list({"".join(draw.choice("aeinrsz") for _ in range(draw.randint(5, 7))) for _ in range(1500)})
    for levels in (0, 2, 11):
        stems = {letter_counts(w)[:levels] for w in words}
        tries = {s: LetterTrie(s) for s in stems}
        for w in words:
            tries[letter_counts(w)[:levels]].add(letter_counts(w), w, 1)
        found = [frozenset((w, o)) for w in words for s in reachable_stems(letter_counts(w)[:levels]) & stems
                 for o, _ in tries[s].near(letter_counts(w), w)]
        assert len(found) == len(set(found))
        assert set(found) == {frozenset(p) for p in combinations(words, 2) if _near(*p)}


def test_texts_without_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0
