"""Classifiers by held-out accuracy; vectors, mixing, preferences and the pipeline on small made-up rows."""

import sys
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from arbiter.llm.mixing import leaf_budgets, mix
from arbiter.llm.near_vectors import near_vectors
from arbiter.llm.preferences import format_preferences
from arbiter.llm.quality import isotonic, score_documents
from arbiter.llm.tables import read
from arbiter.llm.toxicity import add_severity, fit_ordinal, fit_toxicity

ODD = [(None, None, None), (1, "", "x"), (1, "", "x"), (2, " \n", "x"), (3, "plain words " * 20000, "x")]


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = read(spark, f"{data_dir}/sf0.01", "documents"), read(spark, f"{data_dir}/sf0.01", "labels")
    scored = score_documents(docs, labels)
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 40 and (held.predicted == held.quality).mean() >= 0.95
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    assert score_documents(odd, labels.limit(0)).where("score = 0.5").count() == len(ODD)
    assert score_documents(odd.limit(0), labels).count() == 0


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = read(spark, f"{data_dir}/sf0.1", "documents"), read(spark, f"{data_dir}/sf0.1", "labels")
    model = fit_toxicity(docs, labels)
    from arbiter.llm.labelled import held_out

    found = add_severity(docs.where(held_out()), model).join(labels.withColumnRenamed("toxic", "truth"), "doc_id").toPandas()
    toxic = found.truth == 1
    assert found[toxic].toxic.mean() >= 0.85 and found[~toxic].toxic.mean() <= 0.01
    assert found.severity.between(0, 2).all()
    odd = spark.createDataFrame(ODD, "doc_id long, text string, toxic string")
    assert add_severity(odd, model).where("not toxic").count() == len(ODD)
    assert not add_severity(odd, fit_toxicity(odd, labels.limit(0))).where("toxic").count()


def test_ordinal_cuts_are_ordered_and_weights_shared():
    rng = np.random.default_rng(4)
    rows = [np.flatnonzero(rng.random(4) < 0.5) for _ in range(3000)]
    hidden = np.array([2.0, 1.0, 0.0, -1.0])
    grades = np.digitize([hidden[r].sum() + rng.logistic() * 0.3 for r in rows], [0.5, 1.5, 2.5])
    weights, cuts = fit_ordinal(rows, grades, 4, 4)
    assert (np.diff(cuts) > 0).all() and (np.diff(weights) < 0).all()


def test_isotonic_is_monotone():
    x, y = isotonic(np.arange(6.0), np.array([0, 1, 0, 1, 1, 1.0]))
    assert (np.diff(x) > 0).all() and (np.diff(y) > 0).all() and y[0] == 0 and y[-1] == 1


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0.02, 0.1, 0.2, 0.3)]
    vectors += [vectors[0]] * 30
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    reach = np.arange(len(x))
    for _ in x:
        reach = np.minimum(reach, np.where(linked, reach, len(x)).min(axis=1))
    rows = [(i, v, "a") for i, v in enumerate(vectors)]
    odd = [(900, None, "a"), (901, [0.0] * 16, "a"), (902, [float("nan")] * 16, "a"), (903, [None] * 16, "a"), (904, [], "a"), (905, [1.0], "a")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    want = {i: (int(linked[i].sum()), int(reach[i]), reach[i] == i) for i in range(len(x))}
    assert got == want | {r[0]: (0, r[0], True) for r in odd}
    assert near_vectors(table.limit(0)).count() == 0


def _close_to(centre, cosine, rng):
    """A random vector of length 1 at exactly ``cosine`` to ``centre``."""
    off = rng.normal(size=len(centre))
    off -= off @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine**2) * off / np.linalg.norm(off)


def test_dense_groups_of_vectors_linked_with_each_other(spark, monkeypatch):
    rng = np.random.default_rng(6)
    first = np.eye(32)[0]
    second = _close_to(first, 0.965, rng)
    x = np.array([_close_to(c, 0.9985, rng) for c in (first, second) for _ in range(40)] + [_close_to(first, 0.5, rng) for _ in range(40)])
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked[:40, 40:80].any() and not linked[80:].any()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = {i: (int(linked[i].sum()), 0 if i < 80 else i) for i in range(len(x))}
    for block in (4096, 16):
        monkeypatch.setattr("arbiter.llm.near_vectors.JOINED_BLOCK", block)
        assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()} == want


def test_rare_links_are_found_whatever_the_lists_hold(spark, monkeypatch):
    monkeypatch.setattr("arbiter.llm.near_vectors.PLANE_SETS", 1)
    monkeypatch.setattr("arbiter.llm.near_vectors.JOINED_PER_SIDE", 64)
    rng = np.random.default_rng(7)
    x = rng.normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:30] = [_close_to(v, 0.951, rng) for v in x[-30:]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in near_vectors(table).where("n_links > 0").collect()}
    assert got == {i: i for i in range(30)} | {5970 + i: i for i in range(30)}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)], "d string, s string, tokens long")
    got = {(r.d, r.s): r.budget for r in leaf_budgets(leaves, ["d", "s"], [{}, {}], F.lit(400), 2).collect()}
    assert got == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 100, ("b", "y"): 100}
    got = {(r.d, r.s): r.budget for r in leaf_budgets(leaves, ["d", "s"], [{"a": 9}, {}], F.lit(3000), 1).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 995, ("b", "y"): 995}


def test_mixing_meets_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "s1" if i % 3 else "s2", 0) for i in range(3000)] + [(None, None, None, 0), (None, "a b", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, budget int")
    mixed = mix(docs, {"source": F.col("source")}, [{"s2": 3}], share=0.8, epoch_as="epoch", tokens_as="n").toPandas()
    total = sum(len((r[1] or "").split()) for r in rows)
    by_source = mixed.groupby("source").n.sum()
    assert abs(by_source["s2"] / by_source["s1"] - 3) < 0.05 and abs(mixed.n.sum() / total - 0.8) < 0.01
    passes = mixed[mixed.source == "s2"].groupby("doc_id").epoch.agg(["min", "max", "size"])
    assert (passes["min"] == 1).all() and (passes["max"] == passes["size"]).all() and set(passes["size"]) == {1, 2}
    once = mix(docs, {"source": F.col("source")}, [{}], share=1.0, max_epochs=1)
    assert once.columns == docs.columns and once.count() == docs.count()
    assert mix(docs.limit(0), {"source": F.col("source")}, [{}]).count() == 0


def test_preferences_round_trip(spark):
    turn = lambda role, text: {"role": role, "text": text}
    u, a, b = turn("user", "made-up question"), turn("assistant", "good"), turn("assistant", "bad")
    pairs = spark.createDataFrame(
        [(1, [u, a], [u, b]), (2, [u, a], [u, a]), (3, None, [b]), (4, [u, a, u, a], [u, a, None, u, b]), (5, [], []), (6, [u, a], [u])],
        "id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    text = lambda t: f"<|im_start|>{t['role']}\n{t['text']}<|im_end|>\n"
    got = {r.id: r for r in format_preferences(pairs).collect()}
    for r in pairs.collect():
        for side in ("chosen", "rejected"):
            whole = "".join(text(t.asDict()) for t in r[side] or [] if t)
            assert got[r.id].prompt + "".join(s["text"] for s in got[r.id][side]) == whole
            assert all(s["learn"] == s["text"].startswith("<|im_start|>assistant") for s in got[r.id][side])
    assert {i: r.prompt_turns for i, r in got.items()} == {1: 1, 2: 2, 3: 0, 4: 3, 5: 0, 6: 1}
    assert {i for i, r in got.items() if r.usable} == {1, 4}
    assert format_preferences(pairs.limit(0)).count() == 0


def test_pipeline_stages(spark, data_dir):
    sys.path.insert(0, str(Path(__file__).parents[2]))
    import corpus_pipeline

    folder = f"{data_dir}/odd"
    documents = read(spark, folder, "documents")
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        if name != "packing":
            assert docs.columns == documents.columns and 0 < docs.count() <= before.count()
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    empty = documents.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name
