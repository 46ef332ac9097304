"""Choosing documents so that sources meet target weights within a token budget.

The budget flows down a tree of domains, languages and sources by weight. A part of the tree that has
too few tokens for its share, even when repeated, gives the rest to its siblings first; only what these
cannot take either goes to the level above. Each leaf then delivers its share as whole passes over its
documents plus the first part of one more, every pass in its own seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbiter.llm.tables import read, stored

#: Groups of sources that the corpus jobs weigh as domains; other sources form the domain ``curated``.
WEB_SOURCES = ("src0",)
#: Target weights of the corpus jobs by level; names that are not listed weigh 1.
WEIGHTS = ({"web": 1.0, "curated": 2.0}, {"en": 3.0}, {})

#: Steps into which each leaf's order is cut to find the end of its share; a task looks into one only.
STEPS = 4096


def word_count(text: Column | str = "text") -> Column:
    """Words of a text, the measure of the budget; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]],
                 total: Column, max_epochs: int) -> DataFrame:
    """Tokens that each leaf of the tree should deliver.

    ``leaves`` has the ``levels`` and ``tokens``. At every level siblings share their parent's budget by
    weight, none above what it can deliver. With siblings sorted by how soon they are exhausted, the first
    one whose fair part of what is left fits fixes the rate for itself and all after it.
    """
    tree = leaves.withColumn("room", F.col("tokens").cast("double") * max_epochs).withColumn("budget", total.cast("double"))
    tree = tree.withColumn("budget", F.least("budget", F.sum("room").over(Window.partitionBy())))
    for depth, (level, named) in enumerate(zip(levels, weights)):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        weight = F.lit(1.0)
        for name, value in named.items():
            weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
        siblings = tree.groupBy(*here).agg(F.sum("room").alias("r"), F.max("budget").alias("b")).withColumn("w", weight)
        order = Window.partitionBy(*above).orderBy(F.col("r") / F.col("w"), level)
        before = F.coalesce(F.sum("r").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        onwards = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        siblings = siblings.withColumn("rate", (F.col("b") - before) / onwards)
        fits = F.when(F.col("rate") * F.col("w") <= F.col("r"), F.col("rate"))
        fixed = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        share = F.least("r", F.coalesce(fixed * F.col("w"), F.col("r")))
        siblings = siblings.select(*here, share.alias("share"))
        tree = tree.drop("budget").join(siblings.withColumnRenamed("share", "budget"), here)
    return tree.drop("room")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Sequence[Mapping[str, float]], share: float = 0.6,
        max_epochs: int = 4, seed: int = 17, epoch_as: str | None = None, tokens_as: str | None = None) -> DataFrame:
    """Rows of ``docs`` that meet the target ``weights`` within ``share`` of the corpus' tokens.

    ``levels`` names the tree's levels from the top, with the column that gives each. A document is
    returned once per pass that reaches it, at most ``max_epochs`` times; ``epoch_as`` and ``tokens_as``
    name columns for the pass and the document's tokens. A leaf overshoots its budget by less than one
    document. NULL in a level counts as the name ``unknown``; documents without words cost nothing and are
    in every pass. Rows with equal id and text are chosen together.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    paths = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values())]
    key = F.xxhash64("doc_id", "text").alias("__key")
    sizes = stored(docs.select(*paths, key, word_count().alias("__tokens")), "document-sizes")

    leaves = sizes.groupBy(*names).agg(F.sum("__tokens").alias("tokens"))
    total = F.lit(share) * F.sum("tokens").over(Window.partitionBy())
    plan = leaf_budgets(leaves, names, weights, total, max_epochs)
    plan = plan.select(
        *names, F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int").alias("__passes"),
        "tokens", "budget").withColumn("__rest", F.greatest(F.col("budget") - F.col("__passes") * F.col("tokens"), F.lit(0.0)))
    plan = stored(plan.drop("tokens", "budget"), "mixing-plan")

    # Where the last pass ends: the step in which the rest is used up, then the document in it.
    place = lambda k: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__passes", k), 1)
    step = F.floor(F.col("__place") / (2**63 // STEPS))
    # Plans are stored, so Spark knows their size: a small one is broadcast, one with very many sources is shuffled.
    placed = sizes.join(plan, names).withColumn("__place", place("__key")).withColumn("__step", step)
    steps = placed.groupBy(*names, "__step", "__rest").agg(F.sum("__tokens").alias("t"))
    so_far = F.sum("t").over(Window.partitionBy(*names).orderBy("__step"))
    last = steps.withColumn("__before", so_far - F.col("t")).where(
        (F.col("__before") < F.col("__rest")) & (F.col("__before") + F.col("t") >= F.col("__rest")))
    last = stored(last.select(*names, "__step", "__before"), "last-steps")
    inside = placed.join(last, [*names, "__step"])
    running = F.sum("__tokens").over(Window.partitionBy(*names).orderBy("__place", "__key").rowsBetween(Window.unboundedPreceding, -1))
    inside = inside.withColumn("__start", F.col("__before") + F.coalesce(running, F.lit(0)))
    ends = inside.where(F.col("__start") < F.col("__rest")).groupBy(*names).agg(F.max("__place").alias("__end"))
    plan = plan.join(ends, names, "left").select(*names, "__passes", F.coalesce("__end", F.lit(-1).cast("long")).alias("__end"))
    plan = stored(plan, "mixing-ends")

    chosen = docs.select("*", *paths, key).join(plan, names)
    passes = F.col("__passes") + (place("__key") <= F.col("__end")).cast("int")
    chosen = chosen.withColumn("__epoch", F.explode(F.when(passes > 0, F.sequence(F.lit(1), passes)))) if max_epochs > 1 else chosen.where(passes > 0)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if tokens_as:
        columns.append(word_count().alias(tokens_as))
    if epoch_as:
        columns.append((F.col("__epoch") if max_epochs > 1 else F.lit(1)).alias(epoch_as))
    return chosen.select(*columns)


def corpus_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source").isin(*WEB_SOURCES), "web").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen for the target weights, with the pass that takes each."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix(docs, corpus_levels(), WEIGHTS, epoch_as="epoch", tokens_as="n_words")
    return mixed.select("doc_id", "lang", "source", "epoch", "n_words")
