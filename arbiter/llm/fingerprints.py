"""Document fingerprints by consistent weighted sampling of their words.

The uses of every word are spread over the fingerprint's slots by a hash of the word and the number of the
use, so all slots weigh about the same. For word ``t`` with ``w`` uses in a slot let r and c be Gamma(2, 1) draws and b a uniform one, all fixed by a hash of ``t``; with
k = floor(ln w / r + b), the sample of a slot is the pair (t, k) with the smallest
ln a = ln c - r (k - b + 1). Two texts then agree on a slot with a probability equal to the generalised
Jaccard similarity (sum of smaller over sum of larger weights) of the slot's words, so the share of slots
they agree on estimates that of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbiter.llm.tables import read

SLOTS = 64
#: White space of texts as words see it.
SPACES = r"\s+"
#: Stretches of ids per shuffle partition, each of which is put in order by itself.
STRETCHES = 20


def _uniform(bits: Column, place: int) -> Column:
    """One of two uniform draws in (0, 1) held in a 64-bit hash."""
    return (F.shiftrightunsigned(bits, 32 * place).bitwiseAND(0xFFFFFFFF) + 0.5) / 2.0**32


def sample(word: str, weight: str) -> Column:
    """A word's sample as one number that orders by ln a and tells samples apart.

    The high half is ln a in steps of 2**-20, the low half a hash of the word and its k.
    """
    one, two, three = (F.xxhash64(F.lit(i), word) for i in (1, 2, 3))
    r = -F.log(_uniform(one, 0) * _uniform(one, 1))
    c = -F.log(_uniform(two, 0) * _uniform(two, 1))
    b = _uniform(three, 0)
    k = F.floor(F.log(weight) / r + b)
    rank = F.round((F.log(c) - r * (k - b + 1)) * 2**20).cast("long")
    return F.shiftleft(rank, 32) + F.xxhash64(F.lit(4), word, k).bitwiseAND(0xFFFFFFFF)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of slots on which two fingerprints agree, among those that either fills; 1 if both are empty."""
    used = F.size(F.array_distinct(F.concat(F.transform(a, lambda s: s["slot"]), F.transform(b, lambda s: s["slot"]))))
    same = F.size(F.array_intersect(a, b))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as hexadecimal text: slot and sample of every filled slot, in order."""
    return F.array_join(F.transform(fingerprint, lambda s: F.concat(
        F.lpad(F.lower(F.hex(s["slot"])), 2, "0"), F.lpad(F.lower(F.hex(s["hash"])), 8, "0"))), "")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The ``fingerprint`` (array of ``slot`` and ``hash``) of each text that holds words, by ``keys``.

    Counting and sampling keep whatever partitioning ``texts`` has on its keys: no word is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(text, SPACES)).alias("word")).where("word != ''")
    counts = words.groupBy(*keys, "word").agg(F.count("*").alias("uses"))
    each_use = counts.select(*keys, F.xxhash64("word").alias("word"), F.explode(F.sequence(F.lit(1).cast("long"), "uses")).alias("use"))
    slot = F.pmod(F.xxhash64("word", "use"), F.lit(SLOTS)).cast("int")
    spread = each_use.groupBy(*keys, slot.alias("slot"), "word").agg(F.count("*").alias("uses"))
    samples = spread.groupBy(*keys, "slot").agg(F.min(sample("word", "uses")).alias("least"))
    each = F.struct("slot", F.col("least").bitwiseAND(0xFFFFFFFF).alias("hash"))
    return samples.groupBy(*keys).agg(F.sort_array(F.collect_list(each)).alias("fingerprint"))


def _stretch(docs: DataFrame, n: int) -> Column:
    """Which of about ``n`` stretches of ids, with about as many rows each, ``doc_id`` lies in; -1 for NULL.

    The cuts are approximate quantiles, so neither gaps between ids nor dense ranges make a stretch large.
    """
    shares = [i / n for i in range(1, n)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * n))).first()[0] or []))
    # Found in two steps: the block of cuts, then the place in it.
    size = int(len(cuts) ** 0.5) + 1
    blocks = [cuts[i : i + size] for i in range(0, len(cuts), size)]
    known = F.from_json(F.lit(str(blocks)), "array<array<bigint>>")
    firsts = F.from_json(F.lit(str([b[0] for b in blocks])), "array<bigint>")
    reached = lambda cuts: F.size(F.filter(cuts, lambda c: c <= F.col("doc_id")))
    block = reached(firsts)
    place = F.when(block == 0, 0).otherwise((block - 1) * size + reached(F.get(known, block - 1)))
    return F.when(F.col("doc_id").isNull(), -1).otherwise(place).cast("long")


def _with_next(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one by id (after the last: the first).

    Ids are cut into stretches, so that no task orders them all. The first document of a stretch is also
    lent to the stretch before, where it only serves as the next one.
    """
    spark = docs.sparkSession
    n = STRETCHES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _stretch(docs, n).alias("stretch"))
    heads = dealt.groupBy("stretch").agg(F.min("doc_id").alias("head"))
    round_trip = Window.partitionBy(F.lit(0)).orderBy("stretch")
    last = heads.agg(F.max("stretch")).first()[0]
    heads = heads.select("stretch", F.coalesce(F.lag("stretch").over(round_trip), F.lit(last)).alias("lent_to"), "head")
    # At most as many rows as there are stretches.
    known = dealt.join(F.broadcast(heads), "stretch")
    places = F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(
        F.struct(F.col("stretch").alias("at"), F.lit(False).alias("lent")), F.struct(F.col("lent_to").alias("at"), F.lit(True).alias("lent")))
    ).otherwise(F.array(F.struct(F.col("stretch").alias("at"), F.lit(False).alias("lent"))))
    # Always true; a join on ``at`` adds this filter to one of its sides only, and both are to share one shuffle of the texts.
    placed = known.select("doc_id", "text", F.inline(places)).where("at is not null")
    order = Window.partitionBy("at").orderBy("lent", "doc_id", F.xxhash64("text"))
    return placed.select("at", "lent", "doc_id", "text", F.row_number().over(order).alias("nth"), F.lead("text").over(order).alias("next_text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited text has its last quarter (rounded down) replaced by as many first characters of the next
    document by id, or all it has; the last document is followed by the first. One row per row of ``docs``
    (``doc_id``, ``text``; other columns are ignored): ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text
    and to the next document, 0 to 1). A NULL text counts as empty; NULL ids come first; rows with equal
    ids follow each other in a fixed order.
    """
    rows = _with_next(docs)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    rows = rows.withColumn("edited", edited)
    versions = F.inline(F.array(F.struct(F.lit(0).alias("version"), F.col("text").alias("words")),
                                F.struct(F.lit(1).alias("version"), F.col("edited").alias("words"))))
    prints = fingerprints(rows.select("at", "nth", versions), ["at", "nth", "version"], "words")
    of = lambda v: F.max(F.when(F.col("version") == v, F.col("fingerprint")))
    prints = prints.groupBy("at", "nth").agg(of(0).alias("own"), of(1).alias("changed"))
    none = F.array().cast("array<struct<slot:int,hash:bigint>>")
    known = rows.select("at", "nth", "lent", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    known = known.join(prints, ["at", "nth"], "left").withColumn("own", F.coalesce("own", none)).withColumn("changed", F.coalesce("changed", none))
    following = F.lead("own").over(Window.partitionBy("at").orderBy("nth"))
    return known.withColumn("following", following).where("not lent").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprint_documents(read(spark, folder, "documents"))
