"""Formatting preference pairs: one prompt and two completions with their loss masks.

A pair holds a chosen and a rejected conversation. What both begin with is the prompt, rendered once;
the rest of each is its completion, cut into segments of which only the assistant's turns bear loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def rendered(turn: Column) -> Column:
    """A turn as text: its role, its content and an end mark. A missing role counts as ``user``."""
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def common_turns(a: Column | str, b: Column | str) -> Column:
    """How many turns two conversations begin with in common."""
    same = F.zip_with(a, b, lambda x, y: (x["role"].eqNullSafe(y["role"])) & (x["text"].eqNullSafe(y["text"])) & x.isNotNull() & y.isNotNull())
    different = F.array_position(same, False)
    return F.when(different > 0, different - 1).otherwise(F.size(same)).cast("int")


def segments(turns: Column) -> Column:
    """Each turn as text with ``learn``, whether its tokens bear loss."""
    return F.transform(turns, lambda t: F.struct(rendered(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Format pairs of conversations (``chosen``, ``rejected``: arrays of ``role`` and ``text``).

    Adds nothing to a row but replaces both conversations: ``prompt`` (text of the common turns),
    ``prompt_turns``, and ``chosen`` and ``rejected`` as arrays of segments (``text``, ``learn``). A NULL
    conversation counts as one without turns, and NULL turns are left out. ``usable`` is false where either
    completion has nothing to learn, as in two equal conversations. Other columns stay.
    """
    turns = lambda c: F.filter(F.coalesce(c, F.array().cast(dict(pairs.dtypes)[c])), lambda t: t.isNotNull())
    keep = [c for c in pairs.columns if c not in ("chosen", "rejected", "prompt", "prompt_turns", "usable")]
    both = pairs.select(*[F.col(f"`{c}`") for c in keep], turns("chosen").alias("chosen"), turns("rejected").alias("rejected"))
    both = both.withColumn("prompt_turns", common_turns("chosen", "rejected"))
    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("prompt_turns")), rendered), "")
    rest = lambda c: segments(F.slice(c, F.col("prompt_turns") + 1, F.size(c)))
    learns = lambda c: F.exists(c, lambda s: s["learn"])
    done = both.select(*[F.col(f"`{c}`") for c in keep], prompt.alias("prompt"), "prompt_turns",
                       rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return done.withColumn("usable", learns("chosen") & learns("rejected"))
