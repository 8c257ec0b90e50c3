"""Logged chats as training text, each conversation once and in its longest form.

Chat logs hold a snapshot after every turn, so most logged conversations are the beginning of a
longer one. A rolling hash over the turns finds them: a conversation whose last hash is an
earlier hash of another one adds nothing and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.graph import stored

#: Turn numbers that are handled together; a longer conversation is shared among tasks, and rendered in parts.
PART_TURNS = 500
_HASHES = ("first_hash", "second_hash")


def _numbered(turns: DataFrame, part_turns: int) -> DataFrame:
    """``turns`` with whole turn numbers, a null one as -1, and the part of the conversation that each belongs to."""
    rows = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "role", "text")
    return rows.withColumn("part", F.floor(F.col("turn") / part_turns))


def prefix_hashes(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """conv_id, turn and part of each of ``turns`` (conv_id, turn, role, text), with two 64-bit hashes of all turns up to it.

    Equal rows count once. Different rows of one turn number belong together. A null turn number comes
    first, as -1; a null role or text differs from an empty one.
    """
    marks = [F.struct(F.col("role").isNull(), F.col("text").isNull(), F.lit(salt)) for salt in (1, 2)]
    # The hashes stand for the texts from here on, which are not shuffled.
    rows = _numbered(turns, part_turns).select(
        "conv_id", "turn", "part", *(F.xxhash64(mark, "turn", "role", "text").alias(h) for h, mark in zip(_HASHES, marks))).distinct()
    # Rolling within a part first, then on from all parts before it.
    parts = rows.groupBy("conv_id", "part").agg(*(F.bit_xor(h).alias(h) for h in _HASHES))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before")
                                              for h in _HASHES))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    rolled = rows.withColumns({h: F.bit_xor(h).over(so_far) for h in _HASHES}).join(
        parts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
    return rolled.select("conv_id", "turn", "part",
                         *(F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in _HASHES))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no other one continues; of equal ones, the smallest conv_id."""
    last = hashed.groupBy("conv_id").agg(
        F.count_distinct("turn").alias("n_turns"), F.max(F.struct("turn", *_HASHES)).alias("last"))
    last = last.select("conv_id", "n_turns", F.col("last.turn").alias("end"), *(F.col(f"last.{h}").alias(h) for h in _HASHES))
    whole = last.groupBy(*_HASHES).agg(F.min(F.struct("conv_id", "n_turns", "end")).alias("kept"))
    # A hash that is not its conversation's last is followed by more turns. Many chats open alike: each hash once.
    ends = last.select(F.col("conv_id").alias("_conv"), "end")
    followed = (hashed.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("turn") < F.col("end")))
                .select(*_HASHES).distinct())
    return whole.join(followed, list(_HASHES), "left_anti").select("kept.conv_id", "kept.n_turns")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between markers, with its role on the first line."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"),
                    F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The maximal conversations of ``turns`` as text: conv_id, part, n_turns, text.

    ``part`` counts from 0; only a conversation of many turns has several, so that no row grows
    without bound. ``n_turns`` is that of the whole conversation. An empty table gives no rows.
    """
    # Several steps read the hashes, so they are stored.
    kept = maximal_conversations(stored(prefix_hashes(turns, part_turns), "turn-hashes")).withColumnRenamed("conv_id", "_conv")
    chosen = _numbered(turns, part_turns).join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")))
    said = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    lines = F.transform(said, lambda t: render_turn(t["role"], t["text"]))
    parts = chosen.groupBy("conv_id", "part", "n_turns").agg(F.concat_ws("", lines).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("part")
    return parts.select("conv_id", (F.row_number().over(in_order) - 1).alias("part"), "n_turns", "text")
