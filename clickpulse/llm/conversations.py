"""Chat formatting: collapse cumulative snapshots of a conversation, then render the rest.

Chat logs often store a conversation again after every turn, so most logged conversations
are prefixes of longer ones. Each turn gets a hash of all turns up to it; a conversation
whose last hash occurs inside a longer one is dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.staging import read_table, saved

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _turn_hash(position: str, seed: int) -> Column:
    # Null and empty differ; the separate columns keep role and text apart.
    return F.xxhash64(F.lit(seed), position, F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and hash every prefix.

    Adds ``position`` (1, 2, ... in order of ``turn``, ties by role and text), ``turns`` (the
    conversation's length) and ``prefix_a``, ``prefix_b``: the running XOR of two hashes of
    position, role and text, which is equal exactly for equal prefixes but for 128-bit
    collisions.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    return (
        turns.select("conv_id", "turn", "role", "text")
        .withColumn("position", F.row_number().over(order))
        .withColumn("hash_a", _turn_hash("position", 1))
        .withColumn("hash_b", _turn_hash("position", 2))
        .withColumn("prefix_a", F.bit_xor("hash_a").over(running))
        .withColumn("prefix_b", F.bit_xor("hash_b").over(running))
        .withColumn("turns", F.count(F.lit(1)).over(whole))
        .drop("hash_a", "hash_b")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no prefix of a longer one.

    Of several equal conversations the one with the smallest id stays. Turns with a null
    ``conv_id`` belong to no conversation and are left out; repeated rows of a turn count as
    turns of their own.
    """
    hashed = saved(
        prefix_hashes(turns.where(F.col("conv_id").isNotNull())).select("conv_id", "position", "turns", "prefix_a", "prefix_b")
    )
    key = ["position", "prefix_a", "prefix_b"]
    last = hashed.where("position = turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inner = hashed.where("position < turns").select(*key).distinct()
    return last.join(inner, key, "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns`` and the rendered ``text``.

    Each turn is written as start mark, role, line break, text, end mark and line break. A
    null role is written as ``user`` and a null text as empty.
    """
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    turn = F.concat(
        F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(f"{TURN_END}\n")
    )
    # Sorted as the prefixes were: by turn, then role and text.
    parts = F.array_sort(F.collect_list(F.struct("turn", "role", "text", turn.alias("rendered"))))
    return kept.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id", F.size("parts").cast("bigint").alias("n_turns"), F.array_join("parts.rendered", "").alias("text")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maximal conversations of ``conversations`` in chat format."""
    return render_conversations(read_table(spark, data_dir, "conversations"))
