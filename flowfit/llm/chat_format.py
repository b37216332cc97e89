"""Rendering logged conversations, each once and in full.

Chat services log a conversation again after every turn, so most logs are
beginnings of longer ones.  A rolling hash over the turns names every
beginning of every conversation; a conversation whose own hash is among the
beginnings of a longer one is dropped by an anti-join, before any text is
gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowfit.llm.common import saved

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (their number) and ``logged`` (how many logs are
    identical) of every conversation that no longer one begins with; of
    identical ones the smallest ``conv_id`` stands for all."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "hash")
    said = turns.select("conv_id", "turn", "role", "hash").distinct().withColumn("k", F.row_number().over(by_turn))
    # Each turn's hash holds its place, so the exclusive or of the turns so far names their sequence.
    rolling = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "k", "role", "hash")).over(by_turn)
    prefixes = saved(said.select("conv_id", "k", rolling(1).alias("a"), rolling(2).alias("b"),
                                 F.lead("k").over(by_turn).isNull().alias("whole")))
    whole = (prefixes.where("whole").groupBy("k", "a", "b")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("logged")))
    begun = prefixes.where(~F.col("whole")).select("k", "a", "b").distinct()
    return whole.join(begun, ["k", "a", "b"], "left_anti").select("conv_id", F.col("k").alias("turns"), "logged")


def rendered_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turns``, ``logged`` and the rendered ``text`` of every
    maximal conversation of ``conversations`` (``conv_id``, ``turn``,
    ``role``, ``text``).

    Turns are in order of ``turn``, nulls last; turns with one number are
    ordered by role and text.  Rows repeated exactly count once.  A null role
    is ``unknown`` and a null text empty; rows without ``conv_id`` belong to
    no conversation and are left out.  A space breaks up turn markers inside a
    text or role, so that neither can pose as a turn.
    """
    plain = lambda column, missing: F.replace(F.coalesce(column, F.lit(missing)), F.lit("<|"), F.lit("< |"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", plain("role", "unknown").alias("role"), plain("text", "").alias("text"))
    turns = turns.withColumn("hash", F.xxhash64("text"))
    chosen = maximal_conversations(turns)
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "hash", "text")
    line = lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END + "\n"))
    texts = (turns.join(chosen.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_set(turn)), line), "").alias("text")))
    return chosen.join(texts, "conv_id")
