"""Mixing sources to target weights without a global shuffle.

Each source's documents are dealt by hash into blocks.  A source's target
says how many passes over its blocks the mix takes, and the last pass stops
at the block, and inside it at the document, where the target is reached.  A
splitting tree then deals the block copies to output shards: at every fork a
multivariate hypergeometric draw decides how many blocks of each source go
left, which is how a uniformly random global order would fall.  Every shard
gets its own, disjoint blocks and is shuffled by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowfit.llm.common import saved
from flowfit.operators.tables import sort_with_position

MAX_PASSES = 3
SOURCES_AT_ONCE = 10_000
BLOCK_DOCS = 64
MIN_BUCKETS = 1024
MIN_SHARDS = 64
SHARD_BYTES = 256 << 20


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator, first: int = 0):
    """Yield (shard, blocks of each source): ``quotas`` split exactly over
    ``shards`` shards of equal size (up to one block)."""
    if shards == 1:
        yield first, quotas
        return
    left = shards // 2
    share = int(quotas.sum()) * left // shards
    drawn = rng.multivariate_hypergeometric(quotas, share, method="marginals")
    yield from split_quotas(drawn, left, rng, first)
    yield from split_quotas(quotas - drawn, shards - left, rng, first + left)


def source_targets(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights``, repeating, and
    share the size of all; a target stops at MAX_PASSES times its source's
    size and the excess is shared anew by weight among the others.
    """
    ranked = sort_with_position(sources.withColumn("missing", F.col("source").isNull()), ["missing", "source"])
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    ranked = saved(ranked.withColumn("weight", weight).withColumn("most", MAX_PASSES * F.col("source_size")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, free = -1.0, None
    while True:
        capped = F.col("weight") * level >= F.col("most")
        most, rest, n = ranked.agg(
            F.coalesce(F.sum(F.when(capped, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)), F.count_if(~capped)).first()
        if n == free or not n:
            break
        level, free = (total - most) / rest, n
    return ranked.select("source", "source_size", "position",
                         F.least(F.col("weight") * level, F.col("most")).cast("double").alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shards: int | None = None,
             bucket_docs: int = 1 << 17, seed: int = 0) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``, ``source``): doc_id,
    size in words, source_size, target of its source in words, taken (words
    that the mix takes from it, repeats counted) and shards, an array with
    the output shard of each copy.

    Null and empty texts have size 0 and take nothing from the target.  A null
    source is a source of its own.  The plan depends on the rows, ``seed``
    and the settings alone, not on partitions; rows that repeat a ``doc_id``
    are planned alike.  A task writes one shard, so by default there are as
    many as keep each at about SHARD_BYTES of text, and at least MIN_SHARDS.

    Documents are dealt into as many buckets as keep about ``bucket_docs`` of
    them in each, since a task orders those of one block in memory.
    """
    return _plan_by_source(docs, weights, shards, bucket_docs, seed)[0].drop("source")


def _plan_by_source(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), shards: int | None = None,
                    bucket_docs: int = 1 << 17, seed: int = 0) -> tuple[DataFrame, int]:
    """``mix_plan`` with the ``source`` of every row, and the number of shards."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = saved(docs.select("doc_id", "source", words.cast("long").alias("size"),
                             F.xxhash64(F.lit(seed), "doc_id").alias("deal"), F.octet_length("text").alias("bytes")))
    count, volume = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    rows = rows.drop("bytes")
    shards = shards or max(MIN_SHARDS, -(-volume // SHARD_BYTES))
    blocks = max(MIN_BUCKETS, count // bucket_docs)
    rows = rows.withColumn("bucket", F.pmod("deal", F.lit(blocks)).cast("int"))
    of_source = F.sum("docs").over(Window.partitionBy("source"))
    of_source_blocks = F.greatest(F.least(F.lit(MIN_BUCKETS), F.ceil(of_source / BLOCK_DOCS)),
                                  F.ceil(of_source / bucket_docs))
    buckets = saved(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
                    .withColumn("block", F.pmod("bucket", F.least(F.lit(blocks), of_source_blocks).cast("int"))))
    dealt = buckets.groupBy("source", "block").agg(F.sum("words").alias("words"))
    targets = source_targets(dealt.groupBy("source").agg(F.sum("words").alias("source_size")), weights)

    order = Window.partitionBy("position").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    last = F.col("target") - F.col("passes") * F.col("source_size")
    planned = saved(
        dealt.join(targets, dealt["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("passes", passes.cast("int"))
        .withColumn("room", last - F.sum("words").over(order) + F.col("words"))
        .withColumn("copies", F.col("passes") + (F.col("room") > 0).cast("int")))

    copies = (planned.where(F.col("copies") > 0)
              .select("position", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
              .withColumn("turn", F.row_number().over(Window.partitionBy("position").orderBy(
                  F.xxhash64(F.lit(seed + 1), "block", "copy"), "block", "copy"))))
    quotas = copies.groupBy("position").agg(F.count(F.lit(1)).alias("quota"))

    def deal(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        rng = np.random.default_rng([seed, int(pdf["position"].iloc[0])])
        runs = list(split_quotas(pdf["quota"].to_numpy(np.int64), shards, rng))
        dealt = pd.DataFrame({"position": np.concatenate([np.repeat(pdf["position"], q) for _, q in runs]),
                              "shard": np.repeat([shard for shard, _ in runs], [q.sum() for _, q in runs])})
        dealt["turn"] = dealt.groupby("position").cumcount() + 1
        return dealt[["position", "turn", "shard"]]

    placed = (quotas.groupBy(F.floor(F.col("position") / SOURCES_AT_ONCE).alias("part"))
              .applyInPandas(deal, "position long, turn int, shard int"))
    where = (copies.join(placed, ["position", "turn"]).groupBy("position", "block")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda c: c["shard"])
                  .alias("shards")))
    plan = planned.join(where, ["position", "block"], "left").select(
        F.col("source").alias("plan_source"), "block", "source_size", "target", "passes", "room",
        ((F.col("room") > 0) & (F.col("room") < F.col("words"))).alias("cut"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
    plan = saved(buckets.select("source", "bucket", F.col("block").alias("own"))
                 .join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("own") == F.col("block")))
                 .select("plan_source", F.col("bucket").alias("plan_bucket"), "block", "source_size", "target",
                         "passes", "room", "cut", "shards"))
    placed_rows = (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))
                             & (F.col("bucket") == F.col("plan_bucket")))
                   .drop("plan_source", "plan_bucket", "bucket"))

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        """Largest first, take every document that still fits the block's room."""
        pdf = pdf.sort_values(["size", "deal"], ascending=[False, True])
        room, taken = float(pdf["room"].iloc[0]), []
        for size in pdf["size"].tolist():
            taken.append(size <= room)
            room -= size * taken[-1]
        pdf["shards"] = [s if t else s[:n] for s, t, n in zip(pdf["shards"], taken, pdf["passes"])]
        return pdf

    whole, cut = placed_rows.where(~F.col("cut")), placed_rows.where("cut")
    cut = cut.groupBy("source", "block").applyInPandas(fill, cut.schema)
    return whole.unionByName(cut).select(
        "doc_id", "source", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"),
        "shards"), shards


def mixed_documents(docs: DataFrame, shards: int | None = None, seed: int = 0, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, one for each copy taken, with
    columns ``mix_shard`` and ``mix_order`` added (replacing any of these
    names).  Shards are shuffled in themselves and lie together.  Rows with the
    same ``doc_id``, or none, follow one plan in each source."""
    plan, shards = _plan_by_source(docs, shards=shards, seed=seed, **settings)
    plan = (plan.dropDuplicates(["doc_id", "source"])
            .select(F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"),
                    F.posexplode("shards").alias("mix_copy", "mix_shard")))
    rows = docs.drop("mix_shard", "mix_order", "mix_copy", "mix_id", "mix_source")
    return (rows.join(plan, rows["doc_id"].eqNullSafe(plan["mix_id"]) & rows["source"].eqNullSafe(plan["mix_source"]))
            .withColumn("mix_order", F.xxhash64(F.lit(seed + 2), "mix_id", "mix_copy"))
            .drop("mix_id", "mix_source", "mix_copy")
            .repartitionByRange(shards, "mix_shard", "mix_order").sortWithinPartitions("mix_shard", "mix_order"))
