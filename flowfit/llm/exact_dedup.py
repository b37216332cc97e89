"""Exact de-duplication with the frequent texts handled apart.

A text that fills a large part of the corpus would send all its rows to one
task of an ordinary shuffle.  A Misra-Gries pass finds every digest above a
given share of the rows; one exact aggregate over those few digests verifies
them and picks the row that stays, and a broadcast of the winners settles
their copies inside the map tasks.  All other digests are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import saved


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group.

    Texts are equal when identical byte for byte; null counts as empty.  The
    row with the largest ``doc_id`` stays (a null id loses to any other); if
    that id is repeated in the group, exactly one of its rows stays.  Returns
    doc_id, keep_id, group_size, kept, text_sha256.  An empty table gives an
    empty result; other columns are ignored.

    ``support`` is the share of rows from which a text counts as frequent; at
    most ``1 / support`` digests are found, which bounds the broadcast.
    """
    rows = saved(docs.select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        F.monotonically_increasing_id().alias("row")))
    group = (F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))

    candidates = (rows.stat.freqItems(["digest"], support)
                  .select(F.explode("digest_freqItems").alias("digest")))
    winners = saved(rows.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*group))
    frequent = rows.join(F.broadcast(winners), "digest")

    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    ordinary = others.join(others.groupBy("digest").agg(*group), "digest")
    return frequent.unionByName(ordinary).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"))
