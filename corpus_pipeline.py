"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps with their columns unchanged; the last returns the mix, one row for
each copy taken, with its output shard and place.  ``run`` writes every
stage's result as Parquet in the cluster's shared folder and reads it again
for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowfit.llm import decontamination, exact_dedup, mixing, preference_ranking, simhash
from flowfit.llm.common import id_remainder, saved
from flowfit.llm.queries import QUALITY_FOLD
from flowfit.session import discard, work_dir
from flowfit.sources.tables import read_table

BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not among the rejected ones; rows without
    an id can't be rejected by it and stay.  Up to BROADCAST_IDS ids go to the
    documents, so that no text is shuffled."""
    ids = saved(rejected.select("doc_id").where("doc_id is not null").distinct())
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    modulus, remainder = QUALITY_FOLD
    labels = read_table(spark, data_dir, "labels").where(id_remainder("doc_id", modulus) != remainder)
    return _without(docs, preference_ranking.quality_scores(docs, labels).where("predicted = 0"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of identical documents, also of rows that repeat an id; only
    rows without an id, which nothing tells apart, all stay."""
    lost = saved(exact_dedup.exact_duplicates(docs).where("not kept and doc_id is not null"))
    repeated = lost.where("doc_id = keep_id").select("doc_id").distinct()
    kept = _without(docs, lost.where("doc_id != keep_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    return _without(docs, simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
                    .where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that restate a benchmark question."""
    return _without(docs, decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing to target weights", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``.  A stage's result is
    deleted once the next one is written."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            discard(spark, f"{folder}/{number - 1}")
    return docs
