"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowfit.session import work_dir

LETTERS_AT_ONCE = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from
    there, so later steps survive lost executors and recompute nothing."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``saved``, for tables that are made from each other in a loop:
    Spark sizes up a table that it reads from files anew, while estimates for
    a checkpoint multiply with every join."""
    path = f"{work_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts whose column ``text`` has about LETTERS_AT_ONCE
    letters in all, or one row if that is longer."""
    letters = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(letters, dtype=np.int64) // LETTERS_AT_ONCE
    first = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(first, [*first[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, even where
    ``body`` uses it inside another lambda."""
    return F.transform(F.array(value), body)[0]


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: the fold of a row."""
    return F.crc32(F.col(id_col).cast("string")) % F.lit(modulus)


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``max_rows`` labelled
    documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``target``; null ids and labels are
    ignored and of repeated ids the largest label counts.  The chosen ids are
    at most ``max_rows`` short rows, so broadcasting them is bounded.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull())
              .groupBy("doc_id").agg(F.max(target).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"))
