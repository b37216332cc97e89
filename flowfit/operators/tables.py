"""General table operators: top rows per group and positioned sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows holding their group's largest ``value``, every tied row kept.

    The maximum is an aggregate (combined map-side) joined back on the group,
    so no task has to sort a whole group, however large.
    """
    best = df.groupBy(*group).agg(F.max(value).alias("_best"))
    return (df.join(best, list(group))
            .where(F.col(value) == F.col("_best")).select(*df.columns))


def sort_with_position(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending on ``keys`` and number the rows from 1 (``position``).

    A global sort is range-partitioned over all tasks.  Each row's position is
    its index inside its sorted partition plus the number of rows in earlier
    partitions; the per-partition counts form a table with one row per
    partition, so no window ever sees the whole table.  The sorted table is
    checkpointed first so that both passes see the same partitions.
    """
    from flowfit.session import work_dir

    work_dir(df.sparkSession)
    sorted_df = (df.orderBy(*keys)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .select((F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx") + F.lit(1)).cast("long").alias("position"),
                    *df.columns))
