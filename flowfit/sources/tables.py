"""Loading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
# Zones, ages and years repeat so often that Parquet keeps a row of flows or
# totals in about 3 bytes. Spark's usual 128 MB a task would be 40 million rows,
# whose aggregation takes gigabytes of memory or spills.
SPLIT_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections applied later
    are pushed into the scan by Catalyst."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_splits(spark: SparkSession, most: int = SPLIT_BYTES) -> None:
    """Let the session's tasks scan at most ``most`` bytes of files each; a
    smaller limit of the session's own stays."""
    now = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(SPLIT_CONF))
    if now > most:
        spark.conf.set(SPLIT_CONF, str(most))


def od_history(spark: SparkSession, folder: str) -> DataFrame:
    small_splits(spark)
    return read_table(spark, folder, "od_history")


def components(spark: SparkSession, folder: str) -> DataFrame:
    small_splits(spark)
    return read_table(spark, folder, "components")


def components_wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "components_wide")


def release_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "release_files")
