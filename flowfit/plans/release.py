"""Named queries for reading releases and staging and publishing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowfit.functions.scalars import measure_component, measure_year, recode
from flowfit.operators.reshape import tidy_components as tidy
from flowfit.plans.profiles import WIDE_SOURCE
from flowfit.session import job_dir
from flowfit.sources.csv import (INT_COLUMNS, TEXT_COLUMNS, csv_fields, read_published_csv,
                                 release_csv_documents, scan_csv as scan_release_csv, sink_csv as write_csv)
from flowfit.sources.staging import read_staged, stage_distinct, stage_table as write_staged
from flowfit.sources.tables import components, components_wide, od_history, release_files
from flowfit.sources.zipped import scan_zipped_csv as scan_release_zips, zip_csv_documents

# Sex codes as they appear in the CSV text: 1 is female, 2 is male.
SEX_CODES = {"1": "female", "2": "male"}

# Columns of the mid-2022 CSV release and of the zipped 2019 and 2020
# releases, in their published order.
MEASURES = ("population", "births", "deaths", "internal_in", "internal_out", "internal_net",
            "international_in", "international_out")
CSV_COLUMNS = ("ladcode21", "ladname21", "country", "sex", "age", *[f"{m}_2022" for m in MEASURES])
ZIP_COLUMNS = ("ladcode21", "ladname21", "country", "sex", "age",
               *[f"{m}_2019" for m in MEASURES], *[f"{m}_2020" for m in MEASURES])


def tidy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide mid-2021 release as long rows."""
    return tidy(components_wide(spark, data_dir), WIDE_SOURCE)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_release_csv(release_files(spark, data_dir), CSV_COLUMNS)


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_release_zips(release_files(spark, data_dir), ZIP_COLUMNS)


def release_long(files: DataFrame) -> DataFrame:
    """Every CSV release (plain, or members of zip archives) as long rows:
    one per data line and measure, nulls kept, ``source`` the file name (plus
    '/' and the member name for archive members)."""
    plain = release_csv_documents(files).withColumn("source", F.col("file_name"))
    zipped = (zip_csv_documents(files)
              .withColumn("source", F.concat_ws("/", "file_name", "member_name"))
              .drop("member_name"))
    docs = plain.unionByName(zipped)
    rows = csv_fields(docs, ["file_id", "source"])
    ids = list(TEXT_COLUMNS) + list(INT_COLUMNS)
    measures = F.map_filter("fields", lambda k, v: ~k.isin(*ids))
    long = rows.select("source", "fields", F.explode(measures).alias("_measure", "_value"))
    f = F.col("fields")
    return long.select(
        f["ladcode21"].alias("zone"), f["ladname21"].alias("zone_name"), f["country"].alias("country"),
        f["age"].try_cast("int").alias("age"), recode(F.trim(f["sex"]), SEX_CODES).alias("sex"),
        measure_year("_measure").alias("year"), measure_component("_measure").alias("component"),
        F.col("_value").try_cast("double").alias("value"), "source")


LONG_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("zone_name", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("component", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType())])


def prepare_release_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every release file, tidy it to long rows and stage them
    partitioned by year; returns the staged table."""
    path = job_dir(spark, "prepare_release_components", data_dir) + "/components"
    write_staged(release_long(release_files(spark, data_dir)), path, ["year"])
    return read_staged(spark, path, LONG_SCHEMA)


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the long components table by year and scan 2023 back."""
    comp = components(spark, data_dir)
    path = job_dir(spark, "stage_table", data_dir) + "/components"
    write_staged(comp, path, ["year"])
    return read_staged(spark, path, comp.schema).where(F.col("year") == 2023)


def stage_od_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the distinct history rows partitioned by year."""
    od = od_history(spark, data_dir)
    path = job_dir(spark, "stage_od_history", data_dir) + "/od_history"
    stage_distinct(od, path, ["year"])
    return read_staged(spark, path, od.schema)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 2022 history rows as CSV and read them back typed."""
    rows = od_history(spark, data_dir).where(F.col("year") == 2022).select(
        "origin", "destination", "age", "sex", "value", "year")
    path = job_dir(spark, "sink_csv", data_dir) + "/flows_csv"
    write_csv(rows, path)
    return read_published_csv(spark, path, rows.schema)
