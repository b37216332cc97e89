"""CSV members of zip archives held as table rows.

Archives are spread over tasks by Spark; a Python worker only inflates each
archive (``mapInPandas``) and hands the member texts back, and the CSV
parsing itself runs in the JVM (``flowfit.sources.csv``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.sources import zip_members
from flowfit.sources.csv import csv_fields, fields_to_columns, header_columns

cloudpickle.register_pickle_by_value(zip_members)

MEMBER_SCHEMA = "file_id long, file_name string, member_name string, text string"


def zip_csv_documents(files: DataFrame) -> DataFrame:
    """One row per ``.csv`` member of every ``.zip`` row: (file_id,
    file_name, member_name, text).  Members that merely contain 'csv'
    elsewhere in their name, and README files, are skipped."""
    archives = (files.where(F.lower(F.col("file_name")).endswith(".zip"))
                .select(F.col("file_id").cast("long").alias("file_id"), "file_name", "content"))
    return archives.mapInPandas(zip_members.csv_members, MEMBER_SCHEMA)


def scan_zipped_csv(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed rows of every CSV member of every zip archive, united by column
    name (a measure absent from a member is null), with the archive's
    ``file_name`` and the member's full name."""
    keys = ["file_id", "file_name", "member_name"]
    rows = csv_fields(zip_csv_documents(files), keys)
    columns = header_columns(rows) if columns is None else columns
    return fields_to_columns(rows, ["file_name", "member_name"], columns)
