"""CSV release files held as table rows, and CSV publishing.

Release files arrive as rows of a table (name plus the file's bytes), not as
paths, so Spark's file reader cannot scan them directly.  The text is split
into lines and each line parsed by ``from_csv`` (quotes, inner commas) in the
JVM; every document's header row names its own columns, so files of different
vintages can be read together and united by name.  No Python runs per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text, integer and measure columns of the published releases.
TEXT_COLUMNS = ("ladcode21", "ladname21", "geography", "country")
INT_COLUMNS = ("sex", "age")
NULL_TOKENS = ("NA", "")


def _max_fields(header: DataFrame) -> int:
    """Widest header, which sizes the parse schema.  One small aggregate."""
    n = header.agg(F.max(F.size(F.split(F.col("_line"), ",")))).first()[0]
    return int(n or 1)


def csv_fields(docs: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per data line of every CSV document, as a map from the
    document's header names to the line's fields (null for NA or empty).

    ``docs`` has one row per document: ``keys`` identify it and ``text`` is
    its content.  Lines may end in LF or CRLF; a byte-order mark is dropped.
    """
    keys = list(keys)
    split = docs.select(*keys, F.split(F.regexp_replace(F.col(text), "^\\uFEFF", ""), "\r?\n").alias("_all"))
    width = _max_fields(split.select(F.col("_all")[0].alias("_line")))
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    options = {"nullValue": "\u0000", "emptyValue": "", "escape": '"'}

    def fields(col):
        parsed = F.from_csv(col, schema, options)
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    # Every line carries its document's header along, so nothing has to be joined.
    joined = (split.where(F.length(F.col("_all")[0]) > 0)
              .select(*keys, fields(F.col("_all")[0]).alias("_names"), F.posexplode("_all").alias("_pos", "_line"))
              .where((F.col("_pos") > 0) & (F.length("_line") > 0))
              .select(*keys, "_names", "_pos", fields(F.col("_line")).alias("_vals")))
    size = F.size(F.filter("_names", lambda x: x.isNotNull()))
    cleaned = F.transform(F.slice("_vals", 1, size),
                          lambda v: F.when(v.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(v))
    return joined.select(*keys, F.col("_pos").alias("line"),
                         F.map_from_arrays(F.slice("_names", 1, size), cleaned).alias("fields"))


def typed_column(name: str) -> T.DataType:
    if name in TEXT_COLUMNS:
        return T.StringType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


def fields_to_columns(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Wide typed columns from the field maps; a column absent from a
    document's header is null."""
    out = [F.col(k) for k in keys]
    for c in columns:
        t = typed_column(c)
        v = F.col("fields")[c]
        out.append((v if isinstance(t, T.StringType) else v.try_cast(t)).alias(c))
    return rows.select(*out)


def header_columns(rows: DataFrame) -> list[str]:
    """Column names found in the documents' headers, identifiers first and
    measures in order of first appearance.  Collects only the names."""
    names = (rows.select(F.explode(F.map_keys("fields")).alias("n")).distinct()
             .agg(F.collect_list("n")).first()[0]) or []
    ids = [c for c in (*TEXT_COLUMNS, *INT_COLUMNS) if c in names]
    rest = sorted(c for c in names if c not in ids)
    return ids + rest


def release_csv_documents(files: DataFrame) -> DataFrame:
    """The ``.csv`` rows of a release-files table as (file_id, file_name, text)."""
    return (files.where(F.lower(F.col("file_name")).endswith(".csv"))
            .select("file_id", "file_name", F.decode(F.col("content"), "UTF-8").alias("text")))


def scan_csv(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed rows of every ``.csv`` release file, with its ``file_name``."""
    rows = csv_fields(release_csv_documents(files), ["file_id", "file_name"])
    columns = header_columns(rows) if columns is None else columns
    return fields_to_columns(rows, ["file_name"], columns)


def sink_csv(df: DataFrame, path: str) -> None:
    """Publish rows as CSV files with a header, NA for nulls (a rerun
    replaces the files)."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", "NA")
     .option("escape", '"').csv(path))


def read_published_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``sink_csv`` back with their types restored."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", "NA")
            .option("escape", '"').csv(path))
