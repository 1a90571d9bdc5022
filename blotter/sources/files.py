"""File sources and sinks: delivered CSV, Parquet tables, result CSV folders and the metrics JSON."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import FEED_TEXT_SCHEMA, METRICS_DOCUMENT_SCHEMA

# Options that keep text exactly as written: doubled quotes inside quoted
# fields, embedded newlines, and leading or trailing spaces untouched.
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def filesystem(spark: SparkSession, path: str):
    """The Hadoop-compatible filesystem of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible filesystem."""
    fs, p = filesystem(spark, path)
    return fs.exists(p)


def read_feed_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Delivered CSV files as 35 text columns bound by position, plus provenance.

    Every column is declared as text, so nothing is inferred or coerced; empty
    fields stay empty text.  ``source_file`` is the file name and
    ``source_line`` the record's number in the file (the header is line 1).
    A multi-line file is read by one task.  Pass ``multi_line=False`` for files
    known to hold no embedded newlines; they are then split across tasks.

    Numbers come from the records counted in each split: a first look at the
    files returns one row per split, and no delivered line is moved or sorted.
    """
    df = (
        spark.read.options(**_CSV_TEXT_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", "true")
        .schema(FEED_TEXT_SCHEMA)
        .csv(path)
    )
    # The CSV parser reports an unquoted empty field as NULL; the delivered form is empty text.
    df = df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FEED_TEXT_SCHEMA.names],
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = df.groupBy("source_file", "_split").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("source_file").orderBy("_split")) - F.col("_n")
    splits = splits.select(F.col("source_file").alias("_file"), F.col("_split").alias("_at"), (earlier - F.col("_first") + 2).alias("_offset"))
    # One row for each split of the files, which is far less than the lines that would be moved otherwise.
    numbered = df.join(F.broadcast(splits), (F.col("source_file") == F.col("_file")) & (F.col("_split") == F.col("_at")))
    return numbered.select(*FEED_TEXT_SCHEMA.names, "source_file", (F.col("_seq") + F.col("_offset")).alias("source_line"))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (name, size, modification time)."""
    entries = []
    for path in paths:
        fs, p = filesystem(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:24]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a folder with Snappy Parquet, optionally one sub-folder per partition value."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_result_csv(df: DataFrame, path: str) -> None:
    """Replace a folder with exactly one headed CSV file.  For small results only."""
    df.coalesce(1).write.mode("overwrite").options(**_CSV_TEXT_OPTIONS).csv(path)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All CSV files of a result folder with a declared schema; a missing folder is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.options(**_CSV_TEXT_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def write_metrics(document: DataFrame, path: str) -> None:
    """Write the one-row metrics document as a single JSON file, replacing the old one."""
    document.coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics document; a missing document reads as no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], METRICS_DOCUMENT_SCHEMA)
    return spark.read.schema(METRICS_DOCUMENT_SCHEMA).json(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input Parquet tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
