"""Inventories of real folders: the files a folder holds and the partitions of a store.

Files are listed by reading the folder as binary files while selecting only their path,
length and modification time; the content column is pruned, so no file is opened.
Names starting with ``_`` or ``.`` are skipped, as every reader skips them, and so are
empty files. A missing folder is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sinks.store import committed_store
from feedgate.spec import CDR_SPEC, FeedSpec


def folder_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """path, length and modification_time of every file under ``root``."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(root).select("path", "length", "modificationTime").withColumnRenamed(
        "modificationTime", "modification_time")


def store_partition_inventory(spark: SparkSession, root: str, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Per (source, part_day) of a store: distinct partition keys, files, rows and loads.

    Rows are counted per file first (one row per file crosses the shuffle), then per
    partition.
    """
    store = committed_store(spark, root, spec, missing_ok=False).select(
        "source", "part_day", "load_id", "part_key", F.col("_metadata.file_path").alias("file_path"))
    per_key = store.groupBy("source", "part_day", "part_key").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = store.groupBy("source", "part_day", "file_path", "load_id").agg(F.count(F.lit(1)).alias("_rows"))
    keys = per_key.groupBy("source", "part_day").agg(F.count(F.lit(1)).alias("n_part_keys"))
    files = per_file.groupBy("source", "part_day").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("_rows").alias("n_rows"),
        F.count_distinct("load_id").alias("n_loads"))
    return keys.join(files, ["source", "part_day"]).select(
        "source", "part_day", "n_part_keys", "n_files", F.col("n_rows").cast("bigint").alias("n_rows"), "n_loads")
