"""The existing store in its legacy two-level layout, as a table of rows with paths.

Each stored row carries ``file_path`` =
``<root>/<part_key>/<part_day>/Incoming_<source>_merge_<part_key>.dat``. The partition of
a stored row is taken from its path, never from its own date and time fields, because
that is where it lies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.session import folders_listed_together
from feedgate.sources.landing import is_blank, parsed_fields, strip_line_end
from feedgate.spec import CDR_SPEC, FeedSpec


def path_segment(c: str | Column, i: int) -> Column:
    """Zero-based segment ``i`` of a '/'-separated path, or null when it has fewer."""
    col = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(col, "/"), i)


def path_source(c: str | Column) -> Column:
    """Text between 'Incoming_' and '_merge_' in the file name of a store path."""
    col = F.col(c) if isinstance(c, str) else c
    name = F.substring_index(col, "/", -1)
    return F.regexp_extract(name, r"Incoming_(.*?)_merge_", 1)


def path_part_key(c: str | Column = "file_path") -> Column:
    return path_segment(c, 1)


def path_part_day(c: str | Column = "file_path") -> Column:
    return path_segment(c, 2)


def stored_rows(store: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Stored rows with source, part_key (second path segment) and part_day (third)."""
    return store.select(
        "file_path",
        path_source("file_path").alias("source"),
        path_part_key("file_path").alias("part_key"),
        path_part_day("file_path").alias("part_day"),
        *spec.columns)


def scan_stored_file(store: DataFrame, file_path: str, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Rows of one stored file with their record key prepended; fails if the file is absent.

    The existence test is a ``limit(1)`` probe on the filtered table, so only a file
    with rows counts as present.
    """
    from feedgate.functions.keys import record_key

    rows = store.where(F.col("file_path") == F.lit(file_path))
    if not rows.select("file_path").limit(1).collect():
        raise FileNotFoundError(f"stored file not found: {file_path}")
    return rows.select(record_key(spec).alias("record_key"), *spec.columns)


def read_store_tree(spark: SparkSession, root: str, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Lines of a store on disk, ``<root>/<part_key>/<part_day>/Incoming_<source>_merge_<part_key>.dat``.

    Columns: file_path, source, part_key, part_day, raw_line, n_fields and the fields. Lines are split
    by the feed reader's rules; blank ones give no row. Source and partition come from the path as
    exact text. A missing root folder is an error.
    """
    # The reader reports paths with escapes such as %20, which are undone; a plus sign is none.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    try:
        with folders_listed_together(spark):
            lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"store folder not found: {root}") from exc
        raise
    rows = lines.select(strip_line_end("value").alias("line"), F.col("value").alias("raw_line"),
                        F.substring_index(path, "/", -3).alias("inner")).where(~is_blank("line"))
    rows = rows.select("line", "raw_line", F.concat(F.lit("/"), F.col("inner")).alias("file_path"))
    parsed = parsed_fields(rows, spec, ["file_path", "raw_line"]).drop("line")
    return parsed.select("file_path", path_source("file_path").alias("source"), path_part_key().alias("part_key"),
                         path_part_day().alias("part_day"), "raw_line", "n_fields", *spec.columns)
