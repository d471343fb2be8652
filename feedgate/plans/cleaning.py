"""Cleaning a store: repaired times, rows in their own partition, and every record once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.columns import target_path
from feedgate.functions.keys import match_keys, null_as_empty, with_match_columns
from feedgate.session import new_work_dir
from feedgate.sinks.store import (committed_store, partition_filter, read_load_output, rewrite_partitions, side_path,
                                  store_schema, write_load_output)
from feedgate.spec import CDR_SPEC, FeedSpec

TIME_WIDTH = 6      # HHmmss


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repaired(contents: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Rows with leading zeros back in their time, their own partition key, and empty text as null.

    A row whose date and time are shorter than a day keeps the partition that it lies in.
    """
    date, time = spec.part_columns
    padded = F.when(F.col(time).rlike(rf"^[0-9]{{1,{TIME_WIDTH - 1}}}\z"), F.lpad(time, TIME_WIDTH, "0")).otherwise(F.col(time))
    rows = contents.withColumn(time, padded)
    own = F.concat(null_as_empty(date), null_as_empty(time))
    return rows.withColumn("part_key", F.when(F.length(own) >= spec.day_width, own).otherwise(F.col("part_key"))).withColumns(
        {c: F.nullif(c, F.lit("")) for c in spec.columns})


def deduplicate_store(spark: SparkSession, root: str, spec: FeedSpec = CDR_SPEC) -> tuple[DataFrame, str]:
    """Repairs the rows of the store at ``root`` and keeps one row of every record.

    Of several rows the one stays whose fields come first as text, missing ones last. Returns the
    records, which are the store afterwards, with ``n_rows``, the rows that each was before, and
    the id under which ``read_removed`` gives the rows that went. A row whose key has a hash of its
    own is a record of one row, so only rows that share a hash are compared. Of those, equal rows
    are counted first, so a record stored a million times is no burden. Only partitions in which
    something changes are written anew, and readers see all of the change at once.
    """
    keys, cleaning_id = match_keys(spec), uuid.uuid4().hex[:12]
    was = F.struct("part_key", "part_day", "load_id", *spec.columns)
    line = F.struct("file_id", "line_no")
    stored = committed_store(spark, root, spec, missing_ok=False).withColumns({"was": was, "line": line})
    stored = with_match_columns(repaired(stored, spec), spec).withColumn("key_hash", F.xxhash64(*keys))
    shared = _written(stored.groupBy("key_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key_hash"), "shared-hashes")

    contents = stored.join(shared, "key_hash", "left_semi").groupBy("source", "was").agg(
        F.count(F.lit(1)).alias("n"), F.min("line").alias("line"))
    contents = with_match_columns(repaired(contents.select("source", "was", "n", "line", "was.part_key", *[
        F.col(f"was.{c}").alias(c) for c in spec.columns]), spec), spec)
    contents = _written(contents.select(
        *keys, "was", "n", "line", F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c)
                                              for c in spec.columns]).alias("fields")), "store-contents")
    first = F.min(F.struct("fields", "was", "line")).alias("first")
    chosen = _written(contents.groupBy(*keys).agg(first, F.sum("n").alias("n_rows")).select(
        *keys, *[F.col(f"first.fields.{c}.value").alias(c) for c in spec.columns], "first.was", "first.line", "n_rows"), "store-records")

    stays = F.col("was").eqNullSafe(F.col("kept"))
    removed = contents.join(chosen.select(*keys, F.col("was").alias("kept")), keys).withColumn(
        "n_copies", F.col("n") - F.when(stays, 1).otherwise(0)).where("n_copies > 0")
    removed = _written(removed.select("source", "was.*", "n_copies"), "removed-rows")
    # The folder and file a row had before tell where it came from.
    write_load_output(removed.select(target_path().alias("file_path"), "source", "part_key", *spec.columns, "n_copies"),
                      side_path(root, "_removed"), cleaning_id)

    columns = ["source", "part_key", *spec.columns, "was", "line", "n_rows"]
    records = stored.join(shared, "key_hash", "left_anti").withColumn("n_rows", F.lit(1).cast("bigint")).select(
        *columns).union(chosen.select(*columns))
    same = F.struct("part_key", *spec.columns).eqNullSafe(F.struct("was.part_key", *[f"was.{c}" for c in spec.columns]))
    changed = removed.select("source", "part_day").union(stored.where(~same).select("source", "was.part_day")).distinct()
    partitions = changed.collect()
    if partitions:
        rows = records.where(partition_filter(partitions, "was.part_day")).select(
            "source", "part_key", "line.*", *spec.columns, F.col("was.load_id").alias("load_id"))
        rewrite_partitions(spark, root, rows, partitions, spec)
    return records.select("source", F.substring("part_key", 1, spec.day_width).alias("part_day"), "part_key",
                          *spec.columns, "n_rows"), cleaning_id


def read_removed(spark: SparkSession, root: str, cleaning_id: str, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Rows that ``deduplicate_store`` removed, as they were: file_path, source, part_key, fields and n_copies."""
    fields = [f for f in store_schema(spec) if f.name in spec.columns]
    schema = "file_path string, source string, part_key string, " + "".join(f"{f.name} string, " for f in fields) + "n_copies bigint"
    return read_load_output(spark, side_path(root, "_removed"), cleaning_id, schema)
