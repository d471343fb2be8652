"""Files that are sent again: the latest landing of a name replaces what earlier ones added.

The store then holds what it would if only the last version of every file had ever landed. That
also brings back rows of other files that only a replaced version had kept out. Rows that were
stored in other ways never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.operators.matching import added_in_sequence
from feedgate.session import new_work_dir
from feedgate.sinks.store import (committed_store, load_origin, partition_filter, read_side_table, rewrite_partitions, side_path,
                                  visible_loads, write_load_output)
from feedgate.sources.landing import batch_rows
from feedgate.spec import CDR_SPEC, FeedSpec

VERSIONED_LOAD = "landings"
NAME = ["system", "feed", "file_name"]


def with_version(files: DataFrame) -> DataFrame:
    """Files with ``version``, from 1, the number of their landing under one name."""
    return files.withColumn("version", F.row_number().over(Window.partitionBy(*NAME).orderBy("landed_at", "file_id")))


def apply_landings(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str, spec: FeedSpec = CDR_SPEC,
                   suffix: str = ".dat") -> int:
    """Brings the store at ``root`` up to date with all landed files; returns how many were new to it.

    ``files`` and ``lines`` are the whole landing zone: a later version of a file is compared with
    the lines of the earlier one. First versions are applied first, then second ones, and so on,
    each step to the store that the last one left. A step computes only the day partitions that
    its files, or the versions they replace, have rows in. Files applied before are skipped, so
    calling this again changes nothing, and a stopped call goes on with the step it was at.
    """
    landed = with_version(files.where(F.col("file_name").endswith(suffix))).select("file_id", "landed_at", "version", *NAME)
    path = new_work_dir(spark, "versions")
    landed.write.parquet(path)
    landed = spark.read.schema(landed.schema).parquet(path)
    taken = read_side_table(spark, root, "_files").where(F.col("load_id").startswith(VERSIONED_LOAD)).select("file_id").distinct()
    steps = [r["version"] for r in landed.join(taken, "file_id", "left_anti").select("version").distinct().orderBy("version").collect()]
    if not steps:
        return 0
    rows = batch_rows(files.where(F.col("file_name").endswith(suffix)), lines, spec).withColumn(
        "part_day", F.substring("part_key", 1, spec.day_width))
    path = new_work_dir(spark, "version-lines")
    rows.hint("rebalance", "part_day").write.partitionBy("part_day").parquet(path)
    parsed = spark.read.schema(rows.schema).parquet(path)

    applied = 0
    for step in steps:
        taken = read_side_table(spark, root, "_files").where(F.col("load_id").startswith(VERSIONED_LOAD)).select("file_id").distinct()
        new = landed.where(F.col("version") == step).join(taken, "file_id", "left_anti")
        known = landed.join(taken.union(new.select("file_id")).distinct(), "file_id", "left_semi")
        current = known.groupBy(*NAME).agg(F.max(F.struct("landed_at", "file_id")).alias("last")).select("last.*")
        concerned = known.join(new.select(*NAME).distinct(), NAME, "left_semi").select("file_id")
        partitions = parsed.join(concerned, "file_id", "left_semi").select("source", "part_day").distinct().collect()
        if partitions:
            batch = parsed.where(partition_filter(partitions)).join(current, "file_id")
            others = committed_store(spark, root, spec).where(
                partition_filter(partitions) & (F.substring_index("load_id", "~", 1) != VERSIONED_LOAD))
            added = added_in_sequence(batch, others, ["landed_at", "file_id"], spec).withColumn("load_id", F.lit(VERSIONED_LOAD))
            own = [x for x in visible_loads(spark, root) if load_origin(x) == VERSIONED_LOAD]
            rewrite_partitions(spark, root, added, partitions, spec, replaced=own)
        applied += new.count()
        # Written last, and computed before the side table changes.
        ids = new_work_dir(spark, "version-files")
        new.select("file_id").write.parquet(ids)
        first_id = spark.read.schema("file_id bigint").parquet(ids).agg(F.min("file_id")).first()[0]
        write_load_output(spark.read.schema("file_id bigint").parquet(ids), side_path(root, "_files"), f"{VERSIONED_LOAD}-{step}-{first_id}")
    return applied


def store_with_files(spark: SparkSession, root: str, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """The store with ``added_file_id``, the landed file that ``apply_landings`` took a row from."""
    landed = F.substring_index("load_id", "~", 1) == VERSIONED_LOAD
    return committed_store(spark, root, spec, missing_ok=False).select(
        F.when(landed, F.col("file_id")).alias("added_file_id"), "source", "part_key", *spec.columns)
