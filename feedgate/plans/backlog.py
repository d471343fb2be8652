"""Catching up on a backlog of landed files in batches of bounded size.

The files are put in landing order and cut into batches by their sizes. Every batch is one load,
committed before the next starts, so a stopped catch-up goes on where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.plans.ingest import batch_fingerprint, ingest_lines, parsed_once
from feedgate.session import new_work_dir
from feedgate.spec import CDR_SPEC, FeedSpec


@dataclass(frozen=True)
class BacklogBatch:
    batch_no: int
    n_files: int
    n_bytes: int
    n_rows: int
    n_added: int


def _with_running_size(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Files with the bytes up to and including each, in landing order.

    The files are range-partitioned by that order, so a running sum needs only each partition's
    own files and the totals of the partitions before it.
    """
    order = ["landed_at", "file_id"]
    path = new_work_dir(spark, "backlog-order")
    files.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    before = placed.groupBy("part").agg(F.sum("n_bytes").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    own = F.sum("n_bytes").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("own", own).join(before, "part").withColumn("up_to", F.col("own") + F.col("before")).drop(
        "part", "own", "before")


def cut_into_batches(spark: SparkSession, files: DataFrame, max_bytes: int) -> DataFrame:
    """``files`` (with landed_at, file_id and n_bytes) and their batch_no, from 1.

    A file that would bring its batch above ``max_bytes`` starts the next one, so only a lone file
    can exceed the bound. The loop is over batches: each looks up where the next one begins.
    """
    path = new_work_dir(spark, "backlog-files")
    _with_running_size(spark, files).write.parquet(path)
    sized = spark.read.parquet(path)
    place, starts = F.struct("landed_at", "file_id"), []
    first = sized.agg(F.min(F.struct("landed_at", "file_id", "up_to", "n_bytes")).alias("f")).first()["f"]
    while first is not None:
        starts.append((first["landed_at"], first["file_id"]))
        room = first["up_to"] - first["n_bytes"] + max_bytes
        after = place > F.struct(F.lit(first["landed_at"]).alias("landed_at"), F.lit(first["file_id"]).alias("file_id"))
        first = sized.where(after & (F.col("up_to") > room)).agg(
            F.min(F.struct("landed_at", "file_id", "up_to", "n_bytes")).alias("f")).first()["f"]
    if not starts:
        return sized.withColumn("batch_no", F.lit(0)).drop("up_to")
    begins = F.array(*[F.struct(F.lit(t).alias("landed_at"), F.lit(i).alias("file_id")) for t, i in starts])
    return sized.withColumn("batch_no", F.size(F.filter(begins, lambda b: b <= place))).drop("up_to")


def ingest_backlog(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str, max_bytes: int,
                   spec: FeedSpec = CDR_SPEC, suffix: str = ".dat") -> list[BacklogBatch]:
    """Ingests the ``suffix`` files in landing order, at most ``max_bytes`` of them at a time.

    Each batch meets the store with the rows that earlier batches added. A batch's load id comes
    from its files, so calling this again after a stop skips the complete batches and reports them
    with the counts they were committed with.
    """
    batches = cut_into_batches(spark, files.where(F.col("file_name").endswith(suffix)), max_bytes)
    path = new_work_dir(spark, "backlog-batches")
    batches.write.parquet(path)
    batches = spark.read.parquet(path)
    totals = batches.groupBy("batch_no").agg(F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")).orderBy("batch_no")
    parsed, out = parsed_once(spark, batches, lines, "batch_no", spec), []
    for b in totals.collect():
        own = F.col("batch_no") == b["batch_no"]
        load_id = f"backlog-{batch_fingerprint(batches.where(own), suffix)}"
        result = ingest_lines(spark, parsed.where(own).drop("batch_no"), root, load_id, spec)
        out.append(BacklogBatch(b["batch_no"], b["n_files"], b["n_bytes"], result.n_batch, result.n_new))
    return out
