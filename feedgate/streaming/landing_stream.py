"""Streaming ingest and validation of landed files.

The stream source is a folder of landed lines: one row per line with the file's
identity (``file_id``, ``system``, ``feed``, ``file_name``, ``landed_at``) and the line
(``line_no``, ``line``; null for a file with no lines). Each landed file arrives as one
Parquet file, so all lines of a landed file fall into the same micro-batch.

Every micro-batch is processed by ``foreachBatch`` as one load of the store:

* files are taken in landing order (``landed_at``, then ``file_id``) inside the
  micro-batch, and micro-batches follow the order in which files land;
* a row is added when it matches no stored row (including rows added by earlier
  micro-batches) and no row of an earlier file in the same micro-batch;
* the load id is derived from the micro-batch id, and the load reads the store without
  its own rows and replaces only its own folders. A micro-batch that is run again after
  a failure or restart therefore writes exactly what it wrote before, and the
  checkpoint makes a restarted stream skip micro-batches that completed.

Late rows are never dropped: they go into their old partitions, as the batch ingest
does. The store itself is the state, so no streaming state store is needed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedgate.operators.matching import added_in_sequence
from feedgate.operators.reports import landing_validation
from feedgate.plans.ingest import REJECT_STATUSES, status_and_partitions
from feedgate.sinks.store import count_load, read_partitions, record_load, visible_rows, write_store
from feedgate.functions.keys import part_key
from feedgate.sources.landing import (classified_lines, good_rows, is_blank, line_status, parsed_fields,
                                      strip_line_end)
from feedgate.spec import CDR_SPEC, FeedSpec

LANDED_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("system", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("run_id", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
])

FILE_COLUMNS = ["file_id", "system", "feed", "file_name", "landed_at", "run_id"]


def landed_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def split_landed(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(files, lines) tables of one micro-batch."""
    files = batch_df.select(*FILE_COLUMNS).distinct()
    lines = batch_df.where(F.col("line_no").isNotNull()).select("file_id", "line_no", "line")
    return files, lines


def stream_load_id(query_id: str, epoch_id: int) -> str:
    """A load id of one micro-batch. Spark keeps the query's id in its checkpoint, so a restart
    has the same ids, and another stream or a new checkpoint has others."""
    return f"stream-{query_id}-{epoch_id:012d}"


def ingest_micro_batch(batch_df: DataFrame, epoch_id: int, root: str, spec: FeedSpec = CDR_SPEC) -> None:
    spark = batch_df.sparkSession
    files, lines = split_landed(batch_df)
    load_id = stream_load_id(spark.sparkContext.getLocalProperty("sql.streaming.queryId"), epoch_id)
    classified = classified_lines(files, lines, spec).drop("raw_line").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts, pairs = status_and_partitions(classified, spec)
        stored = read_partitions(spark, root, pairs, spec).where(
            visible_rows(spark, root) & (F.col("load_id") != load_id))
        batch = good_rows(classified, spec).join(files.select("file_id", "landed_at"), "file_id")
        write_store(added_in_sequence(batch, stored, ["landed_at", "file_id"], spec), root, load_id, spec.day_width, spec)
    finally:
        classified.unpersist()
    n_new = count_load(spark, root, load_id, spec)
    record_load(spark, root, load_id, n_new, counts.get("good", 0) - n_new, sum(counts.get(s, 0) for s in REJECT_STATUSES))


def start_stream_ingest(stream: DataFrame, root: str, checkpoint: str, spec: FeedSpec = CDR_SPEC,
                        available_now: bool = True) -> StreamingQuery:
    """Starts the streaming ingest into the store at ``root``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: ingest_micro_batch(df, epoch, root, spec)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


VALIDATION_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("n_lines", T.LongType()), T.StructField("n_blank", T.LongType()),
    T.StructField("n_short", T.LongType()), T.StructField("n_long", T.LongType()),
    T.StructField("n_no_date", T.LongType()), T.StructField("n_good", T.LongType()),
    T.StructField("relanded", T.BooleanType()), T.StructField("system", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("epoch", T.LongType()),
])


def read_validation(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(VALIDATION_SCHEMA).option("basePath", out_root).parquet(out_root)


def validate_micro_batch(batch_df: DataFrame, epoch_id: int, out_root: str, spec: FeedSpec = CDR_SPEC,
                         suffix: str = ".dat") -> None:
    """Counts the lines of each file of the micro-batch and marks relanded files.

    Earlier landings are the files already validated (read back from the output, other
    micro-batches only) plus earlier files of this micro-batch. Output is written to the
    micro-batch's own partition, so a rerun replaces rather than repeats it.
    """
    spark = batch_df.sparkSession
    files, lines = split_landed(batch_df)
    data_files = files.where(F.col("file_name").endswith(suffix))
    seen = (read_validation(spark, out_root).where(F.col("epoch") != epoch_id)
            .select("file_id", "system", "feed", "file_name", "landed_at")
            if _exists(spark, out_root) else None)
    catalog = data_files.select("file_id", "system", "feed", "file_name", "landed_at")
    if seen is not None:
        catalog = catalog.unionByName(seen)
    counts = landing_validation(catalog.withColumn("run_id", F.lit(None).cast("int")),
                                line_status(files, lines, spec, suffix), suffix)
    out = (counts.join(data_files.select("file_id"), "file_id", "left_semi")
           .join(data_files.select("file_id", "system", "feed", "file_name", "landed_at"), "file_id")
           .withColumn("epoch", F.lit(epoch_id).cast("bigint")))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(out_root))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_stream_validation(stream: DataFrame, out_root: str, checkpoint: str,
                            spec: FeedSpec = CDR_SPEC) -> StreamingQuery:
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, epoch: validate_micro_batch(df, epoch, out_root, spec))
            .trigger(availableNow=True).start())


def hourly_counts_with_watermark(stream: DataFrame, lateness: str = "2 hours",
                                 spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Hourly counts of landed records by call time, per source, with a watermark.

    Event time is the call date and time of each well-formed record. Windows close once
    the watermark (the latest call time seen minus ``lateness``) passes their end;
    records arriving for a closed window are dropped, which is the point of a watermark
    and the difference from the ingest, which keeps late rows.
    """
    rows = (stream.where(F.col("line_no").isNotNull() & F.col("file_name").endswith(".dat"))
            .select(F.concat_ws("_", "system", "feed").alias("source"),
                    strip_line_end("line").alias("line")))
    parsed = parsed_fields(rows.where(~is_blank("line")), spec, ["source"])
    pk = part_key(spec)
    good = parsed.where((F.col("n_fields") == spec.n_fields) & F.col(spec.part_columns[0]).isNotNull()
                        & (F.length(pk) >= spec.day_width)).withColumn("part_key", pk)
    time = F.lpad(F.substring("part_key", spec.day_width + 1, 6), 6, "0")      # some lost leading zeros
    event = F.try_to_timestamp(F.concat(F.substring("part_key", 1, spec.day_width), time), F.lit("yyyyMMddHHmmss"))
    return (good.select("source", event.alias("event_time")).where(F.col("event_time").isNotNull())
            .withWatermark("event_time", lateness)
            .groupBy("source", F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select("source", F.col("window.start").alias("hour_start"),
                    F.col("window.end").alias("hour_end"), "n_records"))
