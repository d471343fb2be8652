"""Runnable jobs: each takes a session and the folder of input tables and returns a DataFrame.

The input folder holds one Parquet table per name: ``landing_files`` and ``landing_lines``
(the landing zone), ``cdr_store`` (the existing store, one row per stored record with
its file path), ``feed_specs``, and the subscriber tables ``subscriber_lines``,
``subscriber_store`` and ``subscriber_days``. Jobs that write (sinks, ingests, stream
runs) write into a fresh folder under the shared root named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.columns import extract_field, normalize_date, register_date_function as register_sql_date_function
from feedgate.functions.columns import rows_to_lines as render_lines, sql_literal, target_path
from feedgate.functions.keys import record_key
from feedgate.operators import matching, reports, typed
from feedgate.session import new_work_dir
from feedgate.sinks import side_output
from feedgate.sinks.store import prune_to, touched_partitions
from feedgate.sources import landing
from feedgate.sources.legacy_store import scan_stored_file as read_stored_file
from feedgate.sources.legacy_store import stored_rows
from feedgate.sources.tables import landing_tables, read_table
from feedgate.sources.typed import scan_typed_records as typed_records
from feedgate.sources.typed import (split_typed, stored_typed_records, subscriber_landed_lines, typed_reason,
                                    with_day_partition)
from feedgate.spec import CDR_SPEC

SPEC = CDR_SPEC
FIELDS = SPEC.columns
# Bill-date pattern of the voice feed, the pattern the date normaliser is shown with.
DEFAULT_BILL_DATE_PATTERN = "dd/MM/yyyy"
BILL_DATE_FIELD = "_c15"


def landed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    return landing.batch_rows(files, lines, SPEC)


def legacy_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_rows(read_table(spark, tables_dir, "cdr_store"), SPEC)


def batch_and_stored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed batch, and the stored rows of the (source, day) pairs that it touches.

    Only those stored rows can match. The lines are parsed once, into a table that both the pairs
    and the later comparison read. The pairs become a filter on the scan of the store, so the rest
    of its history is never shuffled.
    """
    path = new_work_dir(spark, "batch")
    parsed = landed_batch(spark, tables_dir)
    parsed.write.parquet(path)
    batch = spark.read.schema(parsed.schema).parquet(path)
    stored = legacy_stored(spark, tables_dir).withColumn("part_day", F.substring("part_key", 1, SPEC.day_width))
    return batch, prune_to(stored, touched_partitions(batch, SPEC.day_width))


def cdr_feeds(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    """(system, feed) of the configured pipe-delimited call-record feeds (a small config table)."""
    specs = read_table(spark, tables_dir, "feed_specs")
    return [(r["system"], r["feed"]) for r in
            specs.where(F.col("sep") == SPEC.sep).select("system", "feed").collect()]


# ---- scans ---------------------------------------------------------------------------

def scan_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    return landing.scan_feed(files, lines, SPEC, feeds=cdr_feeds(spark, tables_dir))


def scan_drop_malformed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Feed lines with exactly the declared fields.

    The others are kept beside them in ``folder`` (by default a new one), see ``side_output.read_set_aside``.
    """
    files, lines = landing_tables(spark, tables_dir)
    parsed = landing.classified_lines(files, lines, SPEC).where("status != 'blank'")
    reason = F.when(F.col("status").isin("short", "long"), F.col("status"))
    folder = folder or new_work_dir(spark, "feed-scan")
    side_output.write_apart(parsed.withColumnRenamed("raw_line", "line").withColumn("reason", reason), folder)
    fields = ", ".join(f"{c} string" for c in ["source", *FIELDS])
    return side_output.read_kept(spark, folder, f"file_id bigint, line_no int, {fields}")


def scan_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type that inference from the data gives each field of the well-formed lines."""
    files, lines = landing_tables(spark, tables_dir)
    good = landing.scan_drop_malformed(files, lines, SPEC)
    from feedgate.operators.inference import infer_field_types

    return infer_field_types(good, FIELDS)


def scan_stored_file(spark: SparkSession, tables_dir: str, file_path: str | None = None) -> DataFrame:
    """One stored file with record keys; by default the file of the store's first row."""
    store = read_table(spark, tables_dir, "cdr_store")
    if file_path is None:
        file_path = store.select(F.min("file_path")).collect()[0][0]
    return read_stored_file(store, file_path, SPEC)


def scan_typed_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Subscriber lines as typed records.

    Bad lines are kept beside them in ``folder`` (by default a new one) with their reason, see
    ``side_output.read_set_aside``.
    """
    lines = subscriber_landed_lines(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "subscriber_lines"))
    split = split_typed(lines, keep=["file_id", "line_no", "line"]).withColumn("reason", typed_reason())
    folder = folder or new_work_dir(spark, "typed-scan")
    side_output.write_apart(split, folder)
    return side_output.read_kept(spark, folder, "file_id bigint, line_no int, id int, name string, age int, date string, day string")


def scan_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two '|'-separated fields of every data-file line, exact text, no quote handling."""
    files, lines = landing_tables(spark, tables_dir)
    ll = landing.landed_lines(files, lines, ".dat")
    parts = F.split("line", r"\|", -1)
    return (ll.select("file_id", "line_no", parts.alias("_p"))
            .where(F.size("_p") >= 2)
            .select("file_id", "line_no", F.get("_p", 0).alias("attr1"), F.get("_p", 1).alias("attr2")))


def scan_skip_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every landed file whose name does not start with '_' or '.'."""
    files, lines = landing_tables(spark, tables_dir)
    visible = files.where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
    return (lines.join(visible.select("file_id", "file_name"), "file_id")
            .select("file_id", "file_name", "line_no", landing.strip_line_end("line").alias("value")))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.file_inventory(read_table(spark, tables_dir, "cdr_store"))


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.partition_inventory(read_table(spark, tables_dir, "cdr_store"))


# ---- keys and projections ------------------------------------------------------------

def add_record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    good = landing.scan_drop_malformed(files, lines, SPEC)
    return good.select(record_key(SPEC).alias("record_key"), "file_id", "line_no", *FIELDS)


def add_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    good = landing.scan_drop_malformed(files, lines, SPEC)
    return landing.with_partition_key(good, SPEC).select("part_key", "file_id", "line_no", *FIELDS)


def add_day_partition(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed records with their day first; those without one stay and are counted as rejects.

    ``folder`` (by default a new one) holds the records in ``rows`` and n_rejected and n_rows in ``counts``.
    """
    out, seen = with_day_partition(_typed_batch(spark, tables_dir))
    folder = folder or new_work_dir(spark, "day-partition")
    out.write.parquet(f"{folder}/rows")
    spark.createDataFrame([(seen.get["n_rejected"], seen.get["n_rows"])], "n_rejected bigint, n_rows bigint").write.parquet(f"{folder}/counts")
    return spark.read.schema(out.schema).parquet(f"{folder}/rows")


def filter_by_key(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Rows with record key ``key``; by default the least key of the batch."""
    keyed = add_record_key(spark, tables_dir)
    if key is None:
        key = keyed.select(F.min("record_key")).collect()[0][0]
    return keyed.where(F.col("record_key") == F.lit(key))


def drop_helper_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    keyed = landing.with_partition_key(landing.scan_drop_malformed(files, lines, SPEC), SPEC)
    keyed = keyed.withColumn("record_key", record_key(SPEC))
    return keyed.drop("part_key", "record_key", "part_day", "file_id", "line_no", "source").select(*FIELDS)


# ---- matching ------------------------------------------------------------------------

def new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    return matching.new_records(batch, stored, SPEC)


def flag_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    flags = matching.flag_existing(batch, stored, SPEC)
    return flags.select("file_id", "line_no", "is_duplicate")


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    pairs = matching.duplicate_pairs(batch, stored, SPEC)
    return pairs.select("file_id", "line_no", "file_path", "source", "part_key", *FIELDS)


def rows_in_new_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    return matching.rows_in_new_partitions(batch, stored)


def expand_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    new = matching.new_records(batch, stored, SPEC)
    return matching.expand_key_groups(batch, new, SPEC)


def new_records_concat_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    return matching.new_records_concat_key(batch, stored, SPEC)


def concat_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    return matching.concat_key_collisions(batch, stored, SPEC)


def skipped_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows skipped as stored although no stored match has the same content."""
    batch, stored = batch_and_stored(spark, tables_dir)
    return matching.skipped_updates(batch, stored, SPEC)


def dedupe_within_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_files")
    batch = landed_batch(spark, tables_dir).join(files.select("file_id", "landed_at"), "file_id")
    kept = matching.first_in_order(batch, ["landed_at", "file_id", "line_no"], SPEC)
    return kept.select("file_id", "line_no", "source", "part_key", *FIELDS)


def union_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union by name of stored and well-formed batch records; nothing de-duplicated."""
    files, lines = landing_tables(spark, tables_dir)
    stored = read_table(spark, tables_dir, "cdr_store").select(F.lit("stored").alias("origin"), *FIELDS)
    batch = landing.scan_drop_malformed(files, lines, SPEC).select(F.lit("batch").alias("origin"), *FIELDS)
    return stored.unionByName(batch)


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_files")
    lines = read_table(spark, tables_dir, "subscriber_lines")
    split = split_typed(subscriber_landed_lines(files, lines), keep=["file_id", "line_no", "line"])
    return split.agg(F.count(F.when(typed_reason().isNull(), 1)).alias("n_rows"),
                     F.count(F.lit(1)).alias("n_lines"))


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` batch rows by (_c0, file_id, line_no); a top-k, not a full sort."""
    batch = landed_batch(spark, tables_dir)
    return batch.orderBy(F.col("_c0").asc_nulls_last(), "file_id", "line_no").limit(n)


# ---- typed records -------------------------------------------------------------------

def _typed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_records(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "subscriber_lines"))


def _typed_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_typed_records(read_table(spark, tables_dir, "subscriber_store"))


def duplicates_by_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.duplicates_by_columns(_typed_batch(spark, tables_dir), _typed_store(spark, tables_dir))


def rows_in_known_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.in_known_days(_typed_batch(spark, tables_dir), read_table(spark, tables_dir, "subscriber_days"))


def typed_new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.typed_new_records(_typed_batch(spark, tables_dir), _typed_store(spark, tables_dir),
                                   read_table(spark, tables_dir, "subscriber_days"))


def quarantine_typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber lines that cannot be ingested, with the first reason that applies."""
    files = read_table(spark, tables_dir, "landing_files")
    lines = read_table(spark, tables_dir, "subscriber_lines")
    days = read_table(spark, tables_dir, "subscriber_days").select(
        F.col("day_dir").alias("day"), F.lit(True).alias("_known")).distinct()
    split = split_typed(subscriber_landed_lines(files, lines), keep=["file_id", "line_no", "line"])
    checked = split.join(days, "day", "left")
    reason = (F.when(F.col("n_fields") < 4, "short")
              .when(F.col("id").isNull(), "bad_id")
              .when(F.col("age").isNull(), "bad_age")
              .when(F.col("day").isNull(), "no_day")
              .when(F.col("_known").isNull(), "unknown_day"))
    return checked.where(reason.isNotNull()).select("file_id", "line_no", "line", reason.alias("reason"))


def typed_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.typed_partition_inventory(read_table(spark, tables_dir, "subscriber_days"),
                                             read_table(spark, tables_dir, "subscriber_store"))


# ---- columns -------------------------------------------------------------------------

def normalize_dates(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_BILL_DATE_PATTERN) -> DataFrame:
    batch = landed_batch(spark, tables_dir)
    return batch.select("file_id", "line_no",
                        normalize_date(BILL_DATE_FIELD, sql_literal(pattern)).alias("day"))


def register_date_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the SQL date function and applies it with each row's feed pattern."""
    name = register_sql_date_function(spark)
    specs = read_table(spark, tables_dir, "feed_specs").select(
        F.concat_ws("_", "system", "feed").alias("source"), "bill_date_pattern")
    batch = landed_batch(spark, tables_dir).join(specs, "source", "left")
    return batch.select("file_id", "line_no",
                        F.call_function(name, F.col(BILL_DATE_FIELD), F.col("bill_date_pattern")).alias("bill_day"))


def add_target_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_batch(spark, tables_dir).select("file_id", "line_no", target_path().alias("target_path"))


def rows_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = landed_batch(spark, tables_dir).withColumn("record_key", record_key(SPEC))
    return batch.select("file_id", "line_no", render_lines(["part_key", "record_key", *FIELDS]).alias("line"))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = rows_to_lines(spark, tables_dir)
    return lines.select("file_id", "line_no", extract_field("line", ",", 0).alias("part_key"),
                        extract_field("line", ",", 1).alias("record_key"))


# ---- landing reports -----------------------------------------------------------------

def landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    return reports.landing_validation(files, landing.line_status(files, lines, SPEC))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    status = landing.line_status(files, lines, SPEC)
    return quarantined(status)


def quarantined(status: DataFrame) -> DataFrame:
    """Non-blank lines that are not batch rows, with their reason."""
    bad = status.where(F.col("status").isin("short", "long", "no_date", "short_partition"))
    return bad.select("file_id", "line_no", F.col("raw_line").alias("line"), F.col("status").alias("reason"))


def replayed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = landing_tables(spark, tables_dir)
    return reports.replayed_files(files, lines)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals(landed_batch(spark, tables_dir), read_table(spark, tables_dir, "landing_files"))


def duplicate_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch, stored = batch_and_stored(spark, tables_dir)
    flags = matching.flag_existing(batch, stored, SPEC)
    return reports.duplicate_rate_by_day(flags, SPEC.day_width)


def late_rows_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after their call the rows of each source land, and how many of them are new."""
    batch, stored = batch_and_stored(spark, tables_dir)
    flags = matching.flag_existing(batch, stored, SPEC)
    return reports.rows_by_lag(flags, read_table(spark, tables_dir, "landing_files"), SPEC.day_width)


def relanded_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines in which backlog files differ from the first landing under their name."""
    return reports.relanded_file_diff(read_table(spark, tables_dir, "backlog_files"),
                                      read_table(spark, tables_dir, "backlog_lines"), SPEC.sep)


# ---- store reports -------------------------------------------------------------------

def store_internal_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_internal_duplicates(legacy_stored(spark, tables_dir), SPEC)


def misfiled_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.misfiled_store_rows(read_table(spark, tables_dir, "cdr_store"), SPEC)


def legacy_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.legacy_time_rows(read_table(spark, tables_dir, "cdr_store"))


def ingest_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, the counts recorded at commit beside the rows that are present."""
    return reports.store_audit(read_table(spark, tables_dir, "store_loads"), read_table(spark, tables_dir, "loaded_rows"))


def store_as_of(spark: SparkSession, tables_dir: str, moment: dt.datetime = dt.datetime(2026, 3, 16)) -> DataFrame:
    """The rows of a store that readers could see at ``moment``."""
    rows = reports.store_as_of(read_table(spark, tables_dir, "store_loads"), read_table(spark, tables_dir, "loaded_rows"), moment)
    return rows.select("load_id", "source", "part_day", "part_key", "_c0")


def subscriber_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every name and age of each subscriber, from stored and landed registrations, with its period.

    Lines that are no registration, or have no possible date, are kept in ``folder`` (by default a
    new one) with their reason, see ``side_output.read_set_aside``.
    """
    landed = subscriber_landed_lines(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "subscriber_lines"))
    stored = read_table(spark, tables_dir, "subscriber_store").select(
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("int").alias("line_no"), "line")
    lines = split_typed(landed.select("file_id", "line_no", "line").union(stored), keep=["file_id", "line_no", "line"])
    reason = F.coalesce(typed_reason(), F.when(~typed.possible_date(F.col("date")), "bad_date"))
    folder = folder or new_work_dir(spark, "registrations")
    side_output.write_apart(lines.withColumn("reason", reason), folder)
    return typed.subscriber_history(side_output.read_kept(spark, folder, "id int, name string, age int, date string"))


# ---- estimates -----------------------------------------------------------------------

def approx_distinct_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedgate.operators.estimates import approx_distinct_keys

    return approx_distinct_keys(legacy_stored(spark, tables_dir), ["source", "part_day"], SPEC).select(
        "source", "part_day", "keys_estimate")


def approx_duplicate_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    from feedgate.operators.estimates import approx_duplicate_share as share

    batch, stored = batch_and_stored(spark, tables_dir)
    return share(batch, stored, SPEC)


def approx_top_callers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    from feedgate.operators.estimates import heavy_values

    return heavy_values(landed_batch(spark, tables_dir), "_c5", min_share).select(
        F.col("_c5").alias("calling_number"), "rows_estimate")
