"""Runnable jobs that write: sinks, ingests and store maintenance.

Each takes a session and the folder of input tables, writes into a fresh folder under
the shared root (``spark.checkpoint.dir``), and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.jobs import FIELDS, SPEC, batch_and_stored, landed_batch, legacy_stored, new_records as _new_records, quarantined
from feedgate.operators import billing, matching, reports
from feedgate.plans import backlog, cleaning, configured_ingest, maintenance, resent_files, upsert, withdrawal
from feedgate.plans.ingest import (import_legacy_store, ingest_feed as run_ingest,
                                   ingest_runs, store_with_origin)
from feedgate.plans.typed_ingest import import_typed_store, ingest_typed_records as run_typed_ingest
from feedgate.plans.typed_ingest import read_typed_store
from feedgate.session import new_work_dir
from feedgate.sinks import files as sinks
from feedgate.sinks.store import (committed_store, prune_to, read_load_output, read_store, store_schema, touched_partitions,
                                  write_store)
from feedgate.sources import landing
from feedgate.sources.legacy_store import stored_rows
from feedgate.sources.tables import landing_tables, read_table
from feedgate.sources.typed import scan_typed_with_rejects, stored_typed_records


def _imported_store(spark: SparkSession, tables_dir: str, name: str = "store") -> str:
    root = new_work_dir(spark, name)
    import_legacy_store(read_table(spark, tables_dir, "cdr_store"), root, SPEC)
    return root


def _day_store(spark: SparkSession, tables_dir: str) -> str:
    """The existing store with one folder per source and day."""
    root = new_work_dir(spark, "day-store")
    maintenance.write_day_store(stored_rows(read_table(spark, tables_dir, "cdr_store"), SPEC), root, SPEC)
    return root


def scan_touched_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the days that the batch touches; no other day's files are read."""
    touched = touched_partitions(landed_batch(spark, tables_dir), SPEC.day_width)
    store = maintenance.read_day_store(spark, _day_store(spark, tables_dir), SPEC)
    return prune_to(store, touched).select("file_path", "source", "part_day", "part_key", *FIELDS)


# ---- sinks ---------------------------------------------------------------------------

def write_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "delimited")
    sinks.write_delimited(spark, _new_records(spark, tables_dir), folder, SPEC)
    return sinks.read_delimited(spark, folder, SPEC).select(*FIELDS)


def write_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "parquet")
    sinks.write_parquet(_new_records(spark, tables_dir), folder)
    return spark.read.parquet(folder)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "partitioned")
    by = ["part_day", "part_key", "source"]
    new = _new_records(spark, tables_dir).withColumn("part_day", F.substring("part_key", 1, SPEC.day_width))
    sinks.write_partitioned(new.select(*FIELDS, *by), root, by, small_folders=True)
    return sinks.read_partitioned(spark, root, sinks.text_schema([*FIELDS, *by])).select(*by, *FIELDS)


def write_named_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records as comma lines named by their fields, in day folders."""
    good, _ = scan_typed_with_rejects(read_table(spark, tables_dir, "landing_files"),
                                      read_table(spark, tables_dir, "subscriber_lines"))
    parts = [F.col("id").cast("string"), F.col("name"), F.col("age").cast("string"), F.col("date")]
    named = good.where(F.col("day").isNotNull()).select(
        F.col("day").alias("part_day"), F.concat(*parts).alias("record_name"),
        F.concat_ws(",", *parts).alias("line"))
    root = new_work_dir(spark, "named")
    sinks.write_partitioned(named, root, ["part_day"])
    return sinks.read_partitioned(spark, root, sinks.text_schema(["record_name", "line", "part_day"])).select(
        "part_day", "record_name", "line")


# ---- ingest --------------------------------------------------------------------------

def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imports the store, ingests every landed data file as one load, reads the store back."""
    root = _imported_store(spark, tables_dir)
    files, lines = landing_tables(spark, tables_dir)
    result = run_ingest(spark, files, lines, root, spec=SPEC)
    return store_with_origin(spark, root, result.load_id, SPEC)


def ingest_with_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with the duplicate report written before the append; returns the report."""
    root = _imported_store(spark, tables_dir)
    report = new_work_dir(spark, "duplicate-report")
    files, lines = landing_tables(spark, tables_dir)
    result = run_ingest(spark, files, lines, root, spec=SPEC, report_path=report)
    dup = read_load_output(spark, report, result.load_id, store_schema(SPEC)).select(
        F.lit("duplicate").alias("status"), "file_id", "line_no", "source", "part_key", *FIELDS)
    new = (committed_store(spark, root, SPEC).where(F.col("load_id") == F.lit(result.load_id))
           .select(F.lit("new").alias("status"), "file_id", "line_no", "source", "part_key", *FIELDS))
    return dup.unionByName(new)


def resume_interrupted_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An ingest stopped after writing part of its rows, then run again with the same id.

    The stop is reproduced by writing the load's new rows of half the partitions only and
    no ledger entry, as a job leaves it that dies while it writes.
    """
    root = _imported_store(spark, tables_dir)
    files, lines = landing_tables(spark, tables_dir)
    load_id = "resumed"
    new = _new_records(spark, tables_dir)
    half = F.crc32(F.substring("part_key", 1, SPEC.day_width).cast("binary")) % 2 == 0
    write_store(new.where(half), root, load_id, SPEC.day_width, SPEC)
    result = run_ingest(spark, files, lines, root, load_id=load_id, spec=SPEC)
    return store_with_origin(spark, root, result.load_id, SPEC)


def concurrent_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingest job per feed, all running at once into the same store; the store read back."""
    from feedgate.plans.ingest import ingest_feeds_concurrently

    root = _imported_store(spark, tables_dir)
    files, lines = landing_tables(spark, tables_dir)
    results = ingest_feeds_concurrently(spark, files, lines, root, "concurrent", SPEC)
    store = committed_store(spark, root, SPEC, missing_ok=False)
    added = F.col("load_id").isin([r.load_id for r in results])
    return store.select(F.when(added, "added").otherwise("stored").alias("origin"), "source", "part_day",
                        "part_key", *FIELDS)


def ingest_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ingested one after another, each committed before the next."""
    root = _imported_store(spark, tables_dir)
    files, lines = landing_tables(spark, tables_dir)
    ingest_runs(spark, files, lines, root, SPEC)
    store = committed_store(spark, root, SPEC, missing_ok=False)
    run = F.when(F.col("load_id").startswith("run-"), F.substring("load_id", 5, 12).cast("int"))
    return store.select(run.alias("added_run"), "source", "part_key", *FIELDS)


def withdraw_run(spark: SparkSession, tables_dir: str, run: int = 5) -> DataFrame:
    """The store of ``ingest_all_runs`` after one run was taken back."""
    root = _imported_store(spark, tables_dir)
    files, lines = landing_tables(spark, tables_dir)
    ingest_runs(spark, files, lines, root, SPEC)
    withdrawal.withdraw_run(spark, files, lines, root, run, SPEC)
    store = committed_store(spark, root, SPEC, missing_ok=False)
    added = F.regexp_extract("load_id", "^run-([0-9]+)", 1)
    return store.select(F.when(added != "", added.cast("int")).alias("added_run"), "source", "part_key", *FIELDS)


def ingest_backlog(spark: SparkSession, tables_dir: str, n_batches: int = 5) -> DataFrame:
    """A backlog ingested in batches of at most a fifth of its bytes: size, rows and new rows of each."""
    root = _imported_store(spark, tables_dir)
    files = read_table(spark, tables_dir, "backlog_files")
    total = files.where(F.col("file_name").endswith(".dat")).agg(F.sum("n_bytes")).first()[0] or 0
    done = backlog.ingest_backlog(spark, files, read_table(spark, tables_dir, "backlog_lines"), root, total // n_batches, SPEC)
    return spark.createDataFrame([(b.batch_no, b.n_files, b.n_bytes, b.n_rows, b.n_added) for b in done],
                                 "batch_no int, n_files bigint, n_bytes bigint, n_rows bigint, n_added bigint")


def ingest_by_feed_specs(spark: SparkSession, tables_dir: str, field_by_field: bool = False) -> DataFrame:
    """New records of every feed that has settings, each feed read and matched by its own."""
    specs = read_table(spark, tables_dir, "feed_specs")
    settings = configured_ingest.feed_settings(specs)
    calls = stored_rows(read_table(spark, tables_dir, "cdr_store"), SPEC).join(settings, "source").where("day_width = 8").select(
        "feed", F.col("part_key").alias("partition"), F.array(*[F.nullif(c, F.lit("")) for c in FIELDS]).alias("fields"))
    people = read_table(spark, tables_dir, "subscriber_store").withColumn("day_width", F.lit(10)).join(settings, "day_width").select(
        "feed", F.col("day_dir").alias("partition"), configured_ingest.split_line(F.col("line"), F.col("sep")).alias("fields"))
    root = new_work_dir(spark, "feeds-store")
    configured_ingest.import_feed_rows(calls.union(people), settings, root)
    files, lines = landing_tables(spark, tables_dir)
    data, registrations = F.col("file_name").endswith(".dat"), F.col("file_name").endswith(".csv")
    lines = lines.join(files.where(data), "file_id", "left_semi").select("file_id", "line_no", "line").union(
        read_table(spark, tables_dir, "subscriber_lines").join(files.where(registrations), "file_id", "left_semi").select(
            "file_id", "line_no", "line"))
    return configured_ingest.ingest_by_settings(spark, files, lines, specs, root, "batch", new_work_dir(spark, "feeds-rejects"),
                                                field_by_field).select("feed", "file_id", "line_no", "partition", "fields")


def upsert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after every landed record's latest row was added or took the place of older content."""
    root = _imported_store(spark, tables_dir)
    done = upsert.upsert_feed(spark, *landing_tables(spark, tables_dir), root, SPEC)
    return upsert.store_with_changes(spark, root, done.upsert_id, SPEC)


def apply_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after a backlog in which files landed again, each later version replacing the one before."""
    root = _imported_store(spark, tables_dir)
    resent_files.apply_landings(spark, read_table(spark, tables_dir, "backlog_files"), read_table(spark, tables_dir, "backlog_lines"), root, SPEC)
    return resent_files.store_with_files(spark, root, SPEC)


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of a run-by-run ingest: per load, rows added, duplicates and rejected lines.

    Counts are those recorded when each load committed; n_in_store is what the load's
    folders hold when read back, so the two can be compared as an audit.
    """
    from feedgate.sinks.store import read_ledger

    root = _imported_store(spark, tables_dir)
    files, lines = landing_tables(spark, tables_dir)
    ingest_runs(spark, files, lines, root, SPEC)
    present = read_store(spark, root, SPEC).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_in_store"))
    return (read_ledger(spark, root).join(present, "load_id", "left")
            .select("load_id", "n_new", "n_duplicate", "n_rejected",
                    F.coalesce("n_in_store", F.lit(0)).alias("n_in_store")))


def _added_by_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(batch rows with run_id, rows each run adds under run-by-run ingest), in one pass."""
    files = read_table(spark, tables_dir, "landing_files")
    batch, stored = batch_and_stored(spark, tables_dir)
    batch = batch.join(files.select("file_id", "run_id"), "file_id")
    added = matching.added_in_sequence(batch, stored, ["run_id"], SPEC)
    return batch, added


def ingest_summary_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and source: non-blank lines, rejected, duplicate and new rows."""
    files, lines = landing_tables(spark, tables_dir)
    status = landing.line_status(files, lines, SPEC).join(files.select("file_id", "run_id"), "file_id")
    line_counts = (status.where(F.col("status") != "blank").groupBy("run_id", "source")
                   .agg(F.count(F.lit(1)).alias("n_lines"),
                        F.count(F.when(F.col("status") != "good", 1)).alias("n_rejected"),
                        F.count(F.when(F.col("status") == "good", 1)).alias("_n_batch")))
    _, added = _added_by_run(spark, tables_dir)
    new_counts = added.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("n_new"))
    out = line_counts.join(new_counts, ["run_id", "source"], "left")
    n_new = F.coalesce("n_new", F.lit(0)).cast("bigint")
    return out.select("run_id", "source", "n_lines", "n_rejected",
                      (F.col("_n_batch") - n_new).alias("n_duplicate"), n_new.alias("n_new"))


def new_partitions_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day partitions each run creates under run-by-run ingest."""
    _, added = _added_by_run(spark, tables_dir)
    added = added.withColumn("part_day", F.substring("part_key", 1, SPEC.day_width))
    existing = legacy_stored(spark, tables_dir).select(
        "source", F.substring("part_key", 1, SPEC.day_width).alias("part_day")).distinct()
    per_run = added.groupBy("run_id", "source", "part_day").agg(F.count(F.lit(1)).alias("n_added"))
    first = per_run.groupBy("source", "part_day").agg(F.min("run_id").alias("run_id"))
    return (per_run.join(first, ["source", "part_day", "run_id"], "left_semi")
            .join(existing, ["source", "part_day"], "left_anti")
            .select("run_id", "source", "part_day", "n_added"))


def ingest_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "typed-store")
    import_typed_store(stored_typed_records(read_table(spark, tables_dir, "subscriber_store")), root)
    good, bad = scan_typed_with_rejects(read_table(spark, tables_dir, "landing_files"),
                                        read_table(spark, tables_dir, "subscriber_lines"))
    days = read_table(spark, tables_dir, "subscriber_days")
    result = run_typed_ingest(spark, good, bad, days, root, "typed-batch", new_work_dir(spark, "typed-side"))
    store = read_typed_store(spark, root)
    origin = F.when(F.col("load_id") == F.lit(result.load_id), "added").otherwise("stored")
    return store.select(origin.alias("origin"), "day", "id", "name", "age", "date")


# ---- reports over the ingested store ---------------------------------------------------

def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.partition_stats(ingest_feed(spark, tables_dir), SPEC)


def top_callers_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    top = reports.top_values_per_group(ingest_feed(spark, tables_dir), "part_day", "_c5", k)
    return top.select("part_day", F.col("rank").cast("int").alias("rank"),
                      F.col("_c5").alias("calling_number"), F.col("n_rows").cast("bigint").alias("n_rows"))


# ---- maintenance ---------------------------------------------------------------------

def merge_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new rows into one file per touched day partition; report every partition.

    The files of a touched partition are counted as they lie in the store; for the others, the
    files they were imported from are.
    """
    root = _day_store(spark, tables_dir)
    touched = maintenance.merge_partitions(spark, _new_records(spark, tables_dir), root, SPEC)
    store = maintenance.read_day_store(spark, root, SPEC)
    stats = store.groupBy("source", "part_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_path").alias("n_imported"),
        F.count_distinct("_metadata.file_path").alias("n_written"))
    flagged = touched.withColumn("touched", F.lit(True))
    return (stats.join(flagged, ["source", "part_day"], "left")
            .select("source", "part_day", "n_rows", F.when(F.col("touched"), F.col("n_written")).otherwise(F.col("n_imported")).alias("n_files"),
                    F.coalesce("touched", F.lit(False)).alias("touched")))


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _imported_store(spark, tables_dir, "store-to-compact")
    maintenance.compact_store(spark, root, SPEC)
    return committed_store(spark, root, SPEC, missing_ok=False).select("source", "part_day", "part_key", *FIELDS)


def relocate_misfiled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _imported_store(spark, tables_dir, "store-to-relocate")
    maintenance.relocate_misfiled(spark, root, SPEC)
    return committed_store(spark, root, SPEC, missing_ok=False).select("source", "part_day", "part_key", *FIELDS)


def deduplicate_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with times and partitions repaired and every record once, and how many rows each was."""
    return cleaning.deduplicate_store(spark, _imported_store(spark, tables_dir, "store-to-clean"), SPEC)[0]


def monthly_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges per calling number and month over the ingested store, cleaned so that no call is billed twice."""
    root = _imported_store(spark, tables_dir, "store-to-bill")
    run_ingest(spark, *landing_tables(spark, tables_dir), root, spec=SPEC)
    records, _ = cleaning.deduplicate_store(spark, root, SPEC)
    return billing.monthly_bills(records, read_table(spark, tables_dir, "feed_specs"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines set aside with their reason, written beside the store and read back."""
    files, lines = landing_tables(spark, tables_dir)
    folder = new_work_dir(spark, "quarantine")
    quarantined(landing.line_status(files, lines, SPEC)).write.parquet(folder)
    return spark.read.parquet(folder)


