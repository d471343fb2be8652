"""End-to-end ingest: add batch records not yet stored in their partition.

``store' = store + { r in batch : no s in store has the same source, part_key and key fields }``,
where + keeps repeats. Stored rows never change; new partitions are created by the write.

One ingest is one load:

1. every landed line is parsed once and classified (batch row or the reason it is not);
2. the store is read for the (source, day) partitions the batch touches only, and only
   the key columns, excluding rows of this same load;
3. new rows are the batch rows with no stored match (a left anti join on the keys);
4. optionally, the colliding stored rows are written out as a report, before anything is
   appended, so the report never sees the load's own rows;
5. new rows are written as this load's partitions (dynamic overwrite), then the load is
   recorded in the ledger with its counts.

Because step 2 sees complete loads only and step 5 replaces only the load's own
folders, running a stopped load again with the same id ends with exactly the store an
uninterrupted run gives. A finished load is left alone, and its batch under another id adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.keys import match_column, match_keys, with_match_columns
from feedgate.operators.matching import duplicate_pairs, new_records, stored_match_keys
from feedgate.session import new_work_dir
from feedgate.sinks.store import (LEGACY_LOAD, committed_loads, committed_store, count_load, prune_to, read_ledger,
                                  read_load_output, read_partitions, read_side_table, record_load, side_path, touched_partitions,
                                  visible_loads, visible_rows, write_load_output, write_store)
from feedgate.sources.landing import classified_lines, good_rows
from feedgate.sources.legacy_store import read_store_tree, stored_rows
from feedgate.spec import CDR_SPEC, FeedSpec

REJECT_STATUSES = ("short", "long", "no_date", "short_partition")


@dataclass(frozen=True)
class IngestResult:
    load_id: str
    n_batch: int
    n_new: int
    n_duplicate: int
    n_rejected: int
    n_blank: int | None     # not kept in the ledger, so unknown for a load that was complete before


@dataclass(frozen=True)
class Compared:
    """A batch's comparison with the rows of ``loads``: ``found`` has the keys of the batch that they hold."""
    loads: list[str]
    found: DataFrame


def batch_fingerprint(files: DataFrame, suffix: str = ".dat") -> str:
    """A load id derived from the set of data files: same files, same id.

    An order-independent sum of 64-bit hashes of the file ids, computed distributedly.
    """
    row = (files.where(F.col("file_name").endswith(suffix)).select("file_id").distinct()
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("file_id").cast("decimal(38,0)")).alias("h"))
           .collect()[0])
    return f"b{row['n']}-{abs(int(row['h'] or 0)) % (1 << 62):x}"


def import_legacy_store(legacy: DataFrame, root: str, spec: FeedSpec = CDR_SPEC) -> None:
    """Writes rows of a legacy two-level store as the base load of a store.

    The source and partition of each row come from its file path, so rows keep the
    partition they were filed under.
    """
    rows = stored_rows(legacy, spec).select("source", "part_key", *spec.columns)
    write_store(rows, root, LEGACY_LOAD, spec.day_width, spec)


def import_store_tree(spark: SparkSession, tree: str, root: str, spec: FeedSpec = CDR_SPEC) -> None:
    """Brings an existing store, a folder tree of text files, into the store at ``root`` as its base load.

    Every well-formed line becomes a row of the partition it was filed under; nothing is moved or
    de-duplicated. Lines with another number of fields are set aside with their file, see
    ``read_import_rejects``. A missing tree is an error.
    """
    malformed = F.col("n_fields") != spec.n_fields
    # Opening very many small files takes most of the time, so they are read once for both outputs.
    rows = read_store_tree(spark, tree, spec).withColumn("raw_line", F.when(malformed, F.col("raw_line"))).persist(StorageLevel.DISK_ONLY)
    try:
        write_load_output(rows.where(malformed).select("file_path", "raw_line", "n_fields"), side_path(root, "_import_rejects"), LEGACY_LOAD)
        write_store(rows.where(~malformed), root, LEGACY_LOAD, spec.day_width, spec)
    finally:
        rows.unpersist()


def read_import_rejects(spark: SparkSession, root: str) -> DataFrame:
    """file_path, raw_line and n_fields of the lines that ``import_store_tree`` set aside."""
    return read_load_output(spark, side_path(root, "_import_rejects"), LEGACY_LOAD, "file_path string, raw_line string, n_fields int")


def status_and_partitions(classified: DataFrame, spec: FeedSpec = CDR_SPEC
                          ) -> tuple[dict[str, int], list[tuple[str, str]] | None]:
    """Line counts by status and the touched (source, day) pairs, from one aggregation.

    Only batch rows are grouped by partition; other lines are grouped by status alone, so
    the result has at most one row per touched partition plus one per status.
    """
    good = F.col("status") == "good"
    rows = (classified.groupBy("status", F.when(good, F.col("source")).alias("source"),
                               F.when(good, F.substring("part_key", 1, spec.day_width)).alias("part_day"))
            .agg(F.count(F.lit(1)).alias("n")).collect())
    counts: dict[str, int] = {}
    pairs = []
    for r in rows:
        counts[r["status"]] = counts.get(r["status"], 0) + r["n"]
        if r["status"] == "good":
            pairs.append((r["source"], r["part_day"]))
    return counts, pairs


def stored_for_batch(spark: SparkSession, root: str, batch: DataFrame, load_id: str,
                     spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Store rows the batch can collide with: touched partitions, other complete loads only."""
    touched = prune_to(committed_store(spark, root, spec), touched_partitions(batch, spec.day_width))
    return touched.where(F.col("load_id") != F.lit(load_id))


def ingest_feed(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str,
                load_id: str | None = None, spec: FeedSpec = CDR_SPEC,
                report_path: str | None = None) -> IngestResult:
    """Adds the new records of the landed ``.dat`` files to the store at ``root``.

    ``report_path``, when given, receives the duplicate report (one row per colliding
    batch row and stored row) in its ``load_id=<load>`` partition, before the append.
    Lines that cannot enter the batch are kept beside the store with their reason (see
    ``read_rejects``). A load that the ledger lists as complete is never written again.
    """
    return ingest_lines(spark, classified_lines(files, lines, spec), root, load_id or batch_fingerprint(files), spec, report_path)


def ingest_lines(spark: SparkSession, classified: DataFrame, root: str, load_id: str, spec: FeedSpec = CDR_SPEC,
                 report_path: str | None = None, compared: Compared | None = None) -> IngestResult:
    """``ingest_feed`` for lines that ``classified_lines`` has parsed.

    Rows of loads that these lines were ``compared`` with before are not read again.
    """
    done = read_ledger(spark, root).where(F.col("load_id") == load_id).first()
    if done:
        return IngestResult(load_id, done["n_new"] + done["n_duplicate"], done["n_new"], done["n_duplicate"],
                            done["n_rejected"], None)
    # The line as landed is only kept where it is set aside.
    raw = F.when(F.col("status").isin(*REJECT_STATUSES), F.col("raw_line"))
    classified = classified.withColumn("raw_line", raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = good_rows(classified, spec)
        counts, pairs = status_and_partitions(classified, spec)
        stored = read_partitions(spark, root, pairs, spec).where(visible_rows(spark, root))
        rejects = classified.where(F.col("status").isin(*REJECT_STATUSES))
        write_load_output(rejects.select("file_id", "line_no", "source", "raw_line", "status"), side_path(root, "_rejects"), load_id)
        if report_path:
            write_load_output(duplicate_pairs(batch, stored, spec), report_path, load_id)
        if compared:
            keys = ["source", "part_key", *spec.key_columns]
            stored = stored.where(~F.col("load_id").isin(compared.loads)).select(*keys).union(compared.found.select(*keys))
        write_store(new_records(batch, stored, spec), root, load_id, spec.day_width, spec)
    finally:
        classified.unpersist()
    n_new = count_load(spark, root, load_id, spec)
    n_batch = counts.get("good", 0)
    n_rejected = sum(counts.get(s, 0) for s in REJECT_STATUSES)
    record_load(spark, root, load_id, n_new, n_batch - n_new, n_rejected)
    return IngestResult(load_id, n_batch, n_new, n_batch - n_new, n_rejected, counts.get("blank", 0))


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the loads of a store set aside: file_id, line_no, source, raw_line, status, load_id."""
    return read_side_table(spark, root, "_rejects")


def parsed_once(spark: SparkSession, files: DataFrame, lines: DataFrame, by: str, spec: FeedSpec) -> DataFrame:
    """The classified lines of ``files`` in a folder per value of ``by``, a column of theirs or of the
    files, so that each of several loads reads only its own lines."""
    classified = classified_lines(files, lines, spec)
    if by not in classified.columns:
        classified = classified.join(files.select("file_id", by).distinct(), "file_id")
    path = new_work_dir(spark, "parsed-lines")
    classified.write.partitionBy(by).parquet(path)
    return spark.read.schema(classified.schema).parquet(path)


def _pending_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Data files that no earlier run-by-run ingest took."""
    return files.where(F.col("file_name").endswith(".dat")).join(
        read_side_table(spark, root, "_files").select("file_id").distinct(), "file_id", "left_anti")


def compare_runs(spark: SparkSession, parsed: DataFrame, root: str, spec: FeedSpec = CDR_SPEC) -> Compared:
    """Compares the batch rows of all runs with the store as it is now.

    The keys found are written in a folder per run, so a run reads only its own.
    """
    batch = good_rows(parsed, spec)
    pairs = [tuple(r) for r in touched_partitions(batch, spec.day_width).collect()]
    loads = visible_loads(spark, root)
    stored = read_partitions(spark, root, pairs, spec).where(visible_rows(spark, root) & F.col("load_id").isin(loads))
    keyed = with_match_columns(parsed.where("status = 'good'"), spec).select("run_id", *match_keys(spec))
    found = keyed.join(stored_match_keys(stored, spec), match_keys(spec), "left_semi").select(
        "run_id", "source", "part_key", *[F.col(match_column(c)).alias(c) for c in spec.key_columns])
    path = new_work_dir(spark, "keys-found")
    found.write.partitionBy("run_id").parquet(path)
    return Compared(loads, spark.read.schema(found.schema).parquet(path))


def ingest_runs(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str,
                spec: FeedSpec = CDR_SPEC) -> list[IngestResult]:
    """Ingests the landing runs one after another in run order.

    Each run is one load (``run-<n>``) against the store the earlier runs left, committed
    before the next starts. Files taken before are skipped, so a stopped sequence resumes
    where it stopped. Files that join a run after it was committed form a further load of
    that run, and files without a run are taken last. The loop is over runs, never over rows.
    The rows stored before the first run are compared with all runs at once; each run is then
    compared with what was committed since.
    """
    done = committed_loads(spark, root)
    pending = _pending_files(spark, files, root)
    runs = [r["run_id"] for r in pending.select("run_id").distinct().orderBy(F.col("run_id").asc_nulls_last()).collect()]
    if not runs:
        return []
    parsed, results = parsed_once(spark, pending, lines, "run_id", spec), []
    compared = compare_runs(spark, parsed, root, spec)
    for run in runs:
        run_files = pending.where(F.col("run_id").eqNullSafe(F.lit(run).cast("int")))
        load_id = f"run-{run}" if run is not None else f"no-run-{batch_fingerprint(run_files)}"
        if load_id in done:
            load_id = f"{load_id}-{batch_fingerprint(run_files)}"
        of_run = F.col("run_id").eqNullSafe(F.lit(run).cast("int"))
        results.append(ingest_lines(spark, parsed.where(of_run).drop("run_id"), root, load_id, spec,
                                    compared=Compared(compared.loads, compared.found.where(of_run))))
        write_load_output(run_files.select("file_id"), side_path(root, "_files"), load_id)
    return results


def store_with_origin(spark: SparkSession, root: str, load_id: str, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """The store read back, rows of ``load_id`` marked 'added' and all others 'stored'."""
    store = committed_store(spark, root, spec, missing_ok=False)
    origin = F.when(F.col("load_id") == F.lit(load_id), "added").otherwise("stored")
    return store.select(origin.alias("origin"), "source", "part_day", "part_key", *spec.columns)


def ingest_feeds_concurrently(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str,
                              load_prefix: str | None = None, spec: FeedSpec = CDR_SPEC,
                              max_parallel: int = 4) -> list[IngestResult]:
    """Runs one ingest per feed at the same time, all into one store.

    The jobs share the session and the store root. They never write the same folder:
    a feed's rows carry its own source, the first partition level, and each job writes
    through its own staging folder. Rows of different feeds never match each other, so
    the store afterwards equals that of one ingest of all feeds.
    """
    from concurrent.futures import ThreadPoolExecutor

    prefix = load_prefix or batch_fingerprint(files)
    feeds = [(r["system"], r["feed"]) for r in
             files.where(F.col("file_name").endswith(".dat")).select("system", "feed").distinct().collect()]

    parsed = parsed_once(spark, files, lines, "source", spec)

    def one(feed: tuple[str, str]) -> IngestResult:
        source = "_".join(feed)
        return ingest_lines(spark, parsed.where(F.col("source") == source), root, f"{prefix}-{source}", spec)

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        return list(pool.map(one, feeds))
