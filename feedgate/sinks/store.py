"""The partitioned record store.

Layout: ``<root>/source=<source>/part_day=<yyyyMMdd>/load_id=<load>/part-*.parquet`` with
columns ``part_key`` and ``_c0``..``_cN``. Parquet keeps null and empty text apart, reads
only the columns a job needs, and the partition folders let a job read only the days a
batch touches.

Each load (an import, an ingest run) writes into its own ``load_id`` folders with
dynamic partition overwrite. Writing the same load again replaces exactly its own
folders, so a load that stopped partway is finished by running it again with the same
id, and no reader ever sees a half-written task file: tasks write into a staging folder
that the job commit moves into place. Folders whose names start with ``_`` or ``.`` are
ignored by readers; the load ledger lives in ``_loads``.

A load counts from the moment the ledger lists it: ``committed_store`` shows only rows of such
loads, so one that stopped midway is invisible until it has been run again to its end.

Stored files are never edited. A change to stored rows writes the new content of the partitions
it touches as loads of their own and then one small record in ``_withdrawals``, which hides the
old rows and shows the new ones at the same moment (see ``rewrite_partitions``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedgate.spec import CDR_SPEC, FeedSpec

PARTITION_COLUMNS = ["source", "part_day", "load_id"]
COMPRESSION = "zstd"     # stored rows take about a third less space than with the default codec
LEGACY_LOAD = "legacy"
MERGED_LOAD = "merged"
# What lies beside the rows, in a partition per load: the ledger, lines that were set aside, the
# files each load took, and loads that were withdrawn, as a whole or in some partitions only.
SIDE_TABLES = {
    "_rejects": "file_id bigint, line_no int, source string, raw_line string, status string, load_id string",
    "_files": "file_id bigint, load_id string",
    "_withdrawals": "withdrawn array<string>, restored array<string>, "
                    "partitions array<struct<source: string, part_day: string>>, load_id string",
}

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("n_new", T.LongType()),
    T.StructField("n_duplicate", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def store_schema(spec: FeedSpec = CDR_SPEC) -> T.StructType:
    """part_key, the lineage of the row (landed file and line, null for imported rows),
    the fields, then the partition columns."""
    fields = [T.StructField("part_key", T.StringType()), T.StructField("file_id", T.LongType()),
              T.StructField("line_no", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in spec.columns]
    fields += [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS]
    return T.StructType(fields)


def is_missing_path(exc: AnalysisException) -> bool:
    """Whether a read failed only because its folder does not exist yet."""
    return exc.getCondition() == "PATH_NOT_FOUND"


def empty_store(spark: SparkSession, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    return spark.createDataFrame([], store_schema(spec))


def read_store(spark: SparkSession, root: str, spec: FeedSpec = CDR_SPEC,
               missing_ok: bool = True) -> DataFrame:
    """All rows on disk, also of loads that are not complete (see ``committed_store``).

    Partition values are exact text, never inferred as numbers.

    A missing root is an empty store when ``missing_ok`` (a first load), else an error.
    """
    try:
        return (spark.read.schema(store_schema(spec)).option("basePath", root)
                .parquet(root))
    except AnalysisException as exc:
        if missing_ok and is_missing_path(exc):
            return empty_store(spark, spec)
        raise


def touched_partitions(batch: DataFrame, day_width: int = 8) -> DataFrame:
    """Distinct (source, part_day) of a batch."""
    return batch.select("source", F.substring("part_key", 1, day_width).alias("part_day")).distinct()


def prune_to(store: DataFrame, touched: DataFrame) -> DataFrame:
    """Store rows of the touched (source, part_day) only.

    The pairs, one per partition folder and so a list of folder names rather than of rows,
    become a filter on the partition columns, which the scan applies before it reads a file.
    """
    pairs = touched.collect()
    return store.where(_pairs_filter(pairs)) if pairs else store.limit(0)


def partition_filter(partitions: list, part_day: str = "part_day") -> Column:
    """Rows of the listed (source, part_day) partitions; a missing value is one of its own."""
    folder = F.concat(F.coalesce(part_day, F.lit("")), F.lit("/"), F.coalesce("source", F.lit("")))
    return folder.isin([f"{p['part_day'] or ''}/{p['source'] or ''}" for p in partitions])


def _pairs_filter(pairs) -> F.Column:
    days = sorted({r["part_day"] for r in pairs})
    sources = sorted({r["source"] for r in pairs})
    exact = F.struct("source", "part_day").isin(
        [F.struct(F.lit(r["source"]).alias("source"), F.lit(r["part_day"]).alias("part_day")) for r in pairs])
    return F.col("part_day").isin(days) & F.col("source").isin(sources) & exact


def read_partitions(spark: SparkSession, root: str, pairs: list[tuple[str, str]],
                    spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Store rows of the listed (source, part_day) pairs; only their files are read.

    The values are compared as partition values, so any text is found again, however the
    file system escapes it in a folder's name.
    """
    if not pairs:
        return empty_store(spark, spec)
    return read_store(spark, root, spec).where(_pairs_filter([{"source": s, "part_day": d} for s, d in pairs]))


def write_store(rows: DataFrame, root: str, load_id: str | Column, day_width: int = 8,
                spec: FeedSpec = CDR_SPEC) -> None:
    """Writes rows (source, part_key, _c0.._cN, optionally file_id and line_no) as load
    ``load_id`` of the store, or each row as the load that a column names.

    Rows are rebalanced by partition before writing: adaptive execution splits a busy day
    over several tasks and packs quiet days together, so no task holds a hot day alone
    and days do not scatter into many small files.
    """
    lineage = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
               for c, t in (("file_id", "bigint"), ("line_no", "int"))]
    out = rows.select(
        "part_key", *lineage, *spec.columns, "source",
        F.substring("part_key", 1, day_width).alias("part_day"),
        F.lit(load_id).alias("load_id"))
    (out.hint("rebalance", "source", "part_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*PARTITION_COLUMNS).parquet(root))


def count_load(spark: SparkSession, root: str, load_id: str, spec: FeedSpec = CDR_SPEC) -> int:
    """Rows a load holds, counted from its own folders only (Parquet footers, no data read)."""
    return read_store(spark, root, spec).where(F.col("load_id") == load_id).count()


def write_load_output(rows: DataFrame, folder: str, load_id: str) -> None:
    """Writes a load's side output (a report, set-aside lines) into ``<folder>/load_id=<load>``.

    Only that partition is replaced, so running the load again replaces its own output
    and leaves other loads' outputs in the folder as they are.
    """
    (rows.withColumn("load_id", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(folder))


def _read_or_none(spark: SparkSession, path: str, schema: str | T.StructType, base: str) -> DataFrame:
    """The rows under ``path``; a folder that nothing was written to holds none."""
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(path)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return spark.createDataFrame([], schema)


def read_load_output(spark: SparkSession, folder: str, load_id: str, schema: str | T.StructType) -> DataFrame:
    """The side output of one load, without its partition column; no rows if the load had none."""
    return _read_or_none(spark, f"{folder.rstrip('/')}/load_id={load_id}", schema, folder)


def side_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_side_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of ``SIDE_TABLES`` of a store."""
    return _read_or_none(spark, side_path(root, name), SIDE_TABLES[name], side_path(root, name))


def carry_over(spark: SparkSession, root: str, target: str) -> None:
    """Copies the ledger and the other side tables of a store to the folder that will replace it.

    The new folder holds no rows that were replaced within a partition, so those records stay behind.
    """
    for name in SIDE_TABLES:
        table = read_side_table(spark, root, name)
        table = table.where("partitions is null") if name == "_withdrawals" else table
        table.write.partitionBy("load_id").parquet(side_path(target, name))
    read_ledger(spark, root).write.partitionBy("load_id").parquet(ledger_path(target))


def ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/_loads"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_none(spark, ledger_path(root), LEDGER_SCHEMA, ledger_path(root))


def committed_loads(spark: SparkSession, root: str) -> set[str]:
    """Ids of loads recorded as complete. The ledger has one small row per load."""
    return {r["load_id"] for r in read_ledger(spark, root).select("load_id").collect()}


def withdrawn_loads(spark: SparkSession, root: str) -> tuple[set[str], set[str]]:
    """(loads taken back everywhere, loads that put rows back or in place of others)."""
    rows = read_side_table(spark, root, "_withdrawals").collect()
    return ({x for r in rows if r["partitions"] is None for x in r["withdrawn"]}, {x for r in rows for x in r["restored"]})


def visible_loads(spark: SparkSession, root: str) -> list[str]:
    """Loads whose rows count: the imported store and every complete load that was not withdrawn."""
    gone, restored = withdrawn_loads(spark, root)
    return sorted(({LEGACY_LOAD, MERGED_LOAD} | committed_loads(spark, root) | restored) - gone)


def replaced_rows(spark: SparkSession, root: str) -> Column:
    """Whether a later change has put other rows in place of a row.

    It reads partition columns only, so a scan skips the files of replaced rows.
    """
    replaced = F.lit(False)
    for r in read_side_table(spark, root, "_withdrawals").where("partitions is not null").collect():
        replaced = replaced | (F.col("load_id").isin(r["withdrawn"]) & partition_filter(r["partitions"]))
    return replaced


def visible_rows(spark: SparkSession, root: str) -> Column:
    """Whether readers should see a stored row."""
    return F.col("load_id").isin(visible_loads(spark, root)) & ~replaced_rows(spark, root)


def committed_store(spark: SparkSession, root: str, spec: FeedSpec = CDR_SPEC, missing_ok: bool = True) -> DataFrame:
    """The store as readers should see it: rows of complete loads only, without those that were replaced."""
    return read_store(spark, root, spec, missing_ok).where(visible_rows(spark, root))


def load_origin(load_id: str) -> str:
    """The load that first brought the rows of ``load_id``, which a rewrite may have copied."""
    return load_id.split("~")[0]


def rewrite_partitions(spark: SparkSession, root: str, rows: DataFrame, partitions: list, spec: FeedSpec = CDR_SPEC,
                       replaced: list[str] | None = None) -> None:
    """Shows ``rows`` in place of what the listed (source, part_day) partitions hold.

    ``rows`` name in ``load_id`` the load that brought each, may be computed from the store itself, and
    may also belong to other partitions, which then gain them. They are computed once. ``replaced`` limits the rows that
    go to those of some loads. Nothing changes for readers until the last, small write, so a
    change that stops midway leaves the store as it was. The old files stay until the next
    compaction; the listed partitions are folder names, not rows.
    """
    hidden = visible_loads(spark, root) if replaced is None else replaced
    change = uuid.uuid4().hex[:12]
    origin = F.substring_index("load_id", "~", 1)
    write_store(rows, root, F.concat(origin, F.lit(f"~{change}")), spec.day_width, spec)
    written = read_store(spark, root, spec).where(F.col("load_id").endswith(f"~{change}"))
    shown = [r["load_id"] for r in written.select("load_id").distinct().collect()]
    record = [(hidden, shown, [(p["source"], p["part_day"]) for p in partitions])]
    write_load_output(spark.createDataFrame(record, SIDE_TABLES["_withdrawals"].rsplit(",", 1)[0]),
                      side_path(root, "_withdrawals"), f"change-{change}")


def record_load(spark: SparkSession, root: str, load_id: str, n_new: int, n_duplicate: int,
                n_rejected: int) -> None:
    """Records the load in the ledger, after its rows are committed.

    Each load has its own ledger partition, written through a private staging folder, so
    loads that commit at the same time never share a temporary folder, and recording a
    load twice keeps one record.
    """
    row = [(load_id, int(n_new), int(n_duplicate), int(n_rejected), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    (spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(ledger_path(root)))
