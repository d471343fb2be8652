"""Reports over the landing zone and the store: validation, inventories and statistics.

All of them are grouped aggregations, which Spark combines map-side before the
shuffle, so a hot key (a busy day, a calling number on a tenth of the lines) costs one
partial row per task rather than a skewed reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.keys import match_columns, with_match_columns
from feedgate.sources.legacy_store import path_part_day, path_part_key, path_source
from feedgate.spec import CDR_SPEC, FeedSpec


def first_landing(files: DataFrame) -> DataFrame:
    """Per (system, feed, file_name): the earliest landing, by landed_at then file_id."""
    return (files.groupBy("system", "feed", "file_name")
            .agg(F.min(F.struct("landed_at", "file_id")).alias("_first"))
            .select("system", "feed", "file_name",
                    F.col("_first.file_id").alias("first_file_id")))


def with_relanded(files: DataFrame) -> DataFrame:
    """Adds first_file_id and relanded (an earlier file had the same system, feed, name)."""
    return (files.join(first_landing(files), ["system", "feed", "file_name"], "left")
            .withColumn("relanded", F.col("file_id") != F.col("first_file_id")))


def landing_validation(files: DataFrame, status: DataFrame, suffix: str = ".dat") -> DataFrame:
    """One row per landed ``suffix`` file with its line counts by status and relanded.

    ``status`` is the output of ``line_status``. Empty files give zeros.
    """
    def n(s: str) -> F.Column:
        return F.count(F.when(F.col("status") == s, 1))

    counts = status.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), n("blank").alias("n_blank"), n("short").alias("n_short"),
        n("long").alias("n_long"),
        (n("no_date") + n("short_partition")).alias("n_no_date"), n("good").alias("n_good"))
    data_files = with_relanded(files.where(F.col("file_name").endswith(suffix)))
    cols = ["n_lines", "n_blank", "n_short", "n_long", "n_no_date", "n_good"]
    return (data_files.join(counts, "file_id", "left")
            .select("file_id", F.concat_ws("_", "system", "feed").alias("source"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
                    "relanded"))


def replayed_files(files: DataFrame, lines: DataFrame, suffix: str = ".dat") -> DataFrame:
    """Files landed again under a name already landed, and whether the lines are the same.

    Lines are compared position by position with the first landing's lines: the copy is
    the same when both have the same number of lines and every line is equal. Only the lines
    of files that landed again and of their first landings are joined.
    """
    data = with_relanded(files.where(F.col("file_name").endswith(suffix)))
    replays = data.where("relanded").select("file_id", "file_name", "first_file_id")
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    r_lines = lines.join(replays.select("file_id", "first_file_id"), "file_id")
    firsts = replays.select(F.col("first_file_id").alias("file_id")).distinct()
    f_lines = lines.join(firsts, "file_id", "left_semi").select(F.col("file_id").alias("first_file_id"), "line_no", F.col("line").alias("first_line"))
    equal = (r_lines.join(f_lines, ["first_file_id", "line_no"], "inner")
             .where(F.col("line") == F.col("first_line"))
             .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_equal")))
    first_counts = counts.select(F.col("file_id").alias("first_file_id"), F.col("n_lines").alias("n_first"))
    out = (replays.join(counts, "file_id", "left").join(first_counts, "first_file_id", "left")
           .join(equal, "file_id", "left"))
    n_lines = F.coalesce("n_lines", F.lit(0))
    same = (n_lines == F.coalesce("n_first", F.lit(0))) & (F.coalesce("n_equal", F.lit(0)) == n_lines)
    return out.select("file_id", "file_name", "first_file_id", n_lines.cast("bigint").alias("n_lines"),
                      same.alias("same_lines"))


def relanded_file_diff(files: DataFrame, lines: DataFrame, sep: str = "|", suffix: str = ".dat") -> DataFrame:
    """The lines in which a file that landed again differs from its first landing.

    Equal lines pair off first, each once, in line order, so moved lines are no change. What is
    left pairs off by the text before the first ``sep``: 'changed'. The rest is 'added' (line_no
    of the later file) or 'removed' (line_no of the first).
    """
    data = with_relanded(files.where(F.col("file_name").endswith(suffix)))
    replays = data.where("relanded").select("file_id", "first_file_id")

    def paired(new: DataFrame, old: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy("file_id", by).orderBy("line_no")
        n = new.select("file_id", by, F.row_number().over(order).alias("k"), "line_no", F.col("line").alias("new_line"))
        o = old.select("file_id", by, F.row_number().over(order).alias("k"), F.col("line_no").alias("first_line_no"),
                       F.col("line").alias("old_line"))
        return n.join(o, ["file_id", by, "k"], "full")

    both = paired(replays.join(lines, "file_id").withColumn("text", F.col("line")),
                  replays.join(lines.withColumnRenamed("file_id", "first_file_id"), "first_file_id").withColumn(
                      "text", F.col("line")), "text")
    record = F.substring_index("line", sep, 1).alias("record")
    new = both.where("first_line_no is null").select("file_id", "line_no", F.col("new_line").alias("line"))
    old = both.where("line_no is null").select("file_id", F.col("first_line_no").alias("line_no"), F.col("old_line").alias("line"))
    change = F.when(F.col("line_no").isNull(), "removed").when(F.col("first_line_no").isNull(), "added").otherwise("changed")
    return paired(new.select("*", record), old.select("*", record), "record").select(
        "file_id", change.alias("change"), F.coalesce("line_no", "first_line_no").alias("line_no"), "first_line_no",
        "old_line", "new_line")


def rows_by_lag(flags: DataFrame, files: DataFrame, day_width: int = 8) -> DataFrame:
    """Per source and days between call and landing: rows, new rows and the running share.

    ``flags`` are batch rows with is_duplicate. Rows whose day is no date are left out.
    """
    landed = files.select("file_id", F.to_date("landed_at").alias("landed"))
    call_day = F.try_to_date(F.substring("part_key", 1, day_width), "yyyyMMdd")
    counts = flags.join(landed, "file_id").select("source", F.datediff("landed", call_day).alias("days_late"), "is_duplicate").where(
        "days_late is not null").groupBy("source", "days_late").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(~F.col("is_duplicate"), 1)).alias("n_new"))
    whole = Window.partitionBy("source")        # of the counts: one row per day of lag
    return counts.withColumn("share_within", F.sum("n_rows").over(whole.orderBy("days_late")) / F.sum("n_rows").over(whole))


def current_entries(loads: DataFrame) -> DataFrame:
    """The entry of each load that counts: the latest, then the one with the largest entry_id."""
    return loads.groupBy("load_id").agg(F.max(F.struct(
        "committed_at", "entry_id", *[c for c in loads.columns if c not in ("load_id", "committed_at", "entry_id")])).alias("last")).select(
        "load_id", "last.*")


def store_as_of(loads: DataFrame, rows: DataFrame, moment: dt.datetime) -> DataFrame:
    """``rows`` of the loads that were committed at or before ``moment``.

    A load that was entered again counts from its last entry on, and rows of a load without an
    entry never do. Only the small ledger is reduced; the rows are filtered where they lie.
    """
    then = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    committed = current_entries(loads).where(F.col("committed_at").cast("timestamp_ntz") <= then)
    return rows.join(committed.select("load_id"), "load_id", "left_semi")


def store_audit(loads: DataFrame, rows: DataFrame) -> DataFrame:
    """Every load in the ledger ``loads`` or with ``rows``: recorded counts, rows present and a status.

    See ``current_entries`` for loads with several entries.
    """
    recorded = ["n_new", "n_duplicate", "n_rejected"]
    ledger = current_entries(loads).select("load_id", *recorded, F.lit(True).alias("entered"))
    present = rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    status = (F.when(F.col("entered").isNull(), "not_in_ledger").when(F.col("n_new").isNull(), "no_count")
              .when(n < F.col("n_new"), "rows_missing").when(n > F.col("n_new"), "rows_extra").otherwise("ok"))
    return ledger.join(present, "load_id", "full").select("load_id", *recorded, n.cast("bigint").alias("n_present"), status.alias("status"))


def late_arrivals(batch: DataFrame, files: DataFrame, min_days: int = 3, day_width: int = 8) -> DataFrame:
    """Batch rows whose file landed more than ``min_days`` days after their call day."""
    landed = files.select("file_id", F.to_date("landed_at").alias("_landed"))
    part_day = F.substring("part_key", 1, day_width)
    call_day = F.try_to_date(part_day, "yyyyMMdd")
    df = (batch.select("file_id", "line_no", part_day.alias("part_day"), call_day.alias("_call"))
          .join(landed, "file_id")
          .where(F.col("_call").isNotNull())
          .withColumn("days_late", F.datediff("_landed", "_call")))
    return df.where(F.col("days_late") > min_days).select(
        "file_id", "line_no", "part_day", F.date_format("_landed", "yyyyMMdd").alias("landed_day"),
        F.col("days_late").cast("int").alias("days_late"))


def duplicate_rate_by_day(flags: DataFrame, day_width: int = 8) -> DataFrame:
    """Per (source, part_day): batch rows, rows already stored and their share."""
    return (flags.groupBy("source", F.substring("part_key", 1, day_width).alias("part_day"))
            .agg(F.count(F.lit(1)).alias("n_batch"),
                 F.count(F.when(F.col("is_duplicate"), 1)).alias("n_duplicate"))
            .withColumn("share", (F.col("n_duplicate") / F.col("n_batch")).cast("double")))


def store_internal_duplicates(stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Record keys stored more than once in one partition, with their distinct row count.

    Two aggregations: whole rows first, each by a digest of its content (null apart from empty
    text), then keys. Both combine map-side, and only keys and digests are shuffled.
    """
    keyed = with_match_columns(stored, spec)
    mcols = match_columns(spec)
    content = F.md5(F.to_json(F.struct("file_path", *spec.columns)).cast("binary")).alias("content")
    whole = keyed.groupBy("source", "part_key", *mcols, content).agg(
        F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy("source", "part_key", *mcols).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col("n_rows") >= 2).select(
        "source", "part_key", *[F.col(m).alias(c) for m, c in zip(mcols, spec.key_columns)],
        F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_distinct").cast("bigint").alias("n_distinct"))


def misfiled_store_rows(store: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Stored rows whose path partition differs from their own date and time."""
    from feedgate.functions.keys import part_key

    ppk = path_part_key("file_path")
    return (store.where(ppk.isNull() | (ppk != part_key(spec)))
            .select("file_path", "_c0", "_c3", "_c4", ppk.alias("path_part_key")))


def legacy_time_rows(store: DataFrame, width: int = 6) -> DataFrame:
    """Stored rows whose time lost its leading zeros, with the padded partition key."""
    return (store.where(F.col("_c4").rlike(rf"^[0-9]{{1,{width - 1}}}\z"))
            .select("file_path", "_c0", "_c3", "_c4",
                    F.concat(F.coalesce("_c3", F.lit("")), F.lpad("_c4", width, "0")).alias("fixed_part_key")))


def file_inventory(store: DataFrame) -> DataFrame:
    """One row per stored file: source, part_key, part_day and its row count."""
    return (store.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("file_path", path_source("file_path").alias("source"),
                    path_part_key("file_path").alias("part_key"),
                    path_part_day("file_path").alias("part_day"), "n_rows"))


def partition_inventory(store: DataFrame) -> DataFrame:
    """One row per day folder: distinct second-level folders, files and rows.

    Files are counted first (one row each), then days, so distinct counts need no
    distinct aggregate over all rows.
    """
    per_file = store.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    per_key = (per_file.groupBy(path_part_day("file_path").alias("part_day"),
                                path_part_key("file_path").alias("_pk"))
               .agg(F.count(F.lit(1)).alias("_files"), F.sum("_n").alias("_rows")))
    return per_key.groupBy("part_day").agg(
        F.count(F.lit(1)).alias("n_part_keys"), F.sum("_files").cast("bigint").alias("n_files"),
        F.sum("_rows").cast("bigint").alias("n_rows"))


def typed_partition_inventory(days: DataFrame, store: DataFrame) -> DataFrame:
    """Every listed day folder and every other day that holds files, with file counts."""
    counts = store.groupBy("day_dir").agg(F.count(F.lit(1)).alias("n_files"))
    listed = days.select("day_dir").distinct().withColumn("listed", F.lit(True))
    return (listed.join(counts, "day_dir", "full")
            .select("day_dir", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def top_values_per_group(df: DataFrame, group: str, value: str, k: int, rank_name: str = "rank",
                         buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent non-null values per group, ties broken by value.

    Counting is a grouped aggregation. Ranking then runs in two levels so that no task
    sorts all values of a busy group: first the top ``k`` within each (group, hash bucket
    of the value), then the top ``k`` of those at most ``buckets * k`` rows per group.
    Every value of the overall top ``k`` is in the top ``k`` of its bucket, so the result
    is exact.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col(value).asc()]
    local = (counts.withColumn("_bucket", F.pmod(F.xxhash64(value), F.lit(buckets)))
             .withColumn("_local", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
             .where(F.col("_local") <= k))
    return (local.withColumn(rank_name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col(rank_name) <= k).drop("_bucket", "_local"))


def partition_stats(store: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Per (source, part_day) of a store read back: rows, added rows, part keys and keys."""
    keyed = with_match_columns(store, spec)
    mcols = match_columns(spec)
    per_key = keyed.groupBy("source", "part_day", "part_key", *mcols).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("origin") == "added", 1)).alias("_added"))
    per_pk = per_key.groupBy("source", "part_day", "part_key").agg(
        F.sum("_n").alias("_n"), F.sum("_added").alias("_added"), F.count(F.lit(1)).alias("_keys"))
    return per_pk.groupBy("source", "part_day").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.sum("_added").cast("bigint").alias("n_added"),
        F.count(F.lit(1)).alias("n_part_keys"), F.sum("_keys").cast("bigint").alias("n_keys"))
