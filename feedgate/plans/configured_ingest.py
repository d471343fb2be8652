"""Ingest of many feeds by their settings, in one plan.

A table of settings has one row per feed: the separator, the number of fields, and which fields
make the record key and the partition. The settings travel with each line, so feeds of different
layouts are split, keyed and matched by the same expressions, and a new feed is a new row.

The store is ``<root>/feed=<feed>/part_day=<day>/load_id=<load>`` with the columns file_id,
line_no, partition and fields, an array of all fields in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sinks.store import LEGACY_LOAD, write_load_output
from feedgate.sources.landing import is_blank, strip_line_end, unquote_field

FEED_STORE = ("file_id bigint, line_no int, partition string, fields array<string>, feed string, part_day string, "
              "load_id string")
# Characters that a partition must have at least, by store layout; they name its folder.
DAY_WIDTHS = {"two_level": 8, "day_files": 10}


def feed_settings(specs: DataFrame) -> DataFrame:
    """Settings ready for use: feed, source, sep, n_fields, keys, parts and day_width.

    ``key_fields`` reads ``4|5|6`` (positions from 0), ``part_fields`` ``3:yyyyMMdd|4:HHmmss``. Digits
    after a colon take so many first characters of the field, any other pattern the whole field.
    """
    keys = F.transform(F.split("key_fields", r"\|"), lambda k: F.trim(k).cast("int"))
    parts = F.transform(F.split("part_fields", r"\|"), lambda p: F.struct(
        F.trim(F.split_part(p, F.lit(":"), F.lit(1))).cast("int").alias("at"),
        F.split_part(p, F.lit(":"), F.lit(2)).try_cast("int").alias("width")))
    width = F.coalesce(*[F.when(F.col("store_layout") == k, F.lit(w)) for k, w in DAY_WIDTHS.items()])
    return specs.select("feed", F.concat_ws("_", "system", "feed").alias("source"), "sep", F.col("n_fields").cast("int").alias(
        "n_fields"), keys.alias("keys"), parts.alias("parts"), width.alias("day_width"))


def split_line(line: Column, sep: Column) -> Column:
    """Fields of a line by the separator in ``sep``, as the feed reader splits them; empty ones are null."""
    s = F.concat(F.lit(r"\Q"), sep, F.lit(r"\E"))
    token = F.concat(s, F.lit('("(?:[^"]++|"(?!'), s, F.lit(r'|\z))*+"(?='), s, F.lit(r"|\z)|[^"), s, F.lit("]*+)"))
    quoted = line.startswith('"') | line.contains(F.concat(sep, F.lit('"')))
    tokens = F.when(quoted, F.regexp_extract_all(F.concat(sep, line), token, F.lit(1))).otherwise(F.split(line, s, -1))
    return F.transform(tokens, unquote_field)


def partition_of(fields: Column, parts: Column) -> Column:
    def part(p: Column) -> Column:
        value = F.coalesce(F.get(fields, p["at"]), F.lit(""))
        return F.when(p["width"].isNull(), value).otherwise(F.substring(value, F.lit(1), p["width"]))
    return F.array_join(F.transform(parts, part), "")


def record_key_of(fields: Column, keys: Column, field_by_field: bool) -> Column:
    """The key fields, null as empty text: as a list, or run together without separator."""
    values = F.transform(keys, lambda k: F.coalesce(F.get(fields, k), F.lit("")))
    return values if field_by_field else F.array_join(values, "")


def configured_lines(files: DataFrame, lines: DataFrame, settings: DataFrame, suffixes: tuple[str, ...] = (".dat", ".csv")
                     ) -> DataFrame:
    """Every non-blank line of the configured feeds: file_id, line_no, feed, line, fields, partition and reason.

    ``reason`` is null for records, else short, long, no_partition (no first partition field) or
    short_partition. Feeds without settings are left out.
    """
    ends = F.lit(False)
    for suffix in suffixes:
        ends = ends | F.col("file_name").endswith(suffix)
    of_feed = files.where(ends).select("file_id", "feed").join(settings.drop("source"), "feed")
    text = lines.join(of_feed, "file_id").withColumn("text", strip_line_end("line")).where(~is_blank("text"))
    # One row out of an array of one keeps the line from being split again for every use.
    split = text.select("*", F.explode(F.array(split_line(F.col("text"), F.col("sep")))).alias("fields"))
    found = split.withColumn("partition", partition_of(F.col("fields"), F.col("parts")))
    reason = (F.when(F.size("fields") < F.col("n_fields"), "short").when(F.size("fields") > F.col("n_fields"), "long")
              .when(F.get("fields", F.get("parts", F.lit(0))["at"]).isNull(), "no_partition")
              .when(F.length("partition") < F.col("day_width"), "short_partition"))
    return found.select("file_id", "line_no", "feed", "line", "fields", "partition", reason.alias("reason"))


def read_feed_store(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FEED_STORE).option("basePath", root).parquet(root)


def write_feed_store(rows: DataFrame, settings: DataFrame, root: str, load_id: str) -> None:
    """Writes (feed, partition, fields and, if known, file_id and line_no) as one load."""
    lineage = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in (("file_id", "bigint"), ("line_no", "int"))]
    day = F.substring("partition", F.lit(1), F.col("day_width"))
    (rows.join(settings.select("feed", "day_width"), "feed")
     .select(*lineage, "partition", "fields", "feed", day.alias("part_day"), F.lit(load_id).alias("load_id"))
     .hint("rebalance", "feed", "part_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "part_day", "load_id").parquet(root))


def import_feed_rows(stored: DataFrame, settings: DataFrame, root: str) -> None:
    """Makes existing rows (feed, partition, fields) the base load of a store."""
    write_feed_store(stored, settings, root, LEGACY_LOAD)


def ingest_by_settings(spark: SparkSession, files: DataFrame, lines: DataFrame, specs: DataFrame, root: str,
                       load_id: str, rejects_dir: str, field_by_field: bool = False) -> DataFrame:
    """Adds the new records of all configured feeds to the store; returns them, read back.

    A record is new if its feed holds no row with its key in its partition. Repeats are all added,
    and missing partitions are created. Keys compare as their fields run together or, with
    ``field_by_field``, one by one. Lines that are no records go with their reason to the load's
    partition of ``rejects_dir``. A load that is run again replaces its own rows.
    """
    settings = feed_settings(specs)
    classified = configured_lines(files, lines, settings).persist()
    try:
        write_load_output(classified.where("reason is not null").select("file_id", "line_no", "feed", "line", "reason"),
                          rejects_dir, load_id)
        def keyed(rows: DataFrame) -> DataFrame:
            return rows.join(settings.select("feed", "keys"), "feed").withColumn(
                "record_key", record_key_of(F.col("fields"), F.col("keys"), field_by_field)).drop("keys")
        stored = keyed(read_feed_store(spark, root).where(F.col("load_id") != load_id)).select(
            "feed", "partition", "record_key").distinct()
        new = keyed(classified.where("reason is null")).join(stored, ["feed", "partition", "record_key"], "left_anti")
        write_feed_store(new, settings, root, load_id)
    finally:
        classified.unpersist()
    return read_feed_store(spark, root).where(F.col("load_id") == load_id)
