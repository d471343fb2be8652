"""Duplicate tests and histories for typed subscriber records.

A batch record duplicates a stored one when both lie on the same day and have equal
``id`` and ``age`` (as integers) and equal ``name`` (exact text, case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TYPED_MATCH = ["day", "id", "name", "age"]


def typed_record_key() -> F.Column:
    """id, name and age run together with no separator, integers in plain decimal."""
    return F.concat(F.col("id").cast("string"), F.col("name"), F.col("age").cast("string"))


def duplicates_by_columns(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per (batch record, stored record) pair that match.

    Columns: file_id, line_no, day, record_key. A batch record matching two stored files
    gives two rows.
    """
    s = stored.select(*TYPED_MATCH)
    return (batch.select("file_id", "line_no", *TYPED_MATCH)
            .join(s, TYPED_MATCH, "inner")
            .select("file_id", "line_no", "day", typed_record_key().alias("record_key")))


def in_known_days(batch: DataFrame, days: DataFrame) -> DataFrame:
    """Batch records whose day equals a known day folder name exactly."""
    known = days.select(F.col("day_dir").alias("day")).distinct()
    return batch.join(known, "day", "left_semi").select(*batch.columns)


def typed_new_records(batch: DataFrame, stored: DataFrame, days: DataFrame) -> DataFrame:
    """Records that would be added: on a known day and matching no stored record."""
    keys = stored.select(*TYPED_MATCH).distinct()
    return in_known_days(batch, days).join(keys, TYPED_MATCH, "left_anti").select(*batch.columns)


def possible_date(date: Column) -> Column:
    """Whether text is exactly ``yyyy-MM-dd HH:mm:ss`` and names a moment that exists."""
    return F.coalesce(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
                      & F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd").isNotNull(), F.lit(False))


def subscriber_history(records: DataFrame) -> DataFrame:
    """Every name and age of a subscriber with the period it held.

    Of several records with one id and date the last by name, then by age, counts. Neighbours in
    time with equal name and age are one version; a name that returns later starts a new one. The
    last version has no end. Repeats are reduced before the shuffle by id, so a subscriber's
    window holds one small row for each moment at which they registered.
    """
    moments = records.groupBy("id", "date").agg(F.max(F.struct("name", "age")).alias("who"))
    in_time = Window.partitionBy("id").orderBy("date")
    begins = F.coalesce(~F.col("who").eqNullSafe(F.lag("who").over(in_time)), F.lit(True))
    numbered = moments.withColumn("begins", begins.cast("int")).withColumn("version", F.sum("begins").over(in_time).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.first("who").alias("who"), F.min("date").alias("valid_from"), F.count(F.lit(1)).alias("n_records"))
    return versions.select("id", "version", "who.name", "who.age", "valid_from",
                           F.lead("valid_from").over(Window.partitionBy("id").orderBy("version")).alias("valid_to"), "n_records")
