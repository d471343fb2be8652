"""Duplicate tests between a batch and a store, written as joins.

A batch row duplicates a stored row when both have the same source and partition key
and equal key fields, each compared as exact text with null equal to empty text.

Scale notes. The store side of every existence test is first reduced to its distinct
match keys: the aggregation combines map-side, so a key stored a million times costs one
row per task before the shuffle, and the join then meets at most one stored row per key.
The aggregate's output is already hash-partitioned on the join keys, so the join does
not shuffle it again. The batch side may be skewed; adaptive execution splits skewed
partitions of the left side of semi, anti and outer joins. Whether a side is broadcast
is decided at run time from its measured size.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.keys import concat_key, match_columns, match_keys, with_match_columns
from feedgate.spec import CDR_SPEC, FeedSpec


def stored_match_keys(stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Distinct (source, part_key, key fields) of the stored rows."""
    return with_match_columns(stored, spec).select(*match_keys(spec)).distinct()


def new_records(batch: DataFrame, stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Batch rows whose key is absent from their own partition of the store.

    Repeats inside the batch all stay: the batch is never de-duplicated against itself.
    """
    keyed = with_match_columns(batch, spec)
    return (keyed.join(stored_match_keys(stored, spec), match_keys(spec), "left_anti")
            .select(*batch.columns))


def flag_existing(batch: DataFrame, stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Every batch row with ``is_duplicate``: true when at least one stored row matches."""
    hits = stored_match_keys(stored, spec).withColumn("_hit", F.lit(True))
    return (with_match_columns(batch, spec)
            .join(hits, match_keys(spec), "left")
            .select(*batch.columns, F.coalesce("_hit", F.lit(False)).alias("is_duplicate")))


def duplicate_pairs(batch: DataFrame, stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """One row per (batch row, stored row) pair that match.

    Columns: file_id, line_no (of the batch row) and every stored column. Multiplicity is
    kept: two batch rows and three stored rows with one key give six rows. Only the
    batch's key columns are shuffled, not its payload.
    """
    b = with_match_columns(batch, spec).select("file_id", "line_no", *match_keys(spec))
    s = with_match_columns(stored.drop("file_id", "line_no"), spec)
    return b.join(s, match_keys(spec), "inner").drop(*match_columns(spec))


def skipped_updates(batch: DataFrame, stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Batch rows with stored matches of which none has the same content.

    Columns: file_id, line_no, source, part_key, n_stored (the matches, repeats counted) and
    changed, the numbers of the fields in which no match has the batch row's value. Null equals
    empty text. Equal stored rows are counted before the join, so repeats add no pairs.
    """
    payload = [c for c in spec.columns if c not in spec.key_columns]
    rows = with_match_columns(batch, spec).select("file_id", "line_no", *match_keys(spec), *payload)
    contents = with_match_columns(stored, spec).groupBy(*match_keys(spec), *[
        F.coalesce(c, F.lit("")).alias(f"old{c}") for c in payload]).agg(F.count(F.lit(1)).alias("n"))
    same = [F.coalesce(c, F.lit("")) == F.col(f"old{c}") for c in payload]
    compared = rows.join(contents, match_keys(spec)).groupBy("file_id", "line_no", "source", "part_key").agg(
        F.sum("n").alias("n_stored"), F.max(reduce(and_, same)).alias("unchanged"),
        F.array(*[F.max(s) for s in same]).alias("found"))
    fields = F.array(*[F.lit(spec.columns.index(c)) for c in payload])
    return compared.where(~F.col("unchanged")).select(
        "file_id", "line_no", "source", "part_key", "n_stored",
        F.filter(fields, lambda f, i: ~F.get("found", i)).alias("changed"))


def rows_in_new_partitions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose (source, part_key) the store does not hold at all."""
    parts = stored.select("source", "part_key").distinct()
    return batch.join(parts, ["source", "part_key"], "left_anti").select(*batch.columns)


def rows_in_known_partitions(batch: DataFrame, partitions: DataFrame, on: list[str]) -> DataFrame:
    """Batch rows whose partition exists; ``partitions`` is reduced to distinct keys first."""
    return batch.join(partitions.select(*on).distinct(), on, "left_semi")


def with_concat_key(df: DataFrame, spec: FeedSpec = CDR_SPEC, name: str = "record_key") -> DataFrame:
    return df.withColumn(name, concat_key(spec.key_columns))


def new_records_concat_key(batch: DataFrame, stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """As ``new_records``, but keys compare as their separator-free concatenation."""
    keys = with_concat_key(stored, spec, "_ck").select("source", "part_key", "_ck").distinct()
    return (with_concat_key(batch, spec, "_ck")
            .join(keys, ["source", "part_key", "_ck"], "left_anti")
            .select(*batch.columns))


def _all_fields_equal(spec: FeedSpec, left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in spec.key_columns:
        cond = cond & (F.coalesce(F.col(f"{left}.{c}"), F.lit("")) == F.coalesce(F.col(f"{right}.{c}"), F.lit("")))
    return cond


def concat_key_collisions(batch: DataFrame, stored: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Pairs whose concatenated keys are equal while the key fields are not all equal.

    Columns: file_id, line_no, file_path, stored_c0, record_key.
    """
    b = with_concat_key(batch, spec).select("file_id", "line_no", "source", "part_key", "record_key",
                                            *spec.key_columns).alias("b")
    s = with_concat_key(stored, spec).select("file_path", "source", "part_key", "record_key", "_c0",
                                             *[F.col(c) for c in spec.key_columns if c != "_c0"]).alias("s")
    joined = b.join(s, (F.col("b.source") == F.col("s.source")) & (F.col("b.part_key") == F.col("s.part_key"))
                    & (F.col("b.record_key") == F.col("s.record_key")), "inner")
    return joined.where(~_all_fields_equal(spec, "b", "s")).select(
        F.col("b.file_id").alias("file_id"), F.col("b.line_no").alias("line_no"),
        F.col("s.file_path").alias("file_path"), F.col("s._c0").alias("stored_c0"),
        F.col("b.record_key").alias("record_key"))


def expand_key_groups(batch: DataFrame, new: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """For each new (source, part_key, record_key), every batch row of that source and key.

    This is how a merge keyed by the separator-free key alone gathers rows, whatever
    the partition of the fetched row. Columns: target_part_key, file_id, line_no,
    part_key, source. The group side is distinct, so each batch row meets each target once.
    """
    groups = (with_concat_key(new, spec)
              .select("source", F.col("part_key").alias("target_part_key"), "record_key").distinct())
    rows = with_concat_key(batch, spec).select("source", "record_key", "file_id", "line_no", "part_key")
    return rows.join(groups, ["source", "record_key"], "inner").select(
        "target_part_key", "file_id", "line_no", "part_key", "source")


def first_in_order(batch: DataFrame, order_cols: list[str], spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Keeps, per (source, part_key, key fields), the one row first by ``order_cols``.

    The order columns must identify a row. Each group is reduced to its least ordering
    struct by an aggregation, which combines map-side, so a hot group never lands whole in
    one task; the winners are then picked by a join on the row identity.
    """
    keyed = with_match_columns(batch, spec)
    order = F.struct(*[F.col(c) for c in order_cols])
    winners = keyed.groupBy(*match_keys(spec)).agg(F.min(order).alias("_first")).select(
        *[F.col(f"_first.{c}").alias(c) for c in order_cols])
    return batch.join(winners, order_cols, "left_semi")


def added_in_sequence(batch: DataFrame, stored: DataFrame, step_cols: list[str],
                      spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Rows that a step-by-step ingest adds when the batch arrives in steps.

    Steps are ordered by ``step_cols`` (a run number, or landing time then file id). A row
    is added when no stored row matches it and no row of an earlier step shares its key;
    rows of one step that repeat each other are all added. This equals ingesting the
    steps one after another, each against the store the earlier steps left, because an
    earlier row with the same key is either added (and then matches) or itself matched a
    stored row (which matches this row too). Computed in one pass: the earliest step per
    key comes from a map-side-combined aggregation.
    """
    fresh = with_match_columns(new_records(batch, stored, spec), spec)
    step = F.struct(*[F.col(c) for c in step_cols])
    firsts = (with_match_columns(batch, spec).groupBy(*match_keys(spec))
              .agg(F.min(step).alias("_first_step")))
    return (fresh.join(firsts, match_keys(spec), "inner")
            .where(F.col("_first_step") == step)
            .select(*batch.columns))
