"""The landing zone: files that arrived from the switches and their text lines.

A landing zone is two tables. ``files`` has one row per landed file (``file_id``,
``system``, ``feed``, ``file_name``, ``landed_at``, ``run_id``); ``lines`` has one row per
text line (``file_id``, ``line_no``, ``line``). ``read_landing_folder`` builds both from
real folders of text files; the parsing below works on either.

Parsing rules for a delimited feed line:

* one trailing carriage return is the line end, not data;
* an empty or white-space-only line is blank and gives no record;
* fields are split on the separator, except that a field which starts and ends with a
  double quote is one field with the quotes removed, and may hold the separator;
* an empty field is null; nothing is trimmed; fields past the declared count are
  dropped and missing ones are null. ``n_fields`` keeps the count that was found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.keys import part_key
from feedgate.sources.tables import spread
from feedgate.spec import CDR_SPEC, FeedSpec


class MissingFeedError(FileNotFoundError):
    """A feed folder that a scan was asked to read does not exist."""


def _java_quote(sep: str) -> str:
    return re.escape(sep)


def field_token_pattern(sep: str) -> str:
    """Java regex matching one separator and the field after it.

    The line is prefixed with one separator, so every field, the first included, is
    preceded by one. A quoted field runs from an opening quote to the first quote that
    is followed by a separator or the end of the line. The repeats are possessive, so the
    matcher keeps no state for each character and a field may have any length.
    """
    s = _java_quote(sep)
    return rf'{s}("(?:[^"]++|"(?!{s}|\z))*+"(?={s}|\z)|[^{s}]*+)'


def strip_line_end(c: str | Column) -> Column:
    """Removes one trailing carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"\r\z", "")


def is_blank(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"^\s*\z")


def split_fields(c: str | Column, sep: str) -> Column:
    """Splits a line into its raw field tokens (quotes still on).

    Lines with no field that opens with a quote take a plain split; only the others
    pay for the quote-aware pattern.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = _java_quote(sep)
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), col), F.lit(field_token_pattern(sep)), 1)
    return F.when(col.rlike(rf'(^|{s})"'), quoted).otherwise(F.split(col, s, -1))


def unquote_field(token: Column) -> Column:
    """Removes the outer quotes of a quoted field and turns empty text into null."""
    is_quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    value = F.when(is_quoted, F.substring(token, F.lit(2), F.length(token) - 2)).otherwise(token)
    return F.nullif(value, F.lit(""))


def parsed_fields(df: DataFrame, spec: FeedSpec, keep: list[str]) -> DataFrame:
    """Adds ``n_fields`` and ``_c0``..``_cN`` parsed from ``line`` to every row.

    The parsed values are produced by one ``inline`` of a one-element array of structs, so
    filters on them stay above it and the line is split once, however many predicates
    and projections read the fields.
    """
    tok = df.select(*keep, "line", split_fields("line", spec.sep).alias("_tokens"))
    parsed = F.struct(F.size("_tokens").alias("n_fields"),
                      *[unquote_field(F.get(F.col("_tokens"), i)).alias(c) for i, c in enumerate(spec.columns)])
    return tok.select(*keep, "line", F.inline(F.array(parsed)))


def files_with_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return files.where(F.col("file_name").endswith(suffix))


def require_feeds(files: DataFrame, feeds: list[tuple[str, str]]) -> None:
    """Raises ``MissingFeedError`` when a requested ``(system, feed)`` folder has no files.

    Only the distinct folder names present are gathered, never file rows.
    """
    if not feeds:
        return
    wanted = F.struct(F.col("system"), F.col("feed"))
    present = {
        (r["system"], r["feed"])
        for r in files.where(wanted.isin([F.struct(F.lit(s), F.lit(f)) for s, f in feeds]))
        .select("system", "feed").distinct().collect()
    }
    missing = [f"{s}/{f}" for s, f in feeds if (s, f) not in present]
    if missing:
        raise MissingFeedError(f"feed folder not found: {', '.join(missing)}")


def landed_lines(files: DataFrame, lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of the files whose name ends in ``suffix``, with the file's source.

    Output: file_id, line_no, source, line (one trailing carriage return removed) and
    raw_line (as landed).
    """
    f = files_with_suffix(files, suffix).select(
        "file_id", F.concat_ws("_", "system", "feed").alias("source"))
    joined = spread(lines.join(f, "file_id"))
    return joined.select("file_id", "line_no", "source",
                         strip_line_end("line").alias("line"), F.col("line").alias("raw_line"))


def parse_feed_lines(df: DataFrame, spec: FeedSpec = CDR_SPEC, keep: list[str] | None = None) -> DataFrame:
    """Parses the ``line`` column of non-blank lines into ``n_fields`` and ``_c0``..``_cN``."""
    keep = keep if keep is not None else [c for c in df.columns if c not in ("line", "raw_line")]
    return parsed_fields(df.where(~is_blank("line")), spec, keep).drop("line")


def scan_feed(files: DataFrame, lines: DataFrame, spec: FeedSpec = CDR_SPEC, suffix: str = ".dat",
              feeds: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every non-blank line of the ``suffix`` files as a row of ``spec.n_fields`` text fields.

    Reads by a fixed all-text layout, with no type inference. Non-data names such as
    ``_SUCCESS`` and ``.txt`` are skipped by the suffix. When ``feeds`` is given, a
    missing feed folder is an error rather than an empty batch.
    """
    if feeds:
        require_feeds(files, feeds)
    return parse_feed_lines(landed_lines(files, lines, suffix), spec)


def split_malformed(scanned: DataFrame, spec: FeedSpec = CDR_SPEC) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows without ``n_fields``, set-aside rows with ``n_fields``).

    The test is on the field count computed from the whole line, so the result does not
    depend on which columns a later step reads.
    """
    good = scanned.where(F.col("n_fields") == spec.n_fields).drop("n_fields")
    bad = scanned.where(F.col("n_fields") != spec.n_fields)
    return good, bad


def scan_drop_malformed(files: DataFrame, lines: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    good, _ = split_malformed(scan_feed(files, lines, spec), spec)
    return good


def with_partition_key(df: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    return df.withColumn("part_key", part_key(spec))


def batch_filter(spec: FeedSpec = CDR_SPEC) -> Column:
    """A well-formed row enters the batch when it has a date and a full day in its key."""
    date_col = spec.part_columns[0]
    return F.col(date_col).isNotNull() & (F.length("part_key") >= spec.day_width)


def batch_rows(files: DataFrame, lines: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """The batch: well-formed, dated rows with source and part_key.

    Columns: file_id, line_no, source, part_key, _c0.._cN.
    """
    good = with_partition_key(scan_drop_malformed(files, lines, spec), spec)
    return good.where(batch_filter(spec)).select(
        "file_id", "line_no", "source", "part_key", *spec.columns)


def classified_lines(files: DataFrame, lines: DataFrame, spec: FeedSpec = CDR_SPEC,
                     suffix: str = ".dat") -> DataFrame:
    """Every line of the ``suffix`` files, parsed once and classified.

    Columns: file_id, line_no, source, raw_line, status, n_fields, part_key, _c0.._cN.
    status is 'blank', 'short' or 'long' (field count), 'no_date' (no date field),
    'short_partition' (partition key under a day's width) or 'good' (a batch row).
    """
    parsed = parsed_fields(landed_lines(files, lines, suffix), spec,
                           ["file_id", "line_no", "source", "raw_line"])
    date_col = F.col(spec.part_columns[0])
    status = (F.when(is_blank("line"), "blank")
              .when(F.col("n_fields") < spec.n_fields, "short")
              .when(F.col("n_fields") > spec.n_fields, "long")
              .when(date_col.isNull(), "no_date")
              .when(F.length(part_key(spec)) < spec.day_width, "short_partition")
              .otherwise("good"))
    return parsed.select("file_id", "line_no", "source", "raw_line", status.alias("status"), "n_fields",
                         part_key(spec).alias("part_key"), *spec.columns)


def line_status(files: DataFrame, lines: DataFrame, spec: FeedSpec = CDR_SPEC,
                suffix: str = ".dat") -> DataFrame:
    """file_id, line_no, source, raw_line and status of every line (see ``classified_lines``)."""
    return classified_lines(files, lines, spec, suffix).select(
        "file_id", "line_no", "source", "raw_line", "status")


def good_rows(classified: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """The batch rows of a classified landing: file_id, line_no, source, part_key, fields."""
    return classified.where(F.col("status") == "good").select(
        "file_id", "line_no", "source", "part_key", *spec.columns)


def read_landing_folder(spark: SparkSession, root: str, suffix: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Reads a landing folder ``<root>/<system>/<feed>/<file>`` into (files, lines) tables.

    Line numbers are exact and computed without sending a file to one task: each file
    split is numbered locally, and the offset of a split is the row count of the splits
    before it in the same file. Names starting with ``_`` or ``.`` are skipped by the
    reader; ``landed_at`` is the file's modification time, and a file that is filled again
    under its old name gets a new ``file_id``. Files with no bytes hold no
    lines and are not listed, since Spark's file readers skip them.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    raw = reader.text(root).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_row"),
    )
    split_counts = raw.groupBy("path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    from pyspark.sql.window import Window

    w = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split_counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = raw.join(offsets, ["path", "block_start"]).select(
        "path", "landed_at",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"))
    parts = r"([^/]+)/([^/]+)/([^/]+)$"
    file_id = F.xxhash64("path", "landed_at").alias("file_id")
    files = (numbered.select("path", "landed_at").distinct()
             .select(file_id, "path",
                     F.regexp_extract("path", parts, 1).alias("system"),
                     F.regexp_extract("path", parts, 2).alias("feed"),
                     F.regexp_extract("path", parts, 3).alias("file_name"),
                     "landed_at", F.lit(None).cast("int").alias("run_id")))
    lines_df = numbered.select(file_id, "line_no", "line")
    return files, lines_df
