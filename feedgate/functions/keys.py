"""Key columns: record key, partition key, day partition and the match columns.

Every key treats a null field as empty text and never parses or trims a value, so a
key is the exact text the feed carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.spec import CDR_SPEC, FeedSpec


def null_as_empty(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def concat_key(cols: list[str]) -> Column:
    """Fields run together with no separator, nulls as empty text ('1','23' equals '12','3')."""
    return F.concat(*[null_as_empty(c) for c in cols])


def record_key(spec: FeedSpec = CDR_SPEC) -> Column:
    return concat_key(spec.key_columns)


def part_key(spec: FeedSpec = CDR_SPEC) -> Column:
    """Date and time fields concatenated, never parsed or padded."""
    return concat_key(spec.part_columns)


def day_of(part_key_col: str | Column, width: int = 8) -> Column:
    """The day partition: the first ``width`` characters of a partition key."""
    col = F.col(part_key_col) if isinstance(part_key_col, str) else part_key_col
    return F.substring(col, 1, width)


def match_column(c: str) -> str:
    return f"m{c}"


def match_columns(spec: FeedSpec = CDR_SPEC) -> list[str]:
    """Names of the per-field match columns (field value, null as empty text)."""
    return [match_column(c) for c in spec.key_columns]


def with_match_columns(df: DataFrame, spec: FeedSpec = CDR_SPEC) -> DataFrame:
    """Adds one exact-text match column per key field.

    Joining on the separate fields, instead of on their concatenation, keeps shifted
    values such as ('1', '23') and ('12', '3') apart.
    """
    return df.withColumns({match_column(c): null_as_empty(c) for c in spec.key_columns})


def match_keys(spec: FeedSpec = CDR_SPEC) -> list[str]:
    """Join keys of the duplicate test: source, partition key and every key field."""
    return ["source", "part_key", *match_columns(spec)]
