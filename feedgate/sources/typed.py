"""Typed subscriber records: comma lines ``id,name,age,date`` without quoting.

``id`` and ``age`` are integers written as an optional minus sign and digits, within
32-bit range; ``name`` and ``date`` are kept exactly as landed. The day of a record is
the first ten characters of its date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedgate.sources.tables import spread

TYPED_SEP = ","
TYPED_N_FIELDS = 4
TYPED_DAY_WIDTH = 10


def strict_int(c: Column) -> Column:
    """Integer value of text that is an optional minus sign and digits in 32-bit range."""
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def day_of_date(date: Column, width: int = TYPED_DAY_WIDTH) -> Column:
    return F.when(F.length(date) >= width, F.substring(date, 1, width))


def split_typed(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Adds n_fields, raw id/age text, typed id, name, age, date and day to every line."""
    keep = keep if keep is not None else [c for c in df.columns]
    parts = F.split(F.col(line_col), TYPED_SEP, -1)
    tok = df.select(*keep, parts.alias("_f"))
    raw_id = F.get(F.col("_f"), 0)
    raw_age = F.get(F.col("_f"), 2)
    date = F.get(F.col("_f"), 3)
    return tok.select(
        *keep,
        F.size("_f").alias("n_fields"),
        strict_int(raw_id).alias("id"),
        F.get(F.col("_f"), 1).alias("name"),
        strict_int(raw_age).alias("age"),
        date.alias("date"),
        day_of_date(date).alias("day"),
    )


def typed_reason() -> Column:
    """First reason a split line cannot be a typed record, or null when it can."""
    return (F.when(F.col("n_fields") < TYPED_N_FIELDS, "short")
            .when(F.col("id").isNull(), "bad_id")
            .when(F.col("age").isNull(), "bad_age"))


def subscriber_landed_lines(files: DataFrame, lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    f = files.where(F.col("file_name").endswith(suffix)).select("file_id")
    return spread(lines.join(f, "file_id", "left_semi"))


def scan_typed_with_rejects(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records, set-aside lines with file_id, line_no, line and reason)."""
    split = split_typed(subscriber_landed_lines(files, lines), keep=["file_id", "line_no", "line"])
    reason = typed_reason()
    good = split.where(reason.isNull()).select("file_id", "line_no", "id", "name", "age", "date", "day")
    bad = split.where(reason.isNotNull()).select("file_id", "line_no", "line", reason.alias("reason"))
    return good, bad


def scan_typed_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    good, _ = scan_typed_with_rejects(files, lines)
    return good


def stored_typed_records(store: DataFrame) -> DataFrame:
    """Subscriber store lines split into id, name, age, date; day is the day folder."""
    split = split_typed(store, keep=["day_dir", "file_name", "line"])
    return split.select(F.col("day_dir").alias("day"), "file_name", "id", "name", "age", "date")


def with_day_partition(records: DataFrame) -> tuple[DataFrame, Observation]:
    """Typed records with ``part_day`` first; the observation counts rows without a day.

    The count is gathered while the rows are computed, so it costs no extra pass; read it
    with ``observation.get`` after an action on the returned rows.
    """
    observation = Observation("day_partition")
    out = records.select(F.col("day").alias("part_day"), "file_id", "line_no", "id", "name", "age", "date")
    observed = out.observe(observation, F.count(F.when(F.col("part_day").isNull(), 1)).alias("n_rejected"),
                           F.count(F.lit(1)).alias("n_rows"))
    return observed, observation
