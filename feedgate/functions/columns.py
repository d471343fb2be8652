"""Column functions: date normalisation, store paths, line rendering and field picking."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedgate.spec import LEGACY_STORE_ROOT

# SQL body of the date normaliser, over a value {v} and a pattern {p}. Patterns are built
# from the fixed-width letters yyyy (4 digits), MM (2) and dd (2) plus literal characters,
# so a value fits a pattern exactly when it has the pattern's length, its letter
# positions hold digits and every other character equals the pattern's. The date must
# exist (no 30 February); nothing is rolled over or guessed.
NORMALIZE_DATE_SQL = """
CASE WHEN {v} IS NULL OR {p} IS NULL THEN NULL
     WHEN instr({p}, 'yyyy') = 0 OR instr({p}, 'MM') = 0 OR instr({p}, 'dd') = 0 THEN NULL
     WHEN length({v}) <> length({p}) THEN NULL
     WHEN overlay(overlay(overlay({v} PLACING 'yyyy' FROM instr({p}, 'yyyy') FOR 4)
                  PLACING 'MM' FROM instr({p}, 'MM') FOR 2)
                  PLACING 'dd' FROM instr({p}, 'dd') FOR 2) <> {p} THEN NULL
     WHEN NOT (substr({v}, instr({p}, 'yyyy'), 4) RLIKE '^[0-9]{{4}}$'
               AND substr({v}, instr({p}, 'MM'), 2) RLIKE '^[0-9]{{2}}$'
               AND substr({v}, instr({p}, 'dd'), 2) RLIKE '^[0-9]{{2}}$') THEN NULL
     ELSE date_format(try_to_date(concat_ws('-', substr({v}, instr({p}, 'yyyy'), 4),
                                                substr({v}, instr({p}, 'MM'), 2),
                                                substr({v}, instr({p}, 'dd'), 2)), 'yyyy-MM-dd'),
                      'yyyyMMdd')
END"""

DATE_FUNCTION_NAME = "normalize_date"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_date(value_sql: str, pattern_sql: str) -> Column:
    """yyyyMMdd text of a date given in a pattern, or null when it does not fit.

    Both arguments are SQL expressions, such as a column name and a quoted pattern:
    ``normalize_date('_c15', sql_literal('dd/MM/yyyy'))``.
    """
    return F.expr(NORMALIZE_DATE_SQL.format(v=value_sql, p=pattern_sql))


def register_date_function(spark: SparkSession, name: str = DATE_FUNCTION_NAME) -> str:
    """Registers ``name(value, pattern)`` as a session SQL function; returns the name.

    It is a SQL function, not a Python one, so it runs inside generated code and the
    pattern may differ from row to row.
    """
    body = NORMALIZE_DATE_SQL.format(v="value", p="pattern")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING, pattern STRING) "
              f"RETURNS STRING RETURN {body}")
    return name


def target_path(part_key_col: str = "part_key", source_col: str = "source",
                root: str = LEGACY_STORE_ROOT, day_width: int = 8) -> Column:
    """Store file path of a row in the legacy two-level layout:
    ``<root>/<part_key>/<day>/Incoming_<source>_merge_<part_key>.dat``."""
    pk = F.col(part_key_col)
    return F.concat(F.lit(f"{root}/"), pk, F.lit("/"), F.substring(pk, 1, day_width),
                    F.lit("/Incoming_"), F.col(source_col), F.lit("_merge_"), pk, F.lit(".dat"))


def rows_to_lines(cols: list[str], sep: str = ",", null_as: str = "null") -> Column:
    """The columns joined by ``sep``, each null written as ``null_as``; no escaping."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_as)) for c in cols])


def extract_field(line: str | Column, sep: str, position: int, trim: bool = True) -> Column:
    """Field ``position`` (zero-based) of a split line, outer spaces removed; null if missing."""
    col = F.col(line) if isinstance(line, str) else line
    import re

    value = F.get(F.split(col, re.escape(sep), -1), position)
    return F.trim(value) if trim else value
