"""Column type inference over text fields, as one aggregation.

A field is INT when every non-null value is an optional minus sign and digits within
32-bit range (leading zeros allowed), else BIGINT when all fit 64 bits, else DOUBLE when
every value is digits with at most one decimal point and an optional sign, else STRING.
Outer spaces make a value text; a field with no values is STRING.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _fails(c: Column, ok: Column) -> Column:
    return F.count(F.when(c.isNotNull() & ~ok, 1))


def infer_field_types(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field: field, n_values, inferred_type. One pass over the data."""
    aggs = []
    for i, name in enumerate(fields):
        c = F.col(name)
        integer = c.rlike(INTEGER_TEXT)
        aggs += [
            F.count(c).alias(f"n{i}"),
            _fails(c, integer & c.try_cast("int").isNotNull()).alias(f"i{i}"),
            _fails(c, integer & c.try_cast("bigint").isNotNull()).alias(f"b{i}"),
            _fails(c, c.rlike(DECIMAL_TEXT)).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("field"), F.col(f"n{i}").alias("n_values"),
                     F.when(F.col(f"n{i}") == 0, "STRING")
                     .when(F.col(f"i{i}") == 0, "INT")
                     .when(F.col(f"b{i}") == 0, "BIGINT")
                     .when(F.col(f"d{i}") == 0, "DOUBLE")
                     .otherwise("STRING").alias("inferred_type"))
            for i, name in enumerate(fields)]
    return stats.select(F.inline(F.array(*rows))).select(
        "field", F.col("n_values").cast("bigint").alias("n_values"), "inferred_type")
