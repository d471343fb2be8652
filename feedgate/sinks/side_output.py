"""Rows written in one pass, with those that were set aside kept apart.

``<folder>/set_aside=false`` holds the rows whose ``reason`` is null and ``<folder>/set_aside=true``
the others, so neither reader touches the other's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_apart(rows: DataFrame, folder: str) -> None:
    """Writes ``rows``, which have a ``reason`` and a ``line``; the line is only kept where it was set aside."""
    aside = F.col("reason").isNotNull()
    (rows.withColumns({"line": F.when(aside, F.col("line")), "set_aside": aside})
     .write.partitionBy("set_aside").parquet(folder))


def read_kept(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows without a reason, with the columns of ``schema``."""
    return spark.read.schema(f"{schema}, set_aside boolean").parquet(folder).where("not set_aside").drop("set_aside")


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """file_id, line_no, line as it landed, and reason of the others."""
    schema = "file_id bigint, line_no int, line string, reason string, set_aside boolean"
    return spark.read.schema(schema).parquet(folder).where("set_aside").drop("set_aside")
