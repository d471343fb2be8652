"""Reading the landing and store tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SPREAD_SETTING = "spark.feedgate.spreadLines"


def spread(df: DataFrame) -> DataFrame:
    """Redistributes rows over the cores before a costly parse, where the session asks for it.

    A Parquet file is split by row groups, so a table written as one large row group is read
    and parsed by one task. Setting ``spark.feedgate.spreadLines`` to true adds a round-robin
    shuffle for such tables. It is off by default, and no plan depends on the input's size.
    """
    session = df.sparkSession
    if session.conf.get(SPREAD_SETTING, "false") == "true":
        return df.repartition(session.sparkContext.defaultParallelism)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(landing_files, landing_lines) of the call-record landing zone."""
    return read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "landing_lines")
