"""Insert-if-absent for typed subscriber records into existing day folders.

A record is added when its day folder exists and no stored record of that day has the
same id, name (exact text) and age. Records of unknown days are skipped and counted,
never creating a folder. Bad lines are set aside with their reason, and the duplicate
pairs are written out before the append.

Store layout: ``<root>/day=<yyyy-MM-dd>/load_id=<load>/part-*.parquet`` with columns id,
name, age, date and the lineage file_id, line_no (null for imported records).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedgate.operators.typed import TYPED_MATCH, duplicates_by_columns, in_known_days
from feedgate.sinks.store import LEGACY_LOAD, is_missing_path, read_load_output, write_load_output

TYPED_PARTITIONS = ["day", "load_id"]
TYPED_STORE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("date", T.StringType()),
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("day", T.StringType()), T.StructField("load_id", T.StringType()),
])


@dataclass(frozen=True)
class TypedIngestResult:
    load_id: str
    n_added: int
    n_skipped_unknown_day: int
    n_rejected: int
    n_duplicate_pairs: int


def read_typed_store(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(TYPED_STORE_SCHEMA).option("basePath", root).parquet(root)
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return spark.createDataFrame([], TYPED_STORE_SCHEMA)


def write_typed_store(rows: DataFrame, root: str, load_id: str) -> None:
    lineage = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
               for c, t in (("file_id", "bigint"), ("line_no", "int"))]
    out = rows.select("id", "name", "age", "date", *lineage, "day", F.lit(load_id).alias("load_id"))
    (out.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*TYPED_PARTITIONS).parquet(root))


def import_typed_store(stored: DataFrame, root: str) -> None:
    """Writes split stored records (day, id, name, age, date) as the base load."""
    write_typed_store(stored, root, LEGACY_LOAD)


def ingest_typed_records(spark: SparkSession, batch: DataFrame, rejects: DataFrame, days: DataFrame,
                         root: str, load_id: str, side_dir: str) -> TypedIngestResult:
    """Adds the new typed records of ``batch`` to the store at ``root``.

    ``rejects`` (set-aside lines) and the duplicate pairs go to the load's partitions of
    ``side_dir/rejects`` and ``side_dir/duplicates`` first.
    """
    stored = read_typed_store(spark, root).where(F.col("load_id") != F.lit(load_id))
    write_load_output(rejects, f"{side_dir}/rejects", load_id)
    duplicates = duplicates_by_columns(batch, stored)
    write_load_output(duplicates, f"{side_dir}/duplicates", load_id)
    known = in_known_days(batch, days)
    keys = stored.select(*TYPED_MATCH).distinct()
    new = known.join(keys, TYPED_MATCH, "left_anti")
    write_typed_store(new, root, load_id)
    n_batch = batch.count()
    n_known = known.count()
    n_added = read_typed_store(spark, root).where(F.col("load_id") == F.lit(load_id)).count()
    n_rejected = read_load_output(spark, f"{side_dir}/rejects", load_id, rejects.schema).count()
    n_dup = read_load_output(spark, f"{side_dir}/duplicates", load_id, duplicates.schema).count()
    return TypedIngestResult(load_id, n_added, n_batch - n_known, n_rejected, n_dup)
