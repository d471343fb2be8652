"""Tables that the operators write in between, and the identity of a document."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.session import new_work_dir


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder in the cluster's shared folder and reads it back.

    Later steps then start from files that survive the loss of any executor, and the steps
    before are not repeated.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[out] = path
    return out


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()      # that ``written`` made, by table


def discard(*tables: DataFrame) -> None:
    """Deletes the folders that ``written`` made for these tables, once no later step reads them."""
    for table in tables:
        jvm, conf = table.sparkSession._jvm, table.sparkSession.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(conf).delete(folder, True)


def held_out(doc_id: str, parts: int, part: int):
    """Whether crc32 of the id's text leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def lowest_hashed(rows: DataFrame, n_rows: int, limit: int, key: str = "h") -> DataFrame:
    """The ``limit`` rows whose hash ``key`` is lowest, of ``n_rows`` rows.

    Only hashes below a bound that about twice as many rows meet are sorted, so what the tasks
    send to be merged does not grow with the input.
    """
    share = min(1.0, (2 * limit + 1000) / max(1, n_rows))
    bound = int(-(1 << 63) + share * ((1 << 64) - 2048))
    return rows.where(F.col(key) <= bound).orderBy(*rows.columns).limit(limit)
