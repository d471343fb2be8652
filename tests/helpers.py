"""Building small landing zones and stores from rows written in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("system", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("run_id", T.IntegerType()),
])
LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
STORE_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(25)]
                            + [T.StructField("file_path", T.StringType())])

SYSTEM, FEED = "sw", "cdr"
SOURCE = f"{SYSTEM}_{FEED}"


def cdr(date="20171014", time="133842", a="a", b="b", payload="1", seq="1", **extra) -> list:
    """A 25-field record: (_c3, _c4, _c5, _c6) and a payload field; others fixed."""
    f = [seq, "sw1", "voice", date, time, a, b, "x7", "x8", "x9", "x10", "x11", payload, "note",
         "x14", "15/10/2017", "60", "x17", "x18", "x19", "20", "21", "B", "XTS", "x24"]
    for k, v in extra.items():
        f[int(k.removeprefix("_c"))] = v
    return f


def line_of(fields: list, sep: str = "|") -> str:
    return sep.join("" if v is None else v for v in fields)


def landing(spark: SparkSession, files: list[tuple], lines: list[tuple]) -> tuple[DataFrame, DataFrame]:
    """files: (file_id, file_name[, run_id[, day]]); lines: (file_id, line_no, line)."""
    frows = []
    for f in files:
        file_id, name = f[0], f[1]
        run = f[2] if len(f) > 2 else 1
        day = f[3] if len(f) > 3 else 1
        frows.append((file_id, SYSTEM, FEED, name, dt.datetime(2017, 10, day, 12, 0, file_id % 60), run))
    return (spark.createDataFrame(frows, FILES_SCHEMA),
            spark.createDataFrame(lines, LINES_SCHEMA))


def legacy_store(spark: SparkSession, records: list[list]) -> DataFrame:
    """Stored rows filed by their own date and time in the two-level layout."""
    rows = []
    for r in records:
        pk = (r[3] or "") + (r[4] or "")
        rows.append((*r, f"cdrstore/{pk}/{pk[:8]}/Incoming_{SOURCE}_merge_{pk}.dat"))
    return spark.createDataFrame(rows, STORE_SCHEMA)
