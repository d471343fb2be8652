"""Estimates against exact brute-force values, and the watermark dropping late rows."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from feedgate import jobs
from feedgate.functions.keys import match_columns, with_match_columns
from feedgate.session import new_work_dir
from feedgate.streaming.landing_stream import hourly_counts_with_watermark, landed_line_stream
from tests.helpers import cdr, line_of


def test_distinct_keys_within_tolerance(spark, sf001):
    est = {(r["source"], r["part_day"]): r["keys_estimate"]
           for r in jobs.approx_distinct_keys_per_day(spark, sf001).collect()}
    stored = with_match_columns(jobs.legacy_stored(spark, sf001))
    exact = {(r["source"], r["part_day"]): r["n"] for r in
             stored.groupBy("source", "part_day").agg(
                 F.count_distinct(F.struct("part_key", *match_columns())).alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.03 * exact[k] for k in exact)


def test_duplicate_share_within_tolerance(spark, sf001):
    est = {r["source"]: r["share_estimate"] for r in jobs.approx_duplicate_share(spark, sf001).collect()}
    flags = jobs.flag_existing(spark, sf001).join(jobs.landed_batch(spark, sf001).select("file_id", "line_no", "source"),
                                                   ["file_id", "line_no"])
    exact = {r["source"]: r["s"] for r in
             flags.groupBy("source").agg(F.avg(F.col("is_duplicate").cast("double")).alias("s")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_callers_are_complete_and_bounded(spark, sf001):
    got = {r["calling_number"]: r["rows_estimate"] for r in jobs.approx_top_callers(spark, sf001).collect()}
    batch = jobs.landed_batch(spark, sf001)
    total = batch.count()
    counts = {r["_c5"]: r["n"] for r in batch.where("_c5 IS NOT NULL").groupBy("_c5")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    must = {k for k, n in counts.items() if n >= 0.01 * total}
    assert must <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(got[k] - counts[k]) <= 0.05 * counts[k] for k in got)


def test_watermark_drops_rows_of_closed_hours(spark):
    landing = new_work_dir(spark, "t-wm-landing")
    out = new_work_dir(spark, "t-wm-out")
    checkpoint = new_work_dir(spark, "t-wm-ckpt")
    schema = ("file_id bigint, system string, feed string, file_name string, landed_at timestamp, run_id int, "
              "line_no int, line string")
    landed = dt.datetime(2017, 10, 14, 23, 0, 0)

    def wave(file_id, times):
        rows = [(file_id, "sw", "cdr", f"f{file_id}.dat", landed, 1, i + 1, line_of(cdr("20171014", t, seq=str(i))))
                for i, t in enumerate(times)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)

    def run():
        query = (hourly_counts_with_watermark(landed_line_stream(spark, landing), "1 hour")
                 .writeStream.outputMode("append").format("parquet")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
        query.awaitTermination()

    wave(1, ["100000", "100500", "120000"])
    run()
    wave(2, ["180000"])
    run()
    wave(3, ["103000", "190000"])  # 10:30 is behind the watermark (17:00) and is dropped
    run()
    wave(4, ["235900"])
    run()
    time.sleep(0.1)
    counts = {r["hour_start"].hour: r["n_records"] for r in spark.read.parquet(out).collect()}
    assert counts.get(10) == 2
    assert counts.get(12) == 1
    assert counts.get(18) == 1
