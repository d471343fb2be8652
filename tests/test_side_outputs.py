"""Rows that a scan sets aside can be read back, and rejects are counted."""

from __future__ import annotations

from feedgate import jobs
from feedgate.session import new_work_dir
from feedgate.sinks.side_output import read_set_aside


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


FILES = "file_id bigint, system string, feed string, file_name string"
LINES = "file_id bigint, line_no int, line string"


def test_malformed_feed_lines_are_kept_aside(spark):
    tables, scan = new_work_dir(spark, "tables"), new_work_dir(spark, "scan")
    good, short, long = "|".join("a" * 25), "a|b\r", "|".join("a" * 26)
    _write(spark, tables, landing_files=([(1, "s", "f", "x.dat"), (2, "s", "f", "x.txt")], FILES),
           landing_lines=([(1, 1, good), (1, 2, short), (1, 3, long), (1, 4, " "), (2, 1, short)], LINES))
    assert [(r["file_id"], r["line_no"], r["_c24"]) for r in jobs.scan_drop_malformed(spark, tables, scan).collect()] == [(1, 1, "a")]
    assert sorted(map(tuple, read_set_aside(spark, scan).collect())) == [(1, 2, short, "short"), (1, 3, long, "long")]


def test_typed_lines_are_kept_aside_with_reason_and_missing_days_counted(spark):
    tables, scan, days = (new_work_dir(spark, n) for n in ("tables", "scan", "days"))
    lines = [(1, 1, "7,Ada,30,2026-03-01 10:00:00"), (1, 2, "7,Ada"), (1, 3, "x,Ada,30,2026-03-01"), (1, 4, "7,Ada,4O,2026-03-01"),
             (1, 5, "8,Bo,31,2026")]
    _write(spark, tables, landing_files=([(1, "s", "f", "x.csv")], FILES), subscriber_lines=(lines, LINES))
    assert sorted(r["line_no"] for r in jobs.scan_typed_records(spark, tables, scan).collect()) == [1, 5]
    assert sorted((r["line_no"], r["line"], r["reason"]) for r in read_set_aside(spark, scan).collect()) == [
        (2, lines[1][2], "short"), (3, lines[2][2], "bad_id"), (4, lines[3][2], "bad_age")]
    assert sorted((r["line_no"], r["part_day"]) for r in jobs.add_day_partition(spark, tables, days).collect()) == [
        (1, "2026-03-01"), (5, None)]
    assert tuple(spark.read.parquet(f"{days}/counts").first()) == (1, 2)


def test_scans_without_rows_leave_empty_side_outputs(spark):
    tables, feed, typed = (new_work_dir(spark, n) for n in ("tables", "feed", "typed"))
    _write(spark, tables, landing_files=([], FILES), landing_lines=([], LINES), subscriber_lines=([], LINES))
    for scan, folder in ((jobs.scan_drop_malformed, feed), (jobs.scan_typed_records, typed)):
        assert scan(spark, tables, folder).count() == read_set_aside(spark, folder).count() == 0
    assert jobs.add_day_partition(spark, tables).count() == 0
