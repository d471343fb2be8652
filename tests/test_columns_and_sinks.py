"""Column functions, typed records, file sinks and the landing folder reader."""

from __future__ import annotations

import os



from feedgate.functions.columns import normalize_date, register_date_function, sql_literal
from feedgate.sources.landing import read_landing_folder
from feedgate.sources.typed import scan_typed_with_rejects
from tests.helpers import cdr, landing


def test_normalize_date(spark):
    df = spark.createDataFrame(
        [("14/10/2017", "dd/MM/yyyy"), ("20181231", "yyyyMMdd"), ("20170230", "yyyyMMdd"), (None, "yyyyMMdd"),
         ("2017-10-14x", "yyyy-MM-dd"), ("10/14/2017", "MM/dd/yyyy"), ("1/2/2017", "dd/MM/yyyy")],
        "v string, p string")
    got = [r[0] for r in df.select(normalize_date("v", "p")).collect()]
    assert got == ["20171014", "20181231", None, None, None, "20171014", None]
    name = register_date_function(spark)
    df.createOrReplaceTempView("dates")
    assert [r[0] for r in spark.sql(f"SELECT {name}(v, p) FROM dates").collect()] == got
    one = df.select(normalize_date("v", sql_literal("dd/MM/yyyy"))).collect()
    assert one[0][0] == "20171014" and one[1][0] is None


def test_typed_records(spark):
    # Made-up subscriber lines.
    files, _ = landing(spark, [(1, "s.csv")], [])
    lines = spark.createDataFrame(
        [(1, 1, "1,ana,30,2017-10-14 09:30:05"), (1, 2, "2,bo,4O,2017-10-14 09:30:05"),
         (1, 3, "3,cy,31,2017-10-14 09:30:05,extra"), (1, 4, "4,di,32"), (1, 5, ""),
         (1, 6, "5,ed,33,2017-10"), (1, 7, " 6,fi,34,2017-10-14 00:00:00")],
        "file_id bigint, line_no int, line string")
    good, bad = scan_typed_with_rejects(files, lines)
    rows = {r["line_no"]: r for r in good.collect()}
    assert sorted(rows) == [1, 3, 6]
    assert rows[3]["day"] == "2017-10-14" and rows[6]["day"] is None
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "bad_age", 4: "short", 5: "short", 7: "bad_id"}


def test_landing_folder_reader_numbers_lines(spark, tmp_path):
    base = tmp_path / "landing"
    feed = base / "sw" / "cdr"
    feed.mkdir(parents=True)
    (feed / "a.dat").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    (feed / "b.dat").write_text("x\ny\n")
    (feed / "_SUCCESS").write_text("ok\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        files, lines = read_landing_folder(spark, str(base))
        got = {(r["file_name"], r["line_no"]): r["line"] for r in
               lines.join(files, "file_id").select("file_name", "line_no", "line").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 2002
    assert got[("a.dat", 1)] == "line 1" and got[("a.dat", 2000)] == "line 2000"
    assert got[("b.dat", 2)] == "y"
    assert {r["system"] for r in files.collect()} == {"sw"}


def test_feed_specs_parse_to_the_call_record_layout(spark, sf001):
    from feedgate.sources.tables import read_table
    from feedgate.spec import CDR_SPEC, FeedSpec

    rows = read_table(spark, sf001, "feed_specs").where("sep = '|'").collect()
    assert rows
    for r in rows:
        spec = FeedSpec.from_config(r["sep"], r["n_fields"], r["key_fields"], r["part_fields"])
        assert (spec.sep, spec.n_fields, spec.key_fields, spec.part_fields) == \
            (CDR_SPEC.sep, CDR_SPEC.n_fields, CDR_SPEC.key_fields, CDR_SPEC.part_fields)


def test_day_partition_counts_rejects(spark):
    from feedgate.sources.typed import with_day_partition

    files, _ = landing(spark, [(1, "s.csv")], [])
    # Made-up subscriber lines: one with a full date, one with a cut date.
    lines = spark.createDataFrame([(1, 1, "1,ana,30,2017-10-14 09:30:05"), (1, 2, "2,bo,31,2017-10")],
                                  "file_id bigint, line_no int, line string")
    good, _ = scan_typed_with_rejects(files, lines)
    out, observation = with_day_partition(good)
    rows = {r["line_no"]: r["part_day"] for r in out.collect()}
    assert rows == {1: "2017-10-14", 2: None}
    assert observation.get == {"n_rejected": 1, "n_rows": 2}
