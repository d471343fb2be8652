"""Duplicate rules on small hand-made inputs, one case per rule."""

from __future__ import annotations

import pytest

from feedgate.operators.matching import (concat_key_collisions, duplicate_pairs, first_in_order,
                                         new_records, new_records_concat_key, added_in_sequence)
from feedgate.sources.landing import batch_rows, classified_lines, scan_feed
from feedgate.sources.legacy_store import stored_rows
from tests.helpers import cdr, landing, legacy_store, line_of

X, Y, T = "20171014", "20171015", "133842"


def added(spark, stored, batch_records):
    files, lines = landing(spark, [(1, "a.dat")],
                           [(1, i + 1, line_of(r)) for i, r in enumerate(batch_records)])
    batch = batch_rows(files, lines)
    store = stored_rows(legacy_store(spark, stored))
    return new_records(batch, store).count()


CASES = [
    ("empty store", [], [cdr(X, T, "a", "b")], 1),
    ("replay", [cdr(X, T, "a", "b")], [cdr(X, T, "a", "b")], 0),
    ("payload differs", [cdr(X, T, "a", "b", "1")], [cdr(X, T, "a", "b", "2")], 0),
    ("new key", [cdr(X, T, "a", "b")], [cdr(X, T, "a", "c")], 1),
    ("same key other day", [cdr(X, T, "a", "b")], [cdr(Y, T, "a", "b")], 1),
    ("repeat inside batch", [], [cdr(X, T, "a", "b", "1"), cdr(X, T, "a", "b", "2")], 2),
    ("one key on two days", [], [cdr(X, T, "a", "b"), cdr(Y, T, "a", "b")], 2),
    ("null against empty", [cdr(X, T, None, "b")], [cdr(X, T, "", "b")], 0),
    ("concatenation collision", [cdr(X, T, "1", "23")], [cdr(X, T, "12", "3")], 1),
    ("comma in key", [], [cdr(X, T, "a,x", "b")], 1),
    ("leading zero kept", [], [cdr(X, "093005", "a", "b")], 1),
    ("no date", [], [cdr(None, T, "a", "b")], 0),
]


@pytest.mark.parametrize("label,stored,batch,expected", CASES, ids=[c[0] for c in CASES])
def test_duplicate_rules(spark, label, stored, batch, expected):
    assert added(spark, stored, batch) == expected


def test_partition_key_is_raw_text(spark):
    files, lines = landing(spark, [(1, "a.dat")], [(1, 1, line_of(cdr(X, "93005")))])
    assert batch_rows(files, lines).first()["part_key"] == X + "93005"


def test_files_and_lines(spark):
    good = line_of(cdr(X, T))
    short = line_of(cdr(X, T)[:24])
    long = line_of(cdr(X, T) + ["extra"])
    quoted = line_of(cdr(X, T, _c13='"hand | note"'))
    files, lines = landing(
        spark,
        [(1, "a.dat"), (2, "empty.dat"), (3, "_SUCCESS"), (4, "manifest.txt")],
        [(1, 1, good), (1, 2, short), (1, 3, long), (1, 4, "   "), (1, 5, ""), (1, 6, good + "\r"),
         (1, 7, quoted), (3, 1, good), (4, 1, good)])
    scanned = {r["line_no"]: r for r in scan_feed(files, lines).collect()}
    assert sorted(scanned) == [1, 2, 3, 6, 7]
    assert scanned[2]["n_fields"] == 24 and scanned[2]["_c24"] is None
    assert scanned[3]["n_fields"] == 26
    assert scanned[6]["_c24"] == "x24"
    assert scanned[7]["n_fields"] == 25 and scanned[7]["_c13"] == "hand | note"
    status = {r["line_no"]: r["status"] for r in classified_lines(files, lines).collect()}
    assert status == {1: "good", 2: "short", 3: "long", 4: "blank", 5: "blank", 6: "good", 7: "good"}


def test_multiplicity_of_report(spark):
    stored = [cdr(X, T, "a", "b", seq=str(i)) for i in range(3)]
    files, lines = landing(spark, [(1, "a.dat")],
                           [(1, i + 1, line_of(cdr(X, T, "a", "b", seq=f"b{i}"))) for i in range(2)])
    pairs = duplicate_pairs(batch_rows(files, lines), stored_rows(legacy_store(spark, stored)))
    assert pairs.count() == 6


def test_concat_key_variant(spark):
    stored = stored_rows(legacy_store(spark, [cdr(X, T, "1", "23")]))
    files, lines = landing(spark, [(1, "a.dat")], [(1, 1, line_of(cdr(X, T, "12", "3")))])
    batch = batch_rows(files, lines)
    assert new_records_concat_key(batch, stored).count() == 0
    assert new_records(batch, stored).count() == 1
    assert concat_key_collisions(batch, stored).count() == 1


def test_keep_first_and_sequence(spark):
    files, lines = landing(spark, [(1, "a.dat", 1, 1), (2, "b.dat", 2, 2)],
                           [(1, 1, line_of(cdr(X, T, seq="1"))), (1, 2, line_of(cdr(X, T, seq="2"))),
                            (2, 1, line_of(cdr(X, T, seq="3"))), (2, 2, line_of(cdr(Y, T, seq="4")))])
    batch = batch_rows(files, lines).join(files.select("file_id", "landed_at", "run_id"), "file_id")
    kept = {(r["file_id"], r["line_no"]) for r in first_in_order(batch, ["landed_at", "file_id", "line_no"]).collect()}
    assert kept == {(1, 1), (2, 2)}
    store = stored_rows(legacy_store(spark, []))
    seq = {(r["file_id"], r["line_no"]) for r in added_in_sequence(batch, store, ["run_id"]).collect()}
    assert seq == {(1, 1), (1, 2), (2, 2)}


def test_top_values_two_level_equals_plain_ranking(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from feedgate.operators.reports import top_values_per_group

    # Made-up calling numbers with a hot value and ties.
    rows = [("d1", f"n{i % 37}") for i in range(500)] + [("d1", "hot")] * 300 + [("d2", "x")] * 3 + \
           [("d2", None)] * 5 + [("d2", "y")] * 3 + [("d2", "a")]
    df = spark.createDataFrame(rows, "day string, num string")
    got = {(r["day"], r["rank"], r["num"], r["n_rows"]) for r in top_values_per_group(df, "day", "num", 5, buckets=4).collect()}
    counts = df.where("num IS NOT NULL").groupBy("day", "num").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("day").orderBy(F.col("n_rows").desc(), F.col("num").asc())
    want = {(r["day"], r["rank"], r["num"], r["n_rows"]) for r in
            counts.withColumn("rank", F.row_number().over(w)).where("rank <= 5").collect()}
    assert got == want
    assert ("d2", 1, "x", 3) in got and ("d2", 3, "a", 1) in got


def test_relanded_file_diff_pairs_lines(spark):
    """Made-up lines: one moved, one repeated less often, one changed, one added and one removed."""
    from feedgate.operators.reports import relanded_file_diff

    files, _ = landing(spark, [(1, "a.dat", 1, 1), (2, "a.dat", 1, 2), (3, "b.dat", 1, 2)], [(1, 1, "")])
    old, new = ["1|a", "2|b", "2|b", "3|c", "4|d"], ["2|b", "1|a", "3|x", "5|e", ""]
    lines = spark.createDataFrame([(f, i + 1, t) for f, ts in ((1, old), (2, new)) for i, t in enumerate(ts)],
                                  "file_id bigint, line_no int, line string")
    got = {tuple(r) for r in relanded_file_diff(files, lines).collect()}
    assert got == {(2, "changed", 3, 4, "3|c", "3|x"), (2, "added", 4, None, None, "5|e"), (2, "added", 5, None, None, ""),
                   (2, "removed", 3, 3, "2|b", None), (2, "removed", 5, 5, "4|d", None)}
