"""Changes to stored rows: upserts, cleaning, relocation and files that are sent again."""

from __future__ import annotations

import datetime as dt

import pytest

from feedgate.operators.billing import monthly_bills
from feedgate.operators.typed import subscriber_history
from feedgate.plans import cleaning
from feedgate.plans.cleaning import deduplicate_store, read_removed
from feedgate.plans.ingest import import_legacy_store, ingest_feed, ingest_runs
from feedgate.plans.resent_files import apply_landings, store_with_files
from feedgate.plans.withdrawal import withdraw_run
from feedgate.session import new_work_dir
from feedgate.sinks.store import committed_store, read_store
from tests.helpers import FILES_SCHEMA, cdr, legacy_store, line_of


def contents(df):
    """(caller, payload) of each row."""
    return sorted((r["_c5"], r["_c12"]) for r in df.collect())


def test_cleaning_keeps_each_record_once(spark):
    root = new_work_dir(spark, "t-clean")
    rows = [cdr(a="x", payload="2"), cdr(a="x", payload="1"), cdr(a="x", payload="1"), cdr(a="x", payload=None),
            cdr(time="91500", a="early"), cdr(time="091500", a="early"), cdr(date="20171020", a="alone")]
    import_legacy_store(legacy_store(spark, rows), root)
    records, cleaning_id = deduplicate_store(spark, root)
    got = {r["_c5"]: (r["part_key"], r["_c12"], r["n_rows"]) for r in records.collect()}
    assert got == {"x": ("20171014133842", "1", 4), "early": ("20171014091500", "1", 2), "alone": ("20171020133842", "1", 1)}
    assert contents(committed_store(spark, root)) == contents(records)
    removed = read_removed(spark, root, cleaning_id).collect()
    assert sum(r["n_copies"] for r in removed) == 4 and all("/20171014/Incoming_sw_cdr_merge_" in r["file_path"] for r in removed)
    assert read_store(spark, root).where("part_day = '20171020'").count() == 1
    records, cleaning_id = deduplicate_store(spark, root)
    assert records.where("n_rows > 1").count() == read_removed(spark, root, cleaning_id).count() == 0
    assert len(contents(committed_store(spark, root))) == 3


def test_cleaning_compares_only_rows_that_may_repeat(spark, monkeypatch):
    set_aside = {}

    def written(rows, name):
        set_aside[name] = rows.localCheckpoint()
        return set_aside[name]

    monkeypatch.setattr(cleaning, "_written", written)
    root = new_work_dir(spark, "t-clean-few")
    import_legacy_store(legacy_store(spark, [cdr(a="twice"), cdr(a="twice"), *[cdr(a=f"once{i}") for i in range(5)]]), root)
    records, _ = deduplicate_store(spark, root)
    assert {r["_c5"]: r["n_rows"] for r in records.collect()} == {"twice": 2, **{f"once{i}": 1 for i in range(5)}}
    assert set_aside["store-contents"].count() == set_aside["store-records"].count() == 1


def test_files_sent_again_replace_their_earlier_rows(spark):
    """Whatever the order of arrival, the store is that of the last versions alone."""
    def at(minute):
        return dt.datetime(2017, 10, 15, 8, minute)

    names = {1: "a", 2: "b", 3: "a", 4: "c", 5: "a"}
    callers = {1: "pq", 2: "pr", 3: "qs", 4: "st", 5: ""}       # the third version of a is empty
    files = spark.createDataFrame([(k, "sw", "cdr", f"{n}.dat", at(k), 1) for k, n in names.items()], FILES_SCHEMA)
    lines = spark.createDataFrame([(k, i, line_of(cdr(a=c, payload=str(k)))) for k, cs in callers.items() for i, c in enumerate(cs)]
                                  + [(2, 9, line_of(cdr(a="stored")))], "file_id bigint, line_no int, line string")
    root = new_work_dir(spark, "t-resent")
    import_legacy_store(legacy_store(spark, [cdr(a="stored", payload="0")]), root)

    def state():
        return sorted((r["_c5"], r["added_file_id"]) for r in store_with_files(spark, root).collect())

    assert apply_landings(spark, files.where("file_id < 3"), lines, root) == 2
    assert state() == [("p", 1), ("q", 1), ("r", 2), ("stored", None)]
    assert apply_landings(spark, files.where("file_id < 5"), lines, root) == 2
    assert state() == [("p", 2), ("q", 3), ("r", 2), ("s", 3), ("stored", None), ("t", 4)]
    assert apply_landings(spark, files.where("file_id < 5"), lines, root) == 0
    assert apply_landings(spark, files, lines, root) == 1
    last = [("p", 2), ("r", 2), ("s", 4), ("stored", None), ("t", 4)]
    assert state() == last
    root = new_work_dir(spark, "t-resent-at-once")
    import_legacy_store(legacy_store(spark, [cdr(a="stored", payload="0")]), root)
    assert apply_landings(spark, files, lines, root) == 5 and state() == last


def test_bills_count_what_they_cannot_read(spark):
    rows = [("sw_cdr", " 1 ", "1.5", "15/10/2017", "EUR"), ("sw_cdr", "1", "0.000001", "16/10/2017", "EUR"), ("sw_cdr", "1", "-3", "17/10/2017", "EUR"),
            ("sw_cdr", "1", "2\n", "31/02/2017", "EUR"), ("none", None, "999999999999999999.999999", "15/10/2017", None), ("none", "  ", None, None, None)]
    specs = spark.createDataFrame([("sw", "cdr", "dd/MM/yyyy")], "system string, feed string, bill_date_pattern string")
    bills = monthly_bills(spark.createDataFrame(rows, "source string, _c5 string, _c12 string, _c15 string, _c23 string"), specs)
    got = {(r["calling_number"], r["bill_month"], r["currency"]): (r["n_calls"], r["n_unpriced"], str(r["total_charge"])) for r in bills.collect()}
    assert got == {("1", "201710", "EUR"): (3, 1, "1.500001"), ("1", None, "EUR"): (1, 1, "0.000000"),
                   (None, None, None): (2, 1, "999999999999999999.999999")}


def test_history_starts_a_version_when_a_name_returns(spark):
    rows = [(1, "ann", 30, "2026-01-01 00:00:00"), (1, "ann", 30, "2026-01-02 00:00:00"), (1, "bob", 30, "2026-01-03 00:00:00"),
            (1, "abe", 99, "2026-01-03 00:00:00"), (1, "ann", 30, "2026-01-04 00:00:00"), (2, "", 1, "2026-01-01 00:00:00")]
    got = subscriber_history(spark.createDataFrame(rows * 2, "id int, name string, age int, date string")).orderBy("id", "version").collect()
    assert [(r["id"], r["version"], r["name"], r["valid_from"][8:10], (r["valid_to"] or "")[8:10], r["n_records"]) for r in got] == [
        (1, 1, "ann", "01", "03", 2), (1, 2, "bob", "03", "04", 1), (1, 3, "ann", "04", "", 1), (2, 1, "", "01", "", 1)]
