"""Complete, withdrawn and interrupted loads, loads without side outputs, and backlog batches."""

from __future__ import annotations

import pytest

from feedgate.plans import ingest
from feedgate.plans.backlog import cut_into_batches, ingest_backlog
from feedgate.plans.ingest import ingest_feed, ingest_runs
from feedgate.plans.withdrawal import withdraw_run
from feedgate.session import new_work_dir
from feedgate.sinks.store import committed_store, write_store
from tests.helpers import cdr, landing, legacy_store, line_of


def callers(spark, root):
    return sorted((r["load_id"].split("-without")[0], r["_c5"]) for r in committed_store(spark, root).collect())


def test_unfinished_load_is_invisible_and_blocks_nothing(spark):
    files, lines = landing(spark, [(1, "a.dat")], [(1, 1, line_of(cdr(a="x"))), (1, 2, line_of(cdr(a="y")))])
    root = new_work_dir(spark, "t-unfinished")
    row = spark.createDataFrame([("sw_cdr", "20171014133842", *cdr(a="x"))], ["source", "part_key", *[f"_c{i}" for i in range(25)]])
    write_store(row, root, "stopped")
    assert committed_store(spark, root).count() == 0
    assert ingest_feed(spark, files, lines, root, load_id="L").n_new == 2
    assert callers(spark, root) == [("L", "x"), ("L", "y")]


def test_backlog_batches_are_bounded_and_restart(spark):
    sizes = [5, 5, 1, 30, 0, 9, 2, 10, 10]
    files, lines = landing(spark, [(k, f"{k}.dat") for k in range(1, 10)], [(k, 1, line_of(cdr(a=f"c{k % 4}"))) for k in range(1, 10)])
    sized = files.join(spark.createDataFrame(list(enumerate(sizes, 1)), "file_id bigint, n_bytes bigint"), "file_id")
    got = {r["file_id"]: r["batch_no"] for r in cut_into_batches(spark, sized, 10).collect()}
    want, batch, held = {}, 1, 0
    for k, n in enumerate(sizes, 1):
        if k > 1 and held + n > 10:
            batch, held = batch + 1, 0
        held += n
        want[k] = batch
    assert got == want
    root = new_work_dir(spark, "t-backlog")
    first = ingest_backlog(spark, sized, lines, root, 10)
    assert ingest_backlog(spark, sized, lines, root, 10) == first and sum(b.n_added for b in first) == committed_store(spark, root).count()
    assert ingest_backlog(spark, sized.limit(0), lines, new_work_dir(spark, "t-none"), 10) == []


def test_later_runs_do_not_read_the_stored_rows_again(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    ingest.import_legacy_store(legacy_store(spark, [cdr(a=f"old{i}") for i in range(40)]), root)
    files, lines = landing(spark, [(1, "a.dat", 1), (2, "b.dat", 2), (3, "c.dat", None)], [
        (1, 1, line_of(cdr(a="old3"))), (1, 2, line_of(cdr(a="new1"))), (1, 3, line_of(cdr(a="new1", seq="2"))),
        (2, 1, line_of(cdr(a="new1"))), (2, 2, line_of(cdr(a="new2"))),
        (3, 1, line_of(cdr(a="old5"))), (3, 2, line_of(cdr(a="new2"))), (3, 3, line_of(cdr(a="new3")))])
    read, compare = [], ingest.new_records

    def counted(batch, stored, spec):
        read.append(stored.count())
        return compare(batch, stored, spec)

    monkeypatch.setattr(ingest, "new_records", counted)
    done = ingest.ingest_runs(spark, files, lines, root)
    assert [(r.n_new, r.n_duplicate) for r in done] == [(2, 1), (1, 1), (1, 2)]
    assert read == [1, 2, 4]        # what the run shares with the old rows, and what earlier runs added
