"""Laws of the ingest: replays add nothing, restarts converge, runs equal their one-pass form."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from feedgate.operators.matching import added_in_sequence, new_records
from feedgate.plans.ingest import import_legacy_store, ingest_feed, ingest_runs, store_with_origin
from feedgate.session import new_work_dir
from feedgate.sinks.store import committed_loads, read_store, write_store
from feedgate.sources.landing import batch_rows, read_landing_folder, scan_feed
from feedgate.sources.legacy_store import stored_rows
from feedgate.spec import CDR_SPEC
from tests.compare import assert_same_bag
from tests.helpers import cdr, landing, legacy_store, line_of

X, Y, T = "20171014", "20171015", "133842"
FIELDS = [f"_c{i}" for i in range(25)]


def small_case(spark):
    stored = [cdr(X, T, "a", "b"), cdr(X, T, "a", "b"), cdr(X, "093005", "s", "t")]
    batch = [cdr(X, T, "a", "b", "9"), cdr(X, T, "a", "c"), cdr(X, T, "a", "c"), cdr(Y, T, "a", "b"),
             cdr(None, T, "q", "r")]
    files, lines = landing(spark, [(1, "a.dat", 1, 1), (2, "b.dat", 2, 2), (3, "_SUCCESS", 2, 2)],
                           [(1, 1, line_of(batch[0])), (1, 2, line_of(batch[1])), (1, 3, line_of(batch[2])),
                            (2, 1, line_of(batch[3])), (2, 2, line_of(batch[4])), (2, 3, "  "),
                            (2, 4, line_of(batch[1])), (3, 1, "ok")])
    return legacy_store(spark, stored), files, lines


def store_rows(spark, root):
    return [tuple(r) for r in read_store(spark, root).select("source", "part_key", *FIELDS).collect()]


def test_ingest_adds_new_rows_once(spark):
    legacy, files, lines = small_case(spark)
    root = new_work_dir(spark, "t-store")
    import_legacy_store(legacy, root)
    first = ingest_feed(spark, files, lines, root)
    assert (first.n_new, first.n_batch, first.n_rejected, first.n_blank) == (4, 5, 1, 1)
    out = store_with_origin(spark, root, first.load_id)
    assert out.where("origin = 'added'").count() == 4 and out.where("origin = 'stored'").count() == 3
    before = store_rows(spark, root)
    again = ingest_feed(spark, files, lines, root)
    assert again.load_id == first.load_id
    assert_same_bag(store_rows(spark, root), before, "same id")
    other = ingest_feed(spark, files, lines, root, load_id="another")
    assert other.n_new == 0
    assert_same_bag(store_rows(spark, root), before, "other id")
    assert {first.load_id, "another"} <= committed_loads(spark, root)


def test_restart_converges(spark):
    legacy, files, lines = small_case(spark)
    whole = new_work_dir(spark, "t-whole")
    import_legacy_store(legacy, whole)
    ingest_feed(spark, files, lines, whole, load_id="L")
    new = read_store(spark, whole).where("load_id = 'L'").select("source", "part_key", "file_id", "line_no", *CDR_SPEC.columns)
    for written in ("line_no = 1", "line_no > 1"):      # two points at which the first try stopped
        resumed = new_work_dir(spark, "t-resumed")
        import_legacy_store(legacy, resumed)
        write_store(new.where(written), resumed, "L")
        ingest_feed(spark, files, lines, resumed, load_id="L")
        assert_same_bag(store_rows(spark, resumed), store_rows(spark, whole), "resume")


def test_complete_load_is_never_rewritten(spark):
    legacy, files, lines = small_case(spark)
    root = new_work_dir(spark, "t-complete")
    import_legacy_store(legacy, root)
    first = ingest_feed(spark, files, lines, root, load_id="L")
    before = store_rows(spark, root)
    again = ingest_feed(spark, files.where("file_id = 1"), lines, root, load_id="L")
    assert (again.n_new, again.n_duplicate) == (first.n_new, first.n_duplicate)
    assert_same_bag(store_rows(spark, root), before, "second call")


def test_refilled_file_and_odd_day_are_kept(spark, tmp_path):
    """A file filled again under its name, and a day text that folder names must escape."""
    folder = tmp_path / "landing" / "sw" / "cdr"
    folder.mkdir(parents=True)
    root = new_work_dir(spark, "t-refill")
    for k, day in enumerate(("20171014", "2017:0%1")):
        (folder / "a.dat").write_text(line_of(cdr(date=day, a=f"caller{k}")) + "\n")
        os.utime(folder / "a.dat", (1_700_000_000 + k, 1_700_000_000 + k))
        for _ in range(2):
            ingest_feed(spark, *read_landing_folder(spark, str(tmp_path / "landing")), root)
            assert read_store(spark, root).count() == k + 1
    again = ingest_feed(spark, *read_landing_folder(spark, str(tmp_path / "landing")), root, load_id="replay")
    assert again.n_new == 0 and again.n_duplicate == 1


def test_files_without_or_late_for_a_run_are_ingested(spark):
    rows = [(k, 1, line_of(cdr(a=f"caller{k}"))) for k in (1, 2, 3)]
    files, lines = landing(spark, [(1, "a.dat", 1), (2, "b.dat", None), (3, "c.dat", 1)], rows)
    root = new_work_dir(spark, "t-late")
    ingest_runs(spark, files.where("file_id < 3"), lines, root)
    assert read_store(spark, root).count() == 2
    ingest_runs(spark, files, lines, root)
    assert read_store(spark, root).count() == 3
    assert ingest_runs(spark, files, lines, root) == []


@pytest.mark.parametrize("closed", [True, False])
def test_long_quoted_note_parses(spark, closed):
    note = '"' + "x|y " * 50_000 + ('"' if closed else "")
    files, lines = landing(spark, [(1, "a.dat")], [(1, 1, line_of(cdr(_c13=note)))])
    (row,) = scan_feed(files, lines).select("n_fields", F.length("_c13").alias("n")).collect()
    assert row["n_fields"] == 25 and row["n"] == 200_000 if closed else row["n_fields"] == 25 + 50_000


def test_runs_equal_one_pass(spark):
    legacy, files, lines = small_case(spark)
    root = new_work_dir(spark, "t-runs")
    import_legacy_store(legacy, root)
    ingest_runs(spark, files, lines, root)
    seq = read_store(spark, root).where(F.col("load_id").startswith("run-"))
    batch = batch_rows(files, lines).join(files.select("file_id", "run_id"), "file_id")
    one_pass = added_in_sequence(batch, stored_rows(legacy), ["run_id"])
    assert_same_bag([tuple(r) for r in seq.select("file_id", "line_no").collect()],
                    [tuple(r) for r in one_pass.select("file_id", "line_no").collect()], "runs")
    assert committed_loads(spark, root) == {"run-1", "run-2"}


def test_anti_join_plan_prunes_and_stays_in_jvm(spark):
    legacy, files, lines = small_case(spark)
    root = new_work_dir(spark, "t-plan")
    import_legacy_store(legacy, root)
    from feedgate.plans.ingest import stored_for_batch

    batch = batch_rows(files, lines)
    plan = new_records(batch, stored_for_batch(spark, root, batch, "x"))._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[([^\]]*part_day[^\]]*)", plan)
    assert filters and "IN" in filters[1].upper()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_concurrent_feeds_equal_one_ingest(spark, sf001):
    from feedgate import store_jobs

    together = store_jobs.ingest_feed(spark, sf001)
    concurrent = store_jobs.concurrent_ingest(spark, sf001)
    assert_same_bag([tuple(r) for r in concurrent.collect()], [tuple(r) for r in together.collect()], "concurrent")


def test_folder_and_store_inventories(spark):
    from feedgate.sources.inventory import folder_files, store_partition_inventory

    legacy, files, lines = small_case(spark)
    root = new_work_dir(spark, "t-inventory")
    import_legacy_store(legacy, root)
    ingest_feed(spark, files, lines, root, load_id="L")
    inv = {(r["source"], r["part_day"]): r for r in store_partition_inventory(spark, root).collect()}
    assert inv[("sw_cdr", X)]["n_rows"] == 6 and inv[("sw_cdr", X)]["n_loads"] == 2
    assert inv[("sw_cdr", Y)]["n_rows"] == 1 and inv[("sw_cdr", Y)]["n_loads"] == 1
    listed = folder_files(spark, root).collect()
    assert sum(1 for r in listed if r["path"].endswith(".parquet")) == sum(r["n_files"] for r in inv.values())
    assert all(r["length"] > 0 for r in listed)
