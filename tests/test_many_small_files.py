"""Very many small files are written by all cores and listed in few tasks."""

from __future__ import annotations

from feedgate import store_jobs
from feedgate.session import LISTING_TASKS, new_work_dir
from feedgate.sources.legacy_store import read_store_tree
from tests.helpers import FEED, SYSTEM, cdr, landing, legacy_store, line_of

SECONDS = [f"12{i // 60:02d}{i % 60:02d}" for i in range(80)]


def test_folders_of_one_second_are_dealt_over_tasks(spark, tmp_path):
    files, lines = landing(spark, [(1, "a.dat")], [(1, i, line_of(cdr(time=t))) for i, t in enumerate(SECONDS)])
    for name, table in (("landing_files", files), ("landing_lines", lines), ("cdr_store", legacy_store(spark, []))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    out = store_jobs.write_partitioned(spark, str(tmp_path))
    assert sorted(r["part_key"] for r in out.collect()) == [f"20171014{t}" for t in SECONDS]
    written = [path.rsplit("/", 1)[1] for path in out.inputFiles()]
    assert len(written) == len(SECONDS)
    assert len({name.split("-")[1] for name in written}) > 4      # the number of the task that wrote it


def test_a_tree_of_many_folders_is_listed_in_few_tasks(spark, tmp_path):
    for t in SECONDS:
        folder = tmp_path / f"20171014{t}" / "20171014"
        folder.mkdir(parents=True)
        (folder / f"Incoming_{SYSTEM}_{FEED}_merge_20171014{t}.dat").write_text(line_of(cdr(time=t)) + "\n")
    before, group = spark.conf.get(LISTING_TASKS), new_work_dir(spark, "listing")
    spark.sparkContext.setJobGroup(group, "listing")
    rows = read_store_tree(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before
    assert sorted(r["part_key"] for r in rows.collect()) == [f"20171014{t}" for t in SECONDS]
