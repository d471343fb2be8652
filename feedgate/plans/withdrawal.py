"""Taking a faulty run back out of a store.

Afterwards the store is as if the run's files had never landed. Two things change: the rows
that the run added are gone, and rows that later runs skipped only because this run had stored
their match come back, each under the run that brought it first.

No stored file is rewritten. The rows that come back are written as loads of their own, and
one small record then hides the withdrawn loads and shows the new ones at the same moment.
Compaction later leaves the hidden rows behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.keys import match_keys, with_match_columns
from feedgate.operators.matching import added_in_sequence, stored_match_keys
from feedgate.sinks.store import (SIDE_TABLES, committed_store, count_load, load_origin, read_ledger, read_side_table, read_store, side_path,
                                  visible_loads, withdrawn_loads, write_load_output, write_store)
from feedgate.sources.landing import batch_rows
from feedgate.spec import CDR_SPEC, FeedSpec


@dataclass(frozen=True)
class Withdrawal:
    run: int
    n_removed: int
    n_restored: int


def run_of_load(load_id: str) -> int | None:
    """The run of a load ``run-<n>`` or ``run-<n>-<more>``."""
    parts = load_origin(load_id).split("-")
    return int(parts[1]) if parts[0] == "run" and len(parts) > 1 and parts[1].isdigit() else None


def withdraw_run(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str, run: int,
                 spec: FeedSpec = CDR_SPEC) -> Withdrawal:
    """Withdraws ``run`` from the store that ``ingest_runs`` filled from these files and lines.

    Only files that the store has taken play a part. Withdrawing a run again, or one that added
    nothing, changes nothing; its files stay marked as taken, so no later ingest brings them back.
    Rows that compaction has merged with those of other loads cannot be told apart any more, and
    rows that an upsert has replaced are lost, so such a run is refused.
    """
    ledger = {r["load_id"]: r for r in read_ledger(spark, root).collect()}      # one row per load
    gone, _ = withdrawn_loads(spark, root)
    own = sorted(x for x in visible_loads(spark, root) if run_of_load(x) == run)
    if not own:
        return Withdrawal(run, 0, 0)
    removed = committed_store(spark, root, spec).where(F.col("load_id").isin(own))
    entered = sorted({load_origin(x) for x in own} & set(ledger))
    n_removed, n_entered = removed.agg(
        F.count("*"), F.count_if(F.substring_index("load_id", "~", 1).isin(entered))).first()
    if n_entered < sum(ledger[x]["n_new"] or 0 for x in entered):
        raise ValueError(f"run {run} was merged with other loads and cannot be withdrawn from {root}")

    # Loads that came after the run, in the order in which they were committed.
    since = min(ledger[x]["committed_at"] for x in entered)
    later = sorted((r["committed_at"], x) for x, r in ledger.items() if r["committed_at"] > since and x not in {*own, *gone})
    restored = []
    if later and n_removed:
        steps = spark.createDataFrame([(x, k) for k, (_, x) in enumerate(later)], "load_id string, step int")
        taken = read_side_table(spark, root, "_files").join(steps, "load_id").groupBy("file_id").agg(F.min("step").alias("step"))
        batch = batch_rows(files.join(taken, "file_id", "left_semi"), lines, spec).join(taken, "file_id")
        blocked = with_match_columns(batch, spec).join(stored_match_keys(removed, spec), match_keys(spec), "left_semi")
        # No other stored row has these keys, or the run could not have added them.
        back = added_in_sequence(blocked.select(*batch.columns), read_store(spark, root, spec).limit(0), ["step"], spec)
        names = steps.withColumn("to_load", F.concat("load_id", F.lit(f"-without-run-{run}"))).drop("load_id")
        write_store(back.join(names, "step"), root, F.col("to_load"), spec.day_width, spec)
        restored = [f"{x}-without-run-{run}" for _, x in later]
    write_load_output(spark.createDataFrame([(own, restored, None)], SIDE_TABLES["_withdrawals"].rsplit(",", 1)[0]),
                      side_path(root, "_withdrawals"), f"run-{run}")
    return Withdrawal(run, n_removed, sum(count_load(spark, root, x, spec) for x in restored))
