"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from feedgate import jobs, store_jobs
from feedgate.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_bag

TABLES = ["feed_specs", "landing_files", "landing_lines", "cdr_store", "subscriber_lines",
          "subscriber_store", "subscriber_days", "store_loads", "loaded_rows",
          "backlog_files", "backlog_lines"]


def run_duckdb(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def job(name: str):
    return getattr(jobs, name, None) or getattr(store_jobs, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    names, expected = run_duckdb(tables_dir, REFERENCE_SQL[name])
    df = job(name)(spark, tables_dir)
    assert df.columns == names, f"{name}: columns {df.columns} vs {names}"
    assert_same_bag([tuple(r) for r in df.collect()], expected, name)
