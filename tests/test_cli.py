"""The command line lists the jobs and runs one."""

from orderlens.__main__ import available_jobs, main

from .conftest import tables


def test_lists_every_job():
    names = set(available_jobs())
    assert {"recommend", "category_kpis", "learn_policy", "merge_order_uploads"} <= names
    assert "table" not in names


def test_runs_a_job_and_writes_it(spark, scratch_dir):
    out = f"{scratch_dir}/result"
    assert main(["has_bottlenecks", tables("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
