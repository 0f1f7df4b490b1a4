"""Jobs that write tables replace them: a rerun leaves the same tables, never appended copies."""

from orderlens import jobs

from .conftest import tables


def _snapshot(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def test_dashboard_refresh_twice_gives_the_same_tables(spark, scratch_dir):
    folder = tables("sf0.001")
    first = sorted(map(tuple, jobs.dashboard_refresh(spark, folder, scratch_dir).collect()))
    before = {name: _snapshot(spark, f"{scratch_dir}/{name}") for name, _ in first}
    second = sorted(map(tuple, jobs.dashboard_refresh(spark, folder, scratch_dir).collect()))
    assert first == second
    for name, rows in first:
        after = _snapshot(spark, f"{scratch_dir}/{name}")
        assert len(after) == rows
        assert after == before[name]


def test_merged_lines_are_replaced_on_rerun(spark, scratch_dir):
    folder = tables("sf0.001")
    out = f"{scratch_dir}/current"
    first = jobs.merge_order_uploads(spark, folder, out).count()
    second = jobs.merge_order_uploads(spark, folder, out).count()
    assert first == second == spark.read.parquet(out).select("line_id").distinct().count()
