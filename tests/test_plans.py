"""Physical plans: Python only in the learner scan, pruned scans, bounded broadcasts."""

import pytest

from orderlens import jobs

from .conftest import tables

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
NO_PYTHON = ["category_kpis", "monthly_trend", "status_share", "bottlenecks", "threshold_sweep",
             "category_monthly_kpis", "validate_order_lines", "sample_lines", "number_steps",
             "score_rewards", "policy_grid", "format_kpi_report", "load_order_uploads",
             "rejected_uploads", "read_orders_csv"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_outside_the_learner(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_learner_uses_one_arrow_scan(spark):
    plan = _plan(jobs.learn_policy(spark, tables("sf0.001")))
    assert plan.count("MapInPandas") == 1


def test_kpi_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.category_kpis(spark, tables("sf0.001")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(read_schema)
    for unused in ("product_name", "customer_id", "shipping_mode", "days_real", "received_at", "order_date"):
        assert unused not in text, text
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_learner_copy_count_is_a_hash_aggregate(spark):
    plan = _plan(jobs.learn_policy(spark, tables("sf0.001")))
    assert "SortAggregate" not in plan
    assert "order_date" not in " ".join(l for l in plan.splitlines() if "FileScan" in l)


def test_threshold_sets_are_broadcast(spark):
    df = jobs.threshold_sweep(spark, tables("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan, plan


@pytest.mark.parametrize("name", ["read_orders_csv", "rejected_uploads", "load_order_uploads"])
def test_each_upload_is_split_into_records_once(spark, name):
    df = getattr(jobs, name)(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Records are cut into fields with the same function, behind an added comma.
    assert plan.count("regexp_extract_all(") - plan.count("regexp_extract_all(concat(,") == 1


@pytest.mark.parametrize("name", ["monthly_trend", "category_monthly_kpis", "validate_order_lines",
                                  "monthly_orders", "order_month"])
def test_each_order_date_is_parsed_once(spark, name):
    plan = getattr(jobs, name)(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_make_timestamp_ntz") == 3  # one per date layout
