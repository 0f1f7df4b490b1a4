"""Deterministic queries against independent DuckDB SQL, on sf0.01 and the odd tables."""

import pytest

from orderlens import jobs
from orderlens.operators import bottlenecks, kpis, policy, quality, sequencing, trends
from orderlens.plans import dashboard, recommend
from orderlens.sources import orders

from .compare import assert_same_rows
from .conftest import tables

CASES = {
    "bind_order_schema": (jobs.bind_order_schema, orders.BIND_ORDER_SCHEMA_SQL, False),
    "parse_order_date": (jobs.parse_order_date, orders.PARSE_ORDER_DATE_SQL, False),
    "dedupe_order_lines": (jobs.dedupe_order_lines, orders.DEDUPE_ORDER_LINES_SQL, False),
    "order_month": (jobs.order_month, kpis.ORDER_MONTH_SQL, False),
    "line_revenue_loss": (jobs.line_revenue_loss, kpis.LINE_REVENUE_LOSS_SQL, False),
    "validate_order_lines": (jobs.validate_order_lines, quality.VALIDATE_ORDER_LINES_SQL, False),
    "category_kpis": (jobs.category_kpis, kpis.CATEGORY_KPIS_SQL, True),
    "total_orders": (jobs.total_orders, kpis.TOTAL_ORDERS_SQL, False),
    "late_delivery_rate": (jobs.late_delivery_rate, kpis.LATE_DELIVERY_RATE_SQL, False),
    "avg_lead_time": (jobs.avg_lead_time, kpis.AVG_LEAD_TIME_SQL, False),
    "avg_order_value": (jobs.avg_order_value, kpis.AVG_ORDER_VALUE_SQL, False),
    "cancellation_rate": (jobs.cancellation_rate, kpis.CANCELLATION_RATE_SQL, False),
    "fraud_rate": (jobs.fraud_rate, kpis.FRAUD_RATE_SQL, False),
    "revenue_loss": (jobs.revenue_loss, kpis.REVENUE_LOSS_SQL, False),
    "status_rate": (jobs.status_rate, kpis.STATUS_RATE_SQL, False),
    "category_monthly_kpis": (jobs.category_monthly_kpis, kpis.CATEGORY_MONTHLY_KPIS_SQL, False),
    "category_status_counts": (jobs.category_status_counts, kpis.CATEGORY_STATUS_COUNTS_SQL, False),
    "distinct_categories": (jobs.distinct_categories, kpis.DISTINCT_CATEGORIES_SQL, False),
    "format_kpi_report": (jobs.format_kpi_report, recommend.FORMAT_KPI_REPORT_SQL, False),
    "monthly_late_rate": (jobs.monthly_late_rate, trends.MONTHLY_LATE_RATE_SQL, False),
    "monthly_orders": (jobs.monthly_orders, trends.MONTHLY_ORDERS_SQL, False),
    "monthly_trend": (jobs.monthly_trend, trends.MONTHLY_TREND_SQL, True),
    "status_counts": (jobs.status_counts, trends.STATUS_COUNTS_SQL, True),
    "status_share": (jobs.status_share, trends.STATUS_SHARE_SQL, True),
    "bottlenecks": (jobs.bottlenecks, bottlenecks.BOTTLENECKS_SQL, False),
    "bottleneck_reasons": (jobs.bottleneck_reasons, bottlenecks.BOTTLENECK_REASONS_SQL, False),
    "has_bottlenecks": (jobs.has_bottlenecks, bottlenecks.HAS_BOTTLENECKS_SQL, False),
    "rank_by_loss": (jobs.rank_by_loss, bottlenecks.RANK_BY_LOSS_SQL, True),
    "threshold_sweep": (jobs.threshold_sweep, bottlenecks.THRESHOLD_SWEEP_SQL, False),
    "policy_grid": (jobs.policy_grid, policy.POLICY_GRID_SQL, False),
    "score_rewards": (jobs.score_rewards, policy.SCORE_REWARDS_SQL, False),
    "epsilon_schedule": (jobs.epsilon_schedule, policy.EPSILON_SCHEDULE_SQL, False),
    "reward_moving_avg": (jobs.reward_moving_avg, sequencing.REWARD_MOVING_AVG_SQL, False),
    "dashboard_refresh": (jobs.dashboard_refresh, dashboard.DASHBOARD_REFRESH_SQL, False),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data):
    job, sql, ordered = CASES[name]
    folder = tables(data)
    rows = assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)
    assert rows > 0
