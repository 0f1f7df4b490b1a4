"""Bottleneck recommendations and reports built from the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_POLICY, DEFAULT_THRESHOLDS, PolicyParams, Thresholds
from orderlens.functions.columns import format_money, format_percent, format_plain
from orderlens.operators.bottlenecks import bottlenecks
from orderlens.operators.kpis import CATEGORY_KPIS_SQL, KPI_COLUMNS, category_kpis
from orderlens.operators.policy import Q_COLUMNS, learn_policy, with_best_action

RECOMMEND_COLUMNS = (*KPI_COLUMNS, "best_recommendation")


def recommend_from(kpis: DataFrame, policy: DataFrame,
                   thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Flagged KPI rows with the policy's best action, largest revenue loss first.

    Both inputs hold one row per category, so the join is between two small
    tables and adaptive execution broadcasts one side.
    """
    flagged = bottlenecks(kpis, thresholds)
    best = with_best_action(policy, "best_recommendation").select("category", "best_recommendation")
    return (flagged.join(best, "category", "inner")
            .select(*RECOMMEND_COLUMNS)
            .orderBy(F.desc("revenue_loss"), F.asc("category")))


def recommend(lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
              params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """Categories that breach any threshold, each with the learned best action."""
    return recommend_from(category_kpis(lines), learn_policy(lines, params), thresholds)


def bottleneck_policy(lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS,
                      params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """Learned Q-values of the flagged categories (a semi-join on the flagged set)."""
    flagged = bottlenecks(category_kpis(lines), thresholds).select("category")
    return (learn_policy(lines, params)
            .join(flagged, "category", "left_semi")
            .select("category", *Q_COLUMNS))


def format_kpi_report(kpis: DataFrame) -> DataFrame:
    """KPI table as display text: 12.34%, 2.50 and $1,234.50; nulls stay null."""
    return kpis.select(
        "category", "total_orders",
        format_percent("late_delivery_rate").alias("late_delivery_rate"),
        format_plain("avg_lead_time").alias("avg_lead_time"),
        format_money("avg_order_value").alias("avg_order_value"),
        format_percent("cancellation_rate").alias("cancellation_rate"),
        format_percent("fraud_rate").alias("fraud_rate"),
        format_money("revenue_loss").alias("revenue_loss"),
    )


# Reference SQL (DuckDB) for tests, over view ``order_lines``.
def _text(expr: str, template: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE {template.format(e=expr)} END"


FORMAT_KPI_REPORT_SQL = f"""SELECT category, total_orders,
  {_text('late_delivery_rate', "format('{{:.2f}}', {e}) || '%'")} AS late_delivery_rate,
  {_text('avg_lead_time', "format('{{:.2f}}', {e})")} AS avg_lead_time,
  {_text('avg_order_value', "'$' || format('{{:,.2f}}', {e})")} AS avg_order_value,
  {_text('cancellation_rate', "format('{{:.2f}}', {e}) || '%'")} AS cancellation_rate,
  {_text('fraud_rate', "format('{{:.2f}}', {e}) || '%'")} AS fraud_rate,
  {_text('revenue_loss', "'$' || format('{{:,.2f}}', {e})")} AS revenue_loss
FROM ({CATEGORY_KPIS_SQL}) k"""
