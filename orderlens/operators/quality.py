"""Data-quality report on landed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import MISSING_TOKENS
from orderlens.functions.frames import computed_once
from orderlens.sources.orders import BOUND_LINES_CTE, _sql_tokens, bind_order_schema


def validate_order_lines(raw: DataFrame) -> DataFrame:
    """Lines the analysis cannot fully use, with the sorted list of problems on each.

    Lines are reported, not dropped: every analysis still reads them. One row
    per distinct line id that has at least one problem.
    """
    lines = bind_order_schema(raw, keep=("order_date",))
    date_text_missing = F.col("order_date").isNull() | F.col("order_date").isin(*MISSING_TOKENS)
    checks = [
        ("category_missing", F.col("category").isNull()),
        ("order_id_missing", F.col("order_id").isNull()),
        ("status_missing", F.col("order_status").isNull()),
        ("delivery_missing", F.col("delivery_status").isNull()),
        ("late_risk_missing", F.col("late_risk").isNull()),
        ("lead_time_missing", F.col("scheduled_days").isNull()),
        ("sales_missing", F.col("sales").isNull()),
        ("date_unreadable", ~date_text_missing & F.col("order_ts").isNull()),
        ("date_missing", date_text_missing),
    ]
    issues = F.filter(F.array(*[F.when(test, F.lit(code)) for code, test in checks]),
                      lambda x: x.isNotNull())
    # Issues are computed once per row (dates parsed once), then lines without
    # any are dropped; copies of a line are identical, so a distinct keeps one.
    listed = computed_once(lines.select("line_id", F.array_sort(issues).alias("issues")),
                           ["line_id"], ["issues"])
    return listed.where(F.size("issues") > 0).distinct()


# Reference SQL (DuckDB) for tests, over view ``order_lines``.
VALIDATE_ORDER_LINES_SQL = f"""WITH {BOUND_LINES_CTE}, t AS (
  SELECT DISTINCT ON (line_id) line_id, order_ts,
    (order_date IS NULL OR order_date IN ({_sql_tokens()})) AS date_text_missing,
    category, order_id, order_status, delivery_status, late_risk, scheduled_days, sales
  FROM lines),
i AS (
  SELECT line_id, list_sort(list_filter([
    CASE WHEN category IS NULL THEN 'category_missing' END,
    CASE WHEN order_id IS NULL THEN 'order_id_missing' END,
    CASE WHEN order_status IS NULL THEN 'status_missing' END,
    CASE WHEN delivery_status IS NULL THEN 'delivery_missing' END,
    CASE WHEN late_risk IS NULL THEN 'late_risk_missing' END,
    CASE WHEN scheduled_days IS NULL THEN 'lead_time_missing' END,
    CASE WHEN sales IS NULL THEN 'sales_missing' END,
    CASE WHEN NOT date_text_missing AND order_ts IS NULL THEN 'date_unreadable' END,
    CASE WHEN date_text_missing THEN 'date_missing' END], lambda x: x IS NOT NULL)) AS issues
  FROM t)
SELECT line_id, issues FROM i WHERE len(issues) > 0"""
