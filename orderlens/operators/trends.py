"""Monthly trend of lateness and order volume, and the order-status mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import month_key, month_label
from orderlens.functions.frames import computed_once
from orderlens.sources.orders import BOUND_LINES_CTE as _LINES
from orderlens.operators.kpis import late_delivery_rate_agg, total_orders_agg


def with_month_key(lines: DataFrame) -> DataFrame:
    """Lines with ``_month`` (yyyymm of the order date, null if none) in place of the date.

    The key goes through ``computed_once`` so the date is parsed once per row.
    """
    keep = [c for c in lines.columns if c != "order_ts"]
    return computed_once(lines.withColumn("_month", month_key("order_ts")), keep, ["_month"])


def _by_month(lines: DataFrame, *aggs) -> DataFrame:
    # Lines with an unreadable or missing date are left out; a null category still counts.
    # Grouped on an integer month key; the text label is made once per month.
    # The null-date group is dropped after aggregating, so each date is parsed
    # once (a filter before would parse it again).
    grouped = with_month_key(lines).groupBy("_month").agg(*aggs)
    return (grouped.where(F.col("_month").isNotNull())
            .select(month_label("_month").alias("month"), *[c for c in grouped.columns if c != "_month"]))


def monthly_late_rate(lines: DataFrame) -> DataFrame:
    """Percent of lines at late-delivery risk per calendar month of order date."""
    return _by_month(lines, late_delivery_rate_agg().alias("late_delivery_rate"))


def monthly_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per calendar month of order date."""
    return _by_month(lines, total_orders_agg().alias("total_orders"))


def monthly_orders_approx(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per month (HyperLogLog++), merged map-side."""
    return _by_month(
        lines, F.approx_count_distinct("order_id", relative_sd).cast("double").alias("approx_orders"))


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Late rate beside distinct order count per month, in month order.

    Months without lines are absent rather than zero.
    """
    return _by_month(
        lines,
        late_delivery_rate_agg().alias("late_delivery_rate"),
        total_orders_agg().alias("total_orders"),
    ).orderBy("month")


def status_counts(lines: DataFrame) -> DataFrame:
    """Lines per non-null order status, most frequent first (ties by status)."""
    return (lines.where(F.col("order_status").isNotNull())
            .groupBy("order_status").agg(F.count(F.lit(1)).alias("line_count"))
            .orderBy(F.desc("line_count"), F.asc("order_status")))


def status_share(lines: DataFrame) -> DataFrame:
    """Status counts with each status's percent of all lines that have a status.

    The total is a window over the aggregated statuses (a handful of rows),
    never over line-level data.
    """
    counts = (lines.where(F.col("order_status").isNotNull())
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("line_count")))
    total = F.sum("line_count").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("share_pct", F.col("line_count") * F.lit(100.0) / total)
            .orderBy(F.desc("line_count"), F.asc("order_status")))


# Reference SQL (DuckDB) for tests, over a view named ``order_lines``.

MONTHLY_LATE_RATE_SQL = f"""WITH {_LINES}
SELECT strftime(order_ts, '%Y-%m') AS month, avg(late_risk) * 100 AS late_delivery_rate
FROM lines WHERE order_ts IS NOT NULL GROUP BY 1"""

MONTHLY_ORDERS_SQL = f"""WITH {_LINES}
SELECT strftime(order_ts, '%Y-%m') AS month, count(DISTINCT order_id)::BIGINT AS total_orders
FROM lines WHERE order_ts IS NOT NULL GROUP BY 1"""

MONTHLY_TREND_SQL = f"""WITH {_LINES}
SELECT strftime(order_ts, '%Y-%m') AS month, avg(late_risk) * 100 AS late_delivery_rate,
       count(DISTINCT order_id)::BIGINT AS total_orders
FROM lines WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

STATUS_COUNTS_SQL = f"""WITH {_LINES}
SELECT order_status, count(*)::BIGINT AS line_count FROM lines
WHERE order_status IS NOT NULL GROUP BY 1 ORDER BY line_count DESC, order_status"""

STATUS_SHARE_SQL = f"""WITH {_LINES}, c AS (
  SELECT order_status, count(*)::BIGINT AS line_count FROM lines
  WHERE order_status IS NOT NULL GROUP BY 1)
SELECT order_status, line_count, line_count * 100.0 / sum(line_count) OVER () AS share_pct
FROM c ORDER BY line_count DESC, order_status"""
