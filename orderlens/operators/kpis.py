"""Per-category measures of fulfilment performance.

Every measure is defined once as an aggregate ``Column`` and shared between its
own query and the combined KPI table, which computes all seven in one
aggregation. Lines with a null group key are left out of each grouping; the
filter sits on the aggregate's own key, never at load time, because other
analyses (the learner) still use those lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import CANCELED, SUSPECTED_FRAUD
from orderlens.functions.columns import is_status, line_revenue_loss, month_key, month_label
from orderlens.functions.frames import computed_once
from orderlens.sources.orders import BOUND_LINES_CTE as _LINES

KPI_COLUMNS = (
    "category", "total_orders", "late_delivery_rate", "avg_lead_time", "avg_order_value",
    "cancellation_rate", "fraud_rate", "revenue_loss",
)


def total_orders_agg() -> Column:
    """Exact count of distinct non-null order ids."""
    return F.count_distinct("order_id").cast("bigint")


def late_delivery_rate_agg() -> Column:
    """Percent of lines at late-delivery risk: 100 times the mean of non-null risk."""
    return (F.avg("late_risk") * F.lit(100.0)).cast("double")


def avg_lead_time_agg() -> Column:
    """Mean scheduled shipping days."""
    return F.avg("scheduled_days").cast("double")


def avg_order_value_agg() -> Column:
    """Mean sales per line (not per order)."""
    return F.avg("sales").cast("double")


def status_fraction_agg(status: str) -> Column:
    """Fraction of all lines (null statuses included) whose status equals ``status``."""
    return (F.count_if(is_status(status)).cast("double") / F.count(F.lit(1)).cast("double"))


def cancellation_rate_agg() -> Column:
    """Percent of lines whose order status is exactly CANCELED."""
    return status_fraction_agg(CANCELED) * F.lit(100.0)


def fraud_rate_agg() -> Column:
    """Percent of lines whose order status is exactly SUSPECTED_FRAUD."""
    return status_fraction_agg(SUSPECTED_FRAUD) * F.lit(100.0)


def revenue_loss_agg() -> Column:
    """Sum of late risk times sales over lines where both exist; 0 rather than null."""
    return F.coalesce(F.sum(line_revenue_loss()), F.lit(0.0)).cast("double")


def _kpi_aggs() -> list[Column]:
    return [
        total_orders_agg().alias("total_orders"),
        late_delivery_rate_agg().alias("late_delivery_rate"),
        avg_lead_time_agg().alias("avg_lead_time"),
        avg_order_value_agg().alias("avg_order_value"),
        cancellation_rate_agg().alias("cancellation_rate"),
        fraud_rate_agg().alias("fraud_rate"),
        revenue_loss_agg().alias("revenue_loss"),
    ]


def _by_category(lines: DataFrame, *aggs: Column) -> DataFrame:
    return lines.where(F.col("category").isNotNull()).groupBy("category").agg(*aggs)


def category_kpis(lines: DataFrame) -> DataFrame:
    """One row per non-null category with all seven measures, ordered by category.

    A single aggregation: Spark plans the exact distinct count as a first
    shuffle on (category, order_id), which spreads a dominant category over
    many tasks, then a small shuffle on category alone.
    """
    return _by_category(lines, *_kpi_aggs()).orderBy("category")


def total_orders(lines: DataFrame) -> DataFrame:
    """Distinct non-null orders per category."""
    return _by_category(lines, total_orders_agg().alias("total_orders"))


def total_orders_approx(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per category (HyperLogLog++), for cheap dashboards.

    With ``relative_sd=0.01`` the estimate stays well inside a 5% error; the
    sketch is merged map-side, so no order id crosses the network.
    """
    return _by_category(
        lines, F.approx_count_distinct("order_id", relative_sd).cast("double").alias("approx_orders"))


def late_delivery_rate(lines: DataFrame) -> DataFrame:
    return _by_category(lines, late_delivery_rate_agg().alias("late_delivery_rate"))


def avg_lead_time(lines: DataFrame) -> DataFrame:
    return _by_category(lines, avg_lead_time_agg().alias("avg_lead_time"))


def avg_order_value(lines: DataFrame) -> DataFrame:
    return _by_category(lines, avg_order_value_agg().alias("avg_order_value"))


def cancellation_rate(lines: DataFrame) -> DataFrame:
    return _by_category(lines, cancellation_rate_agg().alias("cancellation_rate"))


def fraud_rate(lines: DataFrame) -> DataFrame:
    return _by_category(lines, fraud_rate_agg().alias("fraud_rate"))


def revenue_loss(lines: DataFrame) -> DataFrame:
    return _by_category(lines, revenue_loss_agg().alias("revenue_loss"))


def status_rate(lines: DataFrame, status: str = CANCELED) -> DataFrame:
    """Fraction (not percent) of each category's lines that carry ``status``."""
    return _by_category(lines, status_fraction_agg(status).alias("status_rate"))


def category_monthly_kpis(lines: DataFrame) -> DataFrame:
    """The KPI table per (category, order month), for lines with both."""
    # The null-date group is dropped after aggregating so each date is parsed once.
    keep = [c for c in lines.columns if c != "order_ts"]
    dated = computed_once(lines.where(F.col("category").isNotNull())
                          .withColumn("_month", month_key("order_ts")), keep, ["_month"])
    grouped = dated.groupBy("category", "_month").agg(*_kpi_aggs())
    return (grouped.where(F.col("_month").isNotNull())
            .select("category", month_label("_month").alias("month"),
                    *[c for c in grouped.columns if c not in ("category", "_month")]))


def category_status_counts(lines: DataFrame) -> DataFrame:
    """Lines per (category, status), with each status's share of the category's
    lines that have a status.

    The share divides by a per-category total computed on the already
    aggregated pairs, so the window only sees one row per pair.
    """
    from pyspark.sql import Window

    pairs = (lines.where(F.col("category").isNotNull() & F.col("order_status").isNotNull())
             .groupBy("category", "order_status").agg(F.count(F.lit(1)).alias("line_count")))
    total = F.sum("line_count").over(Window.partitionBy("category"))
    return pairs.withColumn("share_pct", F.col("line_count") * F.lit(100.0) / total)


def distinct_categories(lines: DataFrame) -> DataFrame:
    """Every distinct category value, null included: the learner's state space."""
    return lines.select("category").distinct()


def line_revenue_loss_by_line(lines: DataFrame) -> DataFrame:
    """Revenue lost to late delivery on each distinct line."""
    # Copies of a line are identical, so a distinct keeps one row per line id.
    return lines.select("line_id", line_revenue_loss().alias("revenue_loss")).distinct()


# Reference SQL (DuckDB) for tests, over a view named ``order_lines``.

_KPI_SELECT = """
  count(DISTINCT order_id)::BIGINT AS total_orders,
  avg(late_risk) * 100 AS late_delivery_rate,
  avg(scheduled_days) AS avg_lead_time,
  avg(sales) AS avg_order_value,
  count(CASE WHEN order_status = 'CANCELED' THEN 1 END) * 100.0 / count(*) AS cancellation_rate,
  count(CASE WHEN order_status = 'SUSPECTED_FRAUD' THEN 1 END) * 100.0 / count(*) AS fraud_rate,
  coalesce(sum(late_risk * sales), 0.0) AS revenue_loss"""

CATEGORY_KPIS_SQL = f"""WITH {_LINES}
SELECT category, {_KPI_SELECT}
FROM lines WHERE category IS NOT NULL GROUP BY category ORDER BY category"""

TOTAL_ORDERS_SQL = f"""WITH {_LINES}
SELECT category, count(DISTINCT order_id)::BIGINT AS total_orders
FROM lines WHERE category IS NOT NULL GROUP BY category"""

LATE_DELIVERY_RATE_SQL = f"""WITH {_LINES}
SELECT category, avg(late_risk) * 100 AS late_delivery_rate
FROM lines WHERE category IS NOT NULL GROUP BY category"""

AVG_LEAD_TIME_SQL = f"""WITH {_LINES}
SELECT category, avg(scheduled_days) AS avg_lead_time
FROM lines WHERE category IS NOT NULL GROUP BY category"""

AVG_ORDER_VALUE_SQL = f"""WITH {_LINES}
SELECT category, avg(sales) AS avg_order_value
FROM lines WHERE category IS NOT NULL GROUP BY category"""

CANCELLATION_RATE_SQL = f"""WITH {_LINES}
SELECT category, count(CASE WHEN order_status = 'CANCELED' THEN 1 END) * 100.0 / count(*) AS cancellation_rate
FROM lines WHERE category IS NOT NULL GROUP BY category"""

FRAUD_RATE_SQL = f"""WITH {_LINES}
SELECT category, count(CASE WHEN order_status = 'SUSPECTED_FRAUD' THEN 1 END) * 100.0 / count(*) AS fraud_rate
FROM lines WHERE category IS NOT NULL GROUP BY category"""

REVENUE_LOSS_SQL = f"""WITH {_LINES}
SELECT category, coalesce(sum(late_risk * sales), 0.0) AS revenue_loss
FROM lines WHERE category IS NOT NULL GROUP BY category"""

STATUS_RATE_SQL = f"""WITH {_LINES}
SELECT category, count(CASE WHEN order_status = 'CANCELED' THEN 1 END) * 1.0 / count(*) AS status_rate
FROM lines WHERE category IS NOT NULL GROUP BY category"""

CATEGORY_MONTHLY_KPIS_SQL = f"""WITH {_LINES}
SELECT category, strftime(order_ts, '%Y-%m') AS month, {_KPI_SELECT}
FROM lines WHERE category IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2"""

CATEGORY_STATUS_COUNTS_SQL = f"""WITH {_LINES}, c AS (
  SELECT category, order_status, count(*)::BIGINT AS line_count FROM lines
  WHERE category IS NOT NULL AND order_status IS NOT NULL GROUP BY 1, 2)
SELECT category, order_status, line_count,
       line_count * 100.0 / sum(line_count) OVER (PARTITION BY category) AS share_pct FROM c"""

DISTINCT_CATEGORIES_SQL = f"""WITH {_LINES} SELECT DISTINCT category FROM lines"""

LINE_REVENUE_LOSS_SQL = f"""WITH {_LINES}
SELECT DISTINCT ON (line_id) line_id, late_risk * sales AS revenue_loss FROM lines"""

ORDER_MONTH_SQL = f"""WITH {_LINES}
SELECT DISTINCT ON (line_id) line_id, strftime(order_ts, '%Y-%m') AS order_month FROM lines"""
