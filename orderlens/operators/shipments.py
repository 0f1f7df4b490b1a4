"""What shipments and open orders show beyond the late-delivery risk flag.

The functions take bound order lines; those on shipping time also need the
landed columns ``days_real`` and ``shipping_mode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.orders import BOUND_LINES_CTE as _LINES

# Order statuses after which nothing more happens to an order.
FINAL_STATUSES = ("COMPLETE", "CLOSED", "CANCELED")
DELIVERED_STATUSES = ("COMPLETE", "CLOSED")

STANDARD = "Standard Class"
UPGRADED = "First Class"


def category_delivery_delay(lines: DataFrame) -> DataFrame:
    """Per category, by how many days shipments missed their schedule and how often.

    Only lines with both a real and a scheduled time are measured; early
    shipments count as negative. A category without such lines has 0 and nulls.
    """
    delay = F.col("days_real") - F.col("scheduled_days")
    return (lines.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(delay).alias("measured_lines"),
                 F.avg(delay).alias("avg_delay_days"),
                 (F.avg((delay > 0).cast("double")) * F.lit(100.0)).alias("late_shipped_pct")))


def shipping_time_curve(lines: DataFrame, delivered: tuple[str, ...] = DELIVERED_STATUSES) -> DataFrame:
    """Per category and number of days, the percentage of shipments that take longer.

    Shipments of orders in any other status than ``delivered`` are known to take longer
    than their days so far, but not how much longer. Leaving them out would make shipping
    look faster than it is, so they count as under way up to that day (a product-limit
    estimate). Every landed line counts; those without category, status or days don't.
    """
    counted = lines.where(F.col("category").isNotNull() & F.col("order_status").isNotNull()
                          & F.col("days_real").isNotNull())
    arrived = F.col("order_status").isin(*delivered)
    days = counted.groupBy("category", F.col("days_real").alias("days")).agg(
        F.count_if(arrived).alias("arrived"), F.count_if(~arrived).alias("unfinished"))
    # The windows run over one row per category and day, not over lines.
    category = Window.partitionBy("category")
    under_way = days.withColumn(
        "under_way", F.sum(F.col("arrived") + F.col("unfinished")).over(category.orderBy(F.desc("days"))))
    stay = 1 - F.col("arrived") / F.col("under_way")
    return under_way.select("category", "days", "under_way", "arrived", "unfinished",
                            (F.product(stay).over(category.orderBy("days")) * 100).alias("longer_pct"))


def upgrade_effect(lines: DataFrame) -> DataFrame:
    """Per category, lateness and shipping days of First Class beside Standard Class lines.

    ``late_rate_change`` above 0 means that upgraded shipments were late more often.
    """
    def only(mode: str, value: Column) -> Column:
        return F.when(F.col("shipping_mode") == mode, value)

    def late_rate(mode: str) -> Column:
        return F.avg(only(mode, F.col("late_risk"))) * F.lit(100.0)

    def days(mode: str) -> Column:
        return F.avg(only(mode, F.col("days_real")))

    measured = (lines.where(F.col("category").isNotNull()).groupBy("category")
                .agg(F.count(only(STANDARD, F.lit(1))).alias("standard_lines"),
                     F.count(only(UPGRADED, F.lit(1))).alias("first_class_lines"),
                     late_rate(STANDARD).alias("standard_late_rate"),
                     late_rate(UPGRADED).alias("first_class_late_rate"),
                     days(STANDARD).alias("standard_days"), days(UPGRADED).alias("first_class_days")))
    change = F.col("first_class_late_rate") - F.col("standard_late_rate")
    return measured.select("category", "standard_lines", "first_class_lines", "standard_late_rate",
                           "first_class_late_rate", change.alias("late_rate_change"),
                           "standard_days", "first_class_days")


def stuck_orders(lines: DataFrame, final_statuses: tuple[str, ...] = FINAL_STATUSES) -> DataFrame:
    """Orders with lines that have not reached a final status, their age and the sales they hold up.

    Each line id counts once. The age runs to the latest order date of all
    lines, and is null where no open line has a readable date.
    """
    latest = lines.agg(F.max("order_ts")).scalar()
    waiting = (lines.where(F.col("order_id").isNotNull() & ~F.col("order_status").isin(*final_statuses))
               .select("line_id", "order_id", "order_status", "sales", "order_ts").distinct())
    orders = waiting.groupBy("order_id").agg(
        F.array_sort(F.collect_set("order_status")).alias("statuses"),
        F.count(F.lit(1)).alias("open_lines"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("held_sales"),
        F.min("order_ts").alias("ordered_at"))
    return orders.withColumn("age_days", F.datediff(latest, F.col("ordered_at")))


# Reference SQL (DuckDB) for tests, over a view named ``order_lines``.

CATEGORY_DELIVERY_DELAY_SQL = f"""WITH {_LINES}, d AS (
  SELECT category, days_real - scheduled_days AS delay FROM lines WHERE category IS NOT NULL)
SELECT category, count(delay)::BIGINT AS measured_lines, avg(delay) AS avg_delay_days,
       count(CASE WHEN delay > 0 THEN 1 END) * 100.0 / nullif(count(delay), 0) AS late_shipped_pct
FROM d GROUP BY category"""

SHIPPING_TIME_CURVE_SQL = f"""WITH {_LINES}, d AS (
  SELECT category, days_real AS days, order_status IN ('COMPLETE', 'CLOSED') AS done FROM lines
  WHERE category IS NOT NULL AND order_status IS NOT NULL AND days_real IS NOT NULL),
n AS (
  SELECT a.category, a.days, a.arrived, a.unfinished, sum(b.arrived + b.unfinished)::BIGINT AS under_way
  FROM (SELECT category, days, count(*) FILTER (done) AS arrived, count(*) FILTER (NOT done) AS unfinished
        FROM d GROUP BY ALL) a
  JOIN (SELECT category, days, count(*) FILTER (done) AS arrived, count(*) FILTER (NOT done) AS unfinished
        FROM d GROUP BY ALL) b ON a.category = b.category AND b.days >= a.days
  GROUP BY ALL)
SELECT a.category, a.days, a.under_way, a.arrived, a.unfinished,
       100 * product(1 - b.arrived / b.under_way) AS longer_pct
FROM n a JOIN n b ON a.category = b.category AND b.days <= a.days
GROUP BY ALL"""

UPGRADE_EFFECT_SQL = f"""WITH {_LINES}, m AS (
  SELECT category,
    count(*) FILTER (shipping_mode = 'Standard Class')::BIGINT AS standard_lines,
    count(*) FILTER (shipping_mode = 'First Class')::BIGINT AS first_class_lines,
    100 * avg(late_risk) FILTER (shipping_mode = 'Standard Class') AS standard_late_rate,
    100 * avg(late_risk) FILTER (shipping_mode = 'First Class') AS first_class_late_rate,
    avg(days_real) FILTER (shipping_mode = 'Standard Class') AS standard_days,
    avg(days_real) FILTER (shipping_mode = 'First Class') AS first_class_days
  FROM lines WHERE category IS NOT NULL GROUP BY category)
SELECT category, standard_lines, first_class_lines, standard_late_rate, first_class_late_rate,
       first_class_late_rate - standard_late_rate AS late_rate_change, standard_days, first_class_days
FROM m"""

STUCK_ORDERS_SQL = f"""WITH {_LINES}, once AS (SELECT DISTINCT ON (line_id) * FROM lines)
SELECT order_id, list_sort(list(DISTINCT order_status)) AS statuses, count(*)::BIGINT AS open_lines,
       coalesce(sum(sales), 0.0) AS held_sales, min(order_ts) AS ordered_at,
       date_diff('day', min(order_ts)::DATE, (SELECT max(order_ts) FROM lines)::DATE)::INTEGER AS age_days
FROM once
WHERE order_id IS NOT NULL AND order_status NOT IN ('COMPLETE', 'CLOSED', 'CANCELED')
GROUP BY order_id"""
