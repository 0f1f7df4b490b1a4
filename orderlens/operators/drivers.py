"""What is behind a figure: a bottleneck's products and modes, a month's change in lateness, typical amounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import CANCELED, DEFAULT_THRESHOLDS, SUSPECTED_FRAUD, Thresholds
from orderlens.functions.columns import is_status, line_revenue_loss, month_key, month_label
from orderlens.operators.bottlenecks import BOTTLENECKS_SQL, is_bottleneck
from orderlens.sources.orders import BOUND_LINES_CTE as _LINES

SUMMARY_SIZE = 1000  # ranks read from a summary are off by about 0.3 %
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
WHOLE = "all"
DIMENSIONS = ("product_name", "shipping_mode")


def bottleneck_drivers(lines: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """How each flagged category would stand without any one of its products or shipping modes.

    Nulls are values like any other. A category that has no other lines would
    have null rates, no loss and no flag.
    """
    sums = {"lines": F.count(F.lit(1)), "rated": F.count("late_risk"), "late": F.sum("late_risk"),
            "canceled": F.count_if(is_status(CANCELED)), "frauds": F.count_if(is_status(SUSPECTED_FRAUD)),
            "loss": F.sum(line_revenue_loss())}
    cells = (lines.where(F.col("category").isNotNull()).groupBy("category", *DIMENSIONS)
             .agg(*[total.alias(name) for name, total in sums.items()]))
    sides = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in DIMENSIONS])
    values = (cells.select("category", *sums, F.inline(sides)).groupBy("category", "dimension", "value")
              .agg(*[F.sum(name).alias(name) for name in sums]))
    everything = Window.partitionBy("category", "dimension")
    # What the others add up to: the values before and those behind. Taking one value
    # off the whole would leave rounding errors beside a very large sale.
    ahead = [everything.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
             for order in (F.asc_nulls_first("value"), F.desc_nulls_last("value"))]

    def whole(name: str) -> Column:
        return F.coalesce(F.sum(name).over(everything), F.lit(0))

    def others(name: str) -> Column:
        return sum(F.coalesce(F.sum(name).over(side), F.lit(0)) for side in ahead)

    def measures(total: Callable[[str], Column]) -> dict[str, Column]:
        return {"late_delivery_rate": F.try_divide(total("late"), total("rated")) * 100.0,
                "cancellation_rate": F.try_divide(total("canceled"), total("lines")) * 100.0,
                "fraud_rate": F.try_divide(total("frauds"), total("lines")) * 100.0,
                "revenue_loss": total("loss").cast("double")}

    rest = F.struct(*[value.alias(name) for name, value in measures(others).items()]).alias("rest")
    flagged = values.select("*", rest).withColumns(measures(whole)).where(is_bottleneck(thresholds))
    return flagged.select("category", "dimension", "value", "lines", "rest.*").select(
        "category", "dimension", "value", "lines", F.col("late_delivery_rate").alias("late_rate_without"),
        F.col("cancellation_rate").alias("cancel_rate_without"), F.col("fraud_rate").alias("fraud_rate_without"),
        F.col("revenue_loss").alias("loss_without"), is_bottleneck(thresholds).alias("flagged_without"))


def late_rate_drivers(lines: DataFrame) -> DataFrame:
    """Each month's change in the late rate, shared out over categories and shipping modes.

    ``rate_part`` is what a segment adds by being later than the month before,
    ``mix_part`` what it adds by its larger or smaller share of all lines; over a
    month's rows they sum to the change. A segment absent from one month counts
    there with its rate of the other. Months without lines in the calendar
    month before are left out. Nulls are values like any other.
    """
    month = F.year("order_ts") * 12 + F.month("order_ts") - 1
    cells = (lines.where(F.col("order_ts").isNotNull() & F.col("late_risk").isNotNull())
             .groupBy(month.alias("number"), "category", "shipping_mode")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("late_risk").alias("late")))
    # Every cell counts in its own month and, as the one before, in the next.
    sides = F.array(F.struct(F.lit(0).alias("later"), F.col("n").alias("n1"), F.col("late").alias("late1"),
                             F.lit(0).cast("long").alias("n0"), F.lit(0.0).alias("late0")),
                    F.struct(F.lit(1).alias("later"), F.lit(0).cast("long").alias("n1"), F.lit(0.0).alias("late1"),
                             F.col("n").alias("n0"), F.col("late").alias("late0")))
    sums = [F.sum(name).alias(name) for name in ("n0", "late0", "n1", "late1")]
    both = (cells.select("number", "category", "shipping_mode", F.inline(sides))
            .withColumn("number", F.col("number") + F.col("later"))
            .groupBy("number", "category", "shipping_mode").agg(*sums))
    whole = (both.groupBy("number").agg(*sums).where("n0 > 0 and n1 > 0")
             .toDF("number", "all0", "all_late0", "all1", "all_late1"))

    def rate(side: int) -> Column:
        return F.try_divide(F.col(f"late{side}"), F.col(f"n{side}")) * 100.0

    r0, r1 = F.coalesce(rate(0), rate(1)), F.coalesce(rate(1), rate(0))
    w0, w1 = F.col("n0") / F.col("all0"), F.col("n1") / F.col("all1")
    overall = 100.0 * (F.col("all_late0") / F.col("all0") + F.col("all_late1") / F.col("all1"))
    key = F.floor(F.col("number") / 12) * 100 + F.col("number") % 12 + 1
    return both.join(whole, "number").select(
        month_label(key).alias("month"), "category", "shipping_mode", F.col("n0").alias("lines_before"),
        F.col("n1").alias("lines"), ((w0 + w1) / 2 * (r1 - r0)).alias("rate_part"),
        ((w1 - w0) * (r0 + r1 - overall) / 2).alias("mix_part"))


def value_summaries(lines: DataFrame) -> DataFrame:
    """A mergeable summary (KLL sketch) of the line amounts of each category and month.

    Lines without a readable date have a summary of their own, with a null month.
    """
    priced = lines.where(F.col("category").isNotNull() & F.col("sales").isNotNull())
    return (priced.groupBy("category", month_key("order_ts").alias("number"))
            .agg(F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double("sales", F.lit(SUMMARY_SIZE)).alias("summary"))
            .select("category", F.when(F.col("number").isNotNull(), month_label("number")).alias("month"),
                    "lines", "summary"))


def value_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of the line amounts per category and month, and per category over all dates.

    Only the summaries are read. Every value returned is that of some line, and
    its rank is off by less than one percent of the lines.
    """
    whole = (summaries.groupBy("category").agg(F.sum("lines").alias("lines"),
                                               F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary"))
             .select("category", F.lit(WHOLE).alias("month"), "lines", "summary"))
    return summaries.where(F.col("month").isNotNull()).unionByName(whole).select(
        "category", "month", "lines",
        *[F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in QUANTILES.items()])


# Reference SQL (DuckDB) for tests, over a view named ``order_lines``.
BOTTLENECK_DRIVERS_SQL = f"""WITH {_LINES},
l AS (
  SELECT category, 'product_name' AS dimension, product_name AS value, order_status, late_risk, sales FROM lines
  UNION ALL SELECT category, 'shipping_mode', shipping_mode, order_status, late_risk, sales FROM lines),
v AS (
  SELECT category, dimension, value, count(*)::BIGINT AS lines FROM l
  WHERE category IN (SELECT category FROM ({BOTTLENECKS_SQL}) b) GROUP BY ALL),
w AS (
  SELECT v.category, v.dimension, v.value, v.lines, 100 * avg(late_risk) AS late_rate_without,
         count(CASE WHEN order_status = 'CANCELED' THEN 1 END) * 100 / nullif(count(l.category), 0)
           AS cancel_rate_without,
         count(CASE WHEN order_status = 'SUSPECTED_FRAUD' THEN 1 END) * 100 / nullif(count(l.category), 0)
           AS fraud_rate_without,
         coalesce(sum(late_risk * sales), 0) AS loss_without
  FROM v LEFT JOIN l ON l.category = v.category AND l.dimension = v.dimension
    AND l.value IS DISTINCT FROM v.value
  GROUP BY v.category, v.dimension, v.value, v.lines)
SELECT *, coalesce(late_rate_without > 15, false) OR coalesce(cancel_rate_without > 5, false)
  OR coalesce(fraud_rate_without > 2, false) OR loss_without > 5000 AS flagged_without
FROM w"""

LATE_RATE_DRIVERS_SQL = f"""WITH {_LINES},
l AS (SELECT date_trunc('month', order_ts)::DATE AS m, category, shipping_mode, late_risk
      FROM lines WHERE order_ts IS NOT NULL AND late_risk IS NOT NULL),
t AS (SELECT m, count(*) AS n, 100 * avg(late_risk) AS r FROM l GROUP BY m),
c AS (SELECT m, category, shipping_mode, count(*) AS n, 100 * avg(late_risk) AS r FROM l GROUP BY ALL),
p AS (SELECT b.m, a.n AS all0, b.n AS all1, a.r + b.r AS overall
      FROM t a JOIN t b ON b.m = a.m + INTERVAL 1 MONTH),
s AS (
  SELECT p.m, k.category, k.shipping_mode, all0, all1, overall,
         coalesce(x.n, 0) AS n0, coalesce(y.n, 0) AS n1, coalesce(x.r, y.r) AS r0, coalesce(y.r, x.r) AS r1
  FROM p CROSS JOIN (SELECT DISTINCT category, shipping_mode FROM c) k
  LEFT JOIN c x ON x.m + INTERVAL 1 MONTH = p.m AND x.category IS NOT DISTINCT FROM k.category
    AND x.shipping_mode IS NOT DISTINCT FROM k.shipping_mode
  LEFT JOIN c y ON y.m = p.m AND y.category IS NOT DISTINCT FROM k.category
    AND y.shipping_mode IS NOT DISTINCT FROM k.shipping_mode
  WHERE x.n IS NOT NULL OR y.n IS NOT NULL)
SELECT strftime(m, '%Y-%m') AS month, category, shipping_mode, n0 AS lines_before, n1 AS lines,
       (n0 / all0 + n1 / all1) / 2 * (r1 - r0) AS rate_part,
       (n1 / all1 - n0 / all0) * (r0 + r1 - overall) / 2 AS mix_part
FROM s"""
