"""How figures change: bottlenecks and levels from month to month, and through uploaded corrections."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_THRESHOLDS, Thresholds
from orderlens.operators import kpis as kp
from orderlens.operators.bottlenecks import is_bottleneck

# The function that runs per category travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHIFT_COST = 3.0  # a new level must explain this much per log month, in units of the noise
TIE = 1e-9


def bottleneck_periods(monthly: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Unbroken runs of months in which a category's rate was above its threshold.

    ``monthly`` holds the KPIs per category and month. A month without lines
    ends a run. Revenue loss is a total over all months and plays no part.
    """
    tests = (("late", "late_delivery_rate", thresholds.late_pct),
             ("cancel", "cancellation_rate", thresholds.cancel_pct),
             ("fraud", "fraud_rate", thresholds.fraud_pct))
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(rate).alias("rate"),
                                  F.lit(float(most)).alias("most")) for name, rate, most in tests])
    above = monthly.select("category", "month", F.inline(measures)).where(F.col("rate") > F.col("most"))
    # Consecutive months have consecutive numbers, so number less rank is the same within a run.
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    rank = F.row_number().over(Window.partitionBy("category", "measure").orderBy("month"))
    return (above.withColumn("run", number - rank).groupBy("category", "measure", "run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).alias("months"), F.max("rate").alias("peak_rate"))
            .drop("run"))


def level_starts(values: np.ndarray) -> list[int]:
    """Where a series moves to a new level: the first place of every stretch, 0 included.

    The stretches have the least squared distance from their means, in units of
    the noise between neighbours, plus ``SHIFT_COST`` times log length for every
    break. Of equally good cuts, the one with the fewest and earliest breaks counts.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if not noise:
        return [0]
    # cost[i, j]: squared distance of values i to j - 1 from their mean; no stretch is empty.
    cost = np.full((n + 1, n + 1), np.inf)
    means, squares, lengths = np.zeros(n), np.zeros(n), np.zeros(n)
    for end, value in enumerate(values, 1):
        lengths[:end] += 1
        gap = value - means[:end]
        means[:end] += gap / lengths[:end]
        squares[:end] += gap * (value - means[:end])
        cost[:end, end] = squares[:end] / noise
    # rest[b][i]: the least cost of all values from i on, with b breaks among them.
    price = SHIFT_COST * np.log(n)
    rest, totals = [cost[:, n]], [cost[0, n]]
    while len(rest) < n and price * len(rest) <= min(totals) + TIE:
        rest.append((cost + rest[-1]).min(axis=1))
        totals.append(rest[-1][0] + price * (len(rest) - 1))
    most = min(totals) + TIE
    breaks = next(count for count, total in enumerate(totals) if total <= most)
    starts, left = [0], most - price * breaks
    for later in reversed(rest[:breaks]):
        options = cost[starts[-1]] + later
        place = int(np.argmax(options <= max(left, options.min())))
        left -= cost[starts[-1], place]
        starts.append(place)
    return starts


def late_rate_shifts(monthly: DataFrame) -> DataFrame:
    """The stretches of months over which each category's late rate kept its level.

    ``monthly`` holds the KPIs per category and month; months without a rate are
    skipped. ``change`` is the step from the level before, null for the first.
    """
    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        starts = level_starts(series["late_delivery_rate"].to_numpy())
        number = np.searchsorted(starts, np.arange(len(series)), side="right")
        levels = series.groupby(number).agg(
            category=("category", "first"), first_month=("month", "first"), last_month=("month", "last"),
            months=("month", "size"), mean_rate=("late_delivery_rate", "mean"))
        return levels.assign(change=levels["mean_rate"].diff())

    rated = monthly.where(F.col("late_delivery_rate").isNotNull())
    return (rated.select("category", "month", "late_delivery_rate").groupBy("category")
            .applyInPandas(stretches, "category string, first_month string, last_month string, "
                                      "months bigint, mean_rate double, change double"))


def upload_impact(before: DataFrame, after: DataFrame,
                  thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each category's threshold measures and bottleneck flag in two versions of the lines.

    A category that one version lacks has there 0 lines, null rates, no loss and no flag.
    """
    names = {"lines": "lines", "late_rate": "late_delivery_rate", "cancel_rate": "cancellation_rate",
             "fraud_rate": "fraud_rate", "loss": "revenue_loss", "flagged": "flagged"}

    def measured(lines: DataFrame, side: str) -> DataFrame:
        rows = (lines.where(F.col("category").isNotNull()).groupBy("category")
                .agg(F.count(F.lit(1)).alias("lines"),
                     kp.late_delivery_rate_agg().alias("late_delivery_rate"),
                     kp.cancellation_rate_agg().alias("cancellation_rate"),
                     kp.fraud_rate_agg().alias("fraud_rate"), kp.revenue_loss_agg().alias("revenue_loss"))
                .withColumn("flagged", is_bottleneck(thresholds)))
        return rows.select("category", *[F.col(c).alias(f"{name}_{side}") for name, c in names.items()])

    both = measured(before, "before").join(measured(after, "after"), "category", "full")
    absent = {f"{name}_{side}": value for side in ("before", "after")
              for name, value in (("lines", 0), ("loss", 0.0), ("flagged", False))}
    return both.fillna(absent).select(
        "category", *[f"{name}_{side}" for name in names for side in ("before", "after")])


# Reference SQL (DuckDB) for tests, over a view named ``order_lines``.
BOTTLENECK_PERIODS_SQL = f"""WITH k AS ({kp.CATEGORY_MONTHLY_KPIS_SQL}), r AS (
  SELECT category, month, 'late' AS measure, late_delivery_rate AS rate FROM k WHERE late_delivery_rate > 15
  UNION ALL SELECT category, month, 'cancel', cancellation_rate FROM k WHERE cancellation_rate > 5
  UNION ALL SELECT category, month, 'fraud', fraud_rate FROM k WHERE fraud_rate > 2),
s AS (
  SELECT *, (month || '-01')::DATE
    - to_months(row_number() OVER (PARTITION BY category, measure ORDER BY month)::INTEGER) AS run FROM r)
SELECT category, measure, min(month) AS first_month, max(month) AS last_month,
       count(*)::BIGINT AS months, max(rate) AS peak_rate
FROM s GROUP BY category, measure, run"""
