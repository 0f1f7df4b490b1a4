"""Threshold tests on the category KPI table.

A category is a bottleneck when its late, cancellation or fraud rate, or its
revenue loss, is strictly above the limit. Tests run on unrounded values and a
null measure never flags (a null comparison is treated as false).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_THRESHOLDS, Thresholds
from orderlens.operators.kpis import CATEGORY_KPIS_SQL, KPI_COLUMNS

# Largest threshold table joined by broadcast; larger tables use a shuffled join.
MAX_BROADCAST_THRESHOLD_SETS = 100_000


def _above(measure: str, limit: Column | float) -> Column:
    limit = limit if isinstance(limit, Column) else F.lit(float(limit))
    return F.coalesce(F.col(measure) > limit, F.lit(False))


def flag_columns(late: Column | float, cancel: Column | float, fraud: Column | float,
                 loss: Column | float) -> dict[str, Column]:
    """The four strict tests and their OR, as boolean columns that are never null."""
    tests = {
        "late_flag": _above("late_delivery_rate", late),
        "cancel_flag": _above("cancellation_rate", cancel),
        "fraud_flag": _above("fraud_rate", fraud),
        "loss_flag": _above("revenue_loss", loss),
    }
    tests["flagged"] = tests["late_flag"] | tests["cancel_flag"] | tests["fraud_flag"] | tests["loss_flag"]
    return tests


def is_bottleneck(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return flag_columns(thresholds.late_pct, thresholds.cancel_pct, thresholds.fraud_pct,
                        thresholds.revenue_loss)["flagged"]


def bottlenecks(kpis: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """KPI rows of flagged categories, values unchanged; empty (same columns) if none."""
    return kpis.where(is_bottleneck(thresholds)).select(*KPI_COLUMNS)


def bottleneck_reasons(kpis: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """For every category, which of the four tests it fails, and whether any does."""
    tests = flag_columns(thresholds.late_pct, thresholds.cancel_pct, thresholds.fraud_pct,
                         thresholds.revenue_loss)
    return kpis.select("category", *[c.alias(name) for name, c in tests.items()])


def has_bottlenecks(kpis: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Exactly one row: whether any category is flagged, and how many are."""
    flagged = F.count_if(is_bottleneck(thresholds)).cast("bigint")
    return kpis.agg((flagged > 0).alias("has_bottlenecks"), flagged.alias("flagged_count"))


def rank_by_loss(flagged: DataFrame) -> DataFrame:
    """Flagged categories by revenue loss, largest first (ties by category), no limit.

    The rank is a window over the flagged KPI rows, one per category.
    """
    order = [F.desc("revenue_loss"), F.asc("category")]
    return (flagged.select("category", "revenue_loss",
                           F.row_number().over(Window.orderBy(*order)).cast("int").alias("loss_rank"))
            .orderBy("loss_rank"))


def threshold_sweep(kpis: DataFrame, threshold_sets: DataFrame,
                    sets_count: int | None = None) -> DataFrame:
    """Flagged categories under every stored threshold set: one row per (set, category).

    The KPI table is computed once. The threshold table is broadcast when its
    row count is within ``MAX_BROADCAST_THRESHOLD_SETS`` (counted here unless
    given); otherwise Spark joins without a broadcast hint.
    """
    sets = threshold_sets.select(
        "set_id",
        F.col("late_pct").alias("_late"), F.col("cancel_pct").alias("_cancel"),
        F.col("fraud_pct").alias("_fraud"), F.col("revenue_loss").alias("_loss"))
    if sets_count is None:
        sets_count = sets.count()
    if sets_count <= MAX_BROADCAST_THRESHOLD_SETS:
        sets = F.broadcast(sets)
    cond = flag_columns(F.col("_late"), F.col("_cancel"), F.col("_fraud"), F.col("_loss"))["flagged"]
    return (kpis.select("category", "late_delivery_rate", "cancellation_rate", "fraud_rate",
                        "revenue_loss")
            .join(sets, cond, "inner")
            .select("set_id", "category", "revenue_loss"))


# Reference SQL (DuckDB) for tests, over views ``order_lines`` and
# ``threshold_sets``, with the default thresholds (15, 5, 2, 5000).
_KPIS = CATEGORY_KPIS_SQL.replace("ORDER BY category", "")

BOTTLENECKS_SQL = f"""SELECT * FROM ({_KPIS}) k
WHERE coalesce(late_delivery_rate > 15, false) OR coalesce(cancellation_rate > 5, false)
   OR coalesce(fraud_rate > 2, false) OR coalesce(revenue_loss > 5000, false)"""

BOTTLENECK_REASONS_SQL = f"""WITH k AS ({_KPIS}), f AS (
  SELECT category, coalesce(late_delivery_rate > 15, false) AS late_flag,
         coalesce(cancellation_rate > 5, false) AS cancel_flag,
         coalesce(fraud_rate > 2, false) AS fraud_flag,
         coalesce(revenue_loss > 5000, false) AS loss_flag FROM k)
SELECT *, late_flag OR cancel_flag OR fraud_flag OR loss_flag AS flagged FROM f"""

HAS_BOTTLENECKS_SQL = f"""SELECT count(*) > 0 AS has_bottlenecks, count(*)::BIGINT AS flagged_count
FROM ({BOTTLENECKS_SQL}) b"""

RANK_BY_LOSS_SQL = f"""SELECT category, revenue_loss,
  row_number() OVER (ORDER BY revenue_loss DESC, category)::INTEGER AS loss_rank
FROM ({BOTTLENECKS_SQL}) b ORDER BY loss_rank"""

THRESHOLD_SWEEP_SQL = f"""SELECT s.set_id, k.category, k.revenue_loss
FROM ({_KPIS}) k JOIN threshold_sets s
  ON coalesce(k.late_delivery_rate > s.late_pct, false) OR coalesce(k.cancellation_rate > s.cancel_pct, false)
  OR coalesce(k.fraud_rate > s.fraud_pct, false) OR coalesce(k.revenue_loss > s.revenue_loss, false)"""
