"""What upgrading a shipment is worth, estimated from orders that were and weren't upgraded.

Upgraded orders differ from others in more than the shipping mode, so a plain comparison
of outcomes is misleading. Lines are sorted into cells of order month and sales. Two models
are fitted to each category's cells: how likely an upgrade is, and what outcome to expect
under either mode. The estimate joins both so that it holds if either model does (it is
doubly robust). Only counts and sums per cell reach the fitting, however many lines there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import REWARD_LATE, REWARD_ON_TIME
from orderlens.functions.columns import delivery_reward, month_key
from orderlens.operators.shipments import STANDARD, UPGRADED

SALES_BANDS = 40  # of equally many lines in each category
RIDGE = 1.0  # pull of a month's or band's own effect towards none, in lines
LEAST_CHANCE = 0.02  # no line counts for more than 1 / LEAST_CHANCE others
STEPS = 50

CELL = ["category", "month", "band"]
MODEL_SCHEMA = "category string, month int, band int, chance double, if_standard double, if_upgraded double"

# The fitting function travels to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _features(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A constant and one column per month and per band, and the ridge on each."""
    columns = [np.ones((len(cells), 1))]
    for name in ("month", "band"):
        values = cells[name].to_numpy()
        columns.append((values[:, None] == np.unique(values)).astype(float))
    table = np.hstack(columns)
    return table, np.append(1e-9, np.full(table.shape[1] - 1, RIDGE))


def _chances(table: np.ndarray, ridge: np.ndarray, lines: np.ndarray, upgraded: np.ndarray) -> np.ndarray:
    """Logistic regression of the upgraded share of each cell."""
    weights = np.zeros(table.shape[1])
    weights[0] = np.log(upgraded.sum() / (lines - upgraded).sum())
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (upgraded - lines * chance) - ridge * weights * (np.arange(len(weights)) > 0)
        bend = (table * (lines * chance * (1 - chance))[:, None]).T @ table + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-10:
            break
    return 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))


def _outcomes(table: np.ndarray, ridge: np.ndarray, lines: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Linear regression of the mean outcome of each cell."""
    middle = total.sum() / lines.sum()
    weights = np.linalg.solve((table * lines[:, None]).T @ table + np.diag(ridge),
                              table.T @ (total - lines * middle))
    return np.clip(middle + table @ weights, REWARD_LATE, REWARD_ON_TIME)


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Both models of one category, for each of its cells."""
    result = cells[CELL].copy()
    table, ridge = _features(cells)
    columns = ("standard", "upgraded", "standard_outcome", "upgraded_outcome")
    standard, upgraded, standard_outcome, upgraded_outcome = (cells[name].to_numpy(float) for name in columns)
    result["chance"] = np.clip(_chances(table, ridge, standard + upgraded, upgraded), LEAST_CHANCE, 1 - LEAST_CHANCE)
    result["if_standard"] = _outcomes(table, ridge, standard, standard_outcome)
    result["if_upgraded"] = _outcomes(table, ridge, upgraded, upgraded_outcome)
    return result


def upgrade_value(lines: DataFrame) -> DataFrame:
    """Per category, the change in mean delivery reward if all lines went First Class, not Standard.

    ``lines`` are bound lines with ``shipping_mode``. Each line id counts once, if its
    category, delivery status, date and sales are known and it went by one of the two
    modes. ``std_error`` treats the lines of one order as related. Both are null
    where a mode has no lines. Differences that neither order month nor sales
    explain can't be told from an effect.
    """
    known = [F.col(name).isNotNull() for name in ("category", "delivery_status", "order_ts", "sales")]
    counted = lines.where(F.col("shipping_mode").isin(STANDARD, UPGRADED))
    for condition in known:
        counted = counted.where(condition)
    # Copies of a line are identical, so a distinct leaves one row per line id.
    once = counted.select("line_id", "order_id", "category", "sales", month_key("order_ts").alias("month"),
                          delivery_reward().alias("outcome"), (F.col("shipping_mode") == UPGRADED).alias("upgraded")
                          ).distinct()
    shares = F.array(*[F.lit(n / SALES_BANDS) for n in range(1, SALES_BANDS)])
    bands = once.groupBy("category").agg(F.percentile_approx("sales", shares, 10_000).alias("limits"))
    banded = (once.join(bands, "category")
              .withColumn("band", F.size(F.filter("limits", lambda limit: limit < F.col("sales")))).drop("limits"))
    mode = F.col("upgraded")
    cells = banded.groupBy(*CELL).agg(
        F.count_if(~mode).alias("standard"), F.count_if(mode).alias("upgraded"),
        F.coalesce(F.sum(F.when(~mode, F.col("outcome"))), F.lit(0)).alias("standard_outcome"),
        F.coalesce(F.sum(F.when(mode, F.col("outcome"))), F.lit(0)).alias("upgraded_outcome"))
    sizes = cells.groupBy("category").agg(F.sum("standard").alias("standard_lines"),
                                          F.sum("upgraded").alias("first_class_lines"))
    both = sizes.where("standard_lines > 0 and first_class_lines > 0").select("category")
    # A category has at most SALES_BANDS cells per month, so one fits any task.
    models = cells.join(both, "category", "left_semi").groupBy("category").applyInPandas(_fit, MODEL_SCHEMA)

    surprise = F.when(mode, (F.col("outcome") - F.col("if_upgraded")) / F.col("chance")).otherwise(
        (F.col("if_standard") - F.col("outcome")) / (1 - F.col("chance")))
    effect = F.col("if_upgraded") - F.col("if_standard") + surprise
    # A line without an order is one of its own.
    order = F.struct("order_id", F.when(F.col("order_id").isNull(), F.col("line_id")).alias("alone"))
    orders = (banded.join(models, CELL).groupBy("category", order.alias("order"))
              .agg(F.sum(effect).alias("effect"), F.count(F.lit(1)).alias("lines")))
    mean = F.sum("effect") / F.sum("lines")
    # The sum of (effect - mean * lines) ** 2 over orders, from sums that one pass gives.
    spread = (F.sum(F.col("effect") * F.col("effect")) - 2 * mean * F.sum(F.col("effect") * F.col("lines"))
              + mean * mean * F.sum(F.col("lines") * F.col("lines")))
    most = float(REWARD_ON_TIME - REWARD_LATE)
    found = orders.groupBy("category").agg(
        F.greatest(F.lit(-most), F.least(F.lit(most), mean)).alias("value_change"),
        (F.sqrt(F.greatest(spread, F.lit(0.0))) / F.sum("lines")).alias("std_error"))
    return (sizes.join(found, "category", "left")
            .select("category", "standard_lines", "first_class_lines", "value_change", "std_error"))
