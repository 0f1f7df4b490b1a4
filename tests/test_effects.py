"""The value of an upgrade on invented lines with a planted effect."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import effects

from .conftest import tables

SCHEMA = ("line_id long, order_id long, category string, delivery_status string, sales double, "
          "order_ts timestamp_ntz, shipping_mode string")


def invented_lines(spark, effect, categories=12, orders=4000):
    """Made-up orders: month and sales drive both lateness and upgrades; upgrades lower lateness by ``effect``."""
    draw, rows = np.random.default_rng(5), []
    for order in range(categories * orders):
        month, level = int(draw.integers(1, 13)), draw.normal()
        upgraded = draw.random() < 1 / (1 + np.exp(-(0.9 * level + 0.15 * (month - 6))))
        own = draw.normal() * 0.1  # what the lines of one order share
        for _ in range(int(draw.integers(1, 4))):
            late = draw.random() < np.clip(0.45 + 0.12 * level + 0.02 * (month - 6) + own - effect * upgraded, 0, 1)
            rows.append((len(rows), order, f"c{order % categories}", "Late delivery" if late else "Shipping on time",
                         float(np.exp(level)), f"2022-{month:02d}-05 10:00:00",
                         "First Class" if upgraded else "Standard Class"))

    table = pd.DataFrame(rows, columns=["line_id", "order_id", "category", "delivery_status", "sales", "t",
                                        "shipping_mode"])
    return spark.createDataFrame(table).withColumn("order_ts", F.col("t").cast("timestamp_ntz")).drop("t")


@pytest.fixture(scope="module")
def planted(spark):
    return invented_lines(spark, 0.1).cache()


def test_planted_effect_is_recovered_where_plain_means_fail(planted):
    found = effects.upgrade_value(planted).collect()
    true = 0.1 * 30
    assert len(found) == 12
    within = [abs(r.value_change - true) <= 3 * r.std_error for r in found]
    assert sum(within) >= 11 and all(0.1 < r.std_error < 1 for r in found)
    assert abs(np.mean([r.value_change for r in found]) - true) < 3 * np.mean([r.std_error for r in found]) / 12 ** 0.5
    outcome = F.when(F.col("delivery_status") == "Late delivery", -20).otherwise(10)
    plain = {r.shipping_mode: r.m for r in planted.groupBy("shipping_mode").agg(F.avg(outcome).alias("m")).collect()}
    assert plain["First Class"] - plain["Standard Class"] < 0.5 * true


def test_exchanged_modes_flip_the_sign(planted):
    other = F.when(F.col("shipping_mode") == "First Class", "Standard Class").otherwise("First Class")
    found, flipped = ({r.category: r for r in effects.upgrade_value(rows).collect()}
                      for rows in (planted, planted.withColumn("shipping_mode", other)))
    for category, row in found.items():
        assert flipped[category].value_change == pytest.approx(-row.value_change, abs=1e-6)
        assert flipped[category].std_error == pytest.approx(row.std_error, abs=1e-6)
        assert flipped[category].standard_lines == row.first_class_lines


def test_few_and_odd_lines(spark):
    at = F.lit("2022-01-05 10:00:00").cast("timestamp_ntz")
    rows = [(1, 1, "a", "Late delivery", 5.0, "Standard Class"), (1, 1, "a", "Late delivery", 5.0, "Standard Class"),
            (2, None, "a", "Shipping on time", 5.0, "First Class"), (3, 2, "b", "Late delivery", 1.0, "First Class"),
            (4, 3, "a", None, 5.0, "First Class"), (5, 3, None, "Late delivery", 5.0, "First Class"),
            (6, 3, "a", "Late delivery", None, "First Class"), (7, 3, "d", "Late delivery", 5.0, "Same Day")]
    lines = spark.createDataFrame(rows, "line_id long, order_id long, category string, delivery_status string, "
                                        "sales double, shipping_mode string").withColumn("order_ts", at)
    found = {r.category: r for r in effects.upgrade_value(lines).collect()}
    assert set(found) == {"a", "b"} and tuple(found["b"])[1:] == (0, 1, None, None)
    assert (found["a"].standard_lines, found["a"].first_class_lines) == (1, 1)
    assert 0 < found["a"].value_change <= 30 and found["a"].std_error >= 0
    assert effects.upgrade_value(lines.limit(0)).collect() == []


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_values_of_stored_lines_keep_their_bounds(spark, data):
    found = jobs.upgrade_value(spark, tables(data)).collect()
    assert found and len({r.category for r in found}) == len(found)
    for row in found:
        compared = row.standard_lines > 0 and row.first_class_lines > 0
        assert (row.value_change is not None) == compared == (row.std_error is not None)
        assert not compared or abs(row.value_change) <= 30
