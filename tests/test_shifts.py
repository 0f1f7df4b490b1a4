"""Levels of the monthly late rate, and what is behind a bottleneck."""

import itertools

import numpy as np
import pytest

from orderlens import jobs
from orderlens.operators import changes, drivers

from .compare import assert_same_rows
from .conftest import tables


def searched(values):
    """The best starts among all possible ones."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    if not noise:
        return [0]
    found = []
    for count in range(n):
        for breaks in itertools.combinations(range(1, n), count):
            parts = np.split(values, breaks)
            spread = sum(((part - part.mean()) ** 2).sum() for part in parts)
            found.append((spread / noise + 3 * count * np.log(n), [0, *breaks]))
    least = min(cost for cost, _ in found)
    return next(starts for cost, starts in found if cost <= least + 1e-9)


def test_levels_equal_a_search_over_all_breaks():
    draw = np.random.default_rng(3)
    series = [draw.normal(size=n) * 2 + np.repeat(draw.integers(0, 40, 4), 3)[:n] for n in range(1, 12) for _ in range(6)]
    series += [np.array(row, float) for row in ([5, 5, 5], [0, 9, 0, 9, 0, 9], [1, 1, 1, 1, 80, 80, 80, 80],
                                                [0] * 5 + [50] * 2 + [0] * 5, [7], [1, 2])]
    cuts = [changes.level_starts(values) for values in series]
    assert cuts == [searched(values) for values in series]
    assert max(map(len, cuts)) > 2


def test_shifts_cover_every_month_once(spark):
    monthly = jobs.category_monthly_kpis(spark, tables("sf0.01")).cache()
    levels = changes.late_rate_shifts(monthly).collect()
    rates = {}
    for row in monthly.where("late_delivery_rate is not null").collect():
        rates.setdefault(row.category, {})[row.month] = row.late_delivery_rate
    assert {row.category for row in levels} == set(rates)
    for category, series in rates.items():
        before, seen = None, 0
        for row in sorted((row for row in levels if row.category == category), key=lambda row: row.first_month):
            inside = [rate for month, rate in series.items() if row.first_month <= month <= row.last_month]
            assert row.months == len(inside) and row.mean_rate == pytest.approx(np.mean(inside))
            assert row.change == (None if before is None else pytest.approx(row.mean_rate - before))
            before, seen = row.mean_rate, seen + row.months
        assert seen == len(series)


def test_shifts_of_odd_series(spark):
    schema = "category string, month string, late_delivery_rate double, extra int"
    monthly = spark.createDataFrame([("a", "2021-02", None, 1), ("a", "2021-01", 3.0, 1), ("b", "2021-01", None, 1)], schema)
    assert [tuple(row) for row in changes.late_rate_shifts(monthly).collect()] == [("a", "2021-01", "2021-01", 1, 3.0, None)]
    assert changes.late_rate_shifts(monthly.limit(0)).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_bottleneck_drivers_match_reference_sql(spark, data):
    folder = tables(data)
    assert assert_same_rows(jobs.bottleneck_drivers(spark, folder), folder, drivers.BOTTLENECK_DRIVERS_SQL) > 0


def test_a_very_large_sale_leaves_no_rounding_error(spark):
    rows = [("a", "big", "x", "COMPLETE", 1.0, 1e18), ("a", None, "x", "CANCELED", 1.0, 0.1), ("a", "c", None, None, None, 7.0)]
    lines = spark.createDataFrame(rows, "category string, product_name string, shipping_mode string, "
                                        "order_status string, late_risk double, sales double")
    found = {(r.dimension, r.value): tuple(r[3:]) for r in drivers.bottleneck_drivers(lines).collect()}
    assert found["product_name", "big"] == (1, 100.0, 50.0, 0.0, 0.1, True)
    assert found["shipping_mode", "x"] == (2, None, 0.0, 0.0, 0.0, False)
    assert len(found) == 5
