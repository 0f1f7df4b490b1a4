"""Approximate distinct-order counts stay within 5% of the exact counts in every group."""

import pytest

from orderlens.operators import kpis, trends
from orderlens.sources.orders import load_lines

from .conftest import tables


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "odd"])
def test_relative_error_within_five_percent(spark, data):
    lines = load_lines(spark, f"{tables(data)}/order_lines.parquet")
    for approx, exact, key in [
        (kpis.total_orders_approx(lines), kpis.total_orders(lines), "category"),
        (trends.monthly_orders_approx(lines), trends.monthly_orders(lines), "month"),
    ]:
        rows = approx.join(exact, key).collect()
        assert len(rows) == exact.count() == approx.count()
        worst = max(abs(r.approx_orders - r.total_orders) / max(r.total_orders, 1) for r in rows)
        assert worst <= 0.05, worst
