"""Hand-computed results on small invented order lines (nulls, tokens, NaN, bad dates)."""

import math

import pytest

from orderlens.config import Thresholds
from orderlens.operators import bottlenecks as bn
from orderlens.operators import kpis as kp
from orderlens.operators import trends as tr
from orderlens.plans.recommend import format_kpi_report
from orderlens.sources.orders import bind_order_schema

NAN = float("nan")
# Made-up order lines; "NA" is a missing-value token, "junk" an unreadable date.
ROWS = [
    (1, "Cleats", "COMPLETE", "Late delivery", 1.0, 4.0, 100.0, "1/31/2018 22:56"),
    (1, "Cleats", "COMPLETE", "Late delivery", 1.0, 4.0, 300.0, "1/31/2018 22:56"),
    (2, "Cleats", "CANCELED", "Shipping canceled", 0.0, 2.0, 50.0, "2/1/2018 0:00"),
    (3, "Cleats", None, "Shipping on time", 0.0, 2.0, 150.0, "junk"),
    (4, "Café", "SUSPECTED_FRAUD", "Advance shipping", 0.0, 1.0, 20.0, "2/15/2018 9:05"),
    (5, "Café", "PENDING", "Late delivery", 1.0, None, 80.0, "4/2/2018 13:00"),
    (6, "Books", "COMPLETE", "Shipping on time", None, 4.0, NAN, "4/3/2018 8:30"),
    (7, "NA", "COMPLETE", "Late delivery", 1.0, 0.0, 999.0, "4/4/2018 10:00"),
]
SCHEMA = ("order_id long, category_name string, order_status string, delivery_status string, "
          "late_delivery_risk double, days_scheduled double, sales double, order_date string")


@pytest.fixture
def lines(spark):
    return bind_order_schema(spark.createDataFrame(ROWS, SCHEMA))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_category_kpis(lines):
    got = {r.category: r for r in kp.category_kpis(lines).collect()}
    expected = {
        "Books": (1, None, 4, None, 0, 0, 0),
        "Café": (2, 50, 1, 50, 0, 50, 80),
        "Cleats": (3, 50, 3, 150, 25, 0, 400),
    }
    assert set(got) == set(expected)
    for cat, values in expected.items():
        r = got[cat]
        actual = (r.total_orders, r.late_delivery_rate, r.avg_lead_time, r.avg_order_value,
                  r.cancellation_rate, r.fraud_rate, r.revenue_loss)
        assert all(_close(a, e) for a, e in zip(actual, values)), (cat, actual)


def test_monthly_trend(lines):
    got = [(r.month, r.late_delivery_rate, r.total_orders) for r in tr.monthly_trend(lines).collect()]
    assert got == [("2018-01", 100.0, 1), ("2018-02", 0.0, 2), ("2018-04", 100.0, 3)]


def test_status_share(lines):
    got = [(r.order_status, r.line_count, round(r.share_pct, 1)) for r in tr.status_share(lines).collect()]
    assert got == [("COMPLETE", 4, 57.1), ("CANCELED", 1, 14.3), ("PENDING", 1, 14.3),
                   ("SUSPECTED_FRAUD", 1, 14.3)]


@pytest.mark.parametrize("limits,expected", [
    ((15, 5, 2, 5000), ["Cleats", "Café"]),
    ((50, 25, 50, 400), []),
    ((49, 25, 50, 400), ["Cleats", "Café"]),
    ((50, 24, 50, 400), ["Cleats"]),
    ((50, 25, 49, 400), ["Café"]),
    ((50, 25, 50, 399), ["Cleats"]),
])
def test_bottleneck_thresholds(lines, limits, expected):
    flagged = bn.bottlenecks(kp.category_kpis(lines), Thresholds(*limits))
    ranked = [r.category for r in bn.rank_by_loss(flagged).collect()]
    assert ranked == expected
    assert flagged.columns == list(kp.KPI_COLUMNS)


def test_report_formats(spark):
    kpis = spark.createDataFrame(
        [("x", 1, 0.125, 2.5, 1234.5, 2.675, None, -1234.5)],
        "category string, total_orders long, late_delivery_rate double, avg_lead_time double, "
        "avg_order_value double, cancellation_rate double, fraud_rate double, revenue_loss double")
    r = format_kpi_report(kpis).first()
    assert (r.late_delivery_rate, r.avg_lead_time, r.avg_order_value, r.cancellation_rate,
            r.fraud_rate, r.revenue_loss) == ("0.12%", "2.50", "$1,234.50", "2.67%", None, "$-1,234.50")


def test_dates(spark):
    from orderlens.functions.columns import parse_order_date
    texts = ["3/7/2022 9:05", "12/31/2021 23:59", "2/30/2022 1:00", "2022-03-07 10:00:05",
             "2022-03-07", " 3/7/2022 9:05", "3/7/2022 25:00", "3/7/2022 9:5", "unknown", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_order_date("t").alias("ts")).collect()]
    import datetime as dt
    assert got == [dt.datetime(2022, 3, 7, 9, 5), dt.datetime(2021, 12, 31, 23, 59), None,
                   dt.datetime(2022, 3, 7, 10, 0, 5), dt.datetime(2022, 3, 7), None, None, None,
                   None, None, None]


def test_other_date_layouts_can_be_chosen(spark):
    import datetime as dt

    from orderlens.functions.columns import parse_order_date
    df = spark.createDataFrame([("7/3/2022 9:05",), ("31/12/2021 23:59",), ("3/7/2022",)], "t string")
    got = [r.ts for r in df.select(parse_order_date("t", ("d/M/yyyy H:mm", "M/d/yyyy")).alias("ts")).collect()]
    assert got == [dt.datetime(2022, 3, 7, 9, 5), dt.datetime(2021, 12, 31, 23, 59), dt.datetime(2022, 3, 7)]
    with pytest.raises(ValueError):
        parse_order_date("t", ("dd.MM.yyyy",))
