"""Delays, upgrades, open orders, lasting bottlenecks, spellings and corrections."""

import datetime as dt

import pytest

from orderlens import jobs
from orderlens.operators import changes, kpis, shipments, spellings
from orderlens.sources.orders import bind_order_schema

from .compare import assert_same_rows
from .conftest import tables

CASES = {
    "category_delivery_delay": (jobs.category_delivery_delay, shipments.CATEGORY_DELIVERY_DELAY_SQL),
    "shipping_time_curve": (jobs.shipping_time_curve, shipments.SHIPPING_TIME_CURVE_SQL),
    "upgrade_effect": (jobs.upgrade_effect, shipments.UPGRADE_EFFECT_SQL),
    "stuck_orders": (jobs.stuck_orders, shipments.STUCK_ORDERS_SQL),
    "bottleneck_periods": (jobs.bottleneck_periods, changes.BOTTLENECK_PERIODS_SQL),
    "category_spellings": (jobs.category_spellings, spellings.CATEGORY_SPELLINGS_SQL),
}

# Made-up order lines: (line, order, category, status, risk, scheduled, real, sales, date, mode).
ROWS = [
    (1, 1, "Cleats", "PENDING", 1.0, 2.0, 5, 10.0, "1/5/2022 9:00", "First Class"),
    (1, 1, "Cleats", "PENDING", 1.0, 2.0, 5, 10.0, "1/5/2022 9:00", "First Class"),
    (2, 1, "Cleats", "canceled", 0.0, 4.0, 3, None, "1/4/2022 23:00", "Standard Class"),
    (3, 2, "cleats ", "COMPLETE", 1.0, 4.0, None, 7.0, "2/5/2022 9:00", "Standard Class"),
    (4, 3, "Café", "ON_HOLD", None, float("nan"), 2, -5.0, "junk", None),
    (5, 4, "Cafe\u0301", None, 1.0, 1.0, 1, 9.0, "4/1/2022 0:10", "First Class"),
]
SCHEMA = ("line_id long, order_id long, category_name string, order_status string, "
          "late_delivery_risk double, days_scheduled double, days_real int, sales double, "
          "order_date string, shipping_mode string, delivery_status string")


@pytest.fixture
def lines(spark):
    raw = spark.createDataFrame([(*row, None) for row in ROWS], SCHEMA)
    return bind_order_schema(raw, keep=("days_real", "shipping_mode"))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, tables(data)), tables(data), sql) > 0


def test_delay_and_upgrade_by_hand(lines):
    delay = {r[0]: tuple(r[1:]) for r in shipments.category_delivery_delay(lines).collect()}
    assert delay == {"Cleats": (3, 5 / 3, pytest.approx(200 / 3)), "cleats ": (0, None, None),
                     "Café": (0, None, None), "Cafe\u0301": (1, 0.0, 0.0)}
    effect = {r[0]: tuple(r[1:]) for r in shipments.upgrade_effect(lines).collect()}
    assert effect["Cleats"] == (1, 2, 0.0, 100.0, 100.0, 3.0, 5.0)
    assert effect["Café"] == (0, 0, None, None, None, None, None)


def test_shipping_time_counts_open_orders(spark):
    rows = [("A", "COMPLETE", 2), ("A", "PENDING", 2), ("A", "COMPLETE", 3), ("A", "CLOSED", 5),
            ("A", None, 1), ("A", "COMPLETE", None), (None, "COMPLETE", 1), ("B", "ON_HOLD", 4)]
    lines = spark.createDataFrame(rows, "category string, order_status string, days_real int")
    found = sorted(tuple(row) for row in shipments.shipping_time_curve(lines).collect())
    assert found == [("A", 2, 4, 1, 1, 75.0), ("A", 3, 2, 1, 0, 37.5), ("A", 5, 1, 1, 0, 0.0),
                     ("B", 4, 1, 0, 1, 100.0)]
    assert shipments.shipping_time_curve(lines.limit(0)).collect() == []


def test_stuck_orders_by_hand(lines):
    found = {r[0]: tuple(r[1:]) for r in shipments.stuck_orders(lines).collect()}
    assert found == {1: (["PENDING", "canceled"], 2, 10.0, dt.datetime(2022, 1, 4, 23), 87),
                     3: (["ON_HOLD"], 1, -5.0, None, None)}


def test_spellings_by_hand(lines):
    found = {r[0]: tuple(r[1:]) for r in spellings.category_spellings(lines).collect()}
    assert found == {"Cleats": ("Cleats", 3), "cleats ": ("Cleats", 1),
                     "Café": ("Cafe\u0301", 1), "Cafe\u0301": ("Cafe\u0301", 1)}


def test_only_letter_case_is_ignored(spark):
    names = ["Straße", "Strasse", "STRASSE", "Strasse", "ΟΔΟΣ", "οδος", "οδοσ"]
    lines = spark.createDataFrame([(name,) for name in names], "category string")
    found = {r[0]: r[1] for r in spellings.category_spellings(lines).collect()}
    assert found == {"Straße": "Straße", "Strasse": "Strasse", "STRASSE": "Strasse",
                     "ΟΔΟΣ": "ΟΔΟΣ", "οδος": "ΟΔΟΣ", "οδοσ": "ΟΔΟΣ"}


def test_periods_cross_the_year_and_end_at_a_gap(spark):
    months = [("a", month, late, 0.0, None) for month, late in
              (("2021-11", 16.0), ("2021-12", 20.0), ("2022-01", 17.0), ("2022-02", 15.0), ("2022-03", 16.0),
               ("2022-05", 16.0))]
    monthly = spark.createDataFrame(months, "category string, month string, late_delivery_rate double, "
                                            "cancellation_rate double, fraud_rate double")
    found = sorted(tuple(r)[1:] for r in changes.bottleneck_periods(monthly).collect())
    assert found == [("late", "2021-11", "2022-01", 3, 20.0), ("late", "2022-03", "2022-03", 1, 16.0),
                     ("late", "2022-05", "2022-05", 1, 16.0)]


def test_upload_impact_compares_both_versions(spark, lines):
    moved = changes.upload_impact(lines.distinct(), lines.where("category != 'Cleats'"))
    found = {r.category: r for r in moved.collect()}
    assert (found["Cleats"].lines_before, found["Cleats"].lines_after) == (2, 0)
    assert (found["Cleats"].flagged_before, found["Cleats"].flagged_after) == (True, False)
    assert found["Cleats"].loss_after == 0.0 and found["Cleats"].late_rate_after is None

    folder = tables("sf0.01")
    after = {r.category: r.revenue_loss for r in
             kpis.revenue_loss(jobs.merge_order_uploads(spark, folder)).collect()}
    rows = jobs.upload_impact(spark, folder).where("lines_after > 0").collect()
    assert {r.category: r.loss_after for r in rows} == pytest.approx(after)
