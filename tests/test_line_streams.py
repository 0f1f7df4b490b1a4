"""Streams over lines that come in several batches, made up for the tests."""

import datetime as dt
import os

from orderlens.functions import frames
from orderlens.sources.orders import dedupe_order_lines

SCHEMA = ("line_id bigint, order_id bigint, category_name string, order_status string, delivery_status string, "
          "late_delivery_risk double, days_scheduled double, sales double, order_date string, received_at timestamp")


def line(number, minute, category="Tents", late=0.0, sales=10.0, delivery="Shipping on time"):
    landed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return (number, number, category, "COMPLETE", delivery, late, 2.0, sales, "2024-01-01", landed)


def test_tasks_stay_the_same_size_as_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([line(n % 200, 0) for n in range(400)], SCHEMA)
    result = dedupe_order_lines(rows)
    assert result.count() == 200
    assert result.rdd.getNumPartitions() == 40
