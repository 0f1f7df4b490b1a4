"""Stored histories and summaries against results worked out from all lines at once."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import drivers
from orderlens.sources.orders import load_lines

from .compare import _close, _norm, assert_same_rows
from .conftest import tables


def rows_of(df):
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def assert_close(found, expected):
    assert len(found) == len(expected)
    for one, other in zip(found, expected):
        assert all(map(_close, one, other)), (one, other)


@pytest.fixture(scope="module")
def lines(spark):
    """Landed lines, most of them moved into a few days so that orders come back on later ones."""
    rows = load_lines(spark, f"{tables('odd')}/order_lines.parquet", keep=("received_at",))
    day = F.pmod(F.xxhash64("line_id"), F.lit(9)).cast("int")
    landed = F.timestamp_add("HOUR", day * 24 + 5, F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)))
    return (rows.withColumn("received_at", landed).withColumn("order_id", F.col("order_id") % 5000 - 50)
            .where(F.col("category").isNull() | (F.length("category") % 2 == 0)).cache())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_late_rate_parts(spark, data):
    found = jobs.late_rate_drivers(spark, tables(data))
    assert assert_same_rows(found, tables(data), drivers.LATE_RATE_DRIVERS_SQL) > 0
    rates = {r.month: r.late_delivery_rate for r in jobs.monthly_late_rate(spark, tables(data)).collect()}
    for row in found.groupBy("month").agg(F.sum(F.col("rate_part") + F.col("mix_part")).alias("change")).collect():
        year, month = map(int, row.month.split("-"))
        before = f"{year - (month == 1)}-{month - 1 or 12:02d}"
        assert row.change == pytest.approx(rates[row.month] - rates[before], abs=1e-9)


def test_amount_quantiles_keep_their_rank(spark, scratch_dir):
    folder = tables("sf0.01")
    found = jobs.order_value_quantiles(spark, folder, scratch_dir).collect()
    month = F.date_format("order_ts", "yyyy-MM")
    sales = {}
    for r in jobs.bind_order_schema(spark, folder).where("category is not null and sales is not null").select(
            "category", month.alias("month"), "sales").collect():
        for name in {r.month, "all"} - {None}:
            sales.setdefault((r.category, name), []).append(r.sales)
    assert {(r.category, r.month) for r in found} == set(sales) and len(found) == len(sales)
    for r in found:
        values = np.array(sales[r.category, r.month])
        assert r.lines == len(values) and r.p50 <= r.p90 <= r.p99
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert value in values
            assert (values < value).mean() <= share + 0.01 and (values <= value).mean() >= share - 0.01
