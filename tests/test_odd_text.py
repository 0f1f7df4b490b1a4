"""Texts that are nearly right: dates, numbers, quotes and rows without ids. All made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.columns import parse_order_date
from orderlens.operators.policy import policy_sweep
from orderlens.operators.sequencing import sample_lines
from orderlens.sources import csv_files

HEADER = ("Category Name,Order Id,Order Status,Delivery Status,Late_delivery_risk,"
          "Days for shipment (scheduled),Sales,order date (DateOrders)")


def upload(spark, text):
    return spark.createDataFrame([(1, bytearray(text.encode("latin-1")))], "file_id bigint, payload binary")


def test_dates_match_the_whole_text(spark):
    texts = ["2022-01-01\n", "2022-01-01 10:10:60", "2022-01-01 10:10:59", "3/7/2022 9:05"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_order_date("t")).collect()
    assert [r[0] for r in rows] == [None, None, dt.datetime(2022, 1, 1, 10, 10, 59),
                                    dt.datetime(2022, 3, 7, 9, 5)]


def test_csv_table_rejects_fields_beyond_the_header(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as file:
        file.write(HEADER + "\nA,1,s,d,0,2,10,x,,surprise\n")
    with pytest.raises(Exception, match="beyond the header"):
        csv_files.read_orders_csv_table(spark, scratch_dir).collect()


def test_csv_table_rejects_files_with_another_column_order(spark, scratch_dir):
    names = HEADER.split(",")
    swapped = ",".join([names[2], names[1], names[0], *names[3:]])
    for name, header in (("a", HEADER), ("b", swapped)):
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.write(header + "\nA,1,s,d,0,2,10,x\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_files.read_orders_csv_table(spark, scratch_dir).collect()


def test_lines_without_ids_are_told_apart(spark):
    lines = spark.createDataFrame(
        [(None, "A", dt.datetime(2022, 1, 1)), (None, "A", dt.datetime(2022, 1, 2)), (7, None, None)],
        "order_id bigint, category string, order_ts timestamp_ntz")
    assert sorted(map(tuple, sample_lines(lines, 3, 1).select(*lines.columns).collect()), key=str) \
        == sorted(map(tuple, lines.collect()), key=str)


def test_sweeps_take_more_settings_than_one_group(spark, monkeypatch):
    monkeypatch.setattr("orderlens.operators.policy.SWEEP_GROUP", 2)
    lines = spark.range(30).select(
        F.col("id").alias("line_id"), F.col("id").alias("order_id"), F.lit("A").alias("category"),
        F.lit("COMPLETE").alias("order_status"), F.lit("Late delivery").alias("delivery_status"),
        F.lit(1.0).alias("late_risk"), F.lit(2.0).alias("scheduled_days"), F.lit(3.0).alias("sales"))
    runs = spark.range(1, 6).select(
        F.col("id").alias("run_id"), F.lit(0.1).alias("learning_rate"), F.lit(0.9).alias("discount"),
        F.lit(1.0).alias("epsilon_start"), F.lit(0.1).alias("epsilon_min"),
        F.lit(0.9).alias("epsilon_decay"), F.lit(10).cast("bigint").alias("sample_size"),
        F.lit(1).cast("bigint").alias("seed"))
    rows = policy_sweep(lines, runs).collect()
    assert sorted(r.run_id for r in rows) == [1, 2, 3, 4, 5]
    assert len({(r.q_keep, r.q_upgrade, r.q_flag) for r in rows}) == 1
