"""Seeded sampling, global step numbering and the blocked trailing mean."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.operators import sequencing as seq
from orderlens.sources.orders import load_lines

from .conftest import tables


def test_sample_is_exact_reproducible_and_without_replacement(spark):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    a = seq.sample_lines(lines, 700, 42)
    b = seq.sample_lines(lines.repartition(11).orderBy(F.rand(3)), 700, 42)
    assert a.count() == 700
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    drawn = a.groupBy("line_id").count()
    have = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("have"))
    assert drawn.join(have, "line_id").where("count > have").count() == 0
    assert seq.sample_lines(lines, 10**9, 42).count() == lines.count()


def test_small_and_large_sample_paths_agree(spark, monkeypatch):
    lines = load_lines(spark, f"{tables('sf0.001')}/order_lines.parquet")
    small = seq.number_steps(lines, 500, 9).collect()
    monkeypatch.setattr(seq, "SMALL_SAMPLE_LIMIT", 0)
    large = seq.number_steps(lines, 500, 9).collect()
    assert sorted(small) == sorted(large)
    assert sorted(r.step for r in small) == list(range(500))


def test_copies_of_a_line_are_separate_lines(spark):
    # Made-up rows: line 1 landed three times, line 2 once.
    rows = [(1, 10, "X", "COMPLETE", "Late delivery", 1.0, 2.0, 5.0, "1/1/2022 1:00")] * 3 + \
           [(2, 11, "Y", "COMPLETE", "Late delivery", 1.0, 2.0, 5.0, "1/1/2022 1:00")]
    raw = spark.createDataFrame(rows, "line_id long, order_id long, category_name string, "
                                      "order_status string, delivery_status string, late_delivery_risk double, "
                                      "days_scheduled double, sales double, order_date string")
    from orderlens.sources.orders import bind_order_schema
    lines = bind_order_schema(raw)
    steps = seq.number_steps(lines, 10, 1).collect()
    assert sorted(r.line_id for r in steps) == [1, 1, 1, 2]
    assert sorted(r.step for r in steps) == [0, 1, 2, 3]


def test_number_in_order_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(7)
    out = seq.number_in_order(df, ["v"]).orderBy("step").collect()
    assert [r.step for r in out] == list(range(5000))
    assert [r.v for r in out] == sorted(r.v for r in out)


@pytest.mark.parametrize("window,block", [(3, 7), (200, 256), (1, 5), (5, 5)])
def test_blocked_trailing_mean_equals_rolling_mean(spark, monkeypatch, window, block):
    monkeypatch.setattr(seq, "TRAILING_BLOCK_ROWS", block)
    values = [((i * 37) % 11) - 5 for i in range(1000)]
    series = spark.createDataFrame(list(enumerate(values)), "step long, reward long").repartition(5)
    got = seq.trailing_mean(series, "reward", window).orderBy("step").toPandas()["reward_avg"]
    expected = pd.Series(values).rolling(window, min_periods=1).mean()
    assert got.to_numpy() == pytest.approx(expected.to_numpy())


def test_copies_expand_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(seq, "COPY_CHUNK", 4)
    grouped = spark.createDataFrame([(1, 1), (2, 4), (3, 5), (4, 11)], "k long, m long")
    got = sorted((r.k, r._copy) for r in seq.expand_copies(grouped, "m").collect())
    assert got == sorted((k, c) for k, m in [(1, 1), (2, 4), (3, 5), (4, 11)] for c in range(m))


def test_first_in_order_widens_until_it_has_enough(spark):
    # Keys crowded at the top of the range: the first thresholds catch nothing.
    keyed = spark.range(0, 1000).select(
        (F.lit(1 << 62) + F.col("id")).alias("_key"), F.col("id").alias("_id_a"),
        F.lit(0).cast("bigint").alias("_id_b"), F.lit(0).cast("bigint").alias("_copy"))
    first = seq.first_in_order(keyed, 10, 1000).collect()
    assert sorted(r._id_a for r in first) == list(range(10))
