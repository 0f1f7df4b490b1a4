"""What a learned policy would earn, against a plain loop over sampled and unsampled lines."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.config import ACTIONS
from orderlens.operators import policy as pol
from orderlens.operators import sequencing as seq
from orderlens.sources.orders import load_lines

from .conftest import tables


def test_value_equals_a_plain_loop(spark):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    runs = spark.read.parquet(f"{tables('odd')}/policy_runs.parquet")
    found = pol.policy_greedy_value(lines, runs).collect()
    copies = [((r._id_a, r._id_b, r._copy), r.category, r.reward_keep, r.reward_flag)
              for r in pol.learner_copies(lines).collect()]
    by_run = defaultdict(list)
    for row in found:
        by_run[row.run_id].append(row)
    settings = runs.collect()
    assert {r.run_id for r in settings} == set(by_run)
    for run in settings:
        sample = {(r._id_a, r._id_b, r._copy) for r in seq.sampled_steps(lines, run.sample_size, run.seed).collect()}
        rows = {r.category: r for r in by_run[run.run_id]}
        assert len(rows) == len(by_run[run.run_id]) and set(rows) == {c for _, c, _, _ in copies}
        for category, row in rows.items():
            mine = [(key in sample, flag if row.best_action == ACTIONS[2] else keep)
                    for key, c, keep, flag in copies if c == category]
            unseen = [reward for known, reward in mine if not known]
            assert (row.lines, row.unseen_lines) == (len(mine), len(unseen))
            assert row.mean_reward == pytest.approx(sum(reward for _, reward in mine) / len(mine))
            assert row.mean_reward_unseen == (pytest.approx(sum(unseen) / len(unseen)) if unseen else None)
        size = len(copies) if run.sample_size is None else run.sample_size
        assert sum(r.unseen_lines for r in rows.values()) == max(0, len(copies) - size)


def test_no_settings_give_no_rows(spark):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    runs = spark.read.parquet(f"{tables('odd')}/policy_runs.parquet")
    assert pol.policy_greedy_value(lines, runs.limit(0)).collect() == []


def test_long_runs_shuffle_packed_steps(spark, monkeypatch):
    fraud, late = F.col("id") % 7 == 0, F.col("id") % 3 == 0
    lines = spark.range(20_000).select(
        F.col("id").alias("line_id"), F.col("id").alias("order_id"), F.concat(F.lit("c"), F.col("id") % 3).alias("category"),
        F.when(fraud, "SUSPECTED_FRAUD").otherwise("COMPLETE").alias("order_status"),
        F.when(late, "Late delivery").otherwise("Shipping on time").alias("delivery_status"))
    runs = spark.createDataFrame(
        [(1, 0.5, 0.5, 1.0, 0.05, 0.99, None, 42), (2, 0.7, 0.4, 0.5, 0.2, 0.9, None, 7),
         (3, 0.1, 0.9, 1.0, 0.05, 0.99, 500, 3)],
        "run_id long, learning_rate double, discount double, epsilon_start double, epsilon_min double, "
        "epsilon_decay double, sample_size long, seed long")
    single = sorted(pol.policy_greedy_value(lines, runs).collect(), key=repr)
    shuffled = []

    def spread(df, rows, *keys):
        if "choices" in df.columns:
            shuffled.append(df.count())
        return df

    monkeypatch.setattr(pol, "SEGMENT_STEPS", 4_000)
    monkeypatch.setattr(pol, "spread", spread)
    assert sorted(pol.policy_greedy_value(lines, runs).collect(), key=repr) == single
    # All 40,500 steps in one shuffle of far fewer rows.
    assert len(shuffled) == 1 and shuffled[0] < 4_000
