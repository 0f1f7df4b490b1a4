"""The Q-learner: a hand-worked trace, a sequential brute-force learner, and its laws."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.config import ACTIONS, PolicyParams
from orderlens.functions.columns import epsilon_at, reward_flag, reward_keep
from orderlens.operators import policy as pol
from orderlens.operators import sequencing as seq
from orderlens.sources.orders import load_lines

from .conftest import tables

TRACE = [
    # step, category, delivery_status, order_status, u_explore, u_action
    (0, "A", "Late delivery", "COMPLETE", 0.9, 0.1),
    (1, "B", "Shipping on time", "SUSPECTED_FRAUD", 0.4, 0.9),
    (2, "A", "Advance shipping", "COMPLETE", 0.25, 0.9),
    (3, "A", "Late delivery", "SUSPECTED_FRAUD", 0.9, 0.9),
    (4, "B", "Shipping canceled", "CANCELED", 0.1, 0.5),
]


def _trace_steps(spark):
    rows = spark.createDataFrame(TRACE, "step long, category string, delivery_status string, "
                                        "order_status string, u_explore double, u_action double")
    return rows.select(
        F.lit(0).cast("bigint").alias("run_id"), "step", "category",
        reward_keep().alias("reward_keep"), reward_flag().alias("reward_flag"), "u_explore",
        F.floor(F.col("u_action") * 3).cast("int").alias("explore_action"),
        epsilon_at("step", 1.0, 0.2, 0.5).alias("epsilon"),
        F.lit(0.5).alias("alpha"), F.lit(0.5).alias("gamma"))


def test_hand_worked_trace(spark):
    updates = pol.run_updates(_trace_steps(spark).repartition(3))
    log = pol.training_log_from(updates).orderBy("step").collect()
    assert [r.epsilon for r in log] == pytest.approx([1, 0.5, 0.25, 0.2, 0.2])
    assert [r.action for r in log] == [ACTIONS[0], ACTIONS[2], ACTIONS[1], ACTIONS[1], ACTIONS[1]]
    assert [r.reward for r in log] == [-20, 60, 10, -70, 0]
    assert [r.q_after for r in log] == pytest.approx([-10, 30, 5, -31.25, 7.5])
    finals = {r.category: (r.q_keep, r.q_upgrade, r.q_flag)
              for r in pol.final_values(_trace_steps(spark)).collect()}
    assert finals["A"] == pytest.approx((-10, -31.25, 0))
    assert finals["B"] == pytest.approx((0, 7.5, 30))
    best = pol.with_best_action(pol.final_values(_trace_steps(spark))).collect()
    assert {r.category: r.best_action for r in best} == {"A": ACTIONS[2], "B": ACTIONS[2]}


def test_trace_moving_average(spark):
    log = pol.training_log_from(pol.run_updates(_trace_steps(spark)))
    for window, expected in [(200, [-20, 20, 50 / 3, -5, -4]), (2, [-20, 20, 35, -30, -35])]:
        avg = seq.trailing_mean(log.select("step", "reward"), "reward", window).orderBy("step")
        assert [r.reward_avg for r in avg.collect()] == pytest.approx(expected)


def _sequential_learner(steps: pd.DataFrame, alpha: float, gamma: float) -> dict:
    """Plain single-loop learner over all steps in global order (the definition)."""
    q: dict = {}
    for r in steps.sort_values("step").itertuples():
        cat = None if r.category is None or (isinstance(r.category, float) and math.isnan(r.category)) \
            else r.category
        values = q.setdefault(cat, [0.0, 0.0, 0.0])
        if r.u_explore < r.epsilon:
            a = int(r.explore_action)
        else:
            a = values.index(max(values))
        reward = r.reward_flag if a == 2 else r.reward_keep
        values[a] = values[a] + alpha * (reward + gamma * max(values) - values[a])
    return q


@pytest.mark.parametrize("params", [
    PolicyParams(),
    PolicyParams(0.7, 0.5, 0.8, 0.3, 0.95, 1500, 7),
    PolicyParams(sample_size=None),
    PolicyParams(epsilon_min=0.0, epsilon_decay=0.9999, sample_size=None, seed=3),
])
def test_partitioned_scan_equals_sequential_loop(spark, params):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    # Every step numbered (the definition) versus the job's own plan.
    steps = pol.learner_steps(lines, params, all_steps=True)
    expected = _sequential_learner(steps.toPandas(), params.learning_rate, params.discount)
    got = {r.category: (r.q_keep, r.q_upgrade, r.q_flag)
           for r in pol.learn_policy(lines, params).collect()}
    for cat, values in expected.items():
        assert got[cat] == pytest.approx(tuple(values), rel=1e-12, abs=1e-12)
    assert all(v == (0.0, 0.0, 0.0) for c, v in got.items() if c not in expected)


def test_same_table_whatever_the_partitioning(spark):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    a = pol.learn_policy(lines).collect()
    b = pol.learn_policy(lines.repartition(13).orderBy(F.rand(5))).collect()
    def key(r):
        return (r.category is None, r.category or "")
    assert sorted(a, key=key) == sorted(b, key=key)


def test_laws_hold(spark):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    params = PolicyParams()
    table = pol.with_best_action(pol.learn_policy(lines, params)).collect()
    cats = {r.category for r in lines.select("category").distinct().collect()}
    assert {r.category for r in table} == cats
    low, high = -70 / (1 - params.discount), 60 / (1 - params.discount)
    for r in table:
        values = [r.q_keep, r.q_upgrade, r.q_flag]
        assert all(low - 1e-9 <= v <= high + 1e-9 for v in values)
        assert r.best_action == ACTIONS[values.index(max(values))]


def test_full_run_takes_one_step_per_line(spark):
    lines = load_lines(spark, f"{tables('sf0.001')}/order_lines.parquet")
    steps = pol.learner_steps(lines, PolicyParams(sample_size=None))
    n = lines.count()
    assert steps.count() == n
    assert steps.agg(F.min("step"), F.max("step"), F.countDistinct("step")).first() == (0, n - 1, n)


def test_epsilon_never_rises_after_step_one(spark):
    runs = spark.read.parquet(f"{tables('sf0.001')}/policy_runs.parquet")
    eps = pol.epsilon_schedule(runs, 3000).toPandas().sort_values(["run_id", "step"])
    for _, g in eps.groupby("run_id"):
        tail = g["epsilon"].to_numpy()[1:]
        assert (tail[1:] <= tail[:-1] + 1e-15).all()


def test_sweep_equals_one_run_at_a_time(spark):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    runs = spark.read.parquet(f"{tables('odd')}/policy_runs.parquet")
    sweep = {(r.run_id, r.category): (r.q_keep, r.q_upgrade, r.q_flag, r.best_action)
             for r in pol.policy_sweep(lines, runs).collect()}
    for row in runs.collect():
        alone = pol.with_best_action(pol.learn_policy(lines, pol.params_from_row(row))).collect()
        for r in alone:
            got = sweep[(row.run_id, r.category)]
            assert got[:3] == pytest.approx((r.q_keep, r.q_upgrade, r.q_flag), rel=1e-12, abs=1e-12)
            assert got[3] == r.best_action


@pytest.mark.parametrize("params, forgets", [
    (PolicyParams(learning_rate=0.5, discount=0.5, sample_size=None), True),
    (PolicyParams(sample_size=None), False),  # the segments are far too short for these values to meet
    (PolicyParams(discount=1.0, sample_size=None), False),
])
def test_parallel_segments_equal_a_single_pass(spark, monkeypatch, scratch_dir, params, forgets):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    single = sorted(pol.learn_policy(lines, params).collect(), key=repr)
    steps = pol.steps_from_copies(pol.learner_copies(lines), params, all_steps=False)
    # One large category, a null one and small ones that are absent from some segments.
    name = F.when(F.col("category").startswith("T"), "large").otherwise(F.nullif("category", F.lit(single[0].category)))
    steps = steps.withColumn("category", F.when(F.xxhash64("_id_a") % 3 != 0, "large").otherwise(name))
    whole = sorted(pol.final_values(steps).collect(), key=repr)
    parts = sorted(pol.final_values_in_segments(steps, 6, scratch_dir).collect(), key=repr)
    assert whole == parts  # to the last bit
    rounds = len([name for name in os.listdir(scratch_dir) if name.startswith("ends-")])
    if forgets:  # from zero, once more from the true start
        large = spark.read.parquet(f"{scratch_dir}/ends-0").where("category = 'large'").orderBy("segment").collect()
        after = spark.read.parquet(f"{scratch_dir}/ends-1").where("category = 'large'").orderBy("segment").collect()
        assert len(large) == 6 and [r[:6] for r in large] == [r[:6] for r in after]
    else:
        assert rounds > 2
    monkeypatch.setattr(pol, "SEGMENT_STEPS", 9000)
    assert sorted(pol.learn_policy(lines, params).collect(), key=repr) == single


def test_small_categories_of_a_long_run_stay_whole(spark, scratch_dir):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    params = PolicyParams(learning_rate=0.5, discount=0.5, sample_size=None)
    steps = pol.steps_from_copies(pol.learner_copies(lines), params, all_steps=False)
    rare = F.when(F.xxhash64("_id_a") % 50 == 0, "rare").otherwise("large")
    steps = steps.withColumn("category", rare)
    whole = sorted(pol.final_values(steps).collect(), key=repr)
    assert sorted(pol.final_values_in_segments(steps, 8, scratch_dir).collect(), key=repr) == whole
    ends = spark.read.parquet(f"{scratch_dir}/ends-0").groupBy("category").count().collect()
    assert {row["category"]: row["count"] for row in ends} == {"large": 8, "rare": 1}
    # No later round: only the first part of each segment is read again.
    assert not os.path.exists(f"{scratch_dir}/ends-2") and not os.path.exists(f"{scratch_dir}/steps")


def test_long_runs_are_cut_by_the_steps_of_a_category(spark, monkeypatch):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    params = PolicyParams(learning_rate=0.5, discount=0.5, sample_size=None)
    single = sorted(pol.learn_policy(lines, params).collect(), key=repr)
    monkeypatch.setattr(pol, "SEGMENT_STEPS", 1000)
    assert sorted(pol.learn_policy(lines, params).collect(), key=repr) == single


def test_long_sweep_equals_a_single_pass(spark, monkeypatch):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    runs = spark.read.parquet(f"{tables('odd')}/policy_runs.parquet").where("run_id in (1, 5, 14)")
    single = sorted(pol.policy_sweep(lines, runs).collect(), key=repr)
    monkeypatch.setattr(pol, "SEGMENT_STEPS", 100)
    assert sorted(pol.policy_sweep(lines, runs).collect(), key=repr) == single


def test_learning_curves_match_rolling_mean_of_the_log(spark):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    curves = pol.learning_curves(lines).toPandas().sort_values("step").reset_index(drop=True)
    log = pol.training_log(lines).toPandas().sort_values("step").reset_index(drop=True)
    assert list(curves["step"]) == list(range(5000)) == list(log["step"])
    expected = log["reward"].rolling(200, min_periods=1).mean()
    assert curves["reward_avg"].to_numpy() == pytest.approx(expected.to_numpy())
    eps = [1.0] + [max(0.05, 0.999 ** s) for s in range(1, 5000)]
    assert curves["epsilon"].to_numpy() == pytest.approx(eps)
    assert curves["reward_avg"].between(-70, 60).all()


def test_greedy_steps_take_the_first_best_action(spark):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    updates = pol.run_updates(pol.learner_steps(lines)).toPandas()
    updates["category"] = updates["category"].astype(object)
    greedy = 0
    for _, rows in updates.sort_values("step").groupby(updates["category"].fillna("<null>")):
        before = (0.0, 0.0, 0.0)
        for r in rows.itertuples():
            if not r.explored:
                greedy += 1
                assert r.action == ACTIONS[before.index(max(before))]
            changed = [i for i, (a, b) in enumerate(zip(before, (r.q_keep, r.q_upgrade, r.q_flag))) if a != b]
            assert len(changed) <= 1 and (not changed or ACTIONS[changed[0]] == r.action)
            before = (r.q_keep, r.q_upgrade, r.q_flag)
    assert greedy > 0
