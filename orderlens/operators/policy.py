"""Per-category shipping policy learned by tabular Q-learning.

The state is the product category and there are three actions (keep standard
shipping, upgrade, flag for fraud review). A step reads and writes only its
own category's three Q-values, and the exploration rate depends on the step
number alone, so categories learn independently: the table of steps is
hash-partitioned by category, sorted by step inside each partition, and
scanned once by a small Arrow-batched Python loop holding three doubles.
Everything else (sampling, step order, draws, rewards, epsilon) is computed
as native columns before the scan.

Note on the rewards: keeping and upgrading always earn the same reward and
flagging is never penalised, so Flag is never worse and any keep-versus-upgrade
preference is noise of the exploration draws.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import ACTIONS, DEFAULT_POLICY, FLAG, REWARD_WINDOW, PolicyParams
from orderlens.functions.columns import (
    action_name,
    best_action,
    epsilon_at,
    order_key,
    reward_flag,
    reward_keep,
    unit_draw,
)
from orderlens.functions.frames import small_table, spread
from orderlens.operators.sequencing import (
    ID_COLUMNS,
    IDENTITY_COLUMNS,
    SMALL_SAMPLE_LIMIT,
    first_in_order_many,
    line_copies,
    seeded_order,
    trailing_mean,
)
from orderlens.session import checkpoint_root
from orderlens.sources.orders import BOUND_LINES_CTE as _LINES

STEP_SCHEMA = (
    "run_id bigint, step bigint, category string, epsilon double, explored boolean, "
    "action_index int, reward bigint, q_keep double, q_upgrade double, q_flag double"
)
FINAL_SCHEMA = "run_id bigint, category string, q_keep double, q_upgrade double, q_flag double"
Q_COLUMNS = ("q_keep", "q_upgrade", "q_flag")
# Line fields the learner reads: identity (line id, or a hash of these fields
# when there is none) and the reward inputs.
LEARNER_INPUT_COLUMNS = ("line_id", *IDENTITY_COLUMNS)

# The scan functions travel to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_rewards(lines: DataFrame) -> DataFrame:
    """Reward each distinct line would earn under each action (keep equals upgrade)."""
    # Copies of a line are identical, so a distinct keeps one row per line id.
    return (lines.select("line_id", reward_keep().alias("reward_keep"), reward_flag().alias("reward_flag"))
            .distinct()
            .select("line_id", "reward_keep", F.col("reward_keep").alias("reward_upgrade"), "reward_flag"))


def learner_copies(lines: DataFrame, total: int = 0) -> DataFrame:
    """One row per landed copy of each line with its category and both rewards.

    Independent of the learner settings, so several runs can share it. Only
    the fields that identify a line and feed the learner are read; in
    particular order dates are never parsed here.
    """
    narrow = lines.select(*[c for c in LEARNER_INPUT_COLUMNS if c in lines.columns])
    return line_copies(narrow, {
        "category": F.col("category"),
        "reward_keep": reward_keep(),
        "reward_flag": reward_flag(),
    }, total)


def steps_from_copies(copies: DataFrame, params: PolicyParams = DEFAULT_POLICY, run_id: int = 0,
                      all_steps: bool = True, total: int | None = None) -> DataFrame:
    """Sample and order the copies for one run, with its draws, epsilon and settings.

    With ``all_steps=False`` (enough for final Q-values) a run over every line
    numbers only the steps before epsilon settles at its floor, a bound set by
    the settings alone; later steps are ordered by their seeded key and use
    the floor, so no global sort of all lines is needed. ``total`` is the
    number of copies (counted when not given).
    """
    exact_until = None if all_steps else params.epsilon_floor_step()
    steps = seeded_order(copies, params.seed, params.sample_size, exact_until, total)
    settings = {name: F.lit(value).cast(kind) for (name, kind), value in
                zip(RUN_SETTINGS.items(), _run_settings(run_id, params))}
    return _with_run_columns(steps, settings)


# What a step needs to know of its run.
RUN_SETTINGS = {"run_id": "bigint", "seed": "bigint", "epsilon_start": "double", "epsilon_min": "double",
                "epsilon_decay": "double", "learning_rate": "double", "discount": "double"}


def _run_settings(run_id: int, params: PolicyParams) -> tuple:
    """The values of ``RUN_SETTINGS`` for one run."""
    return (int(run_id), int(params.seed), float(params.epsilon_start), float(params.epsilon_min),
            float(params.epsilon_decay), float(params.learning_rate), float(params.discount))


def _with_run_columns(steps: DataFrame, settings: dict[str, Column]) -> DataFrame:
    """Step table with draws, epsilon (the floor where no step number) and settings."""
    epsilon = F.when(F.col("step").isNull(), settings["epsilon_min"]).otherwise(
        epsilon_at("step", *[settings[name] for name in ("epsilon_start", "epsilon_min", "epsilon_decay")]))
    return steps.select(
        settings["run_id"].alias("run_id"),
        "step", "_key", *ID_COLUMNS, "category", "reward_keep", "reward_flag",
        unit_draw(settings["seed"], "explore", *ID_COLUMNS).alias("u_explore"),
        F.floor(unit_draw(settings["seed"], "action", *ID_COLUMNS) * F.lit(3.0)).cast("int").alias("explore_action"),
        epsilon.alias("epsilon"),
        settings["learning_rate"].alias("alpha"),
        settings["discount"].alias("gamma"),
    )


def learner_steps(lines: DataFrame, params: PolicyParams = DEFAULT_POLICY, run_id: int = 0,
                  all_steps: bool = True) -> DataFrame:
    """The learner's input: one row per step with everything but the Q-values.

    Columns: run_id, step, the order key and identity, category, both rewards,
    the exploration draw, the random action, epsilon, and the run's learning
    rate and discount.
    """
    return steps_from_copies(learner_copies(lines), params, run_id, all_steps, total=lines.count())


def _groups(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run and category of each row, and where they change."""
    runs, cats = pdf["run_id"].to_numpy(), pdf["category"].to_numpy(dtype=object)
    starts = np.ones(len(runs), dtype=bool)
    if len(runs) > 1:
        starts[1:] = (runs[1:] != runs[:-1]) | ~(cats[1:] == cats[:-1]).astype(bool)
    return runs, cats, starts


def _scan_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the Q-update row by row; input sorted by (run_id, category, step).

    State (three doubles) is reset whenever the run or category changes and is
    carried across Arrow batches.
    """
    key, q = None, [0.0] * 3
    for pdf in batches:
        if not len(pdf):
            continue
        runs, cats, starts = _groups(pdf)
        starts[0] = key != (runs[0], cats[0])
        explored = pdf["u_explore"].to_numpy() < pdf["epsilon"].to_numpy()
        fields = [pdf[name].tolist() for name in ("explore_action", "reward_keep", "reward_flag", "alpha", "gamma")]
        log = []
        for start, *step in zip(starts.tolist(), explored.tolist(), *fields):
            if start:
                q = [0.0] * 3
            a = _step(q, *step)
            log.append((a, step[3] if a == FLAG else step[2], *q))
        key = (runs[-1], cats[-1])
        actions, rewards, *values = zip(*log)
        yield pd.DataFrame({
            "run_id": runs, "step": pdf["step"].to_numpy(), "category": cats,
            "epsilon": pdf["epsilon"].to_numpy(), "explored": explored,
            "action_index": np.asarray(actions, dtype=np.int32), "reward": np.asarray(rewards, dtype=np.int64),
            **dict(zip(Q_COLUMNS, values))})


def _scan_final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The values of every (run, category) after its last step.

    They start from the ``start_*`` columns where there are any, else from zero.
    """
    key, q, finals = None, (0.0, 0.0, 0.0), []
    for pdf in batches:
        if not len(pdf):
            continue
        runs, cats, starts = _groups(pdf)
        starts = np.flatnonzero(starts)
        explored = pdf["explored"].to_numpy()
        keep, flag = pdf["reward_keep"].to_numpy(), pdf["reward_flag"].to_numpy()
        for begin, end in zip(starts, [*starts[1:], len(pdf)]):
            here = (runs[begin], cats[begin])
            if here != key:
                if key is not None:
                    finals.append((*key, *q))
                key, q = here, (0.0, 0.0, 0.0)
                if "start_q_keep" in pdf.columns:
                    q = tuple(pdf[[f"start_{c}" for c in Q_COLUMNS]].iloc[begin].fillna(0.0).tolist())
            q = _last_values(*q, float(pdf["alpha"].iloc[begin]), float(pdf["gamma"].iloc[begin]),
                             explored[begin:end].tolist(), keep[begin:end].tolist(), flag[begin:end].tolist())
    if key is not None:
        finals.append((*key, *q))
    yield pd.DataFrame(finals, columns=["run_id", "category", *Q_COLUMNS])


def _last_values(q0: float, q1: float, q2: float, alpha: float, gamma: float, explored: list[int],
                 keep: list[int], flag: list[int]) -> tuple[float, float, float]:
    """The three values after some steps of one run and category (``_step`` without its log)."""
    for a, r_keep, r_flag in zip(explored, keep, flag):
        best = q0 if q0 >= q1 else q1
        if q2 > best:
            best = q2
        if a < 0:
            a = 0 if q0 == best else 1 if q1 == best else 2
        if a == 0:
            q0 = q0 + alpha * (r_keep + gamma * best - q0)
        elif a == 1:
            q1 = q1 + alpha * (r_keep + gamma * best - q1)
        else:
            q2 = q2 + alpha * (r_flag + gamma * best - q2)
    return q0, q1, q2


def _step_order(steps: DataFrame) -> list[str]:
    # The seeded key and identity give the same order as the step number.
    return ["_key", *ID_COLUMNS] if "_key" in steps.columns else ["step"]


def _choices(steps: DataFrame) -> DataFrame:
    """What final values depend on; ``explored`` is the action explored, or -1 for the best one."""
    explored = F.when(F.col("u_explore") < F.col("epsilon"), F.col("explore_action")).otherwise(-1)
    starts = [name for name in steps.columns if name.startswith("start_")]
    return steps.select("run_id", "category", *_step_order(steps), explored.alias("explored"),
                        "reward_keep", "reward_flag", "alpha", "gamma", *starts)


def _partitioned(steps: DataFrame) -> DataFrame:
    # Every step of a (run, category) lands in one partition, in step order.
    keys = ["run_id", "category"]
    return steps.repartition(*keys).sortWithinPartitions(*keys, *_step_order(steps))


def run_updates(steps: DataFrame) -> DataFrame:
    """Per step: the action taken, its reward and the category's Q-values after the step."""
    out = _partitioned(steps).mapInPandas(_scan_steps, STEP_SCHEMA)
    return out.withColumn("action", action_name("action_index"))


def final_values(steps: DataFrame, longest_run: int | None = None, sizes: DataFrame | None = None) -> DataFrame:
    """Per (run, category) that took a step: the Q-values after its last step.

    ``longest_run`` is the step count of the longest run, when known. Runs
    longer than ``SEGMENT_STEPS`` are scanned with their large categories in
    key-range segments (see ``final_values_in_segments``); shorter ones in a single pass.
    """
    if longest_run is not None and longest_run > SEGMENT_STEPS and "_key" in steps.columns:
        return final_values_in_segments(steps, None, _work_dir(steps.sparkSession), sizes)
    choices = _choices(steps)
    return _partitioned(choices).drop(*_step_order(choices)).mapInPandas(_scan_final, FINAL_SCHEMA)


# Steps of one category per segment when a long run is scanned in segments. With the
# default settings two states of a category meet after 10,000 to 150,000 of its steps,
# so most do within the first part of a segment.
SEGMENT_STEPS = 1_000_000

# Steps that a task packs at once, and steps between two looks at whether states have met.
PACKED_STEPS = 500_000
STEPS_PER_LOOK = 2_000

SLICE = ("run_id", "category", "segment")
SLICE_SCHEMA = "run_id bigint, category string, segment int"
Q_SCHEMA = ", ".join(f"{c} double" for c in Q_COLUMNS)

# A step's choice in 18 bits: the action explored, then both rewards, which fit in a byte each.
CHOICE_BITS = 18


def _choice_code() -> Column:
    keep, flag = (F.col(name).cast("tinyint").cast("bigint") + 128 for name in ("reward_keep", "reward_flag"))
    return (F.col("explored") + 1) * 65536 + keep * 256 + flag


def _choice_lists(codes: np.ndarray) -> list[list[int]]:
    """The explored actions and both rewards behind some ``_choice_code`` values."""
    return [((codes >> 16) - 1).tolist(), ((codes >> 8 & 255) - 128).tolist(), ((codes & 255) - 128).tolist()]


def _step(q: list[float], explored: bool, action: int, r_keep: int, r_flag: int, alpha: float, gamma: float) -> int:
    """One step on the values ``q``; returns the action taken."""
    best = max(q)
    a = action if explored else q.index(best)
    q[a] = q[a] + alpha * ((r_flag if a == FLAG else r_keep) + gamma * best - q[a])
    return a


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the steps of each slice into few rows that hold many steps as bytes."""
    held, rows = [], 0
    for batch in batches:
        held.append([batch.column(name).to_numpy() for name in ("_key", "_step")])
        rows += batch.num_rows
        if rows >= PACKED_STEPS:
            yield _packed(*map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if rows:
        yield _packed(*map(np.concatenate, zip(*held)))


def _packed(keys: np.ndarray, steps: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(steps >> CHOICE_BITS, kind="stable")
    keys, steps = keys[order], steps[order]
    slices, choices = steps >> CHOICE_BITS, (steps & (1 << CHOICE_BITS) - 1).astype(np.int32)
    starts = np.flatnonzero(np.diff(slices, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array(slices[starts]), *[pa.array([part.tobytes() for part in np.split(values, starts[1:])], pa.binary())
                                     for values in (keys, choices)]], names=["_slice", "keys", "choices"])


def _scan_slice(packed: pd.DataFrame) -> pd.DataFrame:
    """Put the steps of one slice in order, and find its last values from zero."""
    keys, choices = (np.frombuffer(b"".join(packed[name]), dtype=kind) for name, kind in
                     (("keys", np.int64), ("choices", np.int32)))
    order = np.argsort(keys)
    if (np.diff(keys[order]) == 0).any():  # the order must not depend on how the rows arrived
        order = np.lexsort((choices, keys))
    choices, first = choices[order], packed.iloc[:1]
    q = _last_values(0.0, 0.0, 0.0, float(first["alpha"].iloc[0]), float(first["gamma"].iloc[0]),
                     *_choice_lists(choices))
    return first[[*SLICE, "alpha", "gamma"]].assign(choices=[choices.tobytes()], **dict(zip(Q_COLUMNS, q)))


def _scan_slice_again(packed: pd.DataFrame) -> pd.DataFrame:
    """Last values of one slice from its ``next_*`` values on.

    The steps are also applied to the ``from_*`` values, whose last values are
    known. Once both states are equal they stay equal, so the rest of the
    slice is skipped and reported as ``met``.
    """
    first = packed.iloc[0]
    choices = np.frombuffer(first["choices"], dtype=np.int32)
    known, new = (tuple(float(first[f"{side}_{c}"]) for c in Q_COLUMNS) for side in ("from", "next"))
    for begin in range(0, len(choices), STEPS_PER_LOOK):
        if known == new:
            break
        steps = _choice_lists(choices[begin:begin + STEPS_PER_LOOK])
        known, new = (_last_values(*q, float(first["alpha"]), float(first["gamma"]), *steps) for q in (known, new))
    return packed[list(SLICE)].assign(**{f"new_{c}": q for c, q in zip(Q_COLUMNS, new)}, met=known == new)


def final_values_in_segments(steps: DataFrame, segments: int | None, work_dir: str,
                             sizes: DataFrame | None = None) -> DataFrame:
    """Final Q-values of long runs, with the steps of large categories spread over many tasks.

    A step needs the values left by the one before, but the values forget where
    they came from: two scans of the same steps from different values end up
    equal. So the key range of the largest category is cut into ``segments`` slices
    (by default of ``SEGMENT_STEPS`` steps) and those of others into as many as give
    slices of that size; keys are uniform hashes, so equal widths hold equal step
    counts. Steps are shuffled once, packed into a few bytes each, and kept in order.
    All slices are first scanned at once, each from zero. Each slice is then
    scanned again from the values its predecessor ended with, beside the scan from
    zero, until both are equal; from there on the end already found holds. This takes
    the first part of a slice, and all of it only where the values differ for longer.
    If every slice gets there, all ends are those of a scan in one piece, to the last bit.

    Where a slice doesn't, its end changes, and the next slice follows in another
    round. Such rounds only take the first slice of a category whose start has changed.

    Of two steps with the same 63-bit key, the one with the smaller choice comes first.

    ``sizes`` holds ``alpha``, ``gamma`` and the ``count`` of steps of every run and
    category. The count only decides how slices are cut, so near values do. It is
    counted when not given.
    """
    spark = steps.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        return _stored(table, f"{work_dir}/{name}")

    def of(rows: DataFrame, groups: DataFrame, how: str, *more: str) -> DataFrame:
        """``rows`` joined with a few ``groups`` of run, category and ``more``."""
        keys = ("run_id", "category", *more)
        other = groups.select(*[F.col(name).alias(f"_of_{name}") if name in keys else name for name in groups.columns])
        same = reduce(lambda a, b: a & b, [rows[name].eqNullSafe(other[f"_of_{name}"]) for name in keys])
        return rows.join(F.broadcast(other), same, how).drop(*[f"_of_{name}" for name in keys])

    choices = _choices(steps)
    if sizes is None:
        sizes = choices.groupBy("run_id", "category").agg(
            F.count(F.lit(1)).alias("count"), F.first("alpha").alias("alpha"), F.first("gamma").alias("gamma"))
    sizes = kept(sizes, "sizes")
    rows, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(1))).first()
    segments = segments or -(-largest // SEGMENT_STEPS)
    # Slices are numbered through, so that a step travels as two numbers. One row for each run and category.
    count = F.greatest(F.ceil(F.col("count") * segments / largest), F.lit(1))
    until = F.sum("_slices").over(Window.orderBy("run_id", "category").rowsBetween(Window.unboundedPreceding, 0))
    groups = kept(sizes.withColumn("_slices", count).withColumn("_first", until - F.col("_slices")), "groups")
    place = F.floor(F.col("_key").cast("double") / F.lit(float(1 << 63)) * F.col("_slices"))
    number = F.col("_first") + F.least(place, F.col("_slices") - 1)
    numbered = of(choices.drop("alpha", "gamma"), groups.select("run_id", "category", "_slices", "_first"), "inner").select(
        "_key", (number * (1 << CHOICE_BITS) + _choice_code()).alias("_step"))
    packed = numbered.mapInArrow(_pack, "_slice bigint, keys binary, choices binary")
    slices = groups.select("run_id", "category", "alpha", "gamma", "_first",
                           F.posexplode(F.sequence(F.lit(1), F.col("_slices"))).alias("segment", "_nth"))
    slices = slices.select(*SLICE, "alpha", "gamma", (F.col("_first") + F.col("segment")).alias("_slice"))
    scanned = kept(spread(packed, rows, "_slice").join(F.broadcast(slices), "_slice").groupBy("_slice")
                   .applyInPandas(_scan_slice, f"{SLICE_SCHEMA}, alpha double, gamma double, choices binary, {Q_SCHEMA}"),
                   "slices")
    ends = kept(scanned.select(*SLICE, *Q_COLUMNS, *[F.lit(0.0).alias(f"from_{c}") for c in Q_COLUMNS]), "ends-0")
    before = Window.partitionBy("run_id", "category").orderBy("segment")
    for number in range(1, segments + 1):
        moved = F.lit(False)
        for c in Q_COLUMNS:
            moved = moved | (F.col(f"next_{c}") != F.col(f"from_{c}"))
        linked = (ends.select("*", *[F.lag(c, 1, 0.0).over(before).alias(f"next_{c}") for c in Q_COLUMNS])
                  .withColumn("moved", moved))
        if number > 1:
            earlier = F.count_if("moved").over(before.rowsBetween(Window.unboundedPreceding, -1))
            linked = linked.withColumn("moved", F.col("moved") & (earlier == 0))
        linked = kept(linked, f"starts-{number}")
        again = linked.where("moved")
        if again.isEmpty():
            break
        starts = again.select(*SLICE, *[f"{side}_{c}" for side in ("from", "next") for c in Q_COLUMNS])
        found = (of(scanned.drop(*Q_COLUMNS), starts, "inner", "segment").groupBy(*SLICE)
                 .applyInPandas(_scan_slice_again, ", ".join(
                     [SLICE_SCHEMA, *[f"new_{c} double" for c in Q_COLUMNS], "met boolean"])))
        both = of(linked, found, "left", "segment")
        ends = kept(both.select(
            "run_id", "category", "segment",
            *[F.when(F.col("met") | ~F.col("moved"), F.col(c)).otherwise(F.col(f"new_{c}")).alias(c) for c in Q_COLUMNS],
            *[F.when(F.col("moved"), F.col(f"next_{c}")).otherwise(F.col(f"from_{c}")).alias(f"from_{c}")
              for c in Q_COLUMNS]), f"ends-{number}")
    last = F.max_by(F.struct(*Q_COLUMNS), "segment").alias("q")
    return ends.groupBy("run_id", "category").agg(last).select("run_id", "category", "q.*")


def _stored(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path`` and read from there."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _work_dir(spark: SparkSession) -> str:
    """A new folder for intermediate tables, which every executor can reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/learner-{uuid.uuid4().hex[:12]}"


def policy_grid(lines: DataFrame) -> DataFrame:
    """Zero Q-values for every category of the whole input, null included."""
    return lines.select("category").distinct().select(
        "category", *[F.lit(0.0).alias(c) for c in Q_COLUMNS])


def _fill_grid(grid: DataFrame, finals: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join learned values onto the grid (null-safe on category); untried stay 0."""
    f = finals.select(*[F.col(k).alias(f"_f_{k}") for k in keys],
                      *[F.col(c).alias(f"_f_{c}") for c in Q_COLUMNS])
    cond = None
    for k in keys:
        part = grid[k].eqNullSafe(f[f"_f_{k}"])
        cond = part if cond is None else cond & part
    return grid.join(f, cond, "left").select(
        *keys, *[F.coalesce(F.col(f"_f_{c}"), grid[c]).alias(c) for c in Q_COLUMNS])


def policy_from_steps(lines: DataFrame, steps: DataFrame, step_count: int | None = None) -> DataFrame:
    """Final Q-table from a step table: every category of ``lines``, untried ones at 0."""
    finals = final_values(steps, step_count).drop("run_id")
    return _fill_grid(policy_grid(lines), finals, ["category"])


def learn_policy(lines: DataFrame, params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """Final Q-table: one row per category of the whole input (null included)."""
    total = lines.count()
    copies = learner_copies(lines, total)
    step_count = total if params.sample_size is None else min(total, params.sample_size)
    if step_count <= SEGMENT_STEPS:
        return policy_from_steps(lines, steps_from_copies(copies, params, all_steps=False, total=total), step_count)
    # Long runs read the copies several times, and are done when the policy is returned.
    copies = copies.persist(StorageLevel.DISK_ONLY)
    try:
        return policy_from_steps(lines, steps_from_copies(copies, params, all_steps=False, total=total), step_count)
    finally:
        copies.unpersist()


def with_best_action(policy: DataFrame, name: str = "best_action") -> DataFrame:
    """Add the action with the largest Q-value (first in action order on ties)."""
    return policy.withColumn(name, best_action())


def q_updates(lines: DataFrame, params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """One row per learner step with the category's three Q-values after it."""
    return run_updates(learner_steps(lines, params)).select(
        "step", "category", "action", "reward", *Q_COLUMNS)


def training_log_from(updates: DataFrame) -> DataFrame:
    """Audit columns of each step from the scan's output."""
    q_after = F.element_at(F.array(*[F.col(c) for c in Q_COLUMNS]), F.col("action_index") + 1)
    return updates.select("step", "epsilon", "reward", "category", "action", q_after.alias("q_after"))


def training_log(lines: DataFrame, params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """Reward, epsilon (before decay) and the chosen action's new value at every step."""
    return training_log_from(run_updates(learner_steps(lines, params)))


def learning_curves(lines: DataFrame, params: PolicyParams = DEFAULT_POLICY,
                    window: int = REWARD_WINDOW) -> DataFrame:
    """Per step: epsilon and the trailing ``window``-step mean reward."""
    log = training_log(lines, params).select("step", "reward", "epsilon")
    return trailing_mean(log, "reward", window, carry=("epsilon",)).select("step", "epsilon", "reward_avg")


def choose_actions(lines: DataFrame, params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """The epsilon-greedy choice at each step and whether it explored."""
    return run_updates(learner_steps(lines, params)).select(
        "step", "category", "epsilon", "explored", "action")


# Learner settings planned together; more are swept in groups of this size.
SWEEP_GROUP = 1000

# Generated steps per partition of the epsilon schedule.
STEPS_PER_PARTITION = 4_000_000


def epsilon_schedule(runs: DataFrame, line_count: int) -> DataFrame:
    """Exploration rate at steps 0..N-1 of every run, N = min(lines, sample_size).

    Steps are generated by a distributed range (sized by steps per partition)
    and matched to runs by a range condition; the settings table is broadcast
    when it holds at most ``SWEEP_GROUP`` rows.
    """
    steps_of = F.when(F.col("sample_size").isNull(), F.lit(int(line_count))).otherwise(
        F.least(F.col("sample_size"), F.lit(int(line_count))))
    settings = runs.select("run_id", "epsilon_start", "epsilon_min", "epsilon_decay",
                           steps_of.alias("_steps"))
    summary = settings.agg(F.max("_steps"), F.count(F.lit(1))).first()
    longest, run_count = int(summary[0] or 0), int(summary[1])
    spark = runs.sparkSession
    partitions = max(spark.sparkContext.defaultParallelism, -(-longest // STEPS_PER_PARTITION))
    steps = spark.range(0, longest, 1, partitions).withColumnRenamed("id", "step")
    if run_count <= SWEEP_GROUP:
        settings = F.broadcast(settings)
    joined = steps.join(settings, F.col("step") < F.col("_steps"), "inner")
    return joined.select(
        "run_id", "step",
        epsilon_at("step", F.col("epsilon_start"), F.col("epsilon_min"), F.col("epsilon_decay")).alias("epsilon"))


def params_from_row(row) -> PolicyParams:
    """Learner settings from a ``policy_runs`` row."""
    return PolicyParams(
        learning_rate=float(row["learning_rate"]), discount=float(row["discount"]),
        epsilon_start=float(row["epsilon_start"]), epsilon_min=float(row["epsilon_min"]),
        epsilon_decay=float(row["epsilon_decay"]),
        sample_size=None if row["sample_size"] is None else int(row["sample_size"]),
        seed=int(row["seed"]))



def policy_sweep(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """One learned policy per stored setting, with the recommended action per category."""
    return _swept(lines, runs)[1]


def _swept(lines: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The copy table of ``lines``, every run's policy, and what each run learned from.

    Settings reach the driver in groups of ``SWEEP_GROUP``; the steps of a group's
    runs come from one shared copy table and are scanned together, partitioned by
    (run, category).
    """
    # The copy table does not depend on the settings: build it once, store it in
    # columns, and derive every run's sampled, seeded steps from it.
    total = lines.count()
    copies = _stored(learner_copies(lines, total), f"{_work_dir(lines.sparkSession)}/copies")
    rows, groups = runs.toLocalIterator(), []
    while settings := list(islice(rows, SWEEP_GROUP)):
        if groups:  # groups before this one are done before it is planned
            groups[-1] = tuple(part.checkpoint(eager=True) for part in groups[-1])
        groups.append(_sweep_group(copies, total, settings))
    policies, seen = zip(*(groups or [_sweep_group(copies, total, [])]))
    return copies, reduce(DataFrame.unionByName, policies), reduce(DataFrame.unionByName, seen)


def _reward_sums(steps: DataFrame, *keys: str) -> DataFrame:
    """Lines and summed rewards with and without flagging, by ``keys``."""
    return steps.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("reward_keep").alias("sum_keep"),
                                    F.sum("reward_flag").alias("sum_flag"))


def policy_greedy_value(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean reward that each run's recommended action would earn in every category.

    ``mean_reward`` covers all of the category's lines, ``mean_reward_unseen``
    those that the run did not learn from, each landed copy being its own line.
    Rewards are whole numbers, so what a run has not seen is the exact
    difference between the sums over all lines and over its sample; no line is
    looked up twice. A run over every line has unseen none, with a null mean.
    """
    copies, policies, seen = _swept(lines, runs)
    every = _reward_sums(copies, "category").withColumnRenamed("category", "_c")
    seen = seen.toDF("_r", "_s", "seen", "seen_keep", "seen_flag")
    joined = (policies.join(every, policies["category"].eqNullSafe(every["_c"]))
              .join(seen, (policies["run_id"] == seen["_r"]) & policies["category"].eqNullSafe(seen["_s"]), "left"))
    whole = F.col("run_id").isin([int(row["run_id"]) for row in runs.where("sample_size is null")
                                 .select("run_id").toLocalIterator()])
    flagged = F.col("best_action") == F.lit(ACTIONS[FLAG])
    earned = F.when(flagged, F.col("sum_flag")).otherwise(F.col("sum_keep"))
    earned_seen = F.when(flagged, F.col("seen_flag")).otherwise(F.col("seen_keep"))
    unseen = F.when(whole, 0).otherwise(F.col("lines") - F.coalesce("seen", F.lit(0)))
    return joined.select(
        "run_id", "category", "best_action", "lines", (earned / F.col("lines")).alias("mean_reward"),
        unseen.alias("unseen_lines"),
        F.when(unseen > 0, (earned - F.coalesce(earned_seen, F.lit(0))) / unseen).alias("mean_reward_unseen"))


def _sweep_group(copies: DataFrame, total: int, settings: list) -> tuple[DataFrame, DataFrame]:
    """The learned policies of some settings, planned as one job, and the rewards in their samples.

    The samples' sums leave out runs over every line.
    """
    parts, shared = [], []
    for row in settings:
        params, run_id = params_from_row(row), int(row["run_id"])
        first = params.epsilon_floor_step() if params.sample_size is None else params.sample_size
        if first is not None and first <= SMALL_SAMPLE_LIMIT:
            shared.append((run_id, params, first))
        else:
            parts.append(steps_from_copies(copies, params, run_id, all_steps=False, total=total))
    if shared:
        # One pass over the copies picks every run's first rows. Runs over all lines go on with the rest.
        firsts = first_in_order_many(copies, [(run_id, params.seed, first) for run_id, params, first in shared], total)
        settings_of = {f"_{name}": kind for name, kind in RUN_SETTINGS.items()}
        columns = {name: F.col(f"_{name}") for name in RUN_SETTINGS}
        shared_runs = small_table(copies.sparkSession, settings_of, [_run_settings(r, p) for r, p, _ in shared])
        parts.append(_with_run_columns(firsts.join(F.broadcast(shared_runs), F.col("run_id") == F.col("_run_id")), columns))
        whole = [run_id for run_id, params, _ in shared if params.sample_size is None]
        if whole:
            place = F.struct("_key", *ID_COLUMNS)
            last = (firsts.where(F.col("run_id").isin(whole)).groupBy(F.col("run_id").alias("_run_id"))
                    .agg(F.max(place).alias("_last")).select("_run_id", "_last", F.col("_last._key").alias("_last_key")))
            later = (copies.crossJoin(F.broadcast(shared_runs.join(last, "_run_id")))
                     .withColumn("_key", order_key(F.col("_seed"), "order", *ID_COLUMNS))
                     .where((F.col("_key") > F.col("_last_key"))
                            | (F.col("_key") == F.col("_last_key")) & (place > F.col("_last")))
                     .withColumn("step", F.lit(None).cast("bigint")))
            parts.append(_with_run_columns(later, columns))
    steps = reduce(DataFrame.unionByName, parts) if parts else None
    grid = policy_grid(copies)
    run_ids = [int(r["run_id"]) for r in settings]
    grid = grid.withColumn("run_id", F.explode(F.array(*[F.lit(r).cast("bigint") for r in run_ids])))
    if steps is None:
        finals = grid.where(F.lit(False)).select("run_id", "category", *Q_COLUMNS)
        seen = _reward_sums(copies.where(F.lit(False)).withColumn("run_id", F.lit(0).cast("bigint")),
                            "run_id", "category")
    else:
        sampled = [int(r["run_id"]) for r in settings if r["sample_size"] is not None]
        seen = _reward_sums(steps.where(F.col("run_id").isin(sampled)), "run_id", "category")
        longest = max(total if p.sample_size is None else min(total, p.sample_size)
                      for p in (params_from_row(r) for r in settings))
        # A run's sample holds about the same share of every category.
        taken = F.explode(F.array(*[F.struct(
            F.lit(int(r["run_id"])).cast("bigint").alias("run_id"),
            F.lit(float(r["learning_rate"])).alias("alpha"), F.lit(float(r["discount"])).alias("gamma"),
            F.lit(total if r["sample_size"] is None else min(total, int(r["sample_size"]))).cast("bigint").alias("steps"))
            for r in settings]))
        sizes = (copies.groupBy("category").count().withColumn("_run", taken)
                 .select("_run.run_id", "category", "_run.alpha", "_run.gamma",
                         F.ceil(F.col("count") * (F.col("_run.steps") / F.lit(max(total, 1)))).alias("count")))
        finals = final_values(steps, longest, sizes)
    table = _fill_grid(grid.select("run_id", "category", *Q_COLUMNS), finals, ["run_id", "category"])
    return with_best_action(table), seen


# Reference SQL (DuckDB) for tests, over views ``order_lines`` and ``policy_runs``.
POLICY_GRID_SQL = f"""WITH {_LINES}
SELECT DISTINCT category, 0.0::DOUBLE AS q_keep, 0.0::DOUBLE AS q_upgrade, 0.0::DOUBLE AS q_flag
FROM lines"""

SCORE_REWARDS_SQL = f"""WITH {_LINES}, r AS (
  SELECT DISTINCT ON (line_id) line_id,
    CASE WHEN delivery_status = 'Late delivery' THEN -20
         WHEN delivery_status IN ('Advance shipping', 'Shipping on time') THEN 10 ELSE 0 END AS d,
    coalesce(order_status = 'SUSPECTED_FRAUD', false) AS fraud
  FROM lines)
SELECT line_id, (d + CASE WHEN fraud THEN -50 ELSE 0 END)::BIGINT AS reward_keep,
       (d + CASE WHEN fraud THEN -50 ELSE 0 END)::BIGINT AS reward_upgrade,
       (d + CASE WHEN fraud THEN 50 ELSE 0 END)::BIGINT AS reward_flag
FROM r"""

EPSILON_SCHEDULE_SQL = """WITH n AS (SELECT count(*) AS n FROM order_lines),
r AS (
  SELECT run_id, epsilon_start, epsilon_min, epsilon_decay,
         CASE WHEN sample_size IS NULL THEN n ELSE least(sample_size, n) END AS steps
  FROM policy_runs, n),
s AS (SELECT run_id, epsilon_start, epsilon_min, epsilon_decay, unnest(range(steps)) AS step FROM r)
SELECT run_id, step::BIGINT AS step,
       CASE WHEN step = 0 THEN epsilon_start
            ELSE greatest(epsilon_min, epsilon_start * pow(epsilon_decay, step::DOUBLE)) END AS epsilon
FROM s"""
