"""Seeded sampling, global step numbering and trailing means.

Identity of a line. Landed copies of a line are identical rows, so each copy
is its own line but nothing in a row tells copies apart. Lines are grouped by
identity (``line_id``, or a 128-bit hash of the canonical columns when there
is none) and the k-th copy of a line is the pair (identity, k). Every random
choice is a hash of (seed, purpose, identity, k), so samples, step orders and
exploration draws are the same whatever the partitioning, file layout or row
order of the input.

Global positions. A dense 0..N-1 numbering in a sort order is computed by a
range-partitioned sort, a per-partition count (one row per partition) and a
broadcast of the running offsets, never by a window over one partition.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import order_key
from orderlens.functions.frames import small_table, spread
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.orders import BOUND_LINES_CTE

ID_COLUMNS = ("_id_a", "_id_b", "_copy")

# Samples up to this size are taken with a top-n (each task keeps its n
# smallest keys, then one merge) and joined back by broadcast; larger ones
# number every line in order and keep the first n.
SMALL_SAMPLE_LIMIT = 200_000

# Rows per block of the blocked trailing window.
TRAILING_BLOCK_ROWS = 1 << 20

# Fields hashed into a line's identity when it has no line id. The order date
# joins them only in tables without line ids, so others never need it parsed.
IDENTITY_COLUMNS = ("order_id", "category", "order_status", "delivery_status",
                    "late_risk", "scheduled_days", "sales")


def identity_fields(lines: DataFrame) -> list[str]:
    """The fields of ``lines`` that tell a line without an id from others."""
    dated = () if "line_id" in lines.columns else ("order_ts",)
    return [c for c in (*IDENTITY_COLUMNS, *dated) if c in lines.columns]


def with_identity(lines: DataFrame) -> DataFrame:
    """Add ``_id_a``/``_id_b``: the line id when present, else a 128-bit content hash."""
    names = identity_fields(lines)
    # Hashes skip nulls, so which fields are null is hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in names])
    content = [nulls, *map(F.col, names)]
    if "line_id" in lines.columns:
        has_id = F.col("line_id").isNotNull()
        id_a = F.when(has_id, F.col("line_id")).otherwise(F.xxhash64(F.lit("a"), *content))
        id_b = F.when(has_id, F.lit(0).cast("bigint")).otherwise(F.xxhash64(F.lit("b"), *content))
    else:
        id_a = F.xxhash64(F.lit("a"), *content)
        id_b = F.xxhash64(F.lit("b"), *content)
    return lines.withColumn("_id_a", id_a).withColumn("_id_b", id_b)


def line_copies(lines: DataFrame, carry: dict[str, Column], total: int = 0) -> DataFrame:
    """One row per landed copy of each line: identity, copy number and ``carry`` values.

    Copies are counted by a hash aggregate keyed on identity plus the carried
    per-line values (copies are identical, so the extra keys never split a
    line). Keeping the values as keys rather than aggregate buffers lets Spark
    use a hash aggregate with map-side combining instead of a sort. Each line
    is then expanded back to one row per copy, numbered 0..m-1. With ``total``,
    the number of lines, many lines are dealt out to more tasks first.
    """
    ident = with_identity(lines).select("_id_a", "_id_b", *[expr.alias(name) for name, expr in carry.items()])
    grouped = spread(ident, total, "_id_a", "_id_b").groupBy("_id_a", "_id_b", *carry).agg(F.count(F.lit(1)).alias("_m"))
    return expand_copies(grouped, "_m").drop("_m")


# Copies expanded per generated array; a line landed more often is expanded in
# chunks of this size, so no array grows with the data.
COPY_CHUNK = 1 << 16


def expand_copies(grouped: DataFrame, count_col: str) -> DataFrame:
    """One row per copy, numbered 0..m-1 in ``_copy``, from one row per line with count m."""
    m = F.col(count_col).cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((m - 1) / F.lit(COPY_CHUNK)).cast("bigint"))
    with_chunk = grouped.withColumn("_chunk", F.explode(chunks))
    first = F.col("_chunk") * F.lit(COPY_CHUNK)
    last = F.least(m, first + F.lit(COPY_CHUNK)) - 1
    return with_chunk.withColumn("_copy", F.explode(F.sequence(first, last))).drop("_chunk")


def number_in_order(df: DataFrame, order_cols: list[str | Column], step_col: str = "step") -> DataFrame:
    """Add a dense 0-based position in the given (total) sort order.

    The sorted frame is range partitioned by Spark, tagged with
    (partition, row-in-partition) and checkpointed so the tags are fixed;
    partition sizes are summed into offsets on a table with one row per
    partition, which is broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order_cols)
              .withColumn("_rowid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright("_rowid", 33)
    pos = F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.withColumn("_pid", pid)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(step_col, (F.col("_offset") + pos).cast("bigint"))
            .drop("_pid", "_offset", "_rowid"))


def _key_share(k: int, total: int) -> float:
    """Share of the key range expected to hold about k + 8 sqrt(k) + 64 of ``total`` rows."""
    return 1.0 if total <= k else min(1.0, (k + 8.0 * math.sqrt(k) + 64.0) / total)


def _key_bound_for_share(share: float) -> int:
    return min((1 << 63) - 1, int(share * float(1 << 63)))


def first_in_order(keyed: DataFrame, k: int, total: int) -> DataFrame:
    """The ``k`` rows that come first by (``_key``, identity), out of ``total`` rows.

    Keys are uniform 63-bit hashes, so the k-th smallest key is close to
    ``k / total`` of the key range. Rows below a threshold that leaves room
    for 8 standard deviations are kept (a few thousand rows for the default
    sample, persisted while they are counted); if fewer than ``k`` pass, the
    threshold widens and the filter runs again. The top-k of the candidates is
    then checkpointed and the candidates released, so no task gathers every
    partition's local top-k and nothing stays cached.
    """
    order = ["_key", *ID_COLUMNS]
    if total <= k:
        return keyed.orderBy(*order).limit(int(k))
    ensure_checkpoint_dir(keyed.sparkSession)
    share = _key_share(k, total)
    while True:
        below = F.col("_key") < F.lit(_key_bound_for_share(share)) if share < 1.0 else F.lit(True)
        candidates = keyed.where(below).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if share >= 1.0 or candidates.count() >= k:
                return candidates.orderBy(*order).limit(int(k)).checkpoint(eager=True)
        finally:
            candidates.unpersist()
        share = min(1.0, share * 4.0)


def first_in_order_many(copies: DataFrame, runs: list[tuple[int, int, int]], total: int) -> DataFrame:
    """The first ``k`` copies in each run's seeded order, for many runs in one pass.

    ``runs`` holds (run_id, seed, k). Every copy computes each run's key once
    and is kept for the runs whose threshold it passes, so the copy table is
    read once for all runs. Candidates are persisted while counted per run;
    each run's candidates (a bounded set) are numbered by a window partitioned
    by run and the first k are checkpointed. A run whose threshold let too few
    rows through is redone alone with a widening threshold. Returns run_id,
    the copy columns, ``_key`` and ``step``.
    """
    need = {int(run_id): min(int(k), total) for run_id, _, k in runs}
    ensure_checkpoint_dir(copies.sparkSession)
    bounds = small_table(
        copies.sparkSession, {"run_id": "bigint", "_seed": "bigint", "_bound": "bigint"},
        [(int(run_id), int(seed), _key_bound_for_share(_key_share(int(k), total))) for run_id, seed, k in runs])
    # One small expression for every pair of copy and run, however many runs there are.
    candidates = (copies.crossJoin(F.broadcast(bounds))
                  .withColumn("_key", order_key(F.col("_seed"), "order", *ID_COLUMNS))
                  .where(F.col("_key") <= F.col("_bound"))
                  .select("run_id", "_key", *copies.columns)
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        counts = {int(r["run_id"]): int(r["count"]) for r in candidates.groupBy("run_id").count().collect()}
        short = [run_id for run_id, k in need.items() if counts.get(run_id, 0) < k]
        limits = F.create_map(*[x for run_id, k in need.items() for x in (F.lit(run_id), F.lit(k))])
        rank = F.row_number().over(Window.partitionBy("run_id").orderBy("_key", *ID_COLUMNS)) - 1
        firsts = (candidates.where(~F.col("run_id").isin(short)) if short else candidates) \
            .withColumn("step", rank.cast("bigint")) \
            .where(F.col("step") < F.element_at(limits, F.col("run_id"))) \
            .checkpoint(eager=True)
    finally:
        candidates.unpersist()
    seeds = {int(run_id): seed for run_id, seed, _ in runs}
    for run_id in short:
        keyed = copies.withColumn("_key", order_key(seeds[run_id], "order", *ID_COLUMNS))
        alone = _numbered(first_in_order(keyed, need[run_id], total))
        firsts = firsts.unionByName(alone.withColumn("run_id", F.lit(run_id).cast("bigint")))
    return firsts


def _numbered(rows: DataFrame) -> DataFrame:
    # Numbering window over a bounded set of rows (at most the sample size).
    step = F.row_number().over(Window.orderBy("_key", *ID_COLUMNS)) - 1
    return rows.withColumn("step", step.cast("bigint"))


def seeded_order(copies: DataFrame, seed: int, limit: int | None,
                 exact_until: int | None = None, total: int | None = None) -> DataFrame:
    """Number copies 0.. in a seeded random order, keeping the first ``limit`` (all if None).

    The order is a uniform random permutation of all copies fixed by the seed;
    the output keeps the sort key ``_key`` and the identity columns, which
    together give that order. ``total`` is the number of copies (counted here
    when not given). Small limits take the first rows with ``first_in_order``
    and number them with a window over at most ``limit`` rows. With no limit
    and ``exact_until`` given (and small), only the first ``exact_until``
    positions are numbered and broadcast back; later rows keep a null ``step``
    and are still ordered by their key. Otherwise every row is numbered by a
    range-partitioned sort.
    """
    keyed = copies.withColumn("_key", order_key(seed, "order", *ID_COLUMNS))
    order = ["_key", *ID_COLUMNS]
    small_limit = limit is not None and limit <= SMALL_SAMPLE_LIMIT
    small_head = limit is None and exact_until is not None and exact_until <= SMALL_SAMPLE_LIMIT
    if small_limit or small_head:
        if total is None:
            total = copies.count()
    if small_limit:
        return _numbered(first_in_order(keyed, int(limit), total))
    if small_head:
        head = _numbered(first_in_order(keyed.select(*order), int(exact_until), total))
        return keyed.join(F.broadcast(head.select(*ID_COLUMNS, "step")), list(ID_COLUMNS), "left")
    numbered = number_in_order(keyed, order)
    if limit is not None:
        numbered = numbered.where(F.col("step") < F.lit(int(limit)))
    return numbered


def sampled_steps(lines: DataFrame, sample_size: int | None, seed: int) -> DataFrame:
    """Identity and step of each sampled copy (every copy when ``sample_size`` is None)."""
    narrow = lines.select(*[c for c in ("line_id",) if c in lines.columns], *identity_fields(lines))
    return seeded_order(line_copies(narrow, {}), seed, sample_size, total=lines.count())


def sample_lines(lines: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(lines, n) lines drawn uniformly without replacement, reproducibly.

    Each landed copy is its own line. The lines with the n smallest seeded keys
    are kept; only their identities travel back to fetch the content.
    """
    steps = sampled_steps(lines, n, seed)
    wanted = steps.select("_id_a", "_id_b", "_copy")
    if n is not None and n <= SMALL_SAMPLE_LIMIT:
        wanted = F.broadcast(wanted)
    # Only the sampled lines' rows pass the semi-join; their copies are
    # identical, so a distinct leaves one row per line.
    content = (with_identity(lines)
               .join(wanted.select("_id_a", "_id_b").distinct(), ["_id_a", "_id_b"], "left_semi")
               .dropDuplicates(["_id_a", "_id_b"]))
    return wanted.join(content, ["_id_a", "_id_b"], "inner").select(*lines.columns)


def number_steps(lines: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """The sampled lines numbered 0..m-1 in seeded random order, with line id and category."""
    narrow = lines.select(*[c for c in ("line_id",) if c in lines.columns], *identity_fields(lines))
    copies = line_copies(narrow, {"line_id": F.col("line_id"), "category": F.col("category")})
    return seeded_order(copies, seed, n, total=lines.count()).select("step", "line_id", "category")


def trailing_mean(series: DataFrame, value_col: str, window: int, step_col: str = "step",
                  out_col: str = "reward_avg", carry: tuple[str, ...] = ()) -> DataFrame:
    """Mean of ``value_col`` over steps max(0, s - window + 1)..s for dense steps.

    Steps are cut into blocks of at least ``window`` rows; the last
    ``window - 1`` rows of each block are copied into the next, each block is
    averaged with a bounded row frame, and the copies are dropped. The result
    equals a window over the whole series without putting it in one partition.
    ``carry`` names columns passed through for each step.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    block = max(TRAILING_BLOCK_ROWS, window)
    step = F.col(step_col)
    block_of = F.floor(step / F.lit(block)).cast("bigint")
    own = series.select(step, F.col(value_col), *carry, block_of.alias("_block"), F.lit(False).alias("_dup"))
    carried = (series.where((step % F.lit(block)) >= F.lit(block - (window - 1)))
               .select(step, F.col(value_col), *carry, (block_of + 1).alias("_block"),
                       F.lit(True).alias("_dup")))
    frame = Window.partitionBy("_block").orderBy(step_col).rowsBetween(-(window - 1), 0)
    return (own.unionByName(carried)
            .withColumn(out_col, F.avg(F.col(value_col).cast("double")).over(frame))
            .where(~F.col("_dup"))
            .select(step_col, *carry, out_col))


# Reference SQL (DuckDB) for tests: the trailing 200-step mean of the
# keep-action reward over all lines in line-id order, over view ``order_lines``.
REWARD_MOVING_AVG_SQL = f"""WITH {BOUND_LINES_CTE}, s AS (
  SELECT (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS step,
    (CASE WHEN delivery_status = 'Late delivery' THEN -20
          WHEN delivery_status IN ('Advance shipping', 'Shipping on time') THEN 10 ELSE 0 END
     + CASE WHEN order_status = 'SUSPECTED_FRAUD' THEN -50 ELSE 0 END) AS reward
  FROM lines)
SELECT step, avg(reward) OVER (ORDER BY step ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS reward_avg
FROM s"""
