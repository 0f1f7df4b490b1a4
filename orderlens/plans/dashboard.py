"""Refresh every dashboard table from the order lines in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_POLICY, DEFAULT_THRESHOLDS, PolicyParams, Thresholds
from orderlens.operators.bottlenecks import BOTTLENECKS_SQL
from orderlens.operators.kpis import category_kpis
from orderlens.operators.policy import (
    learner_steps,
    policy_from_steps,
    run_updates,
    training_log_from,
)
from orderlens.operators.trends import monthly_trend, status_share
from orderlens.plans.recommend import recommend_from
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.orders import BOUND_LINES_CTE

RESULT_NAMES = ("category_kpis", "monthly_trend", "status_share", "learn_policy",
                "training_log", "recommend")


def _replace(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` over any previous version at ``path`` and read the new one back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dashboard_refresh(lines: DataFrame, out_dir: str,
                      thresholds: Thresholds = DEFAULT_THRESHOLDS,
                      params: PolicyParams = DEFAULT_POLICY) -> DataFrame:
    """Write the six dashboard results under ``out_dir`` and report rows written.

    Each table replaces its previous version, so a rerun (also after a stop
    midway) leaves the same six tables. Results that feed others are read back
    from their written tables instead of being recomputed: the recommendation
    joins the written KPI table and Q-table, and the learner's step table is
    checkpointed once for both the Q-table and the training log.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    kpis = _replace(category_kpis(lines), f"{out_dir}/category_kpis")
    trend = _replace(monthly_trend(lines), f"{out_dir}/monthly_trend")
    share = _replace(status_share(lines), f"{out_dir}/status_share")
    steps = learner_steps(lines, params).checkpoint(eager=True)
    policy = _replace(policy_from_steps(lines, steps), f"{out_dir}/learn_policy")
    log = _replace(training_log_from(run_updates(steps)).orderBy("step"), f"{out_dir}/training_log")
    rec = _replace(recommend_from(kpis, policy, thresholds), f"{out_dir}/recommend")
    counts = [(name, int(df.count())) for name, df in
              zip(RESULT_NAMES, (kpis, trend, share, policy, log, rec))]
    return spark.createDataFrame(counts, "result_name string, row_count bigint").select(
        "result_name", F.col("row_count").cast("bigint"))


# Reference SQL (DuckDB) for tests: the expected row count of each written
# result, over view ``order_lines``, with default settings.
DASHBOARD_REFRESH_SQL = f"""WITH {BOUND_LINES_CTE}
SELECT 'category_kpis' AS result_name, count(DISTINCT category)::BIGINT AS row_count FROM lines
UNION ALL SELECT 'monthly_trend', count(DISTINCT strftime(order_ts, '%Y-%m'))::BIGINT FROM lines
UNION ALL SELECT 'status_share', count(DISTINCT order_status)::BIGINT FROM lines
UNION ALL SELECT 'learn_policy', (SELECT count(*) FROM (SELECT DISTINCT category FROM lines))::BIGINT
UNION ALL SELECT 'training_log', least(count(*), 5000)::BIGINT FROM lines
UNION ALL SELECT 'recommend', (SELECT count(*) FROM ({BOTTLENECKS_SQL}))::BIGINT"""
