"""Ready-to-run jobs: each reads the tables in ``tables_dir`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``order_lines.parquet``,
``upload_files.parquet``, ``threshold_sets.parquet``, ``policy_runs.parquet``).
Jobs that write results put them under the session's warehouse folder
(``spark.sql.warehouse.dir``), replacing those of earlier runs over the same
tables, unless an output folder is given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_POLICY, REWARD_WINDOW, PolicyParams
from orderlens.functions.columns import order_month as month_of, reward_keep
from orderlens.operators import bottlenecks as bn
from orderlens.operators import changes, drivers, effects, history
from orderlens.operators import kpis as kp
from orderlens.operators import policy as pol
from orderlens.operators import quality
from orderlens.operators import sequencing as seq
from orderlens.operators import shipments, spellings
from orderlens.operators import trends as tr
from orderlens.plans import dashboard as dash
from orderlens.plans import recommend as rec
from orderlens.sources import orders as src
from orderlens.sources import uploads as up


def table(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_order_lines(spark, table(tables_dir, "order_lines"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.bind_order_schema(_raw(spark, tables_dir))


def _output_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    # The same folder on every run over the same tables, so results are replaced.
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{source}"


# Binding, parsing and line-level columns


def bind_order_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines as canonical typed lines (tokens and NaN to null, dates parsed)."""
    return _lines(spark, tables_dir)


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order-date text with the timestamp it reads as (null if unreadable)."""
    return src.parse_order_dates(_raw(spark, tables_dir))


def dedupe_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line id: repeated landings of a line dropped."""
    return src.dedupe_order_lines(_raw(spark, tables_dir))


def order_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar month (yyyy-MM) of each line's order date."""
    lines = _lines(spark, tables_dir)
    return lines.select("line_id", month_of("order_ts").alias("order_month")).distinct()


def line_revenue_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales at late-delivery risk on each line."""
    return kp.line_revenue_loss_by_line(_lines(spark, tables_dir))


def validate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with missing or unreadable fields, with every problem on each."""
    return quality.validate_order_lines(_raw(spark, tables_dir))


# Category measures


def category_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: distinct orders, late, cancellation and fraud rates, lead time, order value, revenue loss."""
    return kp.category_kpis(_lines(spark, tables_dir))


def total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per category."""
    return kp.total_orders(_lines(spark, tables_dir))


def total_orders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per category (HyperLogLog, within 5%)."""
    return kp.total_orders_approx(_lines(spark, tables_dir))


def late_delivery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of each category's lines at late-delivery risk."""
    return kp.late_delivery_rate(_lines(spark, tables_dir))


def avg_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scheduled shipping days per category."""
    return kp.avg_lead_time(_lines(spark, tables_dir))


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales per line in each category."""
    return kp.avg_order_value(_lines(spark, tables_dir))


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of each category's lines that are CANCELED."""
    return kp.cancellation_rate(_lines(spark, tables_dir))


def fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of each category's lines that are SUSPECTED_FRAUD."""
    return kp.fraud_rate(_lines(spark, tables_dir))


def revenue_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales at late-delivery risk summed per category."""
    return kp.revenue_loss(_lines(spark, tables_dir))


def status_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of each category's lines that are CANCELED."""
    return kp.status_rate(_lines(spark, tables_dir))


def category_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category KPIs per calendar month of order date."""
    return kp.category_monthly_kpis(_lines(spark, tables_dir))


def category_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (category, status) with each status's share of the category."""
    return kp.category_status_counts(_lines(spark, tables_dir))


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct category, null included: the learner's states."""
    return kp.distinct_categories(_lines(spark, tables_dir))


def format_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category KPIs as display text (12.34%, 2.50, $1,234.50)."""
    return rec.format_kpi_report(kp.category_kpis(_lines(spark, tables_dir)))


# Trends and status mix


def monthly_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of lines at late-delivery risk per order month."""
    return tr.monthly_late_rate(_lines(spark, tables_dir))


def monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per order month."""
    return tr.monthly_orders(_lines(spark, tables_dir))


def monthly_orders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per order month (within 5%)."""
    return tr.monthly_orders_approx(_lines(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate and distinct orders per order month, in month order."""
    return tr.monthly_trend(_lines(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per order status, most frequent first."""
    return tr.status_counts(_lines(spark, tables_dir))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per order status with each status's percent of all lines with a status."""
    return tr.status_share(_lines(spark, tables_dir))


# Thresholds


def bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows of categories that breach a default threshold."""
    return bn.bottlenecks(kp.category_kpis(_lines(spark, tables_dir)))


def bottleneck_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every category, which of the four threshold tests it fails."""
    return bn.bottleneck_reasons(kp.category_kpis(_lines(spark, tables_dir)))


def has_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: whether any category breaches a threshold, and how many do."""
    return bn.has_bottlenecks(kp.category_kpis(_lines(spark, tables_dir)))


def rank_by_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged categories ranked by revenue loss, largest first."""
    return bn.rank_by_loss(bn.bottlenecks(kp.category_kpis(_lines(spark, tables_dir))))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged categories under every stored threshold set."""
    sets = spark.read.parquet(table(tables_dir, "threshold_sets"))
    return bn.threshold_sweep(kp.category_kpis(_lines(spark, tables_dir)), sets)


def bottleneck_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of months in which a category's rate was above its threshold."""
    return changes.bottleneck_periods(kp.category_monthly_kpis(_lines(spark, tables_dir)))


def late_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a category's late rate moved to a new level, and the levels."""
    return changes.late_rate_shifts(kp.category_monthly_kpis(_lines(spark, tables_dir)))


def bottleneck_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each bottleneck would stand without any one of its products or shipping modes."""
    return drivers.bottleneck_drivers(
        src.load_lines(spark, table(tables_dir, "order_lines"), keep=("product_name", "shipping_mode")))


def late_rate_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in the late rate, by what got later and what took a larger share."""
    return drivers.late_rate_drivers(
        src.load_lines(spark, table(tables_dir, "order_lines"), keep=("shipping_mode",)))


def order_value_quantiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median and high line amounts per category and month, from summaries that are stored and combined."""
    path = out_dir or _output_dir(spark, tables_dir, "order_values")
    drivers.value_summaries(_lines(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return drivers.value_quantiles(spark.read.parquet(path))


def category_kpi_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The category KPIs as of the end of every day; each run adds the days since the last one."""
    lines = src.load_lines(spark, table(tables_dir, "order_lines"), keep=("received_at",))
    return history.extend_kpi_history(lines, out_dir or _output_dir(spark, tables_dir, "kpi_history"))


# Shipments, open orders and category names


def category_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, by how many days shipments missed their schedule and how often."""
    return shipments.category_delivery_delay(
        src.load_lines(spark, table(tables_dir, "order_lines"), keep=("days_real",)))


def shipping_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the percentage of shipments that take longer than each number of days."""
    return shipments.shipping_time_curve(
        src.load_lines(spark, table(tables_dir, "order_lines"), keep=("days_real",)))


def upgrade_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness and shipping days of First Class beside Standard Class, per category."""
    return shipments.upgrade_effect(
        src.load_lines(spark, table(tables_dir, "order_lines"), keep=("days_real", "shipping_mode")))


def upgrade_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, what sending all lines First Class instead of Standard Class would be worth."""
    return effects.upgrade_value(
        src.load_lines(spark, table(tables_dir, "order_lines"), keep=("shipping_mode",)))


def stuck_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that have not reached a final status, with their age and held sales."""
    return shipments.stuck_orders(_lines(spark, tables_dir))


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category text with the spelling that it should be merged into."""
    return spellings.category_spellings(_lines(spark, tables_dir))


# Learner


def sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded uniform sample of 5,000 lines without replacement."""
    return seq.sample_lines(_lines(spark, tables_dir), DEFAULT_POLICY.sample_size, DEFAULT_POLICY.seed)


def number_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled lines numbered in seeded random order: the learner's steps."""
    return seq.number_steps(_lines(spark, tables_dir), DEFAULT_POLICY.sample_size, DEFAULT_POLICY.seed)


def score_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward of each line under each of the three actions."""
    return pol.score_rewards(_lines(spark, tables_dir))


def epsilon_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration rate at every step of every stored learner setting."""
    runs = spark.read.parquet(table(tables_dir, "policy_runs"))
    line_count = _raw(spark, tables_dir).count()
    return pol.epsilon_schedule(runs, line_count)


def policy_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero Q-values for every category: the learner's starting table."""
    return pol.policy_grid(_lines(spark, tables_dir))


def choose_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epsilon-greedy action at every learner step."""
    return pol.choose_actions(_lines(spark, tables_dir))


def q_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category's Q-values after every learner step."""
    return pol.q_updates(_lines(spark, tables_dir))


def training_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward, exploration rate and updated value at every learner step."""
    return pol.training_log(_lines(spark, tables_dir))


def learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration rate and trailing 200-step mean reward per step."""
    return pol.learning_curves(_lines(spark, tables_dir))


def reward_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 200-step mean of the keep-action reward over all lines in line-id order."""
    # Copies of a line are identical and take consecutive steps in any order; a
    # per-row tag lets the range partitioning split a line landed very often.
    lines = (_lines(spark, tables_dir)
             .select("line_id", reward_keep().alias("reward"), F.monotonically_increasing_id().alias("_tag")))
    series = seq.number_in_order(lines, ["line_id", "_tag"])
    return seq.trailing_mean(series, "reward", REWARD_WINDOW)


def learn_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category Q-values learned from a 5,000-line seeded sample."""
    return pol.learn_policy(_lines(spark, tables_dir))


def learn_policy_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category Q-values learned from every line."""
    return pol.learn_policy(_lines(spark, tables_dir), PolicyParams(sample_size=None))


def best_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned Q-values with each category's recommended action."""
    return pol.with_best_action(pol.learn_policy(_lines(spark, tables_dir)))


def policy_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One learned policy and recommended action per stored learner setting."""
    runs = spark.read.parquet(table(tables_dir, "policy_runs"))
    return pol.policy_sweep(_lines(spark, tables_dir), runs)


def policy_greedy_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reward of every stored setting's recommended actions, on all lines and on lines it never saw."""
    runs = spark.read.parquet(table(tables_dir, "policy_runs"))
    return pol.policy_greedy_value(_lines(spark, tables_dir), runs)


def bottleneck_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned Q-values of the flagged categories."""
    return rec.bottleneck_policy(_lines(spark, tables_dir))


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged categories with the learned best action, largest revenue loss first."""
    return rec.recommend(_lines(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six dashboard tables (replacing earlier versions) and report rows written."""
    return dash.dashboard_refresh(_lines(spark, tables_dir), out_dir or _output_dir(spark, tables_dir, "dashboard"))


# Uploads


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table(tables_dir, "upload_files"))


def read_orders_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text fields of every record of every uploaded CSV export."""
    return up.read_orders_csv(_uploads(spark, tables_dir))


def rejected_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files rejected as a whole, with each reason."""
    return up.rejected_uploads(_uploads(spark, tables_dir))


def load_order_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines from the accepted uploaded files."""
    return up.load_order_uploads(_uploads(spark, tables_dir))


def merge_order_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current lines table (replacing any previous one) and return it."""
    uploads = _uploads(spark, tables_dir)
    merged = up.merge_order_uploads(_lines(spark, tables_dir), up.load_order_uploads(uploads), uploads)
    path = out_dir or _output_dir(spark, tables_dir, "current_lines")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommend_from_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rejected files, write the merged lines, then recommend from them."""
    uploads = _uploads(spark, tables_dir)
    base = out_dir or _output_dir(spark, tables_dir, "uploads")
    rejected = up.rejected_uploads(uploads)
    rejected.write.mode("overwrite").parquet(f"{base}/rejected_uploads")
    rejected = spark.read.parquet(f"{base}/rejected_uploads")
    merged = up.merge_order_uploads(_lines(spark, tables_dir),
                                    up.load_order_uploads(uploads, rejected), uploads)
    merged.write.mode("overwrite").parquet(f"{base}/current_lines")
    lines = spark.read.parquet(f"{base}/current_lines")
    return rec.recommend(lines)


def upload_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's threshold measures and flag before and after the uploads are merged."""
    uploads, lines = _uploads(spark, tables_dir), _lines(spark, tables_dir)
    merged = up.merge_order_uploads(lines, up.load_order_uploads(uploads), uploads)
    return changes.upload_impact(lines.distinct(), merged)


def order_line_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each line with the time it held (replacing any previous table) and return it."""
    uploads = _uploads(spark, tables_dir)
    lines = src.load_lines(spark, table(tables_dir, "order_lines"), keep=("received_at",))
    path = out_dir or _output_dir(spark, tables_dir, "line_history")
    history.line_history(lines, up.load_order_uploads(uploads), uploads).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
