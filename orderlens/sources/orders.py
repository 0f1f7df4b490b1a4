"""Landed order lines: reading, typing and de-duplicating.

The landed table (one row per exported line, copies possible) carries the
storefront's column names. ``bind_order_schema`` turns it into the canonical
typed lines every analysis reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import MISSING_TOKENS
from orderlens.functions.columns import DEFAULT_DATE_LAYOUTS, null_if_nan, null_if_token, parse_order_date
from orderlens.functions.frames import spread

# Canonical order-line columns, in output order.
LINE_COLUMNS = (
    "line_id", "order_id", "category", "order_status", "delivery_status",
    "late_risk", "scheduled_days", "sales", "order_ts",
)

# Landed column -> canonical column, for the fields that are renamed.
LANDED_NAMES = {
    "category_name": "category",
    "late_delivery_risk": "late_risk",
    "days_scheduled": "scheduled_days",
}


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed order-line table (Parquet) as stored."""
    return spark.read.parquet(path)


def bind_order_schema(raw: DataFrame, keep: tuple[str, ...] = (),
                      date_layouts: tuple[str, ...] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """Canonical typed order lines, one per landed row (copies kept).

    Missing-value tokens in the three text labels and NaN in the three numbers
    become null; ``order_date`` text becomes ``order_ts`` (wall-clock time) by
    the first date layout that matches, null when none does. Label text is
    otherwise kept exactly (case, spaces and Unicode form matter). ``keep``
    names extra landed columns to carry along unchanged; ``date_layouts``
    lists the order-date layouts to try, in order.
    """
    cols = set(raw.columns)
    missing = [c for c in ("order_id", "category_name", "order_status", "delivery_status",
                           "late_delivery_risk", "days_scheduled", "sales", "order_date")
               if c not in cols]
    if missing:
        raise ValueError(f"order lines lack required columns: {', '.join(missing)}")
    line_id = F.col("line_id").cast("bigint") if "line_id" in cols else F.lit(None).cast("bigint")
    return raw.select(
        line_id.alias("line_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        null_if_token("category_name").alias("category"),
        null_if_token("order_status").alias("order_status"),
        null_if_token("delivery_status").alias("delivery_status"),
        null_if_nan("late_delivery_risk").alias("late_risk"),
        null_if_nan("days_scheduled").alias("scheduled_days"),
        null_if_nan("sales").alias("sales"),
        parse_order_date(F.col("order_date").cast("string"), date_layouts).alias("order_ts"),
        *[F.col(c) for c in keep],
    )


def load_lines(spark: SparkSession, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read and bind the landed order lines in one step."""
    return bind_order_schema(read_order_lines(spark, path), keep=keep)


def dedupe_order_lines(raw: DataFrame) -> DataFrame:
    """One row per line id: repeated landings of a line are identical copies.

    Because copies are identical, a distinct over whole rows gives one row per
    id. It plans as a hash aggregate keyed on the row; large tables are dealt
    out by line id first, so no task holds more rows as the table grows.
    """
    return spread(raw, raw.count(), "line_id").distinct()


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """Each distinct non-null order-date text with the timestamp it reads as."""
    return (raw.select("order_date").where(F.col("order_date").isNotNull()).distinct()
            .select("order_date", parse_order_date("order_date").alias("order_ts")))


# Reference SQL (DuckDB) for tests: the bound lines as a CTE over a view named
# ``order_lines``. Dates are read with strptime behind whole-text layout checks,
# an implementation independent of the Spark one above.
def _sql_tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


BOUND_LINES_CTE = f"""
lines AS (
  SELECT line_id, order_id,
    CASE WHEN category_name IN ({_sql_tokens()}) THEN NULL ELSE category_name END AS category,
    CASE WHEN order_status IN ({_sql_tokens()}) THEN NULL ELSE order_status END AS order_status,
    CASE WHEN delivery_status IN ({_sql_tokens()}) THEN NULL ELSE delivery_status END AS delivery_status,
    CASE WHEN isnan(late_delivery_risk) THEN NULL ELSE late_delivery_risk END AS late_risk,
    CASE WHEN isnan(days_scheduled) THEN NULL ELSE days_scheduled END AS scheduled_days,
    CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
    coalesce(
      CASE WHEN regexp_full_match(order_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
           THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match(order_date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}')
           THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(order_date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}')
           THEN try_strptime(order_date, '%Y-%m-%d') END) AS order_ts,
    order_date, received_at, days_real, shipping_mode, product_name
  FROM order_lines
)"""

BIND_ORDER_SCHEMA_SQL = f"""WITH {BOUND_LINES_CTE}
SELECT line_id, order_id, category, order_status, delivery_status, late_risk,
       scheduled_days, sales, order_ts FROM lines"""

PARSE_ORDER_DATE_SQL = f"""WITH {BOUND_LINES_CTE}
SELECT DISTINCT order_date, order_ts FROM lines WHERE order_date IS NOT NULL"""

DEDUPE_ORDER_LINES_SQL = """SELECT DISTINCT ON (line_id) * FROM order_lines"""
