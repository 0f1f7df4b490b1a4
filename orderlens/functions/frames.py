"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], columns: list[str]) -> DataFrame:
    """Pass ``columns`` through a generator so later expressions read them, not their formulas.

    The optimizer substitutes a column's defining expression into filters and
    expressions that use it, so an expensive value (a parsed file, a parsed
    date) could be computed several times per row. A one-element explode is a
    plan node it does not see through, so the value is computed once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def small_table(spark: SparkSession, columns: dict[str, str], rows: list[tuple]) -> DataFrame:
    """A few given rows as a table with ``columns`` (name to type), made without a Python worker."""
    structs = [F.struct(*[F.lit(value).cast(kind).alias(name) for (name, kind), value in zip(columns.items(), row)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


# Rows that one task groups or sorts at once.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal out ``rows`` rows by ``keys`` to enough tasks that the memory of each stays the same.

    Grouping by these keys (and more) then starts after the shuffle, so tasks that
    read large files don't hold a table of all their rows. Small tables are left alone.
    """
    if rows <= ROWS_PER_TASK:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *keys)
