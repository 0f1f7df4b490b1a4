"""Spellings that split one product category into several."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.sources.orders import BOUND_LINES_CTE as _LINES


@F.arrow_udf(StringType())
def _plain_spelling(texts: pa.Array) -> pa.Array:
    # Sigma has two small forms, one for the end of a word.
    return pa.array([normalize("NFD", normalize("NFD", text).strip().lower().replace("ς", "σ"))
                     for text in texts.to_pylist()], pa.string())


def category_spellings(lines: DataFrame) -> DataFrame:
    """Every category text with its number of lines and the spelling it should be merged into.

    Texts that differ only in letter case, outer white space or the Unicode form
    of their characters are one category. Its standard is the text with most
    lines, on ties the first by code point. Lines are counted first, so Python
    sees each text once.
    """
    texts = (lines.where(F.col("category").isNotNull()).groupBy("category")
             .agg(F.count(F.lit(1)).alias("line_count")))
    same = Window.partitionBy("plain").orderBy(F.desc("line_count"), "category")
    return (texts.withColumn("plain", _plain_spelling("category"))
            .select("category", F.first("category").over(same).alias("standard_category"), "line_count"))


# Reference SQL (DuckDB) for tests, over a view named ``order_lines``.
CATEGORY_SPELLINGS_SQL = f"""WITH {_LINES}, c AS (
  SELECT category, count(*)::BIGINT AS line_count FROM lines WHERE category IS NOT NULL GROUP BY category)
SELECT category, first_value(category) OVER (
         PARTITION BY lower(trim(nfc_normalize(category))) ORDER BY line_count DESC, category)
         AS standard_category, line_count
FROM c"""
