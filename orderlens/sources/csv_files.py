"""Order exports as CSV files in a folder.

Two readers:

* ``read_orders_csv_files`` / ``load_orders_csv_files`` read each file whole
  (Spark's ``binaryFile`` source) and parse it like an uploaded export: every
  file is bound by its own header, so files may order their columns
  differently, and a broken file is rejected whole. One file is one task, as
  for any CSV whose quoted fields may hold line breaks.
* ``read_orders_csv_table`` uses Spark's CSV reader for large files that share
  one header layout. Files are split across tasks (unless ``multi_line``),
  columns are found by header name, missing required columns are reported up
  front, and a non-numeric value in a numeric column stops the job with an
  error that names the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.config import CSV_HEADERS, REQUIRED_CSV_HEADERS
from orderlens.functions.columns import null_if_nan, null_if_token, parse_order_date
from orderlens.sources import uploads as up

LATIN_1 = "ISO-8859-1"
_ODD_ROW = "_odd_row"


def csv_files_as_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as upload rows: (file_id, file_name, uploaded_at, payload)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").alias("payload"),
    )


def read_orders_csv_files(spark: SparkSession, path: str, encoding: str = LATIN_1) -> DataFrame:
    """Raw text fields of every record of every file, by header name."""
    return up.read_orders_csv(csv_files_as_uploads(spark, path), encoding)


def rejected_csv_files(spark: SparkSession, path: str, encoding: str = LATIN_1) -> DataFrame:
    """Files that cannot be used, with the reason (see ``rejected_uploads``)."""
    return up.rejected_uploads(csv_files_as_uploads(spark, path), encoding)


def load_orders_csv_files(spark: SparkSession, path: str, encoding: str = LATIN_1) -> DataFrame:
    """Canonical order lines from the accepted files (line_id is Order Item Id)."""
    lines = up.load_order_uploads(csv_files_as_uploads(spark, path), encoding=encoding)
    return lines.drop("file_id", "row_number")


def _number(header: str, value: Column) -> Column:
    cleaned = null_if_token(value)
    bad = cleaned.isNotNull() & (cleaned.try_cast("double").isNull() | cleaned.rlike(up.NUMBER_SUFFIX))
    message = F.concat(F.lit(f"non-numeric value in column '{header}': "), cleaned)
    return F.when(bad, F.raise_error(message)).otherwise(null_if_nan(cleaned.try_cast("double")))


def read_orders_csv_table(spark: SparkSession, path: str, encoding: str = LATIN_1,
                          multi_line: bool = False) -> DataFrame:
    """Canonical order lines from CSV files that share one header layout.

    Every column is read as text (no inference); tokens become null and dates
    are parsed as for landed lines.
    """
    def reader():
        return (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
                .option("multiLine", multi_line).option("mode", "PERMISSIVE"))

    headers = reader().option("inferSchema", False).csv(path).columns
    missing = [h for h in REQUIRED_CSV_HEADERS if h not in headers]
    if missing:
        raise ValueError(f"CSV files lack required columns: {', '.join(missing)}")
    # The reader compares every file's header with the schema, and keeps the text
    # of each row whose number of fields differs from it.
    schema = StructType([StructField(h, StringType()) for h in headers]
                        + [StructField(_ODD_ROW, StringType())])
    raw = (reader().option("enforceSchema", False).option("columnNameOfCorruptRecord", _ODD_ROW)
           .schema(schema).csv(path))
    beyond = F.expr(f"exists(filter({up.fields_sql(_ODD_ROW)}, (f, place) -> place >= {len(headers)}), f -> f != '')")
    raw = raw.where(F.when(F.coalesce(beyond, F.lit(False)),
                           F.raise_error(F.lit("a row has a non-empty field beyond the header")))
                    .otherwise(F.lit(True)))

    def field(name: str) -> Column:
        header = CSV_HEADERS[name]
        return F.col(f"`{header}`") if header in headers else F.lit(None).cast("string")

    def number(name: str) -> Column:
        return _number(CSV_HEADERS[name], field(name))

    line_id = number("line_id") if CSV_HEADERS["line_id"] in headers else F.lit(None)
    return raw.select(
        line_id.cast("bigint").alias("line_id"),
        number("order_id").cast("bigint").alias("order_id"),
        null_if_token(field("category_name")).alias("category"),
        null_if_token(field("order_status")).alias("order_status"),
        null_if_token(field("delivery_status")).alias("delivery_status"),
        number("late_delivery_risk").alias("late_risk"),
        number("days_scheduled").alias("scheduled_days"),
        number("sales").alias("sales"),
        parse_order_date(field("order_date")).alias("order_ts"),
    )
