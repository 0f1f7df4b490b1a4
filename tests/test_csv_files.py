"""CSV export files in a folder: a write-and-read-back round trip leaves the KPIs unchanged."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.config import CSV_HEADERS
from orderlens.operators.kpis import category_kpis
from orderlens.sources import csv_files
from orderlens.sources.orders import load_lines

from .compare import _close, _norm
from .conftest import tables


def _write_export(raw, folder, order, encoding):
    cols = [F.col(name).cast("string").alias(CSV_HEADERS[name]) for name in order]
    (raw.select(*cols).repartition(3).write.option("header", True).option("encoding", encoding)
     .option("escape", '"').option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(folder))


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("reader", ["files", "table"])
def test_round_trip_keeps_kpis(spark, scratch_dir, reader):
    folder = tables("sf0.01")
    raw = spark.read.parquet(f"{folder}/order_lines.parquet")
    out = os.path.join(scratch_dir, "export")
    # UTF-8 keeps decomposed accents that Latin-1 cannot hold.
    _write_export(raw, out, list(CSV_HEADERS), "UTF-8")
    if reader == "files":
        lines = csv_files.load_orders_csv_files(spark, out, encoding="UTF-8")
    else:
        lines = csv_files.read_orders_csv_table(spark, out, encoding="UTF-8")
    expected = _rows(category_kpis(load_lines(spark, f"{folder}/order_lines.parquet")))
    got = _rows(category_kpis(lines))
    assert len(got) == len(expected)
    for a, e in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)


def test_files_may_order_columns_differently(spark, scratch_dir):
    folder = tables("sf0.001")
    raw = spark.read.parquet(f"{folder}/order_lines.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    _write_export(first, os.path.join(scratch_dir, "a"), list(CSV_HEADERS), "ISO-8859-1")
    _write_export(second, os.path.join(scratch_dir, "b"), list(reversed(CSV_HEADERS)), "ISO-8859-1")
    lines = csv_files.load_orders_csv_files(spark, f"{scratch_dir}/*")
    assert lines.count() == raw.count()
    assert lines.where("order_id IS NULL").count() == raw.where("order_id IS NULL").count()


def test_table_reader_names_bad_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    header = ",".join(CSV_HEADERS.values())
    # Made-up export with a non-numeric amount.
    with open(path, "w", encoding="latin-1") as f:
        f.write(header + "\n1,2,Books,COMPLETE,Late delivery,1,2,abc,1/1/2022 1:00\n")
    with pytest.raises(Exception, match="Sales"):
        csv_files.read_orders_csv_table(spark, path).collect()
    extra = os.path.join(scratch_dir, "extra.csv")
    with open(extra, "w", encoding="latin-1") as f:
        f.write(header + "\n1,2,Books,COMPLETE,Late delivery,1,2,3,1/1/2022 1:00,surprise\n")
    with pytest.raises(Exception, match="beyond the header"):
        csv_files.read_orders_csv_table(spark, extra).collect()
    missing = os.path.join(scratch_dir, "missing.csv")
    with open(missing, "w", encoding="latin-1") as f:
        f.write("Order Id,Category Name\n1,Books\n")
    with pytest.raises(ValueError, match="Sales"):
        csv_files.read_orders_csv_table(spark, missing)
