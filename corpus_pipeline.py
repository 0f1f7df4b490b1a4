"""From raw documents to training text: filter, de-duplicate, mix and tokenise.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is
written as Parquet, and the next stage reads it as its ``docs``. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import line_dedup, mixing, near_dups, quality_rules, tokens
from orderlens.llm.tables import bounded_batches, read_table, written

# Stages share their Python workers, which hold on to what the largest batch needed.
BATCH_BYTES = 4 << 20


def _chosen(docs: DataFrame, judge: Callable[..., DataFrame], keep: Column) -> DataFrame:
    """The rows of ``docs`` that ``judge`` says to keep, as ``row`` with their ``mark``.

    The mark is id and text, as ids may be null or stand for several texts. Null
    ids come last in its order.
    """
    mark = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                    F.xxhash64("text").alias("version")).alias("mark")
    verdicts = judge(docs.select(mark, *(name for name in docs.columns if name != "mark")), key="mark")
    kept = verdicts.filter(keep).select(F.col("mark").alias("kept")).distinct()
    rows = docs.select(mark, F.struct("*").alias("row"))
    return rows.join(kept, rows["mark"].eqNullSafe(kept["kept"]), "left_semi")


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule.

    Null and empty texts fail. Repeated rows share their fate, and every column stays as it is.
    """
    bounded_batches(spark, BATCH_BYTES)
    measured = quality_rules.with_ledger(docs.select(F.struct("*").alias("row"), "text"))
    return measured.filter(quality_rules.kept()).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without shared lines; only those without a word of their own go.

    ``n_chars`` follows the text; all other columns stay as they are.
    """
    cleaned = line_dedup.with_cleaned(docs).filter(F.col("cleaned").rlike(r"\S"))
    changed = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return cleaned.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Different texts under one id, or without an id, are documents of their own.
    """
    bounded_batches(spark, BATCH_BYTES)
    first = F.col("mark").eqNullSafe(F.col("class_id"))
    return _chosen(docs, near_dups.near_duplicates, first).dropDuplicates(["mark"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that no single source dominates.

    A null source or language is a group of its own. Repeated rows share their fate, and
    every column stays as it is.
    """
    return _chosen(docs, mixing.mix_documents, F.col("chosen")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again.

    Null texts count as empty and have no ids. Repeated rows give repeated results; columns
    other than id, language and source are left out.
    """
    bounded_batches(spark, BATCH_BYTES)
    path = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "lang", "source", "text",
                          F.inline(F.array(tokens.token_round_trip(F.col("text"), path))))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
