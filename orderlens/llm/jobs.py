"""Ready-to-run jobs over a folder of corpus tables, each giving its whole result.

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``pages.parquet`` (page_id, url, html),
``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (collocations, decontamination, line_dedup, mixing, near_dups, quality_rules,
                           tokens, top_k, toxicity, urls, whitening)
from orderlens.llm.tables import read_table

SITE_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share and without copied passages."""
    return line_dedup.remove_shared_lines(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the keys, marked ``held_out``, is never learned from."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity.fit(docs, labels, ~held_out).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def encode_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    path = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = tokens.encode_documents(read_table(spark, tables_dir, "documents"), path)
    ids = F.col("ids")
    return encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
                          .alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k.top_k(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dups.near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return (ledger.withColumn("base_failed", ~quality_rules.kept("base"))
            .withColumn("kept", quality_rules.kept()))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    path = tokens.vocabulary_path("byte_bpe_50k.json")
    return tokens.count_documents(read_table(spark, tables_dir, "documents"), path)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability in a mix with toned-down large sources, and the draw."""
    return mixing.mix_documents(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of a benchmark item, and of how many items."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    hit = decontamination.hit_words(F.col("spans"))
    return decontamination.find_benchmark(docs, items).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight principal components, scaled to variance 1."""
    whitened = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
