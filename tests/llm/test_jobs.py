"""The jobs' digests and flags on a small folder of tables."""

import hashlib
import os
import zlib

import pytest
import tiktoken
import tokenizers

from orderlens.llm import bpe, jobs, tokens

# Made-up texts.
TEXTS = [None, "", "The quick brown fox, 12345!", "Été à la plage 🙂\r\n\n  don't", "many words " * 700]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(n, text, "en", "s", 0) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([("a", "quick brown fox"), ("b", "many words " * 5)], "item_id string, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(n, 0, n % 2) for n in range(4)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests_equal_the_library(spark, folder):
    ranks = bpe.read_tiktoken(tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")).ids
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in jobs.encode_texts(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))


def test_token_limit(spark, folder):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in jobs.count_tokens(spark, folder).collect():
        count = len(library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (count, count > 1024)


def test_benchmark_digest(spark, folder):
    found = {r.doc_id: tuple(r)[1:] for r in jobs.find_benchmark_passages(spark, folder).collect()}
    assert found[2] == (5, 3, 1, sha(b"a"), True) and found[4] == (1400, 1400, 1, sha(b"b"), True)
    assert found[0] == found[1] == (0, 0, 0, sha(b""), False)


def test_held_out_keys(spark, folder):
    for row in jobs.score_toxicity(spark, folder).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
