"""Benchmark passages in documents, against plain searches."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import decontamination
from orderlens.llm.fm_index import FMIndex

DOCS = "doc_id bigint, text string, n_words string, spans int"  # clashing names must not matter
ITEMS = "item_id int, text string"


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(1)
    for _ in range(60):
        largest = int(draw.integers(1, 6))
        codes = draw.integers(0, largest + 1, draw.integers(0, 200))
        index = FMIndex(codes, largest)
        for size in (1, 2, 5):
            phrases = np.unique(draw.integers(1, largest + 1, (20, size)), axis=0)
            assert sorted(zip(*(part.tolist() for part in index.search(phrases)))) == [
                (number, at) for number, phrase in enumerate(phrases.tolist())
                for at in range(len(codes) - size + 1) if codes[at:at + size].tolist() == phrase]


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if c >= "\x80" or c.isalnum() else " " for c in lower).split(" ")


def plain_search(text, items, window):
    """(number of words, places hit, items) by comparing every place with every phrase."""
    words, hit, names = [w for w in plain_words(text) if w], set(), set()
    for name, item in items:
        parts = [w for w in plain_words(item) if w]
        size = min(window, len(parts))
        phrases = {tuple(parts[n:n + size]) for n in range(len(parts) - size + 1)} if size else set()
        for at in range(len(words) - size + 1 if size else 0):
            if tuple(words[at:at + size]) in phrases:
                hit.update(range(at, at + size))
                if name is not None:
                    names.add(str(name))
    return len(words), hit, sorted(names)


@pytest.mark.parametrize("batch_bytes", [1 << 20, 100])
def test_finds_equal_a_plain_search(spark, batch_bytes):
    draw = random.Random(2)

    def invented(count):
        return "".join(draw.choice(["a", "B", "b", "é", "7", "A"]) + draw.choice([" ", ", ", "\n", "-"])
                       for _ in range(count))

    items = [(n, invented(draw.randint(0, 14))) for n in range(30)]
    items += [(3, "only once here"), (3, "only once here"), (None, "a nameless item"), (50, None), (51, "?!")]
    texts = [None, "", "...", "x only ONCE here, x", "a nameless  item", "only once", *(invented(n) for n in range(60))]
    texts += [texts[-1], " ".join(texts[20:]) * 20]
    docs = spark.createDataFrame([(n, text, "x", 1) for n, text in enumerate(texts)], DOCS)
    found = decontamination.find_benchmark(docs, spark.createDataFrame(items, ITEMS), 4,
                                           batch_bytes=batch_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        count, hit, names = plain_search(texts[row.doc_id], items, 4)
        places = [place for span in row.spans for place in range(span.begin, span.end)]
        assert (row.n_words, places, row.items) == (count, sorted(hit), names)
        assert all(a.end < b.begin for a, b in zip(row.spans, row.spans[1:]))


def test_removed_spans_leave_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, THREE four! And é this."), (2, None), (3, "none")],
                                 "doc_id int, text string")
    items = spark.createDataFrame([("q", "one two three four")], "item_id string, text string")
    found = decontamination.find_benchmark(docs, items).join(docs, "doc_id")
    cleaned = found.select("doc_id", decontamination.without_spans(F.col("text"), F.col("spans")).alias("left"),
                           decontamination.hit_words(F.col("spans")).alias("hit"))
    assert {r.doc_id: (r.left, r.hit) for r in cleaned.collect()} == {
        1: ("Keep this. ! And é this.", 4), 2: (None, 0), 3: ("none", 0)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 0)], DOCS), spark.createDataFrame([], ITEMS)
    assert decontamination.find_benchmark(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in decontamination.find_benchmark(docs, items).collect()] == [(1, 2, [], [])]
