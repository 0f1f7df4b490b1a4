"""Phrases of two and more words against plain counting."""

import random
import re
from collections import Counter

import pytest

from orderlens.llm import collocations

DOCS = "doc_id bigint, text string, lang string, phrase int, times string"  # clashing names must not matter


def plain_phrases(rows, longest, min_count, best):
    """All results by counting every phrase of every text."""
    counts, result = {}, []
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            found = counts.setdefault(lang or "und", Counter())
            found.update(tuple(words[n:n + size]) for size in range(1, longest + 1)
                         for n in range(len(words) - size + 1))
    for lang, found in counts.items():
        total = sum(times for phrase, times in found.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        kept = []
        for phrase, a in candidates.items():
            score, _, left, right = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                         found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            if not any(len(other) > len(phrase) and 2 * times >= a
                       and any(other[n:n + len(phrase)] == phrase for n in range(len(other)))
                       for other, times in candidates.items()):
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, phrase.decode(), -a, left, right, total, -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1)]
    return sorted(result)


@pytest.mark.parametrize("longest, chunk_words", [(3, 3), (3, 64), (4, 5)])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest, chunk_words):
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 2000)
    draw = random.Random(3)
    signs = [" "] * 12 + ["\t", ", ", ".", "\r\n", " - ", "  "]
    rows = [("".join(draw.choice("aabbcdeÉé") + draw.choice(["", "X", "x"]) + draw.choice(signs)
                     for _ in range(draw.randint(0, 90))), draw.choice(["en", "fr", None])) for _ in range(60)]
    rows += [(None, "en"), ("", "en"), ("...", "de"), ("one", "es"), ("a a " * 500, "en"), rows[0], rows[0], rows[1]]
    docs = spark.createDataFrame([(n, *row, 1, "") for n, row in enumerate(rows)], DOCS)
    found = collocations.collocations(docs, longest, 5, 40, chunk_words=chunk_words).collect()
    assert sorted(tuple(row) for row in found) == plain_phrases(rows, longest, 5, 40)


def test_copied_passages_share_their_chunks():
    words = [str(random.Random(1).random())] + [f"w{n % 701}" for n in range(3000)]
    passage = " ".join(words)
    one, other = (set(collocations.chunks(f"{start} {passage}".encode(), 2, 64, collocations._Marks()))
                  for start in ("some other start", "and another"))
    assert len(one & other) >= len(one) - 1 > 5


def test_scores_of_huge_counts_are_exact(spark):
    a, left, right = 3_000_000_019, 5_000_000_029, 7_000_000_001
    candidates = spark.createDataFrame([("en", "x y", 2, a)], "lang string, phrase string, size int, a bigint")
    counts = spark.createDataFrame([("en", "x", left), ("en", "y", right)], "lang string, phrase string, times bigint")
    assert collocations._score(candidates, counts).first().score == 1_000_000 * a * a // (left * right)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).collect() == []
