"""Finding passages of benchmark items in documents, with an FM-index per shard of text.

A phrase is a window of so many consecutive words of an item; an item with fewer
words is one phrase. Each task turns a bounded batch of documents into an index
(see ``fm_index``), searches all phrases in it and merges where they occur into
spans. Documents are never shuffled for this; what travels are the phrases.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.fm_index import FMIndex
from orderlens.llm.tables import written

WINDOW = 10
SHARD_WORDS = 1 << 20
BENCHMARK_BYTES = 32 << 20  # of item texts whose phrases are held and sent to the tasks at once

# Upper-case ASCII letters become lower case, other signs below 128 than letters and digits part words.
_LETTERS = b"".join(bytes([byte]).lower() if byte >= 128 or bytes([byte]).isalnum() else b" " for byte in range(256))
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

SPANS = T.ArrayType(T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
                      T.StructField("items", T.ArrayType(T.StringType()))])
_ARROW_SPAN = pa.struct([("begin", pa.int32()), ("end", pa.int32())])


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class Phrases:
    """The different phrases of some items as rows of word codes, by length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.codes: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items if name is not None})
        numbers = {name: number for number, name in enumerate(self.names)}
        holders: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for name, text in items:
            words = [self.codes.setdefault(word, len(self.codes) + 1)
                     for word in split_words((text or "").encode())]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                holder = holders.setdefault(size, {}).setdefault(tuple(words[at:at + size]), set())
                if name is not None:
                    holder.add(numbers[name])
        self.tables = {size: np.array(list(found), np.int64) for size, found in holders.items()}
        sets = [sorted(holder) for found in holders.values() for holder in found.values()]
        self.item_ends = np.cumsum([0, *map(len, sets)])
        self.items = np.array([item for holder in sets for item in holder], np.int64)

    def find(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Word count, spans of word places and numbers of the items for each text."""
        ends, parts = [0], []
        for text in texts:
            words = split_words(text or b"")
            parts.append(np.fromiter(map(self.codes.get, words, repeat(0)), np.int32, len(words)))
            parts.append(np.zeros(1, np.int32))  # no phrase reaches into the next text
            ends.append(ends[-1] + len(words) + 1)
        starts, codes = np.array(ends), np.concatenate(parts)
        covered, pairs = np.zeros(len(codes) + 1, np.int64), []
        for begins, size, phrases in self._occurrences(codes):
            covered += np.bincount(begins, minlength=len(covered))
            covered -= np.bincount(begins + size, minlength=len(covered))
            texts_hit = np.searchsorted(starts, begins, side="right") - 1
            pairs.append(np.unique(np.stack([texts_hit, phrases]), axis=1))
        edges = np.flatnonzero(np.diff(np.append(0, np.cumsum(covered) > 0)))
        spans = edges.reshape(-1, 2)
        bounds = np.searchsorted(spans[:, 0], starts)
        hit, phrases = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
        times = self.item_ends[phrases + 1] - self.item_ends[phrases]
        places = np.repeat(self.item_ends[phrases] - np.cumsum(times) + times, times) + np.arange(times.sum())
        hit, items = np.unique(np.stack([np.repeat(hit, times), self.items[places]]), axis=1)
        cuts = np.searchsorted(hit, np.arange(len(texts) + 1))
        return (np.diff(starts) - 1,
                [spans[a:b] - start for a, b, start in zip(bounds, bounds[1:], starts)],
                [items[a:b] for a, b in zip(cuts, cuts[1:])])

    def _occurrences(self, codes: np.ndarray):
        """Place in ``codes``, length and number of every phrase found, a shard and a length at a time.

        Runs of known words that are shorter than any phrase are left out of the index.
        """
        if not self.tables:
            return
        edges = np.flatnonzero(np.diff(np.concatenate([[0], codes > 0, [0]]))).reshape(-1, 2)
        runs = edges[edges[:, 1] - edges[:, 0] >= min(self.tables)]
        kept = np.zeros(len(codes) + 1, np.int64)
        kept[runs[:, 0]] += 1
        kept[runs[:, 1] + 1] -= 1  # the 0 after the run stays
        places = np.flatnonzero(np.cumsum(kept[:-1]))
        for begin in range(0, len(places), SHARD_WORDS):
            shard = places[begin:begin + SHARD_WORDS + max(self.tables) - 1]
            index, first = FMIndex(codes[shard], len(self.codes)), 0
            for size, table in self.tables.items():
                phrases, positions = index.search(table)
                yield shard[positions], size, phrases + first
                first += len(table)


def _search(text: Column, phrases) -> Column:
    """``n_words``, ``spans`` and ``items`` of each text for the broadcast ``phrases``."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        known = phrases.value
        counts, spans, items = known.find(texts.cast(pa.binary()).to_pylist())
        cuts = [np.cumsum([0, *map(len, lists)]).astype(np.int32) for lists in (spans, items)]
        flat = np.concatenate([np.zeros((0, 2), np.int32), *spans]).astype(np.int32)
        places = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], fields=list(_ARROW_SPAN))
        names = pa.array(known.names, pa.string()).take(pa.array(np.concatenate([np.zeros(0, np.int64), *items])))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts[0]), places),
             pa.ListArray.from_arrays(pa.array(cuts[1]), names)], ["n_words", "spans", "items"])

    return search(text)


def _joined(spans: Column) -> Column:
    """Spans in order, those that touch or overlap as one."""
    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["begin"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def hit_words(spans: Column) -> Column:
    """The number of words in a text's spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id",
                   text: str = "text", item: str = "item_id", batch_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """One row per input row: its key, ``n_words``, ``spans`` and ``items``.

    Words are runs of ASCII letters, digits and any signs from 128 on, compared without
    regard to ASCII case. ``spans`` holds the places (``begin``, and ``end`` after the
    last) of all words inside an occurrence of a phrase, merged where they touch;
    ``items`` the keys of the items with an occurring phrase, as text and in order.

    Null and empty texts have no words. Items without words have no phrases. Repeated
    items count once; the phrases of an item without a key give spans but no item.
    Repeated rows give repeated results; other columns are left out.

    Benchmarks of more than ``batch_bytes`` are searched in parts, one after the other,
    and the parts' finds are put together by the digest of the text.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).distinct()
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // batch_bytes)
    sc = docs.sparkSession.sparkContext

    def found_in(part: int) -> Column:
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        return _search(F.col("text"), sc.broadcast(Phrases([tuple(row) for row in rows], window)))

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if parts == 1:
        return texts.select("key", found_in(0).alias("found")).select(F.col("key").alias(key), "found.*")
    digest = F.unhex(F.md5("text"))
    finds = [written(texts.select(digest.alias("digest"), found_in(part).alias("found"))
                     .select("digest", "found.spans", "found.items").filter(F.size("spans") > 0).distinct(),
                     "benchmark-finds") for part in range(parts)]
    every = finds[0]
    for more in finds[1:]:
        every = every.unionByName(more)
    every = every.groupBy("digest").agg(_joined(F.flatten(F.collect_list("spans"))).alias("spans"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
                                        .alias("items"))
    counts = texts.select("key", digest.alias("text_digest"),
                          F.coalesce(F.regexp_count("text", F.lit(_WORD.pattern.replace(r"\U0010FFFF", r"\x{10FFFF}"))),
                                     F.lit(0)).cast("long").alias("n_words"))
    return (counts.join(every, counts["text_digest"] == every["digest"], "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and what stands between them."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([_cut(one.as_py(), gone.as_py()) for one, gone in zip(texts, lists)], pa.string())

    return cut(text, spans)


def _cut(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    words, parts, done = [match.span() for match in _WORD.finditer(text)], [], 0
    for span in spans:
        parts.append(text[done:words[span["begin"]][0]])
        done = words[span["end"] - 1][1]
    return "".join([*parts, text[done:]])
