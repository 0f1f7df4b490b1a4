"""Phrases whose words occur together more often than their parts suggest.

Texts are cut by their own content (prefix-free parsing): a chunk ends where the last
words have a hash of a certain kind, and the next one starts with the same words. Copied
passages thus give the same chunks wherever they stand. The different chunks form a
dictionary, and phrases are counted in each of them once, weighted by how often it
occurs. Neighbouring chunks overlap by one word less than the longest phrase, so every
phrase lies whole in the chunk in which it starts, and counts there only.

Longer phrases are counted only where both phrases of one word less are frequent. A
bitmap of fixed size tells the tasks which may be; those it lets pass in vain are dropped
after exact counting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import written

LONGEST = 3
MIN_COUNT = 10
INSIDE_PERCENT = 50
BEST = 2000
CHUNK_WORDS = 64  # on average
UNKNOWN = "und"
COUNTED_BYTES = 12 << 20  # of chunks, whose phrases a task counts at once
FILTER_BITS = 26  # the bitmap has 2 ** FILTER_BITS bits
BREAK = b"\xff"  # stands between pieces of a text; no text holds it

_SIGNS = bytearray(bytes(range(256)).lower())
for _sign in b".,;:!?\n\x0b\x0c\r":
    _SIGNS[_sign] = BREAK[0]
_SIGNS[ord("\t")] = ord(" ")
_SIGNS = bytes(_SIGNS)


class _Marks(dict):
    """A number from 0 to 2 ** 32 - 1 for each word, worked out once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = mark = crc32(word)
        return mark


def chunks(text: bytes, overlap: int, mean_words: int, marks: dict[bytes, int]) -> Iterator[bytes]:
    """The chunks of a text: words and breaks with single spaces between them.

    The text ends with breaks enough to make up the last overlap.
    """
    words = text.translate(_SIGNS).replace(BREAK, b" \xff ").split()
    if not words:
        return
    words += [BREAK] * overlap
    hashes = np.fromiter(map(marks.__getitem__, words), np.uint64, len(words))
    count = len(words) - overlap
    window = np.zeros(count, np.uint64)
    for at in range(overlap):
        window = (window ^ hashes[at:at + count]) * np.uint64(0x9E3779B97F4A7C15)
    window >>= np.uint64(32)
    starts = np.flatnonzero(window % np.uint64(mean_words) == 0)
    starts = [0, *starts[starts > 0], count]
    for begin, end in zip(starts, starts[1:]):
        yield b" ".join(words[begin:end + overlap])


def chunk_dictionary(docs: DataFrame, longest: int = LONGEST, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The different chunks of each language with their frequency."""
    schema = pa.schema([("lang", pa.string()), ("chunk", pa.binary()), ("times", pa.int64())])

    def parse(batches):
        for batch in batches:
            found, marks = Counter(), _Marks()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                found.update((lang, chunk) for chunk in chunks(text or b"", longest - 1, chunk_words, marks))
            langs, parts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary()),
                                              pa.array(found.values(), pa.int64())], schema=schema)

    return (docs.mapInArrow(parse, "lang string, chunk binary, times bigint")
            .groupBy("lang", "chunk").agg(F.sum("times").alias("times")))


def _place(hashes: Iterable, start, bits: int = FILTER_BITS):
    """Place of a phrase in the bitmap, from the hashes of its words."""
    return reduce(lambda place, word: (place * 31 + word) % (1 << bits), hashes, start)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap of some phrases. It alone reaches the driver, however many phrases there are."""
    hashes = F.transform(F.split("phrase", " "), lambda word: F.crc32(word))
    place = F.aggregate(hashes, F.lit(0).cast("long"), lambda place, word: _place([word], place))
    parts = (phrases.select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow())
    words = np.zeros(1 << FILTER_BITS - 6, np.int64)
    words[parts["word"].to_numpy()] = parts["bits"].to_numpy()
    return words.view(np.uint64)


class _Numbers(dict):
    """Numbers for the words of one language; all languages share the list of words."""

    def __init__(self, lang: str, words: list[bytes], langs: list[str]):
        super().__init__()
        self.lang, self.words, self.langs = lang, words, langs

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.langs.append(self.lang)
        return number


class _Chunks:
    """Chunks as one sequence of word numbers, with how often each word's chunk occurs."""

    def __init__(self, rows: list[tuple[str, bytes, int]], overlap: int):
        self.words, self.langs, numbers, parts = [], [], {}, []
        for lang, chunk, _ in rows:
            own = numbers.get(lang)
            if own is None:
                own = numbers[lang] = _Numbers(lang, self.words, self.langs)
            split = chunk.split(b" ")
            parts.append(np.fromiter(map(own.__getitem__, split), np.int64, len(split)))
        lengths, self.codes = np.array([len(part) for part in parts]), np.concatenate(parts)
        self.times = np.repeat(np.array([times for _, _, times in rows]), lengths)
        # A phrase counts in the chunk in which it starts before the overlap.
        inside = np.ones(len(self.codes), bool)
        for back in range(1, overlap + 1):
            inside[np.cumsum(lengths) - back] = False
        self.starts = np.flatnonzero(inside)

    def count(self, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
        """Language, phrase, size and count of the phrases of ``size`` words."""
        words, codes, starts = self.words, self.codes, self.starts
        is_word = np.array([word != BREAK for word in words])
        for at in range(size):
            starts = starts[is_word[codes[starts + at]]]
        if frequent is not None:
            hashes = np.fromiter(map(crc32, words), np.int64, len(words))
            for first in (0, 1):
                place = _place((hashes[codes[starts + first + at]] for at in range(size - 1)), 0)
                starts = starts[frequent[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) == 1]
        keys = codes[starts]
        for at in range(1, size):
            if at > 1:  # numbers stay below the square of the number of words
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(words) + codes[starts + at]
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        groups = np.flatnonzero(np.diff(keys, prepend=-1))
        totals = np.add.reduceat(self.times[starts], groups) if len(groups) else groups
        firsts = codes[starts[groups][:, None] + np.arange(size)]
        texts = pa.array([word if word != BREAK else b"" for word in words], pa.binary()).cast(pa.string())
        columns = [texts.take(pa.array(column)) for column in firsts.T]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.langs, pa.string()).take(pa.array(firsts[:, 0])),
             pc.binary_join_element_wise(*columns, " "), pa.array(np.full(len(groups), size, np.int32)),
             pa.array(totals, pa.int64())], ["lang", "phrase", "size", "times"])


def phrase_counts(dictionary: DataFrame, sizes: Sequence[int], longest: int, frequent: DataFrame | None = None
                  ) -> DataFrame:
    """How often each phrase of so many words occurs, by language.

    With ``frequent``, the frequent phrases of one word less, those that can't be
    frequent themselves may be missing.
    """
    bits = None if frequent is None else dictionary.sparkSession.sparkContext.broadcast(_bitmap(frequent))

    def gathered(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                size += len(row[1])
                if size >= COUNTED_BYTES:
                    yield _Chunks(rows, longest - 1)
                    rows, size = [], 0
        if rows:
            yield _Chunks(rows, longest - 1)

    def count(batches):
        for chunks_read in gathered(batches):
            for size in sizes:
                yield chunks_read.count(size, bits and bits.value)

    counts = dictionary.select("lang", "chunk", "times").mapInArrow(
        count, "lang string, phrase string, size int, times bigint")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times"))


def _words(phrase: str, begin: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), begin, count), " ")


def _score(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with the count of both parts at their lowest-scoring cut, and that score."""
    cuts = (candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _words("phrase", 1, F.col("cut")).alias("left"),
                    _words("phrase", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right")))
    both = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(counts.toDF("lang", "right", "r"), ["lang", "right"]))
    # Decimals of 38 digits hold the products of counts up to 10 ** 16.
    a, l, r = (f"cast({name} as decimal(19, 0))" for name in "alr")
    score = F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")
    return (both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))


def _inner(candidates: DataFrame) -> DataFrame:
    """The phrases of two words or more inside longer candidates, with the highest count of these."""
    shorter = candidates.filter("size > 2").select(
        "*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("count"))
    return (shorter.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("count") + 1)).alias("begin"))
            .select("lang", _words("phrase", F.col("begin"), F.col("count")).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, best: int = BEST,
                 text: str = "text", lang: str = "lang", chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language by score.

    Words are parted by spaces and tabs and compared without regard to ASCII case; no
    phrase reaches over a line break or one of ``.,;:!?``. A phrase that occurs ``a`` times,
    ``min_count`` at least, is cut in two parts that occur ``l`` and ``r`` times; its score
    is a * a / (l * r) in millionths at the cut where that is lowest, the first of equals. A
    phrase goes if a longer one that holds it has at least half its count. ``n`` is the
    number of words in the language. Ranks go by score, then count, then phrase.

    Null and empty texts have no words. Texts without a language form the language
    ``und``. Repeated rows count as often as they occur; other columns are left out.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    dictionary = written(chunk_dictionary(docs, longest, chunk_words), "chunk-dictionary")
    enough = F.col("times") >= min_count
    short = phrase_counts(dictionary, (1, 2), longest)
    counts = written(short.filter((F.col("size") == 1) | enough), "phrase-counts")
    totals = counts.filter("size = 1").groupBy("lang").agg(F.sum("times").alias("n"))
    counts = counts.filter(enough)
    for size in range(3, longest + 1):
        longer = phrase_counts(dictionary, (size,), longest, counts.filter(F.col("size") == size - 1))
        counts = counts.unionByName(written(longer.filter(enough), "phrase-counts"))
    candidates = counts.filter("size > 1").withColumnRenamed("times", "a")
    counts = counts.drop("size")
    kept = (_score(candidates, counts).join(_inner(candidates), ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
