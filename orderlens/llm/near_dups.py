"""Groups of near-duplicate texts by ProbMinHash, banding and exact verification.

A text is a weighted set: its word shingles with the number of times each
occurs. Two texts are linked if the probability Jaccard similarity of their
sets, which ignores text length as such and is the plain Jaccard similarity
where no shingle repeats, reaches a threshold. Groups are the connected
components of these links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.tables import written

WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 7  # texts 0.8 alike share a band with probability 0.996, texts 0.5 alike with 0.17
PARITIES = 1024  # bits of a text's outline; texts of up to some thousand words are told apart

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = ((np.uint64(30), np.uint64(0xBF58476D1CE4E5B9)),
        (np.uint64(27), np.uint64(0x94D049BB133111EB)))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    for shift, factor in _MIX:
        numbers = (numbers ^ (numbers >> shift)) * factor
    return numbers ^ (numbers >> np.uint64(31))


def shingles(words: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a text as sorted hashes, and how often each occurs.

    A text with fewer words than a shingle is one shingle.
    """
    words = words.astype(np.int64).view(np.uint64)
    size = min(size, len(words))
    count = len(words) - size + 1
    hashes = np.zeros(count, np.uint64)
    for at in range(size):
        hashes = _mixed(hashes * _GOLDEN + words[at:at + count])
    return np.unique(hashes, return_counts=True)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS
              ) -> np.ndarray:
    """ProbMinHash: for each register the element that reaches it first.

    Every element sends arrivals to random registers, as a Poisson process
    whose rate is its weight. Two sets agree in a register with a probability
    equal to their probability Jaccard similarity. An element stops once its
    next arrival is later than the first arrivals of all registers.
    """
    first = np.full(registers, np.inf)
    owner = np.zeros(registers, np.uint64)
    clock = np.zeros(len(elements))
    sent = 0
    while len(elements):
        block = max(1, 2 * registers // len(elements))
        steps = np.arange(sent + 1, sent + block + 1, dtype=np.uint64) * _GOLDEN
        draws = _mixed(elements[:, None] + steps)
        gaps = -np.log(((draws >> np.uint64(12)) + 0.5) * 2.0 ** -52)
        times = clock[:, None] + np.cumsum(gaps / weights[:, None], axis=1)
        places = (_mixed(draws ^ _GOLDEN) % np.uint64(registers)).astype(np.intp)
        np.minimum.at(first, places.ravel(), times.ravel())
        rows, columns = np.nonzero(times == first[places])
        owner[places[rows, columns]] = elements[rows]
        clock, sent = times[:, -1], sent + block
        going = clock < first.max()
        elements, weights, clock = elements[going], weights[going], clock[going]
    return owner


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two texts given as arrays of word hashes."""
    (left, times_left), (right, times_right) = shingles(a), shingles(b)
    every = np.union1d(left, right)
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, left)] = times_left
    y[np.searchsorted(every, right)] = times_right
    # For each common shingle i, the sum over all j of max(x_j / x_i, y_j / y_i):
    # the first term is the larger one where x_j / y_j exceeds x_i / y_i.
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    upto = np.searchsorted(ratio, ratio, side="right")
    below = np.concatenate(([0.0], np.cumsum(y)))[upto]
    above = x.sum() - np.concatenate(([0.0], np.cumsum(x)))[upto]
    both = (x > 0) & (y > 0)
    return float((1 / (above[both] / x[both] + below[both] / y[both])).sum())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    """One number per band of the signature; null for a text without words."""
    salts = np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN
    result = []
    for text in texts:
        words = text.values.to_numpy() if text.is_valid else ()
        if not len(words):
            result.append(None)
            continue
        rows = signature(*shingles(words)).reshape(BANDS, ROWS)
        numbers = salts
        for column in rows.T:
            numbers = _mixed(numbers * _GOLDEN + column)
        result.append(numbers.view(np.int64))
    return pa.array(result, pa.list_(pa.int64()))


@F.arrow_udf(T.DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([probability_jaccard(a.values.to_numpy(), b.values.to_numpy())
                     for a, b in zip(left, right)], pa.float64())


def outline(words: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Parity bits of a text's shingles, and how many different and how many in all it has.

    Every different shingle flips one bit. Two outlines therefore differ in at
    most as many bits as there are shingles that only one of the texts holds.
    """
    found, times = shingles(words)
    places = (_mixed(found ^ _GOLDEN) % np.uint64(PARITIES)).astype(np.intp)
    odd = np.bincount(places, minlength=PARITIES) % 2 == 1
    return np.packbits(odd).view(np.int64), len(found), int(times.sum())


@F.arrow_udf(T.StructType([T.StructField("bits", T.ArrayType(T.LongType())),
                           T.StructField("kinds", T.LongType()), T.StructField("total", T.LongType())]))
def _outlines(texts: pa.Array) -> pa.Array:
    found = [outline(text.values.to_numpy()) for text in texts]
    bits, kinds, totals = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(bits, pa.list_(pa.int64())), pa.array(kinds, pa.int64()),
                                       pa.array(totals, pa.int64())], ["bits", "kinds", "total"])


def _plain(text: Column) -> Column:
    """The words of a text in lower case with single spaces; other signs only part words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _node(plain: Column) -> Column:
    """A 128-bit name shared by all texts with the same words; null if there are none."""
    return F.when(plain != "", F.unhex(F.md5(plain)))


def _word_hashes(plain: Column) -> Column:
    return F.transform(F.split(plain, " "), lambda word: F.hash(word))


def _texts(nodes: DataFrame, docs: DataFrame, first: DataFrame) -> DataFrame:
    """The word hashes of the texts in ``nodes``.

    ``first`` names one document for each text, so that only one copy travels.
    """
    needed = nodes.join(first, "node")
    plain = docs.select("doc", _plain(F.col("text")).alias("plain"))
    texts = plain.select("doc", _node(F.col("plain")).alias("node"), "plain")
    chosen = (texts.join(needed.withColumnRenamed("doc", "first"),
                         texts["doc"].eqNullSafe(F.col("first"))
                         & (texts["node"] == needed["node"]))
              .select(texts["node"].alias("node"), _word_hashes(F.col("plain")).alias("words"))
              .dropDuplicates(["node"]))
    return written(chosen, "compared-texts")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts that are as similar as links need."""
    both = (pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .select("a", "b", _similarity("left", "right").alias("similarity")))
    return both.filter(F.col("similarity") >= SIMILARITY).select("a", "b")


def _may_link(one: Column, other: Column) -> Column:
    """Whether two texts can be similar enough, given their outlines.

    If shares u and v of the texts' shingles are in only one of them, the similarity
    is at most 1 / (1 / (1 - u) + 1 / (1 - v) - 1), and exactly that if no shingle repeats.
    """
    apart = sum((F.bit_count(F.get(one["bits"], F.lit(n)).bitwiseXOR(F.get(other["bits"], F.lit(n))))
                 for n in range(PARITIES // 64)), F.lit(0))

    def inverse_common(text, rest):
        alone = F.greatest((apart + text["kinds"] - rest["kinds"]) / 2, F.lit(0.0))
        return text["total"] / F.greatest(text["total"] - alone, F.lit(0.5))
    return inverse_common(one, other) + inverse_common(other, one) - 1 <= 1 / SIMILARITY + 1e-9


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``edges`` (a, b); equal labels are connected.

    In each round every node joins its smallest neighbour if that is smaller
    than itself, and the edges then connect what the nodes have become. The
    rounds end when no edge is left, after a number that grows with the
    logarithm of the longest chain.
    """
    edges = written(edges.filter("a != b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("label", F.col("node"))
    while not edges.isEmpty():
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = written(sides.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("old"), F.least("a", "b").alias("new")),
                         "merged-nodes")
        labels = written(labels.join(target, labels["label"] == target["old"], "left")
                         .select("node", F.coalesce("new", "label").alias("label")), "labels")
        edges = written(edges.join(target.toDF("a", "x"), "a").join(target.toDF("b", "y"), "b")
                        .filter("x != y")
                        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                        .distinct(), "edges")
    return labels


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Each text with one leader per bucket: the member that shares most buckets with others.

    The original of many edited copies is closer to each of them than they are
    to each other, so it shares more buckets and leads.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    known = (members.join(sizes, "band").groupBy("node").agg(F.sum("size").alias("known")))
    leaders = (members.join(known, "node").groupBy("band")
               .agg(F.max(F.struct("known", "node")).alias("leader"))
               .select("band", F.col("leader.node").alias("leader")))
    return (members.join(leaders, "band").filter("node != leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
            .distinct())


def _open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets whose texts are not all connected, with their component.

    ``main`` is the component with most members in the bucket.
    """
    named = (members.join(labels, "node", "left")
             .select("band", "node", F.coalesce("label", "node").alias("label")))
    mixed = (named.groupBy("band", "label").agg(F.count("*").alias("n"))
             .groupBy("band").agg(F.max(F.struct("n", "label"))["label"].alias("main"),
                                  F.count("*").alias("parts"))
             .filter("parts > 1").select("band", "main"))
    return written(named.join(mixed, "band"), "open-buckets")


def _open_pairs(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that share a bucket, are not connected and can still be similar enough.

    Members of a bucket's main component only meet those outside it, so a large
    group costs nothing among itself. A pair comes only from the first of the
    buckets that both texts are in.
    """
    bands = rows.groupBy("node").agg(F.collect_set("band").alias("bands"))
    outlines = written(texts.select("node", _outlines("words").alias("outline")), "outlines")
    sides = (rows.join(outlines.join(bands, "node"), "node")
             .select("band", "node", "label", "outline", "bands", "main"))
    left = sides.filter("label != main").drop("main").toDF("band", "a", "x", "u", "p")
    right = sides.toDF("band", "b", "y", "v", "q", "main")
    once = F.array_min(F.array_intersect("p", "q")) == left["band"]
    return (left.join(right, (left["band"] == right["band"]) & (F.col("x") != F.col("y"))
                      & ((F.col("y") == F.col("main")) | (F.col("a") < F.col("b")))
                      & _may_link(F.col("u"), F.col("v")) & once)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key, ``class_id`` and ``class_size``.

    ``class_id`` is the smallest key of the group. Texts with the same words
    are one text from the start. The others are compared where they share a
    band: first with one leader per bucket, then every pair that is still not
    connected and whose outlines leave room for a link. So no link is lost, and
    large groups cost one comparison per text and bucket. Null texts and texts without words are alone in their
    class. Repeated rows share a class; other columns are left out.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    plain = docs.select("doc", _plain(F.col("text")).alias("plain"))
    marks = written(plain.select("doc", _node(F.col("plain")).alias("node"),
                                 _bands(F.when(F.col("plain") != "", _word_hashes(F.col("plain"))))
                                 .alias("bands")), "text-bands")
    texts = marks.filter("node is not null")
    first = written(texts.groupBy("node").agg(F.min("doc").alias("doc")), "first-copies")
    bands = (texts.dropDuplicates(["node"])
             .select("node", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = written(bands.join(shared, "band").select("band", "node"), "shared-bands")

    leader_pairs = written(_leader_pairs(members), "leader-pairs")
    compared = leader_pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = written(_linked(leader_pairs, _texts(compared, docs, first)), "links")
    rows = _open_members(members, components(links))
    if not rows.isEmpty():
        held = _texts(rows.select("node").distinct(), docs, first)
        pairs = _open_pairs(rows, held).join(leader_pairs, ["a", "b"], "left_anti")
        links = links.unionByName(_linked(written(pairs, "open-pairs"), held))
    labels = components(links)

    named = first.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    copies = texts.groupBy("node").agg(F.count("*").alias("copies"))
    groups = (named.join(copies, "node").groupBy("label")
              .agg(F.min("doc").alias("class_id"), F.sum("copies").alias("class_size")))
    classes = written(named.join(groups, "label").select("node", "class_id", "class_size"),
                      "text-classes")
    return (marks.select("doc", "node").join(classes, "node", "left")
            .select(F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size")))
