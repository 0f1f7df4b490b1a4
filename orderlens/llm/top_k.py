"""Exact search for the highest inner products with a bit-sliced index.

Vectors are quantised to whole numbers. A block of vectors is stored by bits:
for each component and each binary place, one bitmap over the rows. The scores
of all rows for a query are then sums of such bitmaps, computed with bitwise
arithmetic, and again lie in bitmaps, one for each place of the score. The best
rows are selected from the most significant place downward.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SCALE = 1024
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024

FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                      T.StructField("score", T.LongType())])


class BitSlices:
    """The bitmaps of a block of whole-number vectors."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        shifted = (values - values.min()).astype(np.uint64)
        width = max(1, int(shifted.max()).bit_length())
        padded = np.zeros((values.shape[1], -(-self.rows // 64) * 64), np.uint64)
        padded[:, :self.rows] = shifted.T
        places = [np.packbits((padded >> np.uint64(place) & np.uint64(1)).astype(np.uint8),
                              axis=1, bitorder="little").view(np.uint64) for place in range(width)]
        self.bits = np.stack(places)  # place, component, 64 rows each
        self.all = np.packbits(np.arange(padded.shape[1]) < self.rows,
                               bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of every row's inner product, least place first, up to a common constant.

        A negative factor counts the complement of its component instead.
        """
        flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))[None, :, None]
        signed, factors = self.bits ^ flip, np.abs(query)
        waiting: dict[int, list[np.ndarray]] = {}
        for digit in range(int(factors.max()).bit_length()):
            chosen = signed[:, (factors >> digit & 1) == 1]
            for place, bitmaps in enumerate(chosen):
                waiting.setdefault(place + digit, []).append(bitmaps)
        result, place = [], 0
        while waiting:
            total = np.concatenate(waiting.pop(place, [np.zeros((1, len(self.all)), np.uint64)]))
            carries = []
            while len(total) > 1:  # three bitmaps become a sum and a carry
                third = max(1, len(total) // 3)
                a, b = total[:third], total[third:2 * third]
                c = total[2 * third:3 * third] if len(total) > 2 else np.zeros_like(a)
                either = a ^ b
                carries.append(a & b | c & either)
                total = np.concatenate([either ^ c, total[3 * third:]])
            result.append(total[0] if len(total) else np.zeros_like(self.all))
            if carries:
                waiting.setdefault(place + 1, []).extend(carries)
            place += 1
        return result

    def best(self, query: np.ndarray, count: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that surely belong to the ``count`` best, and rows tied for what is left."""
        sure, tied = np.zeros_like(self.all), allowed
        for bitmap in reversed(self.scores(query)):
            higher = tied & bitmap
            found = int(np.bitwise_count(sure | higher).sum())
            if found > count:
                tied = higher
            else:
                sure, tied = sure | higher, tied & ~bitmap
                if found == count:
                    tied = np.zeros_like(tied)
                    break
        return self._numbers(sure), self._numbers(tied)

    def _numbers(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 count: int) -> list[tuple[int, int, int]]:
    """(query id, row id, score) of each query's best rows in one block; ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    repeated = (ids[1:] == ids[:-1]) & (values[1:] == values[:-1]).all(axis=1)
    if repeated.any():
        fresh = np.append(True, ~repeated)
        ids, values = ids[fresh], values[fresh]
    index, found = BitSlices(values), []
    for query_id, query in zip(query_ids, queries):
        allowed = index.all.copy()
        for row in range(*np.searchsorted(ids, [query_id, query_id + 1])):
            allowed[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        sure, tied = index.best(query, count, allowed)
        rows = np.concatenate([sure, tied[:count - len(sure)]])
        found += zip([query_id] * len(rows), ids[rows], values[rows] @ query)
    return found


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) for each component; null if any component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, is_query: Column, count: int = 10, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``count`` highest inner products of each query row with all other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores go to the smaller key. Vectors that are null or empty or hold null or
    non-finite components take no part, nor do rows without a key; vectors of
    different lengths are not compared. Rows with the query's own key are
    skipped. A key stands for one vector; rows that repeat both count once.
    Other columns are left out. Scores must fit 64 bits.

    Rows and queries are dealt into blocks of bounded size, and every block of
    queries meets every block of rows once.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("asks"),
                           quantised(F.col(vector)).alias("parts"))
            .filter("id is not null and parts is not null"))
    numbers = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, shards = (-(-max(1, n) // size) for n, size in zip(numbers, (BLOCK_ROWS, BLOCK_QUERIES)))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int, asks: bool):
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))
                .select("id", "parts", F.lit(asks).alias("asks"), F.size("parts").alias("length"),
                        F.col("block").cast("int").alias("block"),
                        F.col("shard").cast("int").alias("shard")))

    both = dealt(rows, "block", blocks, "shard", shards, False).unionByName(
        dealt(rows.filter("asks").dropDuplicates(["id", "parts"]), "shard", shards, "block", blocks, True))

    def search(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        parts = table["parts"].combine_chunks()
        values = parts.flatten().to_numpy().reshape(len(ids), -1)
        asks = table["asks"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            found = search_block(ids[~asks], values[~asks], ids[asks], values[asks], count)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(np.array(column, np.int64))
                         for name, column in zip(FOUND.names, columns)})

    found = both.groupBy("length", "block", "shard").applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
