"""Removal of lines that many sites share: menus, notices, licence lines, copied passages.

For every line the number of different sites that carry it is estimated by a
HyperLogLog sketch. Sketches of the same line merge by aggregation, so a line
that a third of all documents hold costs one small sketch per task. Only lines
whose estimate is too close to the threshold are counted exactly.

Short lines recur by chance, long ones are copied: a long line counts as shared
as soon as a second document holds it, on whatever site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.frames import computed_once
from orderlens.llm.tables import written

MIN_SITES = 8
LONG_WORDS = 50  # lines of more words are long
SKETCH_BITS = 12
# Lines of these signs alone are blank; they don't count at either end of others.
SPACES = " \t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff" + "".join(
    map(chr, range(0x2000, 0x200C)))
NEAR = 0.1  # estimates within this share of the threshold are counted exactly: six errors


def _lines(docs: DataFrame, key: str, text: str, site: str) -> DataFrame:
    """One row per line that is not blank: document, place, site, 96 bits of hash, and if it is long."""
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"),
                       F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                       F.posexplode(F.split(F.col(text), "\n")).alias("place", "line"))
    line = F.btrim("line", F.lit(SPACES))
    # So many words need twice as many characters, which spares most lines the count.
    long = (F.length(line) > 2 * LONG_WORDS) & (F.regexp_count(line, F.lit(r"\S+")) > LONG_WORDS)
    return rows.filter(line != "").select("doc", "version", "site", "place", F.xxhash64(line).alias("h1"),
                                          F.hash(line).alias("h2"), long.alias("long"))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of shared lines, with the first place of each.

    These are the lines on at least ``min_sites`` sites and the long lines in at
    least two documents. ``sites`` is the estimate, or the exact number where
    the estimate was near the threshold and decides.
    """
    document = F.struct("doc", "version")
    spread = (lines.groupBy("h1", "h2")
              .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"),
                   F.min(F.struct("doc", "version", "place")).alias("first"),
                   F.max(F.when(F.col("long"), document)).alias("last"))
              .withColumn("sites", F.hll_sketch_estimate("sketch"))
              .withColumn("copied", F.col("last").isNotNull()
                          & ~F.col("last").eqNullSafe(F.struct("first.doc", "first.version")))
              .drop("sketch", "last"))
    likely = written(spread.filter(F.col("copied") | (F.col("sites") >= min_sites * (1 - NEAR))),
                     "shared-lines")
    near = likely.filter(~F.col("copied") & (F.col("sites") <= min_sites * (1 + NEAR)))
    exact = (lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
             .groupBy("h1", "h2", "site").agg(F.lit(1).alias("one"))
             .groupBy("h1", "h2").agg(F.count("*").alias("sites")))
    sure = likely.filter(F.col("copied") | (F.col("sites") > min_sites * (1 + NEAR)))
    return sure.unionByName(near.drop("sites").join(exact.filter(F.col("sites") >= min_sites),
                                                    ["h1", "h2"]))


def with_cleaned(docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id",
                 text: str = "text", site: str = "source") -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``cleaned`` text, ``n_lines`` and ``n_removed``.

    See ``remove_shared_lines``.
    """
    lines = _lines(docs, key, text, site)
    shared = written(shared_lines(lines, min_sites).select("h1", "h2", "first"), "site-lines")
    extra = (lines.join(shared, ["h1", "h2"])
             .filter(~F.struct("doc", "version", "place").eqNullSafe(F.col("first")))
             .groupBy("doc", "version").agg(F.array_sort(F.collect_set("place")).alias("gone"))
             .select(F.struct("doc", "version").alias("gone_from"), "gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("doc"), F.col(text).alias("text"),
                       F.split(F.col(text), "\n").alias("parts"))
    joined = rows.join(extra, F.col("gone_from.doc").eqNullSafe(rows["doc"])
                       & (F.col("gone_from.version") == F.xxhash64(rows["text"])), "left")
    # What stays are the stretches between removed lines, which are cut out once each.
    cuts = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("parts")))
    ready = computed_once(joined.withColumn("cuts", cuts), ["row", "text", "gone"], ["parts", "cuts"])
    stretches = F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), lambda n: F.slice(
        "parts", F.get("cuts", n - 1) + 2, F.get("cuts", n) - F.get("cuts", n - 1) - 1))
    return ready.select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
        .alias("cleaned"),
        F.coalesce(F.size(F.filter("parts", lambda line: F.btrim(line, F.lit(SPACES)) != "")), F.lit(0))
        .alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id",
                        text: str = "text", site: str = "source") -> DataFrame:
    """One row per input row: key, ``cleaned`` text, ``n_lines`` and ``n_removed``.

    A line found on ``min_sites`` sites or more, or one of over 50 words found
    in two documents or more, stays where it comes first (by key, then place)
    and goes everywhere else; lines are compared without
    white space around them. Lines without a visible sign always stay. Null texts stay null with 0
    lines. A null site counts as one site. Repeated rows all keep what the
    first of them keeps; other columns are left out.
    """
    rows = with_cleaned(docs.select(key, text, site), min_sites, key, text, site)
    return rows.select(F.col("row")[key].alias(key), "cleaned", "n_lines", "n_removed")
