"""Sampling documents so that their tokens meet target shares by source, language and topic.

Token weights are raked (iterative proportional fitting): the cells of source,
language and topic are scaled to meet the targets of one attribute after the
other until all hold, and no cell gives more tokens than it has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import written

ATTRIBUTES = ("source", "lang", "topic")
UNKNOWN = "unknown"

# Words that place a text in a topic; the first topic that fits counts.
TOPIC_TERMS = {
    "legal": ("licensed", "license", "licence", "copyright", "rights reserved", "warranty"),
    "software": ("token", "password", "api", "http", "https", "function", "server"),
}

# Shares are raised to this power and scaled to 1: below 1 it tones down large
# groups, 1 keeps the shares as they are.
TEMPERS = {"source": 0.7, "lang": 1.0, "topic": 1.0}

# Smaller groups keep their share, or one of them would thin out all others.
LEAST_SHARE = 0.02


def topic_of(text: Column, terms: Mapping[str, tuple[str, ...]] = TOPIC_TERMS) -> Column:
    """The first topic of which a term stands in the text as whole words, else ``general``."""
    found = F.lit("general")
    for topic in reversed(terms):
        words = "|".join(terms[topic])
        found = F.when(text.rlike(rf"(?i)\b(?:{words})\b"), F.lit(topic)).otherwise(found)
    return found


def _targets(cells: DataFrame, attribute: str, given: Mapping[str, float] | float, least_share: float) -> DataFrame:
    """Tokens (``now``) and target ``share`` of every value of an attribute."""
    present = cells.groupBy(attribute).agg(F.sum("tokens").cast("double").alias("now"))
    if isinstance(given, Mapping):
        entries = [item for value, share in given.items() for item in (F.lit(value), F.lit(float(share)))]
        wanted = F.coalesce(F.create_map(*entries)[F.col(attribute)], F.lit(0.0)) if entries else F.lit(0.0)
        total = present.agg(F.sum(wanted)).first()[0] or 1.0
        return present.withColumn("share", wanted / total)
    tokens = present.agg(F.sum("now")).first()[0] or 1.0
    large, tempered = F.col("now") >= least_share * tokens, F.pow("now", F.lit(float(given)))
    free, power = present.filter(large).agg(F.sum("now"), F.sum(tempered)).first()
    return present.withColumn("share", F.when(large, tempered / (power or 1.0) * (free or 0.0))
                              .otherwise(F.col("now")) / tokens)


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float] = TEMPERS,
         take: float = 1.0, least_share: float = LEAST_SHARE, tolerance: float = 0.001,
         rounds: int = 30) -> DataFrame:
    """``cells`` with ``part``: how many of their tokens to take, so that every target holds.

    ``targets`` holds for each attribute either shares by value (others get 0)
    or a power for the present shares; with a power, values of less than
    ``least_share`` of all tokens keep their present share. ``take`` is a part of
    the most tokens that the scarcest value allows. No cell gives more than it
    has; what it lacks comes from others of the same value. If these have no
    more to give, shares only come close to their targets, and a smaller
    ``take`` leaves room to meet them. The rounds end when no share is off by
    more than ``tolerance`` of its target, or gets any closer.
    """
    wanted = {attribute: written(_targets(cells, attribute, given, least_share), "target-shares")
              for attribute, given in targets.items()}
    most = [share.filter("share > 0").agg(F.min(F.col("now") / F.col("share"))).first()[0] for share in wanted.values()]
    budget = take * min((tokens or 0.0 for tokens in most), default=0.0)
    parts, last = cells.withColumn("part", F.col("tokens").cast("double")), float("inf")
    for _ in range(rounds):
        off = F.lit(0.0)
        for attribute, share in wanted.items():
            factors = (parts.groupBy(attribute).agg(F.sum("part").alias("taken")).join(share, attribute)
                       .select(attribute, F.when(F.col("taken") > 0, F.col("share") * budget / F.col("taken"))
                               .otherwise(0.0).alias(f"{attribute}_factor")))
            factor = F.col(f"{attribute}_factor")
            parts = parts.join(factors, attribute).withColumn("part", F.least(F.col("part") * factor, F.col("tokens")))
            off = F.greatest(off, F.abs(factor - 1))
        parts = written(parts.select(*cells.columns, "part", off.alias("off")), "raked-cells")
        worst = parts.filter("part > 0").agg(F.max("off")).first()[0] or 0.0
        parts = parts.drop("off")
        if worst <= tolerance or worst > 0.95 * last:
            break
        last = worst
    return parts


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | float] = TEMPERS,
                  take: float = 1.0, seed: int = 42, key: str = "doc_id", text: str = "text",
                  topic: Column | None = None) -> DataFrame:
    """One row per input row: key, attributes, ``tokens``, ``probability`` and ``chosen``.

    ``tokens`` are words. ``rake`` says how many tokens of every cell of source,
    language and topic to take, and each document of a cell is drawn with the
    same probability.
    The draw is a hash of seed, key and text: repeated rows share their fate,
    and nothing depends on partitions. Null attributes form the group
    ``unknown``. Null and empty texts have no tokens and are chosen, as they
    weigh nothing.
    """
    named = {"source": F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN)),
             "lang": F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)),
             "topic": F.coalesce(topic if topic is not None else topic_of(F.col(text)),
                                 F.lit(UNKNOWN))}
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 53)) / (1 << 53)
    rows = written(docs.select(F.col(key).alias("doc"), draw.alias("draw"),
                               F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0))
                               .cast("long").alias("tokens"),
                               *(value.alias(name) for name, value in named.items())),
                   "document-attributes")
    cells = written(rows.groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens"))
                    .filter(F.col("tokens") > 0), "token-cells")
    chances = rake(cells, targets, take).select(*ATTRIBUTES, (F.col("part") / F.col("tokens")).alias("chance"))
    chance = F.when(F.col("tokens") == 0, 1.0).otherwise(F.coalesce("chance", F.lit(0.0)))
    return (rows.join(chances, list(ATTRIBUTES), "left")
            .select(F.col("doc").alias(key), *ATTRIBUTES, "tokens", chance.alias("probability"),
                    (F.col("draw") < chance).alias("chosen")))
