"""Toxicity scores: boosted trees over a few dense features, calibrated to probabilities.

What counts as an insult is learned from labelled texts: words and beginnings of
words that occur far more often in toxic ones. The features are densities of
these terms, how close they stand to a second person, and the rates of capitals,
exclamation marks and disguised words. Terms, trees and calibration are fitted
on three separate parts of the labelled rows.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.tables import written

MAX_LABELLED = 30_000  # labelled rows used for fitting, at most; drawn by a hash of the key
LEAST_TEXTS = 3
STEMS = (4, 5, 6)
NEARBY = 5

FEATURES = ("hits", "kinds", "near_you", "capitals", "marks", "disguised", "length")

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
    "vos usted ustedes tus ti vosotros".split())
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[\w@$!*]+")


def terms_of(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which stay the same when the ending changes."""
    return (word, *(word[:size] + "-" for size in STEMS if len(word) > size))


def plain_words(text: str) -> tuple[list[str], int]:
    """Words in lower case with look-alike signs undone, and how many were disguised."""
    words, disguised = [], 0
    for word in WORD.findall(text.lower()):
        word = word.rstrip("!*$@")
        if word.isalpha():
            words.append(word)
        elif word:
            clean = word.translate(DISGUISES).replace("*", "").replace("_", "")
            disguised += clean.isalpha() and any(map(str.isalpha, word))
            words.append(clean)
    return words, disguised


def text_features(text: str | None, terms: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES``; all 0 for null and empty texts."""
    if not text:
        return (0.0,) * len(FEATURES)
    words, disguised = plain_words(text)
    count = max(1, len(words))
    hits = [at for at, word in enumerate(words)
            if not terms.isdisjoint((word, word[:4] + "-", word[:5] + "-", word[:6] + "-"))]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - NEARBY):at + NEARBY + 1])
               for at in hits)
    capitals = sum(map(str.isupper, text))
    return (len(hits) / count, float(len({words[at] for at in hits})), near / count,
            capitals / len(text), text.count("!") / count, disguised / count, math.log1p(count))


def with_features(rows: DataFrame, terms: frozenset[str], text: str = "text") -> DataFrame:
    """``rows`` with one column for each feature of the text."""
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in FEATURES])

    @F.arrow_udf(kind)
    def features(texts: pa.Array) -> pa.Array:
        values = np.array([text_features(text.as_py(), terms) for text in texts], float)
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in values.reshape(-1, len(FEATURES)).T], list(FEATURES))

    return rows.select("*", F.inline(F.array(features(F.col(text)))))


def learned_terms(rows: DataFrame) -> frozenset[str]:
    """Terms found mostly in toxic texts: at least three of them, and rare in the others.

    All of them count. Their number is bounded by that of the labelled texts.
    """

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({term for word in set(plain_words(text.as_py() or "")[0])
                                 for term in terms_of(word)}) for text in texts],
                        pa.list_(pa.string()))

    sizes = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = (rows.select("toxic", F.explode(terms(F.col("text"))).alias("term"))
              .groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("bad"),
                                   F.count_if(F.col("toxic") == 0).alias("good"))
              .filter(F.col("bad") >= LEAST_TEXTS))
    lift = ((F.col("bad") + 0.5) / (sizes[0] + 1)) / ((F.col("good") + 0.5) / (sizes[1] + 1))
    return frozenset(row["term"] for row in counts.filter(lift > 20).select("term").collect())


class ToxicityModel:
    """A fitted scorer of texts."""

    def __init__(self, terms, trees, calibration):
        self.terms, self.trees, self.calibration = terms, trees, calibration

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per input row: its key and ``score``, the probability that it is toxic.

        Null and empty texts have no hits and get the score of harmless texts.
        Repeated rows get equal scores; other columns are left out.
        """
        rows = with_features(docs.select(F.col(key), F.col(text).alias("text")), self.terms)
        if self.trees is None:
            return rows.select(key, F.least(F.col("hits") * 20, F.lit(1.0)).alias("score"))
        scored = self.calibration.transform(_raw_scores(self.trees, rows.drop("text")))
        return scored.select(key, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction"))
                             .alias("score"))


def _raw_scores(trees, rows: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return (trees.transform(vectors).drop("prediction", "rawPrediction", "features")
            .withColumn("raw", vector_to_array("probability")[1]).drop("probability"))


def fit(docs: DataFrame, labels: DataFrame, allowed: Column, key: str = "doc_id") -> ToxicityModel:
    """Fit on labelled texts, at most ``MAX_LABELLED``; ``allowed`` says which keys may be used.

    Rows without a label or text are skipped. If one class is missing, scores
    follow the density of the learned terms alone.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & allowed).select(key, "toxic")
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 53)) / (1 << 53)
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(5))
    rows = written(known.filter(draw < share)
                   .join(docs.select(key, "text").filter("text is not null"), key)
                   .select("toxic", "text", part.alias("part")), "labelled-texts")
    terms = learned_terms(rows.filter("part < 2"))
    examples = written(with_features(rows.filter("part >= 2"), terms).drop("text")
                       .withColumn("toxic", F.col("toxic").cast("double")).coalesce(2),
                       "labelled-features")
    training, held = examples.filter("part < 4"), examples.filter("part = 4")
    classes = training.agg(F.min("toxic"), F.max("toxic")).first()
    if classes[0] == classes[1] or held.isEmpty():
        return ToxicityModel(terms, None, None)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(
        vectors.transform(training))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(
        _raw_scores(trees, held))
    return ToxicityModel(terms, trees, calibration)
