"""Quality rules as a ledger: measure once, store which rules failed, decide later.

Every text is measured once. The ledger keeps its measurements and one bit for
each failed rule. A policy is a named, versioned set of rules that reject, so
changing a policy, comparing two of them or asking what one rule costs needs
the ledger alone and never the texts again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_letters", "n_marks", "n_stutters")


@dataclass(frozen=True)
class Rule:
    """A test on the measurements; a text fails it where ``fails`` is true."""

    name: str
    fails: str


# A rule's place in this list is its bit in the ledger: add new rules at the end.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("capitals", "2 * n_upper > n_letters"),
    Rule("repeated_lines", "n_dup_lines > 2 and 2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars > 20 * n_words or word_chars < 2 * n_words"),
    Rule("exclamations", "10 * n_marks > 3 * n_words"),
    Rule("stutters", "10 * n_stutters > 3 * n_words"),
)
BASE = ("few_words", "repeated_passages")

# Policies by version: the rules whose failure rejects a text.
POLICIES = {
    "base": BASE,
    "v1": tuple(rule.name for rule in RULES),
}


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {rule.name: 1 << bit for bit, rule in enumerate(RULES)}
    return sum(places[name] for name in names)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more, the first time included."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    numbers = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for at in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + numbers[at:at + count]
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; null has no words."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode().split()  # of bytes: cuts at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    capitals, small = text.upper(), text.lower()
    letters = upper = 0
    if capitals != small:
        for character, times in Counter(text).items():
            if character.isalpha():
                letters += times
                upper += times * character.isupper()
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), upper, letters, text.count("!"), sum(map(eq, words, islice(words, 1, None))))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measured(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(text.as_py()) for text in texts], np.int64)
    rows = rows.reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(MEASURES))


def failed_bits() -> Column:
    """One bit for each rule that the row's measurements fail."""
    return sum((F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0))
                for bit, rule in enumerate(RULES)), F.lit(0)).cast("long")


def with_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ledger's columns; columns of the same names are replaced."""
    rows = docs.drop(*MEASURES, "failed")
    measured = rows.select("*", F.inline(F.array(_measured(F.col(text)))))
    return measured.withColumn("failed", failed_bits())


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key, the measurements and ``failed``, the bits of failed rules.

    Null and empty texts measure 0 everywhere and fail ``few_words``. Rows are
    independent, so repeated rows give repeated results; other columns are
    left out.
    """
    return with_ledger(docs.select(F.col(key), F.col(text).alias("text"))).drop("text")


def kept(policy: str = "v1") -> Column:
    """Whether the policy keeps a row of the ledger."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: rows failing it, and rows that only it rejects.

    ``only_this`` rows would be kept if the rule were dropped. The ledger is
    first counted by failure bits, so one row per combination of rules remains.
    """
    active = mask(POLICIES[policy])
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(active)).alias("failed"))
                .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).alias("bit"))
                      for bit, rule in enumerate(RULES) if active >> bit & 1])
    return (patterns.select("failed", "n", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0))
                 .alias("only_this")))
