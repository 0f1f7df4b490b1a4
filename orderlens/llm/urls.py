"""URL filter: host and path rules first, then a weighted vocabulary of unwanted terms."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str


# One strict term is enough to block a URL: adult content, gambling, prescription drugs,
# pirated software, fraud. Soft terms also have harmless uses, so several must come together.
STRICT_TERMS = (
    "porn", "porno", "pornstar", "xxx", "hentai", "milf", "camgirls", "escort", "escorts", "hookup",
    "casino", "casinos", "sportsbook", "blackjack", "baccarat", "roulette", "slots",
    "viagra", "cialis", "levitra", "tramadol", "xanax", "oxycontin",
    "warez", "keygen", "serialz", "nulled",
    "phishing", "malware", "spam", "botnet", "carding")
SOFT_TERMS = (
    "adult", "sex", "sexy", "nude", "nudes", "erotic", "fetish", "webcam", "cam", "cams", "dating", "girls", "hot",
    "bet", "bets", "betting", "poker", "bingo", "lottery", "jackpot", "bonus", "win", "winner", "prize",
    "pills", "pharmacy", "prescription", "steroids", "diet",
    "crack", "cracked", "torrent", "torrents", "serial",
    "cheap", "free", "discount", "replica", "loan", "loans", "payday", "credit", "forex", "crypto",
    "ads", "click", "clicks", "track", "tracker", "popup", "download")
SOFT_LIMIT = 2


def url_host(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From behind the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host))
                   & path.startswith(rule.path),
                   F.struct(F.lit(rule.host + rule.path).alias("rule"),
                            F.lit(rule.verdict).alias("verdict")))
            for rule in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def term_hits(url: Column, strict: Iterable[str] = STRICT_TERMS,
              soft: Iterable[str] = SOFT_TERMS) -> Column:
    """How many different strict and soft terms stand in each URL as whole words.

    An Aho-Corasick automaton finds all terms in one pass, in any case. A hit
    counts if no letter or digit touches it on either side.
    """
    terms = {term.lower(): "soft" for term in soft} | {term.lower(): "strict" for term in strict}

    @F.arrow_udf("struct<strict:int,soft:int>")
    def count(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for term, kind in terms.items():
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        found = {"strict": [], "soft": []}
        for url in urls:
            text, hits = (url.as_py() or "").lower(), set()
            for end, (term, kind) in automaton.iter(text) if terms else ():
                start = end - len(term) + 1
                if not (text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum()):
                    hits.add((term, kind))
            for kind, counts in found.items():
                counts.append(sum(hit[1] == kind for hit in hits))
        return pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in found.values()],
                                          list(found))

    return count(url)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], strict: Iterable[str] = STRICT_TERMS,
               soft: Iterable[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per input row: key, ``host``, ``path``, ``rule``, ``verdict`` and the term hits.

    A fitting rule decides. Otherwise a URL is blocked for one strict term or
    for ``soft_limit`` different soft ones, and allowed if not. A null URL or
    one without ``://`` has an empty host and path and no rule.
    """
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"),
                         term_hits(F.col(url), strict, soft).alias("hits"))
    hit = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_limit)
    judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        key, "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(hit, "block").otherwise("allow")).alias("verdict"),
        F.col("hits.strict").alias("strict_terms"), F.col("hits.soft").alias("soft_terms"))
