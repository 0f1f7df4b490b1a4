"""Licences of files: matched by their notices, otherwise inherited from the nearest directory.

Passages of every file are compared with licence templates by the cosine of
their TF-IDF vectors: each line, and windows of a template's length over all
words of the text, which find notices inside longer lines and across line
breaks. A file without a notice of its own takes the licence that a licence file
(LICENSE, COPYING, NOTICE ...) declares for the nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.tables import written

LEAST_COSINE = 0.6
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|notice|copyright)(?:[.-].*)?$"

RESERVED = "Proprietary"

# What counts only if no other notice is found: reserved rights often stand beside a notice
# that grants a licence, and the three-clause BSD licence holds all of the two-clause one.
YIELDING = (RESERVED, "BSD-2-Clause")

GNU = {
    "GPL-2.0": ("program", "General", "2"),
    "GPL-3.0": ("program", "General", "3"),
    "LGPL-2.1": ("library", "Lesser General", "2.1"),
    "LGPL-3.0": ("library", "Lesser General", "3"),
    "AGPL-3.0": ("program", "Affero General", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Usual notices by SPDX identifier, short and long forms.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License."),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files."),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."),
    "CC0-1.0": (
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work."),
    RESERVED: ("All rights reserved.",),
} | {
    name: (
        f"This work is licensed under the GNU {kind} Public License, version {version}.",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of "
        f"the GNU {kind} Public License as published by the Free Software Foundation, either version "
        f"{version} of the License, or (at your option) any later version.")
    for name, (work, kind, version) in GNU.items()
} | {
    f"CC-{code}-4.0": (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {terms} 4.0 International License.")
    for code, terms in CREATIVE_COMMONS.items()
}

WORD = re.compile(r"\w+")
MATCH = T.StructType([T.StructField("license", T.StringType()),
                      T.StructField("cosine", T.DoubleType())])


def words_of(text: str) -> list[str]:
    """Words in lower case."""
    return WORD.findall(text.lower())


class Matcher:
    """Compares passages of texts with the templates by TF-IDF cosine."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], weights: Mapping[str, float],
                 unseen: float):
        self.weights, self.unseen = weights, unseen
        notices = [(name, words_of(text)) for name, texts in templates.items() for text in texts]
        self.templates = [(name, *self._vector(words), len(words)) for name, words in notices]
        self.vocabulary = {word for _, words in notices for word in words}
        # A passage can only reach the least cosine if it holds one of the template's
        # heavier words; every other word of the templates may be missing.
        self.telling = set()
        for _, vector, length, _ in self.templates:
            rest, limit = 0.0, (LEAST_COSINE * length) ** 2
            for word, value in sorted(vector.items(), key=lambda item: item[1]):
                rest += value * value
                if rest >= limit:
                    self.telling.add(word)

    def _vector(self, words: list[str]) -> tuple[dict[str, float], float]:
        vector = {word: times * self.weights.get(word, self.unseen)
                  for word, times in Counter(words).items()}
        return vector, math.sqrt(sum(value * value for value in vector.values()))

    def _cosine(self, words: list[str], template: dict[str, float], size: float) -> float:
        # Numbers are versions: without them, it is another licence.
        if any(word.isdigit() and word not in words for word in template):
            return 0.0
        vector, length = self._vector(words)
        return sum(value * vector.get(word, 0.0) for word, value in template.items()) / (length * size)

    def _matches(self, text: str) -> Iterator[tuple[float, str]]:
        """Cosine and name of the template for every passage that may be close enough."""
        words = words_of(text)
        if self.telling.isdisjoint(words):
            return
        for line in map(words_of, text.split("\n")):
            if not self.telling.isdisjoint(line):
                for name, template, size, _ in self.templates:
                    yield self._cosine(line, template, size), name
        known = [(place, word) for place, word in enumerate(words) if word in self.vocabulary]
        for name, template, size, count in self.templates:
            # The part of the template that a window holds bounds its cosine. Windows end
            # with a word of the template, unless the text before it is too short.
            held, inside = 0.0, deque()
            for place, word in known:
                if word in template:
                    inside.append((place, template[word] ** 2))
                    held += template[word] ** 2
                    while inside[0][0] <= place - count:
                        held -= inside.popleft()[1]
                    if held >= (LEAST_COSINE * size) ** 2 * (1 - 1e-9):
                        start = max(0, place - count + 1)
                        yield self._cosine(words[start:start + count], template, size), name

    @staticmethod
    def _yields(name: str) -> int:
        return len(YIELDING) - YIELDING.index(name) if name in YIELDING else 0

    def best(self, text: str | None) -> tuple[str, float] | None:
        """The template closest to any passage of the text, if it is close enough."""
        close = (match for match in self._matches(text or "") if match[0] >= LEAST_COSINE)
        found = max(close, key=lambda match: (-self._yields(match[1]), *match), default=None)
        return found and (found[1], found[0])


def word_weights(files: DataFrame, templates: Mapping[str, tuple[str, ...]]
                 ) -> tuple[dict[str, float], float]:
    """Inverse document frequency of every template word over all files, and that of new words."""
    vocabulary = sorted({word for texts in templates.values() for text in texts
                         for word in words_of(text)})
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))
    known = F.array_intersect(words, F.array(*map(F.lit, vocabulary)))
    total = files.count()
    counts = dict(files.select(F.explode(known).alias("word")).groupBy("word").count().collect())
    weight = {word: math.log((1 + total) / (1 + counts.get(word, 0))) + 1 for word in vocabulary}
    return weight, math.log(1 + total) + 1


def scan_licenses(files: DataFrame, key: str = "file_id", path: str = "path", text: str = "text",
                  templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per input row: key, ``path``, ``license``, ``cosine`` and ``found_in``.

    ``found_in`` is the file's own path, or the directory whose licence it
    inherits. All three are null where neither is known. If a directory has
    several licence files, the closest match counts, ties by name. Null paths
    inherit nothing; null texts match nothing. Repeated rows give repeated
    results; other columns are left out.
    """
    rows = files.select(F.col(key).alias("key"), F.col(path).alias("path"),
                        F.col(text).alias("text"))
    weights, unseen = word_weights(rows, templates)

    @F.arrow_udf(MATCH)
    def match(texts: pa.Array) -> pa.Array:
        best = Matcher(templates, weights, unseen).best
        found = [best(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([hit and hit[0] for hit in found], pa.string()),
             pa.array([hit and hit[1] for hit in found], pa.float64())], MATCH.names)

    scanned = written(
        rows.select("key", "path", F.inline(F.array(match("text"))))
        .withColumn("folder", F.regexp_extract("path", r"(?s)^(.*/)?[^/]*$", 1))
        .withColumn("name", F.regexp_extract("path", r"(?s)([^/]*)$", 1)), "file-licenses")
    declared = (scanned.filter(F.col("name").rlike(LICENSE_FILE) & F.col("license").isNotNull())
                .groupBy("folder").agg(F.max(F.struct("cosine", "license")).alias("rule")))
    # Each folder once, with all folders above it; the longest path is the nearest.
    folders = scanned.filter("license is null and path is not null").select("folder").distinct()
    steps = F.split(F.regexp_replace("folder", "/$", ""), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda depth: F.when(
        depth > 0, F.concat(F.array_join(F.slice(steps, 1, depth), "/"), F.lit("/"))).otherwise(""))
    inherited = (folders.select("folder", F.explode(F.array_distinct(above)).alias("parent"))
                 .join(declared.withColumnRenamed("folder", "parent"), "parent")
                 .groupBy("folder")
                 .agg(F.max(F.struct(F.length("parent").alias("depth"), "parent", "rule"))
                      .alias("nearest")))
    own = F.col("license").isNotNull()
    nearest = F.when(F.col("path").isNotNull(), F.col("nearest"))
    return (scanned.join(inherited, "folder", "left")
            .select(F.col("key").alias(key), F.col("path").alias(path),
                    F.coalesce("license", nearest["rule"]["license"]).alias("license"),
                    F.coalesce("cosine", nearest["rule"]["cosine"]).alias("cosine"),
                    F.when(own, F.col("path")).otherwise(nearest["parent"]).alias("found_in")))
