"""Corpus operators on small invented texts, against libraries and brute force."""

import itertools
import math
import os
import random

import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (bpe, licenses, line_dedup, mixing, near_dups, quality_rules, tokens, top_k,
                           toxicity, urls)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Made-up texts with rare signs, long runs, special strings and odd white space.
ODD_TEXTS = [None, "", " ", "\n", "a  b\n\n c 　x", "don't I'M she'll 12345 ===== ", "x" * 5000,
             "ab" * 3000, "日本語テキスト 🙂🙂 é\x85\x1c", "<|endoftext|> a<|endoftext|>", "a b c   d e "]


def words(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count))


def documents(spark, rows):
    """Rows of (id, text, source); the extra columns carry names that operators use inside."""
    return (spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], DOCS)
            .withColumn("h1", F.lit("x")).withColumn("node", F.lit(1)).withColumn("failed", F.lit(2)))


def test_tokens_equal_the_libraries_and_decode_to_the_text(spark):
    texts = [*ODD_TEXTS, *(words(n, 60) for n in range(20))]
    docs = documents(spark, [(n, text, "s") for n, text in enumerate(texts)])
    path = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_tiktoken(path).ids,
                            special_tokens={})
    for row in tokens.encode_documents(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode_ordinary(text) and row.decoded == text

    plan = tokens.encode_documents(docs, path)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("round_trip(") == 1
    assert [r.text for r in docs.select(tokens.decoded_text(tokens.token_ids(F.col("text"), path), path).alias("text"))
            .collect()] == [text or "" for text in texts]

    path = tokens.vocabulary_path("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in tokens.count_documents(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_full_caches_change_nothing(monkeypatch):
    path = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    texts = [text or "" for text in ODD_TEXTS] + [words(n, 60) for n in range(20)]
    plain = [bpe.Encoder(bpe.read_tiktoken(path)).encode(text) for text in texts]
    monkeypatch.setattr(bpe, "MAX_STATES", 50)
    monkeypatch.setattr(bpe, "MAX_PIECES", 10)
    small = bpe.Encoder(bpe.read_tiktoken(path))
    assert [small.encode(text) for text in texts] == plain
    assert len(small) == 10 and len(small.transducer.states) == 50


def test_chunks_of_any_size_count_the_same():
    counter = tokens.TextCounter(bpe.Counter(*bpe.read_json(tokens.vocabulary_path("byte_bpe_50k.json"))))
    for text in [text or "" for text in ODD_TEXTS] + [words(1, 200)]:
        assert {counter.count(text, size) for size in (1, 7, 64, 1 << 20)} == {counter.tokens(text)}


def test_decoder_handles_characters_split_over_tokens():
    decoder = tokens.StreamDecoder({n: bytes([n]) for n in range(256)})
    assert decoder.decode("é🙂a".encode()) == "é🙂a"
    assert decoder.decode(b"a\xff\xf0\x9f") == "a��"


def test_repeated_words_equal_a_plain_count():
    draw = random.Random(3)
    for _ in range(50):
        text = [draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 40))]
        windows = [tuple(text[n:n + 8]) for n in range(len(text) - 7)]
        covered = {at for n, window in enumerate(windows) if windows.count(window) > 1
                   for at in range(n, n + 8)}
        assert quality_rules.repeated_words(text) == len(covered)


def test_ledger_policies_and_ablations(spark):
    clean, loud = words(5, 40), "STOP!! " * 6 + words(6, 30).upper()
    ledger = quality_rules.rule_ledger(documents(spark, [
        (1, clean, "s"), (2, None, "s"), (3, loud, "s"), (4, "x# " * 30, "s"), (5, "", "s")]))
    kept = {r.doc_id: (r.kept, r.n_words) for r in ledger.withColumn("kept", quality_rules.kept()).collect()}
    assert kept == {1: (True, 40), 2: (False, 0), 3: (False, 36), 4: (False, 30), 5: (False, 0)}
    effect = {r.rule: (r.failing, r.only_this) for r in quality_rules.ablations(ledger).collect()}
    assert effect["few_words"] == (2, 2) and effect["capitals"] == (1, 0)


def test_shared_lines_stay_once(spark):
    rows = [(n, f"menu\n{words(n, 5)}\n\n menu ", f"s{n}") for n in range(12)]
    rows += [(50, None, None), (51, "menu", None), (52, "two sites", "a"), (53, "two sites", "b")]
    result = {r.doc_id: r for r in line_dedup.remove_shared_lines(documents(spark, rows)).collect()}
    assert result[0].cleaned == f"menu\n{words(0, 5)}\n" and result[3].cleaned == f"{words(3, 5)}\n"
    assert result[51].cleaned == "" and result[50].cleaned is None
    assert result[53].cleaned == "two sites" and result[3].n_removed == 2 and result[3].n_lines == 3


def test_blank_lines_stay_in_any_form(spark):
    text = "menu\r\n\r\n\t\r\n\u3000\nmenu \r\nown {}\r"
    rows = [(n, text.format(n), f"s{n}") for n in range(9)]
    result = {r.doc_id: r for r in line_dedup.remove_shared_lines(documents(spark, rows)).collect()}
    assert result[4].cleaned == "\r\n\t\r\n\u3000\nown 4\r" and (result[4].n_lines, result[4].n_removed) == (3, 2)


def test_removed_lines_equal_a_plain_search(spark):
    draw = random.Random(6)
    rows = [(n, "\n".join(draw.choice(["a", " b", "c\t", "", " ", words(draw.randint(0, 30), 3)])
                          for _ in range(draw.randint(0, 12))), f"s{draw.randint(0, 5)}") for n in range(40)]
    sites, first = {}, {}
    for key, text, site in rows:
        for place, line in enumerate(text.split("\n")):
            sites.setdefault(line.strip(), set()).add(site)
            first.setdefault(line.strip(), (key, place))
    for row in line_dedup.remove_shared_lines(documents(spark, rows), min_sites=4).collect():
        assert row.cleaned == "\n".join(
            line for place, line in enumerate(rows[row.doc_id][1].split("\n"))
            if not line.strip() or len(sites[line.strip()]) < 4 or first[line.strip()] == (row.doc_id, place))


def test_very_long_texts_with_shared_lines(spark):
    passage = "\n".join(f"line {n}" for n in range(40_000))
    rows = [(n, f"{passage}\nown {n}", f"s{n}") for n in range(9)]
    result = {r.doc_id: r for r in line_dedup.remove_shared_lines(documents(spark, rows)).collect()}
    assert result[0].cleaned == rows[0][1] and result[8].cleaned == "own 8" and result[8].n_removed == 40_000


def test_long_lines_stay_once_from_the_second_document_on(spark):
    copied, long, short = words(1, 51), words(2, 51), words(3, 50)
    rows = [(1, f"{copied}\n{short}", "a"), (2, f"own\n{copied}\n{short}", "b"), (3, f"{copied}\nown", "b"),
            (4, f"{long}\n{long}", "a"), (5, long.upper(), "a"), (5, long.upper(), "a"), (None, copied, None)]
    result = line_dedup.remove_shared_lines(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.cleaned) for r in result) == [
        (0, copied), (1, short), (2, f"own\n{short}"), (3, "own"), (4, f"{long}\n{long}"),
        (5, long.upper()), (5, long.upper())]


def near_copies():
    base = words(9, 120).split()
    for n in range(40):  # edited copies: each differs from the original in a few places
        copy = list(base)
        for at in random.Random(n).sample(range(120), n % 5):
            copy[at] = f"new{n}"
        yield " ".join(copy)


def test_near_duplicates_equal_brute_force(spark):
    texts = [*near_copies(), *(words(n, 80) for n in range(100, 120)), words(100, 80).upper(), "one",
             "One!", "", None, "..."]
    keys = dict(enumerate(texts))
    sets = {}
    for n, text in keys.items():
        parts = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        sets[n] = {tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()
    label = {n: n for n in keys}
    for _ in keys:  # labels spread along links until nothing changes
        for a, b in itertools.combinations(keys, 2):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    rows = near_dups.near_duplicates(documents(spark, [(n, t, "s") for n, t in keys.items()])).collect()
    assert {r.doc_id: r.class_id for r in rows} == label


def test_probability_jaccard_of_weighted_texts():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 3, 30).astype(np.int32), draw.integers(0, 3, 40).astype(np.int32)
    x, y = (dict(zip(*near_dups.shingles(part))) for part in (a, b))
    every = set(x) | set(y)
    expected = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in every)
                   for i in set(x) & set(y))
    assert near_dups.probability_jaccard(a, b) == pytest.approx(expected)


def test_outlines_never_rule_out_a_link(spark):
    draw, pairs = np.random.default_rng(4), []
    for n in range(300):  # invented word hashes, many of them repeated, with a few changed
        one = draw.integers(0, 3 + n, 20 + n).astype(np.int32)
        other = one.copy()
        other[draw.integers(0, len(one), n % 6)] = -1
        pairs.append((near_dups.probability_jaccard(one, other),
                      *((bits.tolist(), kinds, total)
                        for bits, kinds, total in map(near_dups.outline, (one, other)))))
    kind = "struct<bits array<bigint>, kinds bigint, total bigint>"
    rows = (spark.createDataFrame(pairs, f"similarity double, one {kind}, other {kind}")
            .select("similarity", near_dups._may_link(F.col("one"), F.col("other")).alias("may")).collect())
    assert all(r.may for r in rows if r.similarity >= near_dups.SIMILARITY)
    assert any(not r.may for r in rows) and any(r.may for r in rows)


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(n, [float(x) for x in draw.normal(size=6).round(1)]) for n in range(150)]
    vectors += [(200, None), (201, [math.nan] * 6), (202, [None] * 6), (203, []), (204, [1.0, 2.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    found = top_k.top_k(df, F.col("vec_id") % 50 == 0, 7).collect()
    whole = {n: [math.floor(1024 * float(np.float32(x))) for x in v] for n, v in vectors[:150]}
    for query in (0, 50, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), n)
                      for n, v in whole.items() if n != query)[:7]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [
            (rank, n, -score) for rank, (score, n) in enumerate(best, 1)]


def test_top_k_counts_repeated_rows_once(spark):
    vectors = [(n, [float(n), 1.0]) for n in range(12)]
    df = spark.createDataFrame([*vectors, vectors[0], vectors[1], vectors[1]],
                               "vec_id bigint, embedding array<float>")
    found = top_k.top_k(df, F.col("vec_id") == 0, 5).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(n, n) for n in range(1, 6)]


def test_url_rules_and_terms(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/")]
    rows = {"http://A.Example.com/en/x?q": "block", "https://notexample.com/en/": "allow",
            "http://casino.org/": "block", "http://occasino.org/": "allow",
            "http://free.org/bets": "block", "http://free.org/free": "allow", "nothing": "allow",
            None: "allow", "http://b.com?casino": "block"}
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    judged = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert [judged[n].verdict for n in range(len(rows))] == list(rows.values())
    assert (judged[0].host, judged[0].path, judged[0].rule) == ("a.example.com", "/en/x", "example.com/en/")
    assert (judged[7].host, judged[7].path, judged[7].rule) == ("", "", None)


def test_licenses_are_matched_and_inherited(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "pass"),
        (3, "a/b/COPYING", "nothing\nLicensed under CC BY-NC 4.0."), (4, "d/x.py", None),
        (5, None, "pass"), (6, "a/y.py", "pass\nAll rights reserved.")], "file_id int, path string, text string")
    found = {r.file_id: (r.license, r.found_in) for r in licenses.scan_licenses(files).collect()}
    assert found == {1: ("MIT", "a/LICENSE"), 2: ("CC-BY-NC-4.0", "a/b/"), 3: ("CC-BY-NC-4.0", "a/b/COPYING"),
                     4: (None, None), 5: (None, None), 6: ("Proprietary", "a/y.py")}


def test_licenses_are_found_inside_lines_and_across_them(spark):
    # Made-up files around the wording of usual notices.
    files = spark.createDataFrame([
        (1, "a/x.py", f"{words(1, 40)} Copyright 2020 Some Authors. All rights reserved. The files in this "
                      f"directory and below are released under the MIT License. {words(2, 40)}"),
        (2, "a/y.py", "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of "
                      "this\n# software and associated\n# documentation files."),
        (3, "a/z.py", f"MIT {words(3, 40)} license"), (4, "b/LICENSE", f"{words(4, 30)} all rights reserved"),
        (5, "b/x.py", words(5, 30))], "file_id int, path string, text string")
    found = {r.file_id: (r.license, r.found_in) for r in licenses.scan_licenses(files).collect()}
    assert found == {1: ("MIT", "a/x.py"), 2: ("MIT", "a/y.py"), 3: (None, None),
                     4: ("Proprietary", "b/LICENSE"), 5: ("Proprietary", "b/")}


def test_every_licence_wins_over_its_relatives(spark):
    rows = [(f"{name}/{n}", f"{words(n, 30)}\n{words(n, 9)} {notice} {words(n + 9, 30)}")
            for name, notices in licenses.TEMPLATES.items() for n, notice in enumerate(notices)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"), key="path").collect()
    assert len(found) == len(rows) and [r for r in found if r.license != r[0].split("/")[0]] == []


def test_other_versions_and_added_clauses_of_a_licence(spark):
    two, three = licenses.TEMPLATES["BSD-2-Clause"][0], licenses.TEMPLATES["BSD-3-Clause"][1]
    texts = {"Licensed under CC BY-SA 2.5.": None, f"{two} {three.replace('the copyright holder', 'Some Company')}":
             "BSD-3-Clause", f"All rights reserved. {two}": "BSD-2-Clause"}
    files = spark.createDataFrame(list(texts.items()), "text string, path string").withColumn("path", F.lit(None).cast("string"))
    found = licenses.scan_licenses(files.withColumn("file_id", F.col("text"))).collect()
    assert {r.file_id: r.license for r in found} == texts


@pytest.mark.parametrize("hot, take", [((9000, 6000), 1.0), ((4000, 11000), 0.7)])
def test_mix_meets_its_targets_beside_a_hot_source(spark, hot, take):
    # A third of all words are in one source. If its mix of languages is its own, others need room to make up for it.
    cells = [(f"s{n}", lang, "general", (1000 + 37 * n) * part // 5) for n in range(19)
             for lang, part in (("en", 3), ("de", 2))]
    cells += [("hot", "en", "general", hot[0]), ("hot", "de", "general", hot[1]), ("tiny", "de", "general", 3)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    parts = mixing.rake(table, take=take).collect()
    total, everything = sum(r.part for r in parts), sum(r.tokens for r in parts)
    assert all(0 < r.part <= r.tokens for r in parts) and total > 0.7 * take * everything

    def shares(attribute, column):
        sums = {}
        for row in parts:
            sums[row[attribute]] = sums.get(row[attribute], 0) + row[column]
        return {value: part / sum(sums.values()) for value, part in sums.items()}

    before = shares("source", "tokens")
    tempered = {name: share ** 0.7 for name, share in before.items() if name != "tiny"}
    wanted = {name: share / sum(tempered.values()) * (1 - before["tiny"]) for name, share in tempered.items()}
    assert shares("source", "part") == pytest.approx(wanted | {"tiny": before["tiny"]}, rel=0.01)
    assert shares("lang", "part") == pytest.approx(shares("lang", "tokens"), rel=0.01)


def test_mix_meets_its_targets(spark):
    rows = [(n, words(n, 20), "big" if n % 4 else "small") for n in range(4000)] + [(None, None, None)]
    mixed = mixing.mix_documents(documents(spark, rows), {"source": {"big": 0.5, "small": 0.5}, "lang": 1.0,
                                                          "topic": 1.0}).collect()
    chosen = {name: sum(r.tokens for r in mixed if r.chosen and r.source == name) for name in ("big", "small")}
    assert chosen["small"] == 20_000 and abs(chosen["big"] / 20_000 - 1) < 0.1
    assert len(mixed) == 4001 and [r.chosen for r in mixed if r.doc_id is None] == [True]


def test_a_tiny_source_does_not_thin_out_the_others(spark):
    rows = [(n, words(n, 20), "big") for n in range(2000)] + [(5000, "four words in all", "tiny")]
    mixed = mixing.mix_documents(documents(spark, rows)).collect()
    assert sum(r.chosen for r in mixed if r.source == "big") >= 1980
    assert [r.probability for r in mixed if r.source == "tiny"] == [1.0]


def test_toxicity_learns_from_labels(spark):
    draw, rows, labels = random.Random(1), [], []
    for n in range(900):
        toxic = n % 5 == 0
        text = words(n, 40).split() + ["blorghead", "you"] * (3 if toxic else 0)
        draw.shuffle(text)
        rows.append((n, " ".join(text), "s"))
        labels.append((n, int(toxic)))
    docs = documents(spark, [*rows, (9999, None, "s")])
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit(docs, known, F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in model.score(docs).collect()}
    right = [(scores[n] >= 0.7) == (toxic == 1) for n, toxic in labels if n % 3 == 1]
    assert sum(right) >= 0.98 * len(right) and scores[9999] < 0.3


def test_pipeline_keeps_columns_and_one_copy(spark, scratch_dir):
    rows = [(n, f"{words(n, 50)}", f"s{n % 3}") for n in range(30)] + [(40, words(1, 50), "s1"), (41, None, None)]
    folder = os.path.join(scratch_dir, "tables")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = {name: F.concat(F.lit(name), F.col("doc_id")) for name in (
        "gone", "gone_from", "failed", "n_lines", "n_words", "n_removed", "cleaned", "row", "mark", "kept", "parts")}
    docs = docs.withColumns(clashing)
    for name, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        assert all(r[column] == f"{column}{r.doc_id}" for r in result.collect() for column in clashing), name
        docs = result
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))
    assert {r.round_trip for r in corpus_pipeline.run(spark, folder).collect()} == {True}


def test_pipeline_keeps_what_is_left_without_shared_lines(spark):
    notice = "\n".join(words(n, 45) for n in range(500, 510))
    rows = [(n, f"{notice}\n{words(n, 5)}", f"s{n}") for n in range(10)] + [(20, f"{notice}\n ", "s1")]
    left = corpus_pipeline.drop_shared_lines(spark, documents(spark, rows), "").collect()
    assert {r.doc_id: r.text for r in left if r.doc_id} == {n: words(n, 5) for n in range(1, 10)}
    assert [r.text for r in left if r.doc_id == 0] == [rows[0][1]]


def test_pipeline_keeps_different_texts_without_or_under_one_id(spark):
    rows = [(None, words(1, 50), "a"), (None, words(2, 50), "a"), (7, words(3, 50), "a"), (7, words(4, 50), "b"),
            (7, words(4, 50), "b"), (None, words(4, 50), "a"), (8, words(3, 50), "a")]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted(
        [(0, words(1, 50)), (0, words(2, 50)), (7, words(3, 50)), (7, words(4, 50))])
    assert corpus_pipeline.mix_sources(spark, left, "").columns == documents(spark, []).columns


def test_operators_take_empty_tables(spark):
    empty = documents(spark, [])
    path = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (tokens.encode_documents(empty, path), quality_rules.rule_ledger(empty),
                   line_dedup.remove_shared_lines(empty), near_dups.near_duplicates(empty),
                   mixing.mix_documents(empty), top_k.top_k(vectors, F.lit(True)),
                   licenses.scan_licenses(empty.select(F.col("doc_id").alias("file_id"),
                                                       F.col("source").alias("path"), "text"))):
        assert result.collect() == []
