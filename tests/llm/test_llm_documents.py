"""Operators on documents, against plain versions on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import contamination, credentials, jaccard, licenses, mixing, quality, tokens

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, score string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
EMPTY = [None, "", " \n\t ", "one", "one two", "É à\u00a0ß " * 3]


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def table(spark, texts, first=0):
    """Documents with the given texts; the last two columns clash with names that operators add."""
    rows = [(first + i, t, "en" if i % 2 else None, f"src{i % 5}", len(t or ""), "kept?", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def family_texts():
    """Near copies with few and many edits, exact copies, and texts that share one passage."""
    rng = random.Random(5)
    texts = list(EMPTY) + ["one two", "ONE  two"]
    for size in (12, 60, 300):
        base = prose(rng, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    passage = prose(rng, 60)
    texts += [f"{passage} {prose(rng, rng.randrange(2, 40))}" for _ in range(40)]
    return texts


def plain_classes(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets.append(set(runs))
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similarity_classes_equal_all_pairs(spark, family_texts, size, percent):
    found = jaccard.similarity_classes(table(spark, family_texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_classes(family_texts, size, percent)


def test_repeated_shingles_are_counted_in_little_memory():
    texts = ["the same five words stand here " + " ".join(str(i * 400 + k) for k in range(400)) for i in range(8000)]
    batch = pa.record_batch({"text": texts})
    tracemalloc.start()
    try:
        counts, = jaccard._count_repeats(iter([batch]), 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Two runs of five words are in all texts.
    assert counts["seen"].to_pylist() == [8000, 8000]
    assert peak < 4 * batch.nbytes


def test_a_filter_with_few_bits_takes_little_memory_to_collect(spark):
    slots = spark.range(20_000).select((F.col("id") * 13_421 % jaccard.FILTER_BITS).alias("slot"))
    tracemalloc.start()
    found = jaccard._filter_of(slots)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 << 20
    places = np.flatnonzero(np.unpackbits(jaccard._bits(found), bitorder="little"))
    assert places.tolist() == sorted(i * 13_421 % jaccard.FILTER_BITS for i in range(20_000))


def test_similarity_classes_repeated_rows_and_empty_table(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", None])
    found = jaccard.similarity_classes(docs.union(docs), 4, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(0, 0)] * 2 + [(1, 0)] * 2 + [(2, 2)] * 2
    assert jaccard.similarity_classes(docs.limit(0)).count() == 0


def test_one_document_of_each_class_stays(spark, family_texts):
    docs = table(spark, family_texts)
    kept = jaccard.keep_one_of_each_class(spark, docs, "")
    expected = {i for i, (n, root) in plain_classes(family_texts, 5, 80).items() if root == i or n == 0}
    assert {r.doc_id for r in kept.collect()} == expected
    assert kept.columns == docs.columns


def test_rows_without_id_and_repeated_rows_count_as_documents(spark):
    texts = ["a b c d e f", "a b c d e f", "g h i j k l", "m n o p q r", "m n o p q r", None]
    docs = table(spark, texts).withColumn("doc_id", F.expr("case when doc_id in (0, 2, 3, 4, 5) then null else doc_id end"))
    repeated = table(spark, ["s t u v w x"], first=9)
    kept = jaccard.keep_one_of_each_class(spark, docs.union(repeated).union(repeated), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, ""), (0, texts[2]), (0, texts[3]), (1, texts[1]), (9, "s t u v w x")]


def plain_passages(text, items, size=10):
    words, hit, names = WORD.findall(lower(text or "")), set(), set()
    for name, item in items:
        item = WORD.findall(lower(item or ""))
        for i in range(max(len(item) - size, 0) + 1) if item and name is not None else ():
            window = item[i:i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [1 << 25, 60])
def test_passages_equal_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    items = [(i, prose(rng, n, 30)) for i, n in enumerate((3, 9, 10, 11, 25, 40))] + [(7, None), (8, "..."), (None, "a b c")]
    texts = list(EMPTY) + [prose(rng, 200, 30) for _ in range(5)] + ["the " * 500]
    texts += [f"{prose(rng, 20)}. {item.upper()}! {prose(rng, 5)}" for _, item in items[:6]]
    texts += [items[4][1] + " " + items[4][1], " ".join(items[5][1].split()[4:17])]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.find_passages(table(spark, texts), bench).collect()
    for row in found:
        assert (row.found.n_words, row.found.n_hit, row.found["items"]) == plain_passages(texts[row.doc_id], items)
        assert sum(s.last - s.first + 1 for s in row.found.spans) == row.found.n_hit
    none = contamination.find_passages(table(spark, texts), bench.limit(0)).where("found.n_hit > 0")
    assert none.count() == 0 and contamination.find_passages(table(spark, []), bench).count() == 0


def test_removed_passages_leave_the_rest(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    texts = [f"Before it. {item.title()}, after it.", item, "untouched  text", None, ""]
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    docs = table(spark, texts).drop("found")
    kept = {r.doc_id: r for r in contamination.remove_passages(docs, bench).collect()}
    assert {i: r.text for i, r in kept.items()} == {0: "Before it. , after it.", 2: texts[2], 3: None, 4: ""}
    assert kept[0].n_chars == len(kept[0].text)


# Credentials made up for the test.
CREDENTIAL_TEXTS = [
    "É password=abcd1234 token: 'short' API-KEY=abcdefgh apikey = \"zyxwvuts\" AKIA0123456789AB AKIA123",
    "secret=token:abcdefgh and " + "0123456789abcdef" * 2 + "0 end", "AKIAAKIA" + "Z" * 12, "PassWord:=x", "token=" + "f" * 40,
    "random aGk3Zx9QpL2vTn8RwY4sKd7Jm5 here", "a checksum " + "AB12" * 16, "5b2c1a9e-1111-4222-8333-0123456789ab",
    "thisisaverylongordinaryword and_some_long_snake_case_name"]


def plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def test_secrets_equal_plain_patterns_and_random_strings_are_added(spark):
    texts = CREDENTIAL_TEXTS + EMPTY
    rows = credentials.find_secrets(table(spark, texts)).collect()
    for row in rows:
        known = [(s.first, credentials.KINDS.index(s.kind), s.last) for s in row.secrets if s.kind != "random"]
        assert known == plain_secrets(texts[row.doc_id] or "")
    random_strings = {r.doc_id: texts[r.doc_id][s.first:s.last] for r in rows for s in r.secrets if s.kind == "random"}
    assert random_strings == {5: "aGk3Zx9QpL2vTn8RwY4sKd7Jm5"}


def test_random_keys_are_found_behind_long_paths(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    path = "https://hooks.example.com/example/services/incoming/webhook/messages/"
    # Keys made up for the test.
    keys = ["7" + "".join(rng.choices(letters, k=22)) + "x" for _ in range(200)]
    docs = table(spark, [f"Send it to {path}{key} now" for key in keys] + [f"Send it to {path}latest-release-notes-2024/index now"])
    masked = {r.doc_id: r.text for r in credentials.mask_document_secrets(spark, docs, "").collect()}
    assert all(masked[i] == f"Send it to {path}[secret] now" or key not in masked[i] for i, key in enumerate(keys))
    assert masked[len(keys)].endswith("latest-release-notes-2024/index now")


def test_masked_documents_hold_no_secret(spark):
    docs = table(spark, CREDENTIAL_TEXTS + EMPTY)
    masked = credentials.mask_document_secrets(spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert credentials.find_secrets(masked).where(F.size("secrets") > 0).count() == 0
    assert {r.doc_id: r.text for r in masked.collect()}[5] == "random [secret] here"


def test_licenses_report_phrases_and_drop_contained_detections(spark):
    texts = ["É x. Released UNDER the MIT-License. Again under\nthe mit license", "Apache License, Version 2.0", "(CC BY-NC) cc_by nc",
             "Licensed under the GNU General Public License, version 3", "summit licenses", "All rights reserved"] + EMPTY
    rows = {r.doc_id: r.licenses for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert [rows[i].n_words for i in range(len(texts))] == [len(WORD.findall(lower(t or ""))) for t in texts]
    assert [(rows[i].places, rows[i].base_labels) for i in range(5)] == [
        ([3, 8], ["mit"]), ([0], ["apache-2"]), ([0, 3], ["cc-by-nc"]), ([], []), ([], [])]
    labels = [sorted({d.label for d in rows[i].detections}) for i in range(len(texts))]
    assert labels == [["mit"], ["apache-2"], ["cc-by-nc"], ["gpl-3"], [], ["all-rights-reserved"]] + [[]] * len(EMPTY)


@pytest.mark.parametrize("text, label", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\")", "mit"),
    ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", "bsd-3.clause"),
    ("licensed under the GPL", "gpl"), ("GPLv3", "gpl-3"), ("LGPL v2.1", "lgpl-2.1"), ("BSD 3-Clause License", "bsd-3.clause"),
    ("Apache 2.0 license", "apache-2"), ("Licensed under Apache 2.0", "apache-2"), ("CC0", "cc0"), ("MPL-2.0", "mpl-2"),
    ("Apache 2.0 was a web server", None), ("She went to MIT", None)])
def test_licence_texts_and_short_names(text, label):
    assert {found[2] for found in licenses.detect(text)[1]} == ({label} if label else set())


def test_quality_classifier_learns_bad_passages_from_document_labels(spark):
    rng = random.Random(9)
    texts, labels = list(EMPTY), []
    for i in range(len(EMPTY), 300):
        parts = [prose(rng, 60).replace("w", "word") for _ in range(rng.randrange(1, 5))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), " ".join(f"{w}$$$" for w in prose(rng, 40).split()))
        texts.append("\n".join(parts))
        labels.append((i, int(i % 3 > 0)))
    docs = table(spark, texts)
    model = quality.train(docs, spark.createDataFrame(labels[:200] + [(None, 1), (3, None)], "doc_id bigint, label int"))
    scored = quality.score_quality(docs, model)
    scores = {r.doc_id: r.score for r in scored.collect()}
    held_out = labels[200:]
    assert sum((scores[i] >= 0.5) == bool(label) for i, label in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in scores.values()) and set(scored.columns) == set(docs.columns)
    untrained = quality.train(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_budget_goes_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 500.0), ("b", "x", 500.0)], "d string, l string, capacity double")
    weights = spark.createDataFrame([("b", 3.0)], "path string, weight double")
    found = {(r.d, r.l): r.budget for r in mixing.leaf_budgets(leaves, ["d", "l"], weights, 400).collect()}
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 300})
    found = {(r.d, r.l): r.budget for r in mixing.leaf_budgets(leaves, ["d", "l"], weights, 800).collect()}
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 500})


def test_mixed_sources_meet_their_budgets(spark):
    rng = random.Random(1)
    docs = table(spark, [prose(rng, rng.randrange(1, 50)) for _ in range(600)] + EMPTY)
    weights = spark.createDataFrame([("src0", 5.0), ("src1", 0.0)], "path string, weight double")
    size = F.greatest(F.lit(1), F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(1))).cast("bigint")
    mixed = mixing.mix_sources(docs.withColumn("epochs", F.lit("old")), ["source"], weights, budget=6000, max_epochs=3, tokens=size)
    used = {r.source: (r.t, r.e) for r in mixed.groupBy("source").agg(
        F.sum(size * F.col("epochs")).alias("t"), F.max("epochs").alias("e")).collect()}
    assert "src1" not in used and max(e for _, e in used.values()) <= 3
    assert used["src0"][0] == pytest.approx(3750, abs=60) and used["src2"][0] == pytest.approx(750, abs=60)
    everything = mixing.mix_sources(docs, ["lang", "source"], weights.limit(0))
    assert everything.columns == [*docs.columns, "epochs"]
    assert mixing.mix_sources(docs.limit(0), ["source"], weights).count() == 0


def test_mix_counts_the_tokens_of_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "and", "people"], k=40)) if i % 2 else " ".join(f"{rng.random()}" for _ in range(8))
             for i in range(400)] + [None, ""]
    encoding = tokens.encoding_of(tokens.broadcast_ranks(spark).value)
    sizes = [max(1, len(encoding.encode_ordinary(t or ""))) for t in texts]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "words").otherwise("numbers"))
    assert {r.doc_id: r.tokens for r in tokens.count_tokens(docs).collect()} == dict(enumerate(sizes))
    mixed = mixing.mix_sources(docs, ["lang"], spark.createDataFrame([], "path string, weight double"), budget=6000).collect()
    used = [sum(sizes[r.doc_id] * r.epochs for r in mixed if r.lang == lang) for lang in ("words", "numbers")]
    assert used == pytest.approx([3000, 3000], abs=max(sizes))


def test_long_texts_are_counted_in_parts(spark):
    encoding = tokens.encoding_of(tokens.broadcast_ranks(spark).value)
    text = "some words,  and 12 more\n of them " * 8_000
    assert tokens.token_count(text, encoding) == len(encoding.encode_ordinary(text))
    assert tokens.token_count(" " * 1_000_000 + "x", encoding) > 0


def test_one_string_of_thousands_of_random_keys(spark):
    rng = random.Random(8)
    # Random letters and digits that only look like keys.
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=32)) for _ in range(4000)]
    text = "".join(f"incoming/service/messages/holiday/pictures/children/summer/weather/{key}/" for key in keys)
    found = credentials.find_secrets(table(spark, [text])).first().secrets
    assert len({text[s.first:s.last].strip("/").rsplit("/", 1)[-1] for s in found} & set(keys)) > 3800


def test_weightless_leaves_take_no_budget_from_others(spark):
    leaves = spark.createDataFrame([("a", "x", 600.0), ("a", "y", 600.0), ("b", "x", 1000.0)], "d string, l string, capacity double")
    weights = spark.createDataFrame([("a/y", 0.0), ("a", 9.0)], "path string, weight double")
    found = {(r.d, r.l): r.budget for r in mixing.leaf_budgets(leaves, ["d", "l"], weights, 1000).collect()}
    assert found == pytest.approx({("a", "x"): 600, ("b", "x"): 400})
