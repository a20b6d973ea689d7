"""Detect licence notices in texts by ordered signature rules.

Every rule is a pattern over a text's words with a label and a priority. A scan
for a few keywords decides which rules are tried at all. Where detections
overlap, one that lies inside a detection of the same or a higher priority is
dropped, so "Apache License, Version 2.0" does not also count as plain "Apache".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import with_fields
from sluice.llm.words import ALPHANUMERIC, find_words, text_pieces

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that are always reported, wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Licence families: label, keyword that a mention must contain, names as patterns
# over lower-case words, versions, and the identifier's words.
_FAMILIES = [
    ("agpl", "affero", "(?:gnu )?affero general public license|agpl", ("3", "1"), "agpl"),
    ("apache", "apache", "apache (?:software )?license", ("2", "1 1", "1 0"), "apache"),
    ("artistic", "artistic", "(?:perl )?artistic license", ("2", "1"), "artistic"),
    ("boost", "boost", "boost software license", ("1",), "bsl"),
    ("bsd", "bsd", "(?:new |simplified |revised |modified )?bsd(?: style)? license|bsd licen[cs]e", ("2 clause", "3 clause", "4 clause"), "bsd"),
    ("cddl", "distribution", "common development and distribution license", ("1 1", "1 0"), "cddl"),
    ("cecill", "cecill", "cecill(?: free software)?(?: license)?", ("2 1", "2", "1"), "cecill"),
    ("epl", "eclipse", "eclipse public license", ("2", "1"), "epl"),
    ("eupl", "european", "european union public licen[cs]e", ("1 2", "1 1"), "eupl"),
    ("gfdl", "documentation", "(?:gnu )?free documentation license", ("1 3", "1 2", "1 1"), "gfdl"),
    ("gpl", "gnu", "gnu general public license|gnu gpl", ("3", "2", "1"), "gpl"),
    ("isc", "isc", "isc license", (), "isc"),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public license|gnu lgpl", ("3", "2 1", "2"), "lgpl"),
    ("mit", "mit", "mit license|mit licence", (), "mit"),
    ("mpl", "mozilla", "mozilla public license", ("2", "1 1", "1 0"), "mpl"),
    ("ms-pl", "microsoft", "microsoft public license", (), "ms pl"),
    ("odbl", "database", "open (?:data commons )?(?:open )?database license", ("1",), "odbl"),
    ("ofl", "font", "(?:sil )?open font license", ("1 1", "1 0"), "ofl"),
    ("psf", "python", "python software foundation license", ("2",), "psf"),
    ("unlicense", "unlicense", "(?:the )?unlicense", (), "unlicense"),
    ("vim", "vim", "vim license", (), "vim"),
    ("wtfpl", "wtfpl", "wtfpl", ("2",), "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? license", (), "zlib"),
    ("zpl", "zope", "zope public license", ("2 1", "2 0"), "zpl"),
]
# Creative Commons variants: label, words of the short form, of the long form.
_COMMONS = [
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"), ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "by sa", "attribution share ?alike"), ("cc-by", "by", "attribution"), ("cc0", "0|cc0|zero", "zero"),
]
# Ways to put a work under a licence, from the firmest to a bare mention:
# name, pattern around the licence, priority, weight of the evidence.
_FORMS = [
    ("grant", "(?:licensed|released|distributed|published|available|covered|redistribute it|provided) under (?:the )?(?:terms of )?(?:the )?{}", 4, 0.98),
    ("identifier", "spdx license identifier {}", 4, 0.99),
    ("terms", "(?:terms of|subject to|governed by|see) (?:the )?{}", 3, 0.9),
    ("mention", "{}", 2, 0.7),
]
# Short names that stand for a licence by themselves: label, keyword, pattern.
_SHORT_NAMES = [
    *((f"{name}{label}", name, f"{name} ?(?:version |v ?)?{version}" if version else name)
      for name, versions in (("agpl", ("3", "1")), ("gpl", ("3", "2", "1")), ("lgpl", ("3", "2 1", "2")), ("mpl", ("2 0", "1 1")))
      for version, label in (*((v, f"-{v.removesuffix(' 0').replace(' ', '.')}") for v in versions), ("", "")) if version or name != "mpl"),
    *((f"bsd-{n}.clause", "bsd", f"bsd {n} clause(?: licen[cs]e)?|{n} clause bsd(?: licen[cs]e)?") for n in (2, 3, 4)),
    *((f"apache-{v.replace(' ', '.')}", "apache", f"apache ?(?:version |v ?)?{v}(?: 0)? licen[cs]e") for v in ("2", "1 1")),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
]
# Names that only stand for a licence where a work is put under them.
_GRANTED_NAMES = [("apache-2", "apache", "apache ?(?:version |v ?)?2(?: 0)?"), ("mit", "mit", "mit"), ("bsd", "bsd", "bsd"), ("isc", "isc", "isc")]
# Sentences of the licence texts: label, keyword, pattern.
_SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3.clause", "endorse", "neither the names? of (?:[^ ]+ ){1,20}?may be used to endorse or promote products derived from this software"),
    ("bsd-4.clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2", "applicable", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2", "contributor", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide"),
    ("zlib", "altered", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("gpl-2", "guarantee", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3", "guarantee", "the gnu general public license is intended to guarantee your freedom to share and change all versions of a program"),
    ("lgpl-2.1", "guarantee", "the gnu general public licenses are intended to guarantee your freedom to share and change free software"),
    ("lgpl-3", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("agpl-3", "cooperation", "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("mpl-2", "source", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "accompanying", "the accompanying program is provided under the terms of this eclipse public license"),
    ("gfdl", "textbook", "to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("ms-pl", "governs", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("artistic", "package", "the intent of this document is to state the conditions under which a package may be copied"),
    ("ofl", "collaborative", "to stimulate worldwide development of collaborative font projects"),
    ("psf", "licensee", "psf is making python available to licensee on an as is basis"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived", "has waived all copyright and related or neighboring rights"),
]
# Notices that name no licence: label, keyword, pattern, priority, weight.
_NOTICES = [
    ("all-rights-reserved", "reserved", "all rights reserved", 1, 0.6),
    ("public-domain", "domain", "(?:in|into|to) the public domain", 1, 0.8),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]", 0, 0.3),
    ("proprietary", "proprietary", "proprietary and confidential", 1, 0.8),
]


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    priority: int
    weight: float
    phrase: bool = False


def _pattern(text: str) -> re.Pattern:
    return re.compile(f"(?<= )(?:{text})(?= )")


@cache
def signature_rules() -> dict[str, list[Rule]]:
    """All rules by the keyword that a text must contain for them to be tried.

    Each licence gets one rule for every form, with every version and without,
    and one for each characteristic sentence of its text.
    """
    rules: dict[str, list[Rule]] = {}
    for phrase, label in PHRASES.items():
        rules.setdefault(phrase.split()[-1 if "cc" in phrase else -2], []).append(Rule(label, _pattern(phrase), 5, 0.95, True))
    for label, keyword, names, versions, short in _FAMILIES:
        for form, around, priority, weight in _FORMS:
            for version in (*versions, ""):
                if form == "identifier":
                    name, gate = f"{short} {version}".strip(), "spdx"
                else:
                    name = f"(?:{names})" + (f"(?: version| v)? {version}" if version else "")
                    gate = keyword
                full = f"{label}-{version.replace(' ', '.')}" if version else label
                rules.setdefault(gate, []).append(Rule(full, _pattern(around.format(name)), priority, weight))
    for label, short, long in _COMMONS:
        for form, around, priority, weight in _FORMS:
            for gate, name in (("cc", f"cc (?:{short})"), ("commons", f"creative commons (?:{long})")):
                gate = "spdx" if form == "identifier" else gate
                rules.setdefault(gate, []).append(Rule(label, _pattern(around.format(name)), priority, weight))
    for names, forms in ((_SHORT_NAMES, _FORMS), (_GRANTED_NAMES, _FORMS[:1])):
        for label, keyword, name in names:
            for form, around, priority, weight in forms:
                if form != "identifier":
                    rules.setdefault(keyword, []).append(Rule(label, _pattern(around.format(f"(?:{name})")), priority, weight))
    for label, keyword, text in _SENTENCES:
        rules.setdefault(keyword, []).append(Rule(label, _pattern(text), 4, 0.97))
    for label, keyword, text, priority, weight in _NOTICES:
        rules.setdefault(keyword, []).append(Rule(label, _pattern(text), priority, weight))
    return rules


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword in signature_rules():
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()
    return automaton


def detect(text: str) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, float]]]:
    """The fixed phrases with their first words' numbers, and all detections that are kept.

    A detection has its first and last word, label and weight.
    """
    text = text.encode(errors="replace").lower().decode()  # lower-cases A-Z alone
    gates = {keyword for _, keyword in _keywords().iter(text)}
    if not gates:
        return [], []
    line = f" {' '.join(_WORD.findall(text))} "
    phrases, found = [], []
    for gate in sorted(gates):
        for rule in signature_rules()[gate]:
            for match in rule.pattern.finditer(line):
                found.append((-rule.priority, match.start() - match.end(), match.start(), match.end(), rule))
    found.sort(key=lambda x: (*x[:4], x[4].label))
    kept: list[tuple[int, int, str, float]] = []
    spans: list[tuple[int, int]] = []
    for _, _, start, end, rule in found:
        if rule.phrase or not any(a <= start and end <= b for a, b in spans):
            first = line.count(" ", 0, start) - 1
            kept.append((first, first + line.count(" ", start, end), rule.label, rule.weight))
            spans.append((start, end))
            if rule.phrase:
                phrases.append((first, rule.label))
    return sorted(phrases), sorted(kept)


_FOUND = ("struct<n_words:bigint, places:array<bigint>, base_labels:array<string>, "
          "detections:array<struct<first:bigint, last:bigint, label:string, weight:double>>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    detection = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("weight", pa.float64())])
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string())),
                      ("detections", pa.list_(detection))])
    for batch in batches:
        texts, rows = batch.column("text"), []
        for piece in text_pieces(texts):
            counts = np.diff(find_words(piece, ALPHANUMERIC).first).tolist()
            for row, count in enumerate(counts, piece.row):
                phrases, kept = detect(texts[row].as_py() or "")
                rows.append({
                    "n_words": count, "places": [first for first, _ in phrases],
                    "base_labels": sorted({label for _, label in phrases}),
                    "detections": [dict(zip(("first", "last", "label", "weight"), x)) for x in kept]})
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(rows, kind)], [*names, "licenses"])


def find_licenses(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by a column ``licenses`` with what each whole text says of its licence.

    It holds ``n_words``, the ``places`` and ``base_labels`` of the fixed
    phrases, and all ``detections`` kept, in text order, each with its words,
    label and weight. Words are runs of letters, digits and non-ASCII
    characters, A-Z lower-cased. Null and empty texts have none. Other columns
    are kept, except one named ``licenses``.
    """
    documents = documents.drop("licenses")
    return documents.mapInArrow(_scan, with_fields(documents.drop("text"), f"licenses {_FOUND}"))


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licence labels of every document; the score is the weight of the firmest evidence."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    labels = F.array_sort(F.array_distinct(F.transform("licenses.detections", lambda d: d["label"])))
    return found.select(
        "doc_id", "licenses.n_words", F.size("licenses.places").cast("bigint").alias("n_base"),
        F.array_min("licenses.places").alias("first_word"), F.array_max("licenses.places").alias("last_word"),
        F.array_join("licenses.base_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses.detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"))
