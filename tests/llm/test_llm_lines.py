"""Removal of lines that documents share, against a plain version and the SQL of the expected result."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import duckdb
import pytest

from sluice.llm.lines import DOCUMENT_LINES_SQL, document_lines, drop_repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def key(line):
    return line.translate(LOWER).strip(" \t\n\x0b\f\r")


def plain(rows, min_length=10, max_documents=1):
    """Text, number of lines and number of dropped lines per row of (doc_id, text)."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_length:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) <= max_documents or min(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("max_documents", [1, 3])
def test_equals_the_plain_version_on_odd_texts(spark, max_documents):
    rng = random.Random(3)
    pool = ["A shared footer line", "  a SHARED footer line\r", "short", "", "  no-break space  ", "ÄÖÜ äöü ÄÖÜ",
            "äöü äöü äöü", "0123456789", "012345678", *(f"line number {i}" for i in range(30))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "0123456789\n" * 3000), (None, "A shared footer line"),
             (None, None), (5, "another text of document five\nA shared footer line"), rows[7], rows[7]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, n_lines string, line int")
    found = drop_repeated_lines(docs, max_documents=max_documents)
    assert found.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    got = sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()), key=str)
    assert got == plain(rows, max_documents=max_documents)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_document_lines_equal_the_sql(spark, medium_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(medium_dir, 'documents.parquet')}')")
    want = con.execute(f"SELECT doc_id, n_lines, n_dropped, kept_sha256 FROM ({DOCUMENT_LINES_SQL})").fetchall()
    got = document_lines(spark, medium_dir).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert any(r.n_dropped for r in got) and any(r.kept_sha256 == hashlib.sha256(b"").hexdigest() for r in got)
