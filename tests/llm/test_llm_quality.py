"""The quality classifier tells words from gibberish, and reads texts of any length alike."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sluice.llm import quality
from sluice.llm.words import text_pieces

WORDS = "the order was sent to a warehouse near our harbour and they paid for it with old silver coins".split()


def _gibberish(rng, word):
    """A random word of the same length, made up for the test."""
    return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in word)


def test_gibberish_with_the_word_lengths_of_prose_scores_lower(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(30, 200))]
        good = int(i % 2)
        rows.append((i, " ".join(words if good else [_gibberish(rng, w) for w in words])))
        labels.append((i, good))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = quality.train(docs, spark.createDataFrame(labels[:300], "doc_id bigint, label int"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    held_out = labels[300:]
    assert max(scores[i] for i, good in held_out if not good) < min(scores[i] for i, good in held_out if good)


def test_each_passage_is_encoded_from_its_own_bytes():
    rng = random.Random(5)
    texts = ["", "a", None, "É à ß " * 90, " ".join(rng.choice(WORDS) for _ in range(900)), "x" * 257]
    (piece,) = text_pieces(pa.array(texts))
    edges, first = quality.passages(piece)
    assert edges[0] == 0 and edges[-1] == len(piece.data) and np.diff(edges).max() <= quality.PASSAGE_BYTES
    assert np.array_equal(edges[first], piece.offsets)
    together = quality.passage_features(piece.data, edges)
    alone = [quality.passage_features(piece.data, edges[i:i + 2]) for i in range(len(edges) - 1)]
    assert np.array_equal(together, np.concatenate(alone))


def test_a_long_text_scores_the_same_in_blocks_of_any_size(monkeypatch):
    rng = random.Random(6)
    bags = [np.random.default_rng(i).random((3, quality.FEATURES), np.float32) for i in range(8)]
    model = quality.fit(bags, np.array([0, 1] * 4, np.float32), passes=3)
    (piece,) = text_pieces(pa.array([" ".join(rng.choice(WORDS) for _ in range(20_000)), "short"]))
    whole = quality.text_scores(piece, model)
    monkeypatch.setattr(quality, "_BLOCK", 7)
    assert np.allclose(quality.text_scores(piece, model), whole, atol=1e-5)
