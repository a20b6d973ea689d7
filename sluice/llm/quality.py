"""A quality classifier for documents: attention over the passages of a text.

Only whole documents carry labels, while what makes one bad may sit in a single
passage. The model encodes every passage, learns from the document labels which
passages matter (gated attention), and scores the weighted sum of the encoded
passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import with_fields
from sluice.llm.words import ALPHANUMERIC, NON_SPACE, TextPiece, find_words, hash_words, text_pieces

PASSAGE_BYTES = 256
# Passages encoded at a time, so memory does not grow with a text's features.
_BLOCK = 4096
_KIND_PAIRS, _LETTER_RUNS = 256, 512
FEATURES = _KIND_PAIRS + _LETTER_RUNS + 2
_HIDDEN = 24

# Kinds of bytes: lower case, upper case, digits and non-ASCII are one kind
# each, every other byte is its own.
_KIND = np.arange(256, dtype=np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 128
# Letters count in lower case, everything between words as one space.
_LETTER = np.where(ALPHANUMERIC, np.arange(256), 32).astype(np.int64)
_LETTER[65:91] += 32


class Model(NamedTuple):
    """Weights of the passage encoder, the attention gates and the output."""

    encode: np.ndarray
    encode_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray


def passages(piece: TextPiece) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of all texts begin and end, and the number of each text's first passage.

    A text is cut into passages of equal length, up to 256 bytes; an empty text
    has one empty passage.
    """
    sizes = np.diff(piece.offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(counts)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    starts = np.repeat(piece.offsets[:-1], counts) + place * np.repeat(sizes, counts) // np.repeat(counts, counts)
    return np.concatenate((starts, piece.offsets[-1:])), first


def _shares(passage: np.ndarray, values: np.ndarray, buckets: int, total: int) -> np.ndarray:
    counts = np.bincount(passage * buckets + values % 65_521 % buckets, minlength=total * buckets).reshape(total, buckets)
    return counts / np.maximum(1, np.bincount(passage, minlength=total))[:, None]


def passage_features(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Features of the passages between ``edges``, each from its own bytes alone.

    They are the shares of hashed runs of three letters, which tell words and
    languages from gibberish; the shares of hashed pairs of neighbouring byte
    kinds; and how often a word repeats one of the two words before it.
    """
    data, edges, total = data[edges[0]:edges[-1]], edges - edges[0], len(edges) - 1
    passage = np.repeat(np.arange(total), np.diff(edges))
    ahead = [np.concatenate((data[i:], np.zeros(min(i, len(data)), np.uint8))) for i in (1, 2)]
    for distance, following in enumerate(ahead, 1):
        for back in range(1, distance + 1):
            following[edges[1:][edges[1:] >= back] - back] = 0
    pairs = _KIND[data] * 1021 + _KIND[ahead[0]] * 337
    runs = _LETTER[data] * 7919 + _LETTER[ahead[0]] * 104_729 + _LETTER[ahead[1]] * 15_485_863
    repeats = np.zeros((total, 2))
    words = find_words(TextPiece(0, data, edges), NON_SPACE)
    if len(words.starts):
        hashes, at = hash_words(data, words), passage[words.starts]
        in_passage = np.maximum(1, np.bincount(at, minlength=total))
        for back in (1, 2):
            same = np.flatnonzero((hashes[back:] == hashes[:-back]) & (at[back:] == at[:-back]))
            repeats[:, back - 1] = np.bincount(at[same + back], minlength=total) / in_passage
    return np.sqrt(np.hstack([_shares(passage, pairs, _KIND_PAIRS, total), _shares(passage, runs, _LETTER_RUNS, total),
                              repeats]), dtype=np.float32, casting="same_kind")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _encode(model: Model, features: np.ndarray):
    """Encoded passages, and what the gated attention makes of them."""
    hidden = np.tanh(features @ model.encode + model.encode_bias)
    content, gate = np.tanh(hidden @ model.content), _sigmoid(hidden @ model.gate)
    return hidden, content, gate, (content * gate) @ model.attend


def _pool(model: Model, hidden: np.ndarray, logits: np.ndarray, first: np.ndarray):
    """Attention weights, the weighted sum of each text's passages, and its score."""
    sizes = np.diff(first)
    weights = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first[:-1]), sizes))
    weights /= np.repeat(np.add.reduceat(weights, first[:-1]), sizes)
    pooled = np.add.reduceat(hidden * weights[:, None], first[:-1], axis=0)
    return weights, pooled, _sigmoid(pooled @ model.score + model.bias[0])


def _gradients(model: Model, features, first, labels) -> Model:
    hidden, content, gate, logits = _encode(model, features)
    weights, pooled, score = _pool(model, hidden, logits, first)
    sizes = np.diff(first)
    error = (score - labels) / len(labels)
    spread = np.repeat(error, sizes)
    value = hidden @ model.score
    to_logits = weights * spread * (value - np.repeat(pooled @ model.score, sizes))
    mixed = to_logits[:, None] * model.attend
    to_content, to_gate = mixed * gate * (1 - content ** 2), mixed * content * gate * (1 - gate)
    to_hidden = ((weights * spread)[:, None] * model.score + to_content @ model.content.T
                 + to_gate @ model.gate.T) * (1 - hidden ** 2)
    return Model(features.T @ to_hidden, to_hidden.sum(0), hidden.T @ to_content, hidden.T @ to_gate,
                 (content * gate).T @ to_logits, pooled.T @ error, np.array([error.sum()]))


def fit(bags: list[np.ndarray], labels: np.ndarray, passes: int = 40, batch: int = 64,
        rate: float = 0.01, seed: int = 7) -> Model:
    """Learn the weights by gradient descent with adaptive moments.

    ``bags`` has one passage matrix per document. Without documents, every text
    scores 0.5.
    """
    random = np.random.default_rng(seed)
    shapes = ((FEATURES, _HIDDEN), (_HIDDEN,), (_HIDDEN, _HIDDEN), (_HIDDEN, _HIDDEN), (_HIDDEN,), (_HIDDEN,), (1,))
    weights = [random.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) * (len(s) > 1 or s[0] > 1) for s in shapes]
    weights[1] *= 0
    if not bags:
        weights[5] *= 0
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    steps, planned = 0, passes * -(-len(bags) // batch)
    for _ in range(passes if bags else 0):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            first = np.concatenate(([0], np.cumsum([len(bags[i]) for i in chosen])))
            features = np.concatenate([bags[i] for i in chosen]).astype(np.float32)
            steps += 1
            step_rate = rate * (1 - steps / (planned + 1))
            for w, (mean, square), g in zip(weights, moments, _gradients(Model(*weights), features, first, labels[chosen])):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g ** 2 - square)
                w -= step_rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
    return Model(*weights)


def _bags(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_pieces(batch.column("text")):
            edges, first = passages(piece)
            rows = []
            for a, b in zip(first[:-1], first[1:]):
                # Neighbouring passages are encoded together; of a long text, each chosen one alone.
                cuts = [(a, b)] if b - a <= most else [(i, i + 1) for i in np.linspace(a, b - 1, most).astype(np.int64)]
                rows.append(b"".join(passage_features(piece.data, edges[i:j + 1]).astype(np.float16).tobytes() for i, j in cuts))
            yield pa.record_batch({"label": batch.column("label").slice(piece.row, len(rows)),
                                   "order": batch.column("order").slice(piece.row, len(rows)),
                                   "passages": pa.array(rows, pa.binary())})


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000, passages_each: int = 64) -> Model:
    """Fit the classifier on at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad); rows with a
    null in either are skipped. The sample is drawn by a hash of the id. From a
    long document, ``passages_each`` passages are learned from, evenly spread
    over its whole text. So what the driver program holds is bounded by both
    numbers, whatever the corpus and its texts are.
    """
    chosen = (labels.where("doc_id is not null and label is not null").select("doc_id", "label")
              .withColumn("order", F.xxhash64(F.lit("quality"), "doc_id")).orderBy("order", "label").limit(sample))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "order")
            .mapInArrow(partial(_bags, most=passages_each), "label int, order bigint, passages binary").toArrow())
    # The bags are views of the collected rows, not copies.
    order = pc.sort_indices(rows, [(name, "ascending") for name in ("order", "label", "passages")]).to_pylist()
    bags = [np.frombuffer(rows["passages"][i].as_buffer(), np.float16).reshape(-1, FEATURES) for i in order]
    return fit(bags, rows["label"].to_numpy()[order].astype(np.float32))


def text_scores(piece: TextPiece, model: Model) -> np.ndarray:
    """The score of each text, from all its passages."""
    edges, first = passages(piece)
    hidden, logits = [], []
    for at in range(0, int(first[-1]), _BLOCK):
        encoded = _encode(model, passage_features(piece.data, edges[at:at + _BLOCK + 1]))
        hidden.append(encoded[0])
        logits.append(encoded[-1])
    return _pool(model, np.concatenate(hidden), np.concatenate(logits), first)[-1]


def _scores(batches: Iterator[pa.RecordBatch], model: Model, name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_scores(piece, model) for piece in text_pieces(batch.column("text"))]
        score = pa.array(np.concatenate(found).astype(np.float64) if found else [], pa.float64())
        kept = [c for c in batch.schema.names if c != name]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), score], [*kept, name])


def score_quality(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add the probability that each document is good, 0 to 1, from its whole text.

    Null and empty texts are scored as one empty passage. Equal texts get equal
    scores. All other columns are kept, except that a column called ``name`` is
    replaced.
    """
    documents = documents.drop(name)
    return documents.mapInArrow(partial(_scores, model=model, name=name), with_fields(documents, f"`{name}` double"))


def quality_labels(spark, tables_dir: str) -> DataFrame:
    """Document quality labels that may be learned from; a third is held out by id."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.where(~is_held_out()).select("doc_id", F.col("quality").alias("label"))


def is_held_out():
    """Whether a document's label is kept for measuring the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from the labels not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, quality_labels(spark, tables_dir))
    scored = score_quality(documents, model).drop("text")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(spark, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier accepts, with their columns."""
    model = train(documents, quality_labels(spark, tables_dir))
    return score_quality(documents, model, "quality_score").where("quality_score >= 0.5").drop("quality_score")
