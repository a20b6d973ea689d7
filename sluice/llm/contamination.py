"""Find and cut benchmark passages in training documents.

Every run of ten consecutive words of a benchmark item is a test phrase. The
documents of a shard are written as one sequence of numbered words and put into
an FM-index, which finds all places of all phrases; overlapping places merge
into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.fm_index import FMIndex
from sluice.llm.store import with_fields
from sluice.llm.words import ALPHANUMERIC, TextPiece, find_words, hash_words, text_pieces

PHRASE_WORDS = 10
# Bytes of benchmark text per broadcast; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20
# Words and separators per index.
SHARD_SYMBOLS = 2_000_000
# Bytes of text whose words are gathered at a time.
_SHARD_BYTES = 12 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = ("struct<n_words:bigint, n_hit:bigint, spans:array<struct<first:bigint, last:bigint>>, "
         "items:array<string>>")


class Phrases(NamedTuple):
    """Distinct test phrases over a vocabulary of word hashes, and the items each comes from."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def collect_phrases(items: list[tuple[str, str]], size: int = PHRASE_WORDS) -> Phrases:
    """Cut items into phrases of ``size`` words; a shorter item is one phrase."""
    found: dict[tuple[int, ...], dict[str, None]] = {}
    texts = pa.array([text for _, text in items], pa.string())
    for piece in text_pieces(texts):
        words = find_words(piece, ALPHANUMERIC)
        hashes = hash_words(piece.data, words).tolist()
        for row, (first, last) in enumerate(zip(words.first[:-1], words.first[1:]), piece.row):
            for at in range(first, max(last - size, first) + 1) if last > first else ():
                found.setdefault(tuple(hashes[at:min(at + size, last)]), {})[items[row][0]] = None
    vocabulary = np.unique(np.array([w for phrase in found for w in phrase], dtype=np.uint64))
    numbers = np.zeros((len(found), size), dtype=np.int64)
    for row, phrase in enumerate(found):
        numbers[row, size - len(phrase):] = np.searchsorted(vocabulary, np.array(phrase, dtype=np.uint64)) + 1
    return Phrases(vocabulary, numbers, np.array([len(p) for p in found], dtype=np.int64), [list(v) for v in found.values()])


def _shards(numbers: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers with one separator between runs, and each one's place among the words.

    Words outside the vocabulary and ends of texts separate. A shard ends at a
    separator, so no phrase is cut.
    """
    known = np.flatnonzero(numbers)
    if not len(known):
        return
    text = np.searchsorted(breaks, known, side="right")
    gap = np.concatenate(([True], (np.diff(known) > 1) | (np.diff(text) > 0)))
    starts = np.flatnonzero(gap)
    at = 0
    while at < len(starts):
        last = int(np.searchsorted(starts + np.arange(len(starts)), starts[at] + at + SHARD_SYMBOLS, side="right"))
        last = max(last - 1, at + 1) if last < len(starts) else len(starts)
        begin, end = starts[at], starts[last] if last < len(starts) else len(known)
        place = np.arange(end - begin) + np.cumsum(gap[begin:end])
        symbols = np.zeros(end - begin + last - at + 1, dtype=np.int64)
        where = np.zeros(len(symbols), dtype=np.int64)
        symbols[place], where[place] = numbers[known[begin:end]], known[begin:end]
        yield symbols, where
        at = last


def search_texts(piece: TextPiece, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[dict[str, None]]]:
    """Each text's first word, the marks of words inside a phrase, and the items found per text."""
    words = find_words(piece, ALPHANUMERIC)
    hashes = hash_words(piece.data, words)
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    items: list[dict[str, None]] = [{} for _ in range(len(piece.offsets) - 1)]
    if len(phrases.vocabulary):
        at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        numbers = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
        for symbols, where in _shards(numbers, words.first[1:]):
            index = FMIndex(symbols)
            phrase, place = index.locate(*index.search(phrases.words, phrases.lengths))
            begin = where[place]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + phrases.lengths[phrase], -1)
            text = np.searchsorted(words.first, begin, side="right") - 1
            for row, number in np.unique(np.stack((text, phrase)), axis=1).T.tolist():
                items[row].update(dict.fromkeys(phrases.items[number]))
    return words.first, np.cumsum(change[:-1]) > 0, items


def _search(batches: Iterator[pa.RecordBatch], phrases, keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        earlier = batch.column("found") if "found" in batch.schema.names else None
        kept = [c for c in batch.schema.names if c != "found" and (keep_text or c != "text")]
        for piece in text_pieces(batch.column("text"), _SHARD_BYTES):
            first, hit, items = search_texts(piece, phrases.value)
            rows = []
            for row, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                marks = hit[begin:end]
                if earlier is not None:
                    before = earlier[piece.row + row].as_py()
                    items[row].update(dict.fromkeys(before["items"]))
                    for span in before["spans"]:
                        marks[span["first"]:span["last"] + 1] = True
                edges = np.flatnonzero(np.diff(marks, prepend=False, append=False)).tolist() if marks.any() else []
                spans = [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])]
                rows.append({"n_words": end - begin, "n_hit": int(marks.sum()), "spans": spans, "items": sorted(items[row])})
            found = pa.array(rows, pa.struct([
                ("n_words", pa.int64()), ("n_hit", pa.int64()),
                ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                ("items", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(piece.row, len(rows)) for c in kept), found], [*kept, "found"])


def find_passages(documents: DataFrame, benchmark: DataFrame, keep_text: bool = True,
                  size: int = PHRASE_WORDS) -> DataFrame:
    """Add a column ``found`` that says where each document repeats benchmark phrases.

    It holds ``n_words``, ``n_hit`` (words inside any phrase), the merged
    ``spans`` of those words (counted from 0, ``last`` included) and the sorted
    ids of the ``items`` whose phrases occur. Words are runs of letters, digits
    and non-ASCII characters, A-Z lower-cased. Null and empty texts have no
    words. Benchmark rows with a null id or without words have no phrase, and
    an empty benchmark finds nothing. The other columns are kept, apart from
    one named ``found``, and ``text`` unless ``keep_text``.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = documents.drop("found")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        phrases = spark.sparkContext.broadcast(collect_phrases([tuple(r) for r in sorted(rows)], size))
        keep = keep_text or block < blocks - 1
        columns = found.drop("found", *([] if keep else ["text"]))
        found = found.mapInArrow(partial(_search, phrases=phrases, keep_text=keep), with_fields(columns, f"found {FOUND}"))
    return found


def cut_spans(text: str, spans: list[dict]) -> str:
    """Remove the words of ``spans`` and what stands between them from ``text``."""
    words = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at:words[span["first"]][0]])
        at = words[span["last"]][1]
    return "".join([*parts, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("found").field("spans")
        texts = [cut_spans(text.as_py(), spans[i].as_py()) if len(spans[i]) else text
                 for i, text in enumerate(batch.column("text"))]
        at = batch.schema.get_field_index("text")
        texts = pa.array([t if isinstance(t, str) else t.as_py() for t in texts], batch.schema.field("text").type)
        yield batch.set_column(at, "text", texts)


def remove_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut all benchmark passages out of the documents' texts.

    Documents without such passages come back unchanged; ``n_chars``, where
    present, follows the new text. A document is dropped only if nothing but
    white space is left of it after a cut.
    """
    found = find_passages(documents, benchmark)
    cut = found.mapInArrow(_cut, found.schema)
    changed = F.col("found.n_hit") > 0
    if "n_chars" in documents.columns:
        size = F.length("text").cast(documents.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(changed, size).otherwise(F.col("n_chars")))
    return cut.where(~changed | F.col("text").rlike(r"\S")).drop("found")


def decontaminate_documents(spark, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without the passages they share with the benchmark."""
    return remove_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), keep_text=False)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")
