"""Find and mask credentials in texts.

Known forms (assignments such as ``password=...``, access keys, long hex
strings) are matched by pattern. Other random strings show by how badly a
tokenizer compresses them: ordinary words take few tokens, random characters
about one token for every two. Digests of a standard length and identifiers
made of words are no secrets by that test.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import with_fields
from sluice.llm.tokens import broadcast_ranks, encoding_of
from sluice.llm.words import byte_class, find_words, text_pieces

KINDS = ("assign", "access", "hex", "random")
MAX_CHARS_PER_TOKEN = 2.1
MIN_RANDOM_LENGTH = 20
MASK = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM_LENGTH)
_PART = re.compile(r"[^/=]{%d,}" % MIN_RANDOM_LENGTH)
_RUN = byte_class((48, 57), (65, 90), (97, 122), (43, 43), (45, 45), (47, 47), (61, 61), (95, 95))
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_SPANS = "array<struct<kind:string, first:bigint, last:bigint>>"


def looks_random(text: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string has letters and digits, and few characters per token."""
    if text.isalpha() or not any(c.isdigit() for c in text) or not any(c.isalpha() for c in text):
        return False
    if _DIGEST.fullmatch(text) or _UUID.fullmatch(text):
        return False
    return len(text) <= MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(text))


def random_spans(run: str, encoding: tiktoken.Encoding, at: int = 0) -> list[tuple[int, int]]:
    """Start and end of what looks random in an unbroken string that begins at ``at``.

    That is the whole string, or else its parts between "/" and "=", since the
    ordinary words of a path hide a random key. What is left between such parts
    is tested too.
    """
    if len(run) < MIN_RANDOM_LENGTH:
        return []
    if looks_random(run, encoding):
        return [(at, at + len(run))]
    parts = [part.span() for part in _PART.finditer(run) if len(part[0]) < len(run) and looks_random(part[0], encoding)]
    if not parts:
        return []
    spans, left = [], 0
    for start, end in [*parts, (len(run), len(run))]:
        if start - left >= MIN_RANDOM_LENGTH and looks_random(run[left:start], encoding):
            spans.append((at + left, at + start))
        if start < end:
            spans.append((at + start, at + end))
        left = end
    return spans


def find_in_text(text: str, runs: list[str], encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """``(first, kind number, last)`` of every secret in ``text``, in order.

    ``runs`` holds the text's long unbroken strings; without any, only
    assignments can match.
    """
    found = []
    small = text.lower()
    if any(word in small for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if runs:
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        if any(_HEX.search(run) for run in runs):
            found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        if any(random_spans(run, encoding) for run in runs):
            known = sorted((a, b) for a, _, b in found)
            starts, reach = [a for a, _ in known], list(accumulate((b for _, b in known), max))
            for m in _RANDOM.finditer(text):
                for start, end in random_spans(m[0], encoding, m.start()):
                    before = bisect_left(starts, end)
                    if not before or reach[before - 1] <= start:
                        found.append((start, 3, end))
    return sorted(found)


def _find(batches: Iterator[pa.RecordBatch], ranks, mask: bool) -> Iterator[pa.RecordBatch]:
    encoding = encoding_of(ranks.value)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
    for batch in batches:
        kept = [c for c in batch.schema.names if c != "secrets" and (mask or c != "text")]
        texts, rows = batch.column("text").to_pylist(), []
        for piece in text_pieces(batch.column("text")):
            runs = find_words(piece, _RUN)
            long = np.flatnonzero(runs.ends - runs.starts >= 16)
            bounds = np.searchsorted(long, runs.first).tolist()
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), piece.row):
                strings = [piece.data[runs.starts[i]:runs.ends[i]].tobytes().decode() for i in long[a:b]]
                found = find_in_text(texts[row] or "", strings, encoding)
                rows.append([{"kind": KINDS[k], "first": start, "last": end} for start, k, end in found])
                if mask and found:
                    texts[row] = mask_spans(texts[row], found)
        columns = [pa.array(texts, batch.column(c).type) if c == "text" else batch.column(c) for c in kept]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, kind)], [*kept, "secrets"])


def mask_spans(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Replace every span, or run of overlapping spans, by a fixed mark."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(documents: DataFrame, mask: bool = False, tokenizer_dir: str | None = None) -> DataFrame:
    """Add a column ``secrets`` with the kind, start and end of every secret.

    Positions count code points; the end is exclusive. Null and empty texts
    have none. With ``mask``, the secrets in ``text`` are replaced; without,
    the text is left out. Other columns are kept, except one named ``secrets``.
    ``tokenizer_dir``, by default the environment variable TOKENIZER_DIR, holds
    the rank file ``byte_bpe_50k.tiktoken``, which is read here and broadcast
    (under 1 MB).
    """
    ranks = broadcast_ranks(documents.sparkSession, tokenizer_dir)
    documents = documents.drop("secrets")
    columns = documents if mask else documents.drop("text")
    return documents.mapInArrow(partial(_find, ranks=ranks, mask=mask), with_fields(columns, f"secrets {_SPANS}"))


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Count and list the secrets of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _joined("secrets").alias("spans"))


def mask_document_secrets(spark, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with a fixed mark in place of every secret; ``n_chars`` follows the text."""
    masked = find_secrets(documents, mask=True)
    if "n_chars" in documents.columns:
        size = F.length("text").cast(documents.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.size("secrets") > 0, size).otherwise(F.col("n_chars")))
    return masked.drop("secrets")
