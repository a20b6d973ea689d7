"""Count and measure texts in tokens of a byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.store import with_fields

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer cannot take very long runs of white space, so long texts are counted in parts.
PART_CHARS = 100_000


@cache
def encoding_of(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def broadcast_ranks(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast[bytes]:
    """The rank file ``byte_bpe_50k.tiktoken`` (under 1 MB), by default from the folder TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_count(text: str, encoding: tiktoken.Encoding) -> int:
    """Tokens of ``text``; parts end before a space where they can, which leaves the tokens as they are."""
    count = at = 0
    while at < len(text):
        end = at + PART_CHARS
        if end < len(text):
            space = text.rfind(" ", at + 1, end)
            end = space if space > 0 else end
        count += len(encoding.encode_ordinary(text[at:end]))
        at = end
    return count


def _count(batches: Iterator[pa.RecordBatch], ranks, name: str) -> Iterator[pa.RecordBatch]:
    encoding = encoding_of(ranks.value)
    for batch in batches:
        kept = [c for c in batch.schema.names if c != "text"]
        counts = pa.array((max(1, token_count(text.as_py() or "", encoding)) for text in batch.column("text")), pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), counts], [*kept, name])


def count_tokens(documents: DataFrame, name: str = "tokens") -> DataFrame:
    """Replace ``text`` by its number of tokens, at least 1; null counts as 1."""
    documents = documents.drop(name)
    ranks = broadcast_ranks(documents.sparkSession)
    return documents.mapInArrow(partial(_count, ranks=ranks, name=name), with_fields(documents.drop("text"), f"{name} bigint"))
