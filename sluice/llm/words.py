"""Words and word shingles of whole texts as 64-bit hashes.

The functions work on Arrow's text buffers with numpy, a bounded piece at a
time, so a task's memory does not depend on how long its texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_MAX_POWER = 1 << 20

_RANDOM = np.random.default_rng(20_250_303)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_PLACE_VALUES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes inside the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but ASCII white space; letters, digits and all non-ASCII characters.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """Words of several texts: byte ranges, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class TextPiece(NamedTuple):
    """Rows ``row .. row + len(offsets) - 1`` of a text column as UTF-8 bytes."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[TextPiece]:
    """Cut a text column into runs of rows of about ``piece_bytes``; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + piece_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextPiece(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def find_words(piece: TextPiece, word_bytes: np.ndarray) -> Words:
    """Byte ranges of the maximal runs of ``word_bytes`` within each text."""
    inside = word_bytes[piece.data]
    size = len(inside)
    edges = piece.offsets[(piece.offsets > 0) & (piece.offsets < size)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, piece.offsets))


def hash_words(data: np.ndarray, words: Words, piece_bytes: int = PIECE_BYTES) -> np.ndarray:
    """One 64-bit hash per word; A-Z and a-z give the same hash."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    done = 0
    while done < len(out):
        base = words.starts[done]
        stop = max(done + 1, int(np.searchsorted(words.ends, base + piece_bytes, side="right")))
        starts, ends = words.starts[done:stop] - base, words.ends[done:stop] - base
        lengths = ends - starts
        letters = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        letters += np.arange(len(letters))
        place = letters - np.repeat(starts, lengths)
        place %= _MAX_POWER
        powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
        values = _BYTE_VALUES[data[base:base + ends[-1]][letters]] * powers[place]
        out[done:stop] = np.add.reduceat(values, np.cumsum(lengths) - lengths)
        done = stop
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words in ``hashes``."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for place in range(size):
        total += hashes[place:place + count] * _PLACE_VALUES[place]
    return mix(total)


def shingle_sets(piece: TextPiece, word_bytes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = find_words(piece, word_bytes)
    hashes = hash_words(piece.data, words)
    shingles = hash_shingles(hashes, size)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        count = last - first
        if count >= size:
            found = np.sort(shingles[first:last - size + 1])
            keep = np.empty(len(found), dtype=bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        else:
            yield hash_shingles(hashes[first:last], count) if count else shingles[:0]
