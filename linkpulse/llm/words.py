"""Word hashes of text columns, computed for many texts at once with numpy.

Words are runs of anything but ASCII white space; the letters A to Z count as
lower case.  The functions read Arrow string columns in place and work through
them in pieces of bounded size, so memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values become unrelated."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a string column into (bytes, text ends) pieces that hold whole texts.

    A piece grows to about ``PIECE_BYTES``; a longer text is a piece of its
    own.  Null texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and hash of every word in a piece; words never cross from one text into the next."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = text_ends[text_ends < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts, np.empty(0, np.uint64)
    lengths = np.add.reduceat(inside.astype(np.int64), starts)
    data, inside, first = data[starts[0]:], inside[starts[0]:], starts - starts[0]
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
    codes = _BYTE_CODES[data] * _powers(int(place.max()) + 1)[place]
    codes[~inside] = 0
    return starts, lengths, mix(np.add.reduceat(codes, first))


def word_counts(starts: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Index of the first word after each text: words of text i lie between entries i - 1 and i."""
    return np.searchsorted(starts, text_ends, side="left")


def word_prefixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes (at most 7) of every word that is longer; shorter words give 0."""
    long = lengths > size
    out = np.zeros(len(starts), dtype=np.uint64)
    value = np.full(int(long.sum()), size, dtype=np.uint64)
    for i in range(size):
        value = (value << np.uint64(8)) | _LOWER[data[starts[long] + i]].astype(np.uint64)
    out[long] = mix(value)
    return out
