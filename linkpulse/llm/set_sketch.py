"""Shingle sets of texts and their SetSketch registers.

A SetSketch keeps, for each of m hash functions, the smallest of exponentially
distributed element values on a truncated logarithmic scale.  Registers of two
sets merge by taking the larger one, agree about as often as the sets overlap,
and give a likelihood for the Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from linkpulse.llm.words import find_words, mix, text_pieces, word_counts

WORDS = 5
REGISTERS = 128
BASE = 1.001
RATE = 20.0
LARGEST = 2 ** 16 - 1
_ELEMENTS_AT_ONCE = 2048

_FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_MULTIPLIERS = mix(np.arange(1001, 1001 + REGISTERS, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(5001, 5001 + REGISTERS, dtype=np.uint64))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's five-word sequences.

    A text with fewer words has its whole sequence as the only element; one
    without words has none.
    """
    for data, ends in text_pieces(column):
        starts, _, words = find_words(data, ends)
        last = word_counts(starts, ends)
        runs = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
        for i in range(WORDS):
            runs += words[i:i + len(runs)] * _FACTORS[i]
        runs = mix(runs)
        for begin, end in zip(np.append(0, last[:-1]), last):
            if end - begin >= WORDS:
                yield np.unique(runs[begin:end - WORDS + 1])
            elif end > begin:
                short = words[begin:end] * _FACTORS[:end - begin]
                yield mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - begin))
            else:
                yield np.empty(0, dtype=np.uint64)


def registers(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(elements), _ELEMENTS_AT_ONCE):
        part = elements[at:at + _ELEMENTS_AT_ONCE]
        np.minimum(least, (_MULTIPLIERS[:, None] * part + _SHIFTS[:, None]).min(axis=1), out=least)
    values = -np.log1p(-np.maximum(least.astype(np.float64), 1.0) / 2.0 ** 64 * (1 - 1e-12)) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(first, second)


def set_key(elements: np.ndarray) -> int:
    """64-bit digest of a set; about one pair in five billion sets is confused."""
    return int.from_bytes(blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def estimate_similarity(first: np.ndarray, second: np.ndarray, first_size: np.ndarray,
                        second_size: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of register rows, given the set sizes.

    The counts of larger, smaller and equal registers follow a distribution
    that depends on the similarity; its likelihood has one peak, which is
    found by halving the range around it.
    """
    larger, smaller = (first > second).sum(axis=1), (first < second).sum(axis=1)
    equal = first.shape[1] - larger - smaller
    u = first_size / (first_size + second_size)
    v = 1 - u

    def share(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = share(np.maximum(u - v * j, 1e-12)), share(np.maximum(v - u * j, 1e-12))
        same = np.maximum(1 - up - down, 1e-12)
        return larger * np.log(up) + smaller * np.log(down) + equal * np.log(same)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2
