"""Aligning the tokens of two tokenizers over the same text.

Both token sequences are reduced to the byte offsets at which tokens end.  An
offset that both have closes a group, so a group is the smallest pair of token
runs that cover the same bytes.  Long stretches are one-to-one: there, the two
lists of ends agree at a constant index shift, and slices of doubling length
are compared at that shift.  Where they differ, the smaller end moves on until
the ends meet again, which sets a new shift.

Tokens that end together are linked.  The bytes of the shorter one are then a
suffix of the longer one, so the vocabularies alone bound the number of
different pairs: a token has no more suffixes than bytes.  The table of pair
counts is therefore small at any corpus size, and every task may hold it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Characters of group text that one Arrow batch may hold before it is passed on.
BATCH_CHARS = 4_000_000


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions in ``a`` and in ``b`` of the ends that the other list lacks.

    Both lists ascend strictly and have the same last value.
    """
    i, j, size = 0, 0, len(a)
    only_a, only_b = [], []
    while i < size:
        width = 8
        while i < size and a[i:i + width] == b[j:j + width]:
            i, j, width = i + width, j + width, 2 * width
        if i >= size:
            break
        x, y = a[i], b[j]
        while x == y:
            i, j = i + 1, j + 1
            if i == size:
                return only_a, only_b
            x, y = a[i], b[j]
        while x != y:
            if x < y:
                only_a.append(i)
                i += 1
                x = a[i]
            else:
                only_b.append(j)
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
    return only_a, only_b


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two sequences of end offsets, whether it closes a group."""
    closes_a, closes_b = np.ones(len(a), bool), np.ones(len(b), bool)
    only_a, only_b = inner_tokens(a.tolist(), b.tolist())
    closes_a[only_a] = False
    closes_b[only_b] = False
    return closes_a, closes_b


def twins(tokens: list[bytes]) -> np.ndarray:
    """The number of earlier tokens with the same bytes."""
    seen: dict[bytes, int] = defaultdict(int)
    found = np.zeros(len(tokens), np.int64)
    for i, token in enumerate(tokens):
        found[i] = seen[token]
        seen[token] += 1
    return found


class PairNumbers:
    """Numbers for all pairs of tokens of which one is a suffix of the other.

    A pair is named by its longer token and the length of the shorter one.
    """

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.tokens = a, b
        self.length = [np.array([len(token) for token in side], np.int64) for side in (a, b)]
        self.twin = [twins(a), twins(b)]
        self.most = [int(twin.max(initial=0)) + 1 for twin in self.twin]
        starts, at = [], 0
        for side in (0, 1):
            sizes = self.length[side] * self.most[1 - side]
            starts.append(at + np.cumsum(sizes) - sizes)
            at += int(sizes.sum())
        self.start, self.size = starts, at

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The numbers of pairs of token ids that end together."""
        by_a = self.start[0][a] + (self.length[1][b] - 1) * self.most[1] + self.twin[1][b]
        by_b = self.start[1][b] + (self.length[0][a] - 1) * self.most[0] + self.twin[0][a]
        return np.where(self.length[0][a] >= self.length[1][b], by_a, by_b)

    def second(self) -> np.ndarray:
        """The id of the second tokenizer's token in each pair; 0 for numbers that no pair has."""
        a, b = self.tokens
        found = np.zeros(self.size, np.int64)
        ids = defaultdict(list)
        for i, token in enumerate(b):
            ids[token].append(i)
        for i, token in enumerate(a):
            for length in range(1, len(token) + 1):
                for twin, other in enumerate(ids.get(token[-length:], ())):
                    found[self.start[0][i] + (length - 1) * self.most[1] + twin] = other
        found[self.start[1][0]:] = np.repeat(np.arange(len(b)), self.length[1] * self.most[0])
        return found


@dataclass
class Aligned:
    """Tokens of one text: their numbers, the groups as text, and the pair numbers of the links."""

    n_a: int = 0
    n_b: int = 0
    groups: str = ""
    links: np.ndarray = None


class Aligner:
    """Tokenises texts with two tokenizers and aligns the tokens.

    A tokenizer has ``encode(text)`` and ``token_bytes``.  The first one gets
    the text with a space before it, as the second one adds that space itself.
    """

    def __init__(self, first, second):
        self.first, self.second = first, second
        self.pairs = PairNumbers(first.token_bytes, second.token_bytes)
        ids = [range(len(side.token_bytes)) for side in (first, second)]
        self.words = [f"{i}{sign}" for side, last in zip(ids, "|;") for sign in (",", last) for i in side]

    def align(self, text: str) -> Aligned:
        """Groups and links of one text; none if the tokens do not give the text back."""
        data = f" {text}".encode()
        a, b = self.first.encode(f" {text}").astype(np.int64), self.second.encode(text).astype(np.int64)
        ends_a, ends_b = np.cumsum(self.pairs.length[0][a]), np.cumsum(self.pairs.length[1][b])
        if not text or ends_a[-1] != len(data) or ends_b[-1] != len(data) or any(
                b"".join(map(side.token_bytes.__getitem__, ids.tolist())) != data
                for side, ids in ((self.first, a), (self.second, b))):
            return Aligned(links=np.zeros(0, np.int64))
        closes_a, closes_b = group_ends(ends_a, ends_b)
        return Aligned(len(a), len(b), self._groups(a, b, closes_a, closes_b), self.pairs.of(a[closes_a], b[closes_b]))

    def _groups(self, a: np.ndarray, b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: each token's id with the sign that follows it, in the order of the groups."""
        upto_a, upto_b = np.flatnonzero(closes_a) + 1, np.append(0, np.flatnonzero(closes_b) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + upto_b[np.cumsum(closes_a) - closes_a]] = a + closes_a * len(self.first.token_bytes)
        order[np.arange(len(b)) + upto_a[np.cumsum(closes_b) - closes_b]] = (
            2 * len(self.first.token_bytes) + b + closes_b * len(self.second.token_bytes))
        return "".join(map(self.words.__getitem__, order.tolist()))[:-1]


def align_documents(docs: DataFrame, make_aligner: Callable[[], Aligner], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Both tokenizations of every whole text, cut into the smallest groups that cover the same bytes.

    Returns one row per document: ``doc_id``; ``n_a`` and ``n_b``, its numbers
    of tokens; ``groups``, the token ids of all groups as text; ``links``, the
    pair numbers of the tokens that end together, one per group as no token is
    empty.  Null and empty texts, and texts that a tokenizer does not give
    back byte by byte, have no tokens.  Repeated rows and null ids each give
    their row.  No text leaves the task that reads it.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n_a", T.LongType()),
                           T.StructField("n_b", T.LongType()), T.StructField("groups", T.StringType()),
                           T.StructField("links", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)

    def batch_of(ids: list, rows: list[Aligned]) -> pa.RecordBatch:
        starts = np.cumsum([0, *(len(row.links) for row in rows)])
        links = np.concatenate([row.links for row in rows]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, arrow.field(0).type), pa.array([row.n_a for row in rows], pa.int64()),
             pa.array([row.n_b for row in rows], pa.int64()), pa.array([row.groups for row in rows], pa.string()),
             pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(links), type=arrow.field(4).type)],
            schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, ids, rows, chars = None, [], [], 0
        for batch in batches:
            aligner = aligner or make_aligner()
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                rows.append(aligner.align(text.as_py() or ""))
                chars += len(rows[-1].groups)
                if chars >= BATCH_CHARS:
                    yield batch_of(ids, rows)
                    ids, rows, chars = [], [], 0
        if rows:
            yield batch_of(ids, rows)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def count_links(spark: SparkSession, aligned: DataFrame, pairs: PairNumbers) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is the number of links that join it in all documents.
    ``n_best`` is the number of links whose pair has the highest count of all
    pairs with the same second token, ties included, and ``count_sum`` adds the
    counts over the links.  ``aligned`` is read twice, so store it first.

    What reaches the driver and every task is the table of pair counts, whose
    length (``pairs.size``) depends on the vocabularies only.
    """
    totals = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(pairs.size, np.int64)
    counts[totals["pair"].to_numpy()] = totals["n"].to_numpy()
    second = pairs.second()
    highest = np.zeros(len(pairs.tokens[1]), np.int64)
    np.maximum.at(highest, second, counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[second]))
    kept = [field for field in aligned.schema if field.name != "links"]
    schema = T.StructType([*kept, *[T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum")]])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            links, ends = column.flatten().to_numpy(), np.cumsum([0, *column.value_lengths().to_pylist()])
            sums = [np.append(0, np.cumsum(values[links], dtype=np.int64))[ends] for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, map(np.diff, [ends, *sums]))],
                                             schema=arrow)

    return aligned.select(*[field.name for field in kept], "links").mapInArrow(run, schema)
