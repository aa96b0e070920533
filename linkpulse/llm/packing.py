"""Packing token ids into full training rows by best-fit decreasing.

Documents are tokenised and cut into pieces of at most one row.  Pieces are
placed longest first, each into the row with the least room that still fits;
a segment tree over room sizes finds that row in logarithmic time.  Every row
carries its cumulative segment lengths and position ids that restart with each
segment, as attention kernels for packed rows expect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkpulse.llm.tokenizers import RankTokenizer

END_OF_TEXT = 50256
# Tokens that are packed together.  More fill rows better and need more memory.
POOL_TOKENS = 4_000_000
WRITTEN_ROWS = 256


class RoomTree:
    """Counts rows by free room and finds the smallest room that fits a length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def best(self, length: int) -> int:
        """Smallest room of at least ``length`` that some row has, or -1."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return -1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign pieces (by index) to rows of ``capacity``; every length must be between 1 and ``capacity``."""
    rows: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    tree = RoomTree(capacity)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = tree.best(lengths[piece])
        if room < 0:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = by_room[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        if room > lengths[piece]:
            by_room.setdefault(room - lengths[piece], []).append(row)
            tree.add(room - lengths[piece], 1)
    return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", end_id: int = END_OF_TEXT) -> DataFrame:
    """Packed rows of token ids.

    Returns ``row_id``; ``ids``, exactly ``capacity`` token ids, filled up with
    ``end_id``; ``segment_ends``, cumulative lengths from 0 to the number of
    real tokens; ``positions``, which restart at 0 in each segment and in the
    filling; ``doc_ids`` and ``pieces``, the document and piece number of each
    segment.  Each document ends in ``end_id``; one longer than a row is cut
    into pieces that give it back when joined in order.  Null and empty texts
    have no tokens and are left out; repeated rows are packed each.

    Packing happens where the documents are read, in pools of bounded size, so
    no text or token is shuffled.
    """
    id_type = docs.schema[id_col].dataType
    integers = T.ArrayType(T.IntegerType())
    schema = T.StructType([
        T.StructField("row_id", T.LongType()), T.StructField("ids", integers), T.StructField("segment_ends", integers),
        T.StructField("positions", integers), T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("pieces", integers)])
    arrow = to_arrow_schema(schema)

    def packed(pool: list[tuple], first_row: int) -> Iterator[pa.RecordBatch]:
        rows = best_fit_decreasing([len(ids) for _, _, ids in pool], capacity)
        for at in range(0, len(rows), WRITTEN_ROWS):
            columns: list[list] = [[], [], [], [], [], []]
            for number, row in enumerate(rows[at:at + WRITTEN_ROWS], first_row + at):
                parts = [pool[i] for i in row]
                ends = np.cumsum([0] + [len(ids) for _, _, ids in parts], dtype=np.int32)
                filling = capacity - int(ends[-1])
                ids = np.concatenate([ids for _, _, ids in parts] + [np.full(filling, end_id, np.int32)])
                starts = np.repeat(np.append(ends[:-1], ends[-1]), np.append(np.diff(ends), filling))
                for column, value in zip(columns, (number, ids, ends, np.arange(capacity, dtype=np.int32) - starts,
                                                   [doc for doc, _, _ in parts], [piece for _, piece, _ in parts])):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankTokenizer(tokenizer_path)
        next_row = TaskContext.get().partitionId() << 33
        pool, tokens = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not (text := text.as_py()):
                    continue
                ids = np.append(encoder.encode(text), end_id).astype(np.int32)
                pool += [(doc, n, ids[at:at + capacity]) for n, at in enumerate(range(0, len(ids), capacity))]
                tokens += len(ids)
                if tokens >= POOL_TOKENS:
                    yield from packed(pool, next_row)
                    next_row += len(pool)
                    pool, tokens = [], 0
        yield from packed(pool, next_row)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def write_packed(rows: DataFrame, path: str) -> None:
    """Write packed rows as Parquet; id matrices read back as fixed-width integer lists."""
    rows.write.parquet(path)
