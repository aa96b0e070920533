"""Removing passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that starts anywhere
else too.  Texts are parsed into phrases at triggers: the start of the least
rolling hash among the next ``SPAN`` positions.  A trigger depends only on the
string that begins there, so equal strings have equal triggers, and all strings
between two triggers belong to one phrase.

The order of all suffixes of the corpus would bring equal strings together.  It
follows from the phrases (the dictionary) and from what comes after them (the
parse), and it is needed only up to ``length`` bytes.  So phrases are compared
first, each with the text that follows it, as a whole.  Suffixes inside a phrase
are ranked one by one only where phrases agree in the core that all their strings
share, but not as a whole: at the ends of repeated passages.  Fingerprints serve
as ranks; any fixed order does, as only equal neighbours count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkpulse.llm.tables import release_shuffles, stored, text_of

# Positions among which a trigger is chosen, as a power of two; the hash covers 8 bytes.
SPAN = 128
# Rows that a worker gathers before it passes them on.
OUTPUT_ROWS = 20_000
TEXT_KEY = ["text_a", "text_b"]
PHRASE = "text_a long, text_b long, first int, last int, core long, whole long"


def triggers(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a text as the first and last start of a string in each, and the trigger they share."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        hashes = hashes[:-width] | hashes[width:] << np.uint64(8 * width)
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = (least[:len(data) - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(chosen)) + 1)
    return first, np.append(first[1:] - 1, len(data) - length), chosen[first]


def signed(digest: int) -> int:
    return digest - (1 << 63)


def with_key(docs: DataFrame, text_col: str) -> DataFrame:
    """``text`` and two hashes of it, which stand for the text when it must not move."""
    text = text_of(text_col)
    return docs.withColumn("text", text).withColumn("text_a", F.xxhash64("text")).withColumn(
        "text_b", F.xxhash64(F.lit(1), "text"))


def map_texts(texts: DataFrame, fields: str, make) -> DataFrame:
    """The rows that ``make`` returns, as columns, for each row of ``texts``."""
    schema = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[list] = [[] for _ in arrow]
        for batch in batches:
            for i in range(batch.num_rows):
                for column, values in zip(made, make(*(column[i].as_py() for column in batch.columns))):
                    column.extend(values)
                if len(made[0]) >= OUTPUT_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(made, arrow)], schema=arrow)
                    made = [[] for _ in arrow]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(made, arrow)], schema=arrow)

    return texts.mapInArrow(run, schema)


def phrases(texts: DataFrame, length: int) -> DataFrame:
    """All phrases: where their strings start, and fingerprints of the core and the whole of these strings."""
    def make(a: int, b: int, text: str) -> tuple:
        data = text.encode()
        first, last, trigger = triggers(data, length)
        core = [signed(xxhash.xxh3_64_intdigest(data[at:at + length - SPAN + 1])) for at in trigger.tolist()]
        whole = [signed(xxhash.xxh3_64_intdigest(data[i:j + length], 1)) for i, j in zip(first.tolist(), last.tolist())]
        return [a] * len(first), [b] * len(first), first.tolist(), last.tolist(), core, whole

    return map_texts(texts.select(*TEXT_KEY, "text").filter(F.octet_length("text") >= length), PHRASE, make)


def repeated_starts(spark: SparkSession, texts: DataFrame, length: int) -> DataFrame:
    """For each text with repeated strings, ranges of their starts: ``text_a``, ``text_b``, ``ranges``.

    Within a phrase all strings overlap, so the first and the last repeated one tell which bytes are covered.
    """
    cores = (phrases(texts, length).groupBy("core")
             .agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).filter("n > 1").drop("n"))
    found = stored(spark, phrases(texts, length).join(cores, "core"), "repeated-phrases")
    release_shuffles(spark)
    mixed = found.filter("mixed")
    kinds = stored(spark, mixed.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct(*TEXT_KEY, "first", "last")).alias("at")).select("whole", "core", "n", "at.*")
                   .withColumn("kind", F.monotonically_increasing_id()), "phrase-kinds")
    release_shuffles(spark)

    def suffixes(text: str, parts: list[dict]) -> tuple:
        data, columns = text.encode(), [[], [], []]
        for part in parts:
            for at in range(part["first"], part["last"] + 1):
                digest = xxhash.xxh3_128_intdigest(data[at:at + length])
                for column, value in zip(columns, (signed(digest >> 64), signed(digest & ((1 << 64) - 1)),
                                                   part["kind"] * SPAN + at - part["first"])):
                    column.append(value)
        return tuple(columns)

    wanted = kinds.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("first", "last", "kind")).alias("parts"))
    ranks = map_texts(texts.join(wanted, TEXT_KEY).select("text", "parts"),
                      "rank_a long, rank_b long, place long", suffixes)
    same = Window.partitionBy("rank_a", "rank_b")
    ends = (ranks.withColumn("low", F.min("place").over(same)).withColumn("high", F.max("place").over(same))
            .filter("low != high").withColumn("offset", F.col("place") % SPAN)
            .groupBy(F.shiftright("place", SPAN.bit_length() - 1).alias("kind"))
            .agg(F.min("offset").cast("int").alias("from"), F.max("offset").cast("int").alias("to")))
    partly = kinds.filter("n = 1").join(ends, "kind").select(
        *TEXT_KEY, (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    entirely = (mixed.join(kinds.filter("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
                .unionByName(found.filter("not mixed")).select(*TEXT_KEY, "first", "last"))
    return entirely.unionByName(partly).groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def covered(ranges: list[dict], length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes under strings that start in ``ranges``, as start and end."""
    runs: list[list[int]] = []
    for first, last in sorted((part["first"], part["last"]) for part in ranges):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + length)
        else:
            runs.append([first, last + length])
    return [(start, end) for start, end in runs]


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document without the bytes of repeated strings.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed runs, as
    byte offsets ``first`` and ``end``) and ``kept``, the remaining bytes.
    Strings never reach over the end of a document and are judged on the input,
    overlaps included.  Null texts are empty, repeated rows repeat each other's
    texts, and null ids are kept.
    """
    texts = with_key(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text")
    starts = stored(spark, repeated_starts(spark, texts, length), "repeated-starts")
    release_shuffles(spark)
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           *T.StructType.fromDDL("n_bytes long, removed array<struct<first: int, end: int>>, kept binary").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(at, 500).to_pylist():
                    data = row["text"].encode()
                    runs = covered(row["ranges"] or [], length)
                    edges = [0, *(edge for run in runs for edge in run), len(data)]
                    rows.append({"doc_id": row["doc_id"], "n_bytes": len(data),
                                 "removed": [{"first": start, "end": end} for start, end in runs],
                                 "kept": b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return texts.join(starts, TEXT_KEY, "left").select("doc_id", "text", "ranges").mapInArrow(run, schema)
