"""Repairing the structure of conversations at the lowest cost.

Turns are put in order once, over all conversations, and cut into segments of
a bounded number of turns.  The cheapest edits of each segment are searched for
every state in which it may begin, so a conversation of any length is worked
on by many tasks; its segments are then joined by their scripts alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkpulse.llm.audit_trail import EMPTY, NEXT, PAIR, ROLE, SYSTEM, USER, after_keep, cheapest_scripts, join_scripts
from linkpulse.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\f\r"
# Turns per segment, as a power of two.
SEGMENT_BITS = 12
LEGAL_PAIRS = {"su", "ua", "au"}
COUNTS = ("blank", "duplicate", "truncated")
SEGMENT = ("segment long, first_place long, initials string, faults array<string>, first_turn long, last_turn long, "
           "turns long, scripts array<struct<start int, end int, cost long, edits string>>")
AUDIT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "parts array<struct<segment long, first_place long, initials string, start int, edits string>>")
STEP = "segment long, place long, step int, edit string, new_role string"


def order_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """All turns in one order: by conversation, turn number (nulls first), role and text, with their ``place``.

    Null roles and texts become one space.  Turns are dealt by range, so a very long conversation lies in many parts.
    """
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          *[F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")])
    keys = ["conv_id", "turn", "role", "text", "row"]
    return stored(spark, filled.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*keys)
                  .sortWithinPartitions(*keys).drop("row").withColumn("place", F.monotonically_increasing_id()), "turns")


def find_faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``place``, role ``initial`` and first ``fault`` of every turn.

    A turn is ``blank`` without a character other than white space,
    ``duplicate`` if its role and text came earlier in the conversation, and
    ``truncated`` if its last character is no full stop, ``!`` or ``?``.
    """
    conversation = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("-"))
    said = F.sha2(F.concat_ws("\n", conversation, F.length("role").cast("string"), "role", "text"), 256)
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    marks = ordered.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), end.alias("end"),
                           said.alias("said"))
    repeated = marks.groupBy("said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    fault = (F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise(""))
    return marks.join(repeated, "said", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def map_rows(df: DataFrame, fields: str, make: Callable[[dict], Iterator[dict]]) -> DataFrame:
    """``conv_id`` and the given fields of every row that ``make`` returns for a row of ``df``."""
    schema = T.StructType([df.schema["conv_id"], *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = [{"conv_id": row["conv_id"], **made} for row in batch.slice(at, 1000).to_pylist() for made in make(row)]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, schema)


def search_segment(row: dict) -> Iterator[dict]:
    """The cheapest edits of one segment from each state in which it may begin."""
    turns = row["marks"]
    numbers = [mark["turn"] for mark in turns if mark["turn"] is not None]
    initials, faults = [mark["initial"] for mark in turns], [mark["fault"] for mark in turns]
    yield {"segment": row["segment"], "first_place": turns[0]["place"], "initials": "".join(i or "\0" for i in initials),
           "faults": faults, "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None,
           "turns": len(set(numbers)),
           "scripts": [{"start": start, "end": end, "cost": cost, "edits": edits} for start in (EMPTY, SYSTEM, USER, PAIR)
                       for end, (cost, edits) in cheapest_scripts(initials, faults, start).items()]}


def join_segments(row: dict) -> Iterator[dict]:
    """The audit of one conversation from its segments."""
    segments = row["segments"]
    ways = []
    for segment in segments:
        way: dict[int, dict] = {start: {} for start in (EMPTY, SYSTEM, USER, PAIR)}
        for script in segment["scripts"]:
            way[script["start"]][script["end"]] = script["cost"], script["edits"]
        ways.append(way)
    cost, parts = join_scripts(ways)
    numbered = [segment for segment in segments if segment["turns"]]
    turns = sum(segment["turns"] for segment in numbered) - sum(
        a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    initials = "".join(segment["initials"] for segment in segments)
    counts = {kind: sum(segment["faults"].count(kind) for segment in segments) for kind in COUNTS}
    yield {"gaps": numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns if numbered else 0, **counts,
           "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])), "cost": cost,
           "audit": "".join(edits for _, edits in parts),
           "parts": [{"segment": segment["segment"], "first_place": segment["first_place"], "start": start, "edits": edits,
                      "initials": segment["initials"]} for segment, (start, edits) in zip(segments, parts)]}


def apply_edits(row: dict) -> Iterator[dict]:
    """The turns that a segment's edits leave, in order by ``place`` and ``step``; ``new_role`` is null where kept."""
    state, place, step, part = row["part"]["start"], row["part"]["first_place"], 0, row["part"]
    for edit in part["edits"]:
        if edit != "D":
            kept = edit == "K"
            state = after_keep(state, part["initials"][place - part["first_place"]]) if kept else NEXT[state]
            yield {"segment": part["segment"], "place": place, "step": step, "edit": edit,
                   "new_role": None if kept else ROLE[state]}
        place, step = (place, step + 1) if edit == "I" else (place + 1, 0)


def audit_conversations(spark: SparkSession, ordered: DataFrame) -> DataFrame:
    """One row per conversation of ``order_turns``: its faults and its cheapest edits.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; the counts ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` (neighbours whose roles may not follow each other); ``cost``
    and ``audit``, the edits' letters; ``parts``, the edits by segment.  A null
    id is a conversation of its own, repeated turns are duplicates, and no
    turns give no rows.
    """
    marks = find_faults(ordered).withColumn("segment", F.shiftright("place", SEGMENT_BITS))
    segments = map_rows(
        marks.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list(F.struct("place", "turn", "initial", "fault")))
                                                .alias("marks")), SEGMENT, search_segment)
    whole = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        *[name for name in segments.columns if name != "conv_id"]))).alias("segments"))
    return stored(spark, map_rows(whole, AUDIT, join_segments), "audits")


def repaired_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``role``, ``text``, ``edit``, and their order
    by ``segment``, ``place`` and ``step``.  Inserted turns have an empty text."""
    steps = map_rows(audits.select("conv_id", F.explode("parts").alias("part")), STEP, apply_edits)
    source = F.when(F.col("edit") != "I", F.col("place"))
    texts = ordered.select(F.col("place").alias("source"), "role", "text")
    return (steps.withColumn("source", source).join(texts, "source", "left")
            .select("conv_id", "segment", "place", "step", "edit", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the turns as lines ``role:text``.

    A hash needs its text in order, so each conversation passes through one
    task, line by line; none is held in memory.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(f"\n{line}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=arrow)
        if digest:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, digest.hexdigest())))], schema=arrow)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place", "step")
            .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(run, schema))


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Audit of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and a hash of the repaired one.

    See ``audit_conversations`` for the columns and for nulls; a conversation
    of which nothing is left has the hash of the empty text.  To get the
    repaired turns themselves, call ``repaired_turns``.
    """
    ordered = order_turns(spark, turns)
    audits = audit_conversations(spark, ordered)
    hashes = conversation_hashes(repaired_turns(ordered, audits)).withColumnRenamed("conv_id", "hashed")
    return (audits.drop("parts").join(hashes, F.col("conv_id").eqNullSafe(F.col("hashed")), "left").drop("hashed")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
