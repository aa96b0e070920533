"""Stable sharding by jump consistent hashing.

A key walks through growing shard counts and jumps to the newest shard with
the probability that keeps all shards equally full.  Its random numbers depend
on the key alone, so adding a shard moves rows only into that shard, and no
ring or lookup table is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkpulse.llm.tables import text_of

# A key jumps about ln(shards) times; more than this many jumps has a chance
# below 1e-28 for any shard count that fits an int, and then fails loudly.
MOST_JUMPS = 96
# Row numbering splits all shards together into this many pieces.
NUMBERING_PIECES = 65536


def jump_shard(key: F.Column, shards: int) -> F.Column:
    """Shard from 0 to ``shards - 1`` for a key of any hashable type; null is a key of its own."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state, step):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + F.lit(1)) / F.lit(float(1 << 31))
        further = F.struct(state["next"].alias("shard"),
                           F.floor((state["next"] + F.lit(1)) / uniform).cast("long").alias("next"))
        return F.when(state["next"] < shards, further).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: F.when(s["next"] >= shards, s["shard"]).otherwise(
        F.raise_error(F.lit("a key needs more jumps than expected")).cast("long"))).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard of every row, its position in the shard, and its shard once one more is added.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law``
    (always ``key``), ``shard``, ``slot`` (0, 1, ... without gaps per shard)
    and ``grown_shard``.  A null text has no bytes; all null ids share one
    shard; repeated rows each take a slot; an empty table gives no rows.

    Slots are numbered in pieces: each (shard, piece) is numbered on its own
    and shifted by the rows before it, so no task numbers a whole shard.  The
    table of shifts has at most ``NUMBERING_PIECES`` rows plus one per shard,
    which bounds its broadcast.
    """
    pieces = max(1, NUMBERING_PIECES // shards)
    text = text_of(text_col)
    key = F.col(id_col)
    placed = [jump_shard(key, shards).alias("shard"),
              F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(pieces)).cast("int").alias("piece")]
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (docs.select(*placed).groupBy("shard", "piece").count()
              .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    rows = docs.select(key.alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *placed,
                       jump_shard(key, shards + 1).alias("grown_shard"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("number", within).join(F.broadcast(shifts), ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("shift") + F.col("number") - 1).cast("long").alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_col: str = "doc_id") -> None:
    """Write the documents as one folder per shard (``shard=0``, ``shard=1``, ...)."""
    (docs.withColumn("shard", jump_shard(F.col(id_col), shards)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))
