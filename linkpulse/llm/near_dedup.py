"""Near-duplicate documents by SetSketch registers.

Documents are linked when the Jaccard similarity of their five-word shingle
sets reaches a threshold.  The steps keep every group of copies, however
large, in proportion to its size:

1. Documents with equal sets are one node from the start.
2. Bands of register values are hash keys; nodes that share a key may be
   similar.  Each key is led by its most central node, and its other nodes are
   compared with that leader only.  Register likelihood drops hopeless pairs, full sets
   confirm the rest.
3. Links inside a key that its leader did not reveal are found exactly: two
   linked sets must share one of their rarest shingles, so nodes of different
   groups that do are compared as well.
4. Links are joined into components, and every document gets the smallest id
   that it is connected with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkpulse.llm.set_sketch import REGISTERS, estimate_similarity, registers, set_key, shingle_sets
from linkpulse.llm.tables import stored

PERCENT = 75
BAND = 4
# A true pair falls below this estimate less than once in a million.
LEAST_ESTIMATE = 0.5


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size, set digest (``node``) and registers of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for elements in shingle_sets(batch.column(1)):
                sizes.append(len(elements))
                nodes.append(set_key(elements))
                sketches.append(registers(elements).tobytes() if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.binary())], names=["doc_id", "n_shingles", "node", "registers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_shingles long, node long, registers binary")


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each of ``nodes`` (``node``, ``doc_id``).

    Texts are what moves when sets are compared: compressed, they take less
    than half the space of their shingle hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A repeated id may come with another text, which belongs to another node.
            found = pa.array(map(set_key, shingle_sets(batch.column(1))), pa.int64())
            yield batch.filter(pc.equal(batch.column(0), found))

    return docs.join(nodes, "doc_id").select("node", "text").mapInArrow(run, "node long, text string").dropDuplicates(
        ["node"])


def _sets_of(column: pa.Array) -> list[np.ndarray]:
    """Shingle set of each text; texts that repeat in the column are read once."""
    coded = column.dictionary_encode()
    found = list(shingle_sets(coded.dictionary))
    return [found[i] for i in coded.indices.to_pylist()]


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose set sizes and registers do not rule out a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                             for i in (2, 3))
            sizes = [batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (4, 5)]
            likely = estimate_similarity(first, second, *sizes) >= LEAST_ESTIMATE
            yield batch.select([0, 1]).filter(pa.array(likely))

    a, b = (nodes.select(F.col("node").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))
            for x in "ab")
    sized = pairs.join(a, "a").join(b, "b").filter(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * PERCENT)
    return sized.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for first, second in zip(_sets_of(batch.column(2)), _sets_of(batch.column(3))):
                shared = len(np.intersect1d(first, second, assume_unique=True))
                linked.append(100 * shared >= PERCENT * (len(first) + len(second) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node that has a link (``a``, ``b``).

    Each round takes the smallest root among the neighbours and then follows
    that root to its own, so long chains shrink quickly.
    """
    both = stored(spark, links.unionAll(links.select("b", "a")).distinct(), "links")
    roots = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")),
                   "roots")
    while True:
        lower = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("lower"))
        moved = stored(spark, roots.join(lower, "node").select(
            "node", F.least("root", "lower").alias("root"), (F.col("lower") < F.col("root")).alias("moved")), "roots")
        if moved.filter("moved").isEmpty():
            return moved.select("node", "root")
        jump = moved.select(F.col("node").alias("root"), F.col("root").alias("further"))
        roots = stored(spark, moved.join(jump, "root").select("node", F.col("further").alias("root")), "roots")


def _missed_pairs(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of different groups that share a key and one of their rarest shingles.

    Sets with Jaccard similarity t share at least t of the larger one's
    shingles.  So, with shingles ordered from rare to frequent, they share one
    among the first 1 - t of each set, and an even earlier one if they are
    equally large.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["node", "root", "shingles"])

    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_keys = rooted.filter("size > 2").groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    searched = (rooted.join(open_keys.filter("low < high"), "key").select("node", "root").distinct()
                .join(texts, "node").mapInArrow(run, "node long, root long, shingles array<long>"))
    shingles = searched.select("node", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    use = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("root").alias("low"),
                                          F.max("root").alias("high"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("uses", "shingle"))
    rare = (shingles.join(use, "shingle").withColumn("rank", rank)
            .filter((F.col("rank") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1)
                    & (F.col("low") < F.col("high"))))
    larger, smaller = (rare.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "n", "rank")])
                       for x in "ab")
    # What a pair of these sizes must share decides how far into each order its first common shingle can lie.
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * PERCENT / (100 + PERCENT))
    smaller = smaller.filter(F.col("rank_b") <= F.col("n_b") - F.ceil(F.col("n_b") * 2 * PERCENT / (100 + PERCENT)) + 1)
    possible = ((F.col("root_a") != F.col("root_b")) & (F.col("n_b") * 100 >= F.col("n_a") * PERCENT)
                & (F.struct("n_a", "node_a") > F.struct("n_b", "node_b"))
                & (F.col("rank_a") <= F.col("n_a") - needed + 1) & (F.col("rank_b") <= F.col("n_b") - needed + 1))
    return larger.join(smaller, "shingle").filter(possible).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Component of every document, one row per input row.

    Returns ``doc_id``, ``n_shingles`` (size of the shingle set),
    ``component_id`` (smallest id among the documents connected by links of at
    least 0.75) and ``kept`` (whether this is that document).  Documents
    without words, null texts included, have no shingles and are linked with
    nothing.  Rows that repeat an id are the same document.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(spark, _sketches(docs), "sketches")
    nodes = stored(spark, sketches.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "nodes")

    width = 2 * BAND
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", 1 + b * width, width))
                      for b in range(REGISTERS // BAND)])
    keys = nodes.select("node", F.explode(bands).alias("key"))
    sizes = stored(spark, keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "key-sizes")
    members = stored(spark, keys.join(sizes, "key"), "members")
    # The node that meets most others lies in the middle of its group, so most of the group is similar to it.
    central = members.groupBy("node").agg(F.sum("size").alias("met"))
    leaders = members.join(central, "node").groupBy("key").agg(
        F.max_by("node", F.struct("met", "node")).alias("leader"))

    shared = members.select("node").distinct().join(nodes, "node").select("node", F.col("first_doc").alias("doc_id"))
    texts = stored(spark, _texts(docs, shared), "texts")
    pairs = members.join(leaders, "key").filter("node != leader").select(F.least("node", "leader").alias("a"),
                                                    F.greatest("node", "leader").alias("b")).distinct()
    links = stored(spark, _confirmed(_likely(pairs, nodes), texts), "links")
    roots = connected(spark, links)
    missed = stored(spark, _confirmed(_likely(_missed_pairs(members, roots, texts), nodes), texts), "links")
    if not missed.isEmpty():
        roots = connected(spark, links.unionAll(missed))

    rooted = nodes.join(roots, "node", "left").select("node", "first_doc", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = stored(spark, rooted.join(smallest, "root").select("node", "component_id"), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each group, with their columns as they came."""
    gone = near_duplicates(spark, docs, id_col, text_col).filter("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone.distinct(), docs[id_col] == F.col("_gone"), "left_anti")
