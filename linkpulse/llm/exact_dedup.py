"""Exact de-duplication against a persistent digest index.

Texts are equal when they are identical after deleting ASCII white space.
The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, anti-joined with the index (a sort-merge join that reads
the index without shuffling it), and the digests that are new are appended.
Only digests and ids move between machines, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.tables import stored, text_of

ASCII_SPACE = " \t\n\v\f\r"
# Rows of one digest are spread over this many keys, so a text that makes up a
# third of the corpus is counted and labelled by many tasks.
SALTS = 64


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_sha256`` of the text without white space, and ``n_chars`` of the original text."""
    text = text_of(text_col)
    bare = text
    for space in ASCII_SPACE:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(bare, 256).alias("text_sha256"),
                       F.length(text).cast("long").alias("n_chars"))


def append_new_digests(spark: SparkSession, groups: DataFrame, index: str, path: str | None = None,
                       buckets: int = 64) -> None:
    """Append to table ``index`` the rows of ``groups`` whose digest it does not hold yet.

    ``groups`` has one row per digest: ``text_sha256`` and ``keep_id``.  The
    table is created empty on first use, at ``path`` if given.  Choose ``buckets``
    when the index is created so that one bucket stays near a gigabyte.
    """
    fresh = groups.select("text_sha256", "keep_id")
    if not spark.catalog.tableExists(index):
        writer = (spark.createDataFrame([], fresh.schema).write.format("parquet")
                  .bucketBy(buckets, "text_sha256").sortBy("text_sha256"))
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(index)
    fresh = fresh.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    fresh.repartition(buckets, "text_sha256").write.insertInto(index)


def deduplicate(spark: SparkSession, docs: DataFrame, index: str, path: str | None = None, buckets: int = 64,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document of the batch: which document stays for its text, and whether it is this one.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with
    the text), ``kept`` and ``text_sha256``.  A text that the index already
    holds keeps its indexed document; of new texts the row with most
    characters stays, then the smallest id.  A null text counts as empty.  A
    null id is never preferred over another one; rows that repeat an id are
    the same document and share the verdict.  An empty batch gives no rows.
    """
    rows = stored(spark, text_digests(docs, id_col, text_col)
                  .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")), "text-digests")
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"))
    groups = stored(spark, rows.groupBy("text_sha256", "salt")
                    .agg(F.count(F.lit(1)).alias("n"), F.min(best).alias("best"))
                    .groupBy("text_sha256")
                    .agg(F.sum("n").alias("group_size"), F.min("best").alias("best"),
                         F.collect_list("salt").alias("salts"))
                    .select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), "salts"),
                    "text-groups")
    append_new_digests(spark, groups, index, path, buckets)
    owners = (groups.drop("keep_id").join(spark.table(index), "text_sha256")
              .select("text_sha256", "group_size", "keep_id", F.explode("salts").alias("salt")))
    return rows.join(owners, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
