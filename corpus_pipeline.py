"""The training-corpus pipeline: from raw documents to packed token rows.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes every stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import decontaminate, jobs, near_dedup, packing
from linkpulse.llm.tables import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scores = jobs.toxicity_scores(spark, docs, read_corpus(spark, data_dir, "labels"))
    toxic = scores.filter(F.col("score") >= jobs.TOXIC_FROM).select(F.col("doc_id").alias("_toxic")).distinct()
    return docs.join(toxic, docs["doc_id"] == F.col("_toxic"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn for the target weights; one that is used twice appears twice."""
    drawn = jobs.mixture(spark, docs)
    return drawn.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed rows of token ids, ready for training."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed rows."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
