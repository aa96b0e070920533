"""Intermediate tables and row packing shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.sources.tables import new_run_dir, table_path


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not a recomputation of the whole lineage.
    """
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table (documents, pages, benchmark or labels)."""
    return spark.read.parquet(table_path(data_dir, name))


def text_of(column: str) -> F.Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It deletes them once the driver's JVM has collected the plans that made
    them, which may take longer than the steps that still need the disk.
    """
    gc.collect()  # else Python may still hold some of these plans
    spark.sparkContext._jvm.System.gc()
