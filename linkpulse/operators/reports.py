"""Packing flat report rows into the nested shapes a dashboard consumes.

Every list is bounded by the report's own shape (at most 169 buckets, k top
links, or the labels of one dimension), so collecting a group into an array
never gathers more than one report's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import PERIOD_NAMES
from linkpulse.operators.breakdowns import DIMENSIONS
from linkpulse.operators.periods import bucket_labels


def nest_series(series: DataFrame, keys, periods=PERIOD_NAMES) -> DataFrame:
    """One row per key and period with ``data`` = ascending (timestamp, clicks) list.

    Columns: *keys, period, bucket_label, total_clicks, data.
    """
    keys = list(keys)
    point = F.struct(F.col("bucket").alias("timestamp"), F.col("clicks").cast("long").alias("clicks"))
    return (series.groupBy(*keys, "period")
            .agg(F.array_sort(F.collect_list(point)).alias("data"),
                 F.sum("clicks").cast("long").alias("total_clicks"))
            .withColumn("bucket_label", bucket_labels(periods))
            .select(*keys, "period", "bucket_label", "total_clicks", "data"))


def nest_breakdowns(breakdowns: DataFrame, users: DataFrame, totals: DataFrame,
                    periods=PERIOD_NAMES, dimensions=tuple(DIMENSIONS)) -> DataFrame:
    """One row per user, period and dimension with ordered ``items``.

    ``breakdowns`` is the flat output of ``owner_breakdowns``; ``totals`` gives
    the owner's in-period total (0 when there were no clicks).  Items are
    ordered by clicks descending, then label ascending, null label last; an
    owner without clicks gets an empty list.
    Columns: user_id, period, dimension, total_clicks, items.
    """
    item = F.struct(
        (-F.col("clicks")).alias("_k1"),
        F.col("label").isNull().alias("_k2"),
        F.col("label").alias("_k3"),
        F.struct(F.col("label").alias("label"), F.col("clicks").cast("long").alias("clicks"),
                 F.col("percentage").cast("double").alias("percentage")).alias("item"))
    nested = (breakdowns.groupBy("user_id", "period", "dimension")
              .agg(F.array_sort(F.collect_list(item)).alias("_items"))
              .withColumn("items", F.transform("_items", lambda x: x["item"]))
              .drop("_items"))
    period_list = [periods] if isinstance(periods, str) else list(periods)
    grid = (users.select(F.col("id").alias("user_id"))
            .withColumn("period", F.explode(F.array(*[F.lit(p) for p in period_list])))
            .withColumn("dimension", F.explode(F.array(*[F.lit(d) for d in dimensions]))))
    empty = F.array().cast("array<struct<label:string,clicks:bigint,percentage:double>>")
    return (grid.join(totals.select("user_id", "period", "total_clicks"), ["user_id", "period"], "left")
            .join(nested, ["user_id", "period", "dimension"], "left")
            .select("user_id", "period", "dimension",
                    F.coalesce("total_clicks", F.lit(0)).cast("long").alias("total_clicks"),
                    F.coalesce("items", empty).alias("items")))


def nest_top_links(top_series: DataFrame, users: DataFrame, periods=PERIOD_NAMES) -> DataFrame:
    """One row per user and period with ``urls`` = ranked top links and their series.

    Columns: user_id, period, bucket_label, urls.
    """
    point = F.struct(F.col("bucket").alias("timestamp"), F.col("clicks").cast("long").alias("clicks"))
    per_link = (top_series.groupBy("user_id", "period", "rank", "full_url", "total_clicks")
                .agg(F.array_sort(F.collect_list(point)).alias("timeseries")))
    entry = F.struct(F.col("rank").alias("_rank"),
                     F.struct(F.col("full_url").alias("short_url"),
                              F.col("total_clicks").cast("long").alias("total_clicks"),
                              F.col("timeseries").alias("timeseries")).alias("entry"))
    nested = (per_link.groupBy("user_id", "period")
              .agg(F.array_sort(F.collect_list(entry)).alias("_urls"))
              .withColumn("urls", F.transform("_urls", lambda x: x["entry"]))
              .drop("_urls"))
    period_list = [periods] if isinstance(periods, str) else list(periods)
    grid = (users.select(F.col("id").alias("user_id"))
            .withColumn("period", F.explode(F.array(*[F.lit(p) for p in period_list]))))
    empty = F.array().cast(
        "array<struct<short_url:string,total_clicks:bigint,"
        "timeseries:array<struct<timestamp:timestamp,clicks:bigint>>>>")
    return (grid.join(nested, ["user_id", "period"], "left")
            .withColumn("bucket_label", bucket_labels(periods))
            .select("user_id", "period", "bucket_label", F.coalesce("urls", empty).alias("urls")))

