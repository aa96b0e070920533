"""The minute rollup: additive partial aggregates of clicks.

A rollup row holds the click count and latency sum of one (minute, link,
country, device, browser, referrer) group.  Rollups of any split of the clicks
merge into the rollup of the whole by summing on the six keys, which is what
lets the stream append one partial rollup per micro-batch and lets readers
merge them at query time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import minute_of
from linkpulse.sources.schemas import ROLLUP_COLUMNS, ROLLUP_KEYS


def minute_rollup(clicks: DataFrame, extra_keys=()) -> DataFrame:
    """Aggregate raw clicks to one row per minute, link and four dimensions.

    Grouping is exact on stored text; a null referrer is its own group (Spark
    groups nulls together).  Map-side partial aggregation keeps a hot link
    from overloading one task.  ``extra_keys`` adds grouping columns (for
    example a batch id, to build several partial rollups in one pass).
    """
    extra = list(extra_keys)
    return (clicks
            .groupBy(minute_of(F.col("timestamp")).alias("minute"), "url_id", "country_code",
                     "device_type", "browser", "referrer", *extra)
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.sum("response_latency_ms").cast("long").alias("latency_sum_ms"))
            .select(*ROLLUP_COLUMNS, *extra))


def merge_rollups(*rollups: DataFrame) -> DataFrame:
    """Combine any number of partial rollups into one row per key, summing the measures."""
    if not rollups:
        raise ValueError("at least one rollup is required")
    parts = [r.select(*ROLLUP_COLUMNS) for r in rollups]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return (union.groupBy(*ROLLUP_KEYS)
            .agg(F.sum("clicks").cast("long").alias("clicks"),
                 F.sum("latency_sum_ms").cast("long").alias("latency_sum_ms"))
            .select(*ROLLUP_COLUMNS))


def merge_batch_partials(partials: DataFrame) -> DataFrame:
    """Merge stored per-batch partial rollups, counting each batch once.

    Each micro-batch writes exactly one row per key, tagged with its
    ``batch_id``; a batch that was written twice (a replay after a failure)
    therefore shows up as identical rows, which are collapsed before summing.
    Both aggregations share one shuffle on the rollup keys.
    """
    if "batch_id" not in partials.columns:
        return merge_rollups(partials)
    once = (partials.repartition(*ROLLUP_KEYS)
            .groupBy(*ROLLUP_KEYS, "batch_id")
            .agg(F.max("clicks").alias("clicks"), F.max("latency_sum_ms").alias("latency_sum_ms")))
    return (once.groupBy(*ROLLUP_KEYS)
            .agg(F.sum("clicks").cast("long").alias("clicks"),
                 F.sum("latency_sum_ms").cast("long").alias("latency_sum_ms"))
            .select(*ROLLUP_COLUMNS))
