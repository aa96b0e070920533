"""Gap-free click series per owner or per link.

Plan shape (per owner):

1. clicks (raw or rollup) -> one row per period they fall in -> partial
   aggregate by (url_id, period, bucket).  A hot link collapses map-side to at
   most a few hundred rows before any shuffle.
2. join those small per-link aggregates to the owner's live links.
3. sum an owner's links by (user_id, period, bucket), gather the counted buckets
   of each series, and generate the missing ones beside them.

The gaps, which are most of the result, are neither shuffled nor aggregated, so
memory and shuffle follow the clicks and owners, not the buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkpulse.functions.time import PERIOD_NAMES, floor_to, minute_of
from linkpulse.operators.periods import assign_periods, bucket_spine, period_spans

REFRESH_S = 300


def live_links(links: DataFrame) -> DataFrame:
    """Links that are not soft-deleted and have an owner: (url_id, user_id).

    Disabled and expired links still count for analytics; only deletion hides
    a link's history.
    """
    return (links.filter(F.col("deleted_date").isNull() & F.col("user_id").isNotNull())
            .select(F.col("id").alias("url_id"), "user_id"))


def link_bucket_counts(clicks: DataFrame, as_of, periods=PERIOD_NAMES, until=None,
                       with_latency: bool = False) -> DataFrame:
    """Clicks per (url_id, period, bucket), optionally with the latency sum."""
    rows = assign_periods(clicks, as_of, periods, until)
    aggs = [F.sum("clicks").cast("long").alias("clicks")]
    if with_latency:
        aggs.append(F.sum("latency_sum_ms").cast("long").alias("latency_sum_ms"))
    return rows.groupBy("url_id", "period", "bucket").agg(*aggs)


def zero_fill(counts: DataFrame, keys: DataFrame, key_cols, as_of, periods=PERIOD_NAMES,
              with_latency: bool = False) -> DataFrame:
    """Give every key row a full bucket series, 0 where ``counts`` has none.

    Buckets outside the period's spine (clicks dated after ``as_of``) are
    dropped; duplicate buckets are summed.  Only counted buckets are shuffled
    and held in memory; the gaps of one series at a time are made at the end.
    """
    key_cols = list(key_cols)
    values = ["clicks", "latency_sum_ms"] if with_latency else ["clicks"]
    counted = counts.groupBy(*key_cols, "period", "bucket").agg(*[F.sum(c).cast("long").alias(c) for c in values])
    counted = counted.select(*key_cols, "period", F.struct(F.unix_seconds("bucket").alias("at"), *values).alias("_counted"))
    series = (period_spans(keys.select(*key_cols), as_of, periods).unionByName(counted, allowMissingColumns=True)
              .groupBy(*key_cols, "period").agg(F.max("_span").alias("_span"), F.collect_list("_counted").alias("_counted"))
              .filter(F.col("_span").isNotNull()))
    first, last, step = (F.col(f"_span.{name}") for name in ("first", "last", "step"))
    inside = F.filter("_counted", lambda c: c["at"].between(first, last) & ((c["at"] - first) % step == 0))
    gaps = F.transform(F.array_except(F.sequence(first, last, step), F.col("_counted.at")), lambda at: F.struct(
        at.alias("at"), F.lit(0).cast("long").alias("clicks"), *[F.lit(None).cast("long").alias(c) for c in values[1:]]))
    return (series.select(*key_cols, "period", F.explode(F.concat(inside, gaps)).alias("_b"))
            .select(*key_cols, "period", F.timestamp_seconds("_b.at").alias("bucket"), *[f"_b.{c}" for c in values]))


def owner_timeseries(clicks: DataFrame, links: DataFrame, users: DataFrame, as_of,
                     periods=PERIOD_NAMES, until=None) -> DataFrame:
    """Clicks per bucket over all of an owner's live links, for every user and period.

    Users without links get an all-zero series.  With ``until`` clicks after
    that instant are ignored (historical reports).
    Columns: user_id, period, bucket, clicks.
    """
    per_link = link_bucket_counts(clicks, as_of, periods, until)
    # Per-link counts go straight into the zero-fill aggregation, which also sums them per owner.
    owned = per_link.join(live_links(links), "url_id")
    owners = users.select(F.col("id").alias("user_id"))
    return zero_fill(owned, owners, ["user_id"], as_of, periods) \
        .select("user_id", "period", "bucket", "clicks")


def latency_timeseries(clicks: DataFrame, links: DataFrame, users: DataFrame, as_of,
                       periods=PERIOD_NAMES) -> DataFrame:
    """Clicks and mean latency per bucket over each owner's live links.

    Mean latency is the latency sum over the click count, null for an empty
    bucket.  Columns: user_id, period, bucket, clicks, mean_latency_ms.
    """
    per_link = link_bucket_counts(clicks, as_of, periods, with_latency=True)
    owned = per_link.join(live_links(links), "url_id")
    owners = users.select(F.col("id").alias("user_id"))
    filled = zero_fill(owned, owners, ["user_id"], as_of, periods, with_latency=True)
    return filled.select(
        "user_id", "period", "bucket", "clicks",
        F.when(F.col("clicks") > 0, F.col("latency_sum_ms") / F.col("clicks")).cast("double")
        .alias("mean_latency_ms"))


def link_timeseries(clicks: DataFrame, granted: DataFrame, as_of, periods=PERIOD_NAMES) -> DataFrame:
    """Clicks per bucket for each granted (request_id, url_id), zero-filled.

    ``granted`` is the accepted asks of ``authorize_links``; repeated asks for
    the same link each get their own series.  Clicks are counted per link and
    bucket before they meet the asks, so a hot link is joined as few rows.
    Columns: request_id, url_id, period, bucket, clicks.
    """
    per_link = link_bucket_counts(clicks, as_of, periods)
    spine = bucket_spine(granted.select("request_id", "url_id"), as_of, periods)
    return (spine.join(per_link, ["url_id", "period", "bucket"], "left")
            .select("request_id", "url_id", "period", "bucket",
                    F.coalesce(F.col("clicks"), F.lit(0)).cast("long").alias("clicks")))


def owner_gains(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """Clicks that each owner minute gained, by the five-minute interval in which they were received.

    ``refresh_at`` is the end of that interval.  Clicks are counted per link
    before they meet the catalog.  The rows of several batches add up.
    Columns: user_id, minute, refresh_at, new_clicks.
    """
    next_interval = F.timestamp_seconds(F.unix_seconds("received_at") + REFRESH_S)
    per_link = clicks.groupBy("url_id", minute_of(F.col("timestamp")).alias("minute"),
                              floor_to(next_interval, REFRESH_S).alias("refresh_at")).agg(F.count(F.lit(1)).alias("n"))
    return (per_link.join(live_links(links), "url_id").groupBy("user_id", "minute", "refresh_at")
            .agg(F.sum("n").alias("new_clicks")))


def running_owner_totals(gains: DataFrame) -> DataFrame:
    """Merge stored ``owner_gains`` and add each owner minute's total up to the end of the interval.

    Clicks without a time of receipt come last, under a null ``refresh_at``.
    Columns: user_id, minute, refresh_at, new_clicks, clicks.
    """
    # One shuffle serves both the merge and the running total.
    merged = (gains.repartition("user_id", "minute").groupBy("user_id", "minute", "refresh_at")
              .agg(F.sum("new_clicks").alias("new_clicks")))
    so_far = Window.partitionBy("user_id", "minute").orderBy(F.col("refresh_at").asc_nulls_last())
    return merged.withColumn("clicks", F.sum("new_clicks").over(so_far))
