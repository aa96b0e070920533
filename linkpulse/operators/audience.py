"""Who visits the links: different visitors per link and owner, and the links that are asked for most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.time import to_epoch, ts_lit
from linkpulse.operators.catalog import status_at
from linkpulse.operators.quality import STATUS_WINDOWS_H
from linkpulse.operators.visits import client_ip, distinct_visits, drop_prefetch, resolve_visits


def _between(visits: DataFrame, start_s: float, end_s: float) -> DataFrame:
    return visits.filter((F.col("timestamp") >= ts_lit(start_s)) & (F.col("timestamp") <= ts_lit(end_s)))


def unique_visitors(visits: DataFrame, links: DataFrame, as_of, frontend: str,
                    hours: dict[str, int] | None = None) -> DataFrame:
    """Visits and exact number of different visitors per link, and per owner over all links together.

    A visitor is a client address and user agent, both compared exactly; a
    missing agent is a value of its own.  Only visits that reached a link count.
    Windows end at ``as_of``, both ends inclusive; ``hours`` maps their names to
    lengths.  Owner rows have no url_id, and links without an owner add to none.

    All windows are counted side by side, one row per visitor and link, so a
    link with a third of all visits is spread by its visitors.
    Columns: user_id, url_id, window, visits, visitors.
    """
    end = to_epoch(as_of)
    starts = {name: end - length * 3600 for name, length in (hours or STATUS_WINDOWS_H).items()}
    recent = distinct_visits(_between(visits, min(starts.values()), end))
    reached = resolve_visits(recent, links, frontend).filter(F.col("url_id").isNotNull())
    visitor = ["client_ip", "user_agent"]
    per_link = (reached.withColumn("client_ip", client_ip()).groupBy("user_id", "url_id", *visitor)
                .agg(*[F.count_if(F.col("timestamp") >= ts_lit(start)).alias(name) for name, start in starts.items()]))
    all_links = F.when(F.col("user_id").isNotNull(), F.array("url_id", F.lit(None))).otherwise(F.array("url_id"))
    per_scope = (per_link.withColumn("url_id", F.explode(all_links)).groupBy("user_id", "url_id", *visitor)
                 .agg(*[F.sum(name).alias(name) for name in starts]))
    totals = per_scope.groupBy("user_id", "url_id").agg(*[
        F.struct(F.lit(name).alias("window"), F.sum(name).alias("visits"),
                 F.count_if(F.col(name) > 0).alias("visitors")).alias(name) for name in starts])
    return (totals.select("user_id", "url_id", F.inline(F.array(*[F.col(name) for name in starts])))
            .filter("visits > 0"))


def cache_entries(visits: DataFrame, links: DataFrame, as_of, size: int, longest_ttl_ms: int,
                  days: int = 7) -> DataFrame:
    """The ``size`` active links with most visits in the last ``days``, with their time to live in a cache.

    Distinct visits other than prefetches count, whatever state the link was in.
    An entry lives until the link expires, at most ``longest_ttl_ms``; links that
    expire within a millisecond are left out.  Ties go to the smaller url_id.

    Visits are counted per code before they meet the links.  Only the chosen
    links, which fit a cache, are ranked in one task.
    Columns: rank, url_id, user_id, short_url, destination_url, is_protected,
    expiry_date, visits, ttl_ms.
    """
    end = to_epoch(as_of)
    asked = (drop_prefetch(distinct_visits(_between(visits, end - days * 86400, end)))
             .groupBy("short_url").agg(F.count(F.lit(1)).alias("visits")))
    left_ms = F.floor((F.unix_micros("expiry_date") - F.unix_micros(ts_lit(end))) / 1000)
    active = (links.filter(status_at(ts_lit(end)) == "ACTIVE")
              .withColumn("ttl_ms", F.least(left_ms, F.lit(longest_ttl_ms)).cast("long")).filter("ttl_ms > 0")
              .withColumnRenamed("id", "url_id"))
    order = [F.desc("visits"), F.asc("url_id")]
    top = active.join(asked, "short_url").orderBy(*order).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "url_id", "user_id", "short_url", "destination_url", "is_protected", "expiry_date", "visits", "ttl_ms")
