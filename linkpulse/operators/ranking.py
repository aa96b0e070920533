"""Top links per owner and paged link listings.

Ranking uses ``row_number() <= k`` over (owner, period).  Spark plans this as
a partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
an owner with a third of all links sends at most k rows per map task to the
ranking task instead of all of its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.time import PERIOD_NAMES, to_epoch, ts_lit
from linkpulse.operators.periods import link_period_columns, own_period_spine, unpivot_periods
from linkpulse.operators.series import link_bucket_counts, live_links


def full_url(domain: str, code_col: str = "short_url"):
    """``<domain>/<code>`` for a short code column."""
    return F.concat(F.lit(domain.rstrip("/") + "/"), F.col(code_col))


def top_links(clicks: DataFrame, links: DataFrame, as_of, periods=PERIOD_NAMES, k: int = 5) -> DataFrame:
    """Each owner's k most-clicked live links per period (total above 0).

    Ties are broken by url_id ascending.  There is no upper time bound, so
    clicks dated after ``as_of`` count toward totals.
    Columns: user_id, period, rank, url_id, total_clicks.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    wide = link_period_columns(clicks, as_of, periods).join(live_links(links), "url_id")
    owned = unpivot_periods(wide, ["url_id", "user_id"], periods, "total_clicks")
    w = Window.partitionBy("user_id", "period").orderBy(F.desc("total_clicks"), F.asc("url_id"))
    return (owned.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("user_id", "period", F.col("rank").cast("int").alias("rank"), "url_id", "total_clicks"))


def top_links_timeseries(clicks: DataFrame, links: DataFrame, as_of, domain: str,
                         periods=PERIOD_NAMES, k: int = 5) -> DataFrame:
    """Top links with full short URL, total and their zero-filled bucket series.

    Clicks are counted per link and bucket before they meet the ranked links,
    and labels are attached last (at most k links per owner and period).
    Columns: user_id, period, rank, url_id, full_url, total_clicks, bucket, clicks.
    """
    top = top_links(clicks, links, as_of, periods, k)
    buckets = link_bucket_counts(clicks, as_of, periods)
    labelled = top.join(links.select(F.col("id").alias("url_id"), "short_url"), "url_id") \
        .withColumn("full_url", full_url(domain))
    series = own_period_spine(labelled, as_of, periods)
    return (series.join(buckets, ["url_id", "period", "bucket"], "left")
            .select("user_id", "period", "rank", "url_id", "full_url", "total_clicks", "bucket",
                    F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))


def listing_filter(links: DataFrame, as_of=None, owner=None, active=None, protected=None) -> DataFrame:
    """Live (undeleted) links matching the listing filters.

    ``active`` True keeps links with no expiry or a later one, False keeps
    expired links, None keeps both; ``protected`` is three-way likewise.
    ``disabled`` is ignored, as in the listing endpoint.
    """
    out = links.filter(F.col("deleted_date").isNull())
    if owner is not None:
        out = out.filter(F.col("user_id") == F.lit(owner))
    if active is not None:
        if as_of is None:
            raise ValueError("the active filter needs as_of")
        cut = ts_lit(to_epoch(as_of))
        live = F.col("expiry_date").isNull() | (F.col("expiry_date") > cut)
        out = out.filter(live if active else ~live)
    if protected is not None:
        out = out.filter(F.col("is_protected") == F.lit(bool(protected)))
    return out


_SORTS = {"createdDate": "created_date", "expiryDate": "expiry_date", "shortUrl": "short_url"}


def list_links(links: DataFrame, domain: str, page: int = 0, size: int = 10, sort_by: str = "createdDate",
               sort_dir: str = "desc", as_of=None, active=None, protected=None) -> DataFrame:
    """One page of every owner's live links.

    Sort keys are ``createdDate``, ``expiryDate`` or ``shortUrl`` (anything else
    means ``createdDate``); the order descends unless ``sort_dir`` is "asc" in
    any case.  Nulls sort last ascending and first descending; ties by id.
    Columns: user_id, position, url_id, full_url, destination_url, created_date,
    expiry_date, is_protected.
    """
    if size <= 0 or page < 0:
        raise ValueError("page must be >= 0 and size > 0")
    col = F.col(_SORTS.get(sort_by, "created_date"))
    if sort_by == "shortUrl":
        col = F.encode(col, "UTF-8")  # byte order, independent of collation
    ascending = str(sort_dir).lower() == "asc"
    order = col.asc_nulls_last() if ascending else col.desc_nulls_first()
    live = listing_filter(links, as_of=as_of, active=active, protected=protected) \
        .filter(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy(order, F.asc("id"))
    lo, hi = page * size, (page + 1) * size
    return (live.withColumn("_rn", F.row_number().over(w))
            .filter((F.col("_rn") > lo) & (F.col("_rn") <= hi))
            .select("user_id", (F.col("_rn") - 1 - lo).cast("int").alias("position"),
                    F.col("id").alias("url_id"), full_url(domain).alias("full_url"),
                    "destination_url", "created_date", "expiry_date", "is_protected"))


def count_links(links: DataFrame, users: DataFrame, as_of, size: int = 10) -> DataFrame:
    """Per user: live links in total, active, expired and protected, and the page count.

    Columns: user_id, total, active, expired, protected, total_pages.
    """
    cut = ts_lit(to_epoch(as_of))
    live = links.filter(F.col("deleted_date").isNull() & F.col("user_id").isNotNull())
    expired = F.col("expiry_date").isNotNull() & (F.col("expiry_date") <= cut)
    counts = live.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~expired).alias("active"),
        F.count_if(expired).alias("expired"),
        F.count_if(F.col("is_protected")).alias("protected"))
    out = users.select(F.col("id").alias("user_id")).join(counts, "user_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("long")
    pages = F.when(F.lit(size) <= 0, F.lit(0)).otherwise(F.ceil(total / F.lit(max(size, 1)))).cast("long")
    return out.select("user_id", total.alias("total"),
                      F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                      F.coalesce("expired", F.lit(0)).cast("long").alias("expired"),
                      F.coalesce("protected", F.lit(0)).cast("long").alias("protected"),
                      pages.alias("total_pages"))
