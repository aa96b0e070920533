"""Reports for link owners' marketing: campaigns and the weekly digest.

Clicks are counted per link before they meet the catalog, so a hot link is
joined as few rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import ts_lit
from linkpulse.operators.series import live_links

CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign")


def query_parameter(url: Column, name: str) -> Column:
    """Value of the first parameter ``name`` of a URL as written; null if it is missing or empty."""
    before_fragment = F.substring_index(url, "#", 1)
    query = F.regexp_replace(before_fragment, r"\A[^?]*\??", "&")
    return F.nullif(F.regexp_extract(query, rf"&{name}(?:=([^&]*))?(?=&|\z)", 1), F.lit(""))


def campaign_report(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Links and clicks per owner and campaign, for undeleted links with a campaign parameter.

    Columns: user_id, utm_source, utm_medium, utm_campaign, links,
    clicked_links, clicks, first_click, last_click.
    """
    tagged = (links.filter(F.col("deleted_date").isNull())
              .select(F.col("id").alias("url_id"), "user_id",
                      *[query_parameter(F.col("destination_url"), p).alias(p) for p in CAMPAIGN_PARAMETERS])
              .filter(F.coalesce(*CAMPAIGN_PARAMETERS).isNotNull()))
    per_link = clicks.groupBy("url_id").agg(F.count(F.lit(1)).alias("_clicks"), F.min("timestamp").alias("_first"),
                                            F.max("timestamp").alias("_last"))
    return tagged.join(per_link, "url_id", "left").groupBy("user_id", *CAMPAIGN_PARAMETERS).agg(
        F.count(F.lit(1)).alias("links"), F.count("_clicks").alias("clicked_links"),
        F.coalesce(F.sum("_clicks"), F.lit(0)).cast("long").alias("clicks"),
        F.min("_first").alias("first_click"), F.max("_last").alias("last_click"))


def weekly_owner_digest(users: DataFrame, links: DataFrame, clicks: DataFrame, last_day: dt.date) -> DataFrame:
    """Each user's seven days up to ``last_day`` (UTC) against the seven before.

    Ties for the top link go to the smaller id, for country and referrer to the
    text first in code point order.
    Columns: user_id, clicks, previous_clicks, change_pct, new_links,
    expiring_links (in the seven days after), top_url_id, top_country, top_referrer.
    """
    end_s = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc).timestamp()
    previous, start, end, after = (ts_lit(end_s + days * 86400) for days in (-14, -7, 0, 7))
    at = F.col("timestamp")
    counted = (clicks.filter((at >= previous) & (at < end))
               .groupBy("url_id", "country_code", "referrer")
               .agg(F.count_if(at >= start).alias("week"), F.count_if(at < start).alias("before")))
    owned = counted.join(live_links(links), "url_id")
    totals = owned.groupBy("user_id").agg(F.sum("week").alias("clicks"), F.sum("before").alias("previous_clicks"))

    this_week = owned.filter("week > 0").withColumn("country_code", F.nullif("country_code", F.lit("")))

    def top(column: str, name: str) -> DataFrame:
        return (this_week.filter(F.col(column).isNotNull()).groupBy("user_id", column).agg(F.sum("week").alias("n")).groupBy("user_id")
                .agg(F.min_by(column, F.struct(-F.col("n"), column)).alias(name)))

    def within(column: str, low: Column, high: Column) -> Column:
        return F.count_if((F.col(column) >= low) & (F.col(column) < high))

    kept = links.filter(F.col("deleted_date").isNull()).groupBy("user_id").agg(
        within("created_date", start, end).alias("new_links"), within("expiry_date", end, after).alias("expiring_links"))
    parts = [totals, kept, top("url_id", "top_url_id"), top("country_code", "top_country"), top("referrer", "top_referrer")]
    joined = reduce(lambda left, right: left.join(right, "user_id", "left"), parts,
                    users.select(F.col("id").alias("user_id")))
    filled = joined.fillna(0, ["clicks", "previous_clicks", "new_links", "expiring_links"])
    change = F.when(F.col("previous_clicks") > 0,
                    F.lit(100.0) * (F.col("clicks") - F.col("previous_clicks")) / F.col("previous_clicks"))
    return filled.select("user_id", "clicks", "previous_clicks", change.alias("change_pct"), "new_links",
                         "expiring_links", "top_url_id", "top_country", "top_referrer")
