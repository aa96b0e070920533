"""Owner and link analytics jobs over the stored click table.

Each job reads the click, link and user tables from ``data_dir`` and returns
one report for every owner (or every granted ask) and every period at once.
The operators accept raw clicks or minute-rollup rows, so the same jobs run
on the compact rollup in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators import breakdowns, marketing, ranking, reports, series
from linkpulse.operators.catalog import authorize_links
from linkpulse.plans.params import AS_OF, HISTORICAL_AS_OF, SHORT_DOMAIN, TOP_K
from linkpulse.sources.tables import read_table


def _tables(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def owner_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free click series over each owner's live links, for every user and period."""
    clicks, links, users = _tables(spark, data_dir, "click_events", "links", "users")
    return series.owner_timeseries(clicks, links, users, AS_OF)


def historical_owner_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner series at a past instant; clicks after that instant are excluded."""
    clicks, links, users = _tables(spark, data_dir, "click_events", "links", "users")
    return series.owner_timeseries(clicks, links, users, HISTORICAL_AS_OF, until=HISTORICAL_AS_OF)


def latency_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and mean redirect latency per bucket over each owner's links."""
    clicks, links, users = _tables(spark, data_dir, "click_events", "links", "users")
    return series.latency_timeseries(clicks, links, users, AS_OF)


def _owner_breakdown(spark, data_dir, dimension):
    clicks, links = _tables(spark, data_dir, "click_events", "links")
    return breakdowns.owner_breakdown(clicks, links, AS_OF, dimension)


def owner_device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and share by device type over each owner's links."""
    return _owner_breakdown(spark, data_dir, "device")


def owner_country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and share by country ('' is unknown) over each owner's links."""
    return _owner_breakdown(spark, data_dir, "country")


def owner_browser_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and share by browser family over each owner's links."""
    return _owner_breakdown(spark, data_dir, "browser")


def owner_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and share by referring host (null is direct traffic) over each owner's links."""
    return _owner_breakdown(spark, data_dir, "source")


def owner_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks and clicked links per owner and period."""
    clicks, links, users = _tables(spark, data_dir, "click_events", "links", "users")
    return breakdowns.owner_period_totals(clicks, links, users, AS_OF)


def _granted(spark, data_dir):
    asks, links = _tables(spark, data_dir, "link_asks", "links")
    return authorize_links(asks, links).filter("error_code IS NULL").select("request_id", "url_id")


def link_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of every link a user asks about and owns, for all periods."""
    clicks = read_table(spark, data_dir, "click_events")
    return series.link_timeseries(clicks, _granted(spark, data_dir), AS_OF)


def link_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four breakdowns of every link a user asks about and owns."""
    clicks = read_table(spark, data_dir, "click_events")
    return breakdowns.link_breakdowns(clicks, _granted(spark, data_dir), AS_OF)


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's five most-clicked links per period."""
    clicks, links = _tables(spark, data_dir, "click_events", "links")
    return ranking.top_links(clicks, links, AS_OF, k=TOP_K)


def top_links_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's top links with full URL, total and zero-filled series."""
    clicks, links = _tables(spark, data_dir, "click_events", "links")
    return ranking.top_links_timeseries(clicks, links, AS_OF, SHORT_DOMAIN, k=TOP_K)


def nest_owner_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner series packed as one nested report row per owner and period."""
    return reports.nest_series(owner_timeseries(spark, data_dir), ["user_id"])


def nest_breakdown_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's four breakdowns packed as ordered item lists."""
    clicks, links, users = _tables(spark, data_dir, "click_events", "links", "users")
    flat = breakdowns.owner_breakdowns(clicks, links, AS_OF)
    # Every dimension carries the owner's period total, so no second pass over the clicks is needed.
    totals = flat.groupBy("user_id", "period").agg(F.max("total_clicks").alias("total_clicks"))
    return reports.nest_breakdowns(flat, users, totals)


def nest_top_links_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's top links and their series packed as one row per owner and period."""
    users = read_table(spark, data_dir, "users")
    return reports.nest_top_links(top_links_timeseries(spark, data_dir), users)


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and clicks per owner and marketing campaign."""
    return marketing.campaign_report(read_table(spark, data_dir, "links"), read_table(spark, data_dir, "click_events"))


def weekly_owner_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's last week against the week before, for a digest mail."""
    users, links, clicks = (read_table(spark, data_dir, name) for name in ("users", "links", "click_events"))
    return marketing.weekly_owner_digest(users, links, clicks, AS_OF.date())
