"""Jobs over the redirect log: outcomes, enrichment and traffic diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions import uri
from linkpulse.operators import audience
from linkpulse.operators import visits as V
from linkpulse.operators import quality as Q
from linkpulse.operators.quality import drill_down_by_status as count_by_status
from linkpulse.plans.params import AS_OF, CACHE_SIZE, CACHE_TTL_MS, FRONTEND_URL
from linkpulse.sources import wire
from linkpulse.sources.tables import add_batch, new_run_dir, read_batches, read_path, read_table, utc_day


def resolve_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect outcome and location of every distinct visit, judged at the visit's time."""
    visits = read_table(spark, data_dir, "visits")
    links = read_table(spark, data_dir, "links")
    return V.resolve_visits(V.distinct_visits(visits), links, FRONTEND_URL) \
        .select("visit_id", "outcome", "location", "url_id", "user_id")


def visit_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits per day, outcome and link, to watch unknown, expired and prefetch traffic."""
    visits = read_table(spark, data_dir, "visits")
    links = read_table(spark, data_dir, "links")
    return V.visit_outcome_counts(V.resolve_visits(V.distinct_visits(visits), links, FRONTEND_URL))


def unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes visitors ask for that no link ever had, with counts, first/last seen and a near match."""
    return V.unresolved_codes(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "links"))


def client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address of every distinct visit, from proxy headers or the peer address."""
    visits = V.distinct_visits(read_table(spark, data_dir, "visits"))
    return visits.select("visit_id", V.client_ip().alias("client_ip"))


def geolocate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of every distinct visit from the edge header or the address ranges."""
    located = V.geolocate(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "ip_ranges"))
    return V.distinct_visits(located.select("visit_id", "country_code", F.col("country_source").alias("source")))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring host of every distinct non-null Referer header text."""
    refs = read_table(spark, data_dir, "visits").select("referer").filter(F.col("referer").isNotNull()).distinct()
    return uri.with_referrer_host(refs, "referer", "host")


def classify_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser family, OS family and device type of every distinct user agent, with its visit count."""
    visits = read_table(spark, data_dir, "visits")
    agents = visits.groupBy("user_agent").agg(F.count(F.lit(1)).alias("visits"))
    return V.classify_agents(agents).select("user_agent", "browser", "os_family", "device_type", "visits")


def visits_to_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich the redirect log into click events, store them by event day and publish them.

    Clicks are appended to ``<out>/clicks`` partitioned by day and published
    as JSON messages to ``<out>/messages``; the stored clicks are returned.
    """
    out = out_dir or new_run_dir(spark, "visits_to_clicks")
    clicks = V.visits_to_clicks(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "links"),
                                read_table(spark, data_dir, "ip_ranges"), FRONTEND_URL)
    clicks_path = f"{out}/clicks"
    wire.store_clicks(clicks, clicks_path)
    stored = read_path(spark, clicks_path).drop("day")
    wire.publish_messages(wire.encode_click_messages(stored), f"{out}/messages")
    return stored


def drill_down_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per owner by HTTP status, country, referrer, device and latency band over six windows."""
    visits, links, ip_ranges, rules = (read_table(spark, data_dir, name)
                                       for name in ("visits", "links", "ip_ranges", "agent_rules"))
    return count_by_status(visits, links, ip_ranges, rules, AS_OF, FRONTEND_URL)


def latency_by_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the log's redirect latency as one sketch per minute, and read the dashboard windows from the sketches."""
    table = f"{out_dir or new_run_dir(spark, 'latency_by_window')}/latency_sketches"
    sketches = Q.latency_sketches(read_table(spark, data_dir, "visits"))
    add_batch(spark, sketches.withColumn("day", utc_day(F.col("interval"))), table, "visits", sort_cols=("interval",))
    return Q.latency_by_window(read_batches(spark, table), AS_OF)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different visitors behind the visits of each link and each owner, over the six dashboard windows."""
    return audience.unique_visitors(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "links"), AS_OF,
                                    FRONTEND_URL)


def warm_link_cache(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the links that a restarted redirect service should have in its cache, and write their entries.

    ``<out>/entries`` holds one JSON object per link: the cache key, the time to
    live and the value to store.
    """
    out = out_dir or new_run_dir(spark, "warm_link_cache")
    audience.cache_entries(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "links"), AS_OF, CACHE_SIZE,
                           CACHE_TTL_MS).write.parquet(f"{out}/ranked")
    ranked = read_path(spark, f"{out}/ranked")
    value = F.struct(F.col("url_id").alias("urlId"), F.col("user_id").alias("userId"), F.col("short_url").alias("shortUrl"),
                     F.lit("ACTIVE").alias("status"), F.col("destination_url").alias("destinationUrl"),
                     F.unix_millis("expiry_date").alias("expiryDate"), F.col("is_protected").alias("protected"))
    ranked.select(F.concat(F.lit("urls:"), "short_url").alias("key"), F.col("ttl_ms").alias("ttlMs"),
                  value.alias("value")).write.json(f"{out}/entries", ignoreNullFields=False)
    return ranked
