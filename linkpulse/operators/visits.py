"""From redirect logs to enriched click events.

A visit is one request for a short code.  The jobs here drop prefetches,
resolve each visit against the link catalog as it stood at the visit's own
time, and enrich the visits that reached a link with device, browser,
country and referring host.  Everything is a column expression or an
equi-join, so the same code runs in batch and in a stream-static join.

Lookups:

* Codes join the catalog on ``short_url``; a hot code (one link taking a
  third of all visits) is a skewed key on the visit side only, which
  adaptive execution splits, and the catalog side has one row per code.
* Address ranges are a bounded lookup table (one row per range, fixed by the
  address plan, not by traffic).  Ranges are cut into prefix buckets at a few
  granularities, so each distinct address probes a handful of equi-join keys
  once, instead of a nested-loop range join for every visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions import agents, net, text, uri
from linkpulse.functions.time import truncate_millis
from linkpulse.sources.tables import utc_day

# Largest number of prefix buckets one range is cut into, where a coarser prefix exists.
MAX_BUCKETS_PER_RANGE = 16
# Prefix lengths in hex digits at which address ranges are cut, finest first.  Each range takes the
# finest length with few buckets, so a bucket holds few ranges however narrow they are.  Fourteen
# digits of an IPv6 address are the most that fit a signed 64-bit bucket number.
PREFIX_LEVELS = {4: (8, 6, 4, 2), 6: (14, 12, 10, 8, 6, 4, 2)}


def distinct_visits(visits: DataFrame) -> DataFrame:
    """One row per visit_id (repeated log lines are identical copies)."""
    return visits.dropDuplicates(["visit_id"])


def is_prefetch() -> Column:
    """Purpose or X-Moz equal to 'prefetch', or Sec-Purpose starting with it, ignoring case."""
    return F.coalesce(
        (F.lower(F.col("purpose")) == "prefetch")
        | (F.lower(F.col("x_moz")) == "prefetch")
        | F.lower(F.col("sec_purpose")).startswith("prefetch"),
        F.lit(False))


def drop_prefetch(visits: DataFrame) -> DataFrame:
    return visits.filter(~F.coalesce(is_prefetch(), F.lit(False)))


def resolve_visits(visits: DataFrame, links: DataFrame, frontend: str) -> DataFrame:
    """Outcome and redirect location of every visit, judged at the visit's time.

    PREFETCH for prefetch requests; otherwise the code must match a link that
    existed at the visit (created at or before it, not deleted by then) and is
    not disabled, else NOT_FOUND; then EXPIRED if the expiry is at or before
    the visit; then PASSWORD for protected links; else REDIRECT.  Only
    PASSWORD and REDIRECT carry the link and owner ids.
    Output: the visit columns plus outcome, location, url_id, user_id.
    """
    base = frontend.rstrip("/")
    catalog = links.select(
        "short_url", F.col("id").alias("_link_id"), F.col("user_id").alias("_owner"),
        F.col("destination_url").alias("_dest"), F.col("is_protected").alias("_protected"),
        F.col("disabled").alias("_disabled"), F.col("created_date").alias("_created"),
        F.col("expiry_date").alias("_expiry"), F.col("deleted_date").alias("_deleted"))
    t = F.col("timestamp")
    joined = visits.withColumn("_prefetch", is_prefetch()).join(catalog, "short_url", "left")
    exists = (F.col("_link_id").isNotNull() & (F.col("_created") <= t)
              & (F.col("_deleted").isNull() | (F.col("_deleted") > t)))
    outcome = (F.when(F.col("_prefetch"), F.lit("PREFETCH"))
               .when(~exists | F.col("_disabled"), F.lit("NOT_FOUND"))
               .when(F.col("_expiry").isNotNull() & (F.col("_expiry") <= t), F.lit("EXPIRED"))
               .when(F.col("_protected"), F.lit("PASSWORD"))
               .otherwise(F.lit("REDIRECT")))
    location = (F.when(F.col("outcome") == "PREFETCH", F.lit(None).cast("string"))
                .when(F.col("outcome") == "NOT_FOUND", F.lit(base + "/not-found-url"))
                .when(F.col("outcome") == "EXPIRED", F.lit(base + "/expired"))
                .when(F.col("outcome") == "PASSWORD", F.concat(F.lit(base + "/"), F.col("short_url"),
                                                                F.lit("/password")))
                .otherwise(F.col("_dest")))
    reached = F.col("outcome").isin("PASSWORD", "REDIRECT")
    return (joined.withColumn("outcome", outcome)
            .withColumn("location", location)
            .withColumn("url_id", F.when(reached, F.col("_link_id")))
            .withColumn("user_id", F.when(reached, F.col("_owner")))
            .drop("_prefetch", "_link_id", "_owner", "_dest", "_protected", "_disabled", "_created",
                  "_expiry", "_deleted"))


def client_ip() -> Column:
    """First X-Forwarded-For entry, else X-Real-IP, else the peer address (blank headers skipped)."""
    xff = F.col("x_forwarded_for")
    real = F.col("x_real_ip")
    return (F.when(xff.isNotNull() & ~text.is_blank(xff), text.strip_ws(F.substring_index(xff, ",", 1)))
            .when(real.isNotNull() & ~text.is_blank(real), text.strip_ws(real))
            .otherwise(F.col("remote_addr")))


def usable_edge_country() -> Column:
    c = F.col("edge_country")
    return c.isNotNull() & ~text.is_blank(c) & (c != "XX")


def _levels() -> Column:
    """Prefix lengths for the row's address ``family``."""
    v4, v6 = (F.array(*[F.lit(d) for d in PREFIX_LEVELS[family]]) for family in (4, 6))
    return F.when(F.col("family") == 4, v4).otherwise(v6)


def _bucket(key: str, digits: str) -> str:
    """SQL for the number that the first ``digits`` hex digits of ``key`` write."""
    return f"cast(conv(substring({key}, 1, {digits}), 16, 10) AS BIGINT)"


def range_buckets(ip_ranges: DataFrame) -> DataFrame:
    """Cut address ranges into prefix buckets for an equi-join lookup.

    Each range is cut at the finest prefix length of ``PREFIX_LEVELS`` at which
    it spans at most ``MAX_BUCKETS_PER_RANGE`` buckets (or at the coarsest one)
    and gives one row per bucket.
    Columns: family, level, bucket, first_key, last_key, country_code.
    """
    # Key both ends with one expression (as rows of one column) and pair them again by first_ip,
    # which is unique; this keeps the generated code of the stage small.
    ends = ip_ranges.select("first_ip", "country_code", F.explode(F.array(
        F.struct(F.lit(0).alias("end"), F.col("first_ip").alias("ip")),
        F.struct(F.lit(1).alias("end"), F.col("last_ip").alias("ip")))).alias("_e"))
    keyed = net.with_ip_key(ends.select("first_ip", "country_code", "_e.end", F.col("_e.ip").alias("_ip")),
                            "_ip", "_k")
    keyed = (keyed.groupBy("first_ip")
             .agg(F.max(F.when(F.col("end") == 0, F.col("_k"))).alias("_a"),
                  F.max(F.when(F.col("end") == 1, F.col("_k"))).alias("_b"),
                  F.first("country_code").alias("country_code")))
    keyed = (keyed.filter(F.col("_a.family") == F.col("_b.family"))
             .select(F.col("_a.family").alias("family"), F.col("_a.key").alias("first_key"),
                     F.col("_b.key").alias("last_key"), "country_code"))
    spans = F.expr(f"transform(_levels, d -> named_struct('level', d, 'lo', {_bucket('first_key', 'd')}, "
                   f"'hi', {_bucket('last_key', 'd')}))")
    chosen = F.expr(f"coalesce(filter(_spans, s -> s.hi - s.lo < {MAX_BUCKETS_PER_RANGE})[0], "
                    "element_at(_spans, -1))")
    return (keyed.withColumn("_levels", _levels())
            .withColumn("_spans", spans)
            .withColumn("_pick", chosen)
            .select("family", F.col("_pick.level").alias("level"),
                    F.explode(F.sequence(F.col("_pick.lo"), F.col("_pick.hi"))).alias("bucket"),
                    "first_key", "last_key", "country_code"))


def address_countries(addresses: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Country of every distinct address that lies in a range.

    ``addresses`` has one column of address texts.  Invalid, loopback and
    private addresses have no row.  An address looks in its bucket of every
    prefix length through one equi-join, which Spark broadcasts or shuffles by
    the measured size of the range table.  Ranges do not overlap, so an
    address has one row at most.
    Columns: the address column, lookup_country.
    """
    name = addresses.columns[0]
    # The aggregate keeps the filters below from repeating the key's expressions; it needs no further shuffle.
    keyed = net.with_ip_key(addresses.distinct(), name, "_ip").groupBy(name).agg(F.max("_ip").alias("_ip")).select(
        name, F.col("_ip.family").alias("family"), F.col("_ip.key").alias("key"))
    family, key = F.col("family"), F.col("key")
    probes = (keyed.filter(key.isNotNull() & ~net.is_loopback(family, key) & ~net.is_private(family, key))
              .withColumn("level", F.explode(_levels()))
              .withColumn("bucket", F.expr(_bucket("key", "level"))))
    return (probes.join(range_buckets(ip_ranges), ["family", "level", "bucket"])
            .filter((key >= F.col("first_key")) & (key <= F.col("last_key")))
            .select(name, F.col("country_code").alias("lookup_country")))


def lookup_countries(addresses: DataFrame, ip_ranges: DataFrame, address_col: str = "client_ip") -> DataFrame:
    """Add ``lookup_country``: the country of the range holding ``address_col``, else null."""
    return addresses.join(address_countries(addresses.select(address_col), ip_ranges), address_col, "left")


def geolocate(visits: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add ``client_ip``, ``country_code`` and ``country_source`` ('edge', 'lookup' or null)."""
    with_ip = visits.withColumn("client_ip", client_ip())
    looked = lookup_countries(with_ip, ip_ranges)
    edge = usable_edge_country()
    return (looked
            .withColumn("country_code", F.when(edge, F.col("edge_country")).otherwise(F.col("lookup_country")))
            .withColumn("country_source", F.when(edge, F.lit("edge"))
                        .when(F.col("lookup_country").isNotNull(), F.lit("lookup")))
            .drop("lookup_country"))


def classify_agents(df: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Add browser, os_family and device_type for a user-agent column (OS rules run once)."""
    a = F.col(agent_col)
    return (df.withColumn("browser", agents.browser_family(a))
            .withColumn("os_family", agents.os_family(a))
            .withColumn("device_type", agents.device_type(a, F.col("os_family"))))


# Length of the text pieces by which rules find the agents that may contain them.
RULE_PIECE = 3


def _pieces(text: F.Column, length: int) -> F.Column:
    """The distinct substrings of a given length."""
    if length == 0:
        return F.array(F.lit(""))
    # One pass over the text; cutting out each piece by its position would count characters from the start every time.
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def agent_labels(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """The first fitting rule's label per agent and target: agent, browser, device_type (null if no rule fits).

    A rule is looked up by the piece of its text that the fewest rules contain,
    so an agent meets only rules that share a rare piece with it, however many
    rules there are.  ``agents`` has distinct values in ``agent``.
    """
    rules = rules.filter(F.col("agent_text").isNotNull()).withColumn(
        "_length", F.least(F.length("agent_text"), F.lit(RULE_PIECE)))
    # At most RULE_PIECE + 1 lengths.
    lengths = sorted(row[0] for row in rules.select("_length").distinct().collect())
    if not lengths:
        return agents.withColumns({target: F.lit(None).cast("string") for target in ("browser", "device_type")})

    def by_piece(df: DataFrame, text: str, wanted=None) -> DataFrame:
        pieces = [F.when(F.lit(True) if wanted is None else wanted == n, _pieces(F.col(text), n)) for n in lengths]
        return df.withColumn("_piece", F.explode(F.concat(*[F.coalesce(p, F.array().cast("array<string>")) for p in pieces])))

    pieces = by_piece(rules, "agent_text", F.col("_length"))
    common = pieces.groupBy("_piece").agg(F.count(F.lit(1)).alias("_rules"))
    keyed = (pieces.join(common, "_piece").groupBy("rule_id", "target", "agent_text", "label")
             .agg(F.min(F.struct("_rules", "_piece"))["_piece"].alias("_piece")))
    first = {target: F.min(F.when(F.col("target") == target, F.struct("rule_id", "label")))["label"].alias(target)
             for target in ("browser", "device_type")}
    return (by_piece(agents, "agent").join(keyed, "_piece").filter(F.col("agent").contains(F.col("agent_text")))
            .groupBy("agent").agg(*first.values()))


def classify_by_rules(df: DataFrame, rules: DataFrame, agent_col: str = "user_agent",
                      log: DataFrame | None = None) -> DataFrame:
    """Add browser and device_type for a user-agent column by a rule table of any length.

    For each target the smallest rule_id whose text occurs in the agent gives
    the label; without one the browser is 'Other' and the device 'Desktop',
    without an agent both are 'Unknown'.  Every distinct agent is judged once.
    ``log`` is a table that holds all agents of ``df`` and is cheaper to read.
    """
    agents = (df if log is None else log).select(F.col(agent_col).alias("agent")).filter(F.col("agent").isNotNull()).distinct()
    labels = agent_labels(agents, rules).select("agent", F.struct("browser", "device_type").alias("_labels"))
    unknown = F.col(agent_col).isNull()
    return df.join(labels, F.col(agent_col) == F.col("agent"), "left").withColumns({
        target: F.when(unknown, "Unknown").otherwise(F.coalesce(F.col(f"_labels.{target}"), F.lit(other)))
        for target, other in (("browser", "Other"), ("device_type", "Desktop"))}).drop("agent", "_labels")


def reduce_headers(visits: DataFrame) -> DataFrame:
    """Add client_ip and referrer, and drop the headers that only these are made from.

    Shuffles that come later carry an address and a host instead of whole headers.
    """
    return (uri.with_referrer_host(visits.withColumn("client_ip", client_ip()), "referer", "referrer")
            .drop("x_forwarded_for", "x_real_ip", "remote_addr", "referer"))


def enrich(visits: DataFrame, countries: DataFrame, rules: DataFrame | None = None,
           log: DataFrame | None = None) -> DataFrame:
    """Add country_code, device_type and browser to visits that went through ``reduce_headers``.

    ``countries`` is ``visit_countries`` of the visits.  The country is the
    edge header when usable, else the address lookup, else ''.  Agents are classified by ``rules`` if given, else by the built-in ones;
    ``log`` is the redirect log that the visits come from.
    """
    classified = classify_agents(visits) if rules is None else classify_by_rules(visits, rules, log=log)
    country = F.when(usable_edge_country(), F.col("edge_country")).otherwise(F.col("lookup_country"))
    return classified.join(countries, "client_ip", "left").withColumn("country_code", F.coalesce(country, F.lit("")))


def visit_countries(visits: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Country of every distinct client address that came without a usable edge country: client_ip, lookup_country."""
    return address_countries(visits.filter(~usable_edge_country()).select(client_ip().alias("client_ip")), ip_ranges)


def visits_to_clicks(visits: DataFrame, links: DataFrame, ip_ranges: DataFrame, frontend: str,
                     rules: DataFrame | None = None) -> DataFrame:
    """One enriched click event per distinct visit that reached a link (REDIRECT or PASSWORD).

    event_id is the visit id, so re-running over the same log reproduces the
    same events.  user_id is the link's owner (0 when it has none).

    The per-row text rules (user agent, referrer host, client address) run
    after de-duplication and after unreached visits are dropped, so they run
    once per click, spread over the shuffle partitions.
    Columns: the stored click columns.
    """
    reached = resolve_visits(distinct_visits(visits), links, frontend) \
        .filter(F.col("outcome").isin("PASSWORD", "REDIRECT"))
    # Distinct addresses and agents come from the log itself, so that the text rules run once.
    return enrich(reduce_headers(reached), visit_countries(visits, ip_ranges), rules, visits).select(
        F.col("visit_id").alias("event_id"),
        "url_id",
        F.coalesce(F.col("user_id"), F.lit(0)).cast("long").alias("user_id"),
        "short_url",
        truncate_millis(F.col("timestamp")).alias("timestamp"),
        "country_code",
        "device_type",
        "browser",
        "referrer",
        "response_latency_ms")


DERIVED_COLUMNS = ("country_code", "device_type", "browser", "referrer")


def rederive_clicks(clicks: DataFrame, visits: DataFrame, ip_ranges: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored clicks with ``DERIVED_COLUMNS`` derived anew from their visits, and ``changed``.

    A click belongs to the visit whose id is its event_id, whatever that visit
    led to; clicks without a visit stay as stored.  One row per input row.
    """
    enriched = enrich(reduce_headers(visits), visit_countries(visits, ip_ranges), rules, visits).select(
        "visit_id", F.struct(*DERIVED_COLUMNS).alias("_new"))
    # Repeated log lines go last: the shuffle that finds them also serves the join with the clicks.
    fresh = distinct_visits(enriched).withColumnRenamed("visit_id", "event_id")
    found = F.col("_new").isNotNull()
    changed = found & ~F.struct(*DERIVED_COLUMNS).eqNullSafe(F.col("_new"))
    return clicks.join(fresh, "event_id", "left").withColumn("changed", changed).withColumns({
        c: F.when(found, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in DERIVED_COLUMNS}).drop("_new")


def visit_outcome_counts(resolved: DataFrame) -> DataFrame:
    """Visits per (UTC day, outcome, url_id); url_id is null unless the visit reached a link."""
    return (resolved.groupBy(utc_day(F.col("timestamp")).alias("visit_day"), "outcome", "url_id")
            .agg(F.count(F.lit(1)).alias("visits"))
            .select("visit_day", "outcome", "url_id", "visits"))


def unresolved_codes(visits: DataFrame, links: DataFrame) -> DataFrame:
    """Codes asked for by non-prefetch visits that no link has ever had.

    ``near_code`` is the one catalog code equal to the asked text with white
    space trimmed and one trailing '/' removed, when exactly one exists.
    Columns: short_url, visits, first_seen, last_seen, near_code.
    """
    codes = links.select("short_url").distinct()
    # Counted before the join, so a code with a third of all visits meets the catalog as one row.
    asked = (drop_prefetch(distinct_visits(visits))
             .groupBy("short_url")
             .agg(F.count(F.lit(1)).alias("visits"), F.min("timestamp").alias("first_seen"),
                  F.max("timestamp").alias("last_seen"))
             .join(codes, "short_url", "left_anti"))
    cleaned = F.regexp_replace(text.strip_ws(F.col("short_url")), "/\\z", "")
    candidates = codes.select(F.col("short_url").alias("near_code"))
    near = asked.withColumn("_clean", cleaned).join(candidates, F.col("_clean") == F.col("near_code"), "left")
    return near.select("short_url", "visits", "first_seen", "last_seen", "near_code")
