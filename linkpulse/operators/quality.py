"""Data-quality, retention and service-level jobs over raw clicks and visits.

All of these are aggregations or anti/semi joins with map-side partial
aggregation; none collects a group into one task.  Exact percentiles use
Spark's ``percentile``, whose state is a map from value to count (bounded by
the number of distinct latencies, not by rows); approximate percentiles use
``percentile_approx`` sketches.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import PERIOD_NAMES, floor_to, minute_of, to_epoch, ts_lit
from linkpulse.operators.periods import assign_periods
from linkpulse.operators.catalog import status_at
from linkpulse.operators.rollup import minute_rollup
from linkpulse.operators.series import live_links
from linkpulse.operators.visits import distinct_visits, drop_prefetch, enrich, reduce_headers, resolve_visits, visit_countries
from linkpulse.sources.schemas import CLICK_COLUMNS
from linkpulse.sources.tables import utc_day


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """Keep one stored click per event_id (copies are identical rows).

    ``dropDuplicates`` plans as an aggregate with map-side combining, so even
    an event repeated across a third of the table collapses before the shuffle.
    """
    return clicks.dropDuplicates(["event_id"]).select(*CLICK_COLUMNS)


def clicks_without_links(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """Clicks whose url_id has no catalog row (soft-deleted links count as present).

    Clicks are first aggregated per (url_id, event_id) and then per url_id,
    so only one small row per unknown link meets the catalog in the anti-join.
    Columns: url_id, clicks, events, first_seen, last_seen.
    """
    per_event = clicks.groupBy("url_id", "event_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    per_link = per_event.groupBy("url_id").agg(
        F.sum("_n").cast("long").alias("clicks"), F.count(F.lit(1)).cast("long").alias("events"),
        F.min("_lo").alias("first_seen"), F.max("_hi").alias("last_seen"))
    known = links.select(F.col("id").alias("url_id"))
    return per_link.join(known, "url_id", "left_anti")


def retention_cutoff(as_of, days: int = 30) -> float:
    """Epoch seconds: rows whose whole-second timestamp is at or before this are expired."""
    return to_epoch(as_of) - days * 86400


def outlives(as_of, days: int = 30):
    """Whether a click survives a ``days`` retention at ``as_of``; one without a time does not.

    A click goes when its timestamp truncated to the second, plus the
    retention, is at or before ``as_of``; future-dated ones stay.
    """
    # trunc_sec(ts) > cutoff  <=>  trunc_sec(ts) >= floor(cutoff) + 1  <=>  ts >= floor(cutoff) + 1 second
    keep_from = ts_lit(float(math.floor(retention_cutoff(as_of, days))) + 1.0)
    return F.coalesce(F.col("timestamp") >= keep_from, F.lit(False))


def expire_clicks(clicks: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Raw clicks that survive a ``days`` retention at ``as_of``.

    The rule of ``outlives`` is stated on the bare timestamp, so it prunes
    Parquet row groups and, with a ``day`` partition column, whole expired days.
    """
    cutoff = retention_cutoff(as_of, days)
    # trunc_sec(ts) > cutoff  <=>  trunc_sec(ts) >= floor(cutoff) + 1  <=>  ts >= floor(cutoff) + 1 second
    keep_from = ts_lit(float(math.floor(cutoff)) + 1.0)
    out = clicks.filter(F.col("timestamp") >= keep_from)
    if "day" in clicks.columns:
        first_day = dt.datetime.fromtimestamp(int(cutoff), dt.timezone.utc).date()
        out = out.filter(F.col("day") >= F.lit(first_day))
    return out


def click_lateness(accepted: DataFrame) -> DataFrame:
    """Arrival lag of accepted click messages per UTC event day.

    ``accepted`` holds decoded clicks with their message's ``received_at``.
    Columns: event_day, messages, late_over_10m, late_over_1h, late_over_1d,
    early, max_lag_seconds.
    """
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return (accepted.withColumn("_lag", lag)
            .groupBy(utc_day(F.col("timestamp")).alias("event_day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_lag") > 600).cast("long").alias("late_over_10m"),
                 F.count_if(F.col("_lag") > 3600).cast("long").alias("late_over_1h"),
                 F.count_if(F.col("_lag") > 86400).cast("long").alias("late_over_1d"),
                 F.count_if(F.col("_lag") < 0).cast("long").alias("early"),
                 F.max("_lag").cast("double").alias("max_lag_seconds")))


def lateness_partials(accepted: DataFrame) -> DataFrame:
    """Additive lateness counts per UTC event day for a set of accepted messages.

    Columns: event_day, messages, late_over_10m, late_over_1h, late_over_1d,
    early, max_lag_seconds.  Partials of any split merge with
    ``merge_lateness`` into ``click_lateness`` of the whole.
    """
    return click_lateness(accepted)


def merge_lateness(partials: DataFrame) -> DataFrame:
    """Merge lateness partials by event day: counts add up, the largest lag wins."""
    counts = ["messages", "late_over_10m", "late_over_1h", "late_over_1d", "early"]
    return (partials.groupBy("event_day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in counts],
                 F.max("max_lag_seconds").cast("double").alias("max_lag_seconds")))


def approx_latency_percentiles(clicks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per (url_id, UTC day), with exact click counts.

    ``percentile_approx`` with ``accuracy`` 1000 bounds the rank error by 0.1%,
    well inside a 1% budget; the sketches merge map-side.
    Columns: url_id, click_day, clicks, p50, p95, p99.
    """
    q = F.percentile_approx("response_latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (clicks.groupBy("url_id", utc_day(F.col("timestamp")).alias("click_day"))
            .agg(F.count(F.lit(1)).alias("clicks"), q.alias("_q"))
            .select("url_id", "click_day", "clicks",
                    F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p95"),
                    F.col("_q")[2].cast("long").alias("p99")))


SERVICE_THRESHOLDS_MS = (10, 25, 50, 100, 200)
P99_TARGET_MS = 50


def service_level_report(visits: DataFrame, bucket_s: int | None = None) -> DataFrame:
    """Redirect latency percentiles and threshold shares over distinct, non-prefetch visits.

    Rows are per UTC day (``visit_day``) by default, or per epoch-aligned
    bucket of ``bucket_s`` seconds (``visit_bucket``).  Percentiles
    interpolate linearly between ranks (position q(n-1)); their state is a
    value-to-count map per group, bounded by distinct latencies.
    ``meets_target`` flags groups whose p99 is within the 50 ms target.
    Columns: visit_day, visits, p50, p95, p99, within_10 ... within_200, meets_target.
    """
    base = drop_prefetch(distinct_visits(visits))
    lat = F.col("response_latency_ms")
    shares = [(F.count_if(lat <= t) / F.count(F.lit(1))).cast("double").alias(f"within_{t}")
              for t in SERVICE_THRESHOLDS_MS]
    key = (utc_day(F.col("timestamp")).alias("visit_day") if bucket_s is None
           else floor_to(F.col("timestamp"), int(bucket_s)).alias("visit_bucket"))
    out = (base.groupBy(key)
           .agg(F.count(F.lit(1)).alias("visits"),
                F.percentile(lat, [0.5, 0.95, 0.99]).alias("_p"), *shares))
    return out.select(out.columns[0], "visits",
                      F.col("_p")[0].cast("double").alias("p50"), F.col("_p")[1].cast("double").alias("p95"),
                      F.col("_p")[2].cast("double").alias("p99"),
                      *[f"within_{t}" for t in SERVICE_THRESHOLDS_MS],
                      (F.col("_p")[2] <= P99_TARGET_MS).alias("meets_target"))


def link_dashboard(links: DataFrame, clicks: DataFrame, as_of, expired: DataFrame | None = None) -> DataFrame:
    """Every live link with its status, all-time clicks and last-seven-day clicks.

    Clicks are aggregated per url_id before the join, so a hot link meets the
    catalog as a single row.  ``expired`` holds the lasting daily totals
    (``url_id``, ``clicks``) of clicks that retention has removed.
    Columns: url_id, user_id, short_url, status, total_clicks, clicks_7d.
    """
    start = ts_lit(to_epoch(as_of) - 7 * 86400)
    per_link = clicks.groupBy("url_id").agg(
        F.count(F.lit(1)).alias("total_clicks"),
        F.count_if(minute_of(F.col("timestamp")) >= start).alias("clicks_7d"))
    if expired is not None:
        earlier = expired.select("url_id", F.col("clicks").alias("total_clicks"), F.lit(0).cast("long").alias("clicks_7d"))
        per_link = per_link.unionByName(earlier).groupBy("url_id").agg(
            F.sum("total_clicks").alias("total_clicks"), F.sum("clicks_7d").alias("clicks_7d"))
    live = links.filter(F.col("deleted_date").isNull())
    return (live.withColumn("status", status_at(ts_lit(to_epoch(as_of))))
            .select(F.col("id").alias("url_id"), "user_id", "short_url", "status")
            .join(per_link, "url_id", "left")
            .select("url_id", "user_id", "short_url", "status",
                    F.coalesce("total_clicks", F.lit(0)).cast("long").alias("total_clicks"),
                    F.coalesce("clicks_7d", F.lit(0)).cast("long").alias("clicks_7d")))


# Size of the latency sketches: a rank is off by less than 1%, also after merging.
SKETCH_SIZE = 600


def latency_sketches(visits: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Redirect latency of distinct, non-prefetch visits per interval, as quantile sketches that can be merged.

    Columns: interval (its start), visits, sketch.
    """
    base = drop_prefetch(distinct_visits(visits)).filter(F.col("response_latency_ms").isNotNull())
    return (base.groupBy(floor_to(F.col("timestamp"), int(bucket_s)).alias("interval"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.kll_sketch_agg_bigint(F.col("response_latency_ms").cast("long"), SKETCH_SIZE).alias("sketch")))


def latency_by_window(sketches: DataFrame, as_of, hours: dict[str, int] | None = None) -> DataFrame:
    """Latency percentiles of any windows up to ``as_of``, from stored sketches instead of visits.

    A window holds the intervals that start in it.  ``hours`` maps window names
    to lengths, by default the dashboard's.  Columns: window, visits, p50, p95,
    p99, meets_target (p99 within the target); a window without visits has no row.
    """
    end = to_epoch(as_of)
    windows = {name: end - length * 3600 for name, length in (hours or STATUS_WINDOWS_H).items()}
    recent = _within(sketches, min(windows.values()), end, hi_inclusive=True, column="interval")
    names = F.array_compact(F.array(*[F.when(F.col("interval") >= ts_lit(start), F.lit(name))
                                      for name, start in windows.items()]))
    merged = (recent.withColumn("window", F.explode(names)).groupBy("window")
              .agg(F.sum("visits").alias("visits"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("window", "visits", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))]).withColumn(
            "meets_target", F.col("p99") <= P99_TARGET_MS)


def lifetime_totals(stored: DataFrame, expired: DataFrame) -> DataFrame:
    """All-time clicks of every link, from the clicks still stored and the lasting totals of expired ones.

    Both have ``url_id`` and ``day``, ``expired`` also ``clicks``.  Columns:
    url_id, total_clicks, first_day, last_day, stored_clicks.
    """
    live = stored.groupBy("url_id", "day").agg(F.count(F.lit(1)).alias("clicks")).withColumn("stored", F.col("clicks"))
    gone = expired.select("url_id", "day", "clicks", F.lit(0).cast("long").alias("stored"))
    return live.unionByName(gone).groupBy("url_id").agg(
        F.sum("clicks").alias("total_clicks"), F.min("day").cast("date").alias("first_day"),
        F.max("day").cast("date").alias("last_day"), F.sum("stored").alias("stored_clicks"))


# Latency bands: (label, lower bound inclusive, upper bound exclusive or None).
LATENCY_BANDS = (("<10", None, 10), ("10-25", 10, 25), ("25-50", 25, 50), ("50-100", 50, 100),
                 ("100-200", 100, 200), (">=200", 200, None))


def latency_band():
    lat = F.col("response_latency_ms")
    expr = None
    for label, lo, hi in LATENCY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lat >= lo)
        if hi is not None:
            cond = cond & (lat < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def drill_down(clicks: DataFrame, links: DataFrame, as_of, countries=None, devices=None, referrers=None,
               latency_bands=None) -> DataFrame:
    """Clicks per owner by country, device and latency band for the 4h, 3d and today windows.

    Windows end at ``as_of`` inclusive; 'today' starts at the UTC midnight of
    ``as_of``.  One pass emits a row per window a click falls in, partially
    aggregated per link before the owner join.  Optional filters keep only
    the given countries, device types, referring hosts (None in the list
    means direct traffic) or latency bands; they are applied before any
    shuffle.
    Columns: user_id, window, country_code, device_type, latency_band, clicks.
    """
    if countries is not None:
        clicks = clicks.filter(F.col("country_code").isin(list(countries)))
    if devices is not None:
        clicks = clicks.filter(F.col("device_type").isin(list(devices)))
    if referrers is not None:
        hosts = [r for r in referrers if r is not None]
        cond = F.col("referrer").isin(hosts) if hosts else F.lit(False)
        if any(r is None for r in referrers):
            cond = cond | F.col("referrer").isNull()
        clicks = clicks.filter(cond)
    if latency_bands is not None:
        unknown = set(latency_bands) - {b[0] for b in LATENCY_BANDS}
        if unknown:
            raise ValueError(f"unknown latency bands: {sorted(unknown)}")
        clicks = clicks.filter(latency_band().isin(list(latency_bands)))
    end = to_epoch(as_of)
    midnight = (int(end) // 86400) * 86400
    windows = [("4h", end - 4 * 3600), ("3d", end - 3 * 86400), ("today", float(midnight))]
    earliest = min(s for _, s in windows)
    arr = F.array(*[F.struct(F.lit(n).alias("name"), ts_lit(s).alias("start")) for n, s in windows])
    rows = (_within(clicks, earliest, end, hi_inclusive=True)
            .withColumn("_w", F.explode(F.filter(arr, lambda w: F.col("timestamp") >= w["start"])))
            .withColumn("latency_band", latency_band()))
    per_link = rows.groupBy("url_id", F.col("_w.name").alias("window"), "country_code", "device_type",
                            "latency_band").agg(F.count(F.lit(1)).alias("clicks"))
    return (per_link.join(live_links(links), "url_id")
            .groupBy("user_id", "window", "country_code", "device_type", "latency_band")
            .agg(F.sum("clicks").cast("long").alias("clicks")))


# HTTP status that a visitor gets for each outcome of a visit.
STATUS_CODES = {"PREFETCH": 204, "REDIRECT": 302, "PASSWORD": 302, "NOT_FOUND": 404, "EXPIRED": 410}
STATUS_WINDOWS_H = {"1h": 1, "4h": 4, "1d": 24, "3d": 72, "7d": 168, "30d": 720}


def drill_down_by_status(visits: DataFrame, links: DataFrame, ip_ranges: DataFrame, rules: DataFrame, as_of,
                         frontend: str) -> DataFrame:
    """Distinct visits per owner by HTTP status, country, referrer, device and latency band.

    Windows end at ``as_of``, both ends inclusive.  The owner is that of the
    undeleted link with the asked code, whatever the visit led to, else null.
    Visits are counted per code before they meet the owners.
    Columns: user_id, window, status, country_code, referrer, device_type,
    latency_band, visits.
    """
    end = to_epoch(as_of)
    starts = {name: end - hours * 3600 for name, hours in STATUS_WINDOWS_H.items()}
    recent = _within(visits, min(starts.values()), end, hi_inclusive=True)
    # Every visit counts, so headers are reduced before the first shuffle, and agents come from the log itself.
    resolved = resolve_visits(distinct_visits(reduce_headers(recent)), links, frontend)
    enriched = enrich(resolved, visit_countries(recent, ip_ranges), rules, recent)
    status = F.create_map(*[F.lit(x) for pair in STATUS_CODES.items() for x in pair])
    # One count per window, made into rows after the last shuffle.
    counts = [F.count_if(F.col("timestamp") >= ts_lit(start)).alias(name) for name, start in starts.items()]
    group = ["status", "country_code", "referrer", "device_type", "latency_band"]
    per_code = (enriched.withColumn("status", status[F.col("outcome")]).withColumn("latency_band", latency_band())
                .groupBy("short_url", *group).agg(*counts))
    owners = links.filter(F.col("deleted_date").isNull()).select("short_url", "user_id")
    return (per_code.join(owners, "short_url", "left").groupBy("user_id", *group)
            .agg(*[F.sum(name).cast("long").alias(name) for name in starts])
            .unpivot(["user_id", *group], list(starts), "window", "visits").filter(F.col("visits") > 0)
            .select("user_id", "window", *group, "visits"))


def owner_latency_percentiles(clicks: DataFrame, links: DataFrame, as_of, periods=None,
                              quantiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """Exact latency percentiles of each owner's in-period clicks, per period.

    Clicks are first counted per (link, period, latency value) with map-side
    partial aggregation, joined to owners, and the percentiles are computed
    from (value, count) pairs with ``percentile(value, q, frequency)``: memory
    per owner is bounded by the number of distinct latency values, not by
    clicks.  Percentiles interpolate linearly between ranks.
    Columns: user_id, period, clicks, p50, p95, p99.
    """
    rows = assign_periods(clicks, as_of, periods or PERIOD_NAMES)
    per_value = (rows.groupBy("url_id", "period", "response_latency_ms")
                 .agg(F.count(F.lit(1)).alias("_n")))
    owned = per_value.join(live_links(links), "url_id")
    per_owner = owned.groupBy("user_id", "period", "response_latency_ms").agg(F.sum("_n").alias("_n"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    out = (per_owner.groupBy("user_id", "period")
           .agg(F.sum("_n").cast("long").alias("clicks"),
                F.expr(f"percentile(response_latency_ms, array({', '.join(str(q) for q in quantiles)}), _n)")
                .alias("_p")))
    return out.select("user_id", "period", "clicks",
                      *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])


def _within(clicks: DataFrame, lo_s: float, hi_s: float, hi_inclusive: bool = False,
            column: str = "timestamp") -> DataFrame:
    """Clicks with lo <= timestamp < hi (or <= hi), pruning day partitions of stored tables too."""
    upper = (F.col(column) <= ts_lit(hi_s)) if hi_inclusive else (F.col(column) < ts_lit(hi_s))
    out = clicks.filter((F.col(column) >= ts_lit(lo_s)) & upper)
    if "day" in clicks.columns:
        first = dt.datetime.fromtimestamp(math.floor(lo_s), dt.timezone.utc).date()
        last = dt.datetime.fromtimestamp(math.floor(hi_s), dt.timezone.utc).date()
        out = out.filter((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
    return out


RECONCILE_KEYS = ["minute", "url_id", "country_code", "browser"]


def _day_bounds(first_day: dt.date, last_day: dt.date):
    lo = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc).timestamp()
    hi = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc).timestamp()
    return lo, hi


def check_days_retained(first_day: dt.date, retained_from: float | None) -> None:
    """Refuse a day range that starts before the raw-click retention boundary."""
    if retained_from is None:
        return
    lo, _ = _day_bounds(first_day, first_day)
    if lo < retained_from:
        raise ValueError(f"days from {first_day} are (partly) removed by retention; refusing to use raw clicks")


def reconcile_rollup(rollup: DataFrame, clicks: DataFrame, first_day: dt.date, last_day: dt.date,
                     threshold: float = 0.001, retained_from: float | None = None) -> DataFrame:
    """Compare a rollup with a recount of raw clicks per (minute, link, country, browser) on closed days.

    Keys present on one side only are reported as 'missing_in_rollup' or
    'missing_in_raw'; keys on both sides whose counts differ by more than
    ``threshold`` of the raw count are 'drift'.  ``retained_from`` is the
    retention boundary of the raw table: days before it are refused.
    Columns: minute, url_id, country_code, browser, rollup_clicks, raw_clicks, status.
    """
    check_days_retained(first_day, retained_from)
    lo, hi = _day_bounds(first_day, last_day)
    in_days = (F.col("minute") >= ts_lit(lo)) & (F.col("minute") < ts_lit(hi))
    if "clicks" not in rollup.columns:
        rollup = minute_rollup(rollup)
    roll = (rollup.filter(in_days).groupBy(*RECONCILE_KEYS)
            .agg(F.sum("clicks").cast("long").alias("rollup_clicks")))
    raw = (_within(clicks, lo, hi)
           .groupBy(minute_of(F.col("timestamp")).alias("minute"), "url_id", "country_code", "browser")
           .agg(F.count(F.lit(1)).alias("raw_clicks")))
    both = roll.join(raw, RECONCILE_KEYS, "full")
    status = (F.when(F.col("rollup_clicks").isNull(), F.lit("missing_in_rollup"))
              .when(F.col("raw_clicks").isNull(), F.lit("missing_in_raw"))
              .when(F.abs(F.col("rollup_clicks") - F.col("raw_clicks")) > F.lit(threshold) * F.col("raw_clicks"),
                    F.lit("drift")))
    return (both.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*RECONCILE_KEYS, "rollup_clicks", "raw_clicks", "status"))


def rebuild_rollup_days(clicks: DataFrame, first_day: dt.date, last_day: dt.date, as_of,
                        retained_from: float | None = None) -> DataFrame:
    """Minute rollup of raw clicks for closed days, ready to replace those day partitions.

    Refuses the live day (the UTC day of ``as_of`` or later) and days that
    retention has touched.  Output has the rollup columns plus ``day``.
    """
    live_day = dt.datetime.fromtimestamp(int(to_epoch(as_of)), dt.timezone.utc).date()
    if last_day >= live_day:
        raise ValueError(f"refusing to rebuild live day {live_day} or later")
    check_days_retained(first_day, retained_from)
    lo, hi = _day_bounds(first_day, last_day)
    scoped = _within(clicks, lo, hi)
    return minute_rollup(scoped).withColumn("day", utc_day(F.col("minute")))

