"""Repairs of stored clicks from the redirect log: new enrichment rules and lost clicks.

Both work on a click store: a folder with the tables ``clicks`` and ``rollup``,
each partitioned by UTC day and batch.  Clicks and rollup change in one
recorded step, so a run that fails leaves the old state of both or the new one,
and running it again completes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.time import minute_of, ts_lit
from linkpulse.operators import visits as V
from linkpulse.operators.rollup import minute_rollup
from linkpulse.plans.params import FRONTEND_URL
from linkpulse.sources.commits import Change, read_state
from linkpulse.sources.schemas import CLICK_COLUMNS
from linkpulse.sources.tables import (
    commit_staged,
    discard_staged,
    from_current,
    new_run_dir,
    read_batches,
    read_table,
    replace_batches,
    stage_batch,
    stage_split,
    stored_batches,
    utc_day,
    write_by_day,
)

CLICK_ORDER = ("url_id", "timestamp")
ROLLUP_ORDER = ("url_id", "minute")


# Tasks that share the rollup of one day.
DAY_PARTS = 8


def _daily_rollup(clicks: DataFrame) -> DataFrame:
    """Minute rollup that lies by day: one shuffle serves the counting and the writing."""
    part = F.pmod(F.xxhash64("url_id", minute_of(F.col("timestamp"))), F.lit(DAY_PARTS))
    placed = clicks.withColumns({"day": utc_day(F.col("timestamp")), "_part": part}).repartition("day", "_part")
    return minute_rollup(placed, extra_keys=("day", "_part")).drop("_part")


def store_all_clicks(spark: SparkSession, data_dir: str, store: str) -> None:
    """Start a click store from ``click_events`` and ``logged_clicks``, repeats kept."""
    clicks = read_table(spark, data_dir, "click_events").unionByName(read_table(spark, data_dir, "logged_clicks"))
    clicks = clicks.withColumn("day", utc_day(F.col("timestamp")))
    replace_batches(spark, clicks, f"{store}/clicks", [], sort_cols=CLICK_ORDER)
    replace_batches(spark, _daily_rollup(read_batches(spark, f"{store}/clicks")), f"{store}/rollup", [],
                    sort_cols=ROLLUP_ORDER, rebalance=False)


def backfill_clicks(spark: SparkSession, store: str, visits: DataFrame, ip_ranges: DataFrame, rules: DataFrame,
                    days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Derive stored clicks anew from their visits and rebuild the days that change.

    ``days`` (first, last) limits the run to clicks and visits of these UTC
    days; a click carries the time of its visit.  Days without a changed click
    are left as they are.  Returns every click looked at, with ``changed``.
    """
    wanted = None
    if days is not None:
        first, last = days
        wanted = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc).timestamp()
                      for d in (first, last + dt.timedelta(days=1)))
        visits = visits.filter((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))
    return from_current(lambda: _backfill(spark, store, visits, ip_ranges, rules, wanted))


def _staged(spark: SparkSession, clicks: DataFrame, job: str) -> DataFrame:
    """Clicks written to a folder of their own, so that two tables can be made from the same rows."""
    path = f"{new_run_dir(spark, job)}/clicks"
    write_by_day(clicks, path, sort_cols=CLICK_ORDER)
    return spark.read.schema(clicks.schema).parquet(path)


def _backfill(spark: SparkSession, store: str, visits: DataFrame, ip_ranges: DataFrame, rules: DataFrame,
              days: list[dt.date] | None) -> DataFrame:
    clicks, rollup, state = f"{store}/clicks", f"{store}/rollup", read_state(spark, store)
    batches, totals = (stored_batches(spark, table, days=days, state=state) for table in (clicks, rollup))
    derived = V.rederive_clicks(read_batches(spark, clicks, batches).drop("batch_id"), visits, ip_ranges, rules)
    # Written once, into the store: changed clicks are a batch of their own, so their folders name the days to replace.
    fresh, kept, folders = stage_split(spark, derived, clicks, "changed", sort_cols=CLICK_ORDER)
    days = {day for day, batch in folders if batch == fresh}
    discard_staged(spark, [folder for (day, _), folder in folders.items() if day not in days])
    current = {key: folder for key, folder in batches.items() if key[0] not in days}
    if days:
        rebuilt = {key: folder for key, folder in folders.items() if key[0] in days}
        commit_staged(spark, store, [
            Change("clicks", fresh, [key for key in batches if key[0] in days]), Change("clicks", kept),
            stage_batch(_daily_rollup(read_batches(spark, clicks, rebuilt)), rollup,
                        [key for key in totals if key[0] in days], sort_cols=ROLLUP_ORDER, rebalance=False)])
        current |= rebuilt
    return read_batches(spark, clicks, current).select(*CLICK_COLUMNS, (F.col("batch_id") == fresh).alias("changed"))


def restore_lost_clicks(spark: SparkSession, store: str, visits: DataFrame, links: DataFrame, ip_ranges: DataFrame,
                        rules: DataFrame, frontend: str) -> DataFrame:
    """Append a click for every visit that reached a link but has none, and count it in the rollup.

    Returns the restored clicks.
    """
    clicks = f"{store}/clicks"
    stored = read_batches(spark, clicks).select(F.col("event_id").alias("visit_id"))
    # Few visits have no click; they are written once, as several steps read them.
    path = f"{new_run_dir(spark, 'restore_lost_clicks')}/visits"
    visits.join(stored, "visit_id", "left_anti").write.parquet(path)
    lost = V.visits_to_clicks(spark.read.schema(visits.schema).parquet(path), links, ip_ranges, frontend, rules)
    lost = _staged(spark, lost.withColumn("day", utc_day(F.col("timestamp"))), "restore_lost_clicks")
    commit_staged(spark, store, [stage_batch(lost, clicks, sort_cols=CLICK_ORDER, rebalance=False),
                                 stage_batch(_daily_rollup(lost), f"{store}/rollup", sort_cols=ROLLUP_ORDER,
                                             rebalance=False)])
    return lost.select(*CLICK_COLUMNS)


def lost_clicks_by_hour(visits: DataFrame, links: DataFrame, clicks: DataFrame, frontend: str) -> DataFrame:
    """Expected, stored and lost clicks per UTC hour of the visits: hour, expected, stored, lost."""
    reached = (V.resolve_visits(V.distinct_visits(visits), links, frontend)
               .filter(F.col("outcome").isin("PASSWORD", "REDIRECT")).select("visit_id", "timestamp"))
    stored = clicks.select(F.col("event_id").alias("visit_id")).distinct().withColumn("_stored", F.lit(True))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600)
    return (reached.join(stored, "visit_id", "left").groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("expected"), F.count("_stored").alias("stored"))
            .withColumn("lost", F.col("expected") - F.col("stored")))


def backfill_enrichment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the current agent rules, address ranges and referrer rules to all stored clicks."""
    store = out_dir or new_run_dir(spark, "backfill_enrichment")
    store_all_clicks(spark, data_dir, store)
    visits, ip_ranges, rules = (read_table(spark, data_dir, name) for name in ("visits", "ip_ranges", "agent_rules"))
    return backfill_clicks(spark, store, visits, ip_ranges, rules)


def recover_lost_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restore the clicks that an outage lost, from the redirect log; the hourly report goes to ``<out>/hours``."""
    store = out_dir or new_run_dir(spark, "recover_lost_clicks")
    store_all_clicks(spark, data_dir, store)
    visits, links, ip_ranges, rules = (read_table(spark, data_dir, name)
                                       for name in ("visits", "links", "ip_ranges", "agent_rules"))
    hours = lost_clicks_by_hour(visits, links, read_batches(spark, f"{store}/clicks"), FRONTEND_URL)
    hours.write.mode("overwrite").parquet(f"{store}/hours")
    return restore_lost_clicks(spark, store, visits, links, ip_ranges, rules, FRONTEND_URL)
