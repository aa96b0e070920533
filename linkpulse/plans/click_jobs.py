"""Jobs over the click topic and the raw click table: ingest, rollup, retention and quality.

Streaming jobs here run their Structured Streaming query with an
``availableNow`` trigger over the message or click files in ``data_dir`` (a
production deployment runs the same query continuously with a processing-time
trigger), write into a fresh run folder under the shared checkpoint root, and
return what they stored.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators import quality as Q
from linkpulse.operators.rollup import merge_batch_partials, minute_rollup
from linkpulse.operators.series import owner_timeseries, running_owner_totals
from linkpulse.plans.params import AS_OF, CLOSED_DAYS, FRONTEND_URL, RETENTION_DAYS
from linkpulse.sources import schemas, wire
from linkpulse.sources.commits import read_text_file, write_text_file
from linkpulse.sources.schemas import CLICK_COLUMNS, ROLLUP_COLUMNS
from linkpulse.sources.tables import (
    add_batch,
    commit_staged,
    from_current,
    is_folder,
    new_run_dir,
    read_batches,
    read_path,
    read_table,
    remove_replaced,
    replace_batches,
    stage_batch,
    stored_batches,
    table_path,
    utc_day,
)
from linkpulse.streaming import jobs as S

AVAILABLE_NOW = {"availableNow": True}


def _messages_stream(spark, data_dir, max_files=None):
    return S.file_stream(spark, data_dir, schemas.CLICK_MESSAGES, "click_messages*.parquet", max_files)


# ------------------------------------------------------------------ batch jobs


def minute_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute partial counts and latency sums by link, country, device, browser and referrer."""
    return minute_rollup(read_table(spark, data_dir, "click_events"))


def dedupe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored click per event id."""
    return Q.dedupe_clicks(read_table(spark, data_dir, "click_events"))


def clicks_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clicks whose link id is unknown to the catalog."""
    return Q.clicks_without_links(read_table(spark, data_dir, "click_events"), read_table(spark, data_dir, "links"))


def quarantine_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click message that cannot become a click, with the first reason it fails."""
    return wire.quarantined(wire.decode_click_messages(read_table(spark, data_dir, "click_messages")))


def click_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late accepted click messages arrive, per event day."""
    decoded = wire.decode_click_messages(read_table(spark, data_dir, "click_messages"))
    return Q.click_lateness(wire.accepted_clicks(decoded))


def publish_click_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode stored clicks as keyless JSON messages and publish them to a message folder."""
    messages = wire.encode_click_messages(read_table(spark, data_dir, "click_events"))
    out = out_dir or new_run_dir(spark, "publish_click_messages")
    wire.publish_messages(messages, f"{out}/messages")
    return messages


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 click latency per link and day."""
    return Q.approx_latency_percentiles(read_table(spark, data_dir, "click_events"))


def service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily redirect latency percentiles and threshold shares against the 50 ms p99 target."""
    return Q.service_level_report(read_table(spark, data_dir, "visits"))


def link_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live link with status, all-time and last-seven-day clicks."""
    return Q.link_dashboard(read_table(spark, data_dir, "links"), read_table(spark, data_dir, "click_events"), AS_OF)


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per owner by country, device and latency band over 4h, 3d and today."""
    return Q.drill_down(read_table(spark, data_dir, "click_events"), read_table(spark, data_dir, "links"), AS_OF)


# ------------------------------------------------------------------ stored tables


RETENTION_MARKER = "_retention_boundary"
# Folder name of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def compact_click_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite raw clicks as day partitions sorted by link and time, one day swapped in at a time.

    Every row is kept as is; the table gains ``click_day``.  Readers see all
    new files at once, each sorted.
    """
    out = out_dir or new_run_dir(spark, "compact_click_days")
    clicks = read_table(spark, data_dir, "click_events").withColumn("click_day", utc_day(F.col("timestamp")))
    replace_batches(spark, clicks, f"{out}/clicks", [], day_col="click_day", sort_cols=("url_id", "timestamp"))
    stored = read_batches(spark, f"{out}/clicks", day_col="click_day")
    return stored.select("click_day", *CLICK_COLUMNS)


def expired_totals_table(table: str) -> str:
    """The table beside a raw click table that keeps its expired clicks as totals per link and day."""
    return f"{posixpath.dirname(table.rstrip('/'))}/expired_totals"


def apply_retention(spark: SparkSession, table: str, as_of, days: int = RETENTION_DAYS,
                    grace_seconds: float = 0.0) -> None:
    """Take expired rows out of a raw click table that is stored in day and batch folders.

    Expired clicks, and those without a time, are counted per link and day into
    the lasting totals and leave the table in the same change, so a run that
    fails and is repeated neither loses nor doubles a click.  Whole expired
    days leave without being rewritten; of the day that holds the boundary the
    other clicks stay, and later days are not touched.  The boundary is
    recorded first, so that repairs refuse days that are no longer complete.

    Then the replaced files are deleted (see ``remove_replaced``).  A nightly
    run beside running queries sets ``grace_seconds`` above their longest time.
    """
    boundary = Q.retention_cutoff(as_of, days)
    write_text_file(spark, f"{table}/{RETENTION_MARKER}", repr(float(boundary)))
    last = str(dt.datetime.fromtimestamp(int(boundary), dt.timezone.utc).date())
    stays = Q.outlives(as_of, days)

    def expire() -> None:
        touched = {key: folder for key, folder in stored_batches(spark, table).items() if key[0] <= last or key[0] == NO_DAY}
        partly = {key: folder for key, folder in touched.items() if key[0] == last}
        if partly and read_batches(spark, table, partly).filter(~stays).isEmpty():
            touched, partly = {key: folder for key, folder in touched.items() if key not in partly}, {}
        if not touched:
            return
        totals = (read_batches(spark, table, touched).filter(~stays).groupBy("url_id", "day")
                  .agg(F.count(F.lit(1)).alias("clicks")))
        kept = read_batches(spark, table, partly or touched).filter(stays)
        commit_staged(spark, posixpath.dirname(table.rstrip("/")), [
            stage_batch(totals, expired_totals_table(table), sort_cols=("url_id",)),
            stage_batch(kept, table, touched, sort_cols=("url_id", "timestamp"))])

    from_current(expire)
    remove_replaced(spark, table, grace_seconds)


def lifetime_link_totals(spark: SparkSession, table: str) -> DataFrame:
    """All-time clicks per link of a raw click table under retention."""
    totals = expired_totals_table(table)
    batches = stored_batches(spark, totals)
    expired = (read_batches(spark, totals, batches) if batches
               else spark.createDataFrame([], "url_id long, day date, clicks long"))
    return Q.lifetime_totals(read_batches(spark, table), expired)


def append_clicks(spark: SparkSession, table: str, clicks: DataFrame, name: str) -> None:
    """Append clicks to a raw click table as the batch ``name``; one that is there already is not added again."""
    add_batch(spark, clicks.withColumn("day", utc_day(F.col("timestamp"))), table, name, sort_cols=("url_id", "timestamp"))


def retained_from(spark: SparkSession, table: str) -> float | None:
    """Epoch seconds before which a raw click table no longer holds complete data, if recorded."""
    text = read_text_file(spark, f"{table}/{RETENTION_MARKER}")
    return float(text) if text else None


def complete_from(spark: SparkSession, data_dir: str) -> float:
    """Epoch seconds from which the raw clicks are complete: as recorded, or else by the default retention."""
    table = table_path(data_dir, "click_events")
    recorded = retained_from(spark, table) if is_folder(spark, table) else None
    return Q.retention_cutoff(AS_OF, RETENTION_DAYS) if recorded is None else recorded


def expire_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the 30-day retention to raw clicks at the report instant; the rollup is untouched."""
    out = out_dir or new_run_dir(spark, "expire_clicks")
    clicks = read_table(spark, data_dir, "click_events").withColumn("day", utc_day(F.col("timestamp")))
    replace_batches(spark, clicks, f"{out}/clicks", [], sort_cols=("url_id", "timestamp"))
    apply_retention(spark, f"{out}/clicks", AS_OF)
    return read_batches(spark, f"{out}/clicks").select(*CLICK_COLUMNS)


# ------------------------------------------------------------------ streaming jobs


def _ingest(spark, data_dir, out):
    query = S.ingest_click_stream(_messages_stream(spark, data_dir), f"{out}/clicks", f"{out}/quarantine",
                                  f"{out}/checkpoints/ingest", AVAILABLE_NOW)
    S.run_to_completion(query)
    return read_path(spark, f"{out}/clicks")


def ingest_click_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream click messages into the day-partitioned raw click table and quarantine; return the clicks."""
    out = out_dir or new_run_dir(spark, "ingest_click_stream")
    return _ingest(spark, data_dir, out).select("msg_id", *CLICK_COLUMNS)


def _stream_rollup(spark, data_dir, out, days=None):
    """Run the rollup stream and return the merged rollup; with ``days``, only their folders are read."""
    query = S.stream_minute_rollup(_messages_stream(spark, data_dir), f"{out}/rollup", f"{out}/checkpoints/rollup",
                                   AVAILABLE_NOW)
    S.run_to_completion(query)
    table = f"{out}/rollup"
    return merge_batch_partials(read_batches(spark, table, stored_batches(spark, table, days=days)))


def stream_minute_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the minute rollup current from the click stream; return the merged rollup."""
    out = out_dir or new_run_dir(spark, "stream_minute_rollup")
    return _stream_rollup(spark, data_dir, out)


def stream_owner_timeseries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every owner's last-hour minute series, computed from the streamed minute rollup.

    The rollup stream runs every minute in production, so the series is at
    most a trigger interval plus one query behind the topic.
    """
    out = out_dir or new_run_dir(spark, "stream_owner_timeseries")
    # Yesterday's last hour can be asked for just after midnight; future-dated clicks lie outside the series.
    rollup = _stream_rollup(spark, data_dir, out, days=[AS_OF.date() - dt.timedelta(days=1), AS_OF.date()])
    series = owner_timeseries(rollup, read_table(spark, data_dir, "links"), read_table(spark, data_dir, "users"),
                              AS_OF, periods=["1h"])
    return series.select("user_id", "bucket", "clicks")


def owner_series_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which owner minutes gained clicks in each five-minute interval, and their totals by then."""
    out = out_dir or new_run_dir(spark, "owner_series_updates")
    query = S.stream_owner_gains(_messages_stream(spark, data_dir), lambda: read_table(spark, data_dir, "links"),
                                 f"{out}/owner_gains", f"{out}/checkpoints/owner_gains", AVAILABLE_NOW)
    S.run_to_completion(query)
    return running_owner_totals(read_path(spark, f"{out}/owner_gains"))


def stream_click_lateness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lateness of click messages per event day, kept current from the click stream."""
    out = out_dir or new_run_dir(spark, "stream_click_lateness")
    query = S.stream_click_lateness(_messages_stream(spark, data_dir), f"{out}/lateness",
                                    f"{out}/checkpoints/lateness", AVAILABLE_NOW)
    S.run_to_completion(query)
    return Q.merge_lateness(read_path(spark, f"{out}/lateness"))


def stream_dedupe_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate stored clicks by event id as they stream in; return the deduplicated table."""
    out = out_dir or new_run_dir(spark, "stream_dedupe_clicks")
    stream = S.file_stream(spark, data_dir, schemas.CLICKS, "click_events*.parquet")
    query = S.stream_dedupe_clicks(stream, f"{out}/clicks", f"{out}/checkpoints/dedupe", AVAILABLE_NOW)
    S.run_to_completion(query)
    return read_path(spark, f"{out}/clicks").select(*CLICK_COLUMNS)


def stream_visits_to_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich the redirect log into click events as visits arrive; return the stored clicks."""
    out = out_dir or new_run_dir(spark, "stream_visits_to_clicks")
    stream = S.file_stream(spark, data_dir, schemas.VISITS, "visits*.parquet")
    query = S.stream_visits_to_clicks(stream, read_table(spark, data_dir, "links"),
                                      read_table(spark, data_dir, "ip_ranges"), FRONTEND_URL, f"{out}/clicks",
                                      f"{out}/checkpoints/visits", AVAILABLE_NOW)
    S.run_to_completion(query)
    return read_path(spark, f"{out}/clicks").select(*CLICK_COLUMNS)


# ------------------------------------------------------------------ rollup maintenance


def reconcile_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the stream-built rollup with a recount of raw clicks on closed days."""
    out = out_dir or new_run_dir(spark, "reconcile_rollup")
    first, last = CLOSED_DAYS
    rollup = _stream_rollup(spark, data_dir, out, days=closed_day_list(first, last))
    clicks = read_table(spark, data_dir, "click_events")
    return Q.reconcile_rollup(rollup, clicks, first, last, retained_from=complete_from(spark, data_dir))


def repair_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild closed days of the stream-built rollup from raw clicks and swap them in.

    Every batch partial stored for those days is replaced, so a day without
    raw clicks ends up empty.  The live day and days touched by retention are
    refused.
    """
    out = out_dir or new_run_dir(spark, "repair_rollup")
    first, last = CLOSED_DAYS
    clicks = read_table(spark, data_dir, "click_events")
    rebuilt = Q.rebuild_rollup_days(clicks, first, last, AS_OF, retained_from=complete_from(spark, data_dir))
    _stream_rollup(spark, data_dir, out)
    from_current(lambda: replace_batches(
        spark, rebuilt, f"{out}/rollup", stored_batches(spark, f"{out}/rollup", days=closed_day_list(first, last)),
        sort_cols=("url_id", "minute")))
    return merge_batch_partials(read_batches(spark, f"{out}/rollup")).select(*ROLLUP_COLUMNS)


def compact_rollup_days(spark: SparkSession, rollup_table: str, days) -> None:
    """Merge the stored batch partials of ``days`` into one row per key.

    Only the batches listed at the start are read and replaced: one that
    arrives meanwhile stays as it is, and one that the stream replays rewrites
    its replaced folder, which readers no longer see.  If another job has
    replaced one of them first, the merge starts again.
    """
    def merge() -> None:
        batches = stored_batches(spark, rollup_table, days=days)
        merged = merge_batch_partials(read_batches(spark, rollup_table, batches)).withColumn("day", utc_day(F.col("minute")))
        replace_batches(spark, merged, rollup_table, batches, sort_cols=("url_id", "minute"))

    from_current(merge)


def compact_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the rollup from the click stream, then compact its stored partials of every day.

    After compaction every day holds one row per key; the merged totals are
    unchanged.  Returns the compacted rollup rows.
    """
    out = out_dir or new_run_dir(spark, "compact_rollup")
    _stream_rollup(spark, data_dir, out)
    table = f"{out}/rollup"
    compact_rollup_days(spark, table, {day for day, _ in stored_batches(spark, table)})
    return read_batches(spark, table).select(*ROLLUP_COLUMNS)


def owner_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 click latency over each owner's live links, per period."""
    return Q.owner_latency_percentiles(read_table(spark, data_dir, "click_events"),
                                       read_table(spark, data_dir, "links"), AS_OF)


def closed_day_list(first: dt.date, last: dt.date):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
