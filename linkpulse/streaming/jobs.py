"""Checkpointed streaming jobs: ingest, rollup, deduplication and visit enrichment.

Every job is a Structured Streaming query whose micro-batches are written by
``foreachBatch``.  Exactly-once output comes from the layout, not from state:

* Raw clicks, quarantined messages, deduplicated clicks and enriched visits
  are written to partitions ``(day, batch)`` with dynamic partition
  overwrite.  A batch that is replayed after a failure rewrites exactly its
  own partitions, so nothing is lost or written twice.
* Deduplication across batches looks ids up in the stored table, under the
  event days of the batch, so no stream keeps state that grows.
* The minute rollup appends one partial row per key and batch, tagged with
  ``batch_id``; readers merge partials by summing and count each batch once
  (``merge_batch_partials``), so a replayed append cannot double count.

Batch ids restart with a new checkpoint, so every batch label carries a token
derived from the checkpoint location.  No watermark is used: an event counts
in its own minute however late it arrives.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.quality import lateness_partials
from linkpulse.operators.rollup import minute_rollup
from linkpulse.operators.series import owner_gains
from linkpulse.operators.visits import visits_to_clicks
from linkpulse.sources.schemas import CLICK_COLUMNS
from linkpulse.sources.tables import read_batches, stored_batches, utc_day, write_by_day
from linkpulse.sources.wire import accepted_clicks, decode_click_messages, quarantined


def file_stream(spark: SparkSession, folder: str, schema, name_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet data arriving in ``folder`` (declared schema, no inference).

    What matches ``name_glob`` may be a file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(posixpath.join(folder, name_glob))


def kafka_message_stream(spark: SparkSession, servers: str, topic: str = "url.click.event") -> DataFrame:
    """Click messages from a Kafka topic in the click_messages shape (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value"))


def _token(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def batch_label(checkpoint: str, batch_id: int) -> str:
    """Partition label of one micro-batch, unique per checkpoint."""
    return f"{_token(checkpoint)}-{batch_id:012d}"


def _start(stream: DataFrame, name: str, checkpoint: str, handler, trigger: dict | None):
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    trig = trigger if trigger is not None else {"processingTime": "1 minute"}
    return writer.trigger(**trig).start()


def _overwrite_batch(df: DataFrame, path: str, label: str, day_col: str | None = "day", sort_cols=()) -> None:
    out = df.withColumn("batch", F.lit(label))
    if day_col:
        write_by_day(out, path, day_col=day_col, sort_cols=sort_cols, mode="overwrite", extra_partitions=("batch",))
    else:
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def ingest_click_stream(messages: DataFrame, clicks_path: str, quarantine_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Decode click messages continuously into the raw click table and a quarantine table.

    Accepted rows (replays included, no deduplication) land in ``clicks_path``
    under ``day=<event day>/batch=<label>``; rejected messages with their
    reason land in ``quarantine_path`` under ``batch=<label>``.  Returns the
    running ``StreamingQuery``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        decoded = decode_click_messages(batch).persist()
        try:
            accepted = accepted_clicks(decoded).drop("received_at")
            _overwrite_batch(accepted.withColumn("day", utc_day(F.col("timestamp"))), clicks_path, label,
                             sort_cols=("url_id", "timestamp"))
            _overwrite_batch(quarantined(decoded), quarantine_path, label, day_col=None)
        finally:
            decoded.unpersist()

    return _start(messages, "ingest_click_stream", checkpoint, handle, trigger)


def stream_minute_rollup(messages: DataFrame, rollup_path: str, checkpoint: str, trigger: dict | None = None):
    """Add each micro-batch's partial minute rollup, partitioned by day and ``batch_id``.

    Readers take ``tables.read_batches`` and merge with
    ``merge_batch_partials``.  Late events simply land in their own minute
    and day.  A replayed batch rewrites its own partitions, so a restart
    needs no clean-up and waits for no lock.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        clicks = accepted_clicks(decode_click_messages(batch))
        partial = (minute_rollup(clicks)
                   .withColumn("batch_id", F.lit(label))
                   .withColumn("day", utc_day(F.col("minute"))))
        write_by_day(partial, rollup_path, sort_cols=("url_id", "minute"), mode="overwrite",
                     extra_partitions=("batch_id",))

    return _start(messages, "stream_minute_rollup", checkpoint, handle, trigger)


def stream_owner_gains(messages: DataFrame, read_links: Callable[[], DataFrame], out_path: str, checkpoint: str,
                       trigger: dict | None = None):
    """Keep a stored series of the clicks that each owner minute gains.

    Every micro-batch adds its own counts to the table in ``out_path``, so the
    series is current after each batch; readers merge it with
    ``series.running_owner_totals``.  ``read_links`` is called for each batch,
    so that links created while the stream runs count as well.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        gains = owner_gains(accepted_clicks(decode_click_messages(batch)), read_links())
        _overwrite_batch(gains.withColumn("day", utc_day(F.col("minute"))), out_path, batch_label(checkpoint, batch_id),
                         sort_cols=("user_id", "minute"))

    return _start(messages, "stream_owner_gains", checkpoint, handle, trigger or {"processingTime": "5 minutes"})


def stream_click_lateness(messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Keep per-event-day lateness counts current from the click stream.

    Each micro-batch writes its partial counts to its own ``batch``
    partition (replays overwrite it); readers merge partials with
    ``quality.merge_lateness``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        partial = lateness_partials(accepted_clicks(decode_click_messages(batch)))
        _overwrite_batch(partial, out_path, label, day_col=None)

    return _start(messages, "stream_click_lateness", checkpoint, handle, trigger)


NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def first_copies(batch: DataFrame, id_col: str, table: str, label: str) -> DataFrame:
    """Rows of a micro-batch whose id is new to it and to the click ``table``, one for each id.

    The table is the memory: copies are equal rows, so a copy of any age has its
    first one under the same event day, and only the ids of the batch's days are
    read.  What an earlier attempt at this batch (``label``) wrote does not count.
    """
    spark, day = batch.sparkSession, utc_day(F.col("timestamp"))
    days = [row["day"] or NO_DAY for row in batch.select(day.alias("day")).distinct().collect()]
    stored = {key: folder for key, folder in stored_batches(spark, table, batch_col="batch", days=days).items()
              if key[1] != label}
    firsts = batch.dropDuplicates([id_col])
    if not stored:
        return firsts
    return firsts.join(read_batches(spark, table, stored).select(F.col("event_id").alias(id_col)), id_col, "left_anti")


def stream_dedupe_clicks(clicks: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Append only first copies of each event_id to a deduplicated click table.

    A copy is recognised however late it arrives, also after a restart, and
    the stream keeps no state of its own (see ``first_copies``).  Batches are
    written to ``(day, batch)`` partitions, so a replayed batch rewrites its
    own output.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        batch = batch.persist()
        try:
            out = first_copies(batch, "event_id", out_path, label).select(*CLICK_COLUMNS)
            _overwrite_batch(out.withColumn("day", utc_day(F.col("timestamp"))), out_path, label,
                             sort_cols=("url_id", "timestamp"))
        finally:
            batch.unpersist()

    return _start(clicks, "stream_dedupe_clicks", checkpoint, handle, trigger)


def stream_visits_to_clicks(visits: DataFrame, links: DataFrame, ip_ranges: DataFrame, frontend: str,
                            out_path: str, checkpoint: str, trigger: dict | None = None):
    """Enrich arriving visits into click events, one per visit id across batches and restarts.

    Repeated log lines are recognised by the clicks that are stored already
    (see ``first_copies``); a line that led to no click leads to none again.
    Visits are resolved and enriched against the static link catalog and
    address ranges, judging link status at each visit's own timestamp.  The
    catalog is the snapshot given at start; restart the query (same
    checkpoint) to move to a newer snapshot.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        batch = batch.persist()
        firsts = first_copies(batch, "visit_id", out_path, label).persist()
        try:
            clicks = visits_to_clicks(firsts, links, ip_ranges, frontend).withColumn("day", utc_day(F.col("timestamp")))
            _overwrite_batch(clicks.select(*CLICK_COLUMNS, "day"), out_path, label, sort_cols=("url_id", "timestamp"))
        finally:
            firsts.unpersist()
            batch.unpersist()

    return _start(visits, "stream_visits_to_clicks", checkpoint, handle, trigger)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

