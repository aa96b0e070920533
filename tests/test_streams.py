"""Streaming jobs: batches, restarts, replays and late data give the batch result exactly once."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linkpulse.operators.rollup import merge_batch_partials, minute_rollup
from linkpulse.operators.series import running_owner_totals
from linkpulse.operators.visits import visits_to_clicks
from linkpulse.plans.click_jobs import compact_rollup_days
from linkpulse.sources import schemas, wire
from linkpulse.sources.tables import read_batches, read_path, read_table, replace_batches, stored_batches
from linkpulse.streaming import jobs as S

ONCE = {"availableNow": True}


def _split_table(src, name, folder, parts):
    """Write a table as ``parts`` files named <name>-NN.parquet into ``folder``."""
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:02d}.parquet"))


def _run(query):
    S.run_to_completion(query)


def test_ingest_survives_restart_and_replay(spark, sf_small):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split_table(os.path.join(sf_small, "click_messages.parquet"), "click_messages", src, 4)
    staged = sorted(os.listdir(src))
    hold = os.path.join(work, "hold")
    os.makedirs(hold)
    for f in staged[2:]:
        os.rename(os.path.join(src, f), os.path.join(hold, f))
    ck, out, quar = f"{work}/ck", f"{work}/clicks", f"{work}/quarantine"

    def start():
        stream = S.file_stream(spark, src, schemas.CLICK_MESSAGES, "click_messages*.parquet", max_files_per_trigger=1)
        return S.ingest_click_stream(stream, out, quar, ck, ONCE)

    _run(start())
    for f in staged[2:]:
        os.rename(os.path.join(hold, f), os.path.join(src, f))
    # Forget that the last batch was committed, so the restart replays it.
    commits = sorted(os.listdir(os.path.join(ck, "commits")), key=lambda x: int(x) if x.isdigit() else -1)
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(os.path.join(ck, "commits", last))
    crc = os.path.join(ck, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(start())

    expected = wire.decode_click_messages(read_table(spark, sf_small, "click_messages"))
    acc = read_path(spark, out).select("msg_id", "event_id", "url_id", "timestamp")
    assert acc.count() == expected.filter("reject_reason IS NULL").count()
    assert acc.select("msg_id").distinct().count() == acc.count()
    assert acc.exceptAll(wire.accepted_clicks(expected).select("msg_id", "event_id", "url_id", "timestamp")).count() == 0
    q = read_path(spark, quar)
    assert q.count() == expected.filter("reject_reason IS NOT NULL").count()


def _message(event_id, url_id, ts):
    return json.dumps({"eventId": event_id, "urlId": url_id, "userId": 1, "shortUrl": "c", "timestamp": ts,
                       "countryCode": "DE", "deviceType": "Mobile", "browser": "Chrome", "referrer": None,
                       "responseLatencyMs": 5})


def test_late_event_counts_in_its_own_minute(spark):
    work = tempfile.mkdtemp(prefix="late-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    base = dt.datetime(2025, 3, 3, 10, 0, 1, tzinfo=dt.timezone.utc).timestamp()
    recv = dt.datetime(2025, 3, 3, 12, 5, tzinfo=dt.timezone.utc)

    def write(name, rows):
        tbl = pa.table({"msg_id": [r[0] for r in rows], "topic_partition": [0] * len(rows),
                        "topic_offset": [r[0] for r in rows], "received_at": [recv] * len(rows),
                        "value": [r[1] for r in rows]},
                       schema=pa.schema([("msg_id", pa.int64()), ("topic_partition", pa.int32()),
                                         ("topic_offset", pa.int64()), ("received_at", pa.timestamp("us", "UTC")),
                                         ("value", pa.string())]))
        pq.write_table(tbl, os.path.join(src, name))

    # Made-up messages: 10:00:01 and 12:00:01 first, then a late 10:00:02 in a later batch.
    write("click_messages-a.parquet", [(1, _message("e1", 7, base)), (2, _message("e2", 7, base + 7200))])
    ck, out = f"{work}/ck", f"{work}/rollup"
    stream = lambda: S.file_stream(spark, src, schemas.CLICK_MESSAGES, "click_messages*.parquet", 1)
    _run(S.stream_minute_rollup(stream(), out, ck, ONCE))
    write("click_messages-b.parquet", [(3, _message("e3", 7, base + 1))])
    _run(S.stream_minute_rollup(stream(), out, ck, ONCE))
    merged = {r["minute"].strftime("%H:%M"): r["clicks"] for r in merge_batch_partials(read_path(spark, out)).collect()}
    assert merged == {"10:00": 2, "12:00": 1}


def test_publish_then_ingest_round_trip(spark, sf_small):
    clicks = read_table(spark, sf_small, "click_events")
    messages = wire.encode_click_messages(clicks).withColumn("msg_id", F.monotonically_increasing_id()) \
        .withColumn("received_at", F.current_timestamp())
    decoded = wire.decode_click_messages(messages)
    assert decoded.filter("reject_reason IS NOT NULL").count() == 0
    back = decoded.select(*schemas.CLICK_COLUMNS)
    assert back.exceptAll(clicks).count() == 0 and clicks.exceptAll(back).count() == 0
    one = json.loads(messages.first()["value"])
    assert len(one) == 10 and "referrer" in one


def test_stream_dedupe_across_batches_and_restart(spark, sf_small):
    work = tempfile.mkdtemp(prefix="dedupe-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split_table(os.path.join(sf_small, "click_events.parquet"), "click_events", src, 3)
    # A second copy of the first file arrives later, in its own batch.
    first = sorted(os.listdir(src))[0]
    ck, out = f"{work}/ck", f"{work}/dedup"
    stream = lambda: S.file_stream(spark, src, schemas.CLICKS, "click_events*.parquet", 1)
    _run(S.stream_dedupe_clicks(stream(), out, ck, ONCE))
    pq.write_table(pq.read_table(os.path.join(src, first)), os.path.join(src, "click_events-zz.parquet"))
    _run(S.stream_dedupe_clicks(stream(), out, ck, ONCE))
    got = read_path(spark, out).select(*schemas.CLICK_COLUMNS)
    want = read_table(spark, sf_small, "click_events").dropDuplicates(["event_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_visits_match_batch(spark, sf_small):
    work = tempfile.mkdtemp(prefix="visits-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split_table(os.path.join(sf_small, "visits.parquet"), "visits", src, 3)
    links, ranges = read_table(spark, sf_small, "links"), read_table(spark, sf_small, "ip_ranges")
    ck, out = f"{work}/ck", f"{work}/clicks"
    stream = S.file_stream(spark, src, schemas.VISITS, "visits*.parquet", 1)
    _run(S.stream_visits_to_clicks(stream, links, ranges, "https://app.example", out, ck, ONCE))
    got = read_path(spark, out).select(*schemas.CLICK_COLUMNS)
    want = visits_to_clicks(read_table(spark, sf_small, "visits"), links, ranges, "https://app.example")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_compaction_keeps_replayed_and_new_batches_exact(spark, sf_small):
    work = tempfile.mkdtemp(prefix="compact-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split_table(os.path.join(sf_small, "click_messages.parquet"), "click_messages", src, 3)
    ck, out = f"{work}/ck", f"{work}/rollup"
    stream = lambda: S.file_stream(spark, src, schemas.CLICK_MESSAGES, "click_messages*.parquet", 1)
    _run(S.stream_minute_rollup(stream(), out, ck, ONCE))
    # The last batch was written but, as after a crash, not committed; a half-finished replacement lies beside it.
    commits = [c for c in os.listdir(os.path.join(ck, "commits")) if c.isdigit()]
    last = max(commits, key=int)
    os.remove(os.path.join(ck, "commits", last))
    if os.path.exists(os.path.join(ck, "commits", f".{last}.crc")):
        os.remove(os.path.join(ck, "commits", f".{last}.crc"))
    (day, _), folder = max(stored_batches(spark, out).items())
    spark.read.parquet(folder).write.parquet(f"{out}/day={day}/batch_id=replacement-unfinished")
    compact_rollup_days(spark, out, {day for day, _ in stored_batches(spark, out)})
    assert {batch[:12] for _, batch in stored_batches(spark, out)} == {"replacement-"}
    _run(S.stream_minute_rollup(stream(), out, ck, ONCE))   # replays the uncommitted batch
    merged = merge_batch_partials(read_batches(spark, out))
    want = minute_rollup(wire.accepted_clicks(wire.decode_click_messages(read_table(spark, sf_small, "click_messages"))))
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0


def test_replacement_spares_later_batches_and_clears_days(spark):
    out = f"{tempfile.mkdtemp(prefix='replace-')}/table"
    rows = lambda *values: spark.createDataFrame(list(values), "day string, batch_id string, n int")
    write = lambda df: df.write.mode("append").partitionBy("day", "batch_id").parquet(out)
    write(rows(("2025-01-01", "a", 1), ("2025-01-01", "b", 2), ("2025-01-02", "a", 3), ("2025-01-03", "a", 4)))
    old = stored_batches(spark, out, days=["2025-01-01", "2025-01-02"])
    write(rows(("2025-01-01", "c", 5)))  # arrives while the replacement is prepared
    fresh = spark.createDataFrame([("2025-01-01", n) for n in range(90, 10, -1)], "day string, n int")
    replace_batches(spark, fresh, out, old, sort_cols=("n",))
    found = sorted((str(r["day"]), r["n"]) for r in read_batches(spark, out).collect())
    assert found == [("2025-01-01", 5), *[("2025-01-01", n) for n in range(11, 91)], ("2025-01-03", 4)]
    for (_, batch), folder in stored_batches(spark, out).items():
        for name in os.listdir(folder.removeprefix("file:")):
            if name.endswith(".parquet"):
                values = [r["n"] for r in spark.read.parquet(f"{folder}/{name}").collect()]
                assert values == sorted(values)


def test_message_acceptance(spark):
    # Made-up messages: which are one JSON object, and to which millisecond their times are cut.
    fields = '"eventId": "e", "urlId": 1, "timestamp": '
    cases = [("{%s1741000000.9999999999}" % fields, "2025-03-03T11:06:40.999Z"),
             (" {%s1741000000} " % fields, "2025-03-03T11:06:40Z"), ("{%s1} x" % fields, None),
             ("{%s1}{}" % fields, None), ("{%s1},{}" % fields, None), ("{%s1}]" % fields, None),
             ("{%s1, \"urlId\": 2}" % fields, None), (None, None)]
    rows = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "msg_id long, value string") \
        .withColumn("received_at", F.current_timestamp())
    decoded = wire.decode_click_messages(rows).withColumn("ms", F.unix_millis("timestamp"))
    got = {r["msg_id"]: (r["reject_reason"], r["ms"]) for r in decoded.select("msg_id", "reject_reason", "ms").collect()}
    for i, (value, time) in enumerate(cases):
        want = None if time is None else int(dt.datetime.fromisoformat(time).timestamp() * 1000 + 0.5)
        assert got[i] == ((None, want) if time else ("not_json_object", None)), value
    # A producer that writes milliseconds instead of seconds keeps its clicks.
    far = rows.limit(1).withColumn("value", F.lit("{%s1741000000123}" % fields))
    decoded = wire.decode_click_messages(far).select("reject_reason", F.unix_millis("timestamp").alias("ms")).first()
    assert decoded["reject_reason"] is None and decoded["ms"] == 1741000000123000


def test_owner_series_is_current_after_each_batch(spark):
    """Late clicks change their own minute, and links created meanwhile count (messages made up for the test)."""
    work = tempfile.mkdtemp(prefix="gains-")
    minute = dt.datetime(2025, 3, 5, 10, 0, tzinfo=dt.timezone.utc)
    links = {1: 7}

    def read_links():
        return spark.createDataFrame([(link, owner, None) for link, owner in links.items()],
                                     "id long, user_id long, deleted_date timestamp")

    def arrive(name, *clicks):
        rows = [(i, 0, i, minute + dt.timedelta(seconds=after), _message(f"{name}{i}", link, minute.timestamp() + 5))
                for i, (link, after) in enumerate(clicks)]
        spark.createDataFrame(rows, schemas.CLICK_MESSAGES).write.mode("append").parquet(f"{work}/in")
        _run(S.stream_owner_gains(S.file_stream(spark, f"{work}/in", schemas.CLICK_MESSAGES), read_links,
                                  f"{work}/gains", f"{work}/ck", ONCE))
        found = running_owner_totals(read_path(spark, f"{work}/gains")).withColumn(
            "after", F.unix_seconds("refresh_at") - int(minute.timestamp()))
        assert found.filter(F.unix_seconds("minute") != int(minute.timestamp())).isEmpty()
        return {(r.user_id, r.after, r.new_clicks, r.clicks) for r in found.collect()}

    assert arrive("a", (1, 6), (1, 299), (1, 300)) == {(7, 300, 2, 2), (7, 600, 1, 3)}
    links[2] = 8
    assert arrive("b", (1, 10), (1, 7200), (2, 7200)) == {
        (7, 300, 3, 3), (7, 600, 1, 4), (7, 7500, 1, 5), (8, 7500, 1, 1)}
