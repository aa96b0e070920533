"""Streaming jobs read tables that are stored as folders of several files."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from linkpulse.plans import click_jobs
from linkpulse.sources import schemas

UTC = dt.timezone.utc
# Two clicks on closed days and one in the last hour of the reports.
TIMES = [dt.datetime(2025, 3, 28, 10, tzinfo=UTC), dt.datetime(2025, 3, 29, 10, tzinfo=UTC),
         dt.datetime(2025, 3, 30, 23, 30, tzinfo=UTC)]

# What each job returns for these clicks: the sum of an expression over its rows.
JOBS = [
    ("compact_rollup", "clicks", 3),
    ("ingest_click_stream", "1", 3),
    ("owner_series_updates", "new_clicks", 3),
    # No differences, so nothing to sum.
    ("reconcile_rollup", "1", None),
    ("repair_rollup", "clicks", 3),
    ("stream_click_lateness", "messages", 3),
    ("stream_dedupe_clicks", "1", 3),
    ("stream_minute_rollup", "clicks", 3),
    ("stream_owner_timeseries", "clicks", 1),
    ("stream_visits_to_clicks", "1", 3),
]


@pytest.fixture(scope="module")
def folders(spark):
    """A link with three clicks, made up for the test, in tables of several files each."""
    path, created = tempfile.mkdtemp(prefix="folders-"), dt.datetime(2025, 1, 1, tzinfo=UTC)
    clicks = [(f"e{i}", 7, 1, "c", at, "DE", "Desktop", "Chrome", None, 5) for i, at in enumerate(TIMES)]
    messages = [(i, 0, i, at, json.dumps({
        "eventId": f"e{i}", "urlId": 7, "userId": 1, "shortUrl": "c", "timestamp": at.timestamp(), "countryCode": "DE",
        "deviceType": "Desktop", "browser": "Chrome", "referrer": None, "responseLatencyMs": 5})) for i, at in enumerate(TIMES)]
    tables = {
        "users": [(1, "sub_1", "USER", created, None, None)],
        "links": [(7, "c", "https://a.example/", 1, None, False, False, created, None, None, None, None, None)],
        "click_events": clicks,
        "click_messages": messages,
        "visits": [(f"e{i}", at, "c", None, None, "DE", None, None, None, None, None, "192.0.2.1", 5)
                   for i, at in enumerate(TIMES)],
        "ip_ranges": [("198.51.100.0", "198.51.100.255", "FR")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job, value, total", JOBS)
def test_stream_reads_every_file_of_a_folder(spark, folders, job, value, total):
    assert getattr(click_jobs, job)(spark, folders).agg(F.sum(F.expr(value))).first()[0] == total
