"""Changes to stored tables: overlapping jobs, crashes, clean-up and the id sequence."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkpulse.operators.rollup import merge_batch_partials, minute_rollup
from linkpulse.plans import click_jobs, repair_jobs
from linkpulse.plans.params import AS_OF
from linkpulse.sources.tables import read_batches, read_table, replace_batches, stage_batch, stored_batches, utc_day


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="store-")


def numbers(spark, *values):
    return spark.createDataFrame([("2025-01-01", n) for n in values], "day string, n int")


def total(spark, table):
    return read_batches(spark, table).agg(F.sum("n")).first()[0]


def test_overlapping_compactions_keep_totals(spark, store, sf_small, monkeypatch):
    table = f"{store}/rollup"
    clicks = read_table(spark, sf_small, "click_events")
    for half in (0, 1):
        part = clicks.filter(F.pmod(F.xxhash64("event_id"), F.lit(2)) == half)
        replace_batches(spark, minute_rollup(part).withColumn("day", utc_day(F.col("minute"))), table, [])
    days = {day for day, _ in stored_batches(spark, table)}
    merge = click_jobs.replace_batches

    def overtaken(*args, **options):
        """Another compaction of the same days finishes first."""
        monkeypatch.setattr(click_jobs, "replace_batches", merge)
        click_jobs.compact_rollup_days(spark, table, days)
        merge(*args, **options)

    monkeypatch.setattr(click_jobs, "replace_batches", overtaken)
    click_jobs.compact_rollup_days(spark, table, days)
    merged = merge_batch_partials(read_batches(spark, table))
    assert merged.agg(F.sum("clicks")).first()[0] == clicks.count()


def test_crash_before_the_record_leaves_both_tables_old(spark, store, sf_small, monkeypatch):
    repair_jobs.store_all_clicks(spark, sf_small, store)
    before = {name: stored_batches(spark, f"{store}/{name}") for name in ("clicks", "rollup")}
    inputs = [read_table(spark, sf_small, name) for name in ("visits", "ip_ranges", "agent_rules")]

    def crash(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="lost"):
        broken.setattr(repair_jobs, "commit_staged", crash)
        repair_jobs.backfill_clicks(spark, store, *inputs)
    assert {name: stored_batches(spark, f"{store}/{name}") for name in before} == before
    assert not repair_jobs.backfill_clicks(spark, store, *inputs).filter("changed").isEmpty()
    assert repair_jobs.backfill_clicks(spark, store, *inputs).filter("changed").isEmpty()


def test_expired_clicks_leave_the_disk_and_stay_in_the_totals(spark, store, monkeypatch):
    table, utc = f"{store}/clicks", dt.timezone.utc
    rows = [(7, dt.datetime(2025, 1, 5, tzinfo=utc)), (7, dt.datetime(2025, 2, 28, 23, tzinfo=utc)), (7, None),
            (7, dt.datetime(2025, 2, 28, 23, 59, 31, tzinfo=utc)), (8, dt.datetime(2025, 3, 9, tzinfo=utc))]
    clicks = spark.createDataFrame(rows, "url_id long, timestamp timestamp")
    click_jobs.append_clicks(spark, table, clicks, "first")
    click_jobs.append_clicks(spark, table, clicks, "first")
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(click_jobs, "commit_staged", lambda *_: (_ for _ in ()).throw(RuntimeError()))
        click_jobs.apply_retention(spark, table, AS_OF)
    running = read_batches(spark, table)
    click_jobs.apply_retention(spark, table, AS_OF, grace_seconds=3600)
    assert running.count() == len(rows)
    for _ in range(2):
        click_jobs.apply_retention(spark, table, AS_OF)
        found = {tuple(row) for row in click_jobs.lifetime_link_totals(spark, table).collect()}
        assert found == {(7, 4, dt.date(2025, 1, 5), dt.date(2025, 2, 28), 1), (8, 1, dt.date(2025, 3, 9), dt.date(2025, 3, 9), 1)}
    days = {day for day in os.listdir(table) if day.startswith("day=") and os.listdir(f"{table}/{day}")}
    assert days == {"day=2025-02-28", "day=2025-03-09"}


def test_unfinished_batches_stay_unseen(spark, store):
    table = f"{store}/t"
    replace_batches(spark, numbers(spark, 1), table, [])
    stage_batch(numbers(spark, 5), table, stored_batches(spark, table))
    assert total(spark, table) == 1
