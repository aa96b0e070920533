"""Retention, repair refusals and the retention boundary."""

import datetime as dt
import tempfile
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from linkpulse.operators import quality as Q
from linkpulse.operators.visits import distinct_visits, drop_prefetch
from linkpulse.plans.click_jobs import apply_retention, repair_rollup, retained_from
from linkpulse.sources import schemas
from linkpulse.plans.visit_jobs import latency_by_window
from linkpulse.sources.tables import read_batches, read_table, replace_batches, stored_batches, utc_day

AS_OF = dt.datetime(2025, 3, 30, 23, 59, 30, tzinfo=dt.timezone.utc)


def _clicks(spark, stamps):
    """Stored clicks made up for the test, one per timestamp."""
    rows = [(f"e{i}", 1, 1, "c", ts, "", "Desktop", "Chrome", None, 5) for i, ts in enumerate(stamps)]
    return spark.createDataFrame(rows, schemas.CLICKS)


def test_retention_boundary_is_whole_seconds(spark):
    utc = dt.timezone.utc
    stamps = [dt.datetime(2025, 2, 28, 23, 59, 30, 999000, tzinfo=utc),   # removed
              dt.datetime(2025, 2, 28, 23, 59, 31, tzinfo=utc),           # kept
              dt.datetime(2025, 1, 2, tzinfo=utc),                        # removed
              dt.datetime(2025, 4, 2, tzinfo=utc)]                        # future: kept
    kept = {r["event_id"] for r in Q.expire_clicks(_clicks(spark, stamps), AS_OF).collect()}
    assert kept == {"e1", "e3"}


def test_retention_rewrites_only_the_boundary_day(spark):
    utc = dt.timezone.utc
    folder = tempfile.mkdtemp(prefix="retention-")
    table = f"{folder}/click_events.parquet"
    stamps = [dt.datetime(2025, 2, 1, tzinfo=utc), dt.datetime(2025, 3, 2, tzinfo=utc),
              dt.datetime(2025, 2, 28, 23, 59, 31, tzinfo=utc), dt.datetime(2025, 2, 28, 12, tzinfo=utc)]
    clicks = _clicks(spark, stamps).withColumn("day", utc_day(F.col("timestamp")))
    replace_batches(spark, clicks, table, [])
    before = stored_batches(spark, table)
    apply_retention(spark, table, AS_OF)
    after = stored_batches(spark, table)
    assert {r["event_id"] for r in read_batches(spark, table).collect()} == {"e1", "e2"}
    assert read_table(spark, folder, "click_events").count() == 2
    assert {day for day, _ in set(after) - set(before)} == {"2025-02-28"}
    assert {day for day, _ in set(after) & set(before)} == {"2025-03-02"}
    assert retained_from(spark, table) == Q.retention_cutoff(AS_OF)
    apply_retention(spark, table, AS_OF)
    assert read_batches(spark, table).count() == 2


def test_repair_uses_the_recorded_boundary(spark):
    folder = tempfile.mkdtemp(prefix="recorded-")
    table = f"{folder}/click_events.parquet"
    clicks = _clicks(spark, [dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)])
    replace_batches(spark, clicks.withColumn("day", utc_day(F.col("timestamp"))), table, [])
    apply_retention(spark, table, AS_OF, days=14)
    assert read_table(spark, folder, "click_events").count() == 1
    with pytest.raises(ValueError, match="retention"):
        repair_rollup(spark, folder)


def test_repairs_refuse_live_and_expired_days(spark):
    clicks = _clicks(spark, [dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)])
    boundary = Q.retention_cutoff(AS_OF)
    with pytest.raises(ValueError):
        Q.rebuild_rollup_days(clicks, dt.date(2025, 3, 28), dt.date(2025, 3, 30), AS_OF, retained_from=boundary)
    with pytest.raises(ValueError):
        Q.rebuild_rollup_days(clicks, dt.date(2025, 2, 28), dt.date(2025, 3, 2), AS_OF, retained_from=boundary)
    with pytest.raises(ValueError):
        Q.reconcile_rollup(clicks, clicks, dt.date(2025, 2, 20), dt.date(2025, 3, 2), retained_from=boundary)
    rebuilt = Q.rebuild_rollup_days(clicks, dt.date(2025, 3, 1), dt.date(2025, 3, 29), AS_OF, retained_from=boundary)
    assert rebuilt.count() == 1


def test_window_percentiles_from_sketches_are_within_one_percent_rank(spark, sf_mid):
    found = {row["window"]: row for row in latency_by_window(spark, sf_mid).collect()}
    visits = drop_prefetch(distinct_visits(read_table(spark, sf_mid, "visits")))
    rows = [(int(row[0].timestamp()) // 60 * 60, row[1]) for row in
            visits.select(F.col("timestamp").alias("t"), "response_latency_ms").collect()]
    end = AS_OF.timestamp()
    assert set(found) <= set(Q.STATUS_WINDOWS_H) and "30d" in found
    for window, hours in Q.STATUS_WINDOWS_H.items():
        values = sorted(latency for minute, latency in rows if end - hours * 3600 <= minute <= end)
        if not values:
            assert window not in found
            continue
        assert found[window]["visits"] == len(values)
        for name, rank in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            low, high = (side(values, found[window][name]) / len(values) for side in (bisect_left, bisect_right))
            assert low - 0.01 - 1 / len(values) <= rank <= high + 0.01 + 1 / len(values)
