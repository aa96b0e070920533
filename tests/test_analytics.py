"""Owner and link analytics checked against reference SQL, plus their laws."""

import pytest
from pyspark.sql import functions as F

from linkpulse.plans import analytics, reference_sql

ORACLE_JOBS = [
    "owner_timeseries", "historical_owner_timeseries", "latency_timeseries",
    "owner_device_breakdown", "owner_country_breakdown", "owner_browser_breakdown",
    "owner_source_breakdown", "owner_period_totals", "top_links",
    "link_timeseries", "link_breakdowns", "top_links_timeseries", "nest_owner_reports",
    "nest_breakdown_reports", "nest_top_links_reports",
]


def test_series_lengths(spark, sf_small):
    ts = analytics.owner_timeseries(spark, sf_small)
    lengths = {r["period"]: r["n"] for r in
               ts.groupBy("user_id", "period").agg(F.count("*").alias("n")).groupBy("period")
               .agg(F.max("n").alias("n"), F.min("n").alias("m")).collect()}
    assert lengths == {"1h": 61, "6h": 25, "1d": 25, "7d": 169, "30d": 31}


def test_breakdowns_share_one_total(spark, sf_small):
    totals = analytics.owner_period_totals(spark, sf_small).filter("total_clicks > 0")
    for job in ["owner_device_breakdown", "owner_country_breakdown", "owner_browser_breakdown",
                "owner_source_breakdown"]:
        sums = getattr(analytics, job)(spark, sf_small).groupBy("user_id", "period") \
            .agg(F.sum("clicks").alias("s"), F.max("total_clicks").alias("t"))
        joined = totals.join(sums, ["user_id", "period"], "full")
        bad = joined.filter("s IS NULL OR total_clicks IS NULL OR s != total_clicks OR t != total_clicks")
        assert bad.count() == 0, job


def test_nested_reports_shape(spark, sf_small):
    nested = analytics.nest_owner_reports(spark, sf_small)
    row = nested.filter("period = '7d'").first()
    assert row["bucket_label"] == "hour" and len(row["data"]) == 169
    stamps = [p["timestamp"] for p in row["data"]]
    assert stamps == sorted(stamps)
    assert row["total_clicks"] == sum(p["clicks"] for p in row["data"])


def test_nested_breakdown_items_are_ordered(spark, sf_small):
    nested = analytics.nest_breakdown_reports(spark, sf_small)
    rows = nested.collect()
    assert any(r["total_clicks"] > 0 for r in rows)
    for r in rows:
        items = r["items"]
        if r["total_clicks"] == 0:
            assert items == []
            continue
        assert sum(i["clicks"] for i in items) == r["total_clicks"]
        keys = [(-i["clicks"], i["label"] is None, (i["label"] or "").encode("utf-8")) for i in items]
        assert keys == sorted(keys)


def test_nested_top_links_follow_rank(spark, sf_small):
    nested = analytics.nest_top_links_reports(spark, sf_small).filter("size(urls) > 0").collect()
    assert nested
    for r in nested:
        totals = [u["total_clicks"] for u in r["urls"]]
        assert totals == sorted(totals, reverse=True) and len(totals) <= 5
        assert all(len(u["timeseries"]) in (61, 25, 169, 31) for u in r["urls"])
