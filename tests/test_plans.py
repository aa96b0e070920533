"""Plan shape: filters reach the scan, no Python in the plans, skew-safe top-k, no nested-loop lookups."""

import re

from linkpulse.plans import analytics, click_jobs, visit_jobs
from linkpulse.sources import wire
from linkpulse.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_parquet_scan(spark, sf_small):
    df = analytics.owner_timeseries(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_address_lookup_is_an_equi_join(spark, sf_small):
    text = _plan(visit_jobs.geolocate_visits(spark, sf_small))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_clicks_are_pre_aggregated_before_the_catalog_join(spark, sf_small):
    for job in (analytics.owner_timeseries, analytics.owner_device_breakdown, analytics.top_links,
                click_jobs.drill_down, click_jobs.link_dashboard):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "partial_sum" in plan or "partial_count" in plan, job.__name__


def _first_above_clicks(plan):
    """For each scan of raw clicks in a plan's text, the nearest join or aggregate above it."""
    lines = [(re.search("[A-Za-z]", line).start(), line) for line in plan.splitlines() if re.search("[A-Za-z]", line)]
    for at, (depth, line) in enumerate(lines):
        if "Relation [event_id#" in line:
            for above, text in reversed(lines[:at]):
                if above < depth:
                    depth = above
                    if re.match(r"\W*(Join|Aggregate)\b", text):
                        yield re.search("Join|Aggregate", text)[0]
                        break


def test_raw_clicks_are_counted_before_any_shuffled_join(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (analytics.link_timeseries, analytics.link_breakdowns, analytics.top_links_timeseries,
                    analytics.campaign_report, analytics.weekly_owner_digest):
            found = set(_first_above_clicks(job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()))
            assert found == {"Aggregate"}, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_day_partitions_are_pruned(spark, sf_small):
    import tempfile

    from linkpulse.operators import series
    from linkpulse.plans.params import AS_OF
    from linkpulse.sources import wire
    from linkpulse.sources.tables import read_path, read_table
    out = tempfile.mkdtemp(prefix="pruned-")
    wire.store_clicks(read_table(spark, sf_small, "click_events"), out + "/clicks")
    df = series.owner_timeseries(read_path(spark, out + "/clicks"), read_table(spark, sf_small, "links"),
                                 read_table(spark, sf_small, "users"), AS_OF, periods=["1d"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and ">= 2025-03-29" in plan


def test_messages_are_parsed_once(spark, sf_small):
    decoded = wire.decode_click_messages(read_table(spark, sf_small, "click_messages"))
    for part in (wire.accepted_clicks(decoded), wire.quarantined(decoded)):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"parse_?json", plan, re.IGNORECASE)) == 1, plan
