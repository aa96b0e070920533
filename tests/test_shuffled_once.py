"""Large tables are shuffled once for each purpose, and made-up rows not at all."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from linkpulse.operators import visits as V
from linkpulse.operators.quality import drill_down_by_status
from linkpulse.operators.series import zero_fill
from linkpulse.plans import repair_jobs
from linkpulse.sources import schemas
from linkpulse.sources.tables import replace_batches, utc_day

AT = dt.datetime(2025, 3, 30, 23, 30, tzinfo=dt.timezone.utc)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), schemas.TABLES[name])


def test_gaps_are_made_after_the_last_shuffle(spark):
    late = AT + dt.timedelta(days=1)
    counts = spark.createDataFrame([(1, "1h", AT, 2, 10), (1, "1h", AT, 3, 20), (1, "1h", late, 7, 70)],
                                   "user_id long, period string, bucket timestamp, clicks long, latency_sum_ms long")
    users = spark.createDataFrame([(1,), (2,), (2,)], "user_id long")
    filled = zero_fill(counts, users, ["user_id"], AT + dt.timedelta(minutes=10), ["1h"], with_latency=True)
    rows = [tuple(row) for row in filled.collect()]
    assert [(row[0], *row[3:]) for row in rows if row[3]] == [(1, 5, 30)]
    assert len(rows) == len(set(rows)) == 2 * len([row for row in rows if row[0] == 1]) > 100
    steps = plan(filled)
    assert steps.index("Generate") < steps.index("Exchange")


def visit(name):
    return name, AT, "c", "Firefox", None, "DE", None, None, None, None, None, "192.0.2.1", 5


def inputs(spark):
    """Made-up visits and the tables that clicks are derived from."""
    link = (7, "c", "https://a.example/", 1, None, False, False, AT - dt.timedelta(days=9), None, None, None, None, None)
    return (table(spark, "visits", visit("e1"), visit("e2"), visit("e2")), table(spark, "links", link),
            table(spark, "ip_ranges", ("198.51.100.0", "198.51.100.255", "FR")),
            table(spark, "agent_rules", (1, "browser", "Firefox", "Firefox")))


def click(spark):
    return table(spark, "click_events", ("e1", 7, 1, "c", AT, "DE", "Desktop", "Chrome", None, 5))


def test_visits_are_deduplicated_once(spark):
    visits, _, ranges, rules = inputs(spark)
    derived = V.rederive_clicks(click(spark), visits, ranges, rules)
    assert [(row["browser"], row["changed"]) for row in derived.collect()] == [("Firefox", True)]
    assert plan(derived).count("Exchange hashpartitioning(visit_id") == 1


def test_lost_visits_are_searched_once(spark, monkeypatch):
    store, plans, derive = tempfile.mkdtemp(prefix="lost-"), [], V.visits_to_clicks
    clicks = click(spark).withColumn("day", utc_day(F.col("timestamp")))
    replace_batches(spark, clicks, f"{store}/clicks", [])
    monkeypatch.setattr(V, "visits_to_clicks", lambda visits, *rest: (plans.append(plan(visits)), derive(visits, *rest))[1])
    lost = repair_jobs.restore_lost_clicks(spark, store, *inputs(spark), "https://app.example")
    assert [row["event_id"] for row in lost.collect()] == ["e2"]
    assert len(plans) == 1 and "Join" not in plans[0]


def test_status_drill_down_shuffles_visits_without_raw_headers(spark):
    visits, links, ranges, rules = inputs(spark)
    counted = drill_down_by_status(visits, links, ranges, rules, AT + dt.timedelta(hours=2), "https://app.example")
    assert {tuple(row) for row in counted.collect()} == {
        (1, window, 302, "DE", None, "Desktop", "<10", 2) for window in ("4h", "1d", "3d", "7d", "30d")}
    steps = plan(counted)
    # Copies are sought in the visits alone, and neither they nor the windows multiply what is shuffled.
    assert steps.count("Exchange hashpartitioning(visit_id") == 1 and "Generate explode(knownnotcontainsnull" not in steps
    assert "first(referer" not in steps and "first(x_forwarded_for" not in steps
