"""Laws: rollup input equals raw input, any split of partials merges to the whole, partitioning is irrelevant."""

import pytest
from pyspark.sql import functions as F

from linkpulse.operators import breakdowns, ranking, series
from linkpulse.operators.rollup import merge_rollups, minute_rollup
from linkpulse.plans.params import AS_OF
from linkpulse.sources.tables import read_table


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return (read_table(spark, sf_mid, "click_events"), read_table(spark, sf_mid, "links"),
            read_table(spark, sf_mid, "users"))


def test_rollup_input_equals_raw_input(tables):
    clicks, links, users = tables
    rollup = minute_rollup(clicks)
    _same(series.owner_timeseries(rollup, links, users, AS_OF), series.owner_timeseries(clicks, links, users, AS_OF))
    _same(series.latency_timeseries(rollup, links, users, AS_OF),
          series.latency_timeseries(clicks, links, users, AS_OF))
    _same(breakdowns.owner_breakdowns(rollup, links, AS_OF), breakdowns.owner_breakdowns(clicks, links, AS_OF))
    _same(ranking.top_links(rollup, links, AS_OF), ranking.top_links(clicks, links, AS_OF))


def test_partials_of_any_split_merge_to_the_whole(tables):
    clicks = tables[0]
    parts = [clicks.filter(F.pmod(F.xxhash64("event_id", F.lit(seed)), F.lit(3)) == i)
             for seed, i in ((1, 0), (1, 1), (1, 2))]
    _same(merge_rollups(*[minute_rollup(p) for p in parts]), minute_rollup(clicks))


def test_results_do_not_depend_on_partitioning(tables):
    clicks, links, users = tables
    shuffled = clicks.repartition(7, "event_id")
    _same(series.owner_timeseries(shuffled, links.repartition(3), users, AS_OF),
          series.owner_timeseries(clicks, links, users, AS_OF))
    _same(ranking.top_links(shuffled, links, AS_OF), ranking.top_links(clicks, links, AS_OF))
