"""Backfill and recovery of clicks, checked against brute-force pandas versions on whole tables."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from linkpulse.operators.rollup import merge_batch_partials
from linkpulse.plans import repair_jobs
from linkpulse.sources.tables import read_batches, read_table, stored_batches
from tests import uri_oracle
from tests.conftest import data_root
from tests.test_visits_oracle import Ranges, _geo, _load, _outcome

DERIVED = ("country_code", "device_type", "browser", "referrer")


def _none(x):
    return None if pd.isna(x) else x


class Expected:
    """What each visit's click should say under the rules of a table set."""

    def __init__(self, folder):
        self.visits = {v.visit_id: v for v in _load(folder, "visits").itertuples(index=False)}
        self.ranges = Ranges(_load(folder, "ip_ranges"))
        self.rules = _load(folder, "agent_rules").sort_values("rule_id")

    def label(self, agent, target, other):
        if agent is None:
            return "Unknown"
        fits = (r.label for r in self.rules.itertuples(index=False) if r.target == target and r.agent_text in agent)
        return next(fits, other)

    def derived(self, visit):
        agent = _none(visit.user_agent)
        return (_geo(visit, self.ranges)[0] or "", self.label(agent, "device_type", "Desktop"),
                self.label(agent, "browser", "Other"), uri_oracle.referrer_host(_none(visit.referer)))


def _store_is_consistent(spark, store):
    clicks = read_batches(spark, f"{store}/clicks")
    rollup = merge_batch_partials(read_batches(spark, f"{store}/rollup"))
    want = clicks.groupBy(*DERIVED).count().collect()
    got = rollup.groupBy(*DERIVED).sum("clicks").collect()
    return sorted(map(repr, map(tuple, want))) == sorted(map(repr, map(tuple, got)))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backfill_matches_brute_force_and_repeats(spark, tables):
    folder = os.path.join(data_root(), tables)
    expected = Expected(folder)
    store = tempfile.mkdtemp(prefix="backfill-")
    got = sorted(map(repr, ((r["event_id"], *(r[c] for c in DERIVED), r["changed"])
                            for r in repair_jobs.backfill_enrichment(spark, folder, store).collect())))
    want = []
    for click in pd.concat([_load(folder, "click_events"), _load(folder, "logged_clicks")]).itertuples(index=False):
        old = tuple(_none(getattr(click, c)) for c in DERIVED)
        visit = expected.visits.get(click.event_id)
        new = old if visit is None else expected.derived(visit)
        want.append(repr((click.event_id, *new, new != old)))
    assert got == sorted(want)
    assert _store_is_consistent(spark, store)
    inputs = [read_table(spark, folder, name) for name in ("visits", "ip_ranges", "agent_rules")]
    before = stored_batches(spark, f"{store}/clicks")
    again = repair_jobs.backfill_clicks(spark, store, *inputs, days=(dt.date(2025, 3, 10), dt.date(2025, 3, 12)))
    assert again.filter("changed").isEmpty()
    assert stored_batches(spark, f"{store}/clicks") == before


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recovery_restores_each_lost_click_once(spark, tables):
    folder = os.path.join(data_root(), tables)
    expected = Expected(folder)
    links = {r["short_url"]: r for r in _load(folder, "links").to_dict("records")}
    stored = set(_load(folder, "click_events")["event_id"]) | set(_load(folder, "logged_clicks")["event_id"])
    want = {(v.visit_id, *expected.derived(v)) for v in expected.visits.values()
            if v.visit_id not in stored and _outcome(v, links.get(v.short_url)) in ("PASSWORD", "REDIRECT")}
    store = tempfile.mkdtemp(prefix="recovery-")
    rows = repair_jobs.recover_lost_clicks(spark, folder, store).collect()
    assert len(rows) == len(want) and {(r["event_id"], *(r[c] for c in DERIVED)) for r in rows} == want
    assert spark.read.parquet(f"{store}/hours").agg({"lost": "sum"}).first()[0] == len(want)
    inputs = [read_table(spark, folder, name) for name in ("visits", "links", "ip_ranges", "agent_rules")]
    assert repair_jobs.restore_lost_clicks(spark, store, *inputs, "https://app.example").isEmpty()
    assert _store_is_consistent(spark, store)
