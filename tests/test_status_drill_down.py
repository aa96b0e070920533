"""The drill-down by HTTP status, checked against a brute-force version on whole tables."""

import os
from collections import Counter

import pandas as pd
import pytest

from linkpulse.plans import visit_jobs
from tests.conftest import data_root
from tests.test_repairs import Expected, _none
from tests.test_visits_oracle import _load, _outcome

AS_OF = pd.Timestamp("2025-03-30T23:59:30Z")
HOURS = {"1h": 1, "4h": 4, "1d": 24, "3d": 72, "7d": 168, "30d": 720}
STATUS = {"PREFETCH": 204, "REDIRECT": 302, "PASSWORD": 302, "NOT_FOUND": 404, "EXPIRED": 410}
BANDS = ((10, "<10"), (25, "10-25"), (50, "25-50"), (100, "50-100"), (200, "100-200"), (float("inf"), ">=200"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_status_drill_down_matches_brute_force(spark, tables):
    folder = os.path.join(data_root(), tables)
    expected = Expected(folder)
    links = {r["short_url"]: r for r in _load(folder, "links").to_dict("records")}
    want = Counter()
    for visit in expected.visits.values():
        link = links.get(visit.short_url)
        country, device, _, referrer = expected.derived(visit)
        owner = None if link is None or not pd.isna(link["deleted_date"]) else _none(link["user_id"])
        band = next(name for bound, name in BANDS if visit.response_latency_ms < bound)
        for window, hours in HOURS.items():
            if AS_OF - pd.Timedelta(hours=hours) <= visit.timestamp <= AS_OF:
                want[owner, window, STATUS[_outcome(visit, link)], country, referrer, device, band] += 1
    got = {tuple(row)[:-1]: row["visits"] for row in visit_jobs.drill_down_by_status(spark, folder).collect()}
    assert got == want
