"""Concurrent link imports: outcomes, codes, the id sequence and repetition."""

import os
import tempfile

import pytest

from linkpulse.operators import catalog as C
from linkpulse.plans import import_jobs
from linkpulse.plans.import_jobs import import_link_batches, number_links
from linkpulse.plans.params import CODE_SECRET
from linkpulse.sources.tables import read_table
from tests.conftest import data_root

DIGITS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def base62(number):
    return base62(number // 62) + DIGITS[number % 62] if number >= 62 else DIGITS[number]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_imports_share_codes_but_no_ids(spark, tables):
    folder, store = os.path.join(data_root(), tables), tempfile.mkdtemp(prefix="imports-")
    links, requests = (read_table(spark, folder, name) for name in ("links", "link_requests"))
    rows = {row["request_id"]: row for row in import_link_batches(spark, folder, store).collect()}
    asked = {row["request_id"]: row for row in requests.collect()}
    assert rows.keys() == asked.keys()
    errors = {row["request_id"]: row["error_code"] for row in
              C.validate_link_requests(requests, read_table(spark, folder, "host_addresses")).collect()}
    claims = C.claim_custom_codes(requests, links, C.validate_link_requests(requests, read_table(spark, folder, "host_addresses")))
    errors |= {row["request_id"]: row["error_code"] for row in claims.collect() if row["error_code"]}
    known = {row["short_url"] for row in links.collect()}
    wanted = {row["custom_short_url"] for row in asked.values()}
    made = [row for row in rows.values() if row["error_code"] is None]
    assert made and {i: row["error_code"] for i, row in rows.items()} == errors
    assert len({row["url_id"] for row in made}) == len({row["short_url"] for row in made}) == len(made)
    assert min(row["url_id"] for row in made) > C.max_id(links)
    for i, row in rows.items():
        custom = asked[i]["custom_short_url"]
        assert row["import_day"] == asked[i]["requested_at"].date()
        if row["error_code"]:
            assert row["url_id"] is None and row["short_url"] is None
        elif custom and custom.strip():
            assert row["short_url"] == custom
        else:
            assert row["short_url"] == base62(row["url_id"] ^ CODE_SECRET) and row["short_url"] not in known | wanted
    assert sorted(map(tuple, import_link_batches(spark, folder, store).collect())) == sorted(map(tuple, rows.values()))
    assert spark.read.parquet(f"{store}/links").count() == links.count() + len(made)


def test_ids_with_taken_codes_are_passed_over(spark):
    requests = spark.createDataFrame([(i, None) for i in range(20)], "request_id long, custom_short_url string")
    codes = spark.createDataFrame([(base62(i),) for i in range(101, 115)], "short_url string")
    rows = number_links(spark, requests, f"{tempfile.mkdtemp(prefix='ids-')}/ids", 100, codes, 0).collect()
    assert len({row["url_id"] for row in rows}) == 20 and min(row["url_id"] for row in rows) == 115
    assert all(row["short_url"] == base62(row["url_id"]) for row in rows)


def test_known_codes_are_not_sent_to_every_import(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='known-')}/codes"
    spark.range(5000).selectExpr("concat('c-', id) AS short_url").write.parquet(path)
    plans, store_copy = [], import_jobs.stored_copy
    monkeypatch.setattr(import_jobs, "stored_copy", lambda df, job: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), store_copy(df, job))[1])
    requests = spark.createDataFrame([(i, None) for i in range(20)], "request_id long, custom_short_url string")
    assert number_links(spark, requests, f"{tempfile.mkdtemp(prefix='ids-')}/ids", 100, spark.read.parquet(path), 0).count() == 20
    reads = 0
    for plan in plans:
        sent = None  # depth of the broadcast that a line belongs to
        for line in plan.splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            sent = None if sent is not None and depth <= sent else sent
            if sent is None and "BroadcastExchange" in line:
                sent = depth
            if "FileScan" in line and "/known-" in line:
                reads += 1
                assert sent is None
    assert reads
