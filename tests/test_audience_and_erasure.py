"""Visitors, cache entries, renewed screening and the erasure of users."""

import datetime as dt
import glob
import json

import pytest

from linkpulse.operators import catalog as C
from linkpulse.plans import erasure, reference_sql, visit_jobs
from linkpulse.sources.tables import new_run_dir, read_table, stored_batches, table_path
from tests.oracle import assert_same

JOBS = {"unique_visitors": visit_jobs.unique_visitors, "warm_link_cache": visit_jobs.warm_link_cache,
        "erase_users": erasure.erase_users}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_jobs_match_reference_sql(spark, sf_mid, odd_dir, job):
    for folder in (sf_mid, odd_dir):
        assert_same(JOBS[job](spark, folder), reference_sql(job), folder)


def test_cache_entries_are_json_objects(spark, sf_small):
    out = new_run_dir(spark, "cache_test")
    ranked = {row["short_url"]: row for row in visit_jobs.warm_link_cache(spark, sf_small, out).collect()}
    lines = [json.loads(line) for path in glob.glob(f"{out}/entries/*.json") for line in open(path, encoding="utf-8")]
    assert {line["key"] for line in lines} == {f"urls:{code}" for code in ranked}
    for line in lines:
        row = ranked[line["value"]["shortUrl"]]
        assert (line["ttlMs"], line["value"]["destinationUrl"]) == (row["ttl_ms"], row["destination_url"])


def test_links_are_screened_again(spark):
    as_of = dt.datetime(2025, 3, 30, tzinfo=dt.timezone.utc)
    # Made-up links: (id, destination, expected reason).
    cases = [(1, "https://Good.example/a", None), (2, "HTTPS://GOOD.EXAMPLE/é", None), (3, "ftp://good.example", "bad_url"),
             (4, "https://gone.example", "unresolved"), (5, "https://inside.example", "not_public"),
             (6, "http://127.0.0.1/", "bad_url"), (7, None, "bad_url"), (8, "https://gone.example", "disabled"),
             (9, "http://a b.example", "bad_url")]
    links = spark.createDataFrame(
        [(i, 5, f"c{i}", url, reason == "disabled", None, None) for i, url, reason in cases],
        "id long, user_id long, short_url string, destination_url string, disabled boolean, expiry_date timestamp, "
        "deleted_date timestamp")
    hosts = spark.createDataFrame([("good.example", "93.184.216.34"), ("inside.example", "93.184.216.34"),
                                   ("inside.example", "10.0.0.1")], "host string, address string")
    clicks = spark.createDataFrame([(4, as_of - dt.timedelta(days=d)) for d in (0, 1, 8)], "url_id long, timestamp timestamp")
    failed = C.rescreen_links(links, hosts, clicks, as_of)
    got = {row["url_id"]: (row["reason"], row["clicks_7d"]) for row in failed.collect()}
    assert got == {i: (reason, 2 if i == 4 else 0) for i, _, reason in cases if reason not in (None, "disabled")}
    after = C.disable_links(links, failed)
    assert {row["id"] for row in after.filter("NOT disabled").collect()} == {1, 2}
    assert C.rescreen_links(after, hosts, clicks, as_of).isEmpty()


def test_erasure_leaves_totals_and_untouched_days(spark, sf_mid):
    store = new_run_dir(spark, "erasure_test")
    erasure.store_tables(spark, sf_mid, store)
    before = {name: stored_batches(spark, table_path(store, name)) for name in erasure.CLICK_TABLES}
    report, left = erasure.erase_deleted_users(spark, store)
    gone = [row["user_id"] for row in report.collect()]
    assert gone and not left
    for name in erasure.CLICK_TABLES:
        old, new = read_table(spark, sf_mid, name), read_table(spark, store, name)
        assert old.drop("user_id").exceptAll(new.drop("user_id")).isEmpty() and old.count() == new.count()
        assert new.filter(new.user_id.isin(gone)).isEmpty()
        # Nothing on disk names them, in replaced files either.
        on_disk = spark.read.parquet(table_path(store, name))
        assert on_disk.filter(on_disk.user_id.isin(gone)).isEmpty()
        named = {str(row[0]) for row in old.filter(old.user_id.isin(gone)).selectExpr("to_date(timestamp)").distinct().collect()}
        kept = before[name].keys() & stored_batches(spark, table_path(store, name)).keys()
        assert {day for day, _ in kept} == {day for day, _ in before[name]} - named
    subjects = [row[0] for row in read_table(spark, sf_mid, "users").filter("deleted_date IS NOT NULL").select("subject").collect()]
    links = spark.read.parquet(table_path(store, "links"))
    assert links.filter(links.user_id.isin(gone) | links.created_by.isin(subjects) | links.updated_by.isin(subjects)).isEmpty()
    assert links.count() == read_table(spark, sf_mid, "links").count()
    again, _ = erasure.erase_deleted_users(spark, store)
    assert again.isEmpty()
