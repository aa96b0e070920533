"""Catalog maintenance: validation order, code claims, creation, deletes and user merges.

All rows here are made up for the tests.
"""

import datetime as dt


from linkpulse.operators import catalog as C
from linkpulse.operators import ranking
from linkpulse.sources import schemas

T0 = dt.datetime(2025, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)
# Spark returns timestamps as naive datetimes in the session zone (UTC in the tests).
N0 = T0.replace(tzinfo=None)


def _links(spark, rows):
    full = []
    for r in rows:
        base = dict(id=None, short_url=None, destination_url="https://orchard.example", user_id=1, password_hash=None,
                    is_protected=False, disabled=False, created_date=T0 - dt.timedelta(days=5), updated_date=None,
                    created_by=None, updated_by=None, expiry_date=None, deleted_date=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.LINKS.fields))
    return spark.createDataFrame(full, schemas.LINKS)


def _requests(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        base = dict(request_id=i, user_id=1, requested_at=T0 + dt.timedelta(seconds=i),
                    destination_url="https://orchard.example", expires_at=None, password_hash=None,
                    custom_short_url=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.LINK_REQUESTS.fields))
    return spark.createDataFrame(full, schemas.LINK_REQUESTS)


def _hosts(spark):
    return spark.createDataFrame([("orchard.example", "93.184.7.7"), ("orchard.example", "2606:7700::7"),
                                  ("inside.example", "10.0.0.5"), ("mixed.example", "93.184.7.8"),
                                  ("mixed.example", "127.0.0.1")], schemas.HOST_ADDRESSES)


def test_validation_rules_in_order(spark):
    reqs = _requests(spark, [
        {},                                                            # 1 ok
        {"password_hash": "$2a$10$hash"},                              # 2 ok, protected
        {"destination_url": ""},                                       # 3 blank destination
        {"custom_short_url": "pear-tree"},                        # 4 ok
        {"custom_short_url": "a" * 31},                                # 5 too long
        {"custom_short_url": "pear tree!"},                              # 6 bad chars
        {"custom_short_url": "not-found-url"},                         # 7 reserved
        {"custom_short_url": "   "},                                   # 8 blank code: generated
        {"expires_at": T0 - dt.timedelta(minutes=1)},                  # 9 expiry in the past
        {"expires_at": T0 + dt.timedelta(hours=1)},                    # 10 ok
        {"destination_url": "http://localhost/pears"},                 # 11
        {"destination_url": "http://192.168.7.7/pears"},               # 12
        {"destination_url": "http://9.10.11.12/pears"},                # 13
        {"destination_url": "http://230.7.7.7/pears"},                 # 14
        {"destination_url": "ftp://orchard.example/pears"},                 # 15
        {"destination_url": "pears"},                              # 16
        {"destination_url": "https://inside.example/x"},               # 17 resolves privately
        {"destination_url": "https://mixed.example/x"},                # 18 one loopback address
        {"destination_url": "https://unknown.example/x"},              # 19 does not resolve
        {"destination_url": None, "custom_short_url": "b" * 40},       # 20 blank destination wins
        {"destination_url": "https://[2001:db8::1]/x"},                # 21 IPv6 literal
        {"custom_short_url": "ok\n"},                                  # 22 trailing newline
        {"destination_url": " https://orchard.example"},               # 23 leading space
        {"custom_short_url": " " * 31},                                # 24 blank but too long
        {"custom_short_url": "Password"},                              # 25 reserved words are case-sensitive
    ])
    got = {r["request_id"]: r["error_code"] for r in C.validate_link_requests(reqs, _hosts(spark)).collect()}
    expected = {1: None, 2: None, 3: "ERR-400002", 4: None, 5: "ERR-400004", 6: "ERR-400005", 7: "ERR-409001",
                8: None, 9: "ERR-400006", 10: None, 11: "ERR-400003", 12: "ERR-400003", 13: "ERR-400003",
                14: "ERR-400003", 15: "ERR-400003", 16: "ERR-400003", 17: "ERR-400003", 18: "ERR-400003",
                19: "ERR-400003", 20: "ERR-400002", 21: "ERR-400003", 22: "ERR-400005", 23: "ERR-400003",
                24: "ERR-400004", 25: None}
    assert got == expected


def test_claims_and_creation(spark):
    links = _links(spark, [{"id": 7, "short_url": "conflict-url"},
                           {"id": 9, "short_url": "gone", "deleted_date": T0}])
    reqs = _requests(spark, [
        {"custom_short_url": "conflict-url"},   # 1 taken
        {"custom_short_url": "gone"},           # 2 taken by a deleted link
        {"custom_short_url": "fresh"},          # 3 first claim wins
        {"custom_short_url": "fresh"},          # 4 loses
        {},                                     # 5 generated
        {"password_hash": "$2a$10$x"},          # 6 generated, protected
        {"password_hash": "  "},                # 7 blank password: not protected
    ])
    outcomes, new_links = C.create_links(reqs, links, _hosts(spark), secret=12345)
    rows = {r["request_id"]: r for r in outcomes.collect()}
    assert rows[1]["error_code"] == "ERR-409001" and rows[1]["url_id"] is None
    assert rows[2]["error_code"] == "ERR-409001"
    assert rows[3]["error_code"] is None and rows[3]["short_url"] == "fresh"
    assert rows[4]["error_code"] == "ERR-409001"
    accepted = [r for r in rows.values() if r["error_code"] is None]
    ids = [r["url_id"] for r in accepted]
    assert len(ids) == len(set(ids)) and min(ids) > 9
    for r in accepted:
        if r["request_id"] in (5, 6, 7):
            v = r["url_id"] ^ 12345
            digits = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
            code = ""
            while v > 0:
                code = digits[v % 62] + code
                v //= 62
            assert r["short_url"] == code
    assert rows[6]["is_protected"] is True and rows[7]["is_protected"] is False
    assert new_links.count() == len(accepted)


def test_ids_do_not_depend_on_partitioning(spark):
    links = _links(spark, [{"id": 100, "short_url": "x"}])
    reqs = _requests(spark, [{} for _ in range(60)])
    a = {r["request_id"]: r["url_id"] for r in C.create_links(reqs, links, _hosts(spark), 12345)[0].collect()}
    b = {r["request_id"]: r["url_id"] for r in
         C.create_links(reqs.repartition(7, "user_id"), links, _hosts(spark), 12345)[0].collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 161))


def test_soft_deletes_in_order(spark):
    links = _links(spark, [{"id": 1, "short_url": "mine", "user_id": 5},
                           {"id": 2, "short_url": "old", "user_id": 5, "deleted_date": T0},
                           {"id": 3, "short_url": "orphan", "user_id": None}])
    asks = spark.createDataFrame([
        (1, 6, "mine", T0 + dt.timedelta(minutes=1)),   # other user first: 403
        (2, 5, "mine", T0 + dt.timedelta(minutes=2)),   # owner: deleted
        (3, 5, "mine", T0 + dt.timedelta(minutes=3)),   # repeat: 404
        (4, 5, "old", T0 + dt.timedelta(minutes=1)),    # already deleted: 404
        (5, 5, "missing", T0),                          # unknown: 404
        (6, 5, "orphan", T0),                           # ownerless: 403
        (7, 5, "mine ", T0),                            # trailing space is another code: 404
    ], schemas.LINK_ASKS)
    outcomes, next_links = C.soft_delete_links(links, asks)
    got = {r["request_id"]: (r["error_code"], r["deleted_date"]) for r in outcomes.collect()}
    assert got[1] == ("ERR-403001", None)
    assert got[2][0] is None and got[2][1] == N0 + dt.timedelta(minutes=2)
    assert [got[i][0] for i in (3, 4, 5, 6, 7)] == ["ERR-404001", "ERR-404001", "ERR-404001", "ERR-403001",
                                                    "ERR-404001"]
    deleted = {r["id"]: r["deleted_date"] for r in next_links.collect()}
    assert deleted[1] == N0 + dt.timedelta(minutes=2) and deleted[3] is None and deleted[2] == N0


def test_register_and_merge_users(spark):
    users = spark.createDataFrame([(1, "alice", "ADMIN", T0, None, None), (4, "bob", "USER", T0, None, T0)],
                                  schemas.USERS)
    identities = spark.createDataFrame([("alice",), ("bob",), ("carol",), ("dave",), ("carol",), (None,)],
                                       "subject string")
    outcomes, new_users = C.register_users(identities, users)
    got = {r["subject"]: (r["user_id"], r["is_new"]) for r in outcomes.collect()}
    assert got["alice"] == (1, False) and got["bob"] == (4, False)
    assert got["carol"][1] and got["dave"][1] and {got["carol"][0], got["dave"][0]} == {5, 6}
    incoming = spark.createDataFrame([("alice", "USER"), ("erin", "USER")], "subject string, role string")
    once = C.merge_users(users, incoming)
    twice = C.merge_users(once, incoming)
    a = sorted((r["subject"], r["id"], r["role"]) for r in once.collect())
    b = sorted((r["subject"], r["id"], r["role"]) for r in twice.collect())
    assert a == b == [("alice", 1, "USER"), ("bob", 4, "USER"), ("erin", 5, "USER")]


def test_catalog_rules(spark):
    users = spark.createDataFrame([(1, "alice", "USER", T0, None, None)], schemas.USERS)
    links = _links(spark, [{"id": 1, "short_url": "ok"},
                           {"id": 2, "short_url": "dup"}, {"id": 3, "short_url": "dup"},
                           {"id": 4, "short_url": " ", "destination_url": " "},
                           {"id": 5, "short_url": "expired", "is_protected": True},
                           {"id": 6, "short_url": "a.b", "user_id": 99},
                           {"id": 7, "short_url": "z", "expiry_date": T0 - dt.timedelta(days=30)}])
    got = sorted((r["id"], r["rule"]) for r in C.validate_catalog(links, users).collect())
    assert got == [(2, "code_duplicate"), (3, "code_duplicate"), (4, "code_blank"), (4, "destination_blank"),
                   (5, "code_reserved"), (5, "protected_mismatch"), (6, "code_bad_chars"), (6, "owner_missing"),
                   (7, "expiry_before_created")]


def test_merge_links_is_repeatable(spark):
    current = _links(spark, [{"id": 1, "short_url": "a", "destination_url": "https://old.example"}])
    incoming = _links(spark, [{"id": 1, "short_url": "a", "destination_url": "https://new.example"},
                              {"id": 2, "short_url": "b"}, {"id": 3, "short_url": "b"}])
    once = C.merge_links(current, incoming)
    twice = C.merge_links(once, incoming)
    rows = sorted((r["id"], r["short_url"], r["destination_url"]) for r in twice.collect())
    assert rows == sorted((r["id"], r["short_url"], r["destination_url"]) for r in once.collect())
    assert rows == [(1, "a", "https://old.example"), (2, "b", "https://orchard.example")]


def test_listing_sort_options_and_pages(spark):
    day = dt.timedelta(days=1)
    links = _links(spark, [
        {"id": 1, "short_url": "b", "created_date": T0 - 3 * day, "expiry_date": T0 + 2 * day},
        {"id": 2, "short_url": "B", "created_date": T0 - 2 * day, "expiry_date": None},
        {"id": 3, "short_url": "a", "created_date": T0 - 1 * day, "expiry_date": T0 + 1 * day},
        {"id": 4, "short_url": "é", "created_date": T0 - 1 * day, "expiry_date": T0 - 1 * day},
        {"id": 5, "short_url": "gone", "created_date": T0, "deleted_date": T0},
    ])

    def order(**kw):
        rows = ranking.list_links(links, "https://s.example", **kw).orderBy("position").collect()
        return [r["url_id"] for r in rows]

    assert order() == [3, 4, 2, 1]                                       # newest first, ties by id
    assert order(sort_by="expiryDate", sort_dir="ASC") == [4, 3, 1, 2]  # nulls last ascending
    assert order(sort_by="expiryDate") == [2, 1, 3, 4]                  # nulls first descending
    assert order(sort_by="shortUrl", sort_dir="asc") == [2, 3, 1, 4]    # byte order: B < a < b < é
    assert order(sort_by="nonsense") == order()
    assert order(size=3, page=1) == [1]
    counts = {r["user_id"]: r for r in ranking.count_links(
        links, spark.createDataFrame([(1, "u", "USER", T0, None, None)], schemas.USERS), T0).collect()}
    assert (counts[1]["total"], counts[1]["active"], counts[1]["expired"], counts[1]["total_pages"]) == (4, 3, 1, 1)
