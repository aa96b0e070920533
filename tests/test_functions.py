"""Column helpers checked on small made-up rows against exact expectations or brute force."""

import ipaddress
import random
from fractions import Fraction

from pyspark.sql import functions as F

from linkpulse.functions import agents, text
from linkpulse.operators.breakdowns import share_percentage
from linkpulse.operators.visits import client_ip, lookup_countries

# Referer headers made up for this test, with the host each should give.
REFERRERS = [
    (None, None),
    ("", None),
    (" \t ", None),
    ("https://news.orchard.example/today?edition=late", "news.orchard.example"),
    ("HTTP://WWW.Orchard.EXAMPLE", "orchard.example"),
    ("orchard.example/pears", "orchard.example"),
    ("www.orchard.example:8443", "orchard.example"),
    ("ftp://files.orchard.example:21/list", "files.orchard.example"),
    ("http://gate@orchard.example/#in", "orchard.example"),
    ("https://www.www.orchard.example/", "www.orchard.example"),
    ("https://big_pear.example/", "https"),
    ("10.20.30.40:99/pears", None),
    ("mailto:keeper@orchard.example", "orchard.example"),
    ("android-app://example.orchard.reader/", "example.orchard.reader"),
    ("http://[2001:db8::77]/pears", "[2001:db8::77]"),
    ("https://orchard.example/" + "pear/" * 1000, "orchard.example"),
    ("pears and plums", None),
    ("https://orch ard.example/", None),
]


def test_base62(spark):
    values = [0, 10, 36, 61, 62, 2 ** 63 - 1, 1 ^ 12345, 2 ^ 12345, 50 ^ 12345, -5]
    expected = ["", "a", "A", "Z", "10", "aZl8N0y58M7", "3d6", "3d9", "3cn", ""]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(text.base62("v")).collect()]
    assert got == expected


def test_share_percentage_is_exact_half_up(spark):
    pairs = [(c, t) for t in range(1, 121) for c in range(0, t + 1)]
    df = spark.createDataFrame(pairs, "clicks long, total_clicks long")
    got = {(r["clicks"], r["total_clicks"]): r["p"] for r in
           df.select("clicks", "total_clicks", share_percentage().alias("p")).collect()}
    for c, t in pairs:
        want = float((Fraction(1000 * c, t) + Fraction(1, 2)).__floor__()) / 10
        assert got[(c, t)] == want, (c, t)
    assert got[(23, 80)] == 28.8 and got[(1, 16)] == 6.3


# User agents made up for this test, shortened to the parts that tell browsers and devices apart.
AGENTS = [
    (None, "Unknown", "Unknown"),
    ("", "Other", "Desktop"),
    ("OrchardReader", "Other", "Desktop"),
    ("Test/1.0 (Windows NT 11.0) Chrome/7.7 Safari/7", "Chrome", "Desktop"),
    ("Test/1.0 (X11; Linux) Chrome/7.7 Safari/7 Edg/7.7", "Edge", "Desktop"),
    ("Test/1.0 (Macintosh; rv:7) Gecko Firefox/7.7", "Firefox", "Desktop"),
    ("Test/1.0 (Linux; Android 99; Pear) Chrome/7.7 Mobile Safari/7", "Chrome Mobile", "Mobile"),
    ("Test/1.0 (Android 99; Tablet; rv:7) Gecko Firefox/7.7", "Firefox Mobile", "Tablet"),
    ("Test/1.0 (iPhone; like Mac OS X) Version/7.7 Mobile/7A Safari/7", "Mobile Safari", "Mobile"),
    ("Test/1.0 (iPad; like Mac OS X) Version/7.7 Mobile/7A Safari/7", "Mobile Safari", "Tablet"),
    ("Test/1.0 (compatible; MSIE 7.7; Windows NT 6.0; Tablet PC 2.0)", "IE", "Desktop"),
]


def test_user_agents(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AGENTS], "ua string")
    rows = df.select("ua", agents.browser_family(F.col("ua")).alias("b"),
                     agents.device_type(F.col("ua")).alias("d")).collect()
    got = {r["ua"]: (r["b"], r["d"]) for r in rows}
    for a, b, d in AGENTS:
        assert got[a] == (b, d), a


def test_client_ip(spark):
    rows = [("1", "203.0.113.5", None, "10.0.0.1", "203.0.113.5"),
            ("2", " 198.51.100.7 , 10.0.0.2, 10.0.0.3", None, "10.0.0.1", "198.51.100.7"),
            ("3", None, "192.0.2.77", "10.0.0.1", "192.0.2.77"),
            ("4", None, None, "127.0.0.1", "127.0.0.1"),
            ("5", "   ", " 5.6.7.8 ", "10.0.0.1", "5.6.7.8"),
            ("6", "unknown, 1.1.1.1", None, "10.0.0.1", "unknown"),
            ("7", ",1.1.1.1", None, "10.0.0.1", "")]
    df = spark.createDataFrame(rows, "id string, x_forwarded_for string, x_real_ip string, remote_addr string, "
                                     "expected string")
    got = df.select("expected", client_ip().alias("ip")).collect()
    assert all(r["ip"] == r["expected"] for r in got), got


def _py_key(text):
    try:
        ip = ipaddress.ip_address(text.split("%")[0])
    except ValueError:
        return None
    if ip.version == 6 and ip.ipv4_mapped:
        ip = ip.ipv4_mapped
    return ip.version, ip.packed.hex()


def test_country_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    # Made-up, non-overlapping address ranges of very different widths.
    starts = sorted(rng.sample(range(1, 2 ** 32 - 2 ** 20), 60))
    ranges = []
    for i, s in enumerate(starts):
        width = rng.choice([1, 200, 70_000, 3_000_000])
        end = min(s + width, (starts[i + 1] - 1) if i + 1 < len(starts) else 2 ** 32 - 1)
        ranges.append((str(ipaddress.IPv4Address(s)), str(ipaddress.IPv4Address(end)),
                       None if i % 17 == 0 else f"C{i}", s, end))
    # Many narrow ranges side by side.
    dense = int(ipaddress.IPv4Address("203.0.112.0"))
    ranges = [r for r in ranges if r[4] < dense or r[3] >= dense + 512]
    ranges += [(str(ipaddress.IPv4Address(lo)), str(ipaddress.IPv4Address(lo + 3)), f"D{lo % 512}", lo, lo + 3)
               for lo in range(dense, dense + 512, 4)]
    v6_lo = int(ipaddress.IPv6Address("2001:db8::"))
    ranges.append(("2001:db8::", "2001:db8:0:ffff:ffff:ffff:ffff:ffff", "V6", v6_lo, v6_lo + 2 ** 80 - 1))
    probes = [str(ipaddress.IPv4Address(rng.choice(starts) + rng.randrange(0, 100_000))) for _ in range(200)]
    probes += ["10.1.2.3", "127.0.0.1", "192.168.1.1", "garbage", "2001:db8::5", "2001:db8::192.0.2.1", "2001:db9::1", "8.8.8.8"]
    probes += [str(ipaddress.IPv4Address(dense + i)) for i in range(0, 512, 7)]
    rdf = spark.createDataFrame([r[:3] for r in ranges], "first_ip string, last_ip string, country_code string")
    pdf = spark.createDataFrame([(p,) for p in probes], "client_ip string")
    got = {r["client_ip"]: r["lookup_country"] for r in lookup_countries(pdf, rdf).collect()}

    def brute(p):
        try:
            ip = ipaddress.ip_address(p)
        except ValueError:
            return None
        if ip.is_loopback or (ip.version == 4 and ip.is_private and not ip.is_link_local
                              and str(ip).split(".")[0] in ("10", "172", "192")):
            return None
        n = int(ip)
        for lo_t, hi_t, cc, lo, hi in ranges:
            if (":" in lo_t) == (ip.version == 6) and lo <= n <= hi:
                return cc
        return None

    for p in probes:
        assert got[p] == brute(p), p


def test_blank_and_length_rules(spark):
    rows = [("",), ("   ",), ("\t\n",), ("a",), ("é",), ("😀",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select("s", text.is_blank(F.col("s")).alias("b"), text.utf16_length(F.col("s")).alias("n")).collect()
    assert [(r["b"], r["n"]) for r in got] == [(True, 0), (True, 3), (True, 2), (False, 1), (False, 1), (False, 2),
                                               (None, None)]


def test_drill_down_filters(spark, sf_small):
    from linkpulse.operators.quality import drill_down
    from linkpulse.plans.params import AS_OF
    from linkpulse.sources.tables import read_table
    clicks, links = read_table(spark, sf_small, "click_events"), read_table(spark, sf_small, "links")
    full = drill_down(clicks, links, AS_OF)
    part = drill_down(clicks, links, AS_OF, countries=["", "US"], devices=["Mobile"], latency_bands=["<10"])
    want = full.filter("country_code IN ('', 'US') AND device_type = 'Mobile' AND latency_band = '<10'")
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0


def test_approx_percentiles_within_one_percent_rank(spark, sf_mid):
    _check_rank_error(spark, sf_mid)


def test_approx_percentiles_on_odd_rows(spark, odd_dir):
    _check_rank_error(spark, odd_dir)


def _check_rank_error(spark, data_dir):
    import math as _m
    from linkpulse.plans import click_jobs
    from linkpulse.sources.tables import read_table
    got = click_jobs.approx_latency_percentiles(spark, data_dir).collect()
    clicks = read_table(spark, data_dir, "click_events").select(
        "url_id", F.to_date("timestamp").alias("d"), "response_latency_ms").toPandas()
    groups = {k: sorted(g["response_latency_ms"]) for k, g in clicks.groupby(["url_id", "d"])}
    for r in got:
        values = groups[(r["url_id"], r["click_day"])]
        n = len(values)
        assert r["clicks"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            smaller = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert v in values
            assert smaller <= _m.ceil((q + 0.01) * n) and at_most >= _m.floor((q - 0.01) * n)


def test_database_rows_become_catalog_rows(spark):
    from linkpulse.sources import schemas
    from linkpulse.sources.tables import from_database
    # A made-up database row.
    raw = spark.sql("""SELECT 7L AS id, 'ext-7' AS clerk_user_id, 'USER' AS role, current_timestamp() AS created_date,
                       CAST(NULL AS timestamp) AS updated_date, CAST(NULL AS timestamp) AS deleted_date""")
    user = from_database(raw, "users")
    assert user.columns == schemas.USERS.names and user.first()["subject"] == "ext-7"
