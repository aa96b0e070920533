"""Visit jobs checked against a brute-force pandas version of the same rules."""

import bisect
import ipaddress
import os

import pandas as pd
import pytest

from linkpulse.plans import visit_jobs
from tests import uri_oracle

FRONT = "https://app.example"


def _blank(x):
    return x is None or (isinstance(x, float) and pd.isna(x)) or str(x).strip() == ""


def _addr(text):
    try:
        ip = ipaddress.ip_address(str(text).split("%")[0])
    except ValueError:
        return None
    if ip.version == 6 and ip.ipv4_mapped:
        ip = ip.ipv4_mapped
    return ip


def _non_public(ip):
    if ip.is_loopback:
        return True
    if ip.version == 4:
        return any(ip in ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"))
    return ip in ipaddress.ip_network("fc00::/7")


class Ranges:
    def __init__(self, df):
        self.by_family = {4: [], 6: []}
        for first, last, cc in df[["first_ip", "last_ip", "country_code"]].itertuples(index=False):
            a, b = _addr(first), _addr(last)
            if a is None or b is None or a.version != b.version:
                continue
            self.by_family[a.version].append((int(a), int(b), cc))
        for v in self.by_family.values():
            v.sort()
        self.starts = {k: [r[0] for r in v] for k, v in self.by_family.items()}

    def country(self, ip):
        rows, starts = self.by_family[ip.version], self.starts[ip.version]
        i = bisect.bisect_right(starts, int(ip)) - 1
        if i >= 0 and rows[i][0] <= int(ip) <= rows[i][1]:
            return rows[i][2]
        return None


def _client_ip(r):
    if not _blank(r.x_forwarded_for):
        return r.x_forwarded_for.split(",")[0].strip()
    if not _blank(r.x_real_ip):
        return r.x_real_ip.strip()
    return r.remote_addr


def _geo(r, ranges):
    if not _blank(r.edge_country) and r.edge_country != "XX":
        return r.edge_country, "edge"
    ip = _addr(_client_ip(r))
    if ip is None or _non_public(ip):
        return None, None
    cc = ranges.country(ip)
    return cc, ("lookup" if cc is not None else None)


def _load(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_geolocate_matches_brute_force(spark, tables):
    from tests.conftest import data_root
    d = os.path.join(data_root(), tables)
    visits = _load(d, "visits").drop_duplicates("visit_id")
    ranges = Ranges(_load(d, "ip_ranges"))
    want = {r.visit_id: _geo(r, ranges) for r in visits.itertuples(index=False)}
    got = {r["visit_id"]: (r["country_code"], r["source"]) for r in visit_jobs.geolocate_visits(spark, d).collect()}
    bad = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert len(got) == len(want) and not bad, bad[:10]


def _outcome(v, link):
    p = [None if pd.isna(x) else str(x).lower() for x in (v.purpose, v.x_moz, v.sec_purpose)]
    if p[0] == "prefetch" or p[1] == "prefetch" or (p[2] or "").startswith("prefetch"):
        return "PREFETCH"
    t = v.timestamp
    if link is None or not (link["created_date"] <= t and (pd.isna(link["deleted_date"]) or link["deleted_date"] > t)) \
            or link["disabled"]:
        return "NOT_FOUND"
    if not pd.isna(link["expiry_date"]) and link["expiry_date"] <= t:
        return "EXPIRED"
    return "PASSWORD" if link["is_protected"] else "REDIRECT"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_visits_to_clicks_matches_brute_force(spark, tables):
    from tests.conftest import data_root
    d = os.path.join(data_root(), tables)
    visits = _load(d, "visits").drop_duplicates("visit_id")
    links = {r["short_url"]: r for r in _load(d, "links").to_dict("records")}
    ranges = Ranges(_load(d, "ip_ranges"))
    want = {}
    for v in visits.itertuples(index=False):
        link = links.get(v.short_url)
        if _outcome(v, link) not in ("PASSWORD", "REDIRECT"):
            continue
        cc, _ = _geo(v, ranges)
        owner = link["user_id"]
        want[v.visit_id] = (int(link["id"]), 0 if pd.isna(owner) else int(owner), v.short_url,
                            pd.Timestamp(v.timestamp).floor("ms").tz_convert("UTC").tz_localize(None),
                            cc if cc is not None else "", uri_oracle.referrer_host(None if pd.isna(v.referer) else v.referer),
                            int(v.response_latency_ms))
    got = {}
    for r in visit_jobs.visits_to_clicks(spark, d).collect():
        got[r["event_id"]] = (r["url_id"], r["user_id"], r["short_url"], pd.Timestamp(r["timestamp"]),
                              r["country_code"], r["referrer"], r["response_latency_ms"])
        assert (r["device_type"] == "Unknown") == (r["browser"] == "Unknown")
    bad = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert len(got) == len(want) and not bad, bad[:5]
