"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never by inference, so a file with
a drifted column type fails loudly instead of silently changing results.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


USERS = _struct(
    ("id", _L, False),
    ("subject", _S, False),
    ("role", _S, False),
    ("created_date", _TS, False),
    ("updated_date", _TS, True),
    ("deleted_date", _TS, True),
)

LINKS = _struct(
    ("id", _L, False),
    ("short_url", _S, False),
    ("destination_url", _S, False),
    ("user_id", _L, True),
    ("password_hash", _S, True),
    ("is_protected", _B, False),
    ("disabled", _B, False),
    ("created_date", _TS, False),
    ("updated_date", _TS, True),
    ("created_by", _S, True),
    ("updated_by", _S, True),
    ("expiry_date", _TS, True),
    ("deleted_date", _TS, True),
)

VISITS = _struct(
    ("visit_id", _S, False),
    ("timestamp", _TS, False),
    ("short_url", _S, False),
    ("user_agent", _S, True),
    ("referer", _S, True),
    ("edge_country", _S, True),
    ("purpose", _S, True),
    ("sec_purpose", _S, True),
    ("x_moz", _S, True),
    ("x_forwarded_for", _S, True),
    ("x_real_ip", _S, True),
    ("remote_addr", _S, False),
    ("response_latency_ms", _L, False),
)

CLICK_MESSAGES = _struct(
    ("msg_id", _L, False),
    ("topic_partition", T.IntegerType(), False),
    ("topic_offset", _L, False),
    ("received_at", _TS, False),
    ("value", _S, False),
)

# Stored raw click table: one row per click event.
CLICKS = _struct(
    ("event_id", _S, False),
    ("url_id", _L, False),
    ("user_id", _L, False),
    ("short_url", _S, False),
    ("timestamp", _TS, False),
    ("country_code", _S, False),
    ("device_type", _S, False),
    ("browser", _S, False),
    ("referrer", _S, True),
    ("response_latency_ms", _L, False),
)

CLICK_COLUMNS = [f.name for f in CLICKS.fields]

# Minute rollup: additive partial aggregates keyed by minute, link and four dimensions.
ROLLUP = _struct(
    ("minute", _TS, False),
    ("url_id", _L, False),
    ("country_code", _S, False),
    ("device_type", _S, False),
    ("browser", _S, False),
    ("referrer", _S, True),
    ("clicks", _L, False),
    ("latency_sum_ms", _L, False),
)

ROLLUP_KEYS = ["minute", "url_id", "country_code", "device_type", "browser", "referrer"]
ROLLUP_COLUMNS = [f.name for f in ROLLUP.fields]

LINK_REQUESTS = _struct(
    ("request_id", _L, False),
    ("user_id", _L, False),
    ("requested_at", _TS, False),
    ("destination_url", _S, True),
    ("expires_at", _TS, True),
    ("password_hash", _S, True),
    ("custom_short_url", _S, True),
)

LINK_ASKS = _struct(
    ("request_id", _L, False),
    ("user_id", _L, False),
    ("short_url", _S, False),
    ("asked_at", _TS, False),
)

HOST_ADDRESSES = _struct(
    ("host", _S, False),
    ("address", _S, False),
)

IP_RANGES = _struct(
    ("first_ip", _S, False),
    ("last_ip", _S, False),
    ("country_code", _S, True),
)

# Rules that name browser and device type from a user agent; the smallest rule_id goes first.
AGENT_RULES = _struct(
    ("rule_id", _L, False),
    ("target", _S, False),
    ("agent_text", _S, False),
    ("label", _S, False),
)

TABLES = {
    "users": USERS,
    "links": LINKS,
    "visits": VISITS,
    "click_messages": CLICK_MESSAGES,
    "click_events": CLICKS,
    "logged_clicks": CLICKS,
    "link_requests": LINK_REQUESTS,
    "link_asks": LINK_ASKS,
    "host_addresses": HOST_ADDRESSES,
    "ip_ranges": IP_RANGES,
    "agent_rules": AGENT_RULES,
}
