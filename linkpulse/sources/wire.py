"""The click topic's wire format: decoding, quarantine and publishing.

A click message is one JSON object with ten camelCase fields.  Decoding
parses each message once into a VARIANT, which keeps JSON types and exact
decimal numbers, so the checks can tell a number from a quoted number and
epoch seconds with nine fraction digits convert to milliseconds exactly.

Messages that cannot become a click are kept with the first reason they fail
instead of being dropped:

1. ``not_json_object``  - empty, malformed, truncated, followed by other text,
   not an object, or an object that repeats a key (its value is ambiguous);
2. ``missing_event_id`` - eventId absent, null, not a string, or empty;
3. ``missing_url_id``   - urlId absent, null, or not an integer;
4. ``bad_timestamp``    - timestamp absent, null, or not a JSON number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.sources.schemas import CLICK_COLUMNS
from linkpulse.sources.tables import utc_day, write_by_day

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# The largest epoch milliseconds that a timestamp can hold.
_MAX_MS = (2 ** 63 - 1) // 1000
# Put after a message before parsing: it comes back only if the message ended where its JSON value did.
_END = "end-of-message"


def _field_type(field: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}', 'variant'))")


def _get(field: str, dtype: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{field}', '{dtype}')")


def _once(value: Column) -> Column:
    """``value``, evaluated once for each row: a generator, below which Spark moves no filter."""
    return F.explode(F.array(value))


def decode_click_messages(messages: DataFrame) -> DataFrame:
    """Decode raw messages into typed click rows plus a ``reject_reason``.

    Accepted rows have ``reject_reason`` null.  Output columns: msg_id,
    received_at, reject_reason, then the stored click columns (event_id,
    url_id, user_id, short_url, timestamp, country_code, device_type, browser,
    referrer, response_latency_ms).  Unknown fields are ignored.
    """
    whole = F.expr(f"""try_parse_json(concat('[', value, ',"{_END}"]'))""")
    value = F.expr(f"if(try_variant_get(_all, '$[1]', 'string') = '{_END}', variant_get(_all, '$[0]', 'variant'), null)")
    parsed = (messages.select("msg_id", "received_at", _once(whole).alias("_all"))
              .select("msg_id", "received_at", _once(value).alias("_v")))
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    event_id = _get("eventId", "string")
    event_ok = (_field_type("eventId") == "STRING") & (event_id != "")
    url_ok = _field_type("urlId").isin(*_INTEGER_TYPES)
    ts_type = _field_type("timestamp")
    ts_numeric = ts_type.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | ts_type.startswith("DECIMAL")
    ms = F.floor(_get("timestamp", "decimal(38,18)") * F.lit(1000))
    ts_ok = ts_numeric & ms.isNotNull() & (F.abs(ms) <= F.lit(_MAX_MS))
    reason = (F.when(~is_object, F.lit("not_json_object"))
              .when(~F.coalesce(event_ok, F.lit(False)), F.lit("missing_event_id"))
              .when(~F.coalesce(url_ok, F.lit(False)), F.lit("missing_url_id"))
              .when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_timestamp")))
    accepted = F.col("reject_reason").isNull()
    return parsed.select("*", _once(reason).alias("reject_reason")).select(
        "msg_id", "received_at", "reject_reason",
        F.when(accepted, event_id).alias("event_id"),
        F.when(accepted, _get("urlId", "bigint")).alias("url_id"),
        F.when(accepted, F.coalesce(_get("userId", "bigint"), F.lit(0))).cast("long").alias("user_id"),
        F.when(accepted, F.coalesce(_get("shortUrl", "string"), F.lit(""))).alias("short_url"),
        F.when(accepted, F.timestamp_millis(ms.cast("long"))).alias("timestamp"),
        F.when(accepted, F.coalesce(_get("countryCode", "string"), F.lit(""))).alias("country_code"),
        F.when(accepted, F.coalesce(_get("deviceType", "string"), F.lit(""))).alias("device_type"),
        F.when(accepted, F.coalesce(_get("browser", "string"), F.lit(""))).alias("browser"),
        F.when(accepted, _get("referrer", "string")).alias("referrer"),
        F.when(accepted, F.coalesce(_get("responseLatencyMs", "bigint"), F.lit(0))).cast("long")
        .alias("response_latency_ms"),
    )


def accepted_clicks(decoded: DataFrame) -> DataFrame:
    """Decoded messages that became clicks: msg_id, received_at and the click columns."""
    return decoded.filter(F.col("reject_reason").isNull()).select("msg_id", "received_at", *CLICK_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Messages that could not become clicks: msg_id, received_at, reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()) \
        .select("msg_id", "received_at", F.col("reject_reason").alias("reason"))


def encode_click_messages(clicks: DataFrame) -> DataFrame:
    """Encode stored clicks as keyless JSON messages: one (event_id, value) per row.

    All ten fields are always written, nulls as JSON null.  The timestamp is
    epoch seconds as an exact decimal number (microsecond digits), so decoding
    gives back the same millisecond timestamp.
    """
    seconds = (F.unix_micros(F.col("timestamp")).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    payload = F.struct(
        F.col("event_id").alias("eventId"),
        F.col("url_id").alias("urlId"),
        F.col("user_id").alias("userId"),
        F.col("short_url").alias("shortUrl"),
        seconds.alias("timestamp"),
        F.col("country_code").alias("countryCode"),
        F.col("device_type").alias("deviceType"),
        F.col("browser").alias("browser"),
        F.col("referrer").alias("referrer"),
        F.col("response_latency_ms").alias("responseLatencyMs"),
    )
    return clicks.select("event_id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish_messages(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None,
                     topic: str = "url.click.event") -> None:
    """Publish encoded messages without keys: to a Kafka topic, or as JSON lines to a message folder.

    The Kafka path needs the Spark Kafka connector on the classpath.
    """
    if kafka_servers:
        (messages.select(F.col("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        return
    if not path:
        raise ValueError("give a message folder path or Kafka servers")
    messages.select("value").write.mode("append").text(path)


def store_clicks(clicks: DataFrame, path: str, mode: str = "append", extra_partitions=()) -> None:
    """Write clicks to the raw click table, one folder per UTC event day, sorted by link and time."""
    with_day = clicks.withColumn("day", utc_day(F.col("timestamp")))
    write_by_day(with_day, path, day_col="day", sort_cols=("url_id", "timestamp"), mode=mode,
                 extra_partitions=extra_partitions)
