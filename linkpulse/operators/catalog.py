"""Bulk maintenance of the link catalog and the user table.

Every operation takes a whole table of requests and returns one outcome row
per request plus, where it changes a table, the next snapshot of that table.
Rejected rows carry an ``error_code`` instead of failing the job.

New ids are numbered without a global single-partition window: rows are
hashed into buckets, numbered inside each bucket, and shifted by the running
count of earlier buckets (a table of at most ``buckets`` rows).  The result
depends only on the data, never on how the input happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions import net, text, uri
from linkpulse.functions.time import minute_lower_bound, to_epoch, ts_lit

ERR_DESTINATION_BLANK = "ERR-400002"
ERR_INVALID_URL = "ERR-400003"
ERR_CODE_TOO_LONG = "ERR-400004"
ERR_CODE_BAD_CHARS = "ERR-400005"
ERR_EXPIRY_NOT_FUTURE = "ERR-400006"
ERR_NOT_OWNER = "ERR-403001"
ERR_NOT_FOUND = "ERR-404001"
ERR_CODE_TAKEN = "ERR-409001"

NUMBERING_BUCKETS = 256


def link_status(links: DataFrame, as_of) -> DataFrame:
    """Status of every link at ``as_of``: NOT_FOUND (deleted or disabled), EXPIRED or ACTIVE.

    A link expiring exactly at ``as_of`` is expired.  Columns: id, short_url, status.
    """
    return links.select("id", "short_url", status_at(ts_lit(to_epoch(as_of))).alias("status"))


def status_at(t) -> F.Column:
    """Status of a links row at instant column ``t`` (deletion and disabling win over expiry)."""
    return (F.when(F.col("deleted_date").isNotNull() | F.col("disabled"), F.lit("NOT_FOUND"))
            .when(F.col("expiry_date").isNotNull() & (F.col("expiry_date") <= t), F.lit("EXPIRED"))
            .otherwise(F.lit("ACTIVE")))


def authorize_links(asks: DataFrame, links: DataFrame) -> DataFrame:
    """For each (request_id, user_id, short_url) ask: the link id if the user owns the live link.

    ERR-404001 when no link has the code or it is deleted, else ERR-403001 when
    the link has no owner or another owner.  Disabled and expired links pass.
    Columns: request_id, url_id, error_code.
    """
    catalog = links.select(F.col("short_url"), F.col("id").alias("_link_id"),
                           F.col("user_id").alias("_owner"), F.col("deleted_date").alias("_deleted"))
    joined = asks.join(catalog, "short_url", "left")
    error = (F.when(F.col("_link_id").isNull() | F.col("_deleted").isNotNull(), F.lit(ERR_NOT_FOUND))
             .when(F.col("_owner").isNull() | (F.col("_owner") != F.col("user_id")), F.lit(ERR_NOT_OWNER)))
    return joined.select("request_id",
                         F.when(error.isNull(), F.col("_link_id")).alias("url_id"),
                         error.alias("error_code"))


def number_rows(df: DataFrame, order_cols, start: int, column: str = "new_id",
                buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """Give each row a unique id ``> start``, deterministic for the data.

    Rows are hashed by ``order_cols`` into ``buckets`` buckets, numbered by
    ``order_cols`` within their bucket, and offset by the sizes of earlier
    buckets.  Only the bucket-size table (``buckets`` rows) is broadcast.
    """
    order_cols = list(order_cols)
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    numbered = keyed.withColumn("_rn", F.row_number().over(w))
    return (numbered.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .withColumn(column, (F.lit(int(start)) + F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_offset", "_rn"))


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of an id column (0 for an empty table): a single scalar action."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


# ---------------------------------------------------------------- destinations


BAD_URL, UNRESOLVED, NOT_PUBLIC = "bad_url", "unresolved", "not_public"


def judge_destinations(destinations: DataFrame, host_addresses: DataFrame | None = None) -> DataFrame:
    """Why a URL may not be a link's destination (``reason``, null if it may), and its host in lower case.

    ``destinations`` has a ``destination_url`` column (one row per distinct
    text is expected).  The URL must parse as an RFC 2396 URI with an http or
    https scheme (any case) and a host that is neither an IP literal nor
    ``localhost``, else it is a 'bad_url'; the host must appear in
    ``host_addresses`` ('unresolved'), and none of its addresses may be loopback,
    private, link-local, wildcard or multicast ('not_public').
    Without a host table the last two checks are skipped.
    Columns: destination_url, host, reason.
    """
    parsed = uri.with_uri_host(destinations.select("destination_url"), "destination_url", "_parses", "_host",
                               "_scheme")
    parsed = parsed.select("destination_url", "_parses", F.lower(F.col("_host")).alias("host"),
                           F.lower(F.col("_scheme")).alias("_scheme"))
    if host_addresses is None:
        joined = parsed.withColumn("_bad_address", F.lit(False))
    else:
        resolved = (net.with_ip_key(host_addresses, "address", "_k")
                    .groupBy("host")
                    .agg(F.max(F.coalesce(net.is_non_public(F.col("_k.family"), F.col("_k.key")), F.lit(True)))
                         .alias("_bad_address")))
        joined = parsed.join(resolved, "host", "left")
    literal = (F.col("host").rlike(net.IPV4_PATTERN) | F.col("host").startswith("[")
               | (F.col("host") == "localhost"))
    sound = (F.col("_parses") & F.col("_scheme").isin("http", "https")
             & F.col("host").isNotNull() & ~text.is_blank(F.col("host")) & ~literal)
    reason = (F.when(~F.coalesce(sound, F.lit(False)), BAD_URL)
              .when(F.col("_bad_address").isNull(), UNRESOLVED)
              .when(F.col("_bad_address"), NOT_PUBLIC))
    return joined.select("destination_url", "host", reason.alias("reason"))


def screen_destinations(destinations: DataFrame, host_addresses: DataFrame | None = None) -> DataFrame:
    """Accept only public http(s) URLs whose host resolves to public addresses only (see ``judge_destinations``).

    Columns: destination_url, host, accepted.
    """
    return judge_destinations(destinations, host_addresses).select(
        "destination_url", "host", F.col("reason").isNull().alias("accepted"))


def rescreen_links(links: DataFrame, host_addresses: DataFrame, clicks: DataFrame, as_of) -> DataFrame:
    """Active links whose destination no longer passes, with the reason and their clicks of the last seven days.

    Each distinct destination is judged once; a missing one is a 'bad_url'.
    Columns: url_id, user_id, short_url, host, reason, clicks_7d.
    """
    end = to_epoch(as_of)
    active = links.filter(status_at(ts_lit(end)) == "ACTIVE").select(
        F.col("id").alias("url_id"), "user_id", "short_url",
        F.coalesce("destination_url", F.lit("")).alias("destination_url"))
    failed = judge_destinations(active.select("destination_url").distinct(), host_addresses).filter("reason IS NOT NULL")
    recent = (clicks.filter(F.col("timestamp") >= ts_lit(minute_lower_bound(end - 7 * 86400)))
              .groupBy("url_id").agg(F.count(F.lit(1)).alias("clicks_7d")))
    return active.join(failed, "destination_url").join(recent, "url_id", "left").select(
        "url_id", "user_id", "short_url", "host", "reason", F.coalesce("clicks_7d", F.lit(0)).cast("long").alias("clicks_7d"))


def disable_links(links: DataFrame, disabled: DataFrame) -> DataFrame:
    """The next ``links`` snapshot, with the links of ``disabled`` (``url_id``) disabled and all others unchanged."""
    named = disabled.select(F.col("url_id").alias("id"), F.lit(True).alias("_named")).distinct()
    return links.join(named, "id", "left").withColumn(
        "disabled", F.when(F.col("_named"), True).otherwise(F.col("disabled"))).select(*links.columns)


# ---------------------------------------------------------------- link requests


def validate_link_requests(requests: DataFrame, host_addresses: DataFrame) -> DataFrame:
    """Tag each request with the first rule it breaks (null when it passes).

    Order: blank destination (ERR-400002); custom code over 30 UTF-16 units,
    even if blank (ERR-400004); destination rejected by
    ``screen_destinations`` (ERR-400003); expiry not after the request time
    (ERR-400006); non-blank code with characters outside [A-Za-z0-9_-]
    (ERR-400005); reserved code (ERR-409001).
    Columns: request_id, error_code.
    """
    screened = screen_destinations(
        requests.select("destination_url").filter(F.col("destination_url").isNotNull()).distinct(),
        host_addresses).select("destination_url", F.col("accepted").alias("_dest_ok"))
    r = requests.join(screened, "destination_url", "left")
    code = F.col("custom_short_url")
    code_given = code.isNotNull() & ~text.is_blank(code)
    error = (F.when(text.null_or_blank(F.col("destination_url")), F.lit(ERR_DESTINATION_BLANK))
             .when(code.isNotNull() & (text.utf16_length(code) > text.MAX_CODE_LENGTH), F.lit(ERR_CODE_TOO_LONG))
             .when(~F.coalesce(F.col("_dest_ok"), F.lit(False)), F.lit(ERR_INVALID_URL))
             .when(F.col("expires_at").isNotNull() & (F.col("expires_at") <= F.col("requested_at")),
                   F.lit(ERR_EXPIRY_NOT_FUTURE))
             .when(code_given & text.has_bad_code_chars(code), F.lit(ERR_CODE_BAD_CHARS))
             .when(code_given & text.is_reserved_code(code), F.lit(ERR_CODE_TAKEN)))
    return r.select("request_id", error.alias("error_code"))


def claim_custom_codes(requests: DataFrame, links: DataFrame, validated: DataFrame) -> DataFrame:
    """Give each asked-for custom code to its first valid claimant.

    Candidates are requests that passed validation and ask for a non-blank
    code.  A code already in the catalog (deleted links included) is taken;
    otherwise the earliest candidate (requested_at, then request_id) wins and
    the others get ERR-409001.  Columns: request_id, short_url, error_code.
    """
    code = F.col("custom_short_url")
    candidates = (requests.join(validated.filter(F.col("error_code").isNull()).select("request_id"), "request_id")
                  .filter(code.isNotNull() & ~text.is_blank(code))
                  .select("request_id", "requested_at", code.alias("short_url")))
    winners = (candidates.groupBy("short_url")
               .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
               .select("short_url", F.col("_first.request_id").alias("_winner")))
    taken = links.select("short_url").distinct().withColumn("_taken", F.lit(True))
    out = candidates.join(winners, "short_url").join(taken, "short_url", "left")
    error = F.when(F.col("_taken").isNotNull() | (F.col("request_id") != F.col("_winner")), F.lit(ERR_CODE_TAKEN))
    return out.select("request_id", "short_url", error.alias("error_code"))


def create_links(requests: DataFrame, links: DataFrame, host_addresses: DataFrame, secret: int,
                 start_id: int | None = None):
    """Validate, claim and create links for a table of requests.

    Returns ``(outcomes, new_links)``.  ``outcomes`` has one row per request:
    request_id, error_code, url_id, short_url, user_id, destination_url,
    is_protected, created_date, expiry_date (nulls except request_id and
    error_code for rejected rows).  ``new_links`` are the created rows in the
    links schema, ready to append to the catalog.

    Accepted requests are numbered above the catalog's largest id.  Without a
    custom code the code is base 62 of ``id XOR secret``; a generated code that
    is empty, reserved, or equal to an existing or newly claimed code is
    rejected with ERR-409001 (its id stays unused).
    """
    validated = validate_link_requests(requests, host_addresses)
    claims = claim_custom_codes(requests, links, validated)
    first_error = (validated.join(claims.select("request_id", F.col("error_code").alias("_claim_error")),
                                  "request_id", "left")
                   .select("request_id", F.coalesce("error_code", "_claim_error").alias("_error")))
    base = max_id(links) if start_id is None else int(start_id)
    passing = requests.join(first_error.filter(F.col("_error").isNull()).select("request_id"), "request_id")
    numbered = number_rows(passing, ["request_id"], base, column="url_id")
    code = F.col("custom_short_url")
    custom = code.isNotNull() & ~text.is_blank(code)
    numbered = (numbered.withColumn("_xored", F.col("url_id").bitwiseXOR(F.lit(int(secret))))
                .withColumn("_custom", custom)
                .withColumn("short_url", F.when(custom, code).otherwise(text.base62("_xored"))))
    claimed = claims.filter(F.col("error_code").isNull()).select("short_url")
    known = links.select("short_url").unionByName(claimed).distinct().withColumn("_clash", F.lit(True))
    checked = numbered.join(known, "short_url", "left")
    gen_bad = ~F.col("_custom") & ((F.col("short_url") == "") | text.is_reserved_code(F.col("short_url"))
                                   | F.col("_clash").isNotNull())
    created = checked.withColumn("_gen_error", F.when(gen_bad, F.lit(ERR_CODE_TAKEN)))
    protected = F.col("password_hash").isNotNull() & ~text.is_blank(F.col("password_hash"))
    ok_rows = created.select(
        "request_id", F.col("_gen_error").alias("_gen_error"), "url_id", "short_url", "user_id",
        "destination_url", protected.alias("is_protected"), F.col("requested_at").alias("created_date"),
        F.col("expires_at").alias("expiry_date"), "password_hash")
    outcomes = (first_error.join(ok_rows, "request_id", "left")
                .withColumn("error_code", F.coalesce("_error", "_gen_error")))
    accepted = F.col("error_code").isNull()
    outcome_cols = ["url_id", "short_url", "user_id", "destination_url", "is_protected", "created_date",
                    "expiry_date"]
    result = outcomes.select("request_id", "error_code",
                             *[F.when(accepted, F.col(c)).alias(c) for c in outcome_cols])
    new_links = outcome_links(outcomes.filter(accepted))
    return result, new_links


def outcome_links(accepted: DataFrame) -> DataFrame:
    """Catalog rows (links schema) for accepted creation outcomes carrying ``password_hash``."""
    return accepted.select(
        F.col("url_id").alias("id"), "short_url", "destination_url", "user_id", "password_hash",
        "is_protected", F.lit(False).alias("disabled"), "created_date",
        F.lit(None).cast("timestamp").alias("updated_date"), F.lit(None).cast("string").alias("created_by"),
        F.lit(None).cast("string").alias("updated_by"), "expiry_date",
        F.lit(None).cast("timestamp").alias("deleted_date"))


# ---------------------------------------------------------------- deletes


def soft_delete_links(links: DataFrame, asks: DataFrame):
    """Apply delete asks in (asked_at, request_id) order as soft deletes.

    For each code, the first ask by the link's owner while the link is live
    deletes it at its ``asked_at``; earlier asks by others get ERR-403001,
    later asks get ERR-404001, as do asks for unknown or already deleted
    codes.  An ownerless link is never deleted (ERR-403001).
    Returns ``(outcomes, next_links)``; outcomes: request_id, url_id,
    error_code, deleted_date.
    """
    catalog = links.select(F.col("short_url"), F.col("id").alias("url_id"), F.col("user_id").alias("_owner"),
                           F.col("deleted_date").alias("_deleted"))
    joined = asks.join(catalog, "short_url", "left")
    live_owner_ask = (F.col("url_id").isNotNull() & F.col("_deleted").isNull() & F.col("_owner").isNotNull()
                      & (F.col("_owner") == F.col("user_id")))
    firsts = (joined.filter(live_owner_ask)
              .groupBy("url_id")
              .agg(F.min(F.struct("asked_at", "request_id")).alias("_first")))
    with_first = joined.join(firsts, "url_id", "left")
    order_key = F.struct("asked_at", "request_id")
    is_winner = F.col("_first").isNotNull() & (F.col("_first.request_id") == F.col("request_id"))
    after_winner = F.col("_first").isNotNull() & (order_key > F.col("_first"))
    error = (F.when(F.col("url_id").isNull() | F.col("_deleted").isNotNull(), F.lit(ERR_NOT_FOUND))
             .when(is_winner, F.lit(None))
             .when(after_winner, F.lit(ERR_NOT_FOUND))
             .otherwise(F.lit(ERR_NOT_OWNER)))
    outcomes = with_first.select("request_id", "url_id", error.alias("error_code"),
                                 F.when(is_winner, F.col("asked_at")).alias("deleted_date"))
    deletions = outcomes.filter(F.col("deleted_date").isNotNull()) \
        .select(F.col("url_id").alias("id"), F.col("deleted_date").alias("_new_deleted"))
    next_links = (links.join(deletions, "id", "left")
                  .withColumn("deleted_date", F.coalesce("deleted_date", "_new_deleted"))
                  .drop("_new_deleted")
                  .select(*links.columns))
    return outcomes, next_links


# ---------------------------------------------------------------- users


def register_users(identities: DataFrame, users: DataFrame, as_of=None):
    """Find or add a user for every external identity (column ``subject``).

    Soft-deleted users still count as found.  New identities are numbered
    above the largest user id and created at ``as_of``.  Returns
    ``(outcomes, new_users)`` with outcomes: subject, user_id, is_new; new
    users are rows of the users table with role USER.
    """
    subjects = identities.select("subject").filter(F.col("subject").isNotNull()).distinct()
    known = users.select("subject", F.col("id").alias("user_id"))
    found = subjects.join(known, "subject", "left")
    fresh = number_rows(found.filter(F.col("user_id").isNull()).select("subject"), ["subject"],
                        max_id(users), column="new_user_id")
    outcomes = (found.join(fresh, "subject", "left")
                .select("subject", F.coalesce("user_id", "new_user_id").alias("user_id"),
                        F.col("user_id").isNull().alias("is_new")))
    created = F.lit(None).cast("timestamp") if as_of is None else ts_lit(to_epoch(as_of))
    new_users = fresh.select(F.col("new_user_id").alias("id"), "subject", F.lit("USER").alias("role"),
                             created.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"),
                             F.lit(None).cast("timestamp").alias("deleted_date"))
    return outcomes, new_users


def link_audit_identities(links: DataFrame) -> DataFrame:
    """Distinct non-null subjects named in the link audit columns (created_by, updated_by)."""
    return (links.select(F.col("created_by").alias("subject"))
            .unionByName(links.select(F.col("updated_by").alias("subject")))
            .filter(F.col("subject").isNotNull())
            .distinct())


def merge_users(users: DataFrame, incoming: DataFrame, as_of=None) -> DataFrame:
    """Upsert ``incoming`` (subject, role) into ``users``; repeatable.

    A subject in both keeps its id and dates and takes the incoming role; a
    subject only in ``users`` is unchanged; a new subject gets a fresh id above
    the current maximum.  Running the merge again with the same input changes
    nothing.  Columns: the users columns.
    """
    inc = incoming.select("subject", F.col("role").alias("_in_role")).dropDuplicates(["subject"])
    merged = users.join(inc, "subject", "full")
    existing = merged.filter(F.col("id").isNotNull()).withColumn("role", F.coalesce("_in_role", "role"))
    new_rows = number_rows(merged.filter(F.col("id").isNull()).select("subject", "_in_role"), ["subject"],
                           max_id(users), column="_new_id")
    created = F.lit(None).cast("timestamp") if as_of is None else ts_lit(to_epoch(as_of))
    new_users = new_rows.select(F.col("_new_id").alias("id"), "subject", F.col("_in_role").alias("role"),
                                created.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"),
                                F.lit(None).cast("timestamp").alias("deleted_date"))
    return existing.select(*users.columns).unionByName(new_users.select(*users.columns))


def merge_links(current: DataFrame, incoming: DataFrame, key: str = "short_url") -> DataFrame:
    """Repeatable load of links: rows whose ``key`` already exists stay as they are, new ones are added.

    Incoming rows repeating a key among themselves keep the one with the
    smallest id.  Loading the same input twice gives the same table.
    """
    fresh = incoming.join(current.select(key), key, "left_anti")
    firsts = fresh.groupBy(key).agg(F.min("id").alias("_first"))
    fresh = fresh.join(firsts, key).filter(F.col("id") == F.col("_first")).drop("_first")
    return current.unionByName(fresh.select(*current.columns))


def detach_orphan_links(links: DataFrame, users: DataFrame):
    """Clear the owner of links whose user row no longer exists.

    Soft-deleted users still exist.  Returns ``(outcomes, next_links)`` with
    outcomes: id, user_id, detached.
    """
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("_exists", F.lit(True))
    joined = links.join(known, "user_id", "left")
    detached = F.col("user_id").isNotNull() & F.col("_exists").isNull()
    fixed = joined.withColumn("detached", detached) \
        .withColumn("user_id", F.when(detached, F.lit(None).cast("long")).otherwise(F.col("user_id")))
    outcomes = fixed.select("id", "user_id", "detached")
    next_links = fixed.select(*links.columns)
    return outcomes, next_links


# ---------------------------------------------------------------- catalog checks

CATALOG_RULES = (
    "code_blank", "code_too_long", "code_bad_chars", "code_reserved", "code_duplicate",
    "destination_blank", "protected_mismatch", "expiry_before_created", "deleted_before_created",
    "owner_missing",
)


def validate_catalog(links: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (link id, broken rule); valid links give no rows.  Columns: id, rule."""
    code = F.col("short_url")
    dup = links.groupBy("short_url").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1) \
        .select("short_url", F.lit(True).alias("_dup"))
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("_user_exists", F.lit(True))
    j = links.join(dup, "short_url", "left").join(known, "user_id", "left")
    has_password = F.col("password_hash").isNotNull() & ~text.is_blank(F.col("password_hash"))
    checks = {
        "code_blank": text.is_blank(code),
        "code_too_long": text.utf16_length(code) > text.MAX_CODE_LENGTH,
        "code_bad_chars": ~text.is_blank(code) & text.has_bad_code_chars(code),
        "code_reserved": text.is_reserved_code(code),
        "code_duplicate": F.col("_dup").isNotNull(),
        "destination_blank": text.null_or_blank(F.col("destination_url")),
        "protected_mismatch": F.col("is_protected") != has_password,
        "expiry_before_created": F.col("expiry_date") < F.col("created_date"),
        "deleted_before_created": F.col("deleted_date") < F.col("created_date"),
        "owner_missing": F.col("user_id").isNotNull() & F.col("_user_exists").isNull(),
    }
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (j.select("id", F.explode(F.array_compact(broken)).alias("rule")))
