"""Link imports that may run at the same time, with ids from one lasting sequence."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions import text
from linkpulse.operators import catalog as C
from linkpulse.plans.params import CODE_SECRET
from linkpulse.sources.commits import reserve_ids
from linkpulse.sources.tables import add_batch, is_added, new_run_dir, path_exists, read_batches, read_table, utc_day

# Imports that one session runs side by side.
AT_ONCE = 8


def stored_copy(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a run folder and read back, so that every later step sees the same rows."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def judge_requests(requests: DataFrame, links: DataFrame, host_addresses: DataFrame) -> DataFrame:
    """First error of every request over all imports: request_id, error_code (null if accepted)."""
    validated = C.validate_link_requests(requests, host_addresses)
    claims = C.claim_custom_codes(requests, links, validated)
    return (validated.join(claims.select("request_id", F.col("error_code").alias("_claim")), "request_id", "left")
            .select("request_id", F.coalesce("error_code", "_claim").alias("error_code")))


def number_links(spark: SparkSession, accepted: DataFrame, sequence: str, above: int, codes: DataFrame,
                 secret: int) -> DataFrame:
    """Ids and codes for accepted requests: request_id, url_id, short_url.

    ``codes`` (``short_url``) must not be made again.  A request whose id would
    give such a code, a reserved one or none gets an id of the next reservation.
    The codes are looked through for the made ones, of which few are taken, so
    that the whole list is never sent to every import.
    """
    done, waiting = [], accepted.select("request_id", "custom_short_url")
    while count := waiting.count():
        first = reserve_ids(spark, sequence, count, above)
        made = stored_copy(C.number_rows(waiting, ["request_id"], first - 1, column="url_id")
                           .withColumn("_mixed", F.col("url_id").bitwiseXOR(F.lit(int(secret))))
                           .withColumn("short_url", text.base62("_mixed")), "numbered_links")
        taken = stored_copy(codes.join(made.select("short_url"), "short_url", "left_semi"), "taken_codes")
        unusable = F.col("_taken").isNotNull() | (F.col("short_url") == "") | text.is_reserved_code(F.col("short_url"))
        made = (made.join(taken.withColumn("_taken", F.lit(True)), "short_url", "left")
                .withColumn("_again", unusable))
        done.append(made.filter(~F.col("_again")))
        waiting = made.filter("_again").select("request_id", "custom_short_url")
    custom = F.col("custom_short_url")
    numbered = done[0] if done else accepted.withColumn("url_id", F.lit(0).cast("long")).withColumn(
        "short_url", custom).limit(0)
    for more in done[1:]:
        numbered = numbered.unionByName(more)
    own = custom.isNotNull() & ~text.is_blank(custom)
    return numbered.select("request_id", "url_id", F.when(own, custom).otherwise(F.col("short_url")).alias("short_url"))


def import_links(spark: SparkSession, store: str, name: str, accepted: DataFrame, above: int, codes: DataFrame,
                 secret: int = CODE_SECRET) -> None:
    """Create the links of one import in ``<store>/created``; an import that is finished is not run again."""
    table = f"{store}/created"
    if not is_added(spark, table, name):
        numbered = number_links(spark, accepted, f"{store}/link_ids", above, codes, secret)
        add_batch(spark, numbered.withColumn("day", F.lit(name)), table, name)


def import_link_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the link requests of every day, several days at a time, and write the next links snapshot.

    Each day is an import of its own.  Custom codes go to their first valid
    claimant over all days.  Ids come from a sequence in the output folder that
    starts above the largest link id; repeating the job there creates nothing.
    """
    store = out_dir or new_run_dir(spark, "import_link_batches")
    requests = read_table(spark, data_dir, "link_requests").withColumn("import_day", utc_day(F.col("requested_at")))
    links = read_table(spark, data_dir, "links")
    judged = stored_copy(judge_requests(requests, links, read_table(spark, data_dir, "host_addresses"))
                         .join(requests.select("request_id", "import_day", "custom_short_url"), "request_id"), "judged_requests")
    codes = stored_copy(links.select("short_url").union(
        requests.select("custom_short_url").filter(F.col("custom_short_url").isNotNull())).distinct(), "known_codes")
    above = C.max_id(links)
    # One row per day.
    days = [row["import_day"] for row in judged.select("import_day").distinct().collect()]
    with ThreadPoolExecutor(AT_ONCE) as imports:
        list(imports.map(lambda day: import_links(
            spark, store, str(day), judged.filter((F.col("import_day") == day) & F.col("error_code").isNull()), above, codes),
            days))
    created = read_batches(spark, f"{store}/created").select("request_id", "url_id", "short_url") if days else \
        spark.createDataFrame([], "request_id long, url_id long, short_url string")
    if not path_exists(spark, f"{store}/links/_SUCCESS"):
        password = F.col("password_hash")
        new = C.outcome_links(created.join(requests, "request_id").select(
            "url_id", "short_url", "destination_url", "user_id", "password_hash",
            (password.isNotNull() & ~text.is_blank(password)).alias("is_protected"),
            F.col("requested_at").alias("created_date"), F.col("expires_at").alias("expiry_date")))
        links.unionByName(new.select(*links.columns)).write.mode("overwrite").parquet(f"{store}/links")
    return judged.join(created, "request_id", "left").select("request_id", "import_day", "error_code", "url_id", "short_url")
