"""Erasure of deleted users from a store of users, links and clicks.

The store is a folder with the tables ``users``, ``links``, ``click_events``
and ``logged_clicks``, each kept in day and batch folders.  All tables change in
one recorded step, so a run that fails leaves them as they were, and running it
again completes the erasure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.sources.commits import read_state
from linkpulse.sources.tables import (
    add_batch,
    commit_staged,
    from_current,
    new_run_dir,
    read_batches,
    read_table,
    remove_replaced,
    stage_batch,
    stored_batches,
    table_path,
    utc_day,
)

CATALOG_TABLES = ("users", "links")
CLICK_TABLES = ("click_events", "logged_clicks")
# Day folder of tables that are not split by day.
EVERY_DAY = "all"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def store_tables(spark: SparkSession, data_dir: str, store: str) -> None:
    """Copy the tables that name users into a store; tables that are there already are left alone."""
    for name in CATALOG_TABLES + CLICK_TABLES:
        day = utc_day(F.col("timestamp")) if name in CLICK_TABLES else F.lit(EVERY_DAY)
        add_batch(spark, read_table(spark, data_dir, name).withColumn("day", day), table_path(store, name), "import",
                  sort_cols=("url_id", "timestamp") if name in CLICK_TABLES else ("id",))


def forget_in_links(links: DataFrame, erased: DataFrame) -> DataFrame:
    """Links whose owner and audit columns no longer name an ``erased`` user (``user_id``, ``subject``)."""
    for column, named in (("user_id", "user_id"), ("created_by", "subject"), ("updated_by", "subject")):
        gone = erased.select(F.col(named).alias("_gone")).distinct()
        links = links.join(gone, F.col(column) == F.col("_gone"), "left").withColumn(
            column, F.when(F.col("_gone").isNull(), F.col(column))).drop("_gone")
    return links


def forget_in_clicks(clicks: DataFrame, erased: DataFrame) -> DataFrame:
    """Clicks with owner 0 in place of an ``erased`` user."""
    gone = erased.select(F.col("user_id").alias("_gone")).distinct()
    return clicks.join(gone, F.col("user_id") == F.col("_gone"), "left").withColumn(
        "user_id", F.when(F.col("_gone").isNull(), F.col("user_id")).otherwise(F.lit(0))).drop("_gone")


def erasure_report(erased: DataFrame, links: DataFrame, clicks_by_user: DataFrame) -> DataFrame:
    """How many links and clicks name each ``erased`` user: user_id, links, audit_links, clicks.

    ``clicks_by_user`` has any number of rows (``user_id``, ``clicks``) per user.
    A link that names a user in both audit columns counts once.
    """
    owned = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))
    audited = (links.select(F.explode(F.array_distinct(F.array("created_by", "updated_by"))).alias("subject"))
               .groupBy("subject").agg(F.count(F.lit(1)).alias("audit_links")))
    clicks = clicks_by_user.groupBy("user_id").agg(F.sum("clicks").alias("clicks"))
    counted = erased.join(owned, "user_id", "left").join(audited, "subject", "left").join(clicks, "user_id", "left")
    return counted.select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                       for c in ("links", "audit_links", "clicks")])


def erase_deleted_users(spark: SparkSession, store: str, grace_seconds: float = 0.0) -> tuple[DataFrame, list[str]]:
    """Remove every user with a deletion date, and all mentions of them, from a store.

    Links and clicks stay, without their owner, so no total changes.  Only click
    days that name an erased user are rewritten.  Old files are then deleted
    (see ``remove_replaced``).  Returns what was found for each user, and the
    folders that still name erased users but were written by other processes:
    deleting them completes the erasure.  Running it again finds nobody.

    Jobs that write clicks with owners should have seen the deletion first: what
    they add during the run is not looked at.
    """
    paths = {name: table_path(store, name) for name in CATALOG_TABLES + CLICK_TABLES}
    report_path = f"{new_run_dir(spark, 'erase_users')}/report"

    def erase() -> None:
        state = read_state(spark, store)
        batches = {name: stored_batches(spark, path, state=state) for name, path in paths.items()}
        rows = {name: read_batches(spark, path, batches[name]) for name, path in paths.items()}
        erased = (rows["users"].filter(F.col("deleted_date").isNotNull())
                  .select(F.col("id").alias("user_id"), "subject").dropDuplicates(["user_id"]))
        named = {name: rows[name].groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("clicks"))
                 .join(erased.select("user_id"), "user_id") for name in CLICK_TABLES}
        report = erasure_report(erased, rows["links"], named["click_events"].select("user_id", "clicks").unionAll(
            named["logged_clicks"].select("user_id", "clicks")))
        report.write.mode("overwrite").parquet(report_path)
        if erased.isEmpty():
            return
        changes = [stage_batch(rows["users"].filter(F.col("deleted_date").isNull()), paths["users"], batches["users"],
                               sort_cols=("id",)),
                   stage_batch(forget_in_links(rows["links"], erased), paths["links"], batches["links"],
                               sort_cols=("id",))]
        for name in CLICK_TABLES:
            # One row per day at most.
            days = {NO_DAY if row["day"] is None else str(row["day"])
                    for row in named[name].select("day").distinct().collect()}
            touched = {key: folder for key, folder in batches[name].items() if key[0] in days}
            if touched:
                clicks = forget_in_clicks(read_batches(spark, paths[name], touched), erased)
                changes.append(stage_batch(clicks, paths[name], touched, sort_cols=("url_id", "timestamp")))
        commit_staged(spark, store, changes)

    from_current(erase)
    left = [folder for path in paths.values() for folder in remove_replaced(spark, path, grace_seconds)]
    return spark.read.parquet(report_path), left


def erase_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the catalog and click tables without the users that were deleted, and report what named them."""
    store = out_dir or new_run_dir(spark, "erase_users")
    store_tables(spark, data_dir, store)
    return erase_deleted_users(spark, store)[0]
