"""Reading the catalog and click tables, and writing day-partitioned tables.

Every table is a folder of Parquet files.  Writers partition click-shaped
tables by UTC ``day`` so that time-bounded readers prune whole folders and so
that retention, compaction and repair can replace one day at a time.

Storage locations for intermediate and streaming state come from the
cluster's ``spark.checkpoint.dir`` (a shared folder); a local session without
that setting gets a private temporary folder, a cluster session is refused.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.sources import schemas
from linkpulse.sources.commits import Change, ReplacedMeanwhile, State, children, commit, hadoop_fs, read_state

T = TypeVar("T")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema (no inference).

    Of a table in which days have been replaced, only the current rows are read.
    """
    schema, path = schemas.TABLES[name], table_path(data_dir, name)
    if name_is_logged(spark, path):
        return read_batches(spark, path, day_col="*").select(*schema.names)
    return spark.read.schema(schema).parquet(path)


def name_is_logged(spark: SparkSession, path: str) -> bool:
    """Whether the log beside a table says anything about it."""
    root, name = posixpath.split(path.rstrip("/"))
    return name in read_state(spark, root).added


# Table and column names of the operational database, where they differ from the catalog's.
DATABASE_TABLES = {"links": "urls", "users": "users"}
DATABASE_COLUMNS = {"password_hash": "password", "subject": "clerk_user_id"}


def from_database(raw: DataFrame, name: str) -> DataFrame:
    """Rows of a database table as the catalog table ``name``, with its declared columns and types."""
    return raw.select(*[F.col(DATABASE_COLUMNS.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                        for f in schemas.TABLES[name].fields])


def read_catalog_jdbc(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                      partition_column: str = "id", lower: int = 0, upper: int | None = None,
                      partitions: int = 64) -> DataFrame:
    """Read ``users`` or ``links`` from the operational database over JDBC, in parallel.

    The table is split into ``partitions`` range queries on ``partition_column``
    (``lower``..``upper``, the id range; ``upper`` is looked up when not
    given), and the result is mapped by ``from_database``.  Needs the
    database's JDBC driver on the classpath.
    """
    props = dict(properties or {})
    table = DATABASE_TABLES[name]
    if upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT max({partition_column}) AS hi FROM {table}) b",
                                 properties=props).first()
        upper = int(bounds[0] or 0) + 1
    raw = spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower), upperBound=int(upper),
                          numPartitions=int(partitions), properties=props)
    return from_database(raw, name)


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet folder written by these jobs, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, taken from ``spark.checkpoint.dir``.

    On a local session without the setting a private temporary folder is made
    and registered; on a cluster the setting is required, because a
    machine-local folder would be invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="linkpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return posixpath.join(shared_root(spark), "linkpulse", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def utc_day(ts_col) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts_col) / 86400).cast("int"))


def write_by_day(df: DataFrame, path: str, day_col: str = "day", sort_cols=(), mode: str = "append",
                 extra_partitions=(), rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``day_col`` (plus ``extra_partitions``).

    Rows are rebalanced on the partition columns before writing: adaptive
    execution splits a heavy day over several tasks and merges light ones, so
    one day holding a third of the data is not written by one task, and no
    sampling pass re-evaluates the input.  Each file is sorted by
    ``sort_cols``, which keeps Parquet min/max statistics tight for later
    filters on link and time.  Without ``rebalance``, for rows that lie by day
    already, they are sorted where they are.
    """
    parts = [day_col, *extra_partitions]
    if sort_cols:
        df = (df.hint("rebalance", *parts) if rebalance else df).sortWithinPartitions(*parts, *sort_cols)
    writer = df.write.mode(mode).partitionBy(*parts)
    if mode == "overwrite":
        # Only the partitions present in df are replaced; other days stay as they are.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


# Batches written by a replacement; readers see them once the replacement is recorded.
REPLACEMENT = "replacement-"
# Batches that this process has written, by table path: all it may remove again.
_made: set[tuple[str, str]] = set()


def _place(table: str) -> tuple[str, str]:
    """The folder whose log covers a table, and the table's name there."""
    return posixpath.split(table.rstrip("/"))


def stored_batches(spark: SparkSession, table: str, day_col: str = "day", batch_col: str = "batch_id",
                   days=None, state: State | None = None) -> dict[tuple[str, str], str]:
    """Folders of the batches that readers see, by (day, batch), from a listing.

    A table of this kind has a folder for each day and writer batch.  Batches
    that a recorded replacement covers, and those of a replacement that was
    never recorded, are left out.  With ``days``, only their folders are listed.
    ``state`` is the log to go by, for a job that reads several tables as they
    were at one moment.  The column name ``*`` stands for any.
    """
    root, name = _place(table)
    state = state or read_state(spark, root)
    gone, recorded = state.replaced.get(name, {}), state.added.get(name, set())
    wanted = "*" if days is None else "{%s}" % ",".join(sorted(str(day) for day in days))
    found = {}
    for folder in [] if wanted == "{}" else children(spark, f"{table}/{day_col}={wanted}/{batch_col}=*"):
        day, batch = (part.partition("=")[2] for part in folder.rsplit("/", 2)[1:])
        if (day, batch) not in gone and (not batch.startswith(REPLACEMENT) or batch in recorded):
            found[day, batch] = folder
    return found


def read_batches(spark: SparkSession, table: str, batches: dict[tuple[str, str], str] | None = None,
                 **columns: str) -> DataFrame:
    """Rows of the given batches (by default of all that readers see); other folders are not opened."""
    folders = list((stored_batches(spark, table, **columns) if batches is None else batches).values())
    if not folders:
        return spark.read.parquet(table).limit(0)
    return spark.read.option("basePath", table).parquet(*folders)


def stage_batch(df: DataFrame, table: str, replaced=(), day_col: str = "day", batch_col: str = "batch_id",
                sort_cols=(), batch: str | None = None, rebalance: bool = True) -> Change:
    """Write the rows of ``df`` beside a table's current ones, unseen until the returned change is committed.

    ``replaced`` are the (day, batch) pairs whose place they take.  ``batch``
    names the new rows, for a job that must not add them twice.  See
    ``write_by_day`` for ``rebalance``.
    """
    batch = f"{REPLACEMENT}{batch or uuid.uuid4().hex}"
    write_by_day(df.withColumn(batch_col, F.lit(batch)), table, day_col=day_col, sort_cols=sort_cols,
                 mode="overwrite", extra_partitions=(batch_col,), rebalance=rebalance)
    _made.add((table.rstrip("/"), batch))
    return Change(_place(table)[1], batch, list(replaced))


def stage_split(spark: SparkSession, df: DataFrame, table: str, flag: str, day_col: str = "day",
                batch_col: str = "batch_id", sort_cols=()) -> tuple[str, str, dict[tuple[str, str], str]]:
    """Write the rows of ``df`` beside a table's current ones, in one batch where ``flag`` is true and one where not.

    The batch of a row tells its flag, which is not stored.  Returns the names
    of both batches and their folders by (day, batch), unseen until committed.
    """
    batches = tuple(f"{REPLACEMENT}{uuid.uuid4().hex}" for _ in range(2))
    named = df.withColumn(batch_col, F.when(F.col(flag), batches[0]).otherwise(batches[1])).drop(flag)
    write_by_day(named, table, day_col=day_col, sort_cols=sort_cols, mode="overwrite", extra_partitions=(batch_col,))
    _made.update((table.rstrip("/"), batch) for batch in batches)
    folders = {}
    for folder in children(spark, f"{table}/{day_col}=*/{batch_col}={{{','.join(batches)}}}"):
        day, batch = (part.partition("=")[2] for part in folder.rsplit("/", 2)[1:])
        folders[day, batch] = folder
    return *batches, folders


def discard_staged(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that ``stage_split`` has just written and that no change will name."""
    for folder in folders:
        fs, path = hadoop_fs(spark, folder)
        fs.delete(path, True)


def commit_staged(spark: SparkSession, root: str, changes: list[Change]) -> None:
    """Record staged changes to the tables in ``root`` at once; if they are out of date, delete what was staged."""
    try:
        commit(spark, root, changes)
    except ReplacedMeanwhile:
        for change in changes:
            for folder in children(spark, f"{root}/{change.table}/*=*/*={change.added}"):
                fs, path = hadoop_fs(spark, folder)
                fs.delete(path, True)
        raise


def replace_batches(spark: SparkSession, df: DataFrame, table: str, replaced, **options) -> None:
    """Put the rows of ``df`` in place of the ``replaced`` (day, batch) pairs, all at once.

    A crash leaves the old state, batches that arrive meanwhile stay, and a day
    for which ``df`` has no rows ends up empty.  Raises ``ReplacedMeanwhile``
    if another job was faster.  See ``stage_batch`` for the options.
    """
    commit_staged(spark, _place(table)[0], [stage_batch(df, table, replaced, **options)])


def is_added(spark: SparkSession, table: str, batch: str) -> bool:
    """Whether the batch that ``add_batch`` names so is part of the table, or was before it was replaced."""
    root, name = _place(table)
    return f"{REPLACEMENT}{batch}" in read_state(spark, root).added.get(name, ())


def add_batch(spark: SparkSession, df: DataFrame, table: str, batch: str, **options) -> None:
    """Add rows under a name of their own, once: repeating a finished call changes nothing."""
    if not is_added(spark, table, batch):
        replace_batches(spark, df, table, [], batch=batch, **options)


def from_current(job: Callable[[], T], attempts: int = 5) -> T:
    """Run a job that reads and replaces batches, again from the start if others have replaced them meanwhile."""
    for _ in range(attempts - 1):
        try:
            return job()
        except ReplacedMeanwhile:
            continue
    return job()


def remove_replaced(spark: SparkSession, table: str, grace_seconds: float, day_col: str = "day",
                    batch_col: str = "batch_id") -> list[str]:
    """Delete folders of replaced batches from disk, and return those that are left for others to delete.

    Only batches that this process wrote are deleted.  A reader keeps the
    folders that it has listed, so ``grace_seconds`` must be longer than the
    longest query: younger replacements are neither deleted nor returned.
    """
    root, name = _place(table)
    left = []
    for (day, batch), at in read_state(spark, root).replaced.get(name, {}).items():
        fs, folder = hadoop_fs(spark, f"{table}/{day_col}={day}/{batch_col}={batch}")
        if at + grace_seconds > time.time() or not fs.exists(folder):
            continue
        if (table.rstrip("/"), batch) in _made:
            fs.delete(folder, True)
        else:
            left.append(folder.toString())
    return left
