"""Assigning clicks to report periods and buckets, and building bucket spines.

A click belongs to period p when its minute is at or after ``as_of - lookback``
(there is no upper bound unless ``until`` is given).  One pass over the clicks
emits one row per period the click belongs to, so all five periods cost a
single scan and a single aggregation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import (
    PERIOD_NAMES,
    minute_lower_bound,
    minute_of,
    period_bounds,
    resolve_periods,
    to_epoch,
    ts_lit,
)


def click_measures(clicks: DataFrame) -> DataFrame:
    """Give raw clicks or rollup rows a common shape: ``minute``, ``clicks``, ``latency_sum_ms``.

    Raw clicks (with ``timestamp``) count one each; rollup rows (with
    ``minute``) carry their partial counts.  Other columns pass through.
    """
    cols = set(clicks.columns)
    if "minute" in cols and "clicks" in cols:
        out = clicks
        if "latency_sum_ms" not in cols:
            out = out.withColumn("latency_sum_ms", F.lit(None).cast("long"))
        return out
    if "timestamp" not in cols:
        raise ValueError("clicks need a 'timestamp' column, or 'minute' and 'clicks' for rollup rows")
    latency = F.col("response_latency_ms") if "response_latency_ms" in cols else F.lit(None).cast("long")
    return (clicks
            .withColumn("minute", minute_of(F.col("timestamp")))
            .withColumn("clicks", F.lit(1).cast("long"))
            .withColumn("latency_sum_ms", latency.cast("long")))


def _period_specs(periods, as_of_s):
    specs = []
    for p in resolve_periods(periods):
        start, first, last = period_bounds(p, as_of_s)
        specs.append((p, start, first, last))
    return specs


def restrict_to_periods(clicks: DataFrame, as_of, periods=PERIOD_NAMES, until=None) -> DataFrame:
    """Keep only clicks that fall in at least one of ``periods``.

    The bound is stated on the raw column (``timestamp`` or ``minute``) so the
    Parquet scan skips row groups outside the window, and on the ``day``
    partition column when there is one, so whole day folders are skipped.
    """
    as_of_s = to_epoch(as_of)
    earliest = min(start for _, start, _, _ in _period_specs(periods, as_of_s))
    cols = set(clicks.columns)
    if "day" in cols:
        # Stored tables are partitioned by UTC day: skip whole day folders before the window.
        first_day = dt.datetime.fromtimestamp(math.floor(earliest), dt.timezone.utc).date()
        clicks = clicks.filter(F.col("day") >= F.lit(first_day))
    if "timestamp" in cols:
        out = clicks.filter(F.col("timestamp") >= ts_lit(minute_lower_bound(earliest)))
        if until is not None:
            out = out.filter(F.col("timestamp") <= ts_lit(to_epoch(until)))
        return out
    if until is not None:
        raise ValueError("an upper time bound needs raw clicks with a 'timestamp' column")
    return clicks.filter(F.col("minute") >= ts_lit(minute_lower_bound(earliest)))


def assign_periods(clicks: DataFrame, as_of, periods=PERIOD_NAMES, until=None) -> DataFrame:
    """Emit one row per (click row, period it belongs to) with ``period`` and ``bucket`` columns.

    Input is raw clicks or rollup rows; output has ``minute``, ``clicks``,
    ``latency_sum_ms`` plus the input columns, ``period`` and ``bucket``.
    """
    as_of_s = to_epoch(as_of)
    specs = _period_specs(periods, as_of_s)
    rows = restrict_to_periods(clicks, as_of, periods, until)
    rows = click_measures(rows)
    spec_array = F.array(*[
        F.struct(F.lit(p.name).alias("period"), F.lit(float(start)).alias("start"),
                 F.lit(p.step_s).cast("long").alias("step"))
        for p, start, _, _ in specs
    ])
    minute_s = F.unix_seconds(F.col("minute"))
    rows = rows.withColumn(
        "_p", F.explode(F.filter(spec_array, lambda s: minute_s >= s["start"])))
    step = F.col("_p.step")
    return (rows
            .withColumn("period", F.col("_p.period"))
            .withColumn("bucket", F.timestamp_seconds(F.floor(minute_s / step) * step))
            .drop("_p"))


def bucket_spine(keys: DataFrame, as_of, periods=PERIOD_NAMES) -> DataFrame:
    """Every (key row, period, bucket) for the period's buckets ending at ``as_of``.

    Built with a generator per key row, not a join, so it scales with the
    number of keys and needs no shuffle of its own.
    """
    as_of_s = to_epoch(as_of)
    spec_array = F.array(*[
        F.struct(F.lit(p.name).alias("period"), F.lit(int(first)).cast("long").alias("first"),
                 F.lit(int(last)).cast("long").alias("last"), F.lit(p.step_s).cast("long").alias("step"))
        for p, _, first, last in _period_specs(periods, as_of_s)
    ])
    return (keys
            .withColumn("_p", F.explode(spec_array))
            .withColumn("period", F.col("_p.period"))
            .withColumn("_b", F.explode(F.sequence(F.col("_p.first"), F.col("_p.last"), F.col("_p.step"))))
            .withColumn("bucket", F.timestamp_seconds(F.col("_b")))
            .drop("_p", "_b"))


def period_spans(keys: DataFrame, as_of, periods=PERIOD_NAMES) -> DataFrame:
    """Every (key row, period) with ``_span``: first and last bucket and step of the period, in seconds."""
    return (keys.withColumn("_p", F.explode(F.array(*[
        F.struct(F.lit(p.name).alias("period"), F.struct(*[
            F.lit(int(value)).cast("long").alias(name)
            for name, value in (("first", first), ("last", last), ("step", p.step_s))]).alias("span"))
        for p, _, first, last in _period_specs(periods, to_epoch(as_of))])))
        .select(*keys.columns, F.col("_p.period").alias("period"), F.col("_p.span").alias("_span")))


def bucket_labels(periods=PERIOD_NAMES) -> Column:
    """A column expression mapping ``period`` to its bucket label."""
    expr = None
    for p in resolve_periods(periods):
        cond = F.col("period") == F.lit(p.name)
        expr = F.when(cond, F.lit(p.bucket_label)) if expr is None else expr.when(cond, F.lit(p.bucket_label))
    return expr


def own_period_spine(rows: DataFrame, as_of, periods=PERIOD_NAMES) -> DataFrame:
    """Every bucket of each row's own ``period`` (rows already carry a period column)."""
    as_of_s = to_epoch(as_of)
    specs = _period_specs(periods, as_of_s)
    spec_map = F.create_map(*[x for p, _, first, last in specs for x in (
        F.lit(p.name),
        F.struct(F.lit(int(first)).cast("long").alias("first"), F.lit(int(last)).cast("long").alias("last"),
                 F.lit(p.step_s).cast("long").alias("step")))])
    spec = F.element_at(spec_map, F.col("period"))
    return (rows.withColumn("_p", spec)
            .withColumn("_b", F.explode(F.sequence(F.col("_p.first"), F.col("_p.last"), F.col("_p.step"))))
            .withColumn("bucket", F.timestamp_seconds(F.col("_b")))
            .drop("_p", "_b"))



def link_period_columns(clicks: DataFrame, as_of, periods=PERIOD_NAMES) -> DataFrame:
    """In-period clicks per link, one column per period (named after the period).

    Aggregates by ``url_id`` alone with one conditional sum per period, so the
    result is hash-partitioned by ``url_id`` and a following join on the link
    id reuses that partitioning instead of shuffling these rows again.
    Unpivot with ``unpivot_periods`` after the join.
    """
    as_of_s = to_epoch(as_of)
    specs = _period_specs(periods, as_of_s)
    rows = click_measures(restrict_to_periods(clicks, as_of, periods))
    minute_s = F.unix_seconds(F.col("minute"))
    sums = [F.sum(F.when(minute_s >= F.lit(float(start)), F.col("clicks"))).cast("long").alias(p.name)
            for p, start, _, _ in specs]
    return rows.groupBy("url_id").agg(*sums)


def unpivot_periods(wide: DataFrame, ids, periods=PERIOD_NAMES, value: str = "clicks") -> DataFrame:
    """Turn one column per period into (period, value) rows, dropping periods without clicks."""
    names = [p.name for p in resolve_periods(periods)]
    return (wide.unpivot(list(ids), names, "period", value)
            .filter(F.col(value).isNotNull() & (F.col(value) > 0)))
