"""Breakdowns of clicks by device, country, browser or referring host, with shares.

All requested dimensions are computed in one pass: every click row is
expanded to (period, dimension, label) rows and partially aggregated per link
before the join to link owners, so a hot link never moves raw rows through a
shuffle.  Totals are aggregated separately and joined back (no window over an
owner-sized partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.time import PERIOD_NAMES
from linkpulse.operators.periods import assign_periods, link_period_columns, unpivot_periods
from linkpulse.operators.series import live_links

# Report dimension name -> stored click column it breaks down by.
DIMENSIONS = {
    "device": "device_type",
    "country": "country_code",
    "browser": "browser",
    "source": "referrer",
}


def share_percentage(clicks: str = "clicks", total: str = "total_clicks") -> Column:
    """Share of column ``clicks`` in column ``total`` in percent, rounded half up to one decimal.

    Computed exactly with integer division as (2000 * clicks + total) div (2 * total) / 10,
    which equals floor(1000 * clicks / total + 0.5) / 10 without floating-point error
    (23 of 80 gives 28.8; 1 of 16 gives 6.3).
    """
    return F.expr(f"CAST((2000 * `{clicks}` + `{total}`) div (2 * `{total}`) AS DOUBLE) / 10")


def share_of_total(counts: DataFrame, keys) -> DataFrame:
    """Add ``total_clicks`` over ``keys`` and the rounded ``percentage`` to label counts.

    Rows with zero clicks are dropped, so a zero total gives no rows.
    """
    keys = list(keys)
    counts = counts.filter(F.col("clicks") > 0)
    totals = counts.groupBy(*keys).agg(F.sum("clicks").cast("long").alias("total_clicks"))
    return counts.join(totals, keys).withColumn("percentage", share_percentage())


def _dimension_rows(rows: DataFrame, dimensions) -> DataFrame:
    dims = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(DIMENSIONS[name]).cast("string").alias("label"))
        for name in dimensions
    ])
    return (rows.withColumn("_d", F.explode(dims))
            .withColumn("dimension", F.col("_d.dimension"))
            .withColumn("label", F.col("_d.label"))
            .drop("_d"))


def _check_dimensions(dimensions):
    dims = [dimensions] if isinstance(dimensions, str) else list(dimensions)
    for d in dims:
        if d not in DIMENSIONS:
            raise ValueError(f"unknown dimension {d!r}; expected one of {', '.join(DIMENSIONS)}")
    return dims


def link_label_counts(clicks: DataFrame, as_of, periods=PERIOD_NAMES, dimensions=tuple(DIMENSIONS)) -> DataFrame:
    """In-period clicks per (url_id, period, dimension, label)."""
    dims = _check_dimensions(dimensions)
    rows = assign_periods(clicks, as_of, periods)
    return (_dimension_rows(rows, dims)
            .groupBy("url_id", "period", "dimension", "label")
            .agg(F.sum("clicks").cast("long").alias("clicks")))


def owner_breakdowns(clicks: DataFrame, links: DataFrame, as_of, periods=PERIOD_NAMES,
                     dimensions=tuple(DIMENSIONS)) -> DataFrame:
    """Clicks and share per label over each owner's live links.

    Columns: user_id, period, dimension, label, clicks, total_clicks, percentage.
    """
    per_link = link_label_counts(clicks, as_of, periods, dimensions)
    per_owner = (per_link.join(live_links(links), "url_id")
                 .groupBy("user_id", "period", "dimension", "label")
                 .agg(F.sum("clicks").cast("long").alias("clicks")))
    return share_of_total(per_owner, ["user_id", "period", "dimension"]).select(
        "user_id", "period", "dimension", "label", "clicks", "total_clicks", "percentage")


def owner_breakdown(clicks: DataFrame, links: DataFrame, as_of, dimension: str,
                    periods=PERIOD_NAMES) -> DataFrame:
    """One dimension of ``owner_breakdowns``: user_id, period, label, clicks, total_clicks, percentage."""
    return owner_breakdowns(clicks, links, as_of, periods, [dimension]).drop("dimension")


def link_breakdowns(clicks: DataFrame, granted: DataFrame, as_of, periods=PERIOD_NAMES,
                    dimensions=tuple(DIMENSIONS)) -> DataFrame:
    """Breakdowns of each granted (request_id, url_id) link, all dimensions and periods.

    Columns: request_id, url_id, period, dimension, label, clicks, total_clicks, percentage.
    """
    # Counted before the join, so a hot link meets the asks as one row per label.
    counts = link_label_counts(clicks, as_of, periods, dimensions).join(granted.select("url_id"), "url_id", "left_semi")
    per_link = share_of_total(counts, ["url_id", "period", "dimension"])
    return (granted.select("request_id", "url_id").join(per_link, "url_id")
            .select("request_id", "url_id", "period", "dimension", "label", "clicks",
                    "total_clicks", "percentage"))


def owner_period_totals(clicks: DataFrame, links: DataFrame, users: DataFrame, as_of,
                        periods=PERIOD_NAMES) -> DataFrame:
    """In-period clicks and number of clicked live links per user and period (zeros included).

    Columns: user_id, period, total_clicks, links_clicked.
    """
    wide = link_period_columns(clicks, as_of, periods).join(live_links(links), "url_id")
    per_owner = (unpivot_periods(wide, ["url_id", "user_id"], periods, "clicks")
                 .groupBy("user_id", "period")
                 .agg(F.sum("clicks").cast("long").alias("total_clicks"),
                      F.count_if(F.col("clicks") > 0).cast("long").alias("links_clicked")))
    periods_col = F.explode(F.array(*[F.lit(p) for p in ([periods] if isinstance(periods, str) else periods)]))
    grid = users.select(F.col("id").alias("user_id")).withColumn("period", periods_col)
    return (grid.join(per_owner, ["user_id", "period"], "left")
            .select("user_id", "period",
                    F.coalesce("total_clicks", F.lit(0)).cast("long").alias("total_clicks"),
                    F.coalesce("links_clicked", F.lit(0)).cast("long").alias("links_clicked")))
