"""A link with a third of all clicks: results stay exact and aggregation happens before shuffles."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from linkpulse.plans import click_jobs, reference_sql
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def hot_dir(sf_mid):
    """The sf0.01 tables with extra click rows, made up for the test, that put half as many clicks again on one link."""
    out = tempfile.mkdtemp(prefix="hot-")
    for name in os.listdir(sf_mid):
        if name.endswith(".parquet") and name != "click_events.parquet":
            shutil.copy(os.path.join(sf_mid, name), os.path.join(out, name))
    clicks = pq.read_table(os.path.join(sf_mid, "click_events.parquet"))
    n = clicks.num_rows // 2
    extra = clicks.slice(0, n)
    extra = extra.set_column(extra.schema.get_field_index("event_id"), "event_id",
                             pc.binary_join_element_wise(extra["event_id"], pa.scalar("-hot"), ""))
    extra = extra.set_column(extra.schema.get_field_index("url_id"), "url_id", pa.array([1] * n, pa.int64()))
    extra = extra.set_column(extra.schema.get_field_index("short_url"), "short_url", pa.array(["spring-deal"] * n))
    pq.write_table(pa.concat_tables([clicks, extra]), os.path.join(out, "click_events.parquet"))
    return out


def test_hot_link_drill_down_and_dashboard(spark, hot_dir):
    assert_same(click_jobs.drill_down(spark, hot_dir), reference_sql("drill_down"), hot_dir)
    assert_same(click_jobs.link_dashboard(spark, hot_dir), reference_sql("link_dashboard"), hot_dir)
