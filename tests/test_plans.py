"""Physical plans: no Python on the batch path, pruned scans, pushed filters, and one
shuffle for the per-customer fold."""

import contextlib
import io
import itertools
import os
import re

import pytest

from shoptide.operators import enrich
from shoptide.plans import capture, orders
from shoptide.sources import tables


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, base):
    text = plan(capture.scan_products(spark, base))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert schema.count(":") == 3
    decoded = plan(orders.order_log_decode(spark, base))
    read = re.search(r"ReadSchema: struct<([^>]*)>", decoded).group(1)
    assert "key:" not in read and "topic:" not in read


def test_change_log_filters_reach_the_scan(spark, base):
    text = plan(capture.dimension_latest(spark, base))
    assert "EqualTo(source.db,ecommerce)" in text and "EqualTo(source.table,customers)" in text


@pytest.fixture
def small_broadcasts(spark):
    """Only tables of a few kilobytes are broadcast, so that small test tables count as large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
