"""Jobs that write their outputs: intake, keyed load and the totals collection."""

import os
import uuid

import pytest

from shoptide.plans import capture, intake
from shoptide.plans import orders as orders_jobs
from shoptide.schemas import CUSTOMER_SCHEMA_NAME
from tests.compare import diff, duck


@pytest.fixture(scope="module")
def base(data_dir):
    # The odd tables (nulls, repeated rows and keys) sit beside the scale folders.
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


@pytest.fixture
def out(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/jobs-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("codec", ["json", "avro"])
def test_typed_topic_written_and_read_back(spark, base, out, codec):
    back = orders_jobs.write_typed_topic(spark, base, f"{out}/topic", codec)
    assert orders_jobs.write_typed_topic(spark, base, f"{out}/topic", codec).count() == back.count()
    only_spark, only_duck = diff(back, duck(base), orders_jobs.ORDER_LOG_DECODE_SQL)
    assert not only_spark and not only_duck


def test_schema_label_survives_a_written_table(spark, base, out):
    labelled = capture.set_schema_metadata(spark, base)
    labelled.write.parquet(f"{out}/labelled")
    back = spark.read.parquet(f"{out}/labelled")
    for field in back.schema.fields:
        if field.name != "seq":
            assert field.metadata == {"schema.name": CUSTOMER_SCHEMA_NAME, "schema.version": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capture_jobs_report_what_they_skip(spark, data_dir, caplog, folder):
    base = os.path.join(data_dir, folder)
    skipped = {r.table_name: r["count"] for r in capture.skipped_change_events(spark, base).groupBy("table_name").count().collect()}
    for job, table in ((capture.cdc_customers, "customers"), (capture.cdc_products, "products"), (capture.cdc_skip_malformed, "customers")):
        caplog.clear()
        job(spark, base)
        assert caplog.messages == [f"skipped {skipped[table]} malformed {table} change events"]
