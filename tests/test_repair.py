"""Repair jobs that write: retried requests, missed orders and the erased change log."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from shoptide.plans import capture, orders, repair
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def out(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/repair-{uuid.uuid4().hex[:8]}"


def test_the_erased_log_replays_and_replaces_nothing(spark, base, out):
    repair.write_erased_log(spark, base, f"{out}/customer_cdc.parquet")
    with pytest.raises(AnalysisException):
        repair.write_erased_log(spark, base, f"{out}/customer_cdc.parquet")
    spark.read.parquet(f"{base}/shop_customers.parquet").write.parquet(f"{out}/shop_customers.parquet")
    assert spark_rows(capture.dimension_latest(spark, out)) == spark_rows(capture.dimension_latest(spark, base))
    again = repair.erase_deleted_customers(spark, out)
    assert spark_rows(again) == spark_rows(spark.read.parquet(f"{out}/customer_cdc.parquet"))
