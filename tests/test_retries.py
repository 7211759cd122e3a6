"""Writes that failed half way, and values at the edge of what the jobs accept."""

import pytest
from pyspark.sql import functions as F

from shoptide.functions.money import exact_sum, floor_to_cents
from shoptide.operators import sink
from shoptide.session import fresh_folder
from shoptide.sources.keyed import KeyedTable
from shoptide.sources.topic import decode_orders, quarantined


@pytest.fixture
def root(spark):
    return fresh_folder(spark, "retries")


def test_a_kept_table_ignores_an_unfinished_first_write(spark, root):
    rows = spark.range(1).select("id", F.lit(False).alias("_deleted"))
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/base=000000000000")
    table = KeyedTable(spark, root, "id")
    table.initialize(rows)
    assert table.live().count() == 1


def test_only_one_whole_json_object_decodes(spark):
    order = '{"id":"a","total_amount":%s,"product_id":"p","product_quantity":1,"customer_id":"c"}'
    good = order % "1.5"
    # Broken on purpose: these look like orders but aren't one JSON object.
    bad = [good + " x", good + good, good + "," + good, good.replace('"', "'"), order % "NaN", f"[{good}]"]
    rows = [(0, i, str(i), value) for i, value in enumerate([good, *bad])]
    records = spark.createDataFrame(rows, "partition int, offset long, key string, value string")
    assert [r.offset for r in decode_orders(records).collect()] == [0]
    reasons = {r.offset: r.reason for r in quarantined(records).collect()}
    assert sorted(reasons) == [*range(1, len(rows))]
    assert all(reasons.values())


def test_amounts_of_any_size_are_priced_and_summed(spark):
    df = spark.createDataFrame([(1e30,), (0.1,), (0.2,)], "x double")
    assert df.select(exact_sum(F.col("x"))).first()[0] == 1e30
    assert df.where("x < 1").select(exact_sum(F.col("x"))).first()[0] == 0.3
    assert df.where("x > 1").select(floor_to_cents(F.lit(2), F.col("x"))).first()[0] == 2e30


def test_a_null_value_deletes_the_document_of_its_key(spark):
    rows = spark.createDataFrame([("a", None, None, 1), ("b", "b", 2, 1)], "key string, customer_id string, n int, at int")
    changed = sink.changed_documents(sink.as_updates(rows, "key", ["at"], ["customer_id", "n"]), ["customer_id", "n"])
    assert {r._id: r._deleted for r in changed.collect()} == {"a": True, "b": False}


def test_keyed_table_deltas_and_compaction(spark, root):
    table = KeyedTable(spark, root, "k", compact_every=2)
    table.initialize(spark.createDataFrame([("a", 1, False), ("b", 2, False)], "k string, v int, _deleted boolean"))
    assert table.apply(1, spark.createDataFrame([("a", 10, False), ("c", 3, False)], "k string, v int, _deleted boolean"))
    assert not table.apply(1, spark.createDataFrame([("a", 99, False)], "k string, v int, _deleted boolean"))
    assert table.apply(2, spark.createDataFrame([("b", None, True)], "k string, v int, _deleted boolean"))
    assert table.apply(3, spark.createDataFrame([("c", 30, False)], "k string, v int, _deleted boolean"))
    assert sorted((r.k, r.v) for r in table.live().collect()) == [("a", 10), ("c", 30)]
    assert sorted((r.k, r.v) for r in table.rows(upto=1).filter("not _deleted").collect()) == [("a", 10), ("b", 2), ("c", 3)]
    assert table._committed()["base"] == [0, 2]
    assert table._committed()["delta"] == [3]
