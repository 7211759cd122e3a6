"""The orders topic: decoding raw records into typed orders and encoding them back.

A topic record has `key`, `value` (JSON text), `topic`, `partition`, `offset` and
`timestamp`, as a broker source delivers it. (partition, offset) identifies a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptide.functions.orders import is_json_object, with_order_fields
from shoptide.functions.records import compact_json
from shoptide.schemas import ORDER, ORDER_COLUMNS
from shoptide.sources.batches import publish

ORDERS_TOPIC = "demo.ecommerce.orders"

# Avro container files, by the data source's class name, which resolves wherever the Avro
# module is on the classpath even when its short name is not registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def with_parsed_orders(records: DataFrame) -> DataFrame:
    """Adds `order` (the typed order) and `decodes` (whether the payload fits the schema)."""
    return with_order_fields(records, "value")


def decode_orders(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed orders of the records that decode, with their partition and offset.

    Every record counts, redelivered copies included; the record key is not needed.
    `keep` names extra record columns to carry along (for example `timestamp`).
    """
    parsed = with_parsed_orders(records)
    return parsed.filter("decodes").select(
        "partition", "offset", *keep, *[F.col("order").getField(c).alias(c) for c in ORDER_COLUMNS]
    )


def undecodable_records(records: DataFrame) -> DataFrame:
    """Records whose payload does not fit the order schema, kept whole for quarantine."""
    return with_parsed_orders(records).filter(~F.col("decodes")).drop("order", "decodes")


def _field_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def quarantine_reason() -> Column:
    """Why a record does not decode (null for records that decode): the first failing
    rule in the order value, JSON object, then each field in schema order. Evaluated only
    for records that fail, so decodable records are parsed once."""
    v = F.when(is_json_object(F.col("value")), F.try_parse_json(F.col("value")))
    amount = _field_type(v, "total_amount")
    reason = (
        F.when(F.col("value").isNull(), F.lit("missing value"))
        .when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(F.coalesce(_field_type(v, "id") != "STRING", F.lit(True)), F.lit("id missing or not a string"))
        .when(
            F.coalesce(~(amount.isin("BIGINT", "DOUBLE", "FLOAT") | amount.startswith("DECIMAL")), F.lit(True)),
            F.lit("total_amount missing or not a number"),
        )
        .when(F.coalesce(_field_type(v, "product_id") != "STRING", F.lit(True)), F.lit("product_id missing or not a string"))
        .when(
            F.coalesce(_field_type(v, "product_quantity") != "BIGINT", F.lit(True))
            | F.try_variant_get(v, "$.product_quantity", "int").isNull(),
            F.lit("product_quantity missing or not an int"),
        )
        .when(F.coalesce(_field_type(v, "customer_id") != "STRING", F.lit(True)), F.lit("customer_id missing or not a string"))
        .otherwise(F.lit("does not fit the order schema"))
    )
    return F.when(~F.col("decodes"), reason)


def quarantined(records: DataFrame) -> DataFrame:
    """Undecodable records with partition, offset, key and the reason they were set aside."""
    return (
        with_parsed_orders(records)
        .filter(~F.col("decodes"))
        .select("partition", "offset", "key", quarantine_reason().alias("reason"))
    )


def encode_orders(orders: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Typed orders as topic records keyed by order id, value as compact JSON."""
    return orders.select(
        F.col("id").alias("key"),
        compact_json(*ORDER_COLUMNS).alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
    )


def write_typed(orders: DataFrame, path: str, fmt: str = AVRO) -> None:
    """Serialize typed orders (with partition and offset) under the order schema, once: a
    path that holds a finished write already is left alone."""
    rows = orders.select("partition", "offset", *ORDER_COLUMNS)
    publish(orders.sparkSession, path, rows.write.format(fmt).save)


def read_typed(spark: SparkSession, path: str, fmt: str = AVRO) -> DataFrame:
    """Typed orders read back from serialized records, with the declared order schema."""
    schema = T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *ORDER.fields]
    )
    return spark.read.format(fmt).schema(schema).load(path).select("partition", "offset", *ORDER_COLUMNS)
