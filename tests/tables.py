"""Small shop tables built by tests and written as Parquet under one folder."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from shoptide.schemas import CUSTOMER, CUSTOMER_CHANGE, ORDER_LOG, ORDER_REQUEST, PRODUCT, PRODUCT_CHANGE

DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("num_orders", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

INSERTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["id", "customer_name", "card_number", "customer_email", "customer_address", "level"]]
)

SCHEMAS = {
    "shop_customers": CUSTOMER,
    "shop_products": PRODUCT,
    "customer_cdc": CUSTOMER_CHANGE,
    "product_cdc": PRODUCT_CHANGE,
    "order_requests": ORDER_REQUEST,
    "order_log": ORDER_LOG,
    "total_docs": DOCS,
    "customer_inserts": INSERTS,
}

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def ms(minute: int) -> int:
    return int(at(minute).timestamp() * 1000)


def order_json(order_id, amount, product, qty, customer) -> str:
    return json.dumps(
        {"id": order_id, "total_amount": amount, "product_id": product, "product_quantity": qty, "customer_id": customer},
        separators=(",", ":"),
    )


def write_tables(spark, folder: str, rows: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
