"""Inputs shared by the jobs: tables, usable change events, current dimensions, decoded
and enriched orders, and the cut points for range-split running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.buckets import quantile_bounds, range_count
from shoptide.operators import cdc, dimension, enrich
from shoptide.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from shoptide.sources.tables import read_table
from shoptide.sources.topic import decode_orders

DB = "ecommerce"
CUSTOMERS = "customers"
PRODUCTS = "products"


def customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_customers").select(*CUSTOMER_COLUMNS)


def products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_products").select(*PRODUCT_COLUMNS)


def customer_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_cdc")


def product_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_cdc")


def usable_customer_events(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    return cdc.usable_events(customer_events(spark, base), DB, CUSTOMERS, distinct)


def usable_product_events(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    return cdc.usable_events(product_events(spark, base), DB, PRODUCTS, distinct)


def current_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customers table as it stands after the whole change log."""
    return dimension.latest_rows(
        customers(spark, base), usable_customer_events(spark, base, distinct=False), CUSTOMER_COLUMNS
    )


def current_products(spark: SparkSession, base: str) -> DataFrame:
    """The products table as it stands after the whole change log."""
    return dimension.latest_rows(
        products(spark, base), usable_product_events(spark, base, distinct=False), PRODUCT_COLUMNS
    )


def order_records(spark: SparkSession, base: str) -> DataFrame:
    """The orders topic as captured records."""
    return read_table(spark, base, "order_log")


def decoded(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded orders of the orders topic with partition and offset (plus `keep`)."""
    return decode_orders(order_records(spark, base), keep)


def enriched(spark: SparkSession, base: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Enriched orders against the current tables, carrying the record columns in `keep`."""
    return enrich.enrich(
        decoded(spark, base, tuple(c for c in keep if c not in ("partition", "offset"))),
        current_customers(spark, base),
        current_products(spark, base),
        keep,
    )


def time_bounds(spark: SparkSession, base: str) -> list[int]:
    """Cut points of the orders topic's record times (microseconds), from one column."""
    times = read_table(spark, base, "order_log").select(F.unix_micros("timestamp").alias("t"))
    return quantile_bounds(times, "t", range_count(times))


def seq_bounds(events: DataFrame) -> list[int]:
    return quantile_bounds(events.select("seq"), "seq", range_count(events))
