"""The archive of the orders topic, which holds each order once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.totals import utc_day
from shoptide.schemas import ORDER_COLUMNS


def first_copies(orders: DataFrame) -> DataFrame:
    """Decoded orders without redelivered copies: of records that are equal in all fields of
    the order, the one with the smallest (partition, offset), and its UTC day."""
    place = F.struct("partition", "offset", "timestamp")
    first = orders.groupBy(*ORDER_COLUMNS).agg(F.min(place).alias("first"))
    return first.select(
        utc_day(F.col("first.timestamp")).alias("day"), "first.partition", "first.offset", *ORDER_COLUMNS
    )


def not_archived(orders: DataFrame, archived: DataFrame) -> DataFrame:
    """The orders that no row of `archived` equals in all fields of the order."""
    return orders.join(archived.select(*ORDER_COLUMNS), ORDER_COLUMNS, "left_anti").select(*orders.columns)
