"""Replace-or-insert of keyed documents, deletes on null values, and reconciliation.

A document is replaced whole by the last update of its key, or inserted; a null update
value deletes the document; documents of keys without updates stay as they are. Updates
reduce to the last one per key before they meet the target, so the target join sees at
most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptide.schemas import TOTALS_COLUMNS


def hoist_totals(totals: DataFrame) -> DataFrame:
    """Totals keyed by a document key struct {_id: customer_id}."""
    return totals.select(F.struct(F.col("customer_id").alias("_id")).alias("key"), *TOTALS_COLUMNS)


def as_updates(rows: DataFrame, key: str, order: list[str] | None, value_columns: list[str]) -> DataFrame:
    """Rows as keyed updates: _id, value (a struct, null for a delete) and an order.

    A row without any value is a delete.
    """
    position = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    return rows.select(
        F.col(key).alias("_id"),
        F.when(F.coalesce(*[F.col(c).cast("string") for c in value_columns]).isNotNull(), F.struct(*value_columns)).alias("value"),
        position.alias("_order"),
    )


def deletes(keys: DataFrame, key: str, value_type) -> DataFrame:
    """Null-valued updates for the given keys."""
    return keys.select(F.col(key).alias("_id"), F.lit(None).cast(value_type).alias("value"), F.lit(0).alias("_order"))


def last_update_per_key(updates: DataFrame) -> DataFrame:
    """The last update of each key; a null value survives as a delete."""
    return updates.groupBy("_id").agg(
        F.max_by(F.struct(F.col("value").isNull().alias("is_delete"), F.col("value").alias("value")), "_order").alias("_u")
    ).select("_id", F.col("_u.is_delete").alias("_delete"), F.col("_u.value").alias("value"))


def apply_updates(target: DataFrame, updates: DataFrame, value_columns: list[str]) -> DataFrame:
    """The documents after applying `updates` (from `as_updates` / `deletes`) to `target`.

    Documents and last updates meet in one table, so the updates are computed once. A
    document without an `_id` can't be named by an update and stays.
    """
    last = changed_documents(updates, value_columns).withColumn("_updated", F.lit(True))
    rows = as_documents(target, value_columns).withColumn("_updated", F.lit(False)).unionByName(last)
    has_update = F.max("_updated").over(Window.partitionBy("_id")) & F.col("_id").isNotNull()
    rows = rows.withColumn("_replaced", has_update & ~F.col("_updated"))
    return rows.where(~F.col("_replaced") & ~F.col("_deleted")).select("_id", *value_columns)


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Every key where stored documents and computed totals differ, with both sides.

    status: new (computed only), orphan (stored only) or changed (name, count or amount
    differ, null-safely).
    """
    s = stored.select(
        F.col("_id").alias("_sid"),
        F.col("customer_name").alias("stored_name"),
        F.col("num_orders").alias("stored_orders"),
        F.col("total_amount").alias("stored_amount"),
    )
    c = computed.select(
        F.col("customer_id").alias("_cid"),
        F.col("customer_name").alias("computed_name"),
        F.col("num_orders").alias("computed_orders"),
        F.col("total_amount").alias("computed_amount"),
    )
    both = s.join(c, s["_sid"] == c["_cid"], "full_outer")
    same = (
        F.col("stored_name").eqNullSafe(F.col("computed_name"))
        & F.col("stored_orders").eqNullSafe(F.col("computed_orders"))
        & F.col("stored_amount").eqNullSafe(F.col("computed_amount"))
    )
    status = (
        F.when(F.col("_sid").isNull(), F.lit("new"))
        .when(F.col("_cid").isNull(), F.lit("orphan"))
        .when(~same, F.lit("changed"))
    )
    return (
        both.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            F.coalesce("_sid", "_cid").alias("_id"),
            "status",
            "stored_name",
            "stored_orders",
            "stored_amount",
            "computed_name",
            "computed_orders",
            "computed_amount",
        )
    )


def changed_documents(updates: DataFrame, value_columns: list[str]) -> DataFrame:
    """The last update per key as document rows: the values, with `_deleted` set (and
    null values) for a delete. These are the rows a keyed table publishes for a batch."""
    last = last_update_per_key(updates)
    return last.select(
        "_id", *[F.col("value").getField(c).alias(c) for c in value_columns], F.col("_delete").alias("_deleted")
    )


def as_documents(rows: DataFrame, value_columns: list[str]) -> DataFrame:
    """Stored documents with the `_deleted` marker a keyed table keeps (all live)."""
    return rows.select("_id", *value_columns, F.lit(False).alias("_deleted"))
