"""Order intake: price requests against the catalogue, validate them, and route rejects.

A request can be built into an order when id, customer_id, product_id and
product_quantity are all present and product_id names a catalogue product (exact,
case-sensitive). Built orders with a positive quantity go to the orders topic; every other
request becomes exactly one dead letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.money import floor_to_cents
from shoptide.functions.records import compact_json, dead_letter
from shoptide.schemas import ORDER_COLUMNS

DEAD_LETTER_SOURCE = "orders-producer"
QUANTITY_MESSAGE = "Product quantity of an order cannot be equal or lower than 0"

ORDER = "order"
QUANTITY_REJECT = "quantity"
FAILURE = "failure"


def priced_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Every request with its `total_amount` (null when it cannot be built) and `failure`,
    a description of why it cannot be built (null when it can).

    `products` is the catalogue as intake reads it (id, product_cost; a missing cost is
    0.0). Catalogue ids are unique, so the lookup keeps one row per request.
    """
    catalogue = products.select(F.col("id").alias("_pid"), F.col("product_cost").alias("_cost"), F.lit(True).alias("_known"))
    joined = requests.join(catalogue, requests["product_id"] == catalogue["_pid"], "left")
    failure = (
        F.when(F.col("id").isNull(), F.lit("Order id is missing"))
        .when(F.col("customer_id").isNull(), F.lit("Order customer_id is missing"))
        .when(F.col("product_id").isNull(), F.lit("Order product_id is missing"))
        .when(F.col("product_quantity").isNull(), F.lit("Order product_quantity is missing"))
        .when(F.col("_known").isNull(), F.concat(F.lit("Unknown product: "), F.col("product_id")))
    )
    amount = floor_to_cents(F.col("product_quantity"), F.coalesce(F.col("_cost"), F.lit(0.0)))
    return (
        joined.withColumn("failure", failure)
        .withColumn("total_amount", F.when(F.col("failure").isNull(), amount))
        .withColumn(
            "failure",
            F.when(F.col("failure").isNull() & F.col("total_amount").isNull(), F.lit("Order amount cannot be computed"))
            .otherwise(F.col("failure")),
        )
        .drop("_pid", "_cost", "_known")
    )


def outcome() -> Column:
    """Where a priced request goes: order, quantity reject or failure."""
    return (
        F.when(F.col("failure").isNotNull(), F.lit(FAILURE))
        .when(F.col("product_quantity") <= 0, F.lit(QUANTITY_REJECT))
        .otherwise(F.lit(ORDER))
    )


def with_outcome(priced: DataFrame) -> DataFrame:
    return priced.withColumn("outcome", outcome())


def orders_of(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == ORDER).select(*ORDER_COLUMNS)


def dead_letters_of(classified: DataFrame, clock: Column | None = None) -> DataFrame:
    """Dead-letter records of every rejected request.

    A quantity reject keeps the priced order as a compact JSON payload keyed by its id; a
    request that cannot be built has no order, so its key is null and its payload says so.
    `clock` is the run's time (default: the query's current timestamp).
    """
    rejected = classified.filter(F.col("outcome") != ORDER)
    quantity = F.col("outcome") == QUANTITY_REJECT
    message = F.when(quantity, F.lit(QUANTITY_MESSAGE)).otherwise(F.col("failure"))
    payload = F.when(quantity, compact_json(*ORDER_COLUMNS))
    return rejected.select(*dead_letter(DEAD_LETTER_SOURCE, message, F.when(quantity, F.col("id")), payload, clock))


def reject_kind() -> Column:
    """A coarse reason for a rejected request: non-positive quantity, missing field,
    unknown product or amount not computable; null for an order."""
    missing = (
        F.col("id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull() | F.col("product_quantity").isNull()
    )
    return (
        F.when(F.col("outcome") == ORDER, F.lit(None).cast("string"))
        .when(missing, F.lit("missing field"))
        .when(F.col("failure").startswith("Unknown product"), F.lit("unknown product"))
        .when(F.col("outcome") == FAILURE, F.lit("amount not computable"))
        .otherwise(F.lit("non-positive quantity"))
    )


def hour_of(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000).cast("long"))


def reject_summary(classified: DataFrame, time_col: str = "requested_at") -> DataFrame:
    """Rejected requests per UTC hour of their request time and kind of rejection."""
    return (
        classified.filter(F.col("outcome") != ORDER)
        .groupBy(hour_of(F.col(time_col)).alias("hour"), reject_kind().alias("kind"))
        .agg(F.count(F.lit(1)).alias("dead_letters"))
    )


def reconcile(classified: DataFrame) -> DataFrame:
    """One row counting requests and where they went, in a single pass."""
    return classified.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") == ORDER, 1)).alias("orders"),
        F.count(F.when(F.col("outcome") == QUANTITY_REJECT, 1)).alias("quantity_rejects"),
        F.count(F.when(F.col("outcome") == FAILURE, 1)).alias("failures"),
    )
