"""Repair jobs: retry requests that intake could not build, recover orders that enrichment
missed, and erase deleted customers from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.money import exact_sum
from shoptide.operators import cdc, intake, totals
from shoptide.plans import inputs
from shoptide.plans.capture import CURRENT_PRODUCTS_SQL, USABLE_CUSTOMER_EVENTS_SQL
from shoptide.plans.intake import PRICED_SQL, classified
from shoptide.plans.orders import ENRICHED_AS_OF_SQL, ENRICHED_ORDERS_SQL, FLOOR_CENTS_SQL, enriched_as_of
from shoptide.schemas import CUSTOMER_COLUMNS, ORDER, ORDER_COLUMNS
from shoptide.sources.batches import batch_folder, read_batches, write_batch
from shoptide.sources.keyed import KeyedTable

REQUEST_COLUMNS = ["id", "customer_id", "product_id", "product_quantity"]

# ---------------------------------------------------------------------------- reference SQL

RETRY_FAILED_REQUESTS_SQL = "WITH " + CURRENT_PRODUCTS_SQL + "," + PRICED_SQL + """,
retried AS (
  SELECT r.id, r.customer_id, r.product_id, r.product_quantity,
         (r.id IS NOT NULL AND r.customer_id IS NOT NULL AND r.product_quantity IS NOT NULL AND p.id IS NOT NULL) AS built,
         r.product_quantity * coalesce(p.product_cost, 0.0) AS amount
  FROM priced r LEFT JOIN current_products p ON r.product_id = p.id
  WHERE NOT r.buildable
)
SELECT id, CASE WHEN built THEN """ + FLOOR_CENTS_SQL.format(x="amount") + """ END AS total_amount,
       product_id, product_quantity, customer_id,
       CASE WHEN NOT built THEN 'failed' WHEN product_quantity > 0 THEN 'order' ELSE 'rejected' END AS outcome
FROM retried
"""

BACKFILL_MISSED_ORDERS_SQL = f"""
SELECT * FROM ({ENRICHED_ORDERS_SQL}) now
ANTI JOIN (SELECT "partition", "offset" FROM ({ENRICHED_AS_OF_SQL})) live USING ("partition", "offset")
"""

_CLEARED_IMAGE_SQL = """
CASE WHEN {image} IS NOT NULL
          AND coalesce({image}.id, {other}.id) IN (SELECT id FROM erased)
     THEN {{'id': {image}.id, 'customer_name': NULL::VARCHAR, 'customer_email': NULL::VARCHAR,
           'customer_address': NULL::VARCHAR, 'card_number': NULL::VARCHAR, 'level': NULL::VARCHAR}}
     ELSE {image} END"""

ERASE_DELETED_CUSTOMERS_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """,
erased AS (SELECT image.id AS id FROM usable_customer_events GROUP BY image.id HAVING arg_max(op, seq) = 'd')
SELECT DISTINCT ON (seq) seq, op,
       """ + _CLEARED_IMAGE_SQL.format(image='"before"', other='"after"') + """ AS "before",
       """ + _CLEARED_IMAGE_SQL.format(image='"after"', other='"before"') + """ AS "after",
       source, captured_at
FROM customer_cdc
"""

# --------------------------------------------------------------------------------- the jobs


def retry_failed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests that intake could not build, priced again from the current products table.

    A product that was captured after the request makes it an `order`, or `rejected` if its
    quantity isn't positive; what still can't be built is `failed`.
    """
    failed = classified(spark, base).where(F.col("outcome") == intake.FAILURE).select(*REQUEST_COLUMNS)
    retried = intake.with_outcome(intake.priced_requests(failed, inputs.current_products(spark, base)))
    names = F.when(F.col("outcome") == intake.FAILURE, "failed").when(F.col("outcome") == intake.ORDER, "order")
    return retried.select(*ORDER_COLUMNS, names.otherwise("rejected").alias("outcome"))


def send_retried_orders(spark: SparkSession, base: str, orders_root: str, batch_id: int) -> bool:
    """Append the retried requests that now make orders to the orders topic, keyed by order id.

    `batch_id` names the run and is new to the topic. Requests that an earlier run has sent
    aren't sent again.
    """
    orders = retry_failed_requests(spark, base).where("outcome = 'order'").select(*ORDER_COLUMNS)
    sent = read_batches(spark, orders_root, ORDER).select(*REQUEST_COLUMNS)
    fresh = orders.join(sent, REQUEST_COLUMNS, "left_anti").select(*ORDER_COLUMNS)
    return write_batch(fresh.withColumn("key", F.col("id")), orders_root, batch_id)


def backfill_missed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders that only the current tables can enrich: their customer or product was captured
    after the order was made, so live enrichment dropped them."""
    live = enriched_as_of(spark, base).select("partition", "offset")
    return inputs.enriched(spark, base).join(live, ["partition", "offset"], "left_anti")


def send_missed_orders(spark: SparkSession, base: str, enriched_root: str, totals_root: str, batch_id: int) -> bool:
    """Append the orders that the enriched-orders topic lacks to it, keyed by order id, and
    add them to the kept totals of their customers. False if there was nothing left to do.

    `totals_root` holds a keyed table of customer totals. `batch_id` names the run in both
    and is above any number published there before. A run that was stopped between the two
    is finished by running it again; a later run finds no missed orders and adds nothing.
    """
    sent = read_batches(spark, enriched_root).select("partition", "offset")
    missed = inputs.enriched(spark, base, ("partition", "offset", "timestamp"))
    missed = missed.join(sent, ["partition", "offset"], "left_anti")
    wrote = write_batch(missed.withColumn("key", F.col("id")), enriched_root, batch_id)

    kept = KeyedTable(spark, totals_root, "customer_id")
    if kept.has_version(batch_id):
        return wrote
    added = totals.customer_totals(spark.read.schema(missed.schema).parquet(batch_folder(enriched_root, batch_id)))
    before = kept.live().join(added.select("customer_id"), "customer_id", "left_semi")
    both = added.withColumn("_new", F.lit(True)).unionByName(before.withColumn("_new", F.lit(False)))
    changed = both.groupBy("customer_id").agg(
        F.max_by("customer_name", "_new").alias("customer_name"),
        F.sum("num_orders").cast("int").alias("num_orders"),
        exact_sum(F.col("total_amount")).alias("total_amount"),
        F.lit(False).alias("_deleted"),
    )
    return kept.apply(batch_id, changed)


def erase_deleted_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customer change log without the personal data of customers that are deleted now.

    Their events stay, with ids alone, so replaying the log gives the same customers table.
    """
    erased = cdc.deleted_ids(inputs.usable_customer_events(spark, base, distinct=False))
    return cdc.without_images_of(inputs.customer_events(spark, base), erased, CUSTOMER_COLUMNS)


def write_erased_log(spark: SparkSession, base: str, out: str) -> None:
    """Write the erased change log to `out`, a folder that must not exist yet."""
    erase_deleted_customers(spark, base).write.mode("errorifexists").parquet(out)
