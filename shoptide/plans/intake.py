"""Intake jobs: price order requests, validate them, route rejects to dead letters, and
load customer rows into the customers table under its rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shoptide.operators import intake, load
from shoptide.plans import inputs
from shoptide.plans.orders import FLOOR_CENTS_SQL
from shoptide.schemas import CUSTOMER_LIMITS, ORDER_COLUMNS
from shoptide.sources.batches import write_batch
from shoptide.sources.tables import read_table, scan_products

# ---------------------------------------------------------------- reference SQL fragments

PRICED_SQL = """
priced AS (
  SELECT r.id, r.customer_id, r.product_id, r.product_quantity,
         (r.id IS NOT NULL AND r.customer_id IS NOT NULL AND r.product_id IS NOT NULL
          AND r.product_quantity IS NOT NULL AND p.id IS NOT NULL) AS buildable,
         r.product_quantity * coalesce(p.product_cost, 0.0) AS x
  FROM order_requests r LEFT JOIN shop_products p ON r.product_id = p.id
)"""

PRICED_ORDERS_SQL = "WITH " + PRICED_SQL + """
SELECT id, CASE WHEN buildable THEN """ + FLOOR_CENTS_SQL.format(x="x") + """ END AS total_amount,
       product_id, product_quantity, customer_id
FROM priced
"""

VALID_ORDERS_SQL = "WITH " + PRICED_SQL + """
SELECT id, """ + FLOOR_CENTS_SQL.format(x="x") + """ AS total_amount, product_id, product_quantity, customer_id
FROM priced WHERE buildable AND product_quantity > 0
"""

ORDER_INTAKE_SQL = VALID_ORDERS_SQL

INTAKE_RECONCILIATION_SQL = "WITH " + PRICED_SQL + """
SELECT count(*) AS requests,
       count(*) FILTER (WHERE buildable AND product_quantity > 0) AS orders,
       count(*) FILTER (WHERE buildable AND product_quantity <= 0) AS quantity_rejects,
       count(*) FILTER (WHERE NOT buildable) AS failures
FROM priced
"""

LOAD_KEYED_TABLE_SQL = """
WITH batch AS (
  SELECT id, customer_name, customer_email, customer_address, card_number, level FROM customer_inserts
), copies AS (
  SELECT id, count(*) AS n FROM batch WHERE id IS NOT NULL GROUP BY id
)
SELECT id, customer_name, customer_email, customer_address, card_number, level FROM shop_customers
UNION ALL
SELECT b.* FROM batch b JOIN copies c ON b.id = c.id
WHERE c.n = 1
  AND NOT EXISTS (SELECT 1 FROM shop_customers s WHERE s.id = b.id)
  AND coalesce(length(b.id) <= 20, true) AND coalesce(length(b.customer_name) <= 60, true)
  AND coalesce(length(b.customer_email) <= 60, true) AND coalesce(length(b.customer_address) <= 80, true)
  AND coalesce(length(b.card_number) <= 20, true) AND coalesce(length(b.level) <= 10, true)
"""

# ------------------------------------------------------------------------------ the jobs


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_requests")


def classified(spark: SparkSession, base: str) -> DataFrame:
    """Every request priced and labelled with where it goes."""
    return intake.with_outcome(intake.priced_requests(requests(spark, base), scan_products(spark, base)))


def priced_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every request with its floored amount; null when it cannot be built."""
    priced = intake.priced_requests(requests(spark, base), scan_products(spark, base))
    return priced.select(*ORDER_COLUMNS)


def valid_orders(spark: SparkSession, base: str) -> DataFrame:
    """Priced requests that can be built and have a positive quantity."""
    return intake.orders_of(classified(spark, base))


def order_intake(spark: SparkSession, base: str) -> DataFrame:
    """The orders the intake job sends to the orders topic, keyed by order id."""
    return valid_orders(spark, base)


def dead_letters(spark: SparkSession, base: str, clock: Column | None = None) -> DataFrame:
    """Dead letters of requests rejected for a zero or negative quantity."""
    rows = classified(spark, base).filter(f"outcome = '{intake.QUANTITY_REJECT}'")
    return intake.dead_letters_of(rows, clock)


def dead_letters_failures(spark: SparkSession, base: str, clock: Column | None = None) -> DataFrame:
    """Dead letters of requests that cannot be built into an order at all."""
    rows = classified(spark, base).filter(f"outcome = '{intake.FAILURE}'")
    return intake.dead_letters_of(rows, clock)


def intake_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Requests, orders, quantity rejects and failures, counted in one pass."""
    return intake.reconcile(classified(spark, base))


def checked_inserts(spark: SparkSession, base: str) -> DataFrame:
    """The customer insert batch with the rule violations of each row."""
    return load.check_inserts(
        read_table(spark, base, "customer_inserts"), inputs.customers(spark, base), "id", CUSTOMER_LIMITS
    )


def load_keyed_table(spark: SparkSession, base: str) -> DataFrame:
    """The customers table after loading the insert batch: existing rows plus accepted ones."""
    return load.loaded_table(inputs.customers(spark, base), checked_inserts(spark, base))


LOAD_KEYED_TABLE_REJECTS_SQL = """
WITH batch AS (
  SELECT id, customer_name, customer_email, customer_address, card_number, level FROM customer_inserts
), copies AS (
  SELECT id, count(*) AS n FROM batch WHERE id IS NOT NULL GROUP BY id
), checked AS (
  SELECT b.*, concat_ws('; ',
           CASE WHEN b.id IS NULL THEN 'id is null' END,
           CASE WHEN s.id IS NOT NULL THEN 'id already in table' END,
           CASE WHEN c.n > 1 THEN 'id repeated in batch' END,
           CASE WHEN length(b.id) > 20 THEN 'id longer than 20' END,
           CASE WHEN length(b.customer_name) > 60 THEN 'customer_name longer than 60' END,
           CASE WHEN length(b.customer_email) > 60 THEN 'customer_email longer than 60' END,
           CASE WHEN length(b.customer_address) > 80 THEN 'customer_address longer than 80' END,
           CASE WHEN length(b.card_number) > 20 THEN 'card_number longer than 20' END,
           CASE WHEN length(b.level) > 10 THEN 'level longer than 10' END) AS reasons
  FROM batch b LEFT JOIN copies c ON b.id = c.id LEFT JOIN shop_customers s ON b.id = s.id
)
SELECT * FROM checked WHERE reasons <> ''
"""


def load_keyed_table_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Insert rows the customers table refuses, with every rule each one breaks."""
    return load.rejected(checked_inserts(spark, base)).withColumn("reasons", F.array_join("reasons", "; "))


def run_order_intake(
    spark: SparkSession, base: str, orders_out: str, dead_letters_out: str, run_id: int = 0, clock: Column | None = None
) -> dict:
    """The intake job: valid orders (keyed by order id) and dead letters (null key) from
    one classification of the requests, each written once as run `run_id` (running the
    same id again adds nothing); a failed write fails the run.

    Returns the counts classified, which always add up to the requests read.
    """
    rows = classified(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(intake.orders_of(rows).withColumn("key", F.col("id")), orders_out, run_id)
        letters = intake.dead_letters_of(rows, clock).withColumn("key", F.lit(None).cast("string"))
        write_batch(letters, dead_letters_out, run_id)
        return intake.reconcile(rows).first().asDict()
    finally:
        rows.unpersist()


def run_keyed_load(spark: SparkSession, base: str, table_out: str, quarantine_out: str, run_id: int = 0) -> dict:
    """The load job: write the customers table with the accepted inserts, and the
    rejected rows with their reasons, once per `run_id`; existing rows are written unchanged."""
    checked = checked_inserts(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(load.loaded_table(inputs.customers(spark, base), checked), table_out, run_id)
        write_batch(load.rejected(checked), quarantine_out, run_id)
        return {"accepted": load.accepted(checked).count(), "rejected": load.rejected(checked).count()}
    finally:
        checked.unpersist()


DEAD_LETTER_SUMMARY_SQL = "WITH " + PRICED_SQL.replace(
    "SELECT r.id, r.customer_id,", "SELECT r.id, r.requested_at, r.customer_id,", 1
) + """
SELECT make_timestamp(CAST(floor(epoch_us(requested_at) / 3600000000) AS BIGINT) * 3600000000) AS hour,
       CASE WHEN id IS NULL OR customer_id IS NULL OR product_id IS NULL OR product_quantity IS NULL THEN 'missing field'
            WHEN NOT buildable THEN 'unknown product'
            WHEN abs(x) >= 1e20 THEN 'amount not computable'
            ELSE 'non-positive quantity' END AS kind,
       count(*) AS dead_letters
FROM priced
WHERE NOT buildable OR product_quantity <= 0 OR abs(x) >= 1e20
GROUP BY ALL
"""


def dead_letter_summary(spark: SparkSession, base: str) -> DataFrame:
    """Dead letters per UTC hour of request time and kind of rejection, to watch reject rates."""
    return intake.reject_summary(classified(spark, base))
