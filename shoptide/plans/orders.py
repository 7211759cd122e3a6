"""Order-topic jobs: decoding, enrichment against current or historical tables, and
reports over the decoded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shoptide.functions.buckets import quantile_bounds, range_count
from shoptide.functions.money import floor_to_cents
from shoptide.operators import enrich, totals
from shoptide.plans import inputs
from shoptide.plans.capture import CURRENT_CUSTOMERS_SQL, CURRENT_PRODUCTS_SQL, USABLE_CUSTOMER_EVENTS_SQL, USABLE_PRODUCT_EVENTS_SQL
from shoptide.sources.batches import batch_folder, is_committed, write_batch
from shoptide.sources.tables import read_table
from shoptide.sources.topic import decode_orders, encode_orders, quarantined, read_typed, write_typed

# Orders at or above this amount are expensive; the below-limit job keeps the rest.
EXPENSIVE_ORDER_LIMIT = 1000.00

# ---------------------------------------------------------------- reference SQL fragments

DECODED_SQL = """
decoded AS (
  SELECT "partition", "offset", "timestamp",
         json_extract_string(value, '$.id') AS id,
         TRY_CAST(json_extract(value, '$.total_amount') AS DOUBLE) AS total_amount,
         json_extract_string(value, '$.product_id') AS product_id,
         TRY_CAST(json_extract(value, '$.product_quantity') AS INTEGER) AS product_quantity,
         json_extract_string(value, '$.customer_id') AS customer_id
  FROM (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS ok FROM order_log)
  WHERE ok IS NOT NULL
    AND json_type(ok) = 'OBJECT'
    AND coalesce(json_type(ok, '$.id') = 'VARCHAR', false)
    AND coalesce(json_type(ok, '$.product_id') = 'VARCHAR', false)
    AND coalesce(json_type(ok, '$.customer_id') = 'VARCHAR', false)
    AND coalesce(json_type(ok, '$.total_amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT'), false)
    AND coalesce(json_type(ok, '$.product_quantity') IN ('UBIGINT', 'BIGINT'), false)
    AND TRY_CAST(json_extract(ok, '$.product_quantity') AS INTEGER) IS NOT NULL
)"""

ENRICHED_SQL = CURRENT_CUSTOMERS_SQL + ",\n" + CURRENT_PRODUCTS_SQL + ",\n" + DECODED_SQL + """,
enriched AS (
  SELECT o."partition", o."offset", o."timestamp", o.id,
         {'name': p.product_name, 'qty': o.product_quantity, 'price': p.product_cost} AS purchased_item,
         o.total_amount, o.customer_id, c.customer_name, c.customer_address AS delivery_address,
         o.product_id, o.product_quantity, c.level
  FROM decoded o JOIN current_customers c ON o.customer_id = c.id JOIN current_products p ON o.product_id = p.id
  WHERE c.customer_name IS NOT NULL AND c.customer_address IS NOT NULL
    AND p.product_name IS NOT NULL AND p.product_cost IS NOT NULL
)"""

ENRICHED_COLUMNS_SQL = '"partition", "offset", id, purchased_item, total_amount, customer_id, customer_name, delivery_address'

ORDER_LOG_DECODE_SQL = "WITH " + DECODED_SQL + """
SELECT "partition", "offset", id, total_amount, product_id, product_quantity, customer_id FROM decoded
"""

JOIN_CUSTOMERS_SQL = "WITH " + CURRENT_CUSTOMERS_SQL + ",\n" + DECODED_SQL + """
SELECT o."partition", o."offset", o.id, o.customer_id, o.product_id, o.product_quantity, o.total_amount,
       c.customer_name, c.customer_address
FROM decoded o JOIN current_customers c ON o.customer_id = c.id
"""

ENRICHED_ORDERS_SQL = "WITH " + ENRICHED_SQL + f"\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched\n"

ORDERS_BELOW_LIMIT_SQL = "WITH " + ENRICHED_SQL + f"\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched WHERE total_amount < 1000.0\n"

ORPHAN_ORDERS_SQL = "WITH " + CURRENT_CUSTOMERS_SQL + ",\n" + CURRENT_PRODUCTS_SQL + ",\n" + DECODED_SQL + """
SELECT o."partition", o."offset", o.id, o.customer_id, o.product_id,
       c.id IS NULL AS missing_customer, p.id IS NULL AS missing_product
FROM decoded o LEFT JOIN current_customers c ON o.customer_id = c.id
               LEFT JOIN current_products p ON o.product_id = p.id
WHERE c.id IS NULL OR p.id IS NULL
"""

ENRICHED_AS_OF_CTES = USABLE_CUSTOMER_EVENTS_SQL + ",\n" + USABLE_PRODUCT_EVENTS_SQL + ",\n" + DECODED_SQL + """,
customer_versions AS (
  SELECT id, NULL::BIGINT AS t, 0 AS rnk, CAST(0 AS BIGINT) AS seq, false AS deleted, customer_name, customer_address
  FROM shop_customers
  UNION ALL
  SELECT image.id, struct_extract(source, 'ts_ms') * 1000, 1, seq, op = 'd', image.customer_name, image.customer_address
  FROM usable_customer_events
),
product_versions AS (
  SELECT id, NULL::BIGINT AS t, 0 AS rnk, CAST(0 AS BIGINT) AS seq, false AS deleted, product_name, product_cost
  FROM shop_products
  UNION ALL
  SELECT image.id, struct_extract(source, 'ts_ms') * 1000, 1, seq, op = 'd', image.product_name, image.product_cost
  FROM usable_product_events
),
with_customer AS (
  SELECT o."partition", o."offset",
         arg_max({'deleted': v.deleted, 'customer_name': v.customer_name, 'customer_address': v.customer_address},
                 {'r': v.rnk, 's': v.seq}) AS cv
  FROM decoded o JOIN customer_versions v
    ON v.id = o.customer_id AND (v.t IS NULL OR v.t <= epoch_us(o."timestamp"))
  GROUP BY o."partition", o."offset"
),
with_product AS (
  SELECT o."partition", o."offset",
         arg_max({'deleted': v.deleted, 'product_name': v.product_name, 'product_cost': v.product_cost},
                 {'r': v.rnk, 's': v.seq}) AS pv
  FROM decoded o JOIN product_versions v
    ON v.id = o.product_id AND (v.t IS NULL OR v.t <= epoch_us(o."timestamp"))
  GROUP BY o."partition", o."offset"
),
enriched_as_of AS (
SELECT o."partition", o."offset", o."timestamp", o.id,
       {'name': pv.product_name, 'qty': o.product_quantity, 'price': pv.product_cost} AS purchased_item,
       o.total_amount, o.customer_id, cv.customer_name, cv.customer_address AS delivery_address
FROM decoded o JOIN with_customer c USING ("partition", "offset") JOIN with_product p USING ("partition", "offset")
WHERE NOT cv.deleted AND NOT pv.deleted
  AND cv.customer_name IS NOT NULL AND cv.customer_address IS NOT NULL
  AND pv.product_name IS NOT NULL AND pv.product_cost IS NOT NULL
)"""

ENRICHED_AS_OF_SQL = "WITH " + ENRICHED_AS_OF_CTES + f"\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched_as_of\n"



ORDER_LOG_DUPLICATES_SQL = """
SELECT key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) > 1
"""

FLOOR_CENTS_SQL = "(round({x} * 100) - CASE WHEN round({x} * 100) / 100 > {x} THEN 1 ELSE 0 END) / 100"

ENRICHED_PRICE_DRIFT_SQL = "WITH " + ENRICHED_SQL + """,
repriced AS (
  SELECT "partition", "offset", id, total_amount,
         """ + FLOOR_CENTS_SQL.format(x="(purchased_item.qty * purchased_item.price)") + """ AS repriced
  FROM enriched
)
SELECT * FROM repriced WHERE total_amount IS DISTINCT FROM repriced
"""

DAILY_ORDER_SUMMARY_SQL = "WITH " + DECODED_SQL + """
SELECT CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS orders,
       sum(product_quantity) AS units, CAST(sum(CAST(total_amount AS DECIMAL(28, 2))) AS DOUBLE) AS amount
FROM decoded GROUP BY 1
"""

TOPIC_TYPED_ROUNDTRIP_SQL = ORDER_LOG_DECODE_SQL

# ------------------------------------------------------------------------------ the jobs


def order_log_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed orders of every orders-topic record whose payload fits the order schema."""
    return inputs.decoded(spark, base)


def topic_typed_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Decode the topic, encode the typed orders back to records, and decode those again."""
    once = inputs.decoded(spark, base)
    return decode_orders(encode_orders(once))


def write_typed_topic(spark: SparkSession, base: str, topic_out: str, codec: str = "json", run_id: int = 0) -> DataFrame:
    """Encode the decoded orders back to serialized records under the order schema, write
    them as run `run_id` of the topic at `topic_out` (once), and return them decoded again
    from what was written.

    codec "json": keyed records with a JSON value; codec "avro": Avro container files.
    """
    decoded = inputs.decoded(spark, base)
    folder = batch_folder(topic_out, run_id)
    if codec == "avro":
        if not is_committed(spark, topic_out, run_id):
            write_typed(decoded, folder)
        return read_typed(spark, folder)
    write_batch(encode_orders(decoded), topic_out, run_id)
    return decode_orders(spark.read.parquet(folder))


def join_customers(spark: SparkSession, base: str) -> DataFrame:
    """Decoded orders with their current customer's name and address."""
    joined = enrich.join_customers(inputs.decoded(spark, base), inputs.current_customers(spark, base))
    return joined.select(
        "partition", "offset", "id", "customer_id", "product_id", "product_quantity", "total_amount",
        "customer_name", "customer_address",
    )


def enriched_orders(spark: SparkSession, base: str) -> DataFrame:
    """Decoded orders enriched with their current customer and product."""
    return inputs.enriched(spark, base)


def orders_below_limit(spark: SparkSession, base: str, limit: float = EXPENSIVE_ORDER_LIMIT) -> DataFrame:
    """Enriched orders under the expensive-order limit, filtered ahead of the lookups."""
    cheap = inputs.decoded(spark, base).filter(F.col("total_amount") < F.lit(limit))
    return enrich.enrich(cheap, inputs.current_customers(spark, base), inputs.current_products(spark, base), ("partition", "offset"))


def enriched_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Orders enriched with the customer and product versions current at each record's time."""
    return enriched_as_of_rows(spark, base)


def orphan_orders(spark: SparkSession, base: str) -> DataFrame:
    """Decoded orders dropped by enrichment because their customer or product is unknown."""
    return enrich.orphans(inputs.decoded(spark, base), inputs.current_customers(spark, base), inputs.current_products(spark, base))


def order_log_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Orders-topic records delivered more than once."""
    return totals.duplicate_records(inputs.order_records(spark, base))


def enriched_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Enriched orders whose amount differs from quantity times the current price."""
    return totals.price_drift(inputs.enriched(spark, base))


def daily_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Decoded orders, units and amount per UTC day of the record timestamp."""
    return totals.daily_summary(inputs.decoded(spark, base, keep=("timestamp",)))


def approx_buyers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct buyers per product."""
    return totals.approx_buyers(inputs.decoded(spark, base))


def order_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of decoded order amounts."""
    return totals.amount_quantiles(inputs.decoded(spark, base))


def heavy_hitter_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers placing at least one percent of all decoded orders."""
    return totals.heavy_hitters(inputs.decoded(spark, base))


def enriched_as_of_rows(spark: SparkSession, base: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """As-of enriched records carrying the record columns in `keep`."""
    orders = inputs.decoded(spark, base, keep=("timestamp",))
    cust = enrich.timed_versions(
        inputs.customers(spark, base), inputs.usable_customer_events(spark, base, distinct=False),
        ["id", "customer_name", "customer_address"],
    )
    prod = enrich.timed_versions(
        inputs.products(spark, base), inputs.usable_product_events(spark, base, distinct=False),
        ["id", "product_name", "product_cost"],
    )
    matched = enrich.enrich_as_of(
        orders, cust, prod, ["id", "customer_name", "customer_address"], ["id", "product_name", "product_cost"],
    )
    return enrich.enriched_of(matched, keep)


ORDER_LOG_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT "partition", "offset", key,
         CASE WHEN value IS NULL THEN 'missing value'
              WHEN ok IS NULL OR json_type(ok) <> 'OBJECT' THEN 'not a JSON object'
              WHEN coalesce(json_type(ok, '$.id') <> 'VARCHAR', true) THEN 'id missing or not a string'
              WHEN coalesce(json_type(ok, '$.total_amount') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT'), true)
                THEN 'total_amount missing or not a number'
              WHEN coalesce(json_type(ok, '$.product_id') <> 'VARCHAR', true) THEN 'product_id missing or not a string'
              WHEN coalesce(json_type(ok, '$.product_quantity') NOT IN ('UBIGINT', 'BIGINT'), true)
                OR TRY_CAST(json_extract(ok, '$.product_quantity') AS INTEGER) IS NULL
                THEN 'product_quantity missing or not an int'
              WHEN coalesce(json_type(ok, '$.customer_id') <> 'VARCHAR', true) THEN 'customer_id missing or not a string'
         END AS reason
  FROM (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS ok FROM order_log))
WHERE reason IS NOT NULL
"""


def order_log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Orders-topic records set aside by decoding, with partition, offset, key and reason."""
    return quarantined(inputs.order_records(spark, base))


def run_enrichment(
    spark: SparkSession,
    base: str,
    enriched_out: str,
    dead_letters_out: str,
    quarantine_out: str,
    run_id: int = 0,
    fail_on_incomplete: bool = False,
) -> dict:
    """The enrichment job over the whole topic: enriched orders keyed by order id, a dead
    letter for every match missing a required field (or, with `fail_on_incomplete`, the
    job fails before writing), and the undecodable records, each written once per `run_id`."""
    records = inputs.order_records(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orders = decode_orders(records, ("timestamp", "key", "value"))
        matched = enrich.lookup(orders, inputs.current_customers(spark, base), inputs.current_products(spark, base))
        matched = enrich.with_failed_records(matched).persist(StorageLevel.MEMORY_AND_DISK)
        if fail_on_incomplete:
            enrich.require_complete(matched)
        keep = ("partition", "offset", "timestamp")
        write_batch(enrich.enriched_of(matched, keep).withColumn("key", F.col("id")), enriched_out, run_id)
        letters = enrich.incomplete_of(matched).withColumn("key", F.lit(None).cast("string"))
        write_batch(letters, dead_letters_out, run_id)
        write_batch(quarantined(records), quarantine_out, run_id)
        matched.unpersist()
        return {
            "enriched": spark.read.parquet(batch_folder(enriched_out, run_id)).count(),
            "dead_letters": spark.read.parquet(batch_folder(dead_letters_out, run_id)).count(),
            "quarantined": spark.read.parquet(batch_folder(quarantine_out, run_id)).count(),
        }
    finally:
        records.unpersist()


PRODUCT_COST_AT_ORDER_SQL = "WITH " + ENRICHED_AS_OF_CTES + """
SELECT o."partition", o."offset", o.id, o.product_id, o.product_quantity, o.total_amount,
       pv.product_cost AS cost_at_order,
       """ + FLOOR_CENTS_SQL.format(x="(o.product_quantity * coalesce(pv.product_cost, 0.0))") + """ AS repriced,
       o.total_amount = """ + FLOOR_CENTS_SQL.format(x="(o.product_quantity * coalesce(pv.product_cost, 0.0))") + """ AS matches
FROM decoded o JOIN with_product p USING ("partition", "offset")
WHERE NOT pv.deleted
"""


def product_cost_at_order(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded order with the catalogue cost current at its own time, the amount that
    cost prices it at (a missing cost as 0.0, as intake prices), and whether they agree."""
    orders = inputs.decoded(spark, base, keep=("timestamp",))
    prod = enrich.timed_versions(
        inputs.products(spark, base), inputs.usable_product_events(spark, base, distinct=False),
        ["id", "product_name", "product_cost"],
    )
    priced = enrich.as_of_lookup(orders, "product_id", "timestamp", prod, ["id", "product_cost"])
    repriced = floor_to_cents(F.col("product_quantity"), F.coalesce(F.col("product_cost"), F.lit(0.0)))
    return priced.select(
        "partition",
        "offset",
        "id",
        "product_id",
        "product_quantity",
        "total_amount",
        F.col("product_cost").alias("cost_at_order"),
        repriced.alias("repriced"),
        (F.col("total_amount") == repriced).alias("matches"),
    )



WEEKLY_RETENTION_SQL = "WITH " + DECODED_SQL + """,
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM decoded),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_after,
       count(*) AS customers, any_value(cohort_size) AS cohort_size
FROM weeks JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
"""

LATE_ORDER_IMPACT_SQL = """
SELECT arrival, "partition", order_id, produced_at, arrived_at,
       CAST(floor((epoch_us(latest) - epoch_us(produced_at)) / 1000) AS BIGINT) AS lag_ms
FROM (SELECT *, max(produced_at) OVER (PARTITION BY "partition" ORDER BY arrival
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM order_arrivals)
WHERE produced_at < latest
"""


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the customers who first ordered in a week, how many ordered in each week since."""
    return totals.weekly_retention(inputs.decoded(spark, base, keep=("timestamp",)))


def late_order_impact(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose producer time lags records that arrived before them, and by how much."""
    arrivals = read_table(spark, base, "order_arrivals")
    return totals.late_arrivals(arrivals, quantile_bounds(arrivals, "arrival", range_count(arrivals)))
