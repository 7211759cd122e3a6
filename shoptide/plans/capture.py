"""Capture jobs: the customers and products tables and their change logs, turned into
keyed topic records, current tables, version histories and change reports."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.buckets import range_count
from shoptide.functions.records import CARD_MASK, extract_key_field as extract_key, mask_field as mask, set_schema_metadata as label, value_to_key as to_key
from shoptide.operators import cdc, dimension
from shoptide.plans import inputs
from shoptide.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA_NAME, PRODUCT_COLUMNS, PRODUCT_SCHEMA_NAME
from shoptide.sources.tables import scan_customers as read_customers, scan_products as read_products, staged

log = logging.getLogger(__name__)

# Default moment of the customers-table-as-of job: 2026-02-16 00:00:00 UTC.
DEFAULT_STATE_AT = dt.datetime(2026, 2, 16, tzinfo=dt.timezone.utc)

# ---------------------------------------------------------------- reference SQL fragments

USABLE_EVENTS_SQL = """
usable_{name} AS (
  SELECT DISTINCT ON (seq) seq, op, source, captured_at,
         CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM {log}
  WHERE struct_extract(source, 'db') = 'ecommerce' AND struct_extract(source, 'table') = '{table}'
    AND op IN ('c', 'u', 'd')
    AND (CASE WHEN op = 'd' THEN "before".id ELSE "after".id END) IS NOT NULL
)"""

USABLE_CUSTOMER_EVENTS_SQL = USABLE_EVENTS_SQL.format(name="customer_events", log="customer_cdc", table="customers")
USABLE_PRODUCT_EVENTS_SQL = USABLE_EVENTS_SQL.format(name="product_events", log="product_cdc", table="products")

CURRENT_CUSTOMERS_SQL = USABLE_CUSTOMER_EVENTS_SQL + """,
customer_versions AS (
  SELECT id, 0 AS rnk, CAST(0 AS BIGINT) AS seq, false AS deleted,
         customer_name, customer_email, customer_address, card_number, level
  FROM shop_customers
  UNION ALL
  SELECT image.id, 1, seq, op = 'd', image.customer_name, image.customer_email,
         image.customer_address, image.card_number, image.level
  FROM usable_customer_events
),
current_customers AS (
  SELECT id, customer_name, customer_email, customer_address, card_number, level
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rnk DESC, seq DESC) AS rn
        FROM customer_versions)
  WHERE rn = 1 AND NOT deleted
)"""

CURRENT_PRODUCTS_SQL = USABLE_PRODUCT_EVENTS_SQL + """,
product_versions AS (
  SELECT id, 0 AS rnk, CAST(0 AS BIGINT) AS seq, false AS deleted, product_name, product_cost
  FROM shop_products
  UNION ALL
  SELECT image.id, 1, seq, op = 'd', image.product_name, image.product_cost
  FROM usable_product_events
),
current_products AS (
  SELECT id, product_name, product_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rnk DESC, seq DESC) AS rn
        FROM product_versions)
  WHERE rn = 1 AND NOT deleted
)"""

SCAN_CUSTOMERS_SQL = """
SELECT id, customer_name, customer_email, customer_address, card_number, level FROM shop_customers
"""

SCAN_PRODUCTS_SQL = """
SELECT id, product_name, coalesce(product_cost, 0.0) AS product_cost FROM shop_products
"""

MASK_FIELD_SQL = """
SELECT id, customer_name, customer_email, customer_address,
       CASE WHEN card_number IS NOT NULL THEN '**** **** **** ****' END AS card_number, level
FROM shop_customers
"""

CDC_ROUTE_TABLES_SQL = """
SELECT seq, 'demo.' || struct_extract(source, 'db') || '.' || struct_extract(source, 'table') AS topic
FROM customer_cdc
WHERE struct_extract(source, 'db') = 'ecommerce' AND struct_extract(source, 'table') = 'customers'
UNION ALL
SELECT seq, 'demo.' || struct_extract(source, 'db') || '.' || struct_extract(source, 'table') AS topic
FROM product_cdc
WHERE struct_extract(source, 'db') = 'ecommerce' AND struct_extract(source, 'table') = 'products'
"""

CDC_UNWRAP_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """
SELECT seq, image.id AS id, image.customer_name AS customer_name, image.customer_email AS customer_email,
       image.customer_address AS customer_address, image.card_number AS card_number, image.level AS level,
       CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM usable_customer_events
"""

CDC_TOMBSTONES_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """
SELECT seq, 0 AS pos, image.id AS key, true AS value_present FROM usable_customer_events
UNION ALL
SELECT seq, 1 AS pos, image.id AS key, false AS value_present FROM usable_customer_events WHERE op = 'd'
"""

VALUE_TO_KEY_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """
SELECT seq, {'id': image.id} AS key FROM usable_customer_events
"""

EXTRACT_KEY_FIELD_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """
SELECT seq, image.id AS key FROM usable_customer_events
"""

CDC_SKIP_MALFORMED_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """
SELECT seq, op, image.id AS id FROM usable_customer_events
"""

CDC_NORMALIZE_SQL = """
SELECT DISTINCT ON (seq) seq, op, coalesce("after".id, "before".id) AS id,
       CAST("after".product_cost AS DOUBLE) AS product_cost,
       make_timestamp(CAST(floor(epoch_us(captured_at) / 1000) AS BIGINT) * 1000) AS captured_at
FROM product_cdc
"""

DIMENSION_LATEST_SQL = "WITH " + CURRENT_CUSTOMERS_SQL + "\nSELECT * FROM current_customers\n"

PRODUCT_LATEST_SQL = "WITH " + CURRENT_PRODUCTS_SQL + "\nSELECT * FROM current_products\n"

CUSTOMER_HISTORY_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """,
positions AS (
  SELECT id, CAST(-9223372036854775808 AS BIGINT) AS pos, NULL::BIGINT AS event_seq, true AS is_version,
         CAST(0 AS BIGINT) AS valid_from, customer_name, customer_email, customer_address, card_number, level
  FROM shop_customers
  UNION ALL
  SELECT image.id, seq, seq, op <> 'd', seq, image.customer_name, image.customer_email,
         image.customer_address, image.card_number, image.level
  FROM usable_customer_events
)
SELECT id, valid_from, valid_to, customer_name, customer_email, customer_address, card_number, level
FROM (SELECT *, min(event_seq) OVER (PARTITION BY id ORDER BY pos
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
      FROM positions)
WHERE is_version
"""

CUSTOMER_STATE_AT_SQL = "WITH " + CURRENT_CUSTOMERS_SQL.replace(
    "FROM usable_customer_events\n),",
    "FROM usable_customer_events\n  WHERE struct_extract(source, 'ts_ms') <= 1771200000000\n),",
) + "\nSELECT * FROM current_customers\n"

PRODUCT_PRICE_HISTORY_SQL = "WITH " + USABLE_PRODUCT_EVENTS_SQL.replace(
    "SELECT DISTINCT ON (seq) seq, op,", 'SELECT DISTINCT ON (seq) seq, op, "before", "after",', 1
) + """
SELECT seq, "after".id AS id, "before".product_cost AS old_cost, "after".product_cost AS new_cost,
       struct_extract(source, 'ts_ms') AS changed_at
FROM usable_product_events
WHERE op = 'u' AND "before".product_cost IS DISTINCT FROM "after".product_cost
"""

CDC_LATE_EVENTS_SQL = """
WITH events AS (
  SELECT DISTINCT ON (seq) seq, coalesce("after".id, "before".id) AS id, captured_at FROM customer_cdc
), scanned AS (
  SELECT *, max(captured_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM events
)
SELECT seq, id, captured_at, CAST(floor((epoch_us(prev) - epoch_us(captured_at)) / 1000) AS BIGINT) AS lag_ms
FROM scanned WHERE captured_at < prev
"""

CDC_CHANGE_COUNTS_SQL = """
WITH events AS (
  SELECT DISTINCT ON (seq) 'c' AS log, seq, op, source FROM customer_cdc
  UNION ALL
  SELECT DISTINCT ON (seq) 'p' AS log, seq, op, source FROM product_cdc
)
SELECT struct_extract(source, 'db') AS db, struct_extract(source, 'table') AS table_name, op,
       make_timestamp(CAST(floor(struct_extract(source, 'ts_ms') / 3600000) AS BIGINT) * 3600000000) AS hour,
       count(*) AS events
FROM events GROUP BY ALL
"""

STATE_KEYS_SQL = "WITH " + CURRENT_CUSTOMERS_SQL + ",\n" + CURRENT_PRODUCTS_SQL + """
SELECT 'customers' AS store, id AS key FROM current_customers
UNION ALL
SELECT 'products' AS store, id AS key FROM current_products
"""

CDC_SNAPSHOT_SQL = """
SELECT id, 'r' AS op,
       {'id': id, 'customer_name': customer_name, 'customer_email': customer_email,
        'customer_address': customer_address, 'card_number': card_number, 'level': level} AS "after",
       least(CAST(0 AS BIGINT), coalesce((SELECT min(seq) FROM customer_cdc) - 1, 0)) AS seq
FROM shop_customers
"""

# ------------------------------------------------------------------------------ the jobs


def scan_customers(spark: SparkSession, base: str) -> DataFrame:
    """The whole customers table, six columns, card numbers unmasked."""
    return read_customers(spark, base)


def scan_products(spark: SparkSession, base: str) -> DataFrame:
    """The products table as intake reads it: a null cost reads as 0.0."""
    return read_products(spark, base)


def mask_field(spark: SparkSession, base: str) -> DataFrame:
    """Customers with every non-null card number replaced by the fixed mask."""
    return mask(inputs.customers(spark, base), "card_number", CARD_MASK)


def cdc_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each customers-table row once as a snapshot read, positioned before every change."""
    events = inputs.customer_events(spark, base)
    return cdc.snapshot_events(inputs.customers(spark, base), CUSTOMER_COLUMNS, cdc.seq_below(events))


def cdc_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """The customers snapshot followed by every captured change of the table, one per seq."""
    return cdc.change_feed(
        inputs.customers(spark, base), inputs.customer_events(spark, base), inputs.DB, inputs.CUSTOMERS, CUSTOMER_COLUMNS
    )


def cdc_route_tables(spark: SparkSession, base: str) -> DataFrame:
    """Change events of the captured tables only, with the topic each is routed to."""
    customers = cdc.route_tables(inputs.customer_events(spark, base), [(inputs.DB, inputs.CUSTOMERS)])
    products = cdc.route_tables(inputs.product_events(spark, base), [(inputs.DB, inputs.PRODUCTS)])
    return customers.select("seq", "topic").unionByName(products.select("seq", "topic"))


def cdc_unwrap(spark: SparkSession, base: str) -> DataFrame:
    """Usable customer events flattened to their row image plus `__deleted`."""
    return cdc.unwrap(inputs.usable_customer_events(spark, base), CUSTOMER_COLUMNS)


def cdc_tombstones(spark: SparkSession, base: str) -> DataFrame:
    """One record per usable customer event and a tombstone after each delete."""
    unwrapped = cdc.unwrap(inputs.usable_customer_events(spark, base), CUSTOMER_COLUMNS)
    records = unwrapped.select(
        F.col("id").alias("key"), F.struct(*CUSTOMER_COLUMNS, "__deleted").alias("value"), "seq"
    )
    return cdc.with_tombstones(records).select(
        "seq", F.col("pos").cast("int").alias("pos"), "key", F.col("value").isNotNull().alias("value_present")
    )


def value_to_key(spark: SparkSession, base: str) -> DataFrame:
    """Customer records keyed by a struct of their value's id."""
    usable = inputs.usable_customer_events(spark, base).select("seq", F.col("image").alias("value"))
    return to_key(usable, "value", ("id",)).select("seq", "key")


def extract_key_field(spark: SparkSession, base: str) -> DataFrame:
    """Customer records with the struct key turned into the scalar id."""
    return extract_key(value_to_key(spark, base), "id")


def set_schema_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Unwrapped customer records whose value columns carry the schema name and version 1."""
    unwrapped = cdc_unwrap(spark, base)
    return label(unwrapped, [c for c in unwrapped.columns if c != "seq"], CUSTOMER_SCHEMA_NAME, 1)


def cdc_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Product changes with the cost as a double and capture time cut to milliseconds."""
    return cdc.normalize_values(inputs.product_events(spark, base))


def _captured(what: str, job: Callable[[Observation], DataFrame]) -> DataFrame:
    """The rows of a capture job, written once; the malformed events that it skipped on the way
    are counted by the same run and reported in a warning."""
    observation = Observation()
    rows = staged(job(observation), f"captured-{what}")
    cdc.report_skipped(observation, what)
    return rows


def cdc_skip_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed customer change events; a warning tells how many malformed ones were skipped."""
    events = inputs.customer_events(spark, base)
    return _captured(
        inputs.CUSTOMERS, lambda seen: cdc.well_formed_events(events, inputs.DB, inputs.CUSTOMERS, seen)
    )


def cdc_customers(spark: SparkSession, base: str) -> DataFrame:
    """Records of the customers topic: snapshot, changes and tombstones, cards masked. A
    warning tells how many malformed events were skipped."""
    table, events = inputs.customers(spark, base), inputs.customer_events(spark, base)
    return _captured(
        inputs.CUSTOMERS,
        lambda seen: cdc.capture_records(
            table, events, inputs.DB, inputs.CUSTOMERS, CUSTOMER_COLUMNS, CUSTOMER_SCHEMA_NAME, "card_number", seen
        ),
    )


def cdc_products(spark: SparkSession, base: str) -> DataFrame:
    """Records of the products topic: snapshot, changes and tombstones. A warning tells how
    many malformed events were skipped."""
    table, events = inputs.products(spark, base), inputs.product_events(spark, base)
    return _captured(
        inputs.PRODUCTS,
        lambda seen: cdc.capture_records(
            table, events, inputs.DB, inputs.PRODUCTS, PRODUCT_COLUMNS, PRODUCT_SCHEMA_NAME, observation=seen
        ),
    )


def dimension_latest(spark: SparkSession, base: str) -> DataFrame:
    """The current customers table, from the snapshot and the change log."""
    return inputs.current_customers(spark, base)


def product_latest(spark: SparkSession, base: str) -> DataFrame:
    """The current products table, from the snapshot and the change log."""
    return inputs.current_products(spark, base)


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every customer with the log positions it held between."""
    usable = inputs.usable_customer_events(spark, base)
    bounds = inputs.seq_bounds(inputs.customer_events(spark, base))
    return dimension.history(inputs.customers(spark, base), usable, CUSTOMER_COLUMNS, bounds)


def customer_state_at(spark: SparkSession, base: str, at: dt.datetime = DEFAULT_STATE_AT) -> DataFrame:
    """The customers table as it stood at `at` (commit times at or before it apply)."""
    at_ms = int(at.timestamp() * 1000)
    usable = inputs.usable_customer_events(spark, base, distinct=False).filter(F.col("source.ts_ms") <= F.lit(at_ms))
    return dimension.latest_rows(inputs.customers(spark, base), usable, CUSTOMER_COLUMNS)


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Every product price change with its old and new cost."""
    return dimension.price_changes(inputs.usable_product_events(spark, base))


def cdc_late_events(spark: SparkSession, base: str) -> DataFrame:
    """Customer change events captured later than events that follow them in the log."""
    events = inputs.customer_events(spark, base)
    return cdc.late_events(events, range_count(events))


def cdc_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of captured change events by database, table and operation."""
    return cdc.change_counts(
        ("customer_cdc", inputs.customer_events(spark, base)), ("product_cdc", inputs.product_events(spark, base))
    )


def state_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys held in the customer and product lookup stores."""
    return dimension.store_keys(
        customers=inputs.current_customers(spark, base), products=inputs.current_products(spark, base)
    )


_CUSTOMER_STRUCT_SQL = (
    "STRUCT(id VARCHAR, customer_name VARCHAR, customer_email VARCHAR, customer_address VARCHAR, "
    "card_number VARCHAR, level VARCHAR)"
)

CDC_CHANGE_FEED_SQL = f"""
WITH changes AS (
  SELECT * FROM customer_cdc
  WHERE struct_extract(source, 'db') = 'ecommerce' AND struct_extract(source, 'table') = 'customers'
)
SELECT least(CAST(0 AS BIGINT), coalesce((SELECT min(seq) FROM changes) - 1, 0)) AS seq, 'r' AS op, id,
       CAST(NULL AS {_CUSTOMER_STRUCT_SQL}) AS "before",
       {{'id': id, 'customer_name': customer_name, 'customer_email': customer_email,
        'customer_address': customer_address, 'card_number': card_number, 'level': level}} AS "after"
FROM shop_customers
UNION ALL
SELECT DISTINCT ON (seq) seq, op, CASE WHEN "after" IS NOT NULL THEN "after".id ELSE "before".id END AS id,
       "before", "after"
FROM changes
"""

CDC_CUSTOMERS_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL + """,
records AS (
  SELECT id AS key, id, customer_name, customer_email, customer_address, card_number, level,
         'false' AS deleted, CAST(0 AS BIGINT) AS seq
  FROM shop_customers
  UNION ALL
  SELECT image.id, image.id, image.customer_name, image.customer_email, image.customer_address,
         image.card_number, image.level, CASE WHEN op = 'd' THEN 'true' ELSE 'false' END, seq
  FROM usable_customer_events
)
SELECT key, {'id': id, 'customer_name': customer_name, 'customer_email': customer_email,
             'customer_address': customer_address,
             'card_number': CASE WHEN card_number IS NOT NULL THEN '**** **** **** ****' END,
             'level': level, '__deleted': deleted} AS value, seq, 0 AS pos
FROM records
UNION ALL
SELECT key, NULL AS value, seq, 1 AS pos FROM records WHERE deleted = 'true'
"""

CDC_PRODUCTS_SQL = "WITH " + USABLE_PRODUCT_EVENTS_SQL + """,
records AS (
  SELECT id AS key, id, product_name, product_cost, 'false' AS deleted, CAST(0 AS BIGINT) AS seq
  FROM shop_products
  UNION ALL
  SELECT image.id, image.id, image.product_name, image.product_cost,
         CASE WHEN op = 'd' THEN 'true' ELSE 'false' END, seq
  FROM usable_product_events
)
SELECT key, {'id': id, 'product_name': product_name, 'product_cost': product_cost, '__deleted': deleted} AS value,
       seq, 0 AS pos
FROM records
UNION ALL
SELECT key, NULL AS value, seq, 1 AS pos FROM records WHERE deleted = 'true'
"""


SKIPPED_CHANGE_EVENTS_SQL = """
WITH events AS (
  SELECT DISTINCT ON (seq) 'customers' AS table_name, seq, op,
         (CASE WHEN op = 'd' THEN "before" ELSE "after" END) IS NULL AS no_image,
         (CASE WHEN op = 'd' THEN "before".id ELSE "after".id END) IS NULL AS no_id
  FROM customer_cdc
  WHERE struct_extract(source, 'db') = 'ecommerce' AND struct_extract(source, 'table') = 'customers'
  UNION ALL
  SELECT DISTINCT ON (seq) 'products', seq, op,
         (CASE WHEN op = 'd' THEN "before" ELSE "after" END) IS NULL,
         (CASE WHEN op = 'd' THEN "before".id ELSE "after".id END) IS NULL
  FROM product_cdc
  WHERE struct_extract(source, 'db') = 'ecommerce' AND struct_extract(source, 'table') = 'products'
)
SELECT * FROM (
  SELECT table_name, seq, op,
         CASE WHEN op IS NULL THEN 'missing op'
              WHEN op NOT IN ('c', 'u', 'd') THEN 'unknown op'
              WHEN no_image THEN 'missing row image'
              WHEN no_id THEN 'row image without id' END AS reason
  FROM events)
WHERE reason IS NOT NULL
"""


def skipped_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Change events of both captured tables that capture skips, each with its reason."""
    customers = cdc.malformed_events(inputs.customer_events(spark, base), inputs.DB, inputs.CUSTOMERS)
    products = cdc.malformed_events(inputs.product_events(spark, base), inputs.DB, inputs.PRODUCTS)
    return customers.unionByName(products)


def skipped_event_counts(spark: SparkSession, base: str) -> dict[str, int]:
    """Malformed change events of each captured table, counted while capturing."""
    out = {}
    for name, events in (
        (inputs.CUSTOMERS, inputs.customer_events(spark, base)),
        (inputs.PRODUCTS, inputs.product_events(spark, base)),
    ):
        obs = Observation(f"skipped_{name}")
        cdc.well_formed_events(events, inputs.DB, name, obs).write.format("noop").mode("overwrite").save()
        out[name] = cdc.report_skipped(obs, name)
    return out


LEVEL_CHANGES_SQL = "WITH " + USABLE_CUSTOMER_EVENTS_SQL.replace(
    "SELECT DISTINCT ON (seq) seq, op,", 'SELECT DISTINCT ON (seq) seq, op, "before", "after",', 1
) + """
SELECT seq, "after".id AS id, "before".level AS old_level, "after".level AS new_level,
       struct_extract(source, 'ts_ms') AS changed_at
FROM usable_customer_events
WHERE op = 'u' AND "before".level IS DISTINCT FROM "after".level
"""


def level_changes(spark: SparkSession, base: str) -> DataFrame:
    """Customer updates that change the level, from and to, to follow loyalty moves."""
    return dimension.field_changes(inputs.usable_customer_events(spark, base), "level")


_ACCOUNT_SQL = """
SELECT '{table}' AS table_name, (SELECT count(*) FROM shop_{table}) AS snapshot, count(*) AS events,
       count(*) - count(DISTINCT seq) AS copies,
       count(DISTINCT seq) FILTER (WHERE NOT captured) AS not_captured,
       count(DISTINCT seq) FILTER (WHERE captured) - (SELECT count(*) FROM {usable}) AS skipped,
       (SELECT count(*) FROM {usable}) AS published,
       (SELECT count(*) FROM {usable} WHERE op = 'd') AS tombstones,
       (SELECT count(*) FROM ({records})) AS records
FROM (SELECT seq, coalesce(struct_extract(source, 'db') = 'ecommerce'
                           AND struct_extract(source, 'table') = '{table}', false) AS captured FROM {log})
"""

CAPTURE_RECONCILIATION_SQL = (
    "WITH " + USABLE_CUSTOMER_EVENTS_SQL + "," + USABLE_PRODUCT_EVENTS_SQL
    + _ACCOUNT_SQL.format(table="customers", log="customer_cdc", usable="usable_customer_events", records=CDC_CUSTOMERS_SQL)
    + "UNION ALL"
    + _ACCOUNT_SQL.format(table="products", log="product_cdc", usable="usable_product_events", records=CDC_PRODUCTS_SQL)
)


def capture_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What became of every change event of both tables, and how many records that makes.

    One row per table; the records are counted from the topics' own records, so the figures
    check each other. Skipped events are reported as a warning.
    """
    accounts = []
    for name, table, events, records in (
        (inputs.CUSTOMERS, inputs.customers, inputs.customer_events, cdc_customers),
        (inputs.PRODUCTS, inputs.products, inputs.product_events, cdc_products),
    ):
        found = cdc.event_accounts(events(spark, base), inputs.DB, name)
        snapshot, topic = (df(spark, base).agg(F.count(F.lit(1))).scalar() for df in (table, records))
        accounts.append(found.select(F.lit(name).alias("table_name"), snapshot.alias("snapshot"), "*", topic.alias("records")))
    both = accounts[0].unionByName(accounts[1])
    rows = both.collect()
    for row in rows:
        if row.skipped:
            log.warning("skipped %d malformed %s change events", row.skipped, row.table_name)
    return spark.createDataFrame(rows, both.schema)
