"""Order enrichment: attach the customer and the product to every decoded order.

Lookups are inner equi-joins on exact, case-sensitive ids. The join strategy is left to
adaptive execution: a dimension measured small at run time is broadcast, a large one is
sort-merge joined, and a customer that places a large share of the orders has its join
partition split across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.buckets import quantile_bounds, range_bucket
from shoptide.functions.records import dead_letter
from shoptide.sources.tables import staged

DEAD_LETTER_SOURCE = "orders-enrichment"
REQUIRED_MESSAGE = "Enriched order is missing a required field"


def _customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("_cid"),
        F.col("customer_name"),
        F.col("customer_address"),
        *([F.col("level")] if "level" in customers.columns else []),
    )


def _product_side(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("_pid"), "product_name", "product_cost")


def attach_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer's name, address (and level when the table has it);
    orders of unknown customers drop out."""
    side = _customer_side(customers)
    return orders.join(side, orders["customer_id"] == side["_cid"], "inner").drop("_cid")


def attach_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with their product's name and cost; orders of unknown products drop out."""
    side = _product_side(products)
    return orders.join(side, orders["product_id"] == side["_pid"], "inner").drop("_pid")


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their current customer's name and address; unknown customers drop out."""
    return attach_customers(orders, customers.drop("level"))


def _enriched_projection() -> list:
    return [
        F.col("id"),
        F.struct(
            F.col("product_name").alias("name"),
            F.col("product_quantity").alias("qty"),
            F.col("product_cost").alias("price"),
        ).alias("purchased_item"),
        F.col("total_amount"),
        F.col("customer_id"),
        F.col("customer_name"),
        F.col("customer_address").alias("delivery_address"),
    ]


def _complete() -> Column:
    return (
        F.col("customer_name").isNotNull()
        & F.col("customer_address").isNotNull()
        & F.col("product_name").isNotNull()
        & F.col("product_cost").isNotNull()
    )


def lookup(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders matched to both lookups, before the record check; keeps order columns."""
    return attach_products(attach_customers(orders, customers), products)


def complete_matches(matched: DataFrame) -> DataFrame:
    """Matched rows whose customer and product carry every field an enriched record needs."""
    return matched.filter(_complete())


def enriched_of(matched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched records of matched orders whose required fields are all present.

    `total_amount` is copied from the order, not recomputed; `keep` carries extra columns.
    """
    return matched.filter(_complete()).select(*keep, *_enriched_projection())


def with_failed_records(matched: DataFrame) -> DataFrame:
    """Matched orders that carry their record's text (`value`) only where a dead letter needs it."""
    return matched.withColumn("value", F.when(~_complete(), F.col("value")))


def incomplete_of(matched: DataFrame, clock: Column | None = None) -> DataFrame:
    """Dead letters of matched orders that cannot form an enriched record (a required field is
    null). `matched` carries the `key` and `value` of each order's record."""
    letter = dead_letter(DEAD_LETTER_SOURCE, F.lit(REQUIRED_MESSAGE), F.col("key"), F.col("value"), clock)
    return matched.filter(~_complete()).select(*letter)


def failed_records(
    parsed: DataFrame, reason: Column, customers: DataFrame, products: DataFrame, clock: Column | None = None
) -> DataFrame:
    """Dead letters of all topic records that enrichment can't process.

    `parsed` holds whole records with `order` and `decodes`; `reason` says why one doesn't
    decode. A record that decodes is here if it matches a customer and a product and one of
    them lacks a required field. Each record is parsed once.
    """
    decoded = F.when(F.col("decodes"), F.col("order"))
    records = parsed.select(
        "key", "value", "decodes", reason.alias("reason"), decoded["customer_id"].alias("customer_id"),
        decoded["product_id"].alias("product_id"),
    )
    customer, product = _customer_side(customers), _product_side(products)
    looked_up = records.join(customer, F.col("customer_id") == F.col("_cid"), "left").join(
        product, F.col("product_id") == F.col("_pid"), "left"
    )
    matches = F.col("_cid").isNotNull() & F.col("_pid").isNotNull()
    message = F.coalesce("reason", F.lit(REQUIRED_MESSAGE))
    return looked_up.filter(~F.col("decodes") | (matches & ~_complete())).select(
        *dead_letter(DEAD_LETTER_SOURCE, message, F.col("key"), F.col("value"), clock)
    )


def known_ids(table: DataFrame, usable: DataFrame) -> DataFrame:
    """Every id that a table or its change log ever held, once."""
    return table.select("id").where("id is not null").union(usable.select("id")).distinct()


def _plain_id(given: Column) -> Column:
    return F.lower(F.trim(given))


def recovered(orders: DataFrame, known: DataFrame, customers: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched records of orders whose customer id is mistyped, with the id they gave.

    An id is mistyped when it is none of `known` but equals one after removing the spaces at
    both ends and lower-casing. If it equals several, nobody can tell whose order it is, and
    the order stays out; so do orders of customers that no longer exist.
    """
    alike = known.groupBy(_plain_id(F.col("id")).alias("_plain")).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    sides = _customer_side(customers).join(alike.where("n = 1"), F.col("_cid") == F.col("id")).drop("id", "n")
    unknown = orders.withColumnRenamed("customer_id", "given_customer_id")
    unknown = unknown.join(known.select(F.col("id").alias("_known")), F.col("given_customer_id") == F.col("_known"), "left_anti")
    matched = unknown.join(sides, _plain_id(F.col("given_customer_id")) == F.col("_plain"))
    matched = attach_products(matched.withColumn("customer_id", F.col("_cid")), products)
    return matched.filter(_complete()).select(*keep, *_enriched_projection(), "given_customer_id")


class IncompleteRecordError(ValueError):
    """Matched orders whose customer or product lacks a field the enriched record requires."""


def require_complete(matched: DataFrame) -> None:
    """Raise when any matched order would form an incomplete enriched record."""
    missing = matched.filter(~_complete()).count()
    if missing:
        raise IncompleteRecordError(f"{missing} matched orders lack a required customer or product field")


def enrich(orders: DataFrame, customers: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched orders against the current customer and product tables."""
    return enriched_of(lookup(orders, customers, products), keep)


def orphans(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose customer or product is unknown, with a flag per failed lookup."""
    cust = customers.select(F.col("id").alias("_cid"), F.lit(True).alias("_has_c"))
    prod = products.select(F.col("id").alias("_pid"), F.lit(True).alias("_has_p"))
    flagged = orders.join(cust, orders["customer_id"] == cust["_cid"], "left").join(
        prod, F.col("product_id") == prod["_pid"], "left"
    )
    return (
        flagged.withColumn("missing_customer", F.col("_has_c").isNull())
        .withColumn("missing_product", F.col("_has_p").isNull())
        .filter(F.col("missing_customer") | F.col("missing_product"))
        .select("partition", "offset", "id", "customer_id", "product_id", "missing_customer", "missing_product")
    )


# A key with more facts and versions than this has them cut into time ranges of about as many.
KEY_ROWS = 50_000


def _earlier_versions(rows: DataFrame, split: DataFrame, ranges: int) -> DataFrame:
    """What was current before each time range of the keys in `split`: _id, _range, _earlier."""
    # Every range of a key needs a row, also one in which nothing changed.
    parts = split.select("_key", F.explode(F.sequence(F.lit(0), F.lit(ranges))).alias("_part"))
    changed = rows.where("_split is not null and not _is_fact").groupBy("_key", "_part").agg(F.max("_version").alias("_version"))
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("_version").over(before).alias("_earlier")
    return parts.join(changed, ["_key", "_part"], "left").select(F.col("_key").alias("_id"), F.col("_part").alias("_range"), earlier)


def as_of_lookup(
    facts: DataFrame, fact_key: str, fact_time: str, versions: DataFrame, columns: list[str], most: int = KEY_ROWS
) -> DataFrame:
    """Attach to each fact the version of `versions` current at the fact's time.

    versions: id, time_us (null for snapshot rows), _rank (0 snapshot, 1 event), seq,
    deleted, row. The current version is the one with the highest (rank, seq) among
    versions at or before the fact's time; a change at the same instant comes first. Facts
    without a current version drop out.

    Facts and versions of a key are put in one order of time, and the highest version so far
    goes along with it. No fact ever meets more than one version, so a key may have very many
    of both. They are staged first, which reads the facts once. Keys with over `most` rows are
    split into time ranges, each of which begins with what was current before it.
    """
    lowest = F.lit(-(2**63)).cast("long")
    changes = versions.select(
        F.col("id").alias("_key"),
        F.coalesce("time_us", lowest).alias("_time"),
        F.lit(False).alias("_is_fact"),
        F.struct("_rank", "seq", "deleted", "row").alias("_version"),
    )
    timed = facts.withColumns(
        {"_key": F.col(fact_key), "_time": F.coalesce(F.unix_micros(fact_time), lowest), "_is_fact": F.lit(True)}
    )
    rows = staged(timed.unionByName(changes, allowMissingColumns=True).where("_key is not null"), "facts-and-versions")

    split = staged(rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most), "split-keys")
    largest = split.agg(F.max("n")).first()[0] or 0
    times = rows.join(split, "_key", "left_semi").where(F.col("_time") > lowest)
    bounds = quantile_bounds(times, "_time", math.ceil(largest / most)) if largest else []

    so_far = Window.partitionBy("_key", "_part").orderBy("_time", "_is_fact").rowsBetween(Window.unboundedPreceding, 0)
    if bounds:
        rows = rows.join(split.select(F.col("_key").alias("_split")), F.col("_key") == F.col("_split"), "left")
        part = F.when(F.col("_split").isNull(), F.lit(0)).otherwise(range_bucket(F.col("_time"), bounds))
        rows = rows.withColumn("_part", part)
        earlier = staged(_earlier_versions(rows, split, len(bounds)), "earlier-versions")
        found = rows.withColumn("_current", F.max("_version").over(so_far)).where("_is_fact")
        found = found.join(earlier, (F.col("_key") == F.col("_id")) & (F.col("_part") == F.col("_range")), "left")
        found = found.withColumn("_current", F.greatest("_earlier", "_current"))
    else:
        found = rows.withColumn("_part", F.lit(0)).withColumn("_current", F.max("_version").over(so_far)).where("_is_fact")
    found = found.where(F.col("_current").isNotNull() & ~F.col("_current.deleted"))
    return found.select(*facts.columns, *[F.col("_current.row").getField(c).alias(c) for c in columns if c != "id"])


def timed_versions(table: DataFrame, usable: DataFrame, columns: list[str]) -> DataFrame:
    """Versions of a dimension with the commit time (micros) from which each applies."""
    snap = table.select(
        "id",
        F.lit(None).cast("long").alias("time_us"),
        F.lit(0).alias("_rank"),
        F.lit(0).cast("long").alias("seq"),
        F.lit(False).alias("deleted"),
        F.struct(*[F.col(c) for c in columns]).alias("row"),
    )
    changes = usable.select(
        "id",
        (F.col("source.ts_ms") * 1000).alias("time_us"),
        F.lit(1).alias("_rank"),
        "seq",
        "deleted",
        F.struct(*[F.col("image").getField(c).alias(c) for c in columns]).alias("row"),
    )
    return snap.unionByName(changes)


def enrich_as_of(
    orders: DataFrame,
    customer_versions: DataFrame,
    product_versions: DataFrame,
    customer_columns: list[str],
    product_columns: list[str],
    time_col: str = "timestamp",
) -> DataFrame:
    """Enriched orders, each seeing the customer and product versions current at its own
    `time_col`. A customer deleted by then is a miss; recreated later, it matches again."""
    with_customer = as_of_lookup(orders, "customer_id", time_col, customer_versions, customer_columns)
    return as_of_lookup(with_customer, "product_id", time_col, product_versions, product_columns)
