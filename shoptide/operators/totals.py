"""Per-customer totals and order reports.

Totals fold enriched orders per customer: the count of records (a redelivered order counts
again), the exact decimal sum of their amounts, and the name from the record latest in
(timestamp, partition, offset) order. Grouped aggregates fold map-side before the shuffle,
so a customer with a large share of orders costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions.money import beyond_cents, cents, exact_sum, floor_to_cents, joined_sum
from shoptide.operators import enrich
from shoptide.operators.scan import Running, prefix_scan

RECORD_ORDER = ("timestamp", "partition", "offset")


def record_position() -> Column:
    """Position of a topic record in time: (timestamp, partition, offset)."""
    return F.struct(*[F.col(c) for c in RECORD_ORDER])


def customer_totals(enriched: DataFrame) -> DataFrame:
    """customer_id, customer_name (latest), num_orders, total_amount per customer.

    `enriched` carries timestamp, partition and offset of each record.
    """
    return enriched.groupBy("customer_id").agg(
        F.max_by("customer_name", record_position()).alias("customer_name"),
        F.count(F.lit(1)).cast("int").alias("num_orders"),
        exact_sum(F.col("total_amount")).alias("total_amount"),
    )


def folded_matches(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders folded per (customer, product) before the lookups, then matched to the
    current customer and product the way enrichment matches single orders.

    Counts, units and cents fold map-side, so a customer with a large share of the orders
    reaches the lookups as one row per product and task instead of as all of its orders;
    the joins and the per-customer fold that follow then move folded rows only.
    Columns: customer_id, product_id, _orders, _units, _cents, the customer's name,
    address and level, the product's name and cost.
    """
    pairs = orders.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("product_quantity").alias("_units"),
        F.sum(cents(F.col("total_amount"))).alias("_cents"),
        F.sum(beyond_cents(F.col("total_amount"))).alias("_beyond"),
    )
    return enrich.complete_matches(enrich.lookup(pairs, customers, products))


def totals_of_folded(folded: DataFrame) -> DataFrame:
    """Per-customer totals from folded matches; the name is the current table's, the
    same on every enriched order of the customer."""
    return folded.groupBy("customer_id", "customer_name").agg(
        F.sum("_orders").cast("int").alias("num_orders"),
        joined_sum(F.sum("_cents"), F.sum("_beyond")).alias("total_amount"),
    )


def revenue_by_product_folded(folded: DataFrame) -> DataFrame:
    """Orders, units and amount per product from folded matches."""
    return folded.groupBy("product_id", "product_name").agg(
        F.sum("_orders").cast("long").alias("orders"),
        F.sum("_units").cast("long").alias("units"),
        joined_sum(F.sum("_cents"), F.sum("_beyond")).alias("amount"),
    )


def revenue_by_level_folded(folded: DataFrame) -> DataFrame:
    """Distinct customers, orders and amount per customer level from folded matches."""
    return folded.groupBy("level").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sum("_orders").cast("long").alias("orders"),
        joined_sum(F.sum("_cents"), F.sum("_beyond")).alias("amount"),
    )


def running_totals(enriched: DataFrame, bounds: list[int]) -> DataFrame:
    """After every enriched record, its customer's count and amount so far.

    Runs per customer and time range (see `prefix_scan`); `bounds` cut the record
    timestamps in microseconds. The last row of a customer equals its totals.
    """
    staged = enriched.withColumn("_ts", F.unix_micros("timestamp")).withColumns(
        {"_cents": cents(F.col("total_amount")), "_large": beyond_cents(F.col("total_amount"))}
    )
    scanned = prefix_scan(
        staged,
        ["customer_id"],
        ["_ts", "partition", "offset"],
        [
            Running("_n", "count", F.lit(1)),
            Running("_amount", "sum", F.col("_cents")),
            Running("_beyond", "sum", F.col("_large")),
        ],
        bounds,
    )
    return scanned.select(
        "partition",
        "offset",
        "customer_id",
        "customer_name",
        F.col("_n").cast("int").alias("num_orders"),
        joined_sum(F.col("_amount"), F.col("_beyond")).alias("total_amount"),
        *[c for c in ("timestamp",) if c in enriched.columns],
    )


def top_by_amount(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest total, ties by customer id; rank is 1-based.

    `orderBy(...).limit(k)` keeps a top-k per task and merges them, so only k rows per
    task ever move; the rank is then numbered over those k rows.
    """
    top = totals.orderBy(F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "customer_name", "num_orders", "total_amount")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def daily_summary(orders: DataFrame) -> DataFrame:
    """Orders, units and amount per UTC day of the record timestamp."""
    return orders.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_quantity").cast("long").alias("units"),
        exact_sum(F.col("total_amount")).alias("amount"),
    )


def approx_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per product from mergeable HLL sketches.

    Sketches fold per task and merge after the shuffle; a sketch holds exact values while
    small, so low counts come out exact, and lg_config_k 14 keeps the relative error near 0.8%.
    """
    return orders.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_config_k)).cast("double").alias("buyers")
    )


def amount_quantiles(orders: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order amounts (values present in the data), one row per q."""
    agg = orders.agg(F.percentile_approx("total_amount", list(qs), accuracy).alias("_v"))
    return agg.select(
        F.posexplode(F.col("_v")).alias("_i", "amount")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "amount")


def heavy_hitters(orders: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customers placing at least `threshold` of all orders, with their share.

    Counts fold per task before the shuffle; the total is a scalar subquery summing those
    counts, which reuses their shuffle instead of reading the orders again.
    """
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= F.lit(threshold) * total).select(
        "customer_id", (F.col("_n") / total).cast("double").alias("share")
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """(key, value) pairs delivered more than once, with copies and offset and time ranges."""
    return (
        records.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("copies") > 1)
    )


def price_drift(enriched: DataFrame) -> DataFrame:
    """Enriched records whose copied amount differs from quantity x current price."""
    from shoptide.functions.money import beyond_cents, cents, exact_sum, floor_to_cents, joined_sum

    repriced = floor_to_cents(F.col("purchased_item.qty"), F.col("purchased_item.price"))
    return (
        enriched.withColumn("repriced", repriced)
        .filter(~F.col("total_amount").eqNullSafe(F.col("repriced")))
        .select("partition", "offset", "id", "total_amount", "repriced")
    )



def weekly_retention(orders: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Customers of each cohort who ordered again, by weeks since their first order.

    Weeks start on Monday, 00:00 UTC. A customer's weeks fold before the shuffle, so one with
    many orders moves as a short list of weeks.
    """
    day = F.floor(F.unix_micros(time_col) / 86_400_000_000).cast("int")
    monday = day - F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday
    weeks = orders.groupBy("customer_id").agg(F.collect_set(monday).alias("weeks"))
    weeks = weeks.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    counts = weeks.groupBy("first", "week").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("week") == F.col("first"), F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_from_unix_date("first").alias("cohort_week"),
        ((F.col("week") - F.col("first")) / 7).cast("int").alias("weeks_after"),
        "customers",
        size.alias("cohort_size"),
    )


def late_arrivals(arrivals: DataFrame, bounds: list[int]) -> DataFrame:
    """Records produced before the latest one that had arrived in their partition, and how
    many whole milliseconds before. `bounds` cut the order of arrival."""
    staged = arrivals.select(
        "arrival", "partition", "order_id", "produced_at", "arrived_at", F.unix_micros("produced_at").alias("_at")
    )
    scanned = prefix_scan(staged, ["partition"], ["arrival"], [Running("_latest", "max", F.col("_at"))], bounds, inclusive=False)
    lag = F.floor((F.col("_latest") - F.col("_at")) / 1000).cast("long")
    return scanned.where(F.col("_at") < F.col("_latest")).select(
        "arrival", "partition", "order_id", "produced_at", "arrived_at", lag.alias("lag_ms")
    )
