"""Readers for the shop's tables.

Tables live as Parquet under one base folder, one `<name>.parquet` per table. Readers
select only the columns a job needs, so the scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.schemas import CUSTOMER_COLUMNS
from shoptide.session import fresh_folder


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table `name` under `base`."""
    return spark.read.parquet(table_path(base, name))


def staged(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to a new folder under `spark.checkpoint.dir` and read from there.

    For tables that several branches of a plan read: their steps run once, and a lost executor
    costs a read. Joins against them can be split where a key has very many rows.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def scan_customers(spark: SparkSession, base: str) -> DataFrame:
    """The whole customers table, six columns, card numbers as stored."""
    return read_table(spark, base, "shop_customers").select(*CUSTOMER_COLUMNS)


def scan_products(spark: SparkSession, base: str) -> DataFrame:
    """The products table as order intake sees it: a missing cost reads as 0.0."""
    return read_table(spark, base, "shop_products").select(
        "id", "product_name", F.coalesce(F.col("product_cost"), F.lit(0.0)).alias("product_cost")
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """A database table over JDBC, for running the same jobs against the live shop database.

    A large table is read in parallel, either by ranges of a numeric `partition_column`
    (with its bounds and `num_partitions`) or by one task per predicate in `predicates`
    (for string keys, e.g. ranges of the id); otherwise a single connection reads it all.
    """
    props = properties or {}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
