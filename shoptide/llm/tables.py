"""Tables the operators write on their way, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.session import fresh_folder
from shoptide.sources.tables import read_table


def written(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under `spark.checkpoint.dir` and read it back.

    The result no longer depends on the steps before it: a lost executor costs one read,
    not the whole job, and a table used twice is computed once.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")
