"""Loading a batch of rows into a keyed table under its primary-key, not-null and length
rules. Rejected rows are quarantined with their reasons; existing rows never change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_inserts(inserts: DataFrame, existing: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """The batch, columns mapped by name into table order, with `reasons` (an array of
    rule violations, empty when the row is accepted).

    Repeated keys are found with a grouped count joined back, which folds map-side, so a
    key repeated many times is not gathered into one task.
    """
    columns = list(limits)
    batch = inserts.select(*[F.col(c).cast("string").alias(c) for c in columns])
    counts = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    known = existing.select(F.col(key).alias("_known_key"))
    flagged = (
        batch.join(counts, key, "left")
        .join(known, F.col(key) == F.col("_known_key"), "left")
    )
    checks = [
        F.when(F.col(key).isNull(), F.lit(f"{key} is null")),
        F.when(F.col("_known_key").isNotNull(), F.lit(f"{key} already in table")),
        F.when(F.col("_copies") > 1, F.lit(f"{key} repeated in batch")),
    ]
    checks += [
        F.when(F.length(F.col(c)) > F.lit(n), F.lit(f"{c} longer than {n}")) for c, n in limits.items()
    ]
    return flagged.select(*columns, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("reasons"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") == 0).drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") > 0)


def loaded_table(existing: DataFrame, checked: DataFrame) -> DataFrame:
    """Existing rows unchanged plus accepted inserts, in table column order."""
    columns = [c for c in checked.columns if c != "reasons"]
    return existing.select(*columns).unionByName(accepted(checked))
