"""Dimension tables rebuilt from a snapshot and its change log.

Every snapshot row is a version older than every change event. Per key, the usable event
with the highest seq decides: a create or update gives its row image, a delete removes the
key, and a later create brings it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.operators.scan import Running, prefix_scan

_LOWEST = -(2**63)


def versions(table: DataFrame, usable: DataFrame, columns: list[str]) -> DataFrame:
    """All versions of every key: id, `_rank` (0 snapshot, 1 event), seq, deleted, row."""
    snap = table.select(
        F.col("id"),
        F.lit(0).alias("_rank"),
        F.lit(0).cast("long").alias("seq"),
        F.lit(False).alias("deleted"),
        F.struct(*[F.col(c) for c in columns]).alias("row"),
    )
    changes = usable.select(
        "id",
        F.lit(1).alias("_rank"),
        "seq",
        "deleted",
        F.struct(*[F.col("image").getField(c).alias(c) for c in columns]).alias("row"),
    )
    return snap.unionByName(changes)


def latest_rows(table: DataFrame, usable: DataFrame, columns: list[str]) -> DataFrame:
    """One row per live key with its latest values.

    A grouped max over (rank, seq) with map-side partial aggregation: redelivered copies
    change nothing and a key with many changes is folded before the shuffle.
    """
    latest = (
        versions(table, usable, columns)
        .groupBy("id")
        .agg(F.max_by(F.struct("deleted", "row"), F.struct("_rank", "seq")).alias("_v"))
    )
    return latest.filter(~F.col("_v.deleted")).select(*[F.col("_v.row").getField(c).alias(c) for c in columns])


def history(table: DataFrame, usable: DataFrame, columns: list[str], bounds: list[int]) -> DataFrame:
    """Every version of every key with the log positions between which it held.

    Versions are the snapshot rows (valid_from 0) and each create or update (valid_from =
    its seq); valid_to is the seq of the key's next usable event, a delete included, or
    null when none follows. `usable` must hold each seq once; `bounds` cut the seq range.
    """
    snap = table.select(
        "id",
        F.lit(_LOWEST).cast("long").alias("_pos"),
        F.lit(None).cast("long").alias("_event_seq"),
        F.lit(0).cast("long").alias("valid_from"),
        F.lit(True).alias("_version"),
        *[F.col(c) for c in columns if c != "id"],
    )
    changes = usable.select(
        "id",
        F.col("seq").alias("_pos"),
        F.col("seq").alias("_event_seq"),
        F.col("seq").alias("valid_from"),
        (~F.col("deleted")).alias("_version"),
        *[F.col("image").getField(c).alias(c) for c in columns if c != "id"],
    )
    scanned = prefix_scan(
        snap.unionByName(changes),
        ["id"],
        ["_pos"],
        [Running("valid_to", "min", F.col("_event_seq"))],
        bounds,
        inclusive=False,
        descending=True,
    )
    return scanned.filter("_version").select(
        "id", "valid_from", "valid_to", *[c for c in columns if c != "id"]
    )


def gaps(table: DataFrame, usable: DataFrame, columns: list[str], bounds: list[int]) -> DataFrame:
    """Change events that don't follow from what came before them: seq, id, missing, after_seq.

    Each usable event is compared with its key's event before it, or with the row of `table`
    where there is none. `missing` names the change that must lie between the two: a delete
    before a create of a live key, a create before a change of a key that isn't live, or an
    update where the row before the change isn't the one that was left. `usable` must hold each
    seq once; `bounds` cut the seq range.
    """

    def fields(row: str) -> Column:
        return F.struct(*[F.col(row).getField(c).alias(c) for c in columns])

    left = F.when(~F.col("deleted"), fields("after"))
    changes = usable.select("id", "seq", "op", F.when(F.col("before").isNotNull(), fields("before")).alias("was"), left.alias("left"))
    rows = table.where("id is not null").select(
        "id", F.lit(0).cast("long").alias("seq"), F.lit("r").alias("op"),
        F.lit(None).cast(changes.schema["was"].dataType).alias("was"), F.struct(*columns).alias("left"),
    )
    steps = rows.unionByName(changes).withColumn("step", F.struct("seq", "left"))
    steps = prefix_scan(steps, ["id"], ["seq"], [Running("last", "last", F.col("step"))], bounds, inclusive=False)
    live = F.col("last.left").isNotNull()
    missing = (
        F.when(F.col("op") == "c", F.when(live, F.lit("delete")))
        .when(~live, F.lit("create"))
        .when((F.col("was.id") == F.col("id")) & ~F.col("was").eqNullSafe(F.col("last.left")), F.lit("update"))
    )
    found = steps.where("op <> 'r'").select("seq", "id", missing.alias("missing"), F.col("last.seq").alias("after_seq"))
    return found.where("missing is not null")


def deletions(usable: DataFrame, columns: list[str]) -> DataFrame:
    """Keys whose latest usable event is a delete: id, the deleted row's other columns,
    and the delete's seq and commit time. A grouped max folds map-side."""
    latest = usable.groupBy("id").agg(
        F.max_by(F.struct("deleted", "seq", F.col("source.ts_ms").alias("ts_ms"), "image"), "seq").alias("_l")
    )
    return latest.filter(F.col("_l.deleted")).select(
        "id",
        *[F.col("_l.image").getField(c).alias(c) for c in columns if c != "id"],
        F.col("_l.seq").alias("deleted_seq"),
        F.timestamp_millis(F.col("_l.ts_ms")).alias("deleted_at"),
    )


def price_changes(usable: DataFrame, cost_field: str = "product_cost") -> DataFrame:
    """Updates whose cost changed, null-safely: seq, id, old_cost, new_cost, changed_at (ms)."""
    old = F.col("before").getField(cost_field)
    new = F.col("after").getField(cost_field)
    return usable.filter((F.col("op") == "u") & ~old.eqNullSafe(new)).select(
        "seq",
        F.col("after.id").alias("id"),
        old.alias("old_cost"),
        new.alias("new_cost"),
        F.col("source.ts_ms").alias("changed_at"),
    )


def field_changes(usable: DataFrame, field: str) -> DataFrame:
    """Updates whose `field` changed between the before and after images, null-safely:
    seq, id, old and new value, and the commit time in epoch milliseconds."""
    old = F.col("before").getField(field)
    new = F.col("after").getField(field)
    return usable.filter((F.col("op") == "u") & ~old.eqNullSafe(new)).select(
        "seq", F.col("after.id").alias("id"), old.alias(f"old_{field}"), new.alias(f"new_{field}"),
        F.col("source.ts_ms").alias("changed_at"),
    )


def store_keys(**stores: DataFrame) -> DataFrame:
    """Keys held by each named lookup store: store, key."""
    frames = [df.select(F.lit(name).alias("store"), F.col("id").alias("key")) for name, df in stores.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
