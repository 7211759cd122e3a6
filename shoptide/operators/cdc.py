"""Change-data-capture operators over captured change events.

A change event has `seq` (log position), `op` (`c` create, `u` update, `d` delete, `r`
snapshot read), `before` and `after` row images, `source` (db, table, commit `ts_ms`) and
`captured_at`. The log redelivers events: rows with equal `seq` are copies of one event,
so one event per seq is kept by dropping duplicate rows (`distinct`), which hashes whole
rows and drops copies map-side, with no sort.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoptide.functions.buckets import quantile_bounds
from shoptide.functions.records import mask_struct_field, set_schema_metadata
from shoptide.operators.observe import observed_count
from shoptide.operators.scan import Running, prefix_scan

log = logging.getLogger(__name__)

CHANGE_OPS = ("c", "u", "d")
TOPIC_PREFIX = "demo"


def from_table(db: str, table: str) -> Column:
    """Events whose source is exactly `db`.`table` (case-sensitive)."""
    return (F.col("source.db") == F.lit(db)) & (F.col("source.table") == F.lit(table))


def row_image() -> Column:
    """The row an event describes: `before` for a delete, `after` otherwise."""
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def event_id() -> Column:
    """Key of an event for reporting: after.id, else before.id."""
    return F.coalesce(F.col("after.id"), F.col("before.id"))


def image_id() -> Column:
    """Key of an event's row image as captured: after.id, or before.id when there is no
    after image (a delete)."""
    return F.when(F.col("after").isNotNull(), F.col("after.id")).otherwise(F.col("before.id"))


def is_usable() -> Column:
    """A create, update or delete whose row image carries an id."""
    return F.col("op").isin(*CHANGE_OPS) & row_image().getField("id").isNotNull()


def route_tables(events: DataFrame, include: list[tuple[str, str]], prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Keep events of the included tables; `topic` names where each goes: prefix.db.table."""
    keep = None
    for db, table in include:
        cond = from_table(db, table)
        keep = cond if keep is None else keep | cond
    return events.filter(keep).withColumn(
        "topic", F.concat_ws(".", F.lit(prefix), F.col("source.db"), F.col("source.table"))
    )


def usable_events(events: DataFrame, db: str, table: str, distinct: bool = True) -> DataFrame:
    """Usable events of one table with `image` (the row image), `id` and `deleted`.

    With `distinct`, each seq appears once; operators that are indifferent to copies
    (latest row per key) pass False and save the shuffle.
    """
    scoped = events.filter(from_table(db, table) & is_usable())
    if distinct:
        scoped = scoped.distinct()
    return (
        scoped.withColumn("image", row_image())
        .withColumn("id", F.col("image.id"))
        .withColumn("deleted", F.col("op") == "d")
    )


def _observe_usable(scoped: DataFrame, observation: Observation | None) -> DataFrame:
    """Count skipped (malformed) and kept events once an action runs.

    The observer sits after the per-seq dedupe, so it counts events rather than
    redelivered copies.
    """
    if observation is None:
        return scoped
    usable = F.coalesce(is_usable(), F.lit(False))
    return scoped.observe(
        observation,
        F.count(F.when(~usable, 1)).alias("skipped"),
        F.count(F.when(usable, 1)).alias("kept"),
    )


def well_formed_events(events: DataFrame, db: str, table: str, observation: Observation | None = None) -> DataFrame:
    """Well-formed events of one table, one per seq: seq, op and the image's id.

    Malformed events (unknown or null op, a missing image or id) are skipped, never an
    error; when `observation` is given it counts the skipped and kept events once an
    action runs.
    """
    scoped = _observe_usable(events.filter(from_table(db, table)).distinct(), observation)
    return scoped.filter(is_usable()).select("seq", "op", row_image().getField("id").alias("id"))


def report_skipped(observation: Observation, what: str) -> int:
    """Log a warning with the number of skipped events seen by `observation`."""
    skipped = observed_count(observation, "skipped")
    if skipped:
        log.warning("skipped %d malformed %s change events", skipped, what)
    return skipped


def unwrap(usable: DataFrame, columns: list[str]) -> DataFrame:
    """Flatten usable events to seq, the row image's columns and `__deleted` ('true'/'false')."""
    return usable.select(
        "seq",
        *[F.col("image").getField(c).alias(c) for c in columns],
        F.when(F.col("deleted"), F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
    )


def with_tombstones(records: DataFrame) -> DataFrame:
    """After each delete record, a tombstone on the same key: null value, pos 1.

    Input: key, value (with `__deleted`), seq. Output adds `pos` (0 for the record itself);
    records order by (seq, pos).
    """
    entries = F.when(
        F.col("value.__deleted") == "true",
        F.array(
            F.struct(F.lit(0).alias("pos"), F.col("value").alias("value")),
            F.struct(F.lit(1).alias("pos"), F.lit(None).cast(records.schema["value"].dataType).alias("value")),
        ),
    ).otherwise(F.array(F.struct(F.lit(0).alias("pos"), F.col("value").alias("value"))))
    return records.select("key", "seq", F.explode(entries).alias("_e")).select(
        "key", F.col("_e.value").alias("value"), "seq", F.col("_e.pos").alias("pos")
    )


def snapshot_events(table: DataFrame, columns: list[str], seq: Column | int = 0) -> DataFrame:
    """Each existing row once as a snapshot read: id, op 'r', after = the row, seq."""
    seq_col = seq if isinstance(seq, Column) else F.lit(seq)
    return table.select(
        F.col("id"),
        F.lit("r").alias("op"),
        F.struct(*[F.col(c) for c in columns]).alias("after"),
        seq_col.cast("long").alias("seq"),
    )


def seq_below(events: DataFrame) -> Column:
    """A position lower than every seq of `events` (and never above 0)."""
    lowest = events.agg(F.min("seq")).scalar()
    return F.least(F.lit(0).cast("long"), F.coalesce(lowest - F.lit(1), F.lit(0).cast("long")))


def change_feed(table: DataFrame, events: DataFrame, db: str, table_name: str, columns: list[str]) -> DataFrame:
    """The snapshot followed by every captured event of the table, one row per seq.

    Events keep op, before and after as captured, malformed ops included.
    """
    scoped = events.filter(from_table(db, table_name))
    snap = snapshot_events(table, columns, seq_below(scoped)).select(
        "seq", "op", "id", F.lit(None).cast(events.schema["before"].dataType).alias("before"), "after"
    )
    changes = scoped.select("seq", "op", image_id().alias("id"), "before", "after").distinct()
    return snap.unionByName(changes)


def normalize_values(events: DataFrame, cost_field: str = "product_cost") -> DataFrame:
    """One row per seq: op, id, the cost as a double (null kept: the field's default is
    null) and `captured_at` cut to whole milliseconds towards the past."""
    return events.select(
        "seq",
        "op",
        event_id().alias("id"),
        F.col("after").getField(cost_field).cast("double").alias(cost_field),
        F.timestamp_micros(F.floor(F.unix_micros("captured_at") / 1000) * 1000).alias("captured_at"),
    ).distinct()


def late_events(events: DataFrame, buckets: int = 64) -> DataFrame:
    """Events captured earlier than some event with a smaller seq.

    One row per late event (distinct seq): seq, id, captured_at and lag_ms, how far the
    greatest earlier-logged capture time lies ahead of its own, in whole milliseconds.
    The running maximum runs per range of seq, so no task holds the whole log.
    """
    distinct = events.select(
        "seq", event_id().alias("id"), "captured_at", F.unix_micros("captured_at").alias("_cap")
    ).distinct()
    bounds = quantile_bounds(events.select("seq"), "seq", buckets)
    scanned = prefix_scan(distinct, [], ["seq"], [Running("_prev", "max", F.col("_cap"))], bounds, inclusive=False)
    return scanned.filter(F.col("_cap") < F.col("_prev")).select(
        "seq", "id", "captured_at", F.floor((F.col("_prev") - F.col("_cap")) / 1000).cast("long").alias("lag_ms")
    )


def change_counts(*tagged: tuple[str, DataFrame]) -> DataFrame:
    """Hourly event counts by database, table and op over several change logs.

    Each (log, seq) counts once; a null op is its own group; the hour is the commit time
    `source.ts_ms` truncated to the UTC hour.
    """
    frames = [ev.select(F.lit(name).alias("_log"), "seq", "op", "source").distinct() for name, ev in tagged]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    hour_micros = F.floor(F.col("source.ts_ms") / 3_600_000) * 3_600_000_000
    return union.groupBy(
        F.col("source.db").alias("db"),
        F.col("source.table").alias("table_name"),
        F.col("op"),
        F.timestamp_micros(hour_micros.cast("long")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("events"))


def _record_value(src: Column, columns: list[str], deleted: Column) -> Column:
    return F.struct(*[src.getField(c).alias(c) for c in columns], deleted.alias("__deleted"))


def _finish_records(records: DataFrame, schema_name: str, mask: str | None) -> DataFrame:
    records = with_tombstones(records)
    if mask:
        records = mask_struct_field(records, "value", mask)
    records = records.select("key", "value", "seq", F.col("pos").cast("int").alias("pos"))
    return set_schema_metadata(records, ["value"], schema_name, 1)


def snapshot_records(table: DataFrame, columns: list[str], schema_name: str, mask: str | None = None) -> DataFrame:
    """The snapshot as topic records: key = id, value = the row, seq 0, pos 0."""
    rows = table.select(
        F.col("id").alias("key"),
        _record_value(F.struct(*[F.col(c) for c in columns]), columns, F.lit("false")).alias("value"),
        F.lit(0).cast("long").alias("seq"),
    )
    return _finish_records(rows, schema_name, mask)


def change_records(
    events: DataFrame,
    db: str,
    table_name: str,
    columns: list[str],
    schema_name: str,
    mask: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Usable change events as topic records, each delete followed by a tombstone.

    When `observation` is given it counts the table's skipped (malformed) and kept events.
    """
    scoped = _observe_usable(events.filter(from_table(db, table_name)).distinct(), observation)
    rows = usable_events(scoped, db, table_name, distinct=False).select(
        F.col("id").alias("key"),
        _record_value(F.col("image"), columns, F.when(F.col("deleted"), F.lit("true")).otherwise(F.lit("false"))).alias(
            "value"
        ),
        "seq",
    )
    return _finish_records(rows, schema_name, mask)


def capture_records(
    table: DataFrame,
    events: DataFrame,
    db: str,
    table_name: str,
    columns: list[str],
    schema_name: str,
    mask: str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Records a capture job appends to a table's topic.

    First the snapshot (seq 0, pos 0), then one record per usable event: key = image id,
    value = the image with `__deleted`, each delete followed by a tombstone (pos 1, null
    value). With `mask`, that field of the value is masked. The value carries the record's
    schema name and version 1 as metadata. Order records by (seq, pos).
    """
    snap = snapshot_records(table, columns, schema_name, mask)
    changes = change_records(events, db, table_name, columns, schema_name, mask, observation)
    return snap.unionByName(changes)


def malformed_events(events: DataFrame, db: str, table: str) -> DataFrame:
    """Events of one table that a capture job skips, one per seq, with the reason:
    a missing or unknown op, a missing row image, or a row image without an id."""
    image = row_image()
    reason = (
        F.when(F.col("op").isNull(), F.lit("missing op"))
        .when(~F.col("op").isin(*CHANGE_OPS), F.lit("unknown op"))
        .when(image.isNull(), F.lit("missing row image"))
        .when(image.getField("id").isNull(), F.lit("row image without id"))
    )
    return (
        events.filter(from_table(db, table))
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(F.lit(table).alias("table_name"), "seq", "op", "reason")
        .distinct()
    )


def deleted_ids(usable: DataFrame) -> DataFrame:
    """Ids whose latest usable event is a delete."""
    return usable.groupBy("id").agg(F.max_by("deleted", "seq").alias("_gone")).where("_gone").select("id")


def without_images_of(events: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """One event per seq; row images of `ids` keep their id and lose all other columns.

    An image without an id belongs to the id of the event's other image.
    """
    own = {side: ids.select(F.col("id").alias(f"_{side}")) for side in ("before", "after")}
    marked = events.select("seq", "op", "before", "after", "source", "captured_at").distinct()
    for side, known in own.items():
        marked = marked.join(known, F.col(f"{side}.id") == F.col(f"_{side}"), "left")

    def image(side: str, other: str) -> Column:
        whole, empty = F.col(side), F.col(side)
        for field in events.schema[side].dataType:
            if field.name in columns and field.name != "id":
                empty = empty.withField(field.name, F.lit(None).cast(field.dataType))
        gone = F.col(f"_{side}").isNotNull() | (F.col(f"{side}.id").isNull() & F.col(f"_{other}").isNotNull())
        return F.when(gone, empty).otherwise(whole).alias(side)

    return marked.select("seq", "op", image("before", "after"), image("after", "before"), "source", "captured_at")


def event_accounts(events: DataFrame, db: str, table: str) -> DataFrame:
    """One row that says what became of the events of a change log: `events`, redelivered
    `copies`, and of each seq once: `not_captured` (another table's), `skipped` (malformed),
    `published`, and among those `tombstones` (deletes)."""
    captured = F.coalesce(from_table(db, table), F.lit(False))
    usable = captured & F.coalesce(is_usable(), F.lit(False))
    once = events.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(captured).alias("captured"),
        F.max(usable).alias("usable"),
        F.max(usable & (F.col("op") == "d")).alias("gone"),
    )
    return once.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("events"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("copies"),
        F.count_if(~F.col("captured")).alias("not_captured"),
        F.count_if(F.col("captured") & ~F.col("usable")).alias("skipped"),
        F.count_if("usable").alias("published"),
        F.count_if("gone").alias("tombstones"),
    )
