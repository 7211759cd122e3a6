"""Single-record transforms applied by the capture and sink jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replacement text for a masked card number.
CARD_MASK = "**** **** **** ****"


def masked(value: Column, replacement: str = CARD_MASK) -> Column:
    """Any non-null value becomes `replacement`; null stays null."""
    return F.when(value.isNotNull(), F.lit(replacement))


def mask_field(df: DataFrame, field: str = "card_number", replacement: str = CARD_MASK) -> DataFrame:
    """Mask a top-level column of `df`. Masking twice gives the same rows."""
    return df.withColumn(field, masked(F.col(field), replacement))


def mask_struct_field(df: DataFrame, struct_col: str, field: str = "card_number", replacement: str = CARD_MASK) -> DataFrame:
    """Mask `field` inside the struct column `struct_col`; a null struct stays null."""
    col = F.col(struct_col)
    return df.withColumn(
        struct_col, F.when(col.isNotNull(), col.withField(field, masked(col.getField(field), replacement)))
    )


def value_to_key(df: DataFrame, value_col: str = "value", fields: tuple[str, ...] = ("id",)) -> DataFrame:
    """The record key becomes a struct of the named fields of the value."""
    value = F.col(value_col)
    return df.withColumn("key", F.struct(*[value.getField(f).alias(f) for f in fields]))


def extract_key_field(df: DataFrame, field: str = "id") -> DataFrame:
    """A struct key becomes the scalar value of one of its fields."""
    return df.withColumn("key", F.col("key").getField(field))


def hoist_key(df: DataFrame, key_col: str = "key", field: str = "_id") -> DataFrame:
    """A scalar key `k` becomes the document key `{field: k}`."""
    return df.withColumn(key_col, F.struct(F.col(key_col).alias(field)))


def set_schema_metadata(df: DataFrame, columns: list[str], name: str, version: int) -> DataFrame:
    """Label the value columns with the record's schema name and version.

    The label is column metadata: it survives a Parquet write and re-read and changes no row.
    """
    out = df
    for c in columns:
        out = out.withMetadata(c, {"schema.name": name, "schema.version": version})
    return out


def compact_json(*cols: str) -> Column:
    """The named columns as a compact JSON object in the given field order; nulls left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


# What a dead letter says in place of a payload that doesn't exist.
NOT_AVAILABLE = "NOT-AVAILABLE"


def dead_letter(source: str, message: Column, key: Column, payload: Column, clock: Column | None = None) -> list[Column]:
    """The columns of a dead-letter record, the same for every service that writes them.

    `source` names the service, `key` and `payload` are those of the record that failed, and
    `clock` is the run's time (default: the query's current timestamp).
    """
    return [
        F.lit(source).alias("source"),
        F.unix_millis(clock if clock is not None else F.current_timestamp()).alias("error_timestamp"),
        message.alias("error_message"),
        key.alias("originalKey"),
        F.coalesce(payload, F.lit(NOT_AVAILABLE)).alias("original_payload"),
    ]
