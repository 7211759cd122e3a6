"""Strict decoding of JSON order payloads.

A payload decodes only when it is a JSON object whose id, product_id and customer_id are
strings, total_amount a number and product_quantity an integer that fits an int, all present
and non-null. Each top-level field is parsed into a VARIANT, whose type tells a quoted
"12.50" from the number 12.50 and the string "7" from the number 7; a schema-typed JSON
reader would turn numbers into strings and hide that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_FIELDS_AS_VARIANT = (
    "id: variant, total_amount: variant, product_id: variant, product_quantity: variant, customer_id: variant"
)
_STRING_FIELDS = ("id", "product_id", "customer_id")


def _type(field: Column) -> Column:
    return F.schema_of_variant(field)


def _one_object(value: Column, fields: str) -> Column:
    """`value` parsed as one whole JSON object; null for anything else, quotes or numbers that
    JSON doesn't have included.

    The parser stops at the end of the first value and ignores what follows. The text is
    therefore put into an array before an end mark, which holds a hash of the text, so that no
    text can contain its own: only a single whole value leaves the mark in second place.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(value).cast("string")
    marked = F.concat(F.lit("["), value, F.lit(',{"_end":"'), mark, F.lit('"}]'))
    parsed = F.from_json(marked, f"array<struct<{fields}, _end: string>>", strict)
    # The one-element array names the parsed text, which is otherwise parsed at each mention.
    whole = F.transform(
        F.array(parsed), lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == mark), found[0])
    )
    return whole[0]


def is_json_object(value: Column) -> Column:
    """Whether the text is one JSON object and nothing else."""
    return _one_object(value, "id: variant").isNotNull()


def _fits(fields: Column) -> Column:
    """Whether the parsed fields are all present and of the order schema's types."""
    amount_type = _type(fields["total_amount"])
    ok = F.lit(True)
    for name in _STRING_FIELDS:
        ok = ok & (_type(fields[name]) == F.lit("STRING"))
    ok = ok & (amount_type.isin("BIGINT", "DOUBLE", "FLOAT") | amount_type.startswith("DECIMAL"))
    ok = ok & (_type(fields["product_quantity"]) == F.lit("BIGINT"))
    return F.coalesce(ok & F.try_variant_get(fields["product_quantity"], "$", "int").isNotNull(), F.lit(False))


def _order(fields: Column) -> Column:
    """The typed order of parsed fields; what doesn't fit its type is null."""
    return F.struct(
        F.try_variant_get(fields["id"], "$", "string").alias("id"),
        F.try_variant_get(fields["total_amount"], "$", "double").alias("total_amount"),
        F.try_variant_get(fields["product_id"], "$", "string").alias("product_id"),
        F.try_variant_get(fields["product_quantity"], "$", "int").alias("product_quantity"),
        F.try_variant_get(fields["customer_id"], "$", "string").alias("customer_id"),
    )


def with_order_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds `order` (the typed order struct) and `decodes` (whether it fits the schema).

    The payload is parsed once per record: the one-element explode makes the typed order a
    column of its own, which the optimizer cannot inline into the filter and the projection
    that read it (each would otherwise parse the text again).

    Only typed fields leave the explode. Spark takes a VARIANT for very wide, so a projection
    from variants to typed fields would make it expect a hundredth of the orders' real size and
    broadcast them all.
    """
    parsed = _one_object(F.col(value_col), ORDER_FIELDS_AS_VARIANT)
    typed = F.transform(F.array(parsed), lambda fields: F.struct(_order(fields).alias("order"), _fits(fields).alias("decodes")))
    staged = df.withColumn("_typed", F.explode(typed))
    return staged.withColumns({"order": F.col("_typed.order"), "decodes": F.col("_typed.decodes")}).drop("_typed")
