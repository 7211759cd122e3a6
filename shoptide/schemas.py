"""Record layouts of the shop's tables and topics.

Schemas are declared, never inferred: file sources make every field nullable, so the
required fields of a record are checked explicitly by the operators that build it.
"""

from pyspark.sql import types as T

CUSTOMER_COLUMNS = ["id", "customer_name", "customer_email", "customer_address", "card_number", "level"]
PRODUCT_COLUMNS = ["id", "product_name", "product_cost"]
ORDER_COLUMNS = ["id", "total_amount", "product_id", "product_quantity", "customer_id"]

CUSTOMER = T.StructType([T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS])
PRODUCT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_cost", T.DoubleType()),
    ]
)

ORDER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
    ]
)

SOURCE = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


def change_event(row: T.StructType) -> T.StructType:
    """A captured change event of a table whose rows look like `row`."""
    return T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("before", row),
            T.StructField("after", row),
            T.StructField("source", SOURCE),
            T.StructField("captured_at", T.TimestampType()),
        ]
    )


CUSTOMER_CHANGE = change_event(CUSTOMER)
PRODUCT_CHANGE = change_event(PRODUCT)

ORDER_LOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ORDER_REQUEST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TOTALS_COLUMNS = ["customer_id", "customer_name", "num_orders", "total_amount"]
DOCUMENT_COLUMNS = ["_id"] + TOTALS_COLUMNS
DEAD_LETTER_COLUMNS = ["source", "error_timestamp", "error_message", "originalKey", "original_payload"]

# Fully qualified record names the capture jobs label their values with.
CUSTOMER_SCHEMA_NAME = "com.training.ecommerce.model.Customer"
PRODUCT_SCHEMA_NAME = "com.training.ecommerce.model.Product"

# Column limits of the customers table (characters), in table column order.
CUSTOMER_LIMITS = {
    "id": 20,
    "customer_name": 60,
    "customer_email": 60,
    "customer_address": 80,
    "card_number": 20,
    "level": 10,
}
