"""shoptide: change-data-capture and order analytics for an online shop, on Spark.

The library turns database change feeds into current dimension tables, re-keys records
and masks sensitive fields, prices and validates orders with a dead-letter output for
rejects, enriches orders with customer and product details, keeps running totals per
customer and publishes them through idempotent replace-or-insert writes.

Every operator is a function from DataFrames to a DataFrame, so batch jobs and Structured
Streaming micro-batches share the same code.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
