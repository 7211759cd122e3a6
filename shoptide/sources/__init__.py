"""Readers and writers: shop tables, the orders topic, per-batch outputs, document collections."""
