"""Order charges and payment amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketmile.functions.numbers import null_to_zero, total


def get_item_charges(items: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated items with the given columns and ``charge`` (price plus freight)."""
    charge = (null_to_zero("price") + null_to_zero("freight_value")).alias("charge")
    return items.select("order_id", "order_item_id", *columns, charge).distinct()


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Return distinct payments by order id, sequence number and value."""
    return payments.select("order_id", "payment_sequential", "payment_value").distinct()


def sum_payments_by_order(payments: DataFrame) -> DataFrame:
    """Sum payments as ``paid`` for each order that has any; 0 if all their values are null."""
    return payments.groupBy("order_id").agg(total("payment_value").alias("paid"))
