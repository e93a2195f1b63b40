"""Warehouse profile: text rules applied to staging before the star load.

Stricter than the batch profile: ids must hold a visible character, the
date must be a plain ``dddd-dd-dd`` date, the amount a plain decimal that
is not negative and fits ``decimal(18,2)`` after rounding half away from
zero, and the quantity plain digits within 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.batch_rules import PAYMENT_METHODS
from tillflow.functions.text import (
    PLAIN_DECIMAL_TEXT,
    UNSIGNED_INT_TEXT,
    has_visible_char,
    strict_date,
)

MONEY = "decimal(18,2)"
_MONEY_LIMIT = 10**16


def warehouse_amount(text: Column) -> Column:
    """Rounded ``decimal(18,2)`` amount, or null when malformed, negative or
    too large.  The sign is judged on the exact text before rounding."""
    negative = text.startswith("-") & text.rlike("[1-9]")
    rounded = text.try_cast("decimal(38,2)")
    return F.when(
        text.rlike(PLAIN_DECIMAL_TEXT) & ~negative & (F.abs(rounded) < _MONEY_LIMIT),
        rounded.cast(MONEY),
    )


def warehouse_quantity(text: Column) -> Column:
    return F.when(text.rlike(UNSIGNED_INT_TEXT), text.try_cast("int"))


def with_warehouse_types(staging: DataFrame) -> DataFrame:
    """Add ``amount_value``, ``quantity_value``, ``full_date`` and the
    boolean ``is_valid`` to staging rows."""
    typed = staging.select(
        "*",
        warehouse_amount(F.col("transaction_amount")).alias("amount_value"),
        warehouse_quantity(F.col("quantity")).alias("quantity_value"),
        strict_date(F.col("transaction_date")).alias("full_date"),
    )
    valid = (
        has_visible_char(F.col("transaction_id"))
        & has_visible_char(F.col("customer_id"))
        & has_visible_char(F.col("region_id"))
        & has_visible_char(F.col("product_id"))
        & F.col("full_date").isNotNull()
        & F.col("amount_value").isNotNull()
        & F.coalesce(F.col("quantity_value") > 0, F.lit(False))
        & F.coalesce(F.col("payment_method").isin(PAYMENT_METHODS), F.lit(False))
    )
    return typed.withColumn("is_valid", valid)
