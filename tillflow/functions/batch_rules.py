"""Batch profile: the typed read and validity rules of the nightly job.

A line is typed the way a schema-on-read CSV scan types it: text stays
text (empty text is a value, not a null), the amount is a double only when
the whole field is a finite decimal number, the quantity an int only when
it is an optionally signed integer within 32 bits, and the date only when it
is ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real date and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import (
    DECIMAL_TEXT,
    SIGNED_INT_TEXT,
    strict_date_or_datetime,
)

# Payment methods accepted by every profile, compared case-sensitively.
PAYMENT_METHODS = ["Credit Card", "Debit Card", "UPI", "Cash"]


def typed_amount(text: Column) -> Column:
    as_double = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return finite_or_null(as_double)


def finite_or_null(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def typed_quantity(text: Column) -> Column:
    return F.when(text.rlike(SIGNED_INT_TEXT), text.try_cast("int"))


def with_batch_types(lines: DataFrame) -> DataFrame:
    """Add ``amount`` (double), ``quantity_value`` (int) and
    ``transaction_date_normalized`` (date) to raw text lines.

    Parsing happens in two projections so each pattern is matched once per
    line: a value used several times by the second projection is computed
    by the first rather than repeated inside conditional branches.
    """
    amount_text = F.col("transaction_amount")
    parsed = lines.select(
        "*",
        F.when(amount_text.rlike(DECIMAL_TEXT), amount_text.try_cast("double")).alias("_amount"),
        typed_quantity(F.col("quantity")).alias("quantity_value"),
        strict_date_or_datetime(F.col("transaction_date")).alias("transaction_date_normalized"),
    )
    return parsed.select(
        *lines.columns,
        finite_or_null(F.col("_amount")).alias("amount"),
        "quantity_value",
        "transaction_date_normalized",
    )


def batch_rules() -> list[tuple[str, Column]]:
    """Batch rules in report order: (name, condition under which a line
    FAILS).  Conditions read the typed columns added by with_batch_types."""
    return [
        ("missing_transaction_id", F.col("transaction_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("invalid_date", F.col("transaction_date_normalized").isNull()),
        ("invalid_amount", ~F.coalesce(F.col("amount") > 0, F.lit(False))),
        ("missing_region_id", F.col("region_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("invalid_quantity", ~F.coalesce(F.col("quantity_value") > 0, F.lit(False))),
        (
            "invalid_payment_method",
            ~F.coalesce(F.col("payment_method").isin(PAYMENT_METHODS), F.lit(False)),
        ),
    ]


BATCH_RULE_NAMES = [
    "missing_transaction_id",
    "missing_customer_id",
    "invalid_date",
    "invalid_amount",
    "missing_region_id",
    "missing_product_id",
    "invalid_quantity",
    "invalid_payment_method",
]


def batch_valid() -> Column:
    """True when a typed line passes every batch rule; never null."""
    ok = F.lit(True)
    for _, fails in batch_rules():
        ok = ok & ~fails
    return ok


def batch_failed_rules() -> Column:
    """Names of every batch rule the line fails, in rule order."""
    return F.array_compact(
        F.array(*[F.when(fails, F.lit(name)) for name, fails in batch_rules()])
    )


# Fields in CSV order with the typed column that is null after the read.
TYPED_NULL_FIELDS: list[tuple[str, str]] = [
    ("transaction_id", "transaction_id"),
    ("customer_id", "customer_id"),
    ("transaction_date", "transaction_date"),
    ("transaction_amount", "amount"),
    ("region_id", "region_id"),
    ("product_id", "product_id"),
    ("quantity", "quantity_value"),
    ("payment_method", "payment_method"),
]


def typed_null_columns() -> Column:
    """Names of fields that are null after the typed read (date unparsed)."""
    return F.array_compact(
        F.array(
            *[
                F.when(F.col(typed).isNull(), F.lit(name))
                for name, typed in TYPED_NULL_FIELDS
            ]
        )
    )
