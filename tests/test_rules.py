"""Validation profiles on small hand-built lines, one odd case per row."""

import datetime as dt
import decimal

import pytest

from tillflow.functions.batch_rules import batch_failed_rules, batch_valid, with_batch_types
from tillflow.functions.warehouse_rules import with_warehouse_types
from tillflow.plans.batch import clean_transactions
from tillflow.plans.warehouse import sales_rows
from tillflow.sources.tables import TRANSACTION_FIELDS

# A made-up valid till line; each case below changes one field.
GOOD = ("T1", "C1", "2024-03-17", "10.00", "R1", "P1", "2", "Cash")


def line(**changes):
    values = dict(zip(TRANSACTION_FIELDS, GOOD))
    values.update(changes)
    return tuple(values[c] for c in TRANSACTION_FIELDS)


def frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in TRANSACTION_FIELDS)
    return spark.createDataFrame(rows, schema)


CASES = [
    # (change, batch valid, warehouse valid)
    ({}, True, True),
    ({"transaction_amount": "0.00"}, False, True),
    ({"transaction_amount": "1e3"}, True, False),
    ({"transaction_amount": "NaN"}, False, False),
    ({"transaction_amount": " 10.00"}, False, False),
    ({"transaction_amount": "4,120.00"}, False, False),
    ({"transaction_amount": "-0.001"}, False, False),
    ({"transaction_amount": "98765432109876543210.00"}, True, False),
    ({"transaction_id": "   "}, True, False),
    ({"customer_id": " "}, True, False),
    ({"customer_id": "\u00a0"}, True, True),
    ({"transaction_date": "2024-03-17 14:05:09"}, True, False),
    ({"transaction_date": "2024-03-17T14:05:09Z"}, False, False),
    ({"transaction_date": "2024-02-30"}, False, False),
    ({"transaction_date": "2024-02-29"}, True, True),
    ({"transaction_date": "2024-03-17 24:00:00"}, False, False),
    ({"transaction_date": " 2024-03-17"}, False, False),
    ({"transaction_date": "17/03/2024"}, False, False),
    ({"transaction_date": "2062-01-01"}, True, True),
    ({"quantity": "2.9"}, False, False),
    ({"quantity": "0"}, False, False),
    ({"quantity": "-1"}, False, False),
    ({"quantity": " 1"}, False, False),
    ({"quantity": "99999999999"}, False, False),
    ({"payment_method": "cash"}, False, False),
    ({"payment_method": "Cash "}, False, False),
    ({"payment_method": None}, False, False),
    ({"product_id": ""}, True, False),
    ({"region_id": None}, False, False),
]


@pytest.mark.parametrize("change,batch_ok,warehouse_ok", CASES)
def test_profiles(spark, change, batch_ok, warehouse_ok):
    df = frame(spark, [line(**change)])
    b = with_batch_types(df).select(batch_valid().alias("ok"), batch_failed_rules().alias("rules")).first()
    w = with_warehouse_types(df).select("is_valid").first()
    assert b["ok"] is batch_ok
    assert (len(b["rules"]) == 0) is batch_ok
    assert w["is_valid"] is warehouse_ok


def test_null_payment_alone_is_rejected(spark):
    rules = with_batch_types(frame(spark, [line(payment_method=None)])).select(
        batch_failed_rules().alias("r")
    ).first()["r"]
    assert rules == ["invalid_payment_method"]


def test_all_rules_listed_in_order(spark):
    bad = tuple([None] * 8)
    rules = with_batch_types(frame(spark, [bad])).select(batch_failed_rules().alias("r")).first()["r"]
    assert rules == [
        "missing_transaction_id",
        "missing_customer_id",
        "invalid_date",
        "invalid_amount",
        "missing_region_id",
        "missing_product_id",
        "invalid_quantity",
        "invalid_payment_method",
    ]


def test_batch_survivor_is_first_by_order(spark):
    rows = [
        line(transaction_date="2024-03-18", transaction_amount="1.00"),
        line(transaction_date="2024-03-17", transaction_amount="9.00", customer_id="C9"),
        line(transaction_date="2024-03-17 08:00:00", transaction_amount="9.00", customer_id="C2"),
        line(transaction_amount="-5.00"),
    ]
    out = clean_transactions(frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["customer_id"] == "C2"
    assert out[0]["transaction_date_normalized"] == dt.date(2024, 3, 17)


def test_warehouse_amount_rounds_half_away_from_zero(spark):
    rows = [line(transaction_amount="2.675", transaction_id="A"), line(transaction_amount="0.005", transaction_id="B")]
    out = {r["transaction_id"]: r["transaction_amount"] for r in sales_rows(frame(spark, rows)).collect()}
    assert out == {"A": decimal.Decimal("2.68"), "B": decimal.Decimal("0.01")}


def test_partitioning_does_not_change_survivors(spark):
    rows = [line(transaction_id=f"T{i % 7}", transaction_amount=f"{i}.00", customer_id=f"C{i}") for i in range(1, 60)]
    one = sorted(clean_transactions(frame(spark, rows).coalesce(1)).collect())
    many = sorted(clean_transactions(frame(spark, rows).repartition(13)).collect())
    assert one == many


def test_run_counts_on_empty_input(spark):
    from tillflow.plans.batch import run_counts

    empty = frame(spark, []).selectExpr("CAST(1 AS BIGINT) AS file_id", "1 AS line_number", "*").limit(0)
    row = run_counts(empty).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0)
