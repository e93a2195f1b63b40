"""Results that must hold at the edges of numbers and for tables in several files."""

import json

import pytest
from pyspark.sql import functions as F

from tillflow.functions.event_rules import decode_events, validation_reason
from tillflow.plans import batch, reports
from tillflow.session import prepare_session

# An event made up for these tests.
EVENT = {
    "transaction_id": "EV1",
    "customer_id": "C1",
    "region_id": "R1",
    "quantity": 1,
    "amount": 10.5,
    "event_time": "2024-01-01T00:00:00Z",
}


def _decoded(spark, payload):
    prepare_session(spark)
    rows = spark.createDataFrame([(1, payload)], "event_seq long, payload string")
    return decode_events(rows).select("amount", "amount_json", validation_reason().alias("reason")).first()


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"quantity": 0.9999999}, "Quantity must be greater than zero"),
        ({"quantity": -3000000000}, "Quantity must be greater than zero"),
        ({"amount": 1e30}, None),
        ({"amount": -1e-12}, "Amount cannot be negative"),
    ],
)
def test_event_rules_judge_the_number_itself(spark, change, reason):
    assert _decoded(spark, json.dumps(EVENT | change))["reason"] == reason


def test_event_fields_come_from_the_top_level_and_the_last_repeat(spark):
    text = json.dumps(EVENT)
    nested = _decoded(spark, '{"meta": {"amount": 999}, ' + text[1:])
    assert (nested["amount"], nested["amount_json"]) == (10.5, "10.5")
    repeated = _decoded(spark, text[:-1] + ', "amount": 7.00}')
    assert (repeated["amount"], repeated["amount_json"]) == (7.0, "7.00")


def test_very_large_sales_are_summed(spark):
    line = ("C", "2024-01-01", "R", "P", "1", "Cash")
    rows = [(f"T{k}", amount, *line) for k, amount in enumerate(["10.00", "1e30"])]
    names = "transaction_id transaction_amount customer_id transaction_date region_id product_id quantity payment_method"
    lines = spark.createDataFrame(rows, names.split())
    row = batch.region_daily_sales_from_lines(lines).first()
    assert (row["transaction_count"], row["total_sales"]) == (2, 1e30)


def test_growth_of_totals_beyond_eighteen_digits(spark):
    totals = spark.sql("select 3e18bd a, 2e18bd b").select(*(F.col(c).cast("decimal(28,2)").alias(c) for c in "ab"))
    assert float(totals.select(reports.growth_percentage(F.col("a"), F.col("b"))).first()[0]) == 50.0
