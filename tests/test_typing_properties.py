"""The batch typing agrees with a plain-Python statement of the rules on
random short texts."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.functions.batch_rules import with_batch_types
from tillflow.sources.tables import TRANSACTION_FIELDS

AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?")
QUANTITY = re.compile(r"-?[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
DATE_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def expected_amount(text):
    if text is None or not AMOUNT.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def expected_quantity(text):
    if text is None or not QUANTITY.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def expected_date(text):
    for pattern, fmt in ((DATE, "%Y-%m-%d"), (DATE_TIME, "%Y-%m-%d %H:%M:%S")):
        if text is not None and pattern.fullmatch(text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


numberish = st.text(alphabet="0123456789.-+eE ,aN", max_size=9)
quantities = st.one_of(numberish, st.integers(-(2**40), 2**40).map(str))
dates = st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(2999, 12, 31)).map(str),
    st.builds(
        lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 60), st.integers(0, 60),
    ),
    st.text(alphabet="0123456789-: T", max_size=20),
)


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.tuples(numberish, quantities, dates), min_size=50, max_size=200),
)
def test_batch_typing_matches_python(spark, cases):
    rows = [("T", "C", d, a, "R", "P", q, "Cash") for a, q, d in cases]
    schema = ", ".join(f"{c} string" for c in TRANSACTION_FIELDS)
    typed = with_batch_types(spark.createDataFrame(rows, schema)).select(
        "transaction_amount", "amount", "quantity", "quantity_value",
        "transaction_date", "transaction_date_normalized",
    ).collect()
    for r in typed:
        assert r["amount"] == expected_amount(r["transaction_amount"]), r
        assert r["quantity_value"] == expected_quantity(r["quantity"]), r
        assert r["transaction_date_normalized"] == expected_date(r["transaction_date"]), r


PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def expected_money(text):
    from decimal import ROUND_HALF_UP, Decimal

    if text is None or not PLAIN.fullmatch(text):
        return None
    exact = Decimal(text)
    if exact < 0:
        return None
    rounded = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < Decimal(10) ** 16 else None


money_texts = st.one_of(
    st.text(alphabet="0123456789.-", max_size=12),
    st.decimals(min_value=-10**18, max_value=10**18, places=3, allow_nan=False).map(str),
    st.integers(0, 10**20).map(lambda n: f"{n // 1000}.{n % 1000:03d}"),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(money_texts, min_size=50, max_size=200))
def test_warehouse_amount_matches_python(spark, texts):
    from tillflow.functions.warehouse_rules import warehouse_amount
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", warehouse_amount(F.col("t")).alias("v")).collect():
        assert r["v"] == expected_money(r["t"]), r
