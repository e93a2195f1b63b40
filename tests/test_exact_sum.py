"""Exact sums against Python's decimal numbers, over amounts made up here."""

import decimal
import random

from pyspark.sql import functions as F

from tillflow.operators.exact_sum import merged_sums, partial_sums
from tillflow.plans import batch, reports

decimal.getcontext().prec = 2000


def _amounts(rng: random.Random) -> list[str]:
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    kinds = [
        lambda: f"{rng.randint(0, 99999)}.{digits(2)}",
        lambda: f"0.00{digits(rng.randint(1, 40))}",
        lambda: f"{digits(rng.randint(1, 60))}.{digits(rng.randint(1, 30))}",
        lambda: f"{rng.randint(0, 99)}.{digits(3)}e{rng.randint(-30, 300)}",
        lambda: f"9{digits(27)}",
        lambda: "1E+5",
        lambda: "000000000000000000000.005",
    ]
    few = rng.sample(kinds, rng.randint(1, 3))
    return [rng.choice(few)() for _ in range(rng.randint(1, 12))]


def test_any_amounts_add_up_exactly(spark):
    rng = random.Random(8)
    groups = {k: _amounts(rng) for k in range(400)}
    groups |= {1000: ["0.00499999999999"], 1001: ["9e27", "9e27"], 1002: ["0.005"], 1003: ["0"], 1004: ["9" * 36 + ".995"]}
    rows = [(k, text, rng.randint(0, 2)) for k, own in groups.items() for text in own]
    table = spark.createDataFrame(rows, "k int, amount string, run int").repartition(5)
    # Each run stores its own partial sums; they are merged at the end.
    partial = partial_sums(table, ["k", "run"], "amount", {"n": F.lit(1)})
    found = {r["k"]: r for r in merged_sums(partial, ["k"], "total", ["n"]).collect()}
    for k, own in groups.items():
        total = sum(map(decimal.Decimal, own)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        assert (found[k]["n"], found[k]["total"]) == (len(own), float(total)), own


def _lines(spark, amounts):
    line = ("C", "2024-01-01", "R", "P", "1", "Cash")
    names = "transaction_id transaction_amount customer_id transaction_date region_id product_id quantity payment_method"
    return spark.createDataFrame([(f"T{k}", a, *line) for k, a in enumerate(amounts)], names.split())


def test_sales_are_rounded_once_and_never_overflow(spark):
    for amounts, total in [(["0.00499999999999"], 0.0), (["9e27", "9e27"], 1.8e28), (["0.004", "0.001"], 0.01)]:
        assert batch.region_daily_sales_from_lines(_lines(spark, amounts)).first()["total_sales"] == total
