"""Landings added to a published warehouse, with made-up till lines."""

import datetime as dt

import pytest

from tillflow.plans.reports import restatements
from tillflow.plans.warehouse import build_star, published_load_dir, read_star, staging_rows, write_and_publish_star
from tillflow.plans.warehouse_increment import load_landings

LINE = "file_id long, line_number int, transaction_id string, customer_id string, transaction_date string, transaction_amount string, region_id string, product_id string, quantity string, payment_method string"
FILE = "file_id long, landed_at timestamp"


def line(file_id, number, transaction, customer, date="2024-06-10", amount="10.00", region="R1", product="P1", quantity="1"):
    return (file_id, number, transaction, customer, date, amount, region, product, quantity, "Cash")


LINES = [
    line(1, 1, "T5", "C5"),
    line(1, 2, "T3", "C3", amount="7.00"),
    line(1, 3, None, "C9"),
    # Later: a smaller line of T5, new ids that sort before the first ones, an
    # invalid line with an id of its own, and file 1 delivered again.
    line(2, 1, "T5", "C1", date="2024-06-09", region="R0"),
    line(2, 2, "T1", "C5", date="2024-06-11"),
    line(2, 3, "T0", "C0", amount="none"),
    line(3, 1, "T5", "C5"),
    line(3, 2, "T3", "C3", amount="7.00"),
]


def frames(spark, files):
    landed = [(f, dt.datetime(2024, 6, f)) for f in files]
    return spark.createDataFrame(LINES, LINE), spark.createDataFrame(landed, FILE)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keys_stay_and_new_ones_follow(spark, scratch):
    load_landings(*frames(spark, [1]), scratch)
    first = read_star(spark, published_load_dir(spark, scratch))
    assert {r["transaction_id"]: r["transaction_key"] for r in first["fact_transactions"].collect()} == {"T3": 1, "T5": 2}
    load_landings(*frames(spark, [1, 2]), scratch)
    second = read_star(spark, published_load_dir(spark, scratch))
    assert rows(second["dim_customer"]) == [(1, "C3"), (2, "C5"), (3, "C9"), (4, "C0"), (5, "C1")]
    assert rows(second["dim_region"]) == [(1, "R1"), (2, "R0")]
    assert rows(second["fact_transactions"].select("transaction_key", "transaction_id", "date_key", "customer_key")) == [
        (1, "T3", 20240610, 1),
        (2, "T5", 20240609, 5),
        (3, "T1", 20240611, 2),
    ]
    assert rows(second["fact_region_daily_sales"].select("date_key", "region_key", "transaction_count")) == [
        (20240609, 2, 1),
        (20240610, 1, 1),
        (20240611, 1, 1),
    ]


def test_reruns_and_redelivered_files_change_nothing(spark, scratch):
    load = load_landings(*frames(spark, [1, 2]), scratch)
    assert load_landings(*frames(spark, [1, 2]), scratch) == load
    again = load_landings(*frames(spark, [1, 2, 3]), scratch)
    assert again != load
    before, after = read_star(spark, load), read_star(spark, again)
    assert {name: rows(df) for name, df in after.items()} == {name: rows(df) for name, df in before.items()}


def test_landing_with_an_older_time_is_added_once(spark, scratch):
    load_landings(*frames(spark, [2]), scratch)
    load = load_landings(*frames(spark, [1, 2]), scratch)
    ids = [r["transaction_id"] for r in read_star(spark, load)["fact_transactions"].collect()]
    assert sorted(ids) == ["T1", "T3", "T5"]


def test_faulty_additions_are_not_published(spark, scratch):
    load = load_landings(*frames(spark, [1]), scratch)
    star = build_star(staging_rows(frames(spark, [])[0]))
    star["dim_region"] = star["dim_region"].unionByName(star["dim_region"])
    with pytest.raises(ValueError, match="unique"):
        write_and_publish_star(star, scratch)
    assert published_load_dir(spark, scratch) == load


def test_restatements_by_late_files(spark):
    lines = [
        line(1, 1, "A", "C", date="2024-06-20", amount="5.00"),
        line(1, 2, "B", "C", date="2024-06-20", amount="1.00"),
        # After June closed: B turns out to be of May, A is delivered again, D is new.
        line(2, 1, "B", "C", date="2024-05-31", amount="1.00"),
        line(2, 2, "A", "C", date="2024-06-20", amount="5.00"),
        line(2, 3, "D", "C", date="2024-06-30", amount="2.50"),
        # Landed at the very instant of the close, so too late for it.
        line(3, 1, "E", "C", date="2024-06-01", amount="100.00"),
    ]
    landed = [(1, dt.datetime(2024, 6, 30)), (2, dt.datetime(2024, 7, 9)), (3, dt.datetime(2024, 7, 6))]
    found = restatements(spark.createDataFrame(lines, LINE), spark.createDataFrame(landed, FILE))
    assert [(r[0], r[1], r[2], float(r[3]), r[4], float(r[5]), float(r[6])) for r in found.orderBy("month").collect()] == [
        (2024, 5, 0, 0.0, 1, 1.0, 1.0),
        (2024, 6, 2, 6.0, 3, 107.5, 101.5),
    ]
