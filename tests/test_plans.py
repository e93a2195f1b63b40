"""Plans stay JVM-side and read only what they need."""

import os

import pytest
from pyspark.sql import functions as F

from tillflow.plans import batch, reports, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "query",
    [
        batch.region_daily_sales,
        batch.batch_run_summary,
        warehouse.fact_region_daily_sales,
        reports.mom_sales_growth,
        reports.inactive_customers,
    ],
)
def test_no_python_in_plans(spark, data_dir, query):
    plan = query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_prunes_columns_and_aggregates_before_shuffle(spark, data_dir):
    df = batch.region_daily_sales(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "file_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "partial_min" in plan and "partial_sum" in plan


def test_dedup_any_keeps_one_valid_line_per_id(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    any_rows = batch.transaction_dedup_any(spark, root)
    valid = batch.valid_lines(batch.transaction_lines(spark, root)).selectExpr(
        "transaction_id", "customer_id", "transaction_date_normalized",
        "amount AS transaction_amount", "region_id", "product_id",
        "quantity_value AS quantity", "payment_method",
    )
    kept = any_rows.collect()
    valid_rows = set(valid.collect())
    assert len(kept) == len({r["transaction_id"] for r in kept}) == valid.select("transaction_id").distinct().count()
    assert all(r in valid_rows for r in kept)


def test_approx_distinct_customers_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    est = batch.approx_daily_distinct_customers(spark, root)
    exact = (
        batch.clean_transactions(batch.transaction_lines(spark, root))
        .groupBy("region_id", "transaction_date_normalized")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    rows = est.join(exact, ["region_id", "transaction_date_normalized"]).collect()
    assert len(rows) == est.count() == exact.count()
    errors = [abs(r["customers_estimate"] - r["exact"]) / r["exact"] for r in rows]
    assert all(r["customers_estimate"] == r["exact"] for r in rows if r["exact"] <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_weekly_sketch_rollup_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    est = batch.region_weekly_distinct_customers(spark, root)
    clean = batch.clean_transactions(batch.transaction_lines(spark, root))
    exact = clean.groupBy(
        "region_id",
        F.date_trunc("week", "transaction_date_normalized").cast("date").alias("week_start"),
    ).agg(F.count_distinct("customer_id").alias("exact"))
    rows = est.join(exact, ["region_id", "week_start"]).collect()
    assert len(rows) == est.count() == exact.count()
    errors = [abs(r["customers_estimate"] - r["exact"]) / r["exact"] for r in rows]
    assert all(r["customers_estimate"] == r["exact"] for r in rows if r["exact"] <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
