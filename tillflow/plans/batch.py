"""Nightly batch job over till lines: validate, deduplicate, summarise.

Lines are typed as a schema-on-read CSV scan would type them, checked
against the batch rules, reduced to one survivor per transaction id and
summed per region and business day.  Amounts of any size are summed exactly
and rounded half up to cents once, so totals do not depend on the order in
which Spark adds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.batch_rules import (
    BATCH_RULE_NAMES,
    batch_failed_rules,
    batch_rules,
    batch_valid,
    typed_null_columns,
    with_batch_types,
)
from tillflow.operators.dedup import any_per_key, first_per_key
from tillflow.operators.exact_sum import merged_sums, partial_sums
from tillflow.session import prepare_session
from tillflow.sources.tables import LINE_KEY, TRANSACTION_FIELDS, transaction_lines

# Survivor order for repeated transaction ids: earliest date, then the
# smallest amount, then the text fields and quantity (binary order).
SURVIVOR_ORDER = [
    "transaction_date_normalized",
    "amount",
    "customer_id",
    "region_id",
    "product_id",
    "quantity_value",
    "payment_method",
]

CLEAN_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date_normalized",
    "transaction_amount",
    "region_id",
    "product_id",
    "quantity",
    "payment_method",
]

SUMMARY_COLUMNS = [
    "region_id",
    "transaction_date_normalized",
    "year",
    "month",
    "day",
    "transaction_count",
    "total_quantity",
    "total_sales",
]


def valid_lines(lines: DataFrame) -> DataFrame:
    """Typed lines that pass every batch rule."""
    return with_batch_types(lines).filter(batch_valid())


def clean_transactions(lines: DataFrame) -> DataFrame:
    """One surviving valid line per transaction id, typed.

    Columns: the clean transaction columns plus ``amount_text``, as written.
    """
    return survivors(with_batch_types(lines), batch_valid())


def survivors(typed: DataFrame, where=None) -> DataFrame:
    """One line per transaction id from typed lines (those meeting ``where``
    when given): the first by date, amount, customer, region, product,
    quantity and payment method."""
    first = first_per_key(
        typed, ["transaction_id"], SURVIVOR_ORDER, carry=["transaction_amount"], where=where
    )
    return first.select(
        "transaction_id",
        "customer_id",
        "transaction_date_normalized",
        F.col("amount").alias("transaction_amount"),
        "region_id",
        "product_id",
        F.col("quantity_value").alias("quantity"),
        "payment_method",
        F.col("transaction_amount").alias("amount_text"),
    )


def with_calendar(df: DataFrame, date_col: str = "transaction_date_normalized") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
    )


def summarize_region_days(clean: DataFrame) -> DataFrame:
    """Sales per region and day over deduplicated transactions.

    Ids are unique after deduplication, so counting rows counts distinct
    ids without a distinct aggregate.
    """
    keys = ["region_id", "transaction_date_normalized"]
    counts = {"transaction_count": F.lit(1), "total_quantity": F.col("quantity")}
    summary = merged_sums(partial_sums(clean, keys, "amount_text", counts), keys, "total_sales", list(counts))
    return with_calendar(summary).select(*SUMMARY_COLUMNS)


def region_daily_sales_from_lines(lines: DataFrame) -> DataFrame:
    return summarize_region_days(clean_transactions(lines))


# ---------------------------------------------------------------- queries


def region_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per region and day over every validated, deduplicated line."""
    prepare_session(spark)
    return region_daily_sales_from_lines(transaction_lines(spark, root))


def batch_date_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each line's business date parsed in the two accepted formats."""
    prepare_session(spark)
    return with_batch_types(transaction_lines(spark, root)).select(
        *LINE_KEY, "transaction_date_normalized"
    )


def batch_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a null field after the typed read, naming those fields."""
    prepare_session(spark)
    typed = with_batch_types(transaction_lines(spark, root))
    return (
        typed.select(*LINE_KEY, typed_null_columns().alias("null_columns"))
        .filter(F.size("null_columns") > 0)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines failing the batch rules, as given, with every failed rule."""
    typed = with_batch_types(lines)
    return typed.filter(~batch_valid()).select(
        *LINE_KEY, *TRANSACTION_FIELDS, batch_failed_rules().alias("failed_rules")
    )


def run_counts(lines: DataFrame) -> DataFrame:
    """One row reconciling the job's counts from input lines to summary rows."""
    typed = with_batch_types(lines)
    any_null = F.size(typed_null_columns()) > 0
    valid = batch_valid()
    line_counts = typed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(any_null).alias("null_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid).alias("valid_rows"),
    )
    # Every survivor falls in exactly one region-day row, so the summary
    # gives both counts from a single deduplication.
    summary_counts = summarize_region_days(clean_transactions(lines)).agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).alias("final_rows"),
        F.count(F.lit(1)).alias("aggregated_rows"),
    )
    metrics = ["input_rows", "null_rows", "rejected_rows", "valid_rows", "final_rows", "aggregated_rows"]
    parts = [line_counts, summary_counts]
    # Stack the one-row aggregates and fold them into a single row.
    stacked = None
    for part in parts:
        filled = part.select(
            *[
                (F.col(m) if m in part.columns else F.lit(None)).cast("bigint").alias(m)
                for m in metrics
            ]
        )
        stacked = filled if stacked is None else stacked.unionByName(filled)
    row = stacked.agg(*[F.max(m).alias(m) for m in metrics])
    return row.select(
        "input_rows",
        "null_rows",
        "rejected_rows",
        "valid_rows",
        (F.col("valid_rows") - F.col("final_rows")).alias("duplicates_removed"),
        "final_rows",
        "aggregated_rows",
    )


def batch_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Input, null, rejected, valid, duplicate, final and summary counts."""
    prepare_session(spark)
    return run_counts(transaction_lines(spark, root))


def daily_summary_preview(spark: SparkSession, root: str, rows: int = 100) -> DataFrame:
    """The first rows of the region-day summary in report order."""
    prepare_session(spark)
    summary = region_daily_sales_from_lines(transaction_lines(spark, root))
    return summary.orderBy("transaction_date_normalized", "region_id").limit(rows)


def transaction_dedup_any(spark: SparkSession, root: str) -> DataFrame:
    """One arbitrary valid line per transaction id (the simple deduplication)."""
    prepare_session(spark)
    valid = valid_lines(transaction_lines(spark, root)).select(
        "transaction_id",
        "customer_id",
        "transaction_date_normalized",
        F.col("amount").alias("transaction_amount"),
        "region_id",
        "product_id",
        F.col("quantity_value").alias("quantity"),
        "payment_method",
    )
    return any_per_key(valid, ["transaction_id"])


def rejection_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many lines fail each batch rule; a line counts under each it fails."""
    prepare_session(spark)
    typed = with_batch_types(transaction_lines(spark, root))
    wide = typed.agg(
        *[F.count_if(fails).alias(name) for name, fails in batch_rules()]
    )
    return wide.unpivot([], BATCH_RULE_NAMES, "rule", "failed_lines").select(
        "rule", F.col("failed_lines").cast("bigint")
    )


def duplicate_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids on several lines holding at least two different
    versions of the other seven fields (null equals null)."""
    prepare_session(spark)
    lines = transaction_lines(spark, root).filter(F.col("transaction_id").isNotNull())
    others = [c for c in TRANSACTION_FIELDS if c != "transaction_id"]
    per_version = lines.groupBy("transaction_id", *others).agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("_lines").cast("bigint").alias("line_count"),
            F.count(F.lit(1)).alias("versions"),
        )
        .filter(F.col("versions") >= 2)
    )


def daily_customer_sketches(clean: DataFrame) -> DataFrame:
    """Per region and day, a mergeable HLL sketch of customer ids.

    Sketches of days can be stored and unioned into any longer period
    without rescanning sales.  The sketch skips empty strings, but an empty
    customer id is a value here; a fixed prefix keeps every id non-empty
    and distinct.
    """
    sketched_id = F.concat(F.lit("#"), F.col("customer_id"))
    return clean.groupBy("region_id", "transaction_date_normalized").agg(
        F.hll_sketch_agg(sketched_id, 12).alias("customer_sketch")
    )


def sketch_estimate(sketch: F.Column) -> F.Column:
    return F.round(F.hll_sketch_estimate(sketch)).cast("double")


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per region and day (HLL sketches).

    The sketch is exact while a group is small and within about 2% beyond.
    """
    prepare_session(spark)
    sketches = daily_customer_sketches(clean_transactions(transaction_lines(spark, root)))
    return sketches.select(
        "region_id",
        "transaction_date_normalized",
        sketch_estimate(F.col("customer_sketch")).alias("customers_estimate"),
    )


def weekly_distinct_from_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct customers per region and week (weeks start on Monday), by
    merging the daily sketches."""
    week = F.date_trunc("week", F.col("transaction_date_normalized")).cast("date")
    return sketches.groupBy("region_id", week.alias("week_start")).agg(
        sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers_estimate")
    )


def region_weekly_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per region and week from daily sketches."""
    prepare_session(spark)
    sketches = daily_customer_sketches(clean_transactions(transaction_lines(spark, root)))
    return weekly_distinct_from_sketches(sketches)
