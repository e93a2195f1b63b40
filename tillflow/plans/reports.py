"""Reports over warehouse fact rows.

Every report reads a *sales frame*: one row per fact with natural ids
(``transaction_id, full_date, customer_id, product_id, region_id,
transaction_amount, quantity, payment_method``).  ``sales_rows`` derives
it from staging; ``star_join`` derives the same frame from a published
star.  Amounts are ``decimal(18,2)``, so sums are exact.
"""

from __future__ import annotations

import datetime as dt
import string
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.text import has_visible_char
from tillflow.functions.warehouse_rules import with_warehouse_types
from tillflow.operators.exact_sum import merged_sums, partial_sums
from tillflow.plans import batch
from tillflow.plans.warehouse import (
    FACT_ORDER,
    build_star,
    read_star,
    sales_rows,
    staging_rows,
    star_join,
    write_and_publish_star,
)
from tillflow.session import new_run_dir, prepare_session
from tillflow.sources.tables import landed_files, transaction_lines

TOTAL = "decimal(28,2)"
GROWTH = "decimal(38,2)"
OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Cutoff and windows the standard reports use.
AS_OF = dt.date(2025, 12, 31)
# Days from the end of a month to the close of its books.
CLOSE_DAYS = 5


def _money_sum(col: str = "transaction_amount") -> F.Column:
    return F.sum(col).cast(TOTAL)


def trailing_days(sales: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Rows dated on or after ``as_of - days``: no upper bound, so later
    and future-dated rows count."""
    return sales.filter(F.col("full_date") >= F.date_sub(F.lit(as_of), days))


def top_customers_report(sales: DataFrame, n: int = 10) -> DataFrame:
    totals = sales.groupBy("customer_id").agg(_money_sum().alias("total_sales"))
    return totals.orderBy(F.col("total_sales").desc(), F.col("customer_id")).limit(n)


def region_sales_since(sales: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    recent = trailing_days(sales, as_of, days)
    totals = recent.groupBy("region_id").agg(_money_sum().alias("total_sales"))
    return totals.orderBy(F.col("total_sales").desc(), F.col("region_id"))


def monthly_totals(sales: DataFrame, *by: str) -> DataFrame:
    d = F.col("full_date")
    return sales.groupBy(*by, F.year(d).alias("year"), F.month(d).alias("month")).agg(
        _money_sum().alias("total_sales")
    )


def growth_percentage(current: F.Column, previous: F.Column) -> F.Column:
    """(current - previous) * 100 / previous, rounded half away from zero.

    Totals below 10^18 are divided as decimal(20,2), so that the quotient
    keeps 15 fraction digits before the single rounding to cents; larger ones
    as decimal(28,2).
    """

    def divided(kind: str) -> F.Column:
        cur, prev = current.try_cast(kind), previous.try_cast(kind)
        return F.when(prev != 0, F.round((cur - prev) * 100 / prev, 2).cast(GROWTH))

    return F.coalesce(divided("decimal(20,2)"), divided("decimal(28,2)"))


def month_over_month(monthly: DataFrame, *by: str) -> DataFrame:
    """Growth against the nearest earlier month that has data.

    The window runs over monthly totals (one row per month and group),
    which stay small however large the fact grows.
    """
    w = Window.partitionBy(*by).orderBy("year", "month") if by else Window.orderBy("year", "month")
    prev = F.lag("total_sales").over(w)
    return monthly.select(
        *by,
        "year",
        "month",
        "total_sales",
        prev.alias("previous_month_sales"),
    ).withColumn(
        "mom_growth_percentage",
        growth_percentage(F.col("total_sales"), F.col("previous_month_sales")),
    )


def duplicate_ids(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Key values seen more than once, most frequent first."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrence_count"))
    return counted.filter(F.col("occurrence_count") > 1).orderBy(
        F.col("occurrence_count").desc(), F.col(key)
    )


def period_total(sales: DataFrame, year: int, month: int) -> DataFrame:
    d = F.col("full_date")
    in_month = sales.filter((F.year(d) == year) & (F.month(d) == month))
    return in_month.agg(F.round(F.sum("transaction_amount"), 2).cast(TOTAL).alias("total_sales"))


def known_customers(staging: DataFrame) -> DataFrame:
    """Customer ids of the customer dimension: every non-blank id in staging."""
    return (
        staging.select("customer_id")
        .filter(has_visible_char(F.col("customer_id")))
        .distinct()
    )


def inactive_customer_ids(staging: DataFrame, sales: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    # One aggregate instead of an anti join, whose right side would bring every
    # recent sale of the walk-in account to one task.
    known = staging.select("customer_id", F.lit(False).alias("recent")).filter(
        has_visible_char(F.col("customer_id"))
    )
    recent = trailing_days(sales, as_of, days).select("customer_id", F.lit(True).alias("recent"))
    bought = known.unionByName(recent).groupBy("customer_id").agg(F.bool_or("recent").alias("recent"))
    return bought.filter(~F.col("recent")).select("customer_id").orderBy("customer_id")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy in it and in later months.

    Sales are summed per customer and month first, so a customer with very many
    sales brings one row per month to the windows.
    """
    month = F.col("month")
    monthly = sales.groupBy("customer_id", F.trunc("full_date", "month").alias("month")).agg(
        F.sum("transaction_amount").alias("amount")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").cast(TOTAL).alias("total_sales")
    )
    # Every customer of a cohort buys in its first month, which has the most.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohort = F.col("cohort_month")
    since = (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    hundredths = F.expr("(active_customers * 20000 + cohort_customers) div (2 * cohort_customers)")
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month",
        since.cast("int").alias("months_since"),
        "cohort_customers",
        "active_customers",
        (hundredths.cast("decimal(7,0)") / 100).cast("decimal(5,2)").alias("retention_percentage"),
        "total_sales",
    )


def id_variants(staging: DataFrame, sales: DataFrame) -> DataFrame:
    """Ids of one dimension that differ only in case or outer white space.

    Counts and sums are taken per exact id first, so only distinct ids meet
    by their common form.
    """

    def per_dimension(rows: DataFrame, count: int, amount: F.Column) -> DataFrame:
        names = ("customer", "product", "region")
        ids = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_id").alias("source_id")) for d in names))
        return rows.select(F.inline(ids), F.lit(count).alias("n"), amount.cast("decimal(18,2)").alias("amount"))

    seen = per_dimension(staging, 0, F.lit(0)).unionByName(per_dimension(sales, 1, F.col("transaction_amount")))
    ids = seen.filter(has_visible_char(F.col("source_id"))).groupBy("dimension", "source_id").agg(
        F.sum("n").alias("transaction_count"), _money_sum("amount").alias("total_sales")
    )
    trimmed = F.regexp_replace("source_id", OUTER_WHITE_SPACE, "")
    common = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    alike = F.count(F.lit(1)).over(Window.partitionBy("dimension", "common_id"))
    found = ids.withColumn("common_id", common).withColumn("alike", alike).filter("alike > 1")
    return found.select("dimension", "source_id", "common_id", "transaction_count", "total_sales")


def reports_of_star(star: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Rows of the five standard reports, from the tables of a published star alone."""
    sales = star_join(star["fact_transactions"], star)
    month = F.format_string("%04d-%02d", "year", "month")
    reports = {
        "top_customers": (top_customers_report(sales), F.col("customer_id")),
        "region_sales_last_30_days": (region_sales_since(sales, as_of, 30), F.col("region_id")),
        "mom_sales_growth": (month_over_month(monthly_totals(sales)), month),
        "inactive_customers": (
            inactive_customer_ids(star["dim_customer"], sales, as_of, 90),
            F.col("customer_id"),
        ),
        "duplicate_transactions": (duplicate_ids(star["fact_transactions"]), F.col("transaction_id")),
    }
    values = {"total_sales": TOTAL, "previous_month_sales": TOTAL, "mom_growth_percentage": GROWTH}
    parts = [
        rows.select(
            F.lit(name).alias("report"),
            subject.alias("subject"),
            *((F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in values.items()),
        )
        for name, (rows, subject) in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- queries


def _sales(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return sales_rows(staging_rows(transaction_lines(spark, root)))


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n customers with the largest all-time sales."""
    return top_customers_report(_sales(spark, root), n)


def region_sales_last_30_days(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Sales per region over the trailing days before a cutoff."""
    return region_sales_since(_sales(spark, root), as_of, days)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per calendar month that has fact rows."""
    return monthly_totals(_sales(spark, root))


def mom_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month growth against the previous month with data."""
    return month_over_month(monthly_totals(_sales(spark, root))).orderBy("year", "month")


def region_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales, rows and units per region and calendar month."""
    d = F.col("full_date")
    return _sales(spark, root).groupBy(
        "region_id", F.year(d).alias("year"), F.month(d).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _money_sum().alias("total_sales"),
    )


def region_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month growth per region against its previous month with data."""
    return month_over_month(monthly_totals(_sales(spark, root), "region_id"), "region_id")


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids occurring on more than one staging line."""
    prepare_session(spark)
    return duplicate_ids(staging_rows(transaction_lines(spark, root)))


def period_sales_total(spark: SparkSession, root: str, year: int = 2025, month: int = 6) -> DataFrame:
    """Total sales of one calendar month; null when it has none."""
    return period_total(_sales(spark, root), year, month)


def inactive_customers(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Known customers without a purchase in the trailing days."""
    prepare_session(spark)
    staging = staging_rows(transaction_lines(spark, root))
    return inactive_customer_ids(staging, sales_rows(staging), as_of, days)


def top_customers_last_days(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 90, n: int = 10
) -> DataFrame:
    """The n customers with the largest sales in the trailing days."""
    return top_customers_report(trailing_days(_sales(spark, root), as_of, days), n)


def payment_method_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sales per payment method and year."""
    return _sales(spark, root).groupBy(
        "payment_method", F.year("full_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("transaction_count"), _money_sum().alias("total_sales"))


def product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and sales per product and calendar month."""
    d = F.col("full_date")
    return _sales(spark, root).groupBy(
        "product_id", F.year(d).alias("year"), F.month(d).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _money_sum().alias("total_sales"),
    )


def customer_last_purchase(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each known customer's last purchase, days since it and lifetime sales."""
    prepare_session(spark)
    staging = staging_rows(transaction_lines(spark, root))
    per_customer = sales_rows(staging).groupBy("customer_id").agg(
        F.max("full_date").alias("last_purchase_date"),
        _money_sum().alias("lifetime_sales"),
    )
    return known_customers(staging).join(per_customer, "customer_id", "left").select(
        "customer_id",
        "last_purchase_date",
        F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("days_since"),
        "lifetime_sales",
    )


def batch_warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Batch and warehouse region-day summaries side by side.

    The two pipelines apply different validity rules; this shows where
    their counts and sales disagree.
    """
    prepare_session(spark)
    lines = transaction_lines(spark, root)
    keys = ["region_id", "sales_date"]
    clean = batch.clean_transactions(lines).withColumnRenamed("transaction_date_normalized", "sales_date")
    partial = partial_sums(clean, keys, "amount_text", {"batch_count": F.lit(1)})
    batch_side = merged_sums(partial, keys, "batch_sales", ["batch_count"], TOTAL)
    warehouse_side = sales_rows(staging_rows(lines)).groupBy(
        "region_id", F.col("full_date").alias("sales_date")
    ).agg(
        F.count(F.lit(1)).alias("warehouse_count"),
        _money_sum().alias("warehouse_sales"),
    )
    joined = batch_side.join(warehouse_side, ["region_id", "sales_date"], "full_outer")
    matches = F.coalesce(
        (F.col("batch_count") == F.col("warehouse_count"))
        & (F.col("batch_sales") == F.col("warehouse_sales")),
        F.lit(False),
    )
    return joined.select(
        "region_id",
        "sales_date",
        "batch_count",
        "batch_sales",
        "warehouse_count",
        "warehouse_sales",
        matches.alias("matches"),
    )


def restatements(lines: DataFrame, files: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Sales of each month as known when its books closed, and as known now.

    A month closes ``close_days`` days after its last day has ended.  Survivors
    are chosen by date first, so a transaction belongs to the earliest month
    that any known line of it is dated in.  It is therefore enough to keep, per
    transaction and month, the best line, the best line known at the close and
    the first arrival: no month needs a deduplication of its own.
    """
    typed = with_warehouse_types(lines.join(files.select("file_id", "landed_at"), "file_id"))
    month = F.trunc("full_date", "month")
    closed_at = F.date_add(F.add_months("_month", 1), close_days).cast("timestamp")
    line = F.when(F.col("is_valid"), F.struct(*FACT_ORDER))
    per_month = (
        typed.withColumn("_month", month)
        .groupBy("transaction_id", "_month")
        .agg(
            F.min(line).alias("now"),
            F.min(F.when(F.col("landed_at") < closed_at, line)).alias("at_close"),
            F.min(F.when(F.col("is_valid"), F.col("landed_at"))).alias("_arrived"),
        )
        .filter(F.col("now").isNotNull())
    )
    before = Window.partitionBy("transaction_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    judged = per_month.withColumn("_earlier", F.min("_arrived").over(before))
    earlier = F.col("_earlier")
    kept = judged.select(
        "_month",
        F.when(earlier.isNull(), F.col("now.amount_value")).alias("now"),
        F.when(earlier.isNull() | (earlier >= closed_at), F.col("at_close.amount_value")).alias("at_close"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)
    months = kept.groupBy("_month").agg(
        F.count("at_close").alias("transactions_at_close"),
        total("at_close").alias("sales_at_close"),
        F.count("now").alias("transactions_now"),
        total("now").alias("sales_now"),
    )
    return months.filter("transactions_at_close > 0 or transactions_now > 0").select(
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        "transactions_at_close",
        "sales_at_close",
        "transactions_now",
        "sales_now",
        (F.col("sales_now") - F.col("sales_at_close")).cast(TOTAL).alias("restatement"),
    )


def month_close_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How far late files changed each month's sales after its books were closed."""
    prepare_session(spark)
    return restatements(transaction_lines(spark, root), landed_files(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month buy again, and for how much."""
    return cohort_retention(_sales(spark, root))


def published_warehouse_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the warehouse, then answer the standard reports from its tables."""
    prepare_session(spark)
    star = build_star(staging_rows(transaction_lines(spark, root)))
    return reports_of_star(read_star(spark, write_and_publish_star(star, new_run_dir(spark, "warehouse"))))


def dimension_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Customers, products and regions that reports split because their ids are spelled differently."""
    prepare_session(spark)
    staging = staging_rows(transaction_lines(spark, root))
    return id_variants(staging, sales_rows(staging))
