"""Star-schema warehouse: staging, four dimensions, two facts.

Staging keeps every line as text.  Dimensions are built from all staging
rows, valid or not, and keyed 1..n in binary id order; the transaction fact
holds one validated survivor per transaction id with its four dimension
keys; the daily fact sums it per date and region.  A load writes all six
tables to a new folder, audits them and only then publishes that folder,
so readers never see a partial load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import (
    PLAIN_DECIMAL_TEXT,
    UNSIGNED_INT_TEXT,
    has_visible_char,
    strict_date,
)
from tillflow.functions.warehouse_rules import MONEY, with_warehouse_types
from tillflow.operators.audits import (
    audit_foreign_keys,
    audit_not_null,
    audit_unique,
    audit_value_bounds,
)
from tillflow.operators.dedup import first_per_key
from tillflow.operators.joins import bounded_broadcast
from tillflow.operators.keys import gapless_keys, grouped_gapless_keys
from tillflow.session import new_run_dir, prepare_session
from tillflow.sources.tables import LINE_KEY, TRANSACTION_FIELDS, transaction_lines

# Survivor order for repeated transaction ids in the warehouse.
FACT_ORDER = [
    "full_date",
    "amount_value",
    "customer_id",
    "region_id",
    "product_id",
    "quantity_value",
    "payment_method",
]

SALES_COLUMNS = [
    "transaction_id",
    "full_date",
    "customer_id",
    "product_id",
    "region_id",
    "transaction_amount",
    "quantity",
    "payment_method",
]

ENTITY_DIMENSIONS = {
    "dim_customer": ("customer_id", "customer_key"),
    "dim_product": ("product_id", "product_key"),
    "dim_region": ("region_id", "region_key"),
}

STAR_TABLES = [
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_region",
    "fact_transactions",
    "fact_region_daily_sales",
]

# Beside them, a load that later ones add to lists the landings it holds.
LOADED_FILES = "loaded_files"


def staging_rows(lines: DataFrame) -> DataFrame:
    """All lines with their eight fields as text, bad and repeated included."""
    return lines.select(*LINE_KEY, *TRANSACTION_FIELDS)


def valid_staging_rows(staging: DataFrame) -> DataFrame:
    """Rows passing the warehouse text rules, amount and quantity cast."""
    typed = with_warehouse_types(staging).filter(F.col("is_valid"))
    return typed.select(
        *LINE_KEY,
        "transaction_id",
        "customer_id",
        "transaction_date",
        F.col("amount_value").alias("transaction_amount"),
        "region_id",
        "product_id",
        F.col("quantity_value").alias("quantity"),
        "payment_method",
    )


def sales_rows(staging: DataFrame) -> DataFrame:
    """Fact rows with natural ids: one validated survivor per transaction id.

    Equal to the transaction fact joined to its four dimensions, without
    computing surrogate keys; reports read this.
    """
    typed = with_warehouse_types(staging)
    survivors = first_per_key(typed, ["transaction_id"], FACT_ORDER, where=F.col("is_valid"))
    return survivors.select(
        "transaction_id",
        "full_date",
        "customer_id",
        "product_id",
        "region_id",
        F.col("amount_value").alias("transaction_amount"),
        F.col("quantity_value").alias("quantity"),
        "payment_method",
    )


def entity_dimension(staging: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Distinct ids holding a visible character, keyed 1..n in id order."""
    ids = staging.select(id_col).filter(has_visible_char(F.col(id_col))).distinct()
    return gapless_keys(ids, id_col, key_col).select(key_col, id_col)


def date_key(d) -> F.Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_dimension(staging: DataFrame) -> DataFrame:
    """Dates carried by staging rows as plain real dates; gaps stay gaps."""
    # Distinct first, then drop the null date: a filter below the distinct
    # would be pushed under the parsing and parse every date twice.
    dates = (
        staging.select(strict_date(F.col("transaction_date")).alias("full_date"))
        .distinct()
        .filter(F.col("full_date").isNotNull())
    )
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"),
        "full_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
    )


def build_dimensions(staging: DataFrame) -> dict[str, DataFrame]:
    """All four dimensions.  The three entity dimensions are numbered in one
    pass: one scan of staging, one distinct, one sort and one checkpoint."""
    names = list(ENTITY_DIMENSIONS)
    tagged = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("_dim"), F.col(id_col).alias("_id"))
                for name, (id_col, _) in ENTITY_DIMENSIONS.items()
            ]
        )
    )
    ids = (
        staging.select(tagged.alias("_e"))
        .select("_e._dim", "_e._id")
        .filter(has_visible_char(F.col("_id")))
        .distinct()
    )
    keyed = grouped_gapless_keys(ids, "_dim", "_id", "_key")
    dims = {"dim_date": date_dimension(staging)}
    for name in names:
        id_col, key_col = ENTITY_DIMENSIONS[name]
        dims[name] = keyed.filter(F.col("_dim") == name).select(
            F.col("_key").alias(key_col), F.col("_id").alias(id_col)
        )
    return dims


def with_dimension_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Find the four dimension keys of fact rows with natural ids.

    A date's key follows from the date itself.  The region dimension is small
    and broadcast after a size check;
    customer and product joins are left to adaptive execution, which splits
    the partition of a dominant customer (the walk-in account) if skewed.
    """
    return (
        sales.withColumn("date_key", date_key(F.col("full_date")))
        .join(bounded_broadcast(dims["dim_region"]), "region_id")
        .join(dims["dim_customer"], "customer_id")
        .join(dims["dim_product"], "product_id")
    )


def fact_transactions_table(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Find the four dimension keys and number facts by transaction id."""
    return fact_columns(gapless_keys(with_dimension_keys(sales, dims), "transaction_id", "transaction_key"))


def fact_columns(keyed: DataFrame) -> DataFrame:
    """The transaction fact's columns, from rows with all their keys."""
    return keyed.select(
        "transaction_key",
        "transaction_id",
        "date_key",
        "customer_key",
        "product_key",
        "region_key",
        F.col("transaction_amount").cast(MONEY).alias("transaction_amount"),
        "quantity",
        "payment_method",
        F.lit(1).alias("transaction_count"),
    )


def region_daily_fact(fact: DataFrame) -> DataFrame:
    """Per (date_key, region_key): fact rows, quantity and exact sales.

    The int and decimal(18,2) casts fail the load, rather than wrap, if a
    sum outgrows its column.
    """
    return fact.groupBy("date_key", "region_key").agg(
        F.count(F.lit(1)).cast("int").alias("transaction_count"),
        F.sum("quantity").cast("int").alias("total_quantity"),
        F.sum("transaction_amount").cast(MONEY).alias("total_sales"),
    )


def region_daily_from_sales(sales: DataFrame, dim_region: DataFrame) -> DataFrame:
    """The daily fact computed from natural-key fact rows: aggregate first,
    then attach region keys to the (much smaller) summary."""
    summary = sales.groupBy("full_date", "region_id").agg(
        F.count(F.lit(1)).cast("int").alias("transaction_count"),
        F.sum("quantity").cast("int").alias("total_quantity"),
        F.sum("transaction_amount").cast(MONEY).alias("total_sales"),
    )
    return summary.join(bounded_broadcast(dim_region), "region_id").select(
        date_key(F.col("full_date")).alias("date_key"),
        "region_key",
        "transaction_count",
        "total_quantity",
        "total_sales",
    )


def build_star(staging: DataFrame) -> dict[str, DataFrame]:
    dims = build_dimensions(staging)
    fact = fact_transactions_table(sales_rows(staging), dims)
    return {**dims, "fact_transactions": fact, "fact_region_daily_sales": region_daily_fact(fact)}


def star_join(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with the natural date, customer, product and region."""
    joined = (
        fact.join(bounded_broadcast(dims["dim_date"].select("date_key", "full_date")), "date_key")
        .join(bounded_broadcast(dims["dim_region"]), "region_key")
        .join(dims["dim_customer"], "customer_key")
        .join(dims["dim_product"], "product_key")
    )
    return joined.select(*SALES_COLUMNS)


def star_audit_checks(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Violation frames that must all be empty before a load is published."""
    return {
        "unique": audit_unique(star, STAR_UNIQUE_KEYS),
        "not_null": audit_not_null(star).filter(F.col("nulls") > 0),
        "foreign_keys": audit_foreign_keys(star, STAR_REFERENCES),
    }


# Primary and unique keys of the star: (table, key columns).
STAR_UNIQUE_KEYS = [
    ("dim_date", ["date_key"]),
    ("dim_date", ["full_date"]),
    ("dim_customer", ["customer_key"]),
    ("dim_customer", ["customer_id"]),
    ("dim_product", ["product_key"]),
    ("dim_product", ["product_id"]),
    ("dim_region", ["region_key"]),
    ("dim_region", ["region_id"]),
    ("fact_transactions", ["transaction_key"]),
    ("fact_transactions", ["transaction_id"]),
    ("fact_region_daily_sales", ["date_key", "region_key"]),
]

# Foreign keys of the star: (child table, column, parent table, parent column).
STAR_REFERENCES = [
    ("fact_transactions", "date_key", "dim_date", "date_key"),
    ("fact_transactions", "customer_key", "dim_customer", "customer_key"),
    ("fact_transactions", "product_key", "dim_product", "product_key"),
    ("fact_transactions", "region_key", "dim_region", "region_key"),
    ("fact_region_daily_sales", "date_key", "dim_date", "date_key"),
    ("fact_region_daily_sales", "region_key", "dim_region", "region_key"),
]


def write_and_publish_star(
    star: dict[str, DataFrame], warehouse_root: str, landings: DataFrame | None = None
) -> str:
    """Write six tables to a new load folder, audit them, then publish.
    ``landings`` lists the files whose lines they hold, for later loads.

    Publishing appends one row naming the load to ``<root>/_published``;
    readers take the newest published load, so a failed or unaudited load
    is never visible.  Returns the load folder.
    """
    spark = next(iter(star.values())).sparkSession
    load_id = uuid.uuid4().hex
    load_dir = f"{warehouse_root.rstrip('/')}/loads/{load_id}"
    for name in STAR_TABLES:
        df = star[name]
        if name == "fact_transactions":
            df = df.sortWithinPartitions("date_key")
        df.write.mode("overwrite").parquet(f"{load_dir}/{name}")
    if landings is not None:
        landings.write.mode("overwrite").parquet(f"{load_dir}/{LOADED_FILES}")
    written = read_star(spark, load_dir)
    # All audits in one job: each violation is tagged with its audit's name.
    tagged = [
        df.select(F.lit(kind).alias("audit")) for kind, df in star_audit_checks(written).items()
    ]
    violations = tagged[0]
    for part in tagged[1:]:
        violations = violations.unionByName(part)
    failed = sorted(r["audit"] for r in violations.distinct().collect())
    if failed:
        raise ValueError(f"star load {load_id} failed audits: {', '.join(failed)}")
    marker = spark.range(1).select(
        F.lit(load_id).alias("load_id"),
        F.lit(load_dir).alias("load_dir"),
        F.current_timestamp().alias("published_at"),
    )
    marker.write.mode("append").parquet(f"{warehouse_root.rstrip('/')}/_published")
    return load_dir


def read_star(spark: SparkSession, load_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{load_dir}/{name}") for name in STAR_TABLES}


def published_load_dir(spark: SparkSession, warehouse_root: str) -> str:
    """Folder of the newest published load."""
    latest = (
        spark.read.parquet(f"{warehouse_root.rstrip('/')}/_published")
        .orderBy(F.col("published_at").desc(), F.col("load_id").desc())
        .select("load_dir")
        .first()
    )
    if latest is None:
        raise FileNotFoundError(f"no published load under {warehouse_root}")
    return latest["load_dir"]


def load_row_counts(staging: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Seven (metric, value) rows describing a load, sorted by metric."""
    sources = {
        "CUSTOMERS": star["dim_customer"],
        "DAILY_REGION_ROWS": star["fact_region_daily_sales"],
        "DATES": star["dim_date"],
        "FACT_ROWS": star["fact_transactions"],
        "PRODUCTS": star["dim_product"],
        "REGIONS": star["dim_region"],
        "STAGING_ROWS": staging,
    }
    counted = None
    for metric, df in sources.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
            F.lit(metric).alias("metric"), "value"
        )
        counted = part if counted is None else counted.unionByName(part)
    return counted.orderBy("metric")


# ---------------------------------------------------------------- queries


def _staging(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return staging_rows(transaction_lines(spark, root))


def staging_text_load(spark: SparkSession, root: str) -> DataFrame:
    """Every line in staging with its eight fields as text."""
    return _staging(spark, root)


def warehouse_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows that pass the warehouse rules, amount and quantity cast."""
    return valid_staging_rows(_staging(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: distinct non-blank ids keyed 1..n."""
    return entity_dimension(_staging(spark, root), "customer_id", "customer_key")


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: distinct non-blank ids keyed 1..n."""
    return entity_dimension(_staging(spark, root), "product_id", "product_key")


def dim_region(spark: SparkSession, root: str) -> DataFrame:
    """Region dimension: distinct non-blank ids keyed 1..n."""
    return entity_dimension(_staging(spark, root), "region_id", "region_key")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over the plain real dates staging carries."""
    return date_dimension(_staging(spark, root))


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction fact: one survivor per id with its four dimension keys."""
    staging = _staging(spark, root)
    return fact_transactions_table(sales_rows(staging), build_dimensions(staging))


def fact_region_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact per date and region: counts, quantities and sales."""
    staging = _staging(spark, root)
    return region_daily_from_sales(
        sales_rows(staging), entity_dimension(staging, "region_id", "region_key")
    )


def fact_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Star join of the fact to all four dimensions on surrogate keys."""
    staging = _staging(spark, root)
    dims = build_dimensions(staging)
    fact = fact_transactions_table(sales_rows(staging), dims)
    return star_join(fact, dims)


def warehouse_full_load(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Stage, rebuild and publish the star; report the load's row counts."""
    staging = _staging(spark, root)
    target = warehouse_root or new_run_dir(spark, "warehouse")
    load_dir = write_and_publish_star(build_star(staging), target)
    return load_row_counts(staging, read_star(spark, load_dir))


def valid_and_fact_counts(lines: DataFrame) -> DataFrame:
    """One row: warehouse-valid lines and the fact rows they reduce to."""
    typed = with_warehouse_types(staging_rows_like(lines))
    valid = typed.agg(F.count_if("is_valid").alias("valid_rows"))
    facts = sales_rows(staging_rows_like(lines)).agg(F.count(F.lit(1)).alias("fact_rows"))
    stacked = valid.select("valid_rows", F.lit(None).cast("bigint").alias("fact_rows")).unionByName(
        facts.select(F.lit(None).cast("bigint").alias("valid_rows"), "fact_rows")
    )
    return stacked.agg(
        F.max("valid_rows").cast("bigint").alias("valid_rows"),
        F.max("fact_rows").cast("bigint").alias("fact_rows"),
    )


def staging_rows_like(lines: DataFrame) -> DataFrame:
    """The eight text fields of lines that may lack a file position."""
    return lines.select(*TRANSACTION_FIELDS)


def load_expectations(table_lines: DataFrame, staging: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Load checks, one row each: (check_name, actual, expected, passed).

    ``passed`` compares null-safely, so a missing value fails a check.
    """
    amount = "decimal(38,2)"
    fact = star["fact_transactions"]
    summary = star["fact_region_daily_sales"]
    checks = [
        (
            "fact_duplicate_ids",
            fact.groupBy("transaction_id").count().filter(F.col("count") > 1).agg(F.count(F.lit(1))),
            fact.agg(F.lit(0)),
        ),
        (
            "fact_rows_vs_summary_count",
            fact.agg(F.count(F.lit(1))),
            summary.agg(F.sum("transaction_count")),
        ),
        (
            "fact_sales_vs_summary_sales",
            fact.agg(F.sum("transaction_amount")),
            summary.agg(F.sum("total_sales")),
        ),
        (
            "customer_keys_gapless",
            star["dim_customer"].agg(F.max("customer_key")),
            star["dim_customer"].agg(F.count(F.lit(1))),
        ),
        ("staging_rows", staging.agg(F.count(F.lit(1))), table_lines.agg(F.count(F.lit(1)))),
    ]
    rows = None
    for name, actual, expected in checks:
        a = actual.select(F.col(actual.columns[0]).cast(amount).alias("actual"), F.lit(None).cast(amount).alias("expected"))
        e = expected.select(F.lit(None).cast(amount).alias("actual"), F.col(expected.columns[0]).cast(amount).alias("expected"))
        pair = a.unionByName(e).agg(F.max("actual").alias("actual"), F.max("expected").alias("expected"))
        pair = pair.select(F.lit(name).alias("check_name"), "actual", "expected")
        rows = pair if rows is None else rows.unionByName(pair)
    return rows.withColumn("passed", F.col("actual").eqNullSafe(F.col("expected")))


def load_expectation_checks(spark: SparkSession, root: str) -> DataFrame:
    """Compare the load's counts and totals with what they must equal."""
    prepare_session(spark)
    lines = transaction_lines(spark, root)
    staging = staging_rows(lines)
    return load_expectations(lines, staging, build_star(staging))


# Column limits of the warehouse: text lengths in characters.
TEXT_LIMITS = {name: 50 for name in TRANSACTION_FIELDS} | {"payment_method": 30}


def staging_bounds(staging: DataFrame) -> DataFrame:
    """Staging values that would not fit the warehouse columns.

    too_long: text longer than its column.  overflow: a well-formed amount
    needing more than 16 digits before the point once rounded to cents, or
    well-formed digits beyond a 32-bit quantity.
    """
    amount = F.col("transaction_amount")
    rounded = amount.try_cast("decimal(38,2)")
    quantity = F.col("quantity")
    checks = {
        "transaction_amount": amount.rlike(PLAIN_DECIMAL_TEXT)
        & F.coalesce(F.abs(rounded) >= 10**16, F.lit(True)),
        "quantity": quantity.rlike(UNSIGNED_INT_TEXT) & quantity.try_cast("int").isNull(),
    }
    return audit_value_bounds(
        staging.select(*LINE_KEY, *TRANSACTION_FIELDS), LINE_KEY, TEXT_LIMITS, checks
    )


def staging_value_bounds_audit(spark: SparkSession, root: str) -> DataFrame:
    """Staging values breaking the warehouse column limits."""
    return staging_bounds(_staging(spark, root))
