"""Loads that add newly landed files to a published warehouse.

Readers keep surrogate keys in their own tables, so a key given once stays with
its id: new ids continue each numbering.  Each load lists the landings it
holds, and the next one reads only the lines of others, however late or under
which time they are listed.  Earlier lines are not read again.  A transaction's
row is the smallest of its valid lines in a fixed order, so the published row
stands for all lines that it was chosen from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import has_visible_char
from tillflow.operators.dedup import first_per_key
from tillflow.operators.keys import gapless_keys
from tillflow.plans.warehouse import (
    ENTITY_DIMENSIONS,
    LOADED_FILES,
    SALES_COLUMNS,
    build_star,
    date_dimension,
    fact_columns,
    published_load_dir,
    read_star,
    region_daily_fact,
    sales_rows,
    staging_rows,
    star_join,
    with_dimension_keys,
    write_and_publish_star,
)
from tillflow.session import new_run_dir, path_exists, prepare_session, work_root
from tillflow.sources.tables import landed_files, transaction_lines

# Survivor order of the transaction fact, by its published column names.
_SALES_ORDER = ["full_date", "transaction_amount", "customer_id", "region_id", "product_id", "quantity", "payment_method"]

#: Landings from here on are added to the first load.
ADDED_FROM = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def continued_keys(numbered: DataFrame, ids: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Keys for the distinct ``ids`` that ``numbered`` lacks, in id order after its largest key."""
    last = numbered.agg(F.max(key_col)).first()[0] or 0
    new = ids.select(id_col).distinct().join(numbered, id_col, "left_anti")
    return gapless_keys(new, id_col, key_col).select((F.col(key_col) + last).alias(key_col), id_col)


def extended_dimensions(star: dict[str, DataFrame], staging: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions with what new staging rows, valid or not, add to them."""
    dates = date_dimension(staging).join(star["dim_date"], "date_key", "left_anti")
    dims = {"dim_date": star["dim_date"].unionByName(dates)}
    for name, (id_col, key_col) in ENTITY_DIMENSIONS.items():
        ids = staging.filter(has_visible_char(F.col(id_col)))
        dims[name] = star[name].unionByName(continued_keys(star[name], ids, id_col, key_col))
    return dims


def extended_star(star: dict[str, DataFrame], staging: DataFrame) -> dict[str, DataFrame]:
    """A published star with the rows of new landings."""
    spark = staging.sparkSession
    work_root(spark)
    dims = extended_dimensions(star, staging)
    fact = star["fact_transactions"]
    # Known rows, new keys and changed rows are all found from these.
    arrived = sales_rows(staging).checkpoint()
    known = fact.join(arrived.select("transaction_id"), "transaction_id", "left_semi")
    candidates = star_join(known, star).unionByName(arrived.select(*SALES_COLUMNS))
    sales = first_per_key(candidates, ["transaction_id"], _SALES_ORDER)
    keys = known.select("transaction_key", "transaction_id").unionByName(
        continued_keys(fact, arrived, "transaction_id", "transaction_key")
    )
    # Both facts are written from these rows.
    changed = fact_columns(with_dimension_keys(sales, dims).join(keys, "transaction_id")).checkpoint()
    facts = fact.join(changed, "transaction_id", "left_anti").select(*fact.columns).unionByName(changed)
    return {**dims, "fact_transactions": facts, "fact_region_daily_sales": region_daily_fact(facts)}


def load_landings(lines: DataFrame, files: DataFrame, warehouse_root: str) -> str:
    """Bring the published warehouse up to date with ``files``; returns its load folder.

    The first load builds all tables, later ones add the landings not yet
    loaded.  Without any, the published load stays as it is.  All tables are
    audited before they are published together.
    """
    spark = lines.sparkSession
    landings = files.select("file_id")
    if not path_exists(spark, f"{warehouse_root.rstrip('/')}/_published"):
        staging = staging_rows(lines.join(landings, "file_id", "left_semi"))
        return write_and_publish_star(build_star(staging), warehouse_root, landings)
    current = published_load_dir(spark, warehouse_root)
    loaded = spark.read.parquet(f"{current}/{LOADED_FILES}")
    added = landings.join(loaded, "file_id", "left_anti")
    if added.isEmpty():
        return current
    staging = staging_rows(lines.join(added, "file_id", "left_semi"))
    star = extended_star(read_star(spark, current), staging)
    return write_and_publish_star(star, warehouse_root, loaded.unionByName(added))


def warehouse_incremental_load(
    spark: SparkSession, root: str, added_from: dt.datetime = ADDED_FROM, warehouse_root: str | None = None
) -> DataFrame:
    """Publish the warehouse from the landings before ``added_from``, then add
    all others; returns the transaction fact."""
    prepare_session(spark)
    target = warehouse_root or new_run_dir(spark, "warehouse")
    lines, files = transaction_lines(spark, root), landed_files(spark, root)
    load_landings(lines, files.filter(F.col("landed_at") < F.lit(added_from)), target)
    return read_star(spark, load_landings(lines, files, target))["fact_transactions"]
