"""Star load: gapless keys, audits before publishing, identical reloads."""

import os

from pyspark.sql import functions as F
from tillflow.plans import warehouse
from tillflow.sources.tables import transaction_lines


def test_load_publishes_audited_star_and_reloads_identically(spark, data_dir, scratch):
    staging = warehouse.staging_rows(transaction_lines(spark, os.path.join(data_dir, "sf0.01")))
    first = warehouse.write_and_publish_star(warehouse.build_star(staging), scratch)
    second = warehouse.write_and_publish_star(warehouse.build_star(staging), scratch)
    assert warehouse.published_load_dir(spark, scratch) == second != first
    a, b = warehouse.read_star(spark, first), warehouse.read_star(spark, second)
    for name in warehouse.STAR_TABLES:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0
    checks = warehouse.star_audit_checks(b)
    assert all(df.count() == 0 for df in checks.values())
    fact = b["fact_transactions"]
    assert fact.agg(F.max("transaction_key")).first()[0] == fact.count()


def test_publish_refuses_a_star_failing_its_audits(spark, data_dir, scratch):
    import pytest

    staging = warehouse.staging_rows(transaction_lines(spark, os.path.join(data_dir, "sf0.001")))
    star = warehouse.build_star(staging)
    star["dim_region"] = star["dim_region"].filter(F.col("region_key") != 1)
    with pytest.raises(ValueError, match="foreign_keys"):
        warehouse.write_and_publish_star(star, scratch)
    assert not os.path.exists(os.path.join(scratch, "_published"))
