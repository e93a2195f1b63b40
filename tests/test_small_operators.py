import datetime as dt

import pytest

from tillflow.operators.schema import MissingColumnsError, require_columns


def test_require_columns_lists_all_missing(spark):
    df = spark.createDataFrame([(1, "a")], "transaction_id int, customer_id string")
    assert require_columns(df, ["transaction_id"]) is df
    with pytest.raises(MissingColumnsError, match="quantity, region_id"):
        require_columns(df, ["transaction_id", "quantity", "region_id"])
