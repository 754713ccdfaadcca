"""Tests for row numbering and offset lookups across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylytics.operators.ordering import with_offset_value, with_row_number
from tests.compare import values


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("within", [[], ["key"], ["key", "parity"]])
def test_row_numbers_match_window_function_when_skewed_group_spans_partitions(
    spark, within
):
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id % 40 END AS key",
        "id % 2 AS parity",
        "nullif(id % 11, 0) AS rank",
    )
    order_by = [F.desc("rank"), "id"]
    window = Window.partitionBy(*within)
    expected = df.select(
        "id",
        F.row_number().over(window.orderBy(*order_by)).alias("position"),
        F.count("*").over(window),
    )
    assert values(
        with_row_number(df, order_by, within, size="size"), "id", "position", "size"
    ) == values(expected)


def test_offset_values_do_not_cross_key_boundaries(spark):
    df = spark.sql(
        "VALUES ('a', 1, 10), ('a', 2, 20), ('b', 1, 30) t(key, position, value)"
    )
    with_previous = with_offset_value(
        df, "key", "position", -1, F.col("value").alias("previous")
    )
    assert values(with_previous, "value", "previous") == [
        (10, None),
        (20, 10),
        (30, None),
    ]
