"""Skew-tolerant row numbering and lag/lead for groups of any size.

A window function shuffles a whole group to one task, which fails when one property or booking accounts
for a third of the table. Here each group is range-partitioned and only row counts are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    output_column: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per `within` group; `size` optionally names a column for the group's row count.

    `order_by` must have no ties. Null keys form their own group.
    """
    sort_key = [*within, *order_by]
    # Checkpoint so that both consumers below see the same sampled range bounds and generated ids.
    partitioned = checkpoint(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        .withColumn("_group", F.struct(*within) if within else F.lit(0))
    )
    partition_stats = partitioned.groupBy("_group", "_slice").agg(
        F.min("_serial").alias("first"), F.count("*").alias("rows")
    )
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("rows").over(group_window.orderBy("_slice")) - F.col("rows")
    offsets = partition_stats.select(
        "_group",
        "_slice",
        (rows_before - F.col("first") + 1).alias("_shift"),
        *([F.sum("rows").over(group_window).alias(size)] if size else []),
    )
    numbered = partitioned.join(offsets, ["_group", "_slice"]).withColumn(
        output_column, F.expr("_serial + _shift")
    )
    return numbered.drop("_group", "_slice", "_serial", "_shift")


def with_offset_value(
    numbered: DataFrame, key: str, position_column: str, offset: int, value: Column
) -> DataFrame:
    """Add `value` from the row `offset` positions ahead: equivalent to `lag` for -1 and `lead` for 1.

    The join key includes the position, so it is unique and cannot be skewed.
    """
    shifted = numbered.select(
        key, (F.col(position_column) - offset).alias(position_column), value
    )
    return numbered.join(shifted, [key, position_column], "left")


def get_top_n_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows with their `position`. Each task emits at most `limit` rows."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")
