"""Stage intermediate tables in shared storage so that a job can recover from executor loss."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.sources.scratch import materialize

_WRITE_CONF = {
    # Shuffle files containing text are as large as the corpus, and Spark would otherwise keep them until the next GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which makes wide expressions ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_NARROW_ROWS_PER_TASK = 500_000


def stage(df: DataFrame, extra_conf: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files.

    `extra_conf` holds additional session settings that apply only during the write.
    """
    conf = df.sparkSession.conf
    overrides = {**_WRITE_CONF, **(extra_conf or {})}
    original_conf = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def resize_partitions(
    df: DataFrame, rows_per_task: int = _NARROW_ROWS_PER_TASK
) -> DataFrame:
    """Coalesce a staged table based on its row count, as it may need far fewer partitions than the corpus."""
    return df.coalesce(df.count() // rows_per_task + 1)


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each column in `values`, within each `group_by` group.

    Groups are range-partitioned and only per-partition subtotals are combined in a single task, so a group
    can be of any size. `order_by` must have no ties. Null keys form their own group.
    """
    # Staging fixes the sampled range boundaries, so both reads below see the same partitioning.
    partitioned = stage(
        df.withColumns(values)
        .repartitionByRange(*group_by, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_group": F.struct(*group_by) if group_by else F.lit(0),
            }
        )
    )
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    subtotal_window = Window.partitionBy("_group").orderBy("_slice")
    offsets = F.struct(
        *(
            (F.sum(name).over(subtotal_window) - F.col(name)).alias(name)
            for name in values
        )
    )
    row_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: F.col("_carried")[name] + F.sum(name).over(row_window) - F.col(name)
        for name in values
    }
    joined = partitioned.join(
        subtotals.select("_group", "_slice", offsets.alias("_carried")),
        ["_group", "_slice"],
    )
    return joined.withColumns(prefix_sums).drop("_group", "_slice", "_carried")
