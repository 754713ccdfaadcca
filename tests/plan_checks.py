"""Check physical plans for Cartesian products, nested loop joins, row-wise Python UDFs and single-partition sorts."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

_NESTED_LOOPS_AND_ROW_UDFS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
_SINGLE_PARTITION_SORT = re.compile(r"Sort .*\n.*Exchange SinglePartition")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plans: Iterable[str]) -> None:
    for plan in plans:
        assert not _NESTED_LOOPS_AND_ROW_UDFS.search(plan), plan
        assert not _SINGLE_PARTITION_SORT.search(plan), plan
