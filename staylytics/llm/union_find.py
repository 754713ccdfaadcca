"""Distributed union-find over an edge table, implemented with joins and aggregations.

Each iteration attaches every node to its smallest neighbour and then compresses paths, following Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). The table never grows, a chain of n nodes
converges in O(log n) iterations, and no task needs to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.staging import resize_partitions, stage
from staylytics.operators.joins import join_skewed_to_summary


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component. Roots themselves are omitted.

    `edges` has `node` and `partner` columns of the same orderable type. Edge direction is ignored.
    """
    pointers = edges.selectExpr(
        "greatest(node, partner) AS node", "least(node, partner) AS parent"
    )
    pointers = resize_partitions(stage(pointers.filter("node != parent")))
    while not _is_flat(pointers):
        pointers = resize_partitions(stage(_union_parents(_compress_paths(pointers))))
    return pointers.withColumnRenamed("parent", "root")


def _find_min_parents(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("parent").alias("lowest"))


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Repoint each node to its grandparent, if any. The join is skewed, as a root may have any number of children."""
    grandparents = _find_min_parents(pointers).withColumnRenamed("node", "parent")
    joined = join_skewed_to_summary(pointers, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _union_parents(pointers: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    joined = join_skewed_to_summary(pointers, _find_min_parents(pointers), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_flat(pointers: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = pointers.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    node_status = endpoints.groupBy("member").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").count() == 0
