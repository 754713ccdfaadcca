"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path converges
in a number of iterations logarithmic in its length, the edge count never increases, and no task
has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.operators.joins import join_skewed_to_summary
from staylytics.sources.scratch import materialize


def connected_components(edges: DataFrame, group_col: str) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Root nodes have no output row.

    `edges` contains `group_col`, `node` and `parent`, with `parent < node`. Each group is an independent graph.
    """
    # Materialize to truncate the lineage and reset the size estimate, which each join would otherwise multiply.
    edges = materialize(edges.select(group_col, "node", "parent").distinct())
    while not _is_star_forest(edges, group_col):
        edges = materialize(_small_star(_large_star(edges, group_col), group_col))
    return edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame, group_col: str) -> DataFrame:
    return edges.groupBy(group_col, "node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, group_col: str) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = _get_min_parents(edges, group_col).withColumnRenamed("node", "parent")
    joined = join_skewed_to_summary(edges, min_parents, [group_col, "parent"], "left")
    return joined.selectExpr(group_col, "node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, group_col: str) -> DataFrame:
    """Link each node, and each of its other parents, to the node's minimum parent."""
    joined = join_skewed_to_summary(
        edges, _get_min_parents(edges, group_col), [group_col, "node"]
    )
    return joined.selectExpr(
        group_col, "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame, group_col: str) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        group_col, "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    node_status = endpoints.groupBy(group_col, "member").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
