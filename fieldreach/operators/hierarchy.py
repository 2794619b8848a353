"""Traversal of parent-child hierarchies that may contain dangling references or cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreach.storage.scratch import checkpoint

# Termination reasons: the node has no parent, its parent does not exist, or its parent was already visited.
ROOT = "root"
DANGLING = "dangling"
CYCLE = "cycle"


def walk_to_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ancestor ``path``, starting with the node itself, and the termination reason ``end``.

    Nodes must be unique and non-null. Uses pointer jumping: each iteration extends an unfinished path with the path
    of its next node, doubling its length, so a hierarchy of depth d takes about log2(d) joins. A row holds one path,
    never a node's descendants, and adaptive execution splits the skewed join when many paths reach the same node.
    """
    paths = checkpoint(
        nodes.select(
            node_col,
            F.array(node_col).alias("path"),
            F.col(parent_col).alias("next"),
            F.when(F.col(parent_col).isNull(), ROOT).alias("end"),
        )
    )
    is_unfinished = F.col("end").isNull()
    while not paths.filter(is_unfinished).isEmpty():
        next_paths = paths.select(
            F.col(node_col).alias("next"),
            F.struct("path", "next", "end").alias("onward"),
        )
        extended_paths = (
            paths.filter(is_unfinished)
            .join(next_paths, "next", "left")
            .select(
                node_col,
                F.coalesce(F.array_union("path", "onward.path"), "path").alias("path"),
                F.col("onward.next").alias("next"),
                F.when(F.col("onward").isNull(), DANGLING)
                .when(F.arrays_overlap("path", "onward.path"), CYCLE)
                .otherwise(F.col("onward.end"))
                .alias("end"),
            )
        )
        paths = checkpoint(
            paths.filter(~is_unfinished).unionByName(extended_paths).hint("rebalance")
        )
    return paths.drop("next")
