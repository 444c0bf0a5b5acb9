"""Connected components of an edge list, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from lotbook.llm.staging import Staged, stage_table


def connected_components(edge_list: DataFrame) -> Staged:
    """Map each ``node`` in a two-column edge list to its component's smallest id, ``root``.

    Roots and isolated nodes are omitted. Duplicate edges, reversed edges and self-loops are valid.

    Edges point to the smaller node id. In each iteration, a node redirects its smallest edge to its
    grandparent, which halves all path lengths, and reassigns its other edges to its parent. The
    edge count never grows, and no task collects a whole component or a node's adjacency list.
    """
    edges = _orient_edges(edge_list.withColumn("moved", lit(True)))
    while edges.total:
        min_neighbors = edges.rows.groupBy("node").agg(F.min("root").alias("parent"))
        parents = Staged(min_neighbors, edges.count)
        grandparents = Staged(min_neighbors.toDF("root", "grandparent"), edges.count)
        with_ancestors = grandparents.attach_to(
            parents.attach_to(edges.rows, ["node"]), ["root"], "left"
        )
        edges = _orient_edges(
            with_ancestors.selectExpr(
                "IF(root = parent, node, parent)",
                "coalesce(grandparent, root)",
                "root != parent OR grandparent IS NOT NULL",
            )
        )
    return Staged(edges.rows.drop("moved"), edges.count)


def _orient_edges(edge_list: DataFrame) -> Staged:
    """Deduplicate edges and orient them from the larger ``node`` to the smaller candidate ``root``.

    The third column of ``edge_list`` flags changed edges; the result's ``total`` counts them.
    """
    pairs = edge_list.toDF("a", "b", "moved").where("a != b")
    edges = pairs.groupBy(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    return stage_table(
        edges.agg(bool_or("moved").alias("moved")), "links", "int(moved)"
    )
