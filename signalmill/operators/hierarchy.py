"""Traversal of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize


def resolve_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Return ``ancestor_ids``, ``ancestor_names`` and ``in_cycle`` for each (node_id, node_name, parent_id) row.

    Ancestors are ordered from the root down. A node without a known parent is a root. A node that is in
    or below a cycle lists each reachable node ID once, in unspecified order. Each iteration doubles the
    distance traversed (pointer jumping), so the number of iterations is logarithmic in the depth.
    """
    parents_df = nodes_df.select(
        F.col("node_id").alias("parent_id"),
        F.col("node_id").alias("reached"),
        F.array("node_id").alias("ids"),
        F.array("node_name").alias("names"),
    )
    paths_df = (
        nodes_df.select("node_id", "parent_id")
        .join(parents_df, "parent_id", "left")
        .drop("parent_id")
    )
    paths_df = materialize(
        paths_df.withColumns(
            {column: F.coalesce(column, F.array()) for column in ("ids", "names")}
        )
    )
    num_hops = 1
    # A path is complete once it passes a root, or has fewer distinct nodes than hops (a cycle).
    while not paths_df.filter(
        F.isnotnull("reached") & (F.size("ids") == num_hops)
    ).isEmpty():
        ancestor_paths_df = paths_df.toDF(
            "reached", "further", "further_ids", "further_names"
        )
        extended_paths_df = paths_df.join(ancestor_paths_df, "reached", "left").select(
            "node_id",
            F.col("further").alias("reached"),
            F.coalesce(F.array_union("further_ids", "ids"), "ids").alias("ids"),
            F.coalesce(F.concat("further_names", "names"), "names").alias("names"),
        )
        paths_df = materialize(extended_paths_df)
        num_hops = num_hops * 2
    return paths_df.select(
        "node_id",
        F.col("ids").alias("ancestor_ids"),
        F.col("names").alias("ancestor_names"),
        F.isnotnull("reached").alias("in_cycle"),
    )
