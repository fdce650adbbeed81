"""Connected components by iterative graph contraction.

Each task merges the nodes connected within its partition. A node that appears in several partitions
links their local components, and those links are the edges of the next, much smaller graph. Roots are
chosen by a random priority, reseeded each iteration, so even a long path shrinks by a constant factor
(Bögeholz, Brand and Todor 2020) and the number of iterations is logarithmic. Once few edges remain,
they are coalesced into one partition, which avoids a long tail of iterations over very little data.

The result does not depend on edge partitioning, so a high-degree node's edges can span partitions.
"""

from pyspark.sql import DataFrame

from reelshelf.functions.formulas import aliased_columns
from reelshelf.operators import kernels
from reelshelf.sources.workspace import PersistFn

FEW_TIES = 200_000


def connected_groups(edges_df: DataFrame, persist: PersistFn) -> DataFrame:
    """Return ``node, root`` for each endpoint in ``edges_df`` (``a, b``). Nodes share a root if and only if connected."""
    node_type = edges_df.schema["a"].dataType.simpleString()
    root_mappings, n_cross_edges = [], None
    while n_cross_edges != 0:
        priority_cols = aliased_columns(
            lot_a=f"xxhash64(a, {len(root_mappings)})",
            lot_b=f"xxhash64(b, {len(root_mappings)})",
        )
        partitioned_df = (
            edges_df.coalesce(1)
            if root_mappings and n_cross_edges <= FEW_TIES
            else edges_df.hint("rebalance", "a")
        )
        local_roots_df = partitioned_df.select("*", *priority_cols).mapInArrow(
            kernels.merge_connected, f"node {node_type}, root {node_type}"
        )
        # A node has at most one root per partition, which bounds the size of these sets.
        node_roots_df = persist(
            local_roots_df.groupBy("node").agg(
                *aliased_columns(roots="sort_array(collect_set(root))")
            )
        )
        root_mappings.append(node_roots_df.selectExpr("node", "roots[0] AS root"))
        cross_edges_df = node_roots_df.selectExpr(
            "roots[0] AS one", "explode(slice(roots, 2, size(roots))) AS other"
        )
        edges_df = cross_edges_df.selectExpr(
            "stack(2, one, other, other, one) AS (a, b)"
        )
        n_cross_edges = cross_edges_df.count()

    roots_df = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        joined_df = mapping_df.join(roots_df.toDF("root", "later_root"), "root", "left")
        roots_df = persist(
            joined_df.selectExpr("node", "coalesce(later_root, root) AS root")
        )
    return roots_df
