"""Connected components by randomised contraction.

Every pool merges into a neighbour chosen by hash, which shrinks any graph by a constant fraction
per iteration. The iteration count is therefore logarithmic in graph size, regardless of diameter.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable, materialize


def connected_components(members: DataFrame) -> DataFrame:
    """Return each user's component id (its smallest user id), user count and pool count."""
    anchor_pools = ScratchTable(
        members.groupBy("user_id").agg(*aliased_columns(node="min(pool_id)"))
    ).rows
    edges = skew_join(members, anchor_pools, "user_id").selectExpr(
        "node AS a", "pool_id AS b"
    )
    pools = members.selectExpr("pool_id AS node").distinct()
    nodes = anchor_pools.unionByName(pools, allowMissingColumns=True)
    nodes = materialize(_replace_with_parent(nodes, "node", _find_roots(edges)))
    component_stats = nodes.groupBy("node").agg(
        *aliased_columns(
            component_id="min(user_id)",
            n_users="count(user_id)",
            n_pools="count_if(user_id IS NULL)",
        )
    )
    return skew_join(nodes.where("user_id IS NOT NULL"), component_stats, "node").drop(
        "node"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Map each `node` with an edge `(a, b)` to another node to its component's minimum, `least`."""
    roots = ScratchTable(_find_roots(edges)).rows
    min_nodes = roots.groupBy("parent").agg(*aliased_columns(least="min(child)"))
    return skew_join(roots, min_nodes, "parent").selectExpr("child AS node", "least")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map every non-isolated node (`child`) to the root of its component (`parent`)."""
    parent_maps = []
    edge_table = _deduplicate_edges(edges)
    while edge_table.measures["n"]:
        parent_map = _choose_parents(edge_table.rows, seed=len(parent_maps))
        parent_maps.append(parent_map)
        previous_table = edge_table
        edge_table = _deduplicate_edges(
            _replace_with_parent(
                _replace_with_parent(edge_table.rows, "a", parent_map), "b", parent_map
            )
        )
        previous_table.discard()

    roots = (
        parent_maps.pop() if parent_maps else edge_table.rows.toDF("child", "parent")
    )
    for parent_map in reversed(parent_maps):
        roots = _replace_with_parent(parent_map, "parent", roots)
    return roots


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the nearby node that each non-isolated node is contracted into.

    Each node points to its neighbour with the smallest hash. Following these pointers quickly ends
    in a 2-cycle, so many nodes share the minimum of their third and fourth hops. If the cycle has
    not been reached by then, the result is still a node in the same component.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (child, neighbour)")
    min_hash_neighbour = aliased_columns(
        parent=f"min_by(neighbour, xxhash64({seed}, neighbour))"
    )
    pointer_table = ScratchTable(
        directed_edges.groupBy("child").agg(*min_hash_neighbour)
    )
    pointers = pointer_table.rows
    third_hop = _replace_with_parent(
        _replace_with_parent(pointers, "parent", pointers), "parent", pointers
    )
    fourth_hop = _replace_with_parent(
        third_hop.withColumn("further", F.col("parent")), "further", pointers
    )
    parents = ScratchTable(
        fourth_hop.select("child", *aliased_columns(parent="least(parent, further)"))
    )
    pointer_table.discard()
    return parents.rows


def _deduplicate_edges(edges: DataFrame) -> ScratchTable:
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ScratchTable(canonical_edges.distinct(), n="count(*)")


def _replace_with_parent(
    df: DataFrame, column: str, parent_map: DataFrame
) -> DataFrame:
    """Replace each value of `column` with its parent in `parent_map`, if it has one."""
    joined = skew_join(
        df,
        parent_map.select(*aliased_columns(**{column: "child"}, to="parent")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("to", column)).drop("to")
