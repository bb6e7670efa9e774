"""Bipartite k-core of the membership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import MEMBERSHIP_KEYS
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable, union_tables

_NODE_KEYS = ["is_pool", "id"]


def bipartite_core(
    members: DataFrame, min_pools: int = 3, min_members: int = 3
) -> DataFrame:
    """Return the largest set of memberships in which every user and pool meets its minimum degree.

    Nodes below their minimum degree are removed iteratively. Memberships are materialized and
    counted once; each iteration writes only the updated degrees of the removed nodes' neighbours.
    The output columns `core_pools` and `core_members` are degrees within the core.
    """
    edges = ScratchTable(members.select(*MEMBERSHIP_KEYS)).rows
    directed_edges = edges.selectExpr(
        "stack(2, false, user_id, pool_id, true, pool_id, user_id) AS (is_pool, id, neighbour)"
    )
    below_min_degree = f"degree < IF(is_pool, {min_members}, {min_pools})"

    def get_remaining_nodes(degrees: DataFrame) -> DataFrame:
        current_degrees = degrees.groupBy(*degrees.drop("degree").columns).agg(
            *aliased_columns(degree="min(degree)")
        )
        return current_degrees.where(f"NOT {below_min_degree}")

    degree_updates = directed_edges.groupBy(*_NODE_KEYS).agg(
        *aliased_columns(degree="count(*)")
    )
    degree_tables = []
    while True:
        degree_tables.append(
            ScratchTable(degree_updates, n_peeled=f"count_if({below_min_degree})")
        )
        if not degree_tables[-1].measures["n_peeled"]:
            break
        decrements = (
            skew_join(
                directed_edges,
                degree_tables[-1].rows.where(below_min_degree),
                _NODE_KEYS,
                "semi",
            )
            .groupBy(*aliased_columns(is_pool="NOT is_pool", id="neighbour"))
            .agg(*aliased_columns(lost="count(*)"))
        )
        affected_nodes = get_remaining_nodes(
            union_tables(degree_tables).join(decrements, _NODE_KEYS)
        )
        degree_updates = affected_nodes.select(
            *_NODE_KEYS, *aliased_columns(degree="degree - lost")
        )

    core_nodes = get_remaining_nodes(union_tables(degree_tables))
    users = core_nodes.where("NOT is_pool").selectExpr(
        "id AS user_id", "degree AS core_pools"
    )
    pools = core_nodes.where("is_pool").selectExpr(
        "id AS pool_id", "degree AS core_members"
    )
    return skew_join(skew_join(edges, users, "user_id"), pools, "pool_id")
