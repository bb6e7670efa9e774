"""Multi-source breadth-first search over users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import MEMBERSHIP_KEYS
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable, union_tables


def hops_to_nearest(members: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each user's nearest `user_id` in `targets` and its distance in shared-pool hops.

    Ties go to the smallest id, and both values are null if no target is reachable. Memberships are
    materialized once, and each iteration writes only newly visited users. Any visited neighbour of
    the frontier is in the current or previous frontier, so earlier frontiers are never checked.
    """
    edges = ScratchTable(members.select(*MEMBERSHIP_KEYS)).rows
    nearest_agg = aliased_columns(nearest_user_id="min(nearest_user_id)")
    frontier = targets.select(
        "user_id", *aliased_columns(nearest_user_id="user_id")
    ).distinct()
    frontiers = []
    while True:
        frontier = frontier.select(
            "user_id", *aliased_columns(hops=str(len(frontiers))), "nearest_user_id"
        )
        frontiers.append(ScratchTable(frontier, n="count(*)"))
        if not frontiers[-1].measures["n"]:
            return (
                edges.select("user_id")
                .distinct()
                .join(union_tables(frontiers), "user_id", "left")
            )
        pools = (
            skew_join(edges, frontiers[-1].rows, "user_id")
            .groupBy("pool_id")
            .agg(*nearest_agg)
        )
        neighbours = (
            skew_join(edges, pools, "pool_id").groupBy("user_id").agg(*nearest_agg)
        )
        frontier = neighbours.join(union_tables(frontiers[-2:]), "user_id", "anti")
