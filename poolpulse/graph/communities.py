"""Community detection by label propagation through pools.

Each user starts in their own community (`circle`). In each iteration, a pool votes for its most
common community, weighted by that community's share of the pool (`backing`), and each user moves to
the community with the highest total weight. A large pool of unrelated users has no dominant
community, so its vote is too weak to merge the whole graph, even though no pool is excluded.

Convergence is guaranteed. Define the score of a pool whose largest community has m members as the
sum of the vote weights for 1, 2, ..., m members. The weight increases with m, so an iteration
raises the total score by at least the gain of the users who move, even with synchronous updates.
Each gain is a positive integer, and the score is bounded by that of unanimous pools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.graph.adjacency import Adjacency, build_adjacency_lists
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable

# Vote weights are integer parts per billion, so that sums do not depend on row order.
_VOTE_SCALE = 1_000_000_000
MIN_GAIN = 0.04


def detect_communities(members: DataFrame, inertia: float = MIN_GAIN) -> DataFrame:
    """Run label propagation to convergence and return one row per user with a `circle` label."""
    members = ScratchTable(members).rows
    adjacencies = build_adjacency_lists(members)
    table = ScratchTable(members.selectExpr("user_id", "user_id AS circle").distinct())
    while True:
        updated_labels = _move(
            *adjacencies, table.rows.select("user_id", "circle"), inertia
        )
        previous_table = table
        table = ScratchTable(updated_labels, n_moved="count_if(circle != before)")
        previous_table.discard()
        if not table.measures["n_moved"]:
            return table.rows.select("user_id", "circle")


def propagate_labels(
    members: DataFrame, labels: DataFrame, inertia: float = MIN_GAIN
) -> DataFrame:
    """Run one iteration and return each user's new (`circle`) and previous (`before`) label.

    A label change requires a positive gain of at least `inertia`, where 1 is the vote weight of a
    unanimous pool.
    """
    return _move(*build_adjacency_lists(members), labels, inertia)


def _move(
    by_user: Adjacency, by_pool: Adjacency, labels: DataFrame, inertia: float
) -> DataFrame:
    pool_votes = by_pool.gather(
        by_user.send(labels).drop("user_id"), _aggregate_pool_votes
    )
    inertia_weight = max(1, int(inertia * _VOTE_SCALE))
    self_votes = labels.select(
        "*", *aliased_columns(backing=f"{inertia_weight}L", before="circle")
    )
    votes = (
        by_pool.send(pool_votes)
        .drop("pool_id")
        .unionByName(self_votes, allowMissingColumns=True)
    )
    return by_user.gather(votes, _select_user_communities)


def _aggregate_pool_votes(votes: DataFrame) -> DataFrame:
    return (
        votes.groupBy("pool_id", "circle")
        .count()
        .groupBy("pool_id")
        .agg(
            *aliased_columns(
                circle=_top_community_expr("count"),
                backing=f"BIGINT({_VOTE_SCALE} * (max(count) / sum(count)))",
                is_shared="sum(count) > 1",
            )
        )
        .where("is_shared")
        .drop("is_shared")
    )


def _select_user_communities(offers: DataFrame) -> DataFrame:
    return (
        offers.groupBy("user_id", "circle")
        .agg(*aliased_columns(backing="sum(backing)", before="max(before)"))
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                circle=_top_community_expr("backing"), before="max(before)"
            )
        )
    )


def _top_community_expr(weight_col: str) -> str:
    return f"max_by(circle, struct({weight_col}, xxhash64(circle)))"


def community_engagement(labels: DataFrame, churn_labels: DataFrame) -> DataFrame:
    """Return each user's community id (its smallest user id), size and engagement metrics."""
    community_stats = (
        labels.join(churn_labels.select("user_id", "churn"), "user_id", "left")
        .groupBy("circle")
        .agg(
            *aliased_columns(
                community_id="min(user_id)",
                n_members="count(*)",
                n_judged="count(churn)",
                n_engaged="count_if(churn = 1)",
                engaged_rate="avg(churn)",
            )
        )
    )
    return skew_join(labels, community_stats, "circle").drop("circle")
