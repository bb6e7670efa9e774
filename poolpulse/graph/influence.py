"""User PageRank, propagated through shared pools."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.graph.adjacency import Adjacency, build_adjacency_lists
from poolpulse.operators.network import count_pools_per_user
from poolpulse.scratch import ScratchTable

# Maximum residual, with an allowance for floating-point error in very large values.
_MAX_ERROR_EXPR = "max(abs(influence - previous) - 1e-12 * influence)"


def influence(
    members: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Solve influence = 1 - damping + damping * received, to a relative error of `tolerance`.

    Users divide their influence among their pools, and pools among their members. The transition
    matrix has real eigenvalues in [0, 1], so Chebyshev semi-iteration applies and needs about a
    quarter as many passes as power iteration. The matrix is also non-negative, so once no residual
    exceeds (1 - damping) * tolerance, no value has a relative error above `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Damping must be at least 0 and below 1, and the tolerance positive."
        )
    adjacencies = build_adjacency_lists(members)
    table = ScratchTable(count_pools_per_user(members))
    users = table.rows.select("*", *aliased_columns(value="1D", previous="1D"))

    weights = _chebyshev_weights(damping / (2 - damping))
    while True:
        extrapolated = f"value + {2 / (2 - damping)}D * (influence - value)"
        updated_users = _propagate_influence(*adjacencies, users, damping).select(
            "user_id",
            "n_pools",
            "influence",
            *aliased_columns(
                value=f"previous + {next(weights)}D * ({extrapolated} - previous)",
                previous="value",
            ),
        )
        previous_table = table
        table = ScratchTable(updated_users, error=_MAX_ERROR_EXPR)
        previous_table.discard()
        users = table.rows
        if (table.measures["error"] or 0) <= (1 - damping) * tolerance:
            return users.select("user_id", "n_pools", "influence")


def _propagate_influence(
    by_user: Adjacency, by_pool: Adjacency, users: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration on `value` and add the result as the `influence` column."""
    contributions = users.select("user_id", *aliased_columns(share="value / n_pools"))
    pools = (
        by_user.send(contributions)
        .groupBy("pool_id")
        .agg(*aliased_columns(share="avg(share)"))
    )
    ranks = (
        by_pool.send(pools)
        .groupBy("user_id")
        .agg(*aliased_columns(influence=f"1 + {damping}D * (sum(share) - 1)"))
    )
    return ranks.join(users.drop("influence"), "user_id")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
