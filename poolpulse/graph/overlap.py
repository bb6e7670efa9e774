"""Exact set-overlap join that uses prefix filtering to find pools with members in common.

A self-join on user would be quadratic in the maximum number of pools per user. Instead, each pool
excludes its `min_common - 1` highest-degree members from its prefix. Two pools that share
`min_common` members still match on the lowest-degree one, so the highest-degree users generate no
candidate pairs and are only looked up to verify candidates. See Chaudhuri, Ganti and Kaushik,
"A primitive operator for similarity joins in data cleaning" (2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import MEMBERSHIP_KEYS
from poolpulse.operators.network import count_pools_per_user, with_pool_size
from poolpulse.operators.skew import first_n_per_group, skew_join
from poolpulse.scratch import materialize

_PAIR_KEYS = ("pool_a", "pool_b")


def overlapping_pools(
    members: DataFrame, min_common: int = 3, lane_size: int = 256
) -> DataFrame:
    """Return all pool pairs with at least `min_common` shared members, and their Jaccard index."""
    if min_common < 2:
        raise ValueError("An overlap needs at least two common members.")
    members_with_size = materialize(
        with_pool_size(members).where(f"pool_size >= {min_common}")
    )
    eligible = materialize(
        skew_join(
            members_with_size,
            count_pools_per_user(members_with_size).where("n_pools > 1"),
            "user_id",
        )
    )
    degree_order = [F.desc("n_pools"), F.desc("user_id")]
    pools = materialize(
        first_n_per_group(eligible, ["pool_id"], degree_order, min_common - 1)
        .groupBy("pool_id")
        .agg(
            *aliased_columns(
                size="max(pool_size)",
                aside="collect_list(user_id)",
                cut="min(struct(n_pools, user_id))",
            )
        )
    )
    prefix_members = skew_join(eligible, pools, "pool_id").where(
        "NOT array_contains(aside, user_id)"
    )
    pairs = _count_candidate_pairs(
        materialize(prefix_members.select(*MEMBERSHIP_KEYS, "n_pools")), lane_size
    )
    for side in "ab":
        column_names = [
            f"{column}_{side}" for column in ("pool", "size", "aside", "cut")
        ]
        pairs = skew_join(pairs, pools.toDF(*column_names), f"pool_{side}")

    # Shared members below the lower cutoff are already counted. Any others are among the members
    # excluded from that pool's prefix, so look those up in the other pool.
    probes = pairs.select(
        *_PAIR_KEYS,
        "size_a",
        "size_b",
        "n_counted",
        *aliased_columns(
            user_id="explode(IF(cut_a <= cut_b, aside_a, aside_b))",
            pool_id="IF(cut_a <= cut_b, pool_b, pool_a)",
        ),
    )
    return (
        skew_join(
            probes,
            eligible.select(*MEMBERSHIP_KEYS, "n_pools"),
            MEMBERSHIP_KEYS,
            "left",
        )
        .groupBy(*_PAIR_KEYS, "size_a", "size_b")
        .agg(*aliased_columns(n_common="max(n_counted) + count(n_pools)"))
        .where(f"n_common >= {min_common}")
        .select(*_PAIR_KEYS, "n_common", "size_a", "size_b")
        .select(
            "*", *aliased_columns(jaccard="n_common / (size_a + size_b - n_common)")
        )
    )


def _count_candidate_pairs(prefix_members: DataFrame, lane_size: int) -> DataFrame:
    """Count shared prefix members per pool pair, salting the self-join for high-degree users."""
    n_salts = f"(n_pools DIV {lane_size} + 1)"
    salted_cols = aliased_columns(
        pool_a="pool_id", lane=f"pmod(xxhash64(pool_id), {n_salts})"
    )
    replicated_cols = aliased_columns(
        pool_b="pool_id", lane=f"explode(sequence(0, {n_salts} - 1))"
    )
    # Set the partition count explicitly, since AQE would coalesce partitions by input size alone.
    n_partitions = int(
        prefix_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        prefix_members.select("user_id", *columns).repartition(
            n_partitions, "user_id", "lane"
        )
        for columns in (salted_cols, replicated_cols)
    )
    return (
        left.join(right.hint("merge"), ["user_id", "lane"])
        .where("pool_a < pool_b")
        .groupBy(*_PAIR_KEYS)
        .agg(*aliased_columns(n_counted="count(*)"))
    )
