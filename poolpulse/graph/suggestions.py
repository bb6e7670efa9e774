"""Recommend the uninvited users with the highest affinity to a pool's members.

The similarity of two users is the sum of 1 / size over their shared pools. A user's affinity to a
target pool is their total similarity to its members, which is a sum over paths of the form

    target - member - source pool - user

Enumerating these paths is quadratic for large pools and for high-degree members (*hubs*), so only
paths that avoid both are enumerated. The rest are aggregated once per equivalence class, and the
result is still exact:

* Users in the same set of large pools form a `class` and get the same weight from those pools.
* Targets with the same set of `hubs` give a user the same weight through those hubs.

Each target takes only the top candidates from these aggregates: `k` plus its invited user count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import MEMBERSHIP_KEYS
from poolpulse.operators.network import count_pools_per_user, with_pool_size
from poolpulse.operators.ordered import with_running_totals
from poolpulse.operators.skew import first_n_per_group, skew_join
from poolpulse.scratch import ScratchTable
from poolpulse.session import run_concurrently

# Sum weights as decimals so that ranks do not depend on summation order.
_WEIGHT_TYPE = "DECIMAL(28, 24)"
# Enumeration is quadratic in pool size, so larger pools are aggregated by class at any data scale.
LISTED_MEMBERS = 1_000
# Targets with more enumerated paths than this are salted by user; `lane` holds the salt.
LANE_PATHS = 200_000
# Approximate maximum number of paths that a task can aggregate and sort without spilling.
_PATHS_PER_TASK = 1_000_000


def suggestions(
    members: DataFrame,
    targets: DataFrame,
    invited: DataFrame,
    k: int = 5,
    most_listed: int | None = None,
) -> DataFrame:
    """Return the top `k` users by positive `affinity` per `pool_id` in `targets`, ranked from 1.

    `invited` holds the user-pool pairs to exclude and must include all `members`. Pools and users
    with more than `most_listed` memberships are treated as large pools and hubs. The threshold
    defaults to the square root of the membership count, capped at `LISTED_MEMBERS` for pools. It
    affects only performance and tie-breaking.
    """
    memberships = ScratchTable(
        skew_join(with_pool_size(members), count_pools_per_user(members), "user_id"),
        n="count(*)",
        most_pools="coalesce(max(n_pools), 0)",
    )
    threshold = most_listed or math.isqrt(memberships.measures["n"])
    is_large = f"pool_size > {most_listed or min(threshold, LISTED_MEMBERS)}"
    is_hub = f"n_pools > {threshold}"
    sources = memberships.rows.withColumnRenamed("pool_id", "source")
    small_pool_members = sources.where(f"NOT {is_large}")
    target_members = skew_join(memberships.rows, targets, "pool_id", "semi")
    overlaps = (
        skew_join(
            target_members.select(*MEMBERSHIP_KEYS),
            sources.where(f"{is_large} OR NOT {is_hub}"),
            "user_id",
        )
        .where("source != pool_id")
        .groupBy("pool_id", "source", "pool_size")
        .agg(*aliased_columns(weight=f"CAST(count(*) / pool_size AS {_WEIGHT_TYPE})"))
    )
    invited = invited.select(*MEMBERSHIP_KEYS).dropna().distinct()
    overlaps, user_classes, invited = run_concurrently(
        members.sparkSession,
        lambda df: ScratchTable(df).rows,
        [overlaps, _assign_user_classes(sources.where(is_large)), invited],
    )
    limits = invited.groupBy("pool_id").agg(
        *aliased_columns(n_needed=f"count(*) + {k}")
    )

    class_weights = _large_pool_weights(overlaps.where(is_large), user_classes)
    top_candidates = _top_candidates_by_class(class_weights, user_classes, limits)
    if has_hubs := memberships.measures["most_pools"] > threshold:
        hubs = (
            target_members.where(is_hub)
            .groupBy("pool_id")
            .agg(_collect_sorted("user_id").alias("hubs"))
        )
        hub_weights = _hub_weights(
            hubs, small_pool_members.where(is_hub), small_pool_members
        )
        top_candidates = top_candidates.union(
            _top_candidates_by_hubs(hub_weights, user_classes, hubs, limits)
        )

    def with_class(users: DataFrame) -> DataFrame:
        return skew_join(
            users, user_classes.select("user_id", "class"), "user_id", "left"
        )

    small_overlaps = overlaps.where(f"NOT {is_large}")
    enumerated = skew_join(
        small_overlaps,
        with_class(small_pool_members.select("source", "user_id")),
        "source",
    )
    excluded = invited.withColumn("is_invited", F.lit(True))
    extra_users = with_class(
        top_candidates.unionByName(excluded, allowMissingColumns=True)
    )
    paths = enumerated.select(*MEMBERSHIP_KEYS, "class", "weight")
    candidates = _aggregate_affinity(
        paths.unionByName(extra_users, allowMissingColumns=True),
        class_weights,
        small_overlaps,
    )
    if has_hubs:
        candidates = skew_join(candidates, hubs, "pool_id", "left")
        candidates = _add_affinity_weights(candidates, hub_weights, "hubs", "user_id")
    top_k = first_n_per_group(
        candidates, ["pool_id"], [F.desc("affinity"), "user_id"], k
    )
    return top_k.selectExpr(
        "pool_id", "place AS suggestion_rank", "user_id", "affinity"
    )


def _aggregate_affinity(
    paths: DataFrame, class_weights: DataFrame, small_overlaps: DataFrame
) -> DataFrame:
    """Sum path and class weights into an `affinity` for each target's uninvited users.

    `paths` is by far the largest table, so it is shuffled only once, by target and salt (`lane`).
    Class weights are replicated to every salt value as rows with a null user, to avoid a later join.
    """
    salt_counts = small_overlaps.groupBy("pool_id").agg(
        *aliased_columns(n_lanes=f"ceil(sum(pool_size) / {LANE_PATHS})")
    )
    salt_counts = F.broadcast(ScratchTable(salt_counts.where("n_lanes > 1")).rows)
    (n_paths,) = small_overlaps.selectExpr("zeroifnull(sum(pool_size))").first()
    min_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_args = (
        [n_paths // _PATHS_PER_TASK]
        if n_paths > min_partitions * _PATHS_PER_TASK
        else []
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return skew_join(df, salt_counts, "pool_id", "left").select(
            *df.columns, *aliased_columns(lane=salt_expr)
        )

    weights = class_weights.select("pool_id", "class", "weight")
    weights = with_salt(weights, "explode(sequence(0L, coalesce(n_lanes, 1) - 1))")
    class_weight_expr = (
        "max(IF(user_id IS NULL, own, 0D)) OVER (PARTITION BY pool_id, lane, class)"
    )
    return (
        with_salt(paths, "pmod(xxhash64(user_id), coalesce(n_lanes, 1))")
        .unionByName(weights, allowMissingColumns=True)
        .repartition(*partition_args, "pool_id", "lane")
        .groupBy("pool_id", "lane", "class", "user_id")
        .agg(
            *aliased_columns(
                own="DOUBLE(zeroifnull(sum(weight)))", is_invited="any(is_invited)"
            )
        )
        .where("is_invited IS NULL")
        .select(
            *MEMBERSHIP_KEYS, *aliased_columns(affinity=f"own + {class_weight_expr}")
        )
        .where("user_id IS NOT NULL")
    )


def _collect_sorted(column: str) -> Column:
    return F.sort_array(F.collect_list(column))


def _add_affinity_weights(
    candidates: DataFrame, weights: DataFrame, *keys: str
) -> DataFrame:
    total = F.expr("affinity + zeroifnull(DOUBLE(weight))")
    return (
        skew_join(candidates, weights, keys, "left")
        .withColumn("affinity", total)
        .drop("weight")
    )


def _assign_user_classes(large_pool_members: DataFrame) -> DataFrame:
    """Assign each user a `class` (their sorted large pools) and a row number (`place`) within it."""
    users = large_pool_members.groupBy("user_id").agg(
        _collect_sorted("source").alias("class")
    )
    return with_running_totals(users, ["class"], ["user_id"], place="1L")


def _large_pool_weights(overlaps: DataFrame, user_classes: DataFrame) -> DataFrame:
    """Compute the `weight` per target and class, with the class size in `place_total`."""
    classes = user_classes.where("place = 1").select(
        "*", *aliased_columns(source="explode(class)")
    )
    grouped = skew_join(overlaps, classes, "source").groupBy(
        "pool_id", "class", "place_total"
    )
    return ScratchTable(grouped.agg(*aliased_columns(weight="sum(weight)"))).rows


def _hub_weights(
    hubs: DataFrame, hub_memberships: DataFrame, small_pool_members: DataFrame
) -> DataFrame:
    """Compute the `weight` per set of `hubs` and user from the small pools they share."""
    hub_sets = (
        hubs.select("hubs")
        .distinct()
        .select("hubs", *aliased_columns(hub="explode(hubs)"))
    )
    neighbours = skew_join(
        hub_memberships.selectExpr("user_id AS hub", "source"),
        small_pool_members,
        "source",
    )
    grouped = skew_join(neighbours, hub_sets, "hub").groupBy("hubs", "user_id")
    return ScratchTable(
        grouped.agg(
            *aliased_columns(weight=f"sum(CAST(1 / pool_size AS {_WEIGHT_TYPE}))")
        )
    ).rows


def _top_candidates_by_class(
    weights: DataFrame, user_classes: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the first `n_needed` users from each target's highest-weighted classes."""
    preceding_classes = (
        Window.partitionBy("pool_id")
        .orderBy(F.desc("weight"), "class")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_remaining = F.col("n_needed") - F.zeroifnull(
        F.sum("place_total").over(preceding_classes)
    )
    return _fetch_top_users(
        weights.join(limits, "pool_id").withColumn("n_needed", n_remaining),
        user_classes,
        "class",
    )


def _top_candidates_by_hubs(
    weights: DataFrame, user_classes: DataFrame, hubs: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the top `n_needed` users by hub weight for each target and class."""
    users = skew_join(
        weights, user_classes.select("user_id", "class"), "user_id", "left"
    )
    ranked = with_running_totals(
        users, ["hubs", "class"], [F.desc("weight"), "user_id"], place="1L"
    )
    group_sizes = ranked.where("place = 1").select("hubs", "class", "place_total")
    return _fetch_top_users(
        skew_join(hubs.join(limits, "pool_id"), group_sizes, "hubs"),
        ranked,
        "hubs",
        "class",
    )


def _fetch_top_users(limits: DataFrame, ranked: DataFrame, *keys: str) -> DataFrame:
    """Fetch each target's top `n_needed` users per group by joining on `keys` and rank."""
    requested_ranks = limits.where("n_needed > 0").select(
        "pool_id",
        *keys,
        *aliased_columns(place="explode(sequence(1L, least(n_needed, place_total)))"),
    )
    users = ranked.select(*keys, "place", "user_id")
    return skew_join(requested_ranks, users, [*keys, "place"]).select(*MEMBERSHIP_KEYS)
