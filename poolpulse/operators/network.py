"""Network features based on co-membership in each user's first two pools (their early pools).

Users are never joined to the members of their pools, which would be quadratic in pool size. Counts
are aggregated once per pool and once per distinct pool pair, then joined back to users.

`members` has one row per `user_id` and `pool_id`. `users` has one row per user, with `first_pool`
and a `second_pool` that is null for users with a single invitation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import prefix_columns
from poolpulse.operators.ordered import with_skew_aware_row_numbers, with_running_totals
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import materialize

MEMBERS_PER_PAGE = 1000

_POOL_PAIR_KEYS = ("small_pool", "large_pool")


def count_members_per_pool(members: DataFrame) -> DataFrame:
    """Count the members of each pool as `pool_size`."""
    return members.groupBy("pool_id").agg(*aliased_columns(pool_size="count(*)"))


def count_pools_per_user(members: DataFrame) -> DataFrame:
    """Count each user's pools as `n_pools`."""
    return members.groupBy("user_id").agg(*aliased_columns(n_pools="count(*)"))


def with_pool_size(members: DataFrame) -> DataFrame:
    """Add `pool_size` to every membership."""
    return skew_join(members, count_members_per_pool(members), "pool_id")


def with_reach(users: DataFrame, pool_stats: DataFrame) -> DataFrame:
    """Add `pool_users`: the number of other members in the first pool plus those in the second.

    `pool_stats` holds `pool_size` and any other per-pool statistics, which are added with `first_`
    and `last_` prefixes. The last pool is the second, or the first if there is no second. Also adds
    `small_pool` and `large_pool`, the two pool ids ordered by pool size.
    """
    enriched = users.select(
        "*", *aliased_columns(last_pool="coalesce(second_pool, first_pool)")
    )
    for position in ("first", "last"):
        prefixed_stats = prefix_columns(
            pool_stats, f"{position}_", pool_id=f"{position}_pool"
        )
        enriched = skew_join(enriched, prefixed_stats, f"{position}_pool")
    first_is_smaller = (
        "array(first_pool_size, first_pool) < array(last_pool_size, last_pool)"
    )
    return enriched.select(
        "*",
        *aliased_columns(
            pool_users="first_pool_size - 1 + IF(second_pool IS NULL, 0, last_pool_size - 1)",
            small_pool=f"IF({first_is_smaller}, first_pool, last_pool)",
            large_pool=f"IF({first_is_smaller}, last_pool, first_pool)",
        ),
    )


def find_shared_members(users: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per shared member of each distinct pool pair in the `with_reach` output.

    Each pair is expanded to the smaller pool's members only, then joined to the larger pool, so the
    fan-out is bounded by the smaller pool's size. Additional `members` columns are included with
    `small_` and `large_` prefixes.
    """
    small_pool_members, large_pool_members = (
        prefix_columns(members, f"{side}_", user_id="user_id", pool_id=f"{side}_pool")
        for side in ("small", "large")
    )
    pairs = users.where("small_pool != large_pool").select(*_POOL_PAIR_KEYS).distinct()
    return skew_join(
        skew_join(pairs, small_pool_members, "small_pool"),
        large_pool_members,
        ["large_pool", "user_id"],
    )


def with_overlap(users: DataFrame, members: DataFrame) -> DataFrame:
    """Extend `with_reach` with the count of co-members in both pools and its ratio to the reach."""
    shared_counts = (
        find_shared_members(users, members)
        .groupBy(*_POOL_PAIR_KEYS)
        .agg(*aliased_columns(n_shared="count(*)"))
    )
    overlap_expr = """CASE WHEN second_pool = first_pool THEN first_pool_size - 1
                      ELSE coalesce(n_shared - 1, 0) END"""
    return (
        skew_join(users, shared_counts, _POOL_PAIR_KEYS, "left")
        .select(*users.columns, *aliased_columns(com_pool_users=overlap_expr))
        .select(
            "*",
            *aliased_columns(overlap_ratio="try_divide(com_pool_users, pool_users)"),
        )
    )


def with_network_features(
    users: DataFrame, members: DataFrame, *columns: str
) -> DataFrame:
    """Return `columns` of `users` with `pool_users`, `com_pool_users` and `overlap_ratio`.

    The features depend only on the two early pools, so the other columns go through a single join.
    """
    pool_keys = ("first_pool", "second_pool")
    user_pools = materialize(users.select(*columns, *pool_keys))
    reach = materialize(
        with_reach(
            user_pools.select(*pool_keys).distinct(), count_members_per_pool(members)
        )
    )
    return skew_join(user_pools, with_overlap(reach, members), pool_keys).select(
        *columns, "pool_users", "com_pool_users", "overlap_ratio"
    )


def count_companions(users: DataFrame, members: DataFrame) -> DataFrame:
    """Count each user's distinct early-pool co-members, and how many are labelled and engaged.

    `users` includes `churn`, which is null for unlabelled users. Counts use inclusion-exclusion:
    the sum over both pools, minus their intersection and the user.
    """
    labelled_members = materialize(
        skew_join(members, users.select("user_id", "churn"), "user_id")
    )
    pool_counts = labelled_members.groupBy("pool_id").agg(
        *_member_count_columns("churn")
    )
    reach = materialize(with_reach(users, pool_counts))
    pair_counts = (
        find_shared_members(reach, labelled_members)
        .groupBy(*_POOL_PAIR_KEYS)
        .agg(*_member_count_columns("small_churn"))
    )

    def union_count_sql(count_col: str) -> str:
        return f"first_{count_col} + IF(first_pool = last_pool, 0, last_{count_col} - {count_col})"

    return (
        skew_join(reach, pair_counts, _POOL_PAIR_KEYS, "left")
        .select(
            "user_id",
            *aliased_columns(
                n_companions=f"{union_count_sql('pool_size')} - 1",
                n_judged=f"{union_count_sql('judged')} - INT(churn IS NOT NULL)",
                n_engaged=f"{union_count_sql('engaged')} - coalesce(churn, 0)",
            ),
        )
        .select("*", *aliased_columns(engaged_share="try_divide(n_engaged, n_judged)"))
    )


def _member_count_columns(label_col: str) -> list[Column]:
    return aliased_columns(
        pool_size="count(*)",
        judged=f"count({label_col})",
        engaged=f"count_if({label_col} = 1)",
    )


def paginate_members(
    users: DataFrame, members: DataFrame, page_size: int = MEMBERS_PER_PAGE
) -> DataFrame:
    """Return pages of ascending `member_ids` for every pool that is a user's first or second.

    `first_pool_of` and `second_pool_of` list the page's members whose first or second pool it is.
    """
    position_flags = {
        f"is_{position}": f"{position}_pool <=> pool_id"
        for position in ("first", "second")
    }
    flagged_members = materialize(
        skew_join(members, users, "user_id").select(
            "pool_id", "user_id", *aliased_columns(**position_flags)
        )
    )
    early_pools = (
        flagged_members.groupBy("pool_id")
        .agg(
            *aliased_columns(
                pool_size="count(*)", is_early="any(is_first OR is_second)"
            )
        )
        .where("is_early")
    )
    early_pool_members = skew_join(flagged_members, early_pools, "pool_id")
    # Skip row numbering for pools that fit on a single page.
    is_multi_page = f"pool_size > {page_size}"
    numbered_members = with_skew_aware_row_numbers(
        early_pool_members.where(is_multi_page), "pool_id", {"place": ["user_id"]}
    )

    def sorted_ids_sql(condition: str) -> str:
        return f"sort_array(collect_list(user_id) FILTER (WHERE {condition}))"

    page_no = f"INT((coalesce(place, 1) - 1) DIV {page_size} + 1)"
    list_filters = {
        "member_ids": "true",
        "first_pool_of": "is_first",
        "second_pool_of": "is_second",
    }
    return (
        numbered_members.unionByName(
            early_pool_members.where(f"NOT {is_multi_page}"), allowMissingColumns=True
        )
        .groupBy("pool_id", *aliased_columns(page_no=page_no), "pool_size")
        .agg(
            *aliased_columns(
                **{
                    name: sorted_ids_sql(condition)
                    for name, condition in list_filters.items()
                }
            )
        )
    )


def compute_reach_as_of(users: DataFrame, members: DataFrame) -> DataFrame:
    """Compute point-in-time network features at each user's `as_of`. `members` needs `joined_at`.

    Each pool pair has a timeline of join events, with a single pool represented as a self-pair.
    Users' `as_of` times are merged into these timelines to look up the running member count.
    """
    users = materialize(with_reach(users, count_members_per_pool(members)))
    pool_events = members.select(
        "user_id",
        *aliased_columns(small_pool="pool_id", large_pool="pool_id", at="joined_at"),
    )
    pair_events = find_shared_members(
        users, members.where("joined_at IS NOT NULL")
    ).select(
        "user_id",
        *_POOL_PAIR_KEYS,
        *aliased_columns(at="greatest(small_joined_at, large_joined_at)"),
    )
    join_events = materialize(
        pool_events.where("at IS NOT NULL").unionByName(pair_events)
    )
    lookups = users.selectExpr(
        "user_id",
        "as_of AS at",
        """stack(3, false, first_pool, first_pool,
                    false, second_pool, second_pool,
                    true, IF(second_pool IS NULL, NULL, small_pool), large_pool)
           AS (asks_both, small_pool, large_pool)""",
    ).where("small_pool IS NOT NULL")

    timeline = (
        join_events.selectExpr(*_POOL_PAIR_KEYS, "at", "1 AS n")
        .unionByName(lookups.selectExpr(*_POOL_PAIR_KEYS, "at", "0 AS n"))
        .groupBy(*_POOL_PAIR_KEYS, "at")
        .agg(*aliased_columns(n="sum(n)"))
    )
    running_counts = with_running_totals(
        timeline, _POOL_PAIR_KEYS, ["at"], n_present="n"
    )
    as_of_counts = skew_join(lookups, running_counts, [*_POOL_PAIR_KEYS, "at"]).join(
        join_events.withColumnRenamed("at", "own_arrival"),
        ["user_id", *_POOL_PAIR_KEYS],
        "left",
    )
    co_member_count = "n_present - IF(own_arrival <= at, 1, 0)"
    return as_of_counts.groupBy("user_id").agg(
        *aliased_columns(
            as_of="max(at)",
            pool_users_then=f"sum(IF(asks_both, 0, {co_member_count}))",
            com_pool_users_then=f"sum(IF(asks_both, {co_member_count}, 0))",
        )
    )
