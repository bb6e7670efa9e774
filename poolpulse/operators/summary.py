"""Aggregate activity into a fixed-size summary per user in a single pass.

All features and the label derive from a user's sums, min/max values and first two rows under three
sort orders. Summaries are mergeable: each activity row maps to a summary, and the same aggregates
combine any number of them into one. This supports three cases:

* Unskewed users, identified by their row counts, are aggregated after a single shuffle.
* Skewed users (hot keys) are salted into slices of bounded size, then merged by tree aggregation.
* Streaming jobs merge each micro-batch's summaries into the stored ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.money import cast_to_total, total
from poolpulse.operators.activity import (
    MEMBERSHIP_KEYS,
    filter_valid_invitations,
    filter_pool_payments,
)
from poolpulse.operators.skew import find_hot_keys, skew_join
from poolpulse.scratch import materialize

# Users with more payments and invitations than this are hot keys. Also the size of a salted slice.
ROWS_PER_SLICE = 2_000

# Predicate for the activity rows that count towards early spend and the active span.
_IS_FEATURED = "known_pool AND pay_created_at IS NOT NULL"

# Summary of one row representing `weight` activity rows. Spend covers known pools, including undated
# payments. Struct arrays are sorted field by field, so the field order defines the tie-breakers.
_ROW_SUMMARY_EXPRS = {
    "has_known_pool": "known_pool IS NOT NULL",
    "lifetime_spent": cast_to_total("IF(known_pool, pay_amount * weight, NULL)"),
    "lifetime_amounts": "IF(known_pool AND pay_amount IS NOT NULL, weight, 0)",
    "n_rows": f"IF({_IS_FEATURED}, weight, 0)",
    "last_paid_at": "IF(known_pool, pay_created_at, NULL)",
    "lb_updated_at": "lb_updated_at",
    "invited_from": "lb_created_at",
    "invited_until": "lb_created_at",
    "payment_times": """IF(pay_created_at IS NULL, NULL,
                           array_repeat(pay_created_at, INT(least(weight, 2))))""",
    "transactions": f"""IF({_IS_FEATURED},
                           array_repeat(struct(pay_created_at, pay_id, pay_amount, pool_id,
                                               pool_category, lb_created_at, lb_id),
                                        INT(least(weight, 2))), NULL)""",
    "invitations": """array(struct(lb_created_at, pay_created_at IS NULL AS is_undated,
                                   pay_created_at, pay_id, pool_id))""",
}

SUMMARY_SCHEMA = """user_id bigint, has_known_pool boolean, lifetime_spent decimal(28,2),
    lifetime_amounts bigint, n_rows bigint, last_paid_at timestamp_ntz, lb_updated_at timestamp_ntz,
    invited_from timestamp_ntz, invited_until timestamp_ntz, payment_times array<timestamp_ntz>,
    transactions array<struct<pay_created_at timestamp_ntz, pay_id bigint, pay_amount decimal(18,2),
                              pool_id bigint, pool_category string, lb_created_at timestamp_ntz,
                              lb_id bigint>>,
    invitations array<struct<lb_created_at timestamp_ntz, is_undated boolean,
                             pay_created_at timestamp_ntz, pay_id bigint, pool_id bigint>>"""

# Aggregate expressions for merging summaries. Invitations are deduplicated by timestamp, so any
# that tie with the earliest one are dropped.
_MERGE_EXPRS = {
    "has_known_pool": "max(has_known_pool)",
    "lifetime_spent": total("lifetime_spent"),
    "lifetime_amounts": "sum(lifetime_amounts)",
    "n_rows": "sum(n_rows)",
    "last_paid_at": "max(last_paid_at)",
    "lb_updated_at": "max(lb_updated_at)",
    "invited_from": "min(invited_from)",
    "invited_until": "max(invited_until)",
    "payment_times": "slice(sort_array(flatten(collect_list(payment_times))), 1, 2)",
    "transactions": "slice(sort_array(flatten(collect_list(transactions))), 1, 2)",
    "invitations": """slice(filter(sort_array(flatten(collect_list(invitations))),
                                   (one, n) -> n = 0 OR one.lb_created_at > min(invited_from)),
                            1, 2)""",
}


def merge_summaries(summaries: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Merge the available summary columns by key. The caller must bound the rows per key."""
    merge_exprs = {
        name: sql for name, sql in _MERGE_EXPRS.items() if name in summaries.columns
    }
    return summaries.groupBy(*keys).agg(*aliased_columns(**merge_exprs, **extra_aggs))


def summarise_users(
    payments: DataFrame,
    invitations: DataFrame,
    pools: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> tuple[DataFrame, DataFrame | None]:
    """Return one summary per invited payer, and the memberships of skewed users if there are any.

    Memberships of unskewed users are included in the summary as `pool_ids`, which avoids a shuffle
    when computing network features. If `pools` is omitted, all pools are treated as unknown.
    """
    pool_payments = filter_pool_payments(payments).select(
        *MEMBERSHIP_KEYS, "pay_id", "pay_amount", "pay_created_at"
    )
    valid_invitations = filter_valid_invitations(invitations).select(
        *MEMBERSHIP_KEYS,
        "lb_id",
        "lb_created_at",
        "lb_updated_at",
        *aliased_columns(weight="1L"),
    )
    events = pool_payments.select("user_id").unionByName(
        valid_invitations.select("user_id")
    )
    hot_keys = find_hot_keys(events, "user_id", rows_per_slice)
    if hot_keys is None:
        return _summarise_unskewed(pool_payments, valid_invitations, pools), None

    unskewed_inputs = [
        skew_join(df, hot_keys.rows, "user_id", "anti")
        for df in (pool_payments, valid_invitations)
    ]
    skewed_inputs = [
        skew_join(df, hot_keys.rows, "user_id", "semi")
        for df in (pool_payments, valid_invitations)
    ]
    skewed_activity = materialize(_build_weighted_activity(*skewed_inputs, pools))
    summaries = _summarise_unskewed(*unskewed_inputs, pools).unionByName(
        _summarise_with_salting(
            skewed_activity, hot_keys.measures["largest"], rows_per_slice
        ),
        allowMissingColumns=True,
    )
    return summaries, skewed_activity.select(*MEMBERSHIP_KEYS).distinct()


def _summarise_unskewed(
    payments: DataFrame, invitations: DataFrame, pools: DataFrame | None
) -> DataFrame:
    # Compare pool IDs with XOR so Spark does not use them as a join key. Both sides are partitioned
    # by user_id only, which is safe for unskewed users, and the aggregation needs no extra shuffle.
    invitations = _with_pools(invitations, pools).withColumnRenamed(
        "pool_id", "invited_to"
    )
    activity = payments.join(invitations.hint("merge"), "user_id").where(
        "pool_id ^ invited_to = 0"
    )
    return merge_summaries(
        _to_row_summaries(activity), "user_id", pool_ids="collect_set(pool_id)"
    )


def _to_row_summaries(activity: DataFrame) -> DataFrame:
    return activity.select(
        *MEMBERSHIP_KEYS, "pay_id", *aliased_columns(**_ROW_SUMMARY_EXPRS)
    )


def _with_pools(invitations: DataFrame, pools: DataFrame | None) -> DataFrame:
    if pools is None:
        return invitations.select(
            "*",
            *aliased_columns(known_pool="BOOLEAN(NULL)", pool_category="STRING(NULL)"),
        )
    pool_columns = aliased_columns(
        pool_id="id", known_pool="true", pool_category="nullif(category, '')"
    )
    return skew_join(invitations, pools.select(*pool_columns), "pool_id", "left")


def _build_weighted_activity(
    payments: DataFrame, invitations: DataFrame, pools: DataFrame | None
) -> DataFrame:
    """Build activity with at most two weighted rows per distinct payment to limit join fan-out."""
    payment_counts = payments.groupBy(*payments.columns).count()
    joined = skew_join(
        payment_counts,
        _with_pools(_keep_first_two_invitations(invitations), pools),
        MEMBERSHIP_KEYS,
    )
    return joined.withColumn("weight", F.expr("weight * count")).drop("count")


def _keep_first_two_invitations(invitations: DataFrame) -> DataFrame:
    """Keep the two earliest distinct invitation timestamps per user and pool.

    Within each group, the weights sum to the original invitation count and `lb_updated_at` is the
    maximum over all invitations. Only the first row has an `lb_id`.
    """
    invitation_stats = invitations.groupBy(*MEMBERSHIP_KEYS).agg(
        *aliased_columns(
            n="count(*)",
            first_at="min(lb_created_at)",
            lb_id="min(struct(lb_created_at, lb_id)).lb_id",
            is_repeated="min(lb_created_at) < max(lb_created_at)",
            lb_updated_at="max(lb_updated_at)",
        )
    )
    first_invitations = invitation_stats.select(
        *MEMBERSHIP_KEYS,
        "lb_id",
        "lb_updated_at",
        *aliased_columns(lb_created_at="first_at", weight="IF(is_repeated, 1, n)"),
    )
    invitation_times = invitations.select(*MEMBERSHIP_KEYS, "lb_created_at")
    second_invitations = (
        skew_join(
            invitation_times, invitation_stats.where("is_repeated"), MEMBERSHIP_KEYS
        )
        .where("lb_created_at > first_at")
        .groupBy(*MEMBERSHIP_KEYS, "lb_updated_at")
        .agg(*aliased_columns(lb_created_at="min(lb_created_at)", weight="max(n) - 1"))
    )
    return first_invitations.unionByName(second_invitations, allowMissingColumns=True)


def _summarise_with_salting(
    activity: DataFrame, max_rows_per_user: int, rows_per_slice: int
) -> DataFrame:
    """Salt rows by payment ID hash, then tree-aggregate the slices into one summary per user."""
    summaries = _to_row_summaries(activity).withColumn("part", F.xxhash64("pay_id"))
    n_slices = max_rows_per_user
    while n_slices > rows_per_slice:
        n_slices = math.ceil(n_slices / rows_per_slice)
        summaries = merge_summaries(
            summaries.withColumn("part", F.pmod("part", F.lit(n_slices))),
            "user_id",
            "part",
        )
    return merge_summaries(summaries, "user_id")
