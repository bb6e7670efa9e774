"""Queries for per-user timing, network and spend features, individually and combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators import activity, features, network
from poolpulse.plans import jobs
from poolpulse.plans.stages import PipelineStages
from poolpulse.scratch import materialize, create_scratch_folder
from poolpulse.sources.csv_exports import export_tables, read_export
from poolpulse.sources.tables import ACTIVITY_TABLES, read_tables


def build_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Enrich activity rows with user features and pool attributes for row-level analysis.

    Keeps dated payments into known pools; spend covers the full history. Users with a payment gap
    of 0 are reported in `<output_dir>/violations` but retained, unless `strict` fails the run.
    """
    scratch_dir = create_scratch_folder(spark, "features")
    export_tables(spark, data_dir, ["pools"], scratch_dir)
    pools = read_export(spark, scratch_dir, "pools")
    stages = PipelineStages(*read_tables(spark, data_dir, ACTIVITY_TABLES), pools)
    return jobs.add_features(stages, output_dir or scratch_dir, strict=strict).select(
        *(
            "user_id",
            "pool_id",
            "pay_id",
            "lb_id",
            "pay_amount",
            "pool_category",
            "pool_title",
        ),
        *(
            "dtime_lb",
            "dtime_pay",
            "pool_users",
            "com_pool_users",
            *features.LIFETIME_SPEND,
        ),
        *("date_tr", "date_in", "date_out", "delta_tr_in"),
    )


def invitation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between the first two invitations, an early signal of an active network.

    Returns one row per user with activity. If there is no second invitation, the gap is measured to
    the observation horizon and can be negative.
    """
    paid_invitations = activity.get_paid_invitations(
        *read_tables(spark, data_dir, ACTIVITY_TABLES)
    )
    invitation_times = materialize(
        features.deduplicate_invitations(paid_invitations).drop("pool_id", "lb_id")
    )
    invitation_counts = invitation_times.groupBy("user_id").agg(
        *aliased_columns(n_invitations="count(*)")
    )
    first_two_times = features.pivot_first_two_rows(
        invitation_times, ["lb_created_at"], invited_at="lb_created_at"
    )
    users = invitation_counts.join(first_two_times, "user_id")
    return features.with_invitation_gap(
        users, activity.horizon(invitation_times)
    ).select(
        "user_id",
        "n_invitations",
        *aliased_columns(first_at="first_invited_at", second_at="second_invited_at"),
        "dtime_lb",
    )


def payment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between the first two payments, the strongest early signal.

    Returns one row per user with activity. The gap is 0 for users with one distinct invitation
    timestamp. Otherwise it is null unless at least two rows have a payment timestamp.
    """
    histories = PipelineStages.read(
        spark, data_dir, ACTIVITY_TABLES, single_read=True
    ).histories
    timestamp_columns = aliased_columns(
        first_at="first_paid_at", second_at="second_paid_at"
    )
    return histories.select("user_id", *timestamp_columns, "dtime_pay")


def pool_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other members of each user's first two pools.

    Returns one row per user with activity. The per-pool counts are summed, so a member of both
    pools is counted twice.
    """
    stages = PipelineStages.read(spark, data_dir, ACTIVITY_TABLES)
    reach = network.with_reach(
        stages.histories, network.count_members_per_pool(stages.members)
    )
    return reach.select("user_id", "first_pool", "second_pool", "pool_users")


def common_pool_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the membership overlap between each user's first two pools.

    Returns one row per user with activity. `overlap_ratio` reaches 0.5 when the pools have the same
    members, and is null when they have no other members.
    """
    stages = PipelineStages.read(spark, data_dir, ACTIVITY_TABLES)
    return network.with_network_features(
        stages.histories, stages.members, "user_id"
    ).drop("pool_users")


def lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's lifetime spend in known pools, including undated payments.

    Payments duplicated in activity count once per row. `num_trans` is null when the total is 0.
    """
    histories = PipelineStages.read(spark, data_dir, single_read=True).histories
    return histories.where("has_known_pool").select(
        "user_id", *aliased_columns(**features.LIFETIME_SPEND)
    )


def early_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's spend over their first two dated activity rows in known pools.

    This is the only spend the model may use. A duplicated payment can account for both rows.
    """
    histories = PipelineStages.read(spark, data_dir, single_read=True).histories
    return histories.where("n_rows > 0").select(
        "user_id",
        "first_pay_id",
        "second_pay_id",
        *aliased_columns(**features.EARLY_SPEND),
    )


def active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time span used to evaluate each user's repeat payments.

    `max_age` is the time from sign-up to the last payment. `max_tseries` is `max_age` minus the
    first payment gap, or 0 for a user with a single row.
    """
    histories = PipelineStages.read(spark, data_dir, single_read=True).histories
    return histories.where("n_rows > 0").select(
        "user_id", "n_rows", "max_age", "max_tseries"
    )
