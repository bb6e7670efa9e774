"""Pipeline stages from the four input tables to model rows, each built at most once per run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.durations import micros_to_nanos, micros_between
from poolpulse.ml import matrix
from poolpulse.operators import activity, features, labels, network, summary
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import CompressedScratchTable, ScratchTable, materialize
from poolpulse.sources.tables import EXPORTED_TABLES, read_tables

# Schema of the labelled table.
LABELLED_COLUMNS = {
    "user_id": "bigint",
    "pay_id": "bigint",
    "pool_id": "bigint",
    "pool_category": "string",
    "date_in": "timestamp_ntz",
    "date_out": "timestamp_ntz",
    "time_ns": "double",
    "user_referrals_count": "bigint",
    "user_wallet": "double",
    "dtime_lb": "double",
    "dtime_pay": "double",
    "pool_users": "bigint",
    "com_pool_users": "bigint",
    "tot_spent": "decimal(28,2)",
    "mean_spent": "double",
    "num_trans": "bigint",
    "max_tseries": "double",
    "freq_churn": "double",
    "churn": "int",
}


@dataclass(eq=False)
class PipelineStages:
    """The stages of one pipeline run, each built lazily on first access.

    Attributes:
        pools: Optional if only the time gap and network features are needed.
        thresholds: Thresholds for labelling a user as engaged.
        one_per_sign_in: Whether to deduplicate the labelled table by last sign-in time.
        single_read: Skip materializing `histories` so that Spark can prune unused columns.
            Use for a single output that needs neither the horizon nor network features.
        slice_rows: Maximum number of rows per user in a single aggregation group.
    """

    users: DataFrame
    payments: DataFrame
    invitations: DataFrame
    pools: DataFrame | None = None
    thresholds: labels.Thresholds = labels.Thresholds()
    one_per_sign_in: bool = True
    single_read: bool = False
    slice_rows: int = summary.ROWS_PER_SLICE

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        table_names: Sequence[str] = EXPORTED_TABLES,
        **options,
    ) -> PipelineStages:
        """Create the pipeline from the Parquet tables in `data_dir`."""
        return cls(*read_tables(spark, data_dir, table_names), **options)

    @cached_property
    def _summarised(self) -> tuple[DataFrame, DataFrame | None]:
        return summary.summarise_users(
            self.payments, self.invitations, self.pools, self.slice_rows
        )

    @cached_property
    def histories(self) -> DataFrame:
        """Timing, spend and activity span features, one row per user with activity."""
        summaries_df, _ = self._summarised
        histories_df = features.build_user_histories(summaries_df, self.users)
        return (
            histories_df
            if self.single_read
            else CompressedScratchTable(histories_df).rows
        )

    @cached_property
    def members(self) -> DataFrame:
        """Pool memberships as (`user_id`, `pool_id`) pairs."""
        _, skewed_members_df = self._summarised
        members_df = self.histories.selectExpr(
            "user_id", "explode(pool_ids) AS pool_id"
        )
        if skewed_members_df is None:
            return members_df
        matched_df = skew_join(
            skewed_members_df, activity.select_user_ids(self.users), "user_id", "semi"
        )
        return members_df.unionByName(materialize(matched_df))

    @cached_property
    def horizon(self) -> Column:
        """The end of the observation period."""
        return activity.horizon(self.histories)

    def with_invitation_gap(self, users_df: DataFrame) -> DataFrame:
        """Add `dtime_lb` to a subset of the user histories, using the global horizon."""
        return features.with_invitation_gap(users_df, self.horizon)

    @cached_property
    def featured(self) -> DataFrame:
        """Timestamped activity in known pools, enriched with pool columns and user features.

        All user-level columns are added in a single join, and the wide pool columns are joined last.
        """
        user_cols = ("user_id", "dtime_lb", "dtime_pay", *features.LIFETIME_SPEND)
        users_df = self.histories.select(
            "*", *aliased_columns(**features.LIFETIME_SPEND)
        )
        users_df = network.with_network_features(
            self.with_invitation_gap(users_df), self.members, *user_cols
        )
        accounts_df = activity.prefix_columns(self.users, "user_")
        users_df = ScratchTable(skew_join(users_df, accounts_df, "user_id")).rows
        activity_df = activity.join_payments_to_invitations(
            self.payments, self.invitations
        )
        return features.build_featured_rows(
            skew_join(activity_df, users_df, "user_id"), self.pools
        )

    @cached_property
    def violations(self) -> DataFrame:
        """Users with a non-positive time gap or activity span, with the validation rule they fail."""
        return labels.violations(self.histories)

    @cached_property
    def judged(self) -> DataFrame:
        """The histories of valid users, with their engagement label."""
        return labels.label_valid_users(self.histories, self.thresholds)

    @cached_property
    def kept(self) -> DataFrame:
        """Labelled users, optionally deduplicated, before cross-user features are added."""
        users_df = (
            labels.one_per_sign_in(self.judged) if self.one_per_sign_in else self.judged
        )
        account_age_ns = micros_to_nanos(micros_between("date_in", "date_tr"))
        return users_df.select(
            "*",
            *aliased_columns(
                pay_id="first_pay_id", time_ns=account_age_ns, **features.EARLY_SPEND
            ),
        )

    @cached_property
    def reach(self) -> DataFrame:
        """Labelled users with `pool_users`, which is much cheaper to compute than pool overlap."""
        return network.with_reach(
            self.kept, network.count_members_per_pool(self.members)
        )

    @cached_property
    def reach_then(self) -> DataFrame:
        """Network features as of each user's second payment, or the first if there is only one."""
        as_of_cols = aliased_columns(as_of="coalesce(second_paid_at, first_paid_at)")
        users_df = self.histories.select(
            "user_id", "first_pool", "second_pool", *as_of_cols
        )
        members_df = activity.build_memberships(
            self.users, self.payments, self.invitations, "joined_at"
        )
        return network.compute_reach_as_of(
            users_df.where("as_of IS NOT NULL"), materialize(members_df)
        )

    @cached_property
    def labelled(self) -> DataFrame:
        """The labelled table: `LABELLED_COLUMNS`, `overlap_ratio` and the first row's `lb_id`."""
        user_cols = [
            column for column in LABELLED_COLUMNS if not column.endswith("pool_users")
        ]
        users_df = self.with_invitation_gap(self.kept)
        return materialize(
            network.with_network_features(users_df, self.members, *user_cols, "lb_id")
        )

    @cached_property
    def model_rows(self) -> DataFrame:
        """The model matrix, with each user's sign-up, last sign-in, category and `is_test`."""
        model_df = matrix.model_matrix(
            self.labelled, "date_in", "date_out", "pool_category"
        )
        return matrix.with_train_test_split(model_df)

    @cached_property
    def rows_by_recency(self) -> DataFrame:
        """`model_rows` with an `is_new` flag for users who signed up shortly before the horizon."""
        return matrix.with_new_user_flag(self.model_rows, self.horizon)

    def rows_for_fitting(self, *, folds: bool = False) -> DataFrame:
        """Return `model_rows` partitioned deterministically so that training is reproducible."""
        model_df = (
            matrix.with_stratified_folds(self.model_rows) if folds else self.model_rows
        )
        return matrix.repartition_deterministically(model_df, self.model_rows.count())
