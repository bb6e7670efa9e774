"""Storage for the labelled table and the state needed to refresh it incrementally."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.operators import activity, changes
from poolpulse.operators.activity import MEMBERSHIP_KEYS
from poolpulse.operators.sieve import possible_matches
from poolpulse.operators.skew import skew_join
from poolpulse.plans.stages import LABELLED_COLUMNS, PipelineStages
from poolpulse.scratch import CompressedScratchTable, ScratchTable
from poolpulse.session import run_concurrently
from poolpulse.sources.stored_table import StoredTable
from poolpulse.sources.tables import to_ddl, create_small_dataframe

_PROGRESS_SCHEMA = "source string, next_version bigint"
# History columns that the labelled table does not depend on.
_UNUSED_COLUMNS = (
    *("pool_ids", "has_known_pool", "max_age", "second_pay_id"),
    *("first_paid_at", "second_paid_at", "last_paid_at"),
)


class LabelStore:
    """Maintains labels incrementally as `payments` changes; users, invitations and pools are static.

    Stores each user's history and memberships, plus a checkpoint of the payments version they
    reflect. The checkpoint is committed last, so an interrupted refresh is safe to retry.
    """

    def __init__(
        self,
        store_dir: str,
        users: DataFrame,
        payments: StoredTable,
        invitations: DataFrame,
        pools: DataFrame,
    ):
        self._spark = users.sparkSession
        self._folder = store_dir
        self._payments = payments
        self._exported = PipelineStages(
            users, payments.read(before=1), invitations, pools
        )
        self._progress = StoredTable(
            self._spark, f"{store_dir}/progress", _PROGRESS_SCHEMA, ["source"]
        )
        self.labelled = StoredTable(
            self._spark, f"{store_dir}/labelled", to_ddl(LABELLED_COLUMNS), ["user_id"]
        )
        if self._progress.next_version() == 0:
            initial_loads = [
                *self._parts(self._exported),
                (self.labelled, self._exported.labelled),
            ]
            run_concurrently(
                self._spark,
                lambda load: load[0].commit(0, load[1], is_stored=True),
                initial_loads,
            )
            self._note_progress(0, 1)

    def refresh(self) -> DataFrame:
        """Apply new payment changes and return the users who were added, removed or relabelled.

        Only users with a changed payment are re-aggregated, and only potentially affected users are
        relabelled. Other rows are scanned and dropped by an approximate filter. Its few false
        positives cover entire users, pools or sign-in times, so they do not affect the result.
        """
        version = self._progress.next_version()
        end_version = self._payments.next_version()
        start_version = self._progress.read().first().next_version
        changed_users = ScratchTable(
            changes.find_affected_users(self._payments, start_version)
        ).rows

        payments = self._payments.read(before=end_version)
        incremental_stages = replace(
            self._exported,
            users=skew_join(
                self._exported.users, changed_users.toDF("id"), "id", "semi"
            ),
            payments=possible_matches(payments, changed_users),
            invitations=possible_matches(self._exported.invitations, changed_users),
        )
        (history_table, history_updates), (member_table, member_updates) = (
            state_updates
        ) = self._parts(incremental_stages)
        removed_users = ScratchTable(
            skew_join(
                changed_users, history_updates.select("user_id"), "user_id", "anti"
            )
        ).rows
        history_updates = history_updates.unionByName(
            removed_users.withColumn("is_gone", F.lit(True)), allowMissingColumns=True
        )
        commits = [
            lambda: history_table.commit(
                version, history_updates, delete_where="is_gone", is_stored=True
            ),
            lambda: member_table.sync(
                version,
                member_updates,
                member_table.lookup(changed_users, version, few=True),
            ),
        ]
        run_concurrently(self._spark, lambda commit: commit(), commits)
        histories, members = (
            table.read(before=version + 1) for table, _ in state_updates
        )

        stages = replace(self._exported, payments=payments)
        stages.horizon = activity.horizon(histories)
        stages.histories = _get_affected_histories(
            history_table, member_table, changed_users, version
        )
        early_pools = stages.histories.selectExpr(
            "explode(array(first_pool, second_pool)) AS pool_id"
        )
        stages.members = CompressedScratchTable(
            possible_matches(members, early_pools)
        ).rows
        affected_users = changed_users.unionByName(stages.histories.select("user_id"))
        label_changes = changes.refresh_labels(
            self.labelled, stages.labelled, version, affected_users
        )
        self._note_progress(version, end_version)
        return label_changes

    def _parts(self, stages: PipelineStages) -> list[tuple[StoredTable, DataFrame]]:
        table_specs = [
            ("histories", ["user_id"], stages.histories.drop(*_UNUSED_COLUMNS)),
            ("members", MEMBERSHIP_KEYS, stages.members),
        ]
        return [
            (StoredTable(self._spark, f"{self._folder}/{name}", df.schema, keys), df)
            for name, keys, df in table_specs
        ]

    def _note_progress(self, version: int, end_version: int) -> None:
        self._progress.commit(
            version,
            create_small_dataframe(
                self._spark, [("payments", end_version)], _PROGRESS_SCHEMA
            ),
        )


def _get_affected_histories(
    history_table: StoredTable,
    member_table: StoredTable,
    changed_users: DataFrame,
    version: int,
) -> DataFrame:
    """Return the current histories of users whose labelled row may change in `version`.

    Covers `changed_users`, users whose first or second pool gained or lost a member and, if the
    horizon changed, users without a second invitation. Users who share a last sign-in time with any
    of these are also included, so deduplication sees the whole group.
    """
    before_df = history_table.read(version)
    after_df = history_table.read(version + 1)
    horizon_changed = ~activity.horizon(before_df).eqNullSafe(
        activity.horizon(after_df)
    )
    early_pools = after_df.selectExpr(
        "date_out", "explode(array(first_pool, second_pool)) AS pool_id"
    )
    changed_pools = member_table.changed_keys(version).select("pool_id").distinct()
    affected_dfs = [
        history_table.lookup(changed_users, version),
        history_table.lookup(changed_users, version + 1),
        skew_join(early_pools, changed_pools, "pool_id", "semi"),
        after_df.where(F.isnull("second_invited_at") & horizon_changed),
    ]
    sign_ins = reduce(DataFrame.union, (df.select("date_out") for df in affected_dfs))
    sign_ins = ScratchTable(sign_ins.distinct()).rows
    return CompressedScratchTable(possible_matches(after_df, sign_ins)).rows
