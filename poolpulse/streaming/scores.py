"""Incrementally update model features and engagement predictions as payments arrive."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.ml.matrix import INDICATORS, NUMERIC_FEATURES, model_matrix
from poolpulse.ml.trees.model import load_forest
from poolpulse.operators import activity, features, labels, network
from poolpulse.operators.skew import skew_join
from poolpulse.operators.summary import SUMMARY_SCHEMA, merge_summaries, summarise_users
from poolpulse.session import run_concurrently
from poolpulse.sources.partitioned import KeyedCopy
from poolpulse.sources.tables import to_ddl
from poolpulse.streaming.job import StreamJob, deduplicate_stream

_SCORE_COLUMNS = {
    "user_id": "bigint",
    **dict.fromkeys(NUMERIC_FEATURES, "double"),
    **dict.fromkeys(INDICATORS, "int"),
    "score": "double",
    "prediction": "int",
}
_Land = Callable[[DataFrame], DataFrame]


class EngagementScoreStream(StreamJob):
    """Uses a saved forest to rescore only the users whose features a micro-batch may have changed.

    These are the payers, members of pools that gained members, users who win or lose the tie-break
    on a shared last sign-in time and, when the horizon advances, all users still awaiting a
    second invitation. Past payments are never reread; all state is looked up by key.
    """

    def __init__(
        self,
        users: DataFrame,
        payments: DataFrame,
        invitations: DataFrame,
        pools: DataFrame,
        model_path: str,
        folder: str,
    ):
        super().__init__(users.sparkSession, folder)
        self._forest = load_forest(self.spark, model_path)
        self._users = KeyedCopy(users, "id")
        self._payments = payments.where(activity.IS_VALID_POOL_PAYMENT).select(
            "id",
            "user_id",
            "receiver_id",
            "receiver_type",
            "status",
            "amount",
            "created_at",
        )
        self._invitations = KeyedCopy(invitations, "user_id", "id")
        self._pools = KeyedCopy(pools.select("id", "category"), "id")
        self._summaries = self.table("summaries", SUMMARY_SCHEMA, "user_id")
        self._members = self.table(
            "members", "pool_id long, user_id long", "pool_id", "user_id"
        )
        self._valid = self.table(
            "valid_users", "date_out timestamp_ntz, user_id long", "date_out", "user_id"
        )
        self._horizon = self.table(
            "horizon", "id int, lb_updated_at timestamp_ntz", "id"
        )
        self._scores = self.table("scores", to_ddl(_SCORE_COLUMNS), "user_id")

    def stream(self) -> DataFrame:
        return deduplicate_stream(self._payments, "id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:

            def materialize(df: DataFrame) -> DataFrame:
                return stack.enter_context(self.landed(df))

            affected_users = materialize(
                self._take_in(materialize(batch), batch_id, materialize)
            )
            scores = self._forest.score(
                self._model_rows(affected_users, batch_id + 1, materialize)
            )
            self._scores.sync(
                batch_id, scores, self._scores.lookup(affected_users, before=batch_id)
            )

    def result(self) -> DataFrame:
        return self._scores.read()

    def _take_in(
        self, batch: DataFrame, batch_id: int, materialize: _Land
    ) -> DataFrame:
        """Merge a micro-batch into every table except the scores, and return the affected user ids."""
        accounts = self._users.near(batch.select("user_id"))
        payers = materialize(
            batch.select("user_id").intersect(activity.select_user_ids(accounts))
        )
        payer_invitations = skew_join(
            self._invitations.near(payers), payers, "user_id", "semi"
        )
        pools = self._pools.near(batch.select("receiver_id"))
        batch_summaries, hot_user_memberships = summarise_users(
            batch, payer_invitations, pools
        )
        batch_summaries = materialize(batch_summaries)

        stored = self._summaries.lookup(payers, before=batch_id)
        merged = merge_summaries(
            stored.unionByName(batch_summaries.select(*stored.columns)), "user_id"
        )
        memberships = batch_summaries.selectExpr(
            "explode(pool_ids) AS pool_id", "user_id"
        )
        if hot_user_memberships is not None:
            memberships = memberships.unionByName(hot_user_memberships)
        timestamps = self._horizon.read(before=batch_id).selectExpr(
            "lb_updated_at AS earlier"
        )
        timestamps = timestamps.unionByName(
            batch_summaries.select("lb_updated_at"), allowMissingColumns=True
        )
        latest_expr = "greatest(max(earlier), max(lb_updated_at))"
        changes = [
            features.with_accounts(merged, accounts),
            memberships.subtract(
                self._members.appended(memberships.select("pool_id"), batch_id)
            ),
            timestamps.agg(
                *aliased_columns(
                    id="0", earlier="max(earlier)", lb_updated_at=latest_expr
                )
            ),
        ]
        summaries, new_memberships, horizon = run_concurrently(
            self.spark, materialize, changes
        )

        spans = features.with_active_span(features.with_payment_gap(summaries))
        commits = [
            lambda: self._summaries.commit(batch_id, summaries, is_stored=True),
            lambda: self._members.commit(batch_id, new_memberships, is_stored=True),
            lambda: self._valid.commit(
                batch_id, spans, f"NOT ({labels.IS_VALID})", is_stored=True
            ),
            lambda: self._horizon.commit(batch_id, horizon),
        ]
        run_concurrently(self.spark, lambda commit: commit(), commits)

        existing_members = self._members_of(
            new_memberships.select("pool_id"), before=batch_id
        )
        affected_users = summaries.select("user_id").unionByName(
            existing_members.select("user_id")
        )
        for before in (batch_id, batch_id + 1):
            affected_users = affected_users.unionByName(
                self._holders(summaries, before)
            )
        if not horizon.where("earlier < lb_updated_at").isEmpty():
            awaiting_invitation = self._summaries.read(before=batch_id).where(
                "invited_from = invited_until"
            )
            affected_users = affected_users.unionByName(
                awaiting_invitation.select("user_id")
            )
        return affected_users.distinct()

    def _members_of(self, pools: DataFrame, before: int) -> DataFrame:
        """Return the memberships of `pools`. Each is stored once, so no version resolution is needed."""
        return skew_join(
            self._members.appended(pools, before), pools.distinct(), "pool_id", "semi"
        )

    def _holders(self, users: DataFrame, before: int) -> DataFrame:
        """Return the lowest id among valid users for each last sign-in time in `users`."""
        candidates = self._valid.lookup(users.select("date_out"), before)
        return (
            candidates.groupBy("date_out")
            .agg(*aliased_columns(user_id="min(user_id)"))
            .select("user_id")
        )

    def _model_rows(
        self, user_ids: DataFrame, before: int, materialize: _Land
    ) -> DataFrame:
        """Build the model matrix for the eligible users in `user_ids`."""
        summaries = self._summaries.lookup(user_ids, before)
        labeled = materialize(
            labels.label_valid_users(
                features.build_user_histories(summaries, self._users.near(user_ids))
            )
        )
        deduplicated = skew_join(
            labeled, self._holders(labeled, before), "user_id", "semi"
        )
        early_features = features.with_invitation_gap(
            deduplicated, activity.horizon(self._horizon.read(before))
        )

        pools = labeled.selectExpr(
            "explode(array(first_pool, second_pool)) AS pool_id"
        ).dropna()
        members = materialize(self._members_of(pools, before))
        early_features = early_features.select(
            "*", *aliased_columns(**features.EARLY_SPEND)
        )
        reach = materialize(
            network.with_reach(early_features, network.count_members_per_pool(members))
        )
        return model_matrix(network.with_overlap(reach, members))
