"""Incrementally join the payment and invitation streams."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import (
    MEMBERSHIP_KEYS,
    filter_valid_invitations,
    filter_pool_payments,
    select_user_ids,
)
from poolpulse.operators.skew import skew_join
from poolpulse.session import run_concurrently
from poolpulse.sources.partitioned import KeyedCopy
from poolpulse.streaming.job import StreamJob

_SCHEMA = """pay_id bigint, lb_id bigint, user_id bigint, pool_id bigint,
    pay_amount decimal(18,2), pay_created_at timestamp_ntz, lb_created_at timestamp_ntz"""
_DELIVERY_KEYS = ("is_payment", "id")
_EVENT_KEYS = (*MEMBERSHIP_KEYS, *_DELIVERY_KEYS)


class ActivityStream(StreamJob):
    """Appends each matching payment-invitation pair exactly once, regardless of arrival order.

    A stream-stream join permanently pins each key's state to one partition. This job instead stores
    both sides in a table and joins each micro-batch against it, so a key that becomes hot at any
    point gets the same skew handling as in a batch join.
    """

    def __init__(
        self,
        users: DataFrame,
        payments: DataFrame,
        invitations: DataFrame,
        output_dir: str,
    ):
        super().__init__(users.sparkSession, output_dir)
        self._users = KeyedCopy(select_user_ids(users), "user_id")
        payment_columns = aliased_columns(
            is_payment="true", id="pay_id", at="pay_created_at", amount="pay_amount"
        )
        invitation_columns = aliased_columns(
            is_payment="false", id="lb_id", at="lb_created_at", amount="NULL"
        )
        self._arrivals = (
            filter_pool_payments(payments)
            .select(*MEMBERSHIP_KEYS, *payment_columns)
            .unionByName(
                filter_valid_invitations(invitations).select(
                    *MEMBERSHIP_KEYS, *invitation_columns
                )
            )
        )
        self._events = self.table("events", self._arrivals.schema, *_EVENT_KEYS)
        self._activity = self.table("activity", _SCHEMA, "pay_id", "lb_id")

    def stream(self) -> DataFrame:
        return self._arrivals

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.landed(batch_df.distinct()) as incoming_df:
            existing_df = self._events.appended(
                incoming_df.select("user_id"), before=batch_id
            )
            with self._unseen(incoming_df, existing_df) as new_df:
                matches_df = _join_events(
                    new_df, new_df.unionByName(existing_df)
                ).union(_join_events(existing_df, new_df))
                commits = [
                    lambda: self._events.commit(batch_id, new_df, is_stored=True),
                    lambda: self._activity.commit(batch_id, matches_df),
                ]
                run_concurrently(self.spark, lambda commit: commit(), commits)

    def result(self) -> DataFrame:
        return self._activity.appended()

    @contextmanager
    def _unseen(
        self, incoming_df: DataFrame, existing_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the incoming events that belong to known users and are not already stored.

        Unknown users and duplicates are identified by key alone, so full rows are not shuffled as
        long as both sets are small.
        """
        user_ids_df = incoming_df.select("user_id")
        unknown_users_df = skew_join(
            user_ids_df.distinct(), self._users.near(user_ids_df), "user_id", "anti"
        )
        duplicates_df = skew_join(
            existing_df.select(*_EVENT_KEYS),
            incoming_df.select(*_DELIVERY_KEYS),
            _DELIVERY_KEYS,
            "semi",
        )
        with self.landed(unknown_users_df) as staged_unknown_users_df, self.landed(
            duplicates_df
        ) as staged_duplicates_df:
            # Spark eliminates an empty join but keeps its shuffle, which then gets no skew handling.
            known_user_events_df = incoming_df
            if not staged_unknown_users_df.isEmpty():
                known_user_events_df = skew_join(
                    incoming_df, staged_unknown_users_df, "user_id", "anti"
                )
            with self.landed(
                skew_join(
                    known_user_events_df, staged_duplicates_df, _EVENT_KEYS, "anti"
                )
            ) as new_df:
                yield new_df


def _join_events(payments: DataFrame, invitations: DataFrame) -> DataFrame:
    payment_columns = aliased_columns(
        pay_id="id", pay_amount="amount", pay_created_at="at"
    )
    invitation_columns = aliased_columns(lb_id="id", lb_created_at="at")
    return skew_join(
        payments.where("is_payment").select(*MEMBERSHIP_KEYS, *payment_columns),
        invitations.where("NOT is_payment").select(
            *MEMBERSHIP_KEYS, *invitation_columns
        ),
        MEMBERSHIP_KEYS,
    )
