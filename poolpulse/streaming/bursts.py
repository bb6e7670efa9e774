"""Incrementally sessionize each user's payments into bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import filter_dated_pool_payments
from poolpulse.operators.bursts import GAP_INTERVAL, sessionize_payments
from poolpulse.operators.skew import skew_join
from poolpulse.streaming.job import StreamJob

_SCHEMA = """user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
    n_payments bigint, n_pools bigint, total_amount decimal(28,2)"""


class PaymentBurstStream(StreamJob):
    """Recomputes the bursts that a micro-batch could extend or merge.

    A burst is affected if it ends no earlier than a week before the user's earliest new payment.
    Spark's session windows would require a watermark to emit a burst, and would drop late data.
    """

    def __init__(self, payments: DataFrame, output_dir: str):
        super().__init__(payments.sparkSession, output_dir)
        self._payments = filter_dated_pool_payments(payments)
        self._history = self.table(
            "payments", self._payments.schema, "user_id", "pay_id"
        )
        self._bursts = self.table("bursts", _SCHEMA, "user_id", "started_at")

    def stream(self) -> DataFrame:
        return self._payments

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_payment_df = batch_df.groupBy("user_id").agg(
            *aliased_columns(new_at="min(pay_created_at)")
        )
        existing_bursts_df = self._bursts.lookup(
            batch_df.select("user_id"), before=batch_id
        )
        affected_bursts_df = skew_join(
            existing_bursts_df, earliest_payment_df, "user_id"
        ).where(f"ended_at + {GAP_INTERVAL} >= new_at")
        with self.landed(affected_bursts_df) as staged_bursts_df:
            cutoffs_df = staged_bursts_df.groupBy("user_id").agg(
                *aliased_columns(since="min(started_at)")
            )
            history_df = self._history.lookup(
                staged_bursts_df.select("user_id"), before=batch_id
            )
            history_df = (
                skew_join(history_df, cutoffs_df, "user_id")
                .where("pay_created_at >= since")
                .drop("since")
            )
            with self.landed(
                history_df.unionByName(batch_df).distinct()
            ) as affected_payments_df:
                self._history.commit(batch_id, batch_df.distinct())
                self._bursts.sync(
                    batch_id,
                    sessionize_payments(affected_payments_df),
                    replaced=staged_bursts_df,
                )

    def result(self) -> DataFrame:
        return self._bursts.read()
