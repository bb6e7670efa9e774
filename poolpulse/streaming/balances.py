"""Maintain pool balances as payments are added, marked as failed or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.money import total
from poolpulse.operators.activity import filter_pool_payments
from poolpulse.operators.changes import (
    open_payment_store,
    seed_payments,
    get_latest_updates,
)
from poolpulse.streaming.job import StreamJob

_SCHEMA = "pool_id bigint, n_payments bigint, balance decimal(28,2)"


class PoolBalanceStream(StreamJob):
    """Upserts the change log into stored payments and applies each change to its pool's balance.

    The new version of a payment is credited and the previous one is debited, so balances never need
    a full recomputation. Version 0 of both tables is seeded from the initial `payments`.
    """

    def __init__(self, payments: DataFrame, updates: DataFrame, output_dir: str):
        super().__init__(payments.sparkSession, output_dir)
        self._updates = updates
        self.payments = open_payment_store(self.spark, f"{output_dir}/payments")
        self._balances = self.table("balances", _SCHEMA, "pool_id")
        seed_payments(self.payments, payments)
        if self._balances.next_version() == 0:
            self._balances.commit(
                0,
                _sum_by_pool(_to_ledger_entries(self.payments.read(before=1), sign=1)),
            )

    def stream(self) -> DataFrame:
        return self._updates

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with self.landed(
            get_latest_updates(self.payments, batch_df, version)
        ) as latest_updates_df:
            debits_df = _to_ledger_entries(
                latest_updates_df.select("replaced.*"), sign=-1
            )
            entries_df = _to_ledger_entries(latest_updates_df, sign=1).unionByName(
                debits_df
            )
            opening_balances_df = self._balances.lookup(
                entries_df.select("pool_id"), before=version
            )
            closing_balances_df = _sum_by_pool(
                entries_df.unionByName(opening_balances_df)
            )
            self.payments.commit(version, latest_updates_df)
            self._balances.commit(
                version, closing_balances_df, delete_where="n_payments = 0"
            )

    def result(self) -> DataFrame:
        return self._balances.read()


def _to_ledger_entries(payments: DataFrame, sign: int) -> DataFrame:
    pool_payments_df = filter_pool_payments(payments).where("pool_id IS NOT NULL")
    return pool_payments_df.select(
        "pool_id",
        *aliased_columns(n_payments=f"{sign}L", balance=f"{sign} * pay_amount"),
    )


def _sum_by_pool(entries_df: DataFrame) -> DataFrame:
    totals = aliased_columns(n_payments="sum(n_payments)", balance=total("balance"))
    return entries_df.groupBy("pool_id").agg(*totals)
