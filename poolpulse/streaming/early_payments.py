"""Track each user's first two pool payments in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.durations import micros_to_months, micros_between
from poolpulse.functions.money import sum_amounts
from poolpulse.operators.activity import filter_dated_pool_payments
from poolpulse.shipping import ship_package
from poolpulse.sources.tables import to_ddl
from poolpulse.streaming.job import StreamJob

# Number of consecutive user ids that share a state entry. Each user takes at most 64 bytes.
IDS_PER_ENTRY = 4096

_SCHEMA = """user_id bigint,
    first_pay_id bigint, first_at timestamp_ntz, first_amount decimal(18,2),
    second_pay_id bigint, second_at timestamp_ntz, second_amount decimal(18,2)"""

# The state encodes each payment as four integers that sort in payment order. Nulls are encoded as
# a sentinel outside the valid range of timestamps and amounts.
_PAYMENT_COLUMNS = ("user_id", "micros", "pay_id", "cents")
_NULL_SENTINEL = -(2**63)
_PAYMENT_ORDINALS = ("first", "second")
_PAIR_COLUMNS = (
    "user_id",
    *(
        f"{ordinal}_{name}"
        for ordinal in _PAYMENT_ORDINALS
        for name in _PAYMENT_COLUMNS[1:]
    ),
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class EarlyPaymentsStream(StreamJob):
    """Merges each micro-batch into the state, keeping the two earliest payments per user.

    A redelivered payment either is one of the two or sorts after them, so deduplication needs no
    history of ids. Batches never read the stored table, and upsert only users whose pair changed.
    Each task prunes later payments before the shuffle, which prevents skew from a single hot user.
    """

    output_mode = "update"

    def __init__(self, payments: DataFrame, folder: str):
        super().__init__(payments.sparkSession, folder)
        ship_package(self.spark)
        self._payments = filter_dated_pool_payments(payments).select(
            *aliased_columns(
                user_id="user_id",
                micros=micros_between(_EPOCH, "pay_created_at"),
                pay_id="pay_id",
                cents=f"coalesce(BIGINT(pay_amount * 100), {_NULL_SENTINEL}L)",
            )
        )
        self._table = self.table("early_payments", _SCHEMA, "user_id")

    def stream(self) -> DataFrame:
        payment_pairs = (
            self._payments.mapInPandas(
                _select_candidate_payments, self._payments.schema
            )
            .select(
                "*", *aliased_columns(entry=f"user_id - pmod(user_id, {IDS_PER_ENTRY})")
            )
            .groupBy("entry")
            .applyInPandasWithState(
                _update_payment_state,
                to_ddl(dict.fromkeys(_PAIR_COLUMNS, "bigint")),
                "payments binary",
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )
        columns = {}
        for ordinal in _PAYMENT_ORDINALS:
            micros, cents = (
                f"nullif({ordinal}_{name}, {_NULL_SENTINEL}L)"
                for name in ("micros", "cents")
            )
            columns[f"{ordinal}_pay_id"] = f"nvl2({micros}, {ordinal}_pay_id, NULL)"
            columns[f"{ordinal}_at"] = f"{_EPOCH} + INTERVAL 1 MICROSECOND * {micros}"
            columns[f"{ordinal}_amount"] = f"CAST({cents} * 0.01 AS DECIMAL(18, 2))"
        return payment_pairs.select("user_id", *aliased_columns(**columns))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.commit(batch_id, batch)

    def result(self) -> DataFrame:
        gap_months = micros_to_months(micros_between("first_at", "second_at"))
        early_spent = sum_amounts("first_amount", "second_amount")
        return (
            self._table.read()
            .select(
                "*", *aliased_columns(gap_months=gap_months, early_spent=early_spent)
            )
            .drop("first_amount", "second_amount")
        )


def _select_candidate_payments(
    frames: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    return (
        pd.DataFrame(
            _get_first_two_payments(frame.to_numpy()), columns=_PAYMENT_COLUMNS
        )
        for frame in frames
    )


def _update_payment_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_PAYMENT_COLUMNS)
    )
    updated = previous
    for frame in frames:
        updated = _get_first_two_payments(
            np.vstack([updated, np.column_stack([frame[c] for c in _PAYMENT_COLUMNS])])
        )
    if changed_pairs := _build_payment_pairs(updated) - _build_payment_pairs(previous):
        state.update((updated.astype("<i8").tobytes(),))
        yield pd.DataFrame(np.array(list(changed_pairs)), columns=_PAIR_COLUMNS)


def _get_first_two_payments(payments: np.ndarray) -> np.ndarray:
    """Return each user's first two distinct payments, in payment order."""
    ordered = payments[np.lexsort(payments.T[::-1])]
    ordered = np.vstack(
        [ordered[:1], ordered[1:][(ordered[1:] != ordered[:-1]).any(axis=1)]]
    )
    return np.vstack([ordered[:2], ordered[2:][ordered[2:, 0] != ordered[:-2, 0]]])


def _build_payment_pairs(payments: np.ndarray) -> set[tuple[int, ...]]:
    """Pivot the output of `_get_first_two_payments` into one `_PAIR_COLUMNS` tuple per user."""
    rows_by_user: dict[int, list[int]] = {}
    for user_id, *payment in payments.tolist():
        rows_by_user.setdefault(user_id, [user_id]).extend(payment)
    return {
        (*row, *[_NULL_SENTINEL] * (len(_PAIR_COLUMNS) - len(row)))
        for row in rows_by_user.values()
    }
