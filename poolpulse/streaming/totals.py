"""Incremental streaming aggregates. Cost scales with the micro-batch size, not with the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.durations import calendar_week
from poolpulse.functions.money import total
from poolpulse.operators.activity import filter_dated_pool_payments
from poolpulse.operators.metrics import HAS_OUTCOME, HAS_SCORE, PREDICTION
from poolpulse.streaming.job import StreamJob, deduplicate_stream


class AggregateStream(StreamJob):
    """Stores one row per key of a streaming aggregate, upserting the rows each micro-batch updates."""

    output_mode = "update"

    def __init__(self, aggregate: DataFrame, keys: Sequence[str], folder: str):
        super().__init__(aggregate.sparkSession, folder)
        self._aggregate = aggregate
        self._table = self.table("totals", aggregate.schema, *keys)

    def stream(self) -> DataFrame:
        return self._aggregate

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.commit(batch_id, batch)

    def result(self) -> DataFrame:
        return self._table.read()


def daily_pool_totals(payments: DataFrame, folder: str) -> AggregateStream:
    """Build a job that tracks payment count, distinct payers and total amount per pool and day.

    Streaming does not support distinct counts. Each payment is unpivoted into a payment fact and a
    payer fact for its pool and day, so that a single deduplication supports both counts.
    """
    keys = ["pool_id", "pay_date"]
    facts = filter_dated_pool_payments(payments).selectExpr(
        "pool_id",
        "CAST(pay_created_at AS DATE) AS pay_date",
        "stack(2, true, pay_id, pay_amount, false, user_id, NULL) AS (is_payment, id, amount)",
    )
    totals = (
        deduplicate_stream(facts, *keys, "is_payment", "id")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_payments="count_if(is_payment)",
                n_payers="count_if(NOT is_payment)",
                total_amount=total("amount"),
            )
        )
    )
    return AggregateStream(totals, keys, folder)


def model_monitor(scored_cases: DataFrame, folder: str) -> AggregateStream:
    """Build a job that tracks mean score, accuracy and Brier score per model run and week."""
    cases = scored_cases.select("case_id", "run_name", "outcome", "score", "scored_at")
    weekly_metrics = (
        deduplicate_stream(
            cases.where(f"scored_at IS NOT NULL AND {HAS_SCORE}"), "case_id"
        )
        .select("*", *aliased_columns(known=f"IF({HAS_OUTCOME}, outcome, NULL)"))
        .groupBy("run_name", *aliased_columns(week_start=calendar_week("scored_at")))
        .agg(
            *aliased_columns(
                n_scored="count(*)",
                mean_score="avg(score)",
                n_known="count(known)",
                accuracy=f"avg(INT({PREDICTION} = known))",
                brier="avg(pow(score - known, 2))",
            )
        )
    )
    return AggregateStream(weekly_metrics, ["run_name", "week_start"], folder)
