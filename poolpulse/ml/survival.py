"""Cox proportional hazards model of churn risk from early features, and its concordance index.

Durations are whole days, so users with the same duration share a risk set. Each Newton step is one
pass that aggregates feature moments by day. Only those aggregates are collected to the driver, so
the result size is bounded by the number of days observed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.durations import DAY, micros_between
from poolpulse.ml.scaling import Scaling
from poolpulse.ml.trees.growth import as_matrix
from poolpulse.operators import metrics
from poolpulse.scratch import ScratchTable
from poolpulse.shipping import ship_package
from poolpulse.sources.tables import create_small_dataframe

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
_DAILY_SUMS_SCHEMA = (
    "days int, shift double, at_risk array<double>, leaving array<double>"
)


def with_survival_times(
    df: DataFrame, horizon: Column, grace_days: int = 90
) -> DataFrame:
    """Add the event indicator `has_left` and the observed duration in whole `days`.

    A user has left if their last sign-in is more than `grace_days` before the horizon. Other users
    are right-censored at that cutoff. Users whose last sign-in is null or before sign-up are dropped.
    """
    days = f"INT({micros_between('date_in', 'least(date_out, cut_off)')} DIV {DAY})"
    return (
        df.where("date_out >= date_in")
        .withColumn("cut_off", horizon - F.expr(f"INTERVAL {grace_days:d} DAYS"))
        .where("date_in <= cut_off")
        .select(*df.columns, *aliased_columns(has_left="date_out < cut_off", days=days))
    )


def estimate_hazard_ratios(
    survival_df: DataFrame, scaling: Scaling, penalty: float = 1.0
) -> DataFrame:
    """Return each feature's Cox `coefficient` and `hazard_ratio`, with sample counts and concordance."""
    samples = ScratchTable(
        survival_df.select(
            "days", "has_left", *aliased_columns(values=scaling.z_array())
        ),
        n_users="count(*)",
        n_left="count_if(has_left)",
    )
    coefficients = fit_cox(samples.rows, len(scaling.features), penalty).tolist()
    risk = " + ".join(
        f"values[{i}] * {weight!r}D" for i, weight in enumerate(coefficients)
    )
    coefficient_rows = zip(scaling.features, coefficients)
    return create_small_dataframe(
        survival_df.sparkSession, coefficient_rows, "feature string, coefficient double"
    ).select(
        "*",
        *aliased_columns(hazard_ratio="exp(coefficient)"),
        *aliased_columns(
            **{name: f"{count}L" for name, count in samples.measures.items()}
        ),
        compute_concordance_index(samples.rows.select("*", *aliased_columns(risk=risk)))
        .scalar()
        .alias("concordance"),
    )


def fit_cox(samples: DataFrame, n_features: int, penalty: float) -> np.ndarray:
    """Minimise the ridge-penalised negative log partial likelihood, using Breslow's method for ties.

    `samples` must contain `days`, `has_left` and the feature array `values`. The Newton step is
    halved whenever it increases the loss.
    """
    ship_package(samples.sparkSession)
    coefficients = np.zeros(n_features)
    step = np.zeros(n_features)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients + step
        loss, gradient, hessian = _negative_log_likelihood(samples, candidate)
        loss += penalty * (candidate @ candidate) / 2
        if loss <= best_loss * (1 + 1e-12):
            coefficients, best_loss = candidate, loss
            ridge = penalty * np.eye(n_features)
            step = -np.linalg.solve(hessian + ridge, gradient + ridge @ coefficients)
        else:
            step = step / 2
        if np.abs(step).max() < _TOLERANCE:
            return coefficients + step
    raise RuntimeError(f"The Cox model did not converge in {_MAX_ITERATIONS} passes.")


def compute_concordance_index(samples: DataFrame) -> DataFrame:
    """Compute the exact fraction of comparable pairs in which the user who left first has higher `risk`.

    A comparable pair is a user who left and a user with a longer duration. Ties in risk count as
    half, and the result is null if there are no pairs.

    To avoid enumerating pairs, they are grouped by the highest bit at which their durations differ.
    Among durations with the same prefix above that bit, comparing users who left and have a 0 there
    with all users who have a 1 is a ROC AUC computation.
    """
    max_days = samples.agg(F.max("days")).first()[0] or 0
    is_bit_set = "getbit(days, digit) = 1"
    outcomes_by_bit = (
        samples.select(
            "*",
            *aliased_columns(
                digit=f"explode(sequence(0, {max(max_days.bit_length() - 1, 0)}))"
            ),
        )
        .where(f"has_left OR {is_bit_set}")
        .select(
            *aliased_columns(
                above="shiftright(days, digit + 1)", outcome=f"INT(NOT {is_bit_set})"
            ),
            *aliased_columns(digit="digit", score="risk"),
        )
    )
    keys = ["digit", "above"]
    n_pairs = "DOUBLE(n_positive) * n_negative"
    auc_by_group = metrics.roc_auc(metrics.thresholds(outcomes_by_bit, keys), keys)
    return auc_by_group.agg(
        *aliased_columns(
            concordance=f"try_divide(sum(auc * {n_pairs}), sum({n_pairs}))"
        )
    )


def _negative_log_likelihood(
    samples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log partial likelihood, its gradient and its Hessian at `coefficients`."""
    daily_sums = (
        samples.mapInArrow(
            lambda batches: _merge_daily_sums(
                _compute_daily_sums(b, coefficients) for b in batches
            ),
            _DAILY_SUMS_SCHEMA,
        )
        .repartition("days")
        .mapInArrow(_merge_daily_sums, _DAILY_SUMS_SCHEMA)
        .toArrow()
        .sort_by([("days", "descending")])
    )
    n = len(coefficients)
    loss = 0.0
    gradient = np.zeros(n)
    hessian = np.zeros((n, n))
    at_risk, shift = np.zeros((n + 1, n + 1)), -np.inf
    for row in daily_sums.to_pylist():
        prev_shift = shift
        shift = max(shift, row["shift"])
        at_risk *= np.exp(prev_shift - shift)
        at_risk += np.exp(row["shift"] - shift) * np.reshape(
            row["at_risk"], at_risk.shape
        )
        (n_events, *event_feature_sums), moments = (
            row["leaving"],
            at_risk / at_risk[0, 0],
        )
        loss += (
            n_events * (np.log(at_risk[0, 0]) + shift)
            - coefficients @ event_feature_sums
        )
        gradient += n_events * moments[0, 1:] - event_feature_sums
        hessian += n_events * (
            moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        )
    return loss, gradient, hessian


def _compute_daily_sums(
    batch: pa.RecordBatch, coefficients: np.ndarray
) -> pa.RecordBatch:
    """Per day, sum (1, x) over users who left and its hazard-weighted outer product over all users.

    Hazards are divided by the daily maximum, `exp(shift)`, to prevent overflow.
    """
    batch = batch.sort_by("days")
    days, start_indices = np.unique(batch["days"], return_index=True)
    design_matrix = np.insert(as_matrix(batch["values"]), 0, 1, axis=1)
    columns = (
        design_matrix,
        design_matrix[:, 1:] @ coefficients,
        np.asarray(batch["has_left"]),
    )
    sums = [
        (day, risk.max(), ((x.T * np.exp(risk - risk.max())) @ x).ravel(), has_left @ x)
        for day, x, risk, has_left in zip(
            days, *(np.split(c, start_indices[1:]) for c in columns)
        )
    ]
    return _to_record_batch(sums)


def _merge_daily_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's `_compute_daily_sums` results into one row per day."""
    totals: dict[np.int32, tuple] = {}
    for batch in batches:
        scalar_columns = (batch[name].to_numpy() for name in ("days", "shift"))
        for day, shift, at_risk, event_sums in zip(
            *scalar_columns, *map(as_matrix, batch.columns[2:])
        ):
            prev_shift, prev_at_risk, prev_event_sums = totals.get(day, (-np.inf, 0, 0))
            max_shift = max(shift, prev_shift)
            at_risk = (
                np.exp(shift - max_shift) * at_risk
                + np.exp(prev_shift - max_shift) * prev_at_risk
            )
            totals[day] = (max_shift, at_risk, event_sums + prev_event_sums)
    if totals:
        yield _to_record_batch([(day, *sums) for day, sums in totals.items()])


def _to_record_batch(sums: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(("days", "shift", "at_risk", "leaving"), zip(*sums)))
    )
