"""Test the Cox model against a NumPy reference for the gradient and concordance index."""

from datetime import timedelta

import numpy as np
import pytest

from poolpulse.ml.matrix import FEATURES
from poolpulse.ml.scaling import Scaling
from poolpulse.ml.survival import estimate_hazard_ratios
from poolpulse.plans import models
from poolpulse.plans.activity_sql import OBSERVATION_HORIZON
from poolpulse.plans.models_sql import MODEL_MATRIX
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import run_sql

SURVIVAL_SCHEMA = "days int, has_left boolean, a double, b double"
NO_SCALING = Scaling.none(["a", "b"])


def assert_is_optimal(rows, x, durations, churned):
    coefficients = np.array([row.coefficient for row in rows])
    risk = x @ coefficients
    gradient = coefficients.copy()
    for event_idx in np.flatnonzero(churned):
        at_risk = durations >= durations[event_idx]
        weights = np.exp(risk[at_risk] - risk[at_risk].max())
        gradient += np.average(x[at_risk], axis=0, weights=weights) - x[event_idx]
    assert np.abs(gradient).max() < 1e-6
    pair_signs = np.sign(risk[:, None] - risk)[
        churned[:, None] & (durations[:, None] < durations)
    ]
    for row in rows:
        assert row.hazard_ratio == pytest.approx(np.exp(row.coefficient))
        assert row[3:] == (
            len(durations),
            churned.sum(),
            pytest.approx((pair_signs.mean() + 1) / 2),
        )


def test_recovers_true_coefficients_with_ties_censoring_and_outlier(spark, many_blocks):
    rng = np.random.default_rng(1)
    x = rng.integers(-1, 2, (900, 2)).astype(float)
    event_times = rng.exponential(30 * np.exp(-x[:, 0]))
    censor_times = rng.uniform(0, 90, 900)
    durations = np.minimum(event_times, censor_times).astype(int)
    churned = event_times < censor_times
    x[0], durations[0], churned[0] = (-3000, 0), 500, True
    survival_df = create_small_dataframe(
        spark, zip(durations.tolist(), churned.tolist(), *x.T.tolist()), SURVIVAL_SCHEMA
    )
    rows = sorted(
        estimate_hazard_ratios(survival_df.repartition(3), NO_SCALING).collect()
    )
    assert [row.coefficient for row in rows] == pytest.approx([1, 0], abs=0.15)
    assert_is_optimal(rows, x, durations, churned)


@pytest.mark.parametrize("records", [[], [(3, False, 1.0, 2.0), (0, False, 2.0, 2.0)]])
def test_hazard_ratios_are_one_without_churn_events(spark, records):
    rows = estimate_hazard_ratios(
        create_small_dataframe(spark, records, SURVIVAL_SCHEMA), NO_SCALING
    ).collect()
    assert sorted(rows) == [(name, 0, 1, len(records), 0, None) for name in "ab"]


def test_hazard_ratios_match_reference_on_sample_tables(spark, medium_dir):
    _, users = run_sql(
        medium_dir,
        f"""SELECT created_at, last_sign_in_at, horizon - INTERVAL 90 DAY, {", ".join(FEATURES)}
            FROM ({MODEL_MATRIX}) JOIN platform_users ON id = user_id, ({OBSERVATION_HORIZON})""",
    )
    x = np.array([user[3:] for user in users], float)
    survival_records = [
        (
            z_scores,
            (min(last_sign_in_at, cutoff) - created_at) // timedelta(1),
            last_sign_in_at < cutoff,
        )
        for z_scores, (created_at, last_sign_in_at, cutoff, *_) in zip(
            (x - x.mean(0)) / x.std(0), users
        )
        if last_sign_in_at and created_at <= min(last_sign_in_at, cutoff)
    ]
    rows = {
        row.feature: row for row in models.leaving_hazards(spark, medium_dir).collect()
    }
    assert_is_optimal(
        [rows[feature] for feature in FEATURES], *map(np.array, zip(*survival_records))
    )
