"""Check metrics and calibration against hand-computed values, their definitions and MLlib."""

import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression

from poolpulse.operators import metrics
from poolpulse.operators.calibration import calibrate, fit_isotonic_runs
from poolpulse.plans.evaluation import calibrate_scores
from poolpulse.plans.evaluation_sql import VALID_CASES
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, pairwise_auc, run_sql

CASES_SCHEMA = "outcome int, score double"


def test_metrics_match_hand_computed_values(spark):
    outcomes = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
    scores = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05]
    cases = create_small_dataframe(spark, zip(outcomes, scores), CASES_SCHEMA)
    expected_cells = [
        (0, 0, 4, 2 / 3),
        (0, 1, 2, 1 / 3),
        (1, 0, 1, 0.25),
        (1, 1, 3, 0.75),
    ]
    assert_same_rows(metrics.confusion_matrix(cases, []).collect(), expected_cells)

    metrics_row = metrics.with_classification_metrics(
        metrics.compute_confusion_counts(cases, [])
    ).first()
    assert metrics_row[-5:] == pytest.approx(
        (0.7, 0.72, 0.7, 0.703030, 0.408248), abs=1e-6
    )
    thresholds = metrics.thresholds(cases, [])
    curve = sorted(metrics.roc_curve(thresholds, []).collect())
    assert len(curve) == 10 and curve[4] == (4, 0.6, 3, 2, 0.75, 1 / 3)
    assert metrics.roc_auc(thresholds, []).first() == (4, 6, 0.8125)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="outcome"
    )
    assert evaluator.setNumBins(0).evaluate(cases) == pytest.approx(0.8125)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.floats(0, 1) | st.just(0.5)), min_size=1)
)
def test_auc_equals_fraction_of_concordant_pairs(spark, records):
    auc_row = metrics.roc_auc(
        metrics.thresholds(create_small_dataframe(spark, records, CASES_SCHEMA), []), []
    ).first()
    assert auc_row.auc == pytest.approx(pairwise_auc(records))


def test_calibration_matches_max_min_formula(spark, messy_dir):
    sql = f"SELECT run_name, score, count(*), sum(outcome) FROM ({VALID_CASES}) GROUP BY ALL"
    counts = sorted(run_sql(messy_dir, sql)[1])
    expected = []
    for run_name in {row[0] for row in counts}:
        _, scores, n, positives = zip(*(row for row in counts if row[0] == run_name))
        for i, score in enumerate(scores):
            rate = max(
                min(
                    Fraction(sum(positives[a:b]), sum(n[a:b]))
                    for b in range(i + 1, len(n) + 1)
                )
                for a in range(i + 1)
            )
            expected.append((run_name, score, n[i], float(rate)))
    assert_same_rows(calibrate_scores(spark, messy_dir).collect(), expected)


def test_calibration_with_tree_merge_matches_mllib(spark, many_blocks):
    rng = random.Random(0)
    scores = [rng.randint(0, 1500) / 1500 for _ in range(3000)]
    cases = create_small_dataframe(
        spark, [(int(rng.random() < abs(s - 0.4)), s) for s in scores], CASES_SCHEMA
    )
    model = IsotonicRegression(featuresCol="score", labelCol="outcome").fit(cases)
    rows = model.transform(calibrate(cases, [], fan_in=3)).collect()
    assert len(rows) == len(set(scores))
    assert [row.calibrated for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )


def test_isotonic_runs_reduce_scores_to_few_levels(spark):
    scores = spark.range(20_000).selectExpr(
        "id / 20000 AS score",
        "BIGINT(rand(0) < score) AS positives",
        "1L AS n_cases",
        "0 AS block",
    )
    levels = fit_isotonic_runs(scores, []).collect()
    assert len(levels) < 300 and sum(level.n_cases for level in levels) == 20_000
