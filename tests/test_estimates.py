"""Tests that estimates stay within their stated error bounds of the exact values."""

import random

import numpy as np
import pytest

from poolpulse.operators import sketches
from poolpulse.plans import estimates, estimates_sql
from poolpulse.plans.models_sql import MODEL_MATRIX
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import pairwise_auc, run_sql


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sql", "error"),
    [
        (
            estimates.approx_network_reach,
            estimates_sql.NETWORK_REACH,
            {"rel": 0.05, "abs": 1},
        ),
        (
            estimates.approx_active_payers,
            estimates_sql.ACTIVE_PAYERS,
            {"rel": 0.05, "abs": 1},
        ),
        (estimates.approx_roc_auc, estimates_sql.MONTHLY_ROC_AUC, {"abs": 0.004}),
    ],
    ids=["reach", "payers", "auc"],
)
def test_only_last_column_is_approximate(spark, data_dir, query, sql, error):
    actual = sorted(query(spark, data_dir).collect())
    expected = sorted(run_sql(data_dir, sql)[1])
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], **error
    )


def test_reach_estimate_across_two_large_pools(spark):
    members_df = spark.range(60_000).selectExpr(
        "id AS user_id", "explode(array(2L, 3L)) AS pool_id"
    )
    result_df = sketches.estimate_network_reach(
        members_df.where("user_id % pool_id = 0")
    )
    reach = dict(result_df.selectExpr("user_id % 6", "reach").distinct().collect())
    assert reach == {
        0: pytest.approx(39_999, rel=0.03),
        2: 29_999,
        3: 19_999,
        4: 29_999,
    }


def test_auc_estimate_with_tightly_clustered_scores(spark):
    rng = random.Random(0)
    cases = [
        (label, 0.5 + 1e-12 * rng.gauss(label, 1))
        for label in rng.choices([0, 1], k=6000)
    ]
    cases += [(0, 0.0), (1, 1.0)] + [(rng.randint(0, 1), 0.5) for _ in range(2000)]
    cases_df = create_small_dataframe(spark, cases, "outcome int, score double")
    (result,) = sketches.estimate_auc(cases_df, []).collect()
    assert result.auc == pytest.approx(pairwise_auc(cases), abs=0.004)


def test_feature_quantiles(spark, data_dir):
    columns, rows = run_sql(data_dir, MODEL_MATRIX)
    matrix = dict(zip(dict(columns), np.array(rows, dtype=float).T))
    quantiles = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 2 * 7 * 7
    for label, feature, percentile, n, estimate in quantiles:
        values = matrix[feature][matrix["label"] == label]
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * n - 1
