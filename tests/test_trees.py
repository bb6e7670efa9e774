"""Test level-wise forest training against an exhaustive split search in plain Python."""

import math
from dataclasses import replace

import numpy as np
import pytest

from poolpulse.ml.forest import ForestSettings
from poolpulse.ml.matrix import FEATURES
from poolpulse.ml.scaling import Scaling
from poolpulse.plans import models
from poolpulse.plans.models_sql import MODEL_MATRIX
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, run_sql

FEATURE_NAMES = ["a", "b", "c", "d"]
NO_SCALING = Scaling.none(FEATURE_NAMES)
FOREST_SETTINGS = [
    ForestSettings(3, 5, True, "gini", 2),
    ForestSettings(4, 3, False, "entropy", 4),
]


def compute_impurity(labels, criterion):
    class_probs = [p for p in (labels.mean(), 1 - labels.mean()) if p]
    return sum(
        p * (1 - p) if criterion == "gini" else -p * math.log2(p) for p in class_probs
    )


def grow_tree_reference(x, y, settings, get_candidate_features, node_id=1):
    """Yield each node's ID, depth, row count, positive count, impurity, feature and threshold."""
    depth, splits = node_id.bit_length() - 1, []
    for feature in (
        get_candidate_features(node_id)
        if depth < settings.max_depth and len(set(y)) > 1
        else []
    ):
        values = np.unique(x[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            child_labels = y[x[:, feature] <= threshold], y[x[:, feature] > threshold]
            cost = sum(
                len(labels) * compute_impurity(labels, settings.criterion)
                for labels in child_labels
            ) / len(y)
            splits.append((cost, feature, threshold))
    min_cost = min(splits, default=[0])[0]
    feature, threshold = min(
        (s[1:] for s in splits if s[0] <= min_cost + 1e-12), default=(None, None)
    )
    yield node_id, depth, len(y), y.sum(), compute_impurity(
        y, settings.criterion
    ), feature, threshold
    for side in (0, 1) if splits else ():
        mask = (x[:, feature] > threshold) == side
        yield from grow_tree_reference(
            x[mask], y[mask], settings, get_candidate_features, 2 * node_id + side
        )


def make_training_df(spark, x, y):
    records = [
        (user_id, int(label), *values)
        for user_id, (label, values) in enumerate(zip(y, x))
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    return create_small_dataframe(
        spark, records, f"user_id bigint, label int, {feature_schema}"
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return low-cardinality data for lossless binning, with a duplicate feature to force tied splits."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, [30, 12, 2], (400, 3))[:, [0, 1, 1, 2]] / 4
    return make_training_df(
        spark, x.tolist(), x[:, 0] * x[:, 1] + 8 * x[:, 3] > rng.normal(6, 3, 400)
    )


def test_exact_split_trees_match_reference_on_sample_tables(spark, small_dir):
    matrix = np.array(run_sql(small_dir, MODEL_MATRIX)[1], float)
    expected = []
    for criterion in ("gini", "entropy"):
        settings = ForestSettings(9, 1, False, criterion, 14)
        nodes = grow_tree_reference(
            matrix[:, 2:], matrix[:, 1], settings, lambda _: range(14)
        )
        for *node_stats, feature, threshold in nodes:
            expected.append(
                (
                    criterion,
                    *node_stats,
                    None if threshold is None else FEATURES[feature],
                    threshold,
                )
            )
    assert_same_rows(models.exact_split_trees(spark, small_dir).collect(), expected)
