"""Model validation and comparison experiments. `df` must come from `repartition_deterministically`."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.ml.forest import (
    SEED,
    Forest,
    ForestSettings,
    fit_model,
    max_concurrent_fits,
    training_examples,
)
from poolpulse.ml.matrix import FEATURES, repartition_deterministically
from poolpulse.ml.scaling import Scaling
from poolpulse.operators.metrics import (
    CONFUSION_CELLS,
    accuracy_and_auc,
    compute_confusion_counts,
    with_classification_metrics,
)
from poolpulse.operators.ordered import with_running_totals
from poolpulse.operators.skew import ensure_min_partitions
from poolpulse.scratch import materialize
from poolpulse.session import run_concurrently
from poolpulse.sources.tables import create_small_dataframe

_TIMING_FEATURES = ("dtime_lb", "dtime_pay")
_NETWORK_FEATURES = ("pool_users", "overlap_ratio")
ABLATIONS = {
    "all": (),
    "no_timing": _TIMING_FEATURES,
    "no_network": _NETWORK_FEATURES,
    "neither": _TIMING_FEATURES + _NETWORK_FEATURES,
}


def _run_trials(
    df: DataFrame, run_trial: Callable[..., DataFrame], trial_keys: Sequence
) -> DataFrame:
    """Run the trials concurrently, materialize each result, and union the results."""
    results = run_concurrently(
        df.sparkSession,
        lambda key: materialize(run_trial(key)),
        trial_keys,
        max_concurrent_fits(df),
    )
    return reduce(DataFrame.unionByName, results)


def out_of_time_validation(df: DataFrame) -> DataFrame:
    """Evaluate a forest on each sign-up year, after fitting it and its scaling on earlier years."""
    df = df.select("*", *aliased_columns(test_year="year(date_in)"))
    year_counts = dict(df.groupBy("test_year").count().collect())
    test_years = sorted(year_counts)[1:]
    train_sizes_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                year,
                sum(n for signup_year, n in year_counts.items() if signup_year < year),
            )
            for year in test_years
        ],
        "test_year int, n_train bigint",
    )

    def run_trial(year: int) -> DataFrame:
        train_df = df.where(f"test_year < {year}")
        forest = Forest.fit(train_df, Scaling.fit(train_df, FEATURES))
        scored_df = forest.score(df.where(f"test_year = {year}"))
        return scored_df.selectExpr("test_year", "label AS outcome", "score")

    # With no test years, fall back to year 0, which matches no rows and gives an empty result.
    metrics_df = accuracy_and_auc(
        _run_trials(df, run_trial, test_years or [0]), ["test_year"]
    )
    test_count_cols = aliased_columns(n_test="n_cases", n_test_engaged="n_positive")
    return train_sizes_df.join(
        metrics_df.select("test_year", *test_count_cols, "accuracy", "auc"), "test_year"
    )


def feature_group_ablation(
    df: DataFrame, variants: Mapping[str, Sequence[str]] = ABLATIONS
) -> DataFrame:
    """Refit the forest without each feature group; `auc_loss` is relative to the first variant."""
    scaling = Scaling.fit(df, FEATURES)

    def run_trial(variant: str) -> DataFrame:
        variant_scaling = scaling.without(variants[variant])
        scored_df = Forest.fit(df.where("NOT is_test"), variant_scaling).score(
            df.where("is_test")
        )
        return scored_df.select(
            F.lit(variant).alias("variant"), *aliased_columns(outcome="label"), "score"
        )

    predictions_df = _run_trials(df, run_trial, list(variants))
    feature_counts = [
        (name, len(scaling.without(excluded).features))
        for name, excluded in variants.items()
    ]
    return create_small_dataframe(
        df.sparkSession, feature_counts, "variant string, n_features int"
    ).join(
        _with_auc_loss(predictions_df, "variant", baseline=next(iter(variants))),
        "variant",
        "left",
    )


def point_in_time_validation(df: DataFrame, as_of_features_df: DataFrame) -> DataFrame:
    """Refit the forest on the network features as of each user's second payment.

    Whole-history pool sizes count users who joined later, which is unknown at prediction time.
    `auc_loss` is the part of the reported AUC that comes from this data leakage.
    """
    as_of_cols = {
        "pool_users": F.expr("DOUBLE(pool_users_then)"),
        "overlap_ratio": F.expr(
            "coalesce(try_divide(com_pool_users_then, pool_users_then), 0D)"
        ),
    }
    point_in_time_df = (
        df.join(as_of_features_df, "user_id")
        .withColumns(as_of_cols)
        .select(*df.columns)
    )
    variants = {
        "whole_history": df,
        "point_in_time": repartition_deterministically(point_in_time_df, df.count()),
    }

    def run_trial(variant: str) -> DataFrame:
        variant_df = variants[variant]
        forest = Forest.fit(
            variant_df.where("NOT is_test"), Scaling.fit(variant_df, FEATURES)
        )
        scored_df = forest.score(variant_df.where("is_test"))
        return scored_df.select(
            F.lit(variant).alias("variant"), *aliased_columns(outcome="label"), "score"
        )

    return _with_auc_loss(
        _run_trials(df, run_trial, list(variants)), "variant", "whole_history"
    )


def permutation_importance(forest: Forest, df: DataFrame) -> DataFrame:
    """Compute the drop in test AUC when one feature at a time is permuted across users.

    Unlike impurity importance, this does not favour high-cardinality features, which may be noise.
    Test rows are ordered by hash, and values are permuted by a circular shift of one row.
    """
    features = forest.features
    hash_order = [F.expr("xxhash64('ring', user_id)"), "user_id"]
    numbered_df = materialize(
        with_running_totals(df.where("is_test"), [], hash_order, place="1L")
    )
    shifted_df = numbered_df.select(
        *aliased_columns(place="place % place_total + 1", lent="struct(*)")
    )
    permutation_exprs = {
        name: f"IF(feature = '{name}', lent.{name}, {name})" for name in features
    }
    permuted_df = (
        ensure_min_partitions(materialize(numbered_df.join(shifted_df, "place")))
        .select("*", *aliased_columns(feature=f"explode(array{('none', *features)})"))
        .select("feature", *aliased_columns(outcome="label", **permutation_exprs))
    )
    predictions_df = materialize(
        forest.score(permuted_df).select("feature", "outcome", "score")
    )
    return _with_auc_loss(predictions_df, "feature", baseline="none").where(
        "feature != 'none'"
    )


def _with_auc_loss(
    predictions_df: DataFrame, group_col: str, baseline: str
) -> DataFrame:
    """Return each group's accuracy, AUC and AUC loss relative to the `baseline` group."""
    metrics_df = materialize(
        accuracy_and_auc(predictions_df, [group_col]).select(
            group_col, "accuracy", "auc"
        )
    )
    baseline_auc = metrics_df.where(F.col(group_col) == baseline).select("auc").scalar()
    return metrics_df.withColumn("auc_loss", baseline_auc - F.col("auc"))


def compare_classifiers(df: DataFrame) -> DataFrame:
    """Evaluate the forest and four simpler classifiers on the test set, with fixed hyperparameters."""
    estimators: dict[str, Estimator] = {
        "random_forest": ForestSettings().estimator(),
        "decision_tree": DecisionTreeClassifier(
            maxDepth=5, minInstancesPerNode=10, seed=SEED
        ),
        "logistic_regression": LogisticRegression(regParam=0.001),
        "linear_svm": LinearSVC(regParam=0.001, maxIter=30, tol=1e-4),
        "gaussian_naive_bayes": NaiveBayes(modelType="gaussian"),
    }
    preprocessor = Scaling.fit(df, FEATURES).transformer()
    train_df = training_examples(df.where("NOT is_test"), preprocessor)
    test_df = training_examples(df.where("is_test"), preprocessor).withColumnRenamed(
        "label", "outcome"
    )
    classes = [label for (label,) in train_df.select("label").distinct().collect()]

    def run_trial(name: str) -> DataFrame:
        if len(classes) == 2:
            predictions_df = fit_model(estimators[name], train_df).transform(test_df)
        else:
            predictions_df = test_df.select(
                "*", *aliased_columns(prediction=str(max(classes, default=0)))
            )
        confusion_df = compute_confusion_counts(predictions_df, [], "prediction")
        return confusion_df.select(*aliased_columns(model_name=f"'{name}'"), "*")

    return with_classification_metrics(
        _run_trials(df, run_trial, list(estimators))
    ).select(
        "model_name",
        *aliased_columns(n_rows=f"{df.count()}L"),
        *CONFUSION_CELLS,
        "accuracy",
        "mcc",
    )


def fit_logistic_baseline(df: DataFrame) -> DataFrame:
    """Fit a logistic regression on z-scores and return its coefficients and odds ratios.

    Both are null if only one class occurs. The objective is the summed log loss plus half the
    squared coefficients. MLlib averages the loss, so the same optimum needs an L2 penalty of 1 / n.
    """
    class_sizes = dict(df.groupBy("label").count().collect())
    terms = [*FEATURES, "intercept"]
    records = [(term, None, None) for term in terms]
    if len(class_sizes) == 2:
        estimator = LogisticRegression(
            regParam=1 / sum(class_sizes.values()),
            standardization=False,
            tol=1e-7,
            maxIter=500,
        )
        model = estimator.fit(
            training_examples(df, Scaling.fit(df, FEATURES).transformer())
        )
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
        records = [
            (term, value, math.exp(value)) for term, value in zip(terms, coefficients)
        ]
    return create_small_dataframe(
        df.sparkSession, records, "term string, coefficient double, odds_ratio double"
    )
