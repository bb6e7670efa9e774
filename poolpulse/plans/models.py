"""Model training, tuning, comparison and explanation jobs built on the labelled table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.ml import exploration, matrix, studies, survival, tuning
from poolpulse.ml.categories import CategoryForest
from poolpulse.ml.evaluation import flatten_report, tune_and_evaluate
from poolpulse.ml.explain import explain
from poolpulse.ml.forest import Forest, ForestSettings
from poolpulse.ml.lookalikes import find_lookalikes
from poolpulse.ml.matrix import FEATURES, NUMERIC_FEATURES
from poolpulse.ml.scaling import Scaling
from poolpulse.ml.trees.exact import grow_exactly
from poolpulse.ml.trees.model import GrownForest
from poolpulse.operators import activity, labels, metrics
from poolpulse.plans import jobs
from poolpulse.plans.stages import PipelineStages
from poolpulse.scratch import materialize, create_scratch_folder
from poolpulse.sources.csv_exports import export_tables
from poolpulse.sources.tables import EXPORTED_TABLES, read_tables


def build_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unscaled model matrix: a label, seven numeric features and seven category flags.

    One row per labelled user with at least one pool co-member and no missing features.
    """
    return matrix.model_matrix(PipelineStages.read(spark, data_dir).labelled)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance before and after applying the model row filter.

    Returns four rows: one per class for all labelled users, and one per class for model rows.
    """
    return matrix.compute_class_balance(PipelineStages.read(spark, data_dir).reach)


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the pool categories found in the data, including misspelt ones.

    One row per labelled user and category. A null category is encoded as all zeros.
    """
    return matrix.one_hot_encode(
        PipelineStages.read(spark, data_dir, single_read=True).kept
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores used by the models alongside the raw feature values.

    One row per model row and feature. The mean and population standard deviation are computed over
    all model rows.
    """
    model_df = PipelineStages.read(spark, data_dir).model_rows
    return Scaling.fit(model_df, FEATURES).long_table(model_df)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 30% of model rows to the test set by hashing the user id.

    All jobs use the same split.
    """
    model_users_df = PipelineStages.read(spark, data_dir).reach.where(
        matrix.MODEL_ROW_FILTER
    )
    return matrix.with_train_test_split(
        model_users_df.selectExpr("user_id", "churn AS label")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a cross-validation fold from 0 to 4; test rows get null.

    Within each label, fold sizes differ by at most one row.
    """
    return matrix.with_stratified_folds(
        materialize(train_test_split(spark, data_dir))
    ).drop("is_test")


def _fit_default_forest(spark: SparkSession, data_dir: str) -> tuple[Forest, DataFrame]:
    model_df = PipelineStages.read(spark, data_dir).rows_for_fitting()
    return (
        Forest.fit(model_df.where("NOT is_test"), Scaling.fit(model_df, FEATURES)),
        model_df,
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each model user's retention probability with the default random forest.

    The forest has 100 trees of depth 9 and is fitted on the training set only.
    """
    forest, model_df = _fit_default_forest(spark, data_dir)
    return forest.score(model_df).select(
        "user_id", "label", "is_test", "score", "prediction"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impurity-based feature importances for the default forest.

    One row per feature with its share of the impurity decrease, the standard deviation of that
    share across trees, and its rank.
    """
    forest, _ = _fit_default_forest(spark, data_dir)
    return forest.importances(spark)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default forest's permutation importances on the test set.

    One row per feature with the test accuracy and AUC after permuting its values.
    """
    return studies.permutation_importance(*_fit_default_forest(spark, data_dir))


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each of the default forest's scores into feature contributions.

    One row per model user and feature. A positive `contribution` raises the retention probability,
    and `base_score` plus a user's contributions equals their `score`.
    """
    return explain(*_fit_default_forest(spark, data_dir))


def exact_split_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision tree rules for classifying engagement, with thresholds in raw feature units.

    Fits one tree of depth 9 per criterion on all model rows, using every midpoint between adjacent
    values as a candidate split. One row per node: rows at or below `threshold` go from node n to
    2n, and the rest to 2n + 1.
    """
    scaling = Scaling.none(FEATURES)
    configs = [
        ForestSettings(9, 1, False, criterion, len(FEATURES))
        for criterion in ("gini", "entropy")
    ]
    tree_nodes = grow_exactly(
        PipelineStages.read(spark, data_dir).model_rows, scaling, configs
    )
    gini_df, entropy_df = (
        GrownForest(config, scaling, nodes)
        .rules(spark)
        .select(F.lit(config.criterion).alias("criterion"), "*")
        for config, nodes in zip(configs, tree_nodes)
    )
    return gini_df.unionByName(entropy_df).drop("tree")


def grid_search(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ForestSettings] = tuning.QUICK_GRID,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune the forest's hyperparameters by cross-validation on the training set only.

    One row per candidate with its five fold accuracies. The best model is refitted on all training
    rows and saved under `<output_dir>/models`. `tuning.FULL_GRID` contains 576 candidates.
    """
    model_df = PipelineStages.read(spark, data_dir).rows_for_fitting(folds=True)
    search, best_model = tuning.tune(
        model_df, Scaling.fit(model_df, FEATURES), candidates
    )
    best_model.save(
        jobs.next_model_path(
            spark, output_dir or create_scratch_folder(spark, "search")
        )
    )
    return search.table(spark)


def full_grid_search(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ForestSettings] = tuning.FULL_GRID,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Search the full grid of 576 candidates and evaluate the best model on the test set.

    One row per candidate as in `grid_search`, plus the model row count. Only the best model has a
    `test_auc`. It is refitted on all training rows and, if `output_dir` is set, saved under
    `<output_dir>/models`.
    """
    model_df = PipelineStages.read(spark, data_dir).rows_for_fitting(folds=True)
    search, best_model = tuning.tune(
        model_df, Scaling.fit(model_df, FEATURES), candidates
    )
    if output_dir:
        best_model.save(jobs.next_model_path(spark, output_dir))
    test_scores_df = best_model.score(model_df.where("is_test")).selectExpr(
        "label AS outcome", "score"
    )
    auc_df = metrics.roc_auc(metrics.thresholds(test_scores_df, []), []).select("auc")
    return search.table(spark).select(
        *("max_depth", "n_trees", "bootstrap", "criterion", "max_features"),
        F.lit(model_df.count()).cast("bigint").alias("n_rows"),
        *("fold_accuracy", "mean_accuracy", "is_best"),
        F.when(F.col("is_best"), auc_df.scalar()).alias("test_auc"),
    )


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ForestSettings] = tuning.QUICK_GRID,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune a forest and return its summary metrics on the test set as a single row.

    Overwrites the class count, confusion matrix, ROC curve and importance tables in `output_dir`.
    """
    target_dir = output_dir or create_scratch_folder(spark, "evaluation")
    return jobs.write_evaluation(
        PipelineStages.read(spark, data_dir), target_dir, candidates
    ).metrics


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ForestSettings] = tuning.QUICK_GRID,
    cohort_bound: int | None = None,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return all evaluation metrics for a tuned forest in one long-format table for dashboards.

    One `value` per `section` (classes, summary, confusion, roc or importance), `item` and
    `measure`. Overwrites `<output_dir>/evaluation_report`. With `strict`, any data quality
    violation fails the run before training.
    """
    *activity_dfs, pools_df = read_tables(spark, data_dir, EXPORTED_TABLES)
    stages = PipelineStages(
        *activity.filter_cohort(*activity_dfs, cohort_bound), pools_df
    )
    if strict:
        labels.require_no_violations(stages.violations)
    _, report = tune_and_evaluate(stages.rows_for_fitting(folds=True), candidates)
    report_df = flatten_report(report, matrix.compute_class_balance(stages.labelled))
    target_dir = output_dir or create_scratch_folder(spark, "report")
    return jobs.replace_table(report_df, target_dir, "evaluation_report")


def engagement_end_to_end(
    spark: SparkSession,
    data_dir: str,
    cohort_bound: int | None = None,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the input tables to CSV and run the full `jobs.run_engagement` pipeline on them.

    One row per labelled user. Split, score and prediction are null for users not in the model.
    """
    export_dir = create_scratch_folder(spark, "exports")
    target_dir = output_dir or create_scratch_folder(spark, "run")
    export_tables(spark, data_dir, EXPORTED_TABLES, export_dir)
    return jobs.run_engagement(
        spark, export_dir, target_dir, cohort_bound, strict=strict
    ).select(
        *(
            "user_id",
            "dtime_lb",
            "dtime_pay",
            "pool_users",
            "com_pool_users",
            "tot_spent",
            "churn",
        ),
        *("in_model", "is_test", "score", "prediction"),
    )


def score_new_users(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score users who signed up in the last 90 days, ranked by descending churn risk.

    Fits a forest on all earlier sign-ups, saves it under `<output_dir>/models` and reloads it for
    scoring. Overwrites `<output_dir>/new_user_scores`.
    """
    stages = PipelineStages.read(spark, data_dir)
    target_dir = output_dir or create_scratch_folder(spark, "new-users")
    model_path = jobs.next_model_path(spark, target_dir)
    jobs.fit_on_established(stages, model_path)
    return jobs.score_new_users(stages, model_path, target_dir)


def learnt_category_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each model user's retention probability using a fitted pool category vocabulary.

    The vocabulary, scaler and forest are fitted on established users, saved as one model under
    `<output_dir>/models` and reloaded for scoring. Null and unseen categories have no index or
    importance. If `output_dir` is set, the ranked features overwrite `<output_dir>/importances`.
    """
    stages = PipelineStages.read(spark, data_dir)
    target_dir = output_dir or create_scratch_folder(spark, "categories")
    model_path = jobs.next_model_path(spark, target_dir)
    jobs.fit_with_learnt_categories(stages, model_path)
    forest = CategoryForest.load(model_path)
    if output_dir:
        jobs.replace_table(forest.importances(spark), output_dir, "importances")
    scored_df = forest.score(stages.rows_by_recency)
    return scored_df.join(
        F.broadcast(forest.categories(spark)), "pool_category", "left"
    ).select(
        *("user_id", "is_new", "pool_category", "category_index"),
        *(
            F.lit(len(forest.features)).alias("n_features"),
            "category_importance",
            "score",
        ),
    )


def lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new user's five nearest neighbours among established users, with their outcomes.

    One row per new user and rank, by Euclidean distance over the 14 z-scores. The search is
    approximate: each distance is exact, but may be up to 5% above the true minimum for its rank.
    """
    model_df = PipelineStages.read(spark, data_dir).rows_by_recency
    return find_lookalikes(
        matrix.repartition_deterministically(model_df, model_df.count())
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between new users and the saved forest's training population.

    One row per feature with both groups' means and their Kolmogorov-Smirnov distance.
    """
    return exploration.drift(
        PipelineStages.read(spark, data_dir).rows_by_recency, FEATURES
    )


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for model decay by testing each sign-up year on a model trained on earlier years.

    One row per year, excluding the first.
    """
    return studies.out_of_time_validation(
        PipelineStages.read(spark, data_dir).rows_for_fitting()
    )


def point_in_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the forest's AUC is due to leakage from pool members who joined later.

    Returns two rows: one using network features from the full history, and one using them as of the
    user's second payment.
    """
    stages = PipelineStages.read(spark, data_dir)
    return studies.point_in_time_validation(
        stages.rows_for_fitting(), stages.reach_then
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study to check whether the timing and network features justify their cost.

    Fits four forests on the same split: all features, no timing, no network, and neither group.
    """
    return studies.feature_group_ablation(
        PipelineStages.read(spark, data_dir).rows_for_fitting()
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all model rows as an interpretable baseline.

    One row per feature with the change in retention odds per standard deviation, plus one row for
    the intercept.
    """
    return studies.fit_logistic_baseline(
        PipelineStages.read(spark, data_dir).rows_for_fitting()
    )


def leaving_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's hazard ratio for daily churn risk, per standard deviation.

    One row per feature of a Cox model fitted on established users. Users who signed in within 90
    days of the observation horizon have not churned and are right-censored at the horizon.
    """
    stages = PipelineStages.read(spark, data_dir)
    survival_df = survival.with_survival_times(stages.model_rows, stages.horizon)
    return survival.estimate_hazard_ratios(
        survival_df, Scaling.fit(stages.model_rows, FEATURES)
    )


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with a decision tree, two linear models and naive Bayes.

    One row per model with its test confusion counts, accuracy and Matthews correlation.
    """
    return studies.compare_classifiers(
        PipelineStages.read(spark, data_dir).rows_for_fitting()
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments with k-means, without using the label.

    One row per model user with their segment, distance to its centroid and its engagement rate.
    """
    return exploration.segments(
        PipelineStages.read(spark, data_dir).rows_for_fitting(), NUMERIC_FEATURES
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label.

    One row per ordered pair of the 15 variables. The correlation is null if either is constant.
    """
    return exploration.correlations(
        PipelineStages.read(spark, data_dir).model_rows, [*FEATURES, "label"]
    )


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the seven numeric features to assess their redundancy.

    One row per component and feature, with components ranked by descending explained variance.
    """
    model_df = PipelineStages.read(spark, data_dir).model_rows
    return exploration.principal_components(model_df, NUMERIC_FEATURES)
