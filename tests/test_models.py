"""Check models for held-out accuracy, invariants and agreement with NumPy reference results."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from poolpulse.ml import exploration, studies
from poolpulse.ml.forest import Forest, ForestSettings
from poolpulse.ml.matrix import FEATURES, NUMERIC_FEATURES
from poolpulse.ml.scaling import Scaling
from poolpulse.operators.labels import GapViolationError
from poolpulse.plans import models
from poolpulse.plans.stages import PipelineStages
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import pairwise_auc

SMALL_FOREST_SETTINGS = ForestSettings(max_depth=4, n_trees=8)


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    return PipelineStages.read(spark, medium_dir)


@pytest.fixture(scope="module")
def run(spark, medium_dir, stages):
    """Return a query runner for the sample tables that reuses one labelled table across tests."""

    def run_query(query, **options):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(PipelineStages, "read", lambda *_, **__: stages)
            return query(spark, medium_dir, **options).toPandas()

    return run_query


@pytest.fixture(scope="module")
def matrix(stages):
    return stages.model_rows.toPandas().set_index("user_id").sort_index()


@pytest.fixture(scope="module")
def predictions(run):
    return run(models.forest_predictions).set_index("user_id").sort_index()


def z_scores(matrix, features):
    values = matrix[list(features)].to_numpy(dtype=float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def test_split_is_unbiased_by_label_and_user_id(run, matrix):
    split = run(models.train_test_split).set_index("user_id").sort_index()
    assert split.equals(matrix[["label", "is_test"]])
    half = len(split) // 2
    for group in (
        split[split.label == 0],
        split[split.label == 1],
        split[:half],
        split[half:],
    ):
        assert abs(group.is_test.sum() - 0.3 * len(group)) <= 2 * len(group) ** 0.5


def test_folds_are_balanced_within_each_label(run, matrix):
    folds = run(models.stratified_folds).set_index("user_id").sort_index()
    assert folds.fold.isna().equals(matrix.is_test)
    for _, sizes in folds.groupby(["label", "fold"]).size().groupby("label"):
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


def test_forest_predicts_held_out_users(predictions):
    test_df = predictions[predictions.is_test]
    assert pairwise_auc(list(zip(test_df.label, test_df.score))) >= 0.72
    assert predictions.score.between(0, 1).all()
    assert (predictions.prediction == (predictions.score > 0.5)).all()


def score_with_small_forest(df):
    forest = Forest.fit(
        df.where("NOT is_test"), Scaling.fit(df, FEATURES), SMALL_FOREST_SETTINGS
    )
    return dict(forest.score(df).select("user_id", "score").collect())


def test_scores_are_independent_of_partitioning_and_test_labels(stages, configure):
    expected = score_with_small_forest(stages.rows_for_fitting())
    configure(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    df = replace(stages, payments=stages.payments.repartition(5)).rows_for_fitting()
    flipped_df = df.withColumn("label", F.expr("IF(is_test, 1 - label, label)"))
    assert score_with_small_forest(flipped_df) == expected


def test_reloaded_forest_scores_match_in_session_with_observations(
    spark, stages, tmp_path
):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    stages.model_rows.write.parquet(f"{tmp_path}/rows")
    df = session.read.parquet(f"{tmp_path}/rows")
    forest = Forest.fit(df, Scaling.fit(df, FEATURES), SMALL_FOREST_SETTINGS)
    forest.save(f"{tmp_path}/model")
    loaded = Forest.load(f"{tmp_path}/model")
    assert loaded.features == list(FEATURES)
    assert loaded.score(df).collect() == forest.score(df).collect()


def test_handles_single_class_and_empty_training_sets(stages):
    df = stages.model_rows.where("label = 0")
    assert set(score_with_small_forest(df).values()) == {0.0}
    assert set(score_with_small_forest(df.where("is_test")).values()) == {0.5}
    assert {row.coefficient for row in studies.fit_logistic_baseline(df).collect()} == {
        None
    }
    assert {(r.accuracy, r.mcc) for r in studies.compare_classifiers(df).collect()} == {
        (1, 0)
    }


def test_engineered_features_dominate_importance(run):
    ranked = (
        run(models.feature_importance)
        .sort_values("importance_rank")
        .set_index("feature")
    )
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert (
        ranked.importance[
            ["dtime_lb", "dtime_pay", "pool_users", "overlap_ratio"]
        ].sum()
        > 0.5
    )
    assert ranked.display_name["pool_category_charity"] == "Category: Charity"


def test_feature_that_determines_label_ranks_first(spark, stages):
    df = stages.rows_for_fitting().withColumn("label", F.expr("INT(tot_spent > 50)"))
    settings = replace(SMALL_FOREST_SETTINGS, max_features=14)
    forest = Forest.fit(df.where("NOT is_test"), Scaling.fit(df, FEATURES), settings)
    assert (
        forest.importances(spark).where("importance_rank = 1").first().feature
        == "tot_spent"
    )
    losses = {
        r.feature: r.auc_loss
        for r in studies.permutation_importance(forest, df).collect()
    }
    assert losses.keys() == set(FEATURES)
    assert losses.pop("tot_spent") > 0.4 and max(map(abs, losses.values())) < 0.02


def test_contributions_sum_to_score(run, predictions, matrix):
    explanations = run(models.prediction_explanations)
    by_user = explanations.groupby("user_id")
    assert set(by_user.size()) == {14}
    assert np.allclose(
        by_user.contribution.sum() + by_user.base_score.first(), predictions.score
    )
    assert np.allclose(by_user.score.first(), predictions.score)
    top_ranked = (
        explanations[explanations.contribution_rank == 1]
        .set_index("user_id")
        .sort_index()
    )
    max_abs_contribution = (
        explanations.contribution.abs().groupby(explanations.user_id).max()
    )
    assert np.array_equal(top_ranked.contribution.abs(), max_abs_contribution)
    values = explanations.pivot(
        index="user_id", columns="feature", values="feature_value"
    )
    assert np.array_equal(values[list(FEATURES)], matrix[list(FEATURES)])


def test_grid_search(run):
    result = run(models.grid_search)
    assert sorted(zip(result.max_depth, result.max_features)) == [
        (3, 3),
        (3, 14),
        (9, 3),
        (9, 14),
    ]
    assert np.allclose(
        np.stack(result.fold_accuracy).mean(axis=1), result.mean_accuracy
    )
    assert result[result.is_best].mean_accuracy.tolist() == [result.mean_accuracy.max()]
    assert result.mean_accuracy.max() >= 0.66


def test_importance_mean_and_std_match_saved_trees(spark, stages, tmp_path):
    df = stages.rows_for_fitting()
    forest = Forest.fit(df, Scaling.fit(df, FEATURES), SMALL_FOREST_SETTINGS)
    forest.trees.save(f"{tmp_path}/trees")
    gains = np.zeros((SMALL_FOREST_SETTINGS.n_trees, len(FEATURES)))
    for tree_id, node in spark.read.parquet(f"{tmp_path}/trees/data").collect():
        if node.leftChild >= 0:
            gains[tree_id, node.split.featureIndex] += node.gain * sum(
                node.impurityStats
            )
    shares = gains / gains.sum(axis=1, keepdims=True)
    result = (
        forest.importances(spark).toPandas().set_index("feature").loc[list(FEATURES)]
    )
    assert np.allclose(result.importance, shares.mean(axis=0))
    assert np.allclose(
        result.importance_std**2, (shares**2).mean(axis=0) - shares.mean(axis=0) ** 2
    )


def test_hyperparameters_are_applied_to_fitted_trees(stages):
    df = stages.rows_for_fitting()
    settings = ForestSettings(
        2, 3, bootstrap=False, criterion="entropy", max_features=14
    )
    model = Forest.fit(df, Scaling.fit(df, FEATURES), settings).trees
    assert model.getImpurity() == "entropy" and [
        tree.depth for tree in model.trees
    ] == [2, 2, 2]
    # Without bootstrapping or feature subsampling, all trees are identical.
    assert len({tuple(tree.featureImportances) for tree in model.trees}) == 1


def test_scaling_handles_values_that_overflow_when_squared(spark):
    df = create_small_dataframe(
        spark, [(1e200, 1.0), (0.0, 3.0)] * 2, "x double, y double"
    )
    z_score_expr = Scaling.fit(df, ["x", "y"]).z_array()
    assert np.allclose(
        [row[0] for row in df.selectExpr(z_score_expr).collect()],
        [[1, -1], [-1, 1]] * 2,
    )


def test_evaluation_is_saved_and_overwritten_on_rerun(run, spark, tmp_path):
    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}").toPandas()

    run(
        models.train_and_evaluate,
        candidates=[SMALL_FOREST_SETTINGS],
        output_dir=str(tmp_path),
    )
    assert len(read_output("grid_search")) == 1
    report = run(models.train_and_evaluate, output_dir=str(tmp_path))
    assert report.auc[0] >= 0.72 and read_output("metrics").equals(report)
    expected_counts = dict(
        grid_search=4, class_balance=4, confusion_matrix=4, importances=14
    )
    assert {name: len(read_output(name)) for name in expected_counts} == expected_counts
    assert len(read_output("scores")) == report.n_rows[0]
    curve = read_output("roc_curve").sort_values(["fpr", "tpr"])
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(report.auc[0])


def test_report_sections_describe_same_model(spark, medium_dir, run, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/evaluation_report")
    models.evaluation_report(
        spark, medium_dir, [SMALL_FOREST_SETTINGS], output_dir=str(tmp_path)
    )
    report = spark.read.parquet(f"{tmp_path}/evaluation_report").toPandas()
    classes, confusion, importance, roc, summary = (
        section_df.pivot(index="item", columns="measure", values="value")
        for _, section_df in report.groupby("section")
    )
    summary = summary.loc["all"]
    roc = roc.rename(index=int).sort_index()
    expected_metrics = run(
        models.train_and_evaluate, candidates=[SMALL_FOREST_SETTINGS]
    )
    assert summary.to_dict() == expected_metrics.iloc[0].to_dict()
    assert classes.loc["model"].tolist() == [
        summary.n_engaged,
        summary.n_rows - summary.n_engaged,
    ]
    assert confusion.n_cases.to_dict() == summary[["tn", "fp", "fn", "tp"]].to_dict()
    assert np.trapezoid(roc.tpr, roc.fpr) == pytest.approx(summary.auc)
    assert roc[roc.threshold > 0.5].iloc[-1][["tp", "fp"]].tolist() == [
        summary.tp,
        summary.fp,
    ]
    assert sorted(importance.importance_rank) == list(range(1, 15))


def test_report_supports_strict_mode_and_cohort_bound(spark, messy_dir, tmp_path):
    with pytest.raises(GapViolationError):
        models.evaluation_report(
            spark, messy_dir, output_dir=str(tmp_path), strict=True
        )
    assert not list(tmp_path.iterdir())
    empty_cohort_df = models.evaluation_report(
        spark, messy_dir, cohort_bound=-99, strict=True
    )
    assert [
        row.value for row in empty_cohort_df.where("section = 'classes'").collect()
    ] == [0] * 4


def test_new_user_scoring_ranks_by_risk_and_overwrites_output(
    run, spark, matrix, tmp_path
):
    spark.range(-5, 0).toDF("user_id").write.parquet(f"{tmp_path}/new_user_scores")
    (tmp_path / "models" / "000004").mkdir(parents=True)
    scored = run(models.score_new_users, output_dir=str(tmp_path)).sort_values(
        ["score", "user_id"]
    )
    assert spark.read.parquet(f"{tmp_path}/new_user_scores").count() == len(scored)
    assert Forest.load(f"{tmp_path}/models/000005").features == list(FEATURES)
    assert scored.risk_rank.tolist() == list(range(1, len(scored) + 1))
    assert set(scored.user_id) == set(
        matrix.index[matrix.date_in >= scored.signed_up_at.min()]
    )
    assert 80 <= (scored.signed_up_at.max() - scored.signed_up_at.min()).days < 90
    assert pairwise_auc(list(zip(matrix.label[scored.user_id], scored.score))) >= 0.65


def test_out_of_time_validation_trains_on_prior_years(run, matrix):
    users_per_year = Counter(matrix.date_in.dt.year)
    result = run(models.out_of_time_validation).sort_values("test_year")
    assert result[["test_year", "n_train", "n_test"]].to_numpy().tolist() == [
        [2022, users_per_year[2021], users_per_year[2022]],
        [2023, users_per_year[2021] + users_per_year[2022], users_per_year[2023]],
    ]
    assert result.auc.min() >= 0.68


def test_feature_group_ablation(run, predictions):
    result = run(models.feature_group_ablation).set_index("variant")
    test_df = predictions[predictions.is_test]
    assert result.n_features.to_dict() == dict(
        all=14, no_timing=12, no_network=12, neither=10
    )
    assert result.auc["all"] == pytest.approx(
        pairwise_auc(list(zip(test_df.label, test_df.score)))
    )
    assert result.auc_loss["all"] == 0 < result.auc_loss["neither"]


def compute_point_in_time_aucs(df, point_in_time_reach):
    result = studies.point_in_time_validation(df, point_in_time_reach)
    return dict(result.select("variant", "auc").collect())


def test_point_in_time_validation_detects_target_leakage(stages):
    random_label = F.expr("INT(xxhash64('coin', user_id) > 0)")
    df = stages.rows_for_fitting().withColumn("label", random_label)
    df = df.withColumn("pool_users", F.expr("pool_users + 10000 * label"))
    aucs = compute_point_in_time_aucs(df, stages.reach_then)
    assert aucs["whole_history"] > 0.99 and aucs["point_in_time"] == pytest.approx(
        0.5, abs=0.07
    )


def test_model_learns_label_derived_from_point_in_time_feature(stages):
    labels = stages.reach_then.selectExpr(
        "user_id", "INT(pool_users_then > 4) AS label"
    )
    df = stages.model_rows.drop("label").join(labels, "user_id").checkpoint()
    aucs = compute_point_in_time_aucs(df, stages.reach_then)
    assert aucs["point_in_time"] > max(0.99, aucs["whole_history"])


def test_classifier_comparison(run, predictions):
    result = run(models.classifier_comparison).set_index("model_name")
    test_df = predictions[predictions.is_test]
    assert len(result) == 5 and set(result.tp + result.fn) == {test_df.label.sum()}
    assert result.tp["random_forest"] == (test_df.label & test_df.prediction).sum()
    assert result.mcc.min() > 0 and result.mcc["random_forest"] >= 0.3


def test_logistic_baseline_matches_newton_method_optimum(run, matrix):
    x = np.column_stack([z_scores(matrix, FEATURES), np.ones(len(matrix))])
    y = matrix.label.to_numpy()
    penalty = np.diag([1.0] * 14 + [0.0])
    coef = np.zeros(15)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coef))
        coef -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ coef
        )

    def objective(w):
        return (np.logaddexp(0, x @ w) - y * (x @ w)).sum() + w @ penalty @ w / 2

    result = (
        run(models.logistic_baseline).set_index("term").loc[[*FEATURES, "intercept"]]
    )
    assert objective(result.coefficient.to_numpy()) == pytest.approx(
        objective(coef), rel=1e-6
    )
    assert np.allclose(result.odds_ratio, np.exp(result.coefficient))


def test_segments_are_a_k_means_solution(run, matrix):
    result = run(models.user_segments).sort_values("user_id")
    points = z_scores(matrix, NUMERIC_FEATURES)
    assignments = result.segment.to_numpy()
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result.segment.unique().tolist() == [0, 1, 2, 3, 4]
    assert np.allclose(result.distance, distances[np.arange(len(points)), assignments])
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.75 * (points**2).sum()
    assert np.allclose(
        result.segment_engaged_rate, result.groupby("segment").label.transform("mean")
    )


@pytest.mark.parametrize(
    ("rare", "n_segments"), [([1e-7, 2e-7, 3e-7, 1e6], 5), ([1.0], 2)]
)
def test_segment_count_matches_distinct_point_count(spark, rare, n_segments):
    records = [(n, 0, x) for n, x in enumerate([0.0] * 500 + rare)]
    df = create_small_dataframe(spark, records, "user_id bigint, label int, x double")
    rows = exploration.segments(df, ["x"]).collect()
    assert {row.segment for row in rows} == set(range(n_segments))


def test_principal_components_diagonalise_covariance(run, matrix):
    result = run(models.feature_components)
    loadings = result.pivot(index="feature", columns="component", values="loading")
    loadings = loadings.loc[list(NUMERIC_FEATURES)].to_numpy()
    eigenvalues = result.groupby("component").eigenvalue.first()
    covariance = np.cov(z_scores(matrix, NUMERIC_FEATURES).T, bias=True)
    assert (
        np.allclose(loadings.T @ loadings, np.eye(7))
        and eigenvalues.is_monotonic_decreasing
    )
    assert np.allclose(covariance @ loadings, loadings * eigenvalues.to_numpy())
    assert np.allclose(result.variance_share, result.eigenvalue / 7)
