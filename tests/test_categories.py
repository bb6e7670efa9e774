"""Tests for the random forest that fits its pool category vocabulary from the data."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector

from poolpulse.ml.categories import CategoryEncoder, CategoryForest
from poolpulse.ml.forest import ForestSettings
from poolpulse.ml.matrix import NUMERIC_FEATURES
from poolpulse.plans import models
from poolpulse.plans.activity_sql import OBSERVATION_HORIZON
from poolpulse.plans.labels_sql import LABELLED_USERS
from poolpulse.plans.models_sql import IN_MODEL
from poolpulse.sources.tables import CATEGORIES, create_small_dataframe
from tests.helpers import assert_same_rows, pairwise_auc, run_sql

SINGLE_TREE_SETTINGS = ForestSettings(3, 1, False, "gini", 99)


def make_users_df(spark, categories):
    df = create_small_dataframe(
        spark, enumerate(categories * 5), "user_id bigint, pool_category string"
    )
    constant_features = (f"1D AS {feature}" for feature in NUMERIC_FEATURES)
    return df.selectExpr(
        "*", "INT(pool_category <=> 'wedding') AS label", *constant_features
    )


def test_saved_encoder_orders_by_code_point_and_encodes_unknown_as_zeros(
    spark, tmp_path
):
    vocabulary = ["Gift", "gift", "gift ", "￮", "😀"]
    CategoryEncoder(inputCol="pool_category", outputCol="flags").save(
        f"{tmp_path}/stage"
    )
    encoder = CategoryEncoder.load(f"{tmp_path}/stage")
    encoder.fit(make_users_df(spark, ["", None, *reversed(vocabulary)])).save(
        f"{tmp_path}/model"
    )
    users_df = make_users_df(spark, [*vocabulary, "", None, "unseen"])
    for row in PipelineModel.load(f"{tmp_path}/model").transform(users_df).collect():
        assert isinstance(row.flags, SparseVector)
        assert row.flags.toArray().tolist() == [
            category == row.pool_category for category in vocabulary
        ]
    with pytest.raises(ValueError, match="pool_category has over 3"):
        encoder.fit(users_df, {encoder.maxCategories: 3})


def test_reloaded_forest_uses_category_outside_predefined_list(spark, tmp_path):
    train_df = make_users_df(spark, [*CATEGORIES, "wedding", None])
    CategoryForest.learn(train_df, train_df, SINGLE_TREE_SETTINGS).save(
        f"{tmp_path}/model"
    )
    forest = CategoryForest.load(f"{tmp_path}/model")
    scored_df = forest.score(make_users_df(spark, ["wedding", "Wedding", "trip", None]))
    scores = dict(scored_df.select("pool_category", "score").collect())
    assert scores == {"wedding": 1, "Wedding": 0, "trip": 0, None: 0}
    top_feature = forest.importances(spark).where("importance_rank = 1").first()
    assert top_feature[:3] == ("pool_category_wedding", "Category: wedding", 1.0)


@pytest.mark.parametrize("categories, score", [([None], 0.0), ([], 0.5)])
def test_forest_scores_when_trained_without_categories_or_rows(
    spark, tmp_path, categories, score
):
    train_df = make_users_df(spark, categories)
    CategoryForest.learn(train_df, train_df, SINGLE_TREE_SETTINGS).save(
        f"{tmp_path}/model"
    )
    forest = CategoryForest.load(f"{tmp_path}/model")
    assert (
        forest.features == list(NUMERIC_FEATURES) and forest.categories(spark).isEmpty()
    )
    assert forest.score(make_users_df(spark, ["gift"])).first().score == score


def test_vocabulary_is_fitted_on_established_users_only(spark, medium_dir, tmp_path):
    _, users = run_sql(
        medium_dir,
        f"""SELECT user_id, date_in > horizon - INTERVAL 90 DAY, pool_category, churn, {IN_MODEL}
            FROM ({LABELLED_USERS}), ({OBSERVATION_HORIZON})""",
    )
    vocabulary = sorted(
        {category for _, is_new, category, *_ in users if category and not is_new}
    )
    category_index = {category: i for i, category in enumerate(vocabulary)}
    expected = [
        (*user[:3], category_index.get(user[2]), 7 + len(vocabulary))
        for user in users
        if user[4]
    ]
    rows = models.learnt_category_scores(
        spark, medium_dir, output_dir=str(tmp_path)
    ).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert len({row.pool_category for row in rows if row.category_importance}) > 7
    assert spark.read.parquet(f"{tmp_path}/importances").count() == 7 + len(vocabulary)
    labels = {user[0]: user[3] for user in users}
    assert (
        pairwise_auc([(labels[row.user_id], row.score) for row in rows if row.is_new])
        >= 0.68
    )
