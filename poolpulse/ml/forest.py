"""The random forest that predicts engagement."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.ml.matrix import DISPLAY_NAMES
from poolpulse.ml.scaling import Scaling
from poolpulse.operators.metrics import PREDICTION
from poolpulse.sources.tables import create_small_dataframe

SEED = 0
DEFAULT_SCORE = 0.5
SETTINGS_SCHEMA = """max_depth int, n_trees int, bootstrap boolean, criterion string,
    max_features int"""


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for grid search. `max_features` is the number of features tried per split."""

    max_depth: int = 9
    n_trees: int = 100
    bootstrap: bool = True
    criterion: str = "gini"
    max_features: int = 3

    def __post_init__(self) -> None:
        is_in_range = (
            1 <= self.max_depth <= 30 and min(self.n_trees, self.max_features) >= 1
        )
        if not is_in_range or self.criterion not in ("gini", "entropy"):
            raise ValueError(f"No forest can be grown with {self}.")

    def distinct_trees(self, n_features: int) -> int:
        """Return `n_trees`, or 1 if there is no row or feature sampling to make the trees differ."""
        return self.n_trees if self.bootstrap or self.max_features < n_features else 1

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            maxDepth=self.max_depth,
            numTrees=self.n_trees,
            bootstrap=self.bootstrap,
            impurity=self.criterion,
            featureSubsetStrategy=str(self.max_features),
            seed=SEED,
            cacheNodeIds=True,
        )


def training_examples(
    df: DataFrame, preprocessor: PipelineModel, *extra_cols: str
) -> DataFrame:
    """Return `features` and `label`, marking the label as binary even if only one class occurs."""
    binary_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.col("label").cast("double").alias("label", metadata=binary_metadata)
    return preprocessor.transform(df).select("features", label, *extra_cols)


def fit_model(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit the estimator and drop the model's training summary.

    The summary references the Spark session, which would be serialized with every scoring task. In
    Spark 4.1 that fails once anything in the session has used an `Observation`.
    """
    model = estimator.fit(train_df)
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model


def max_concurrent_fits(df: DataFrame) -> int:
    """Return how many models to fit concurrently on a materialized DataFrame.

    Each fit caches its input, so large inputs are limited to two fits at a time.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(2, min(8, 4 * cores // max(df.rdd.getNumPartitions(), 1)))


@dataclass(frozen=True)
class Forest:
    """A fitted random forest, with the scaling and feature order that it expects.

    If the training set is empty, `trees` is None and every score is `DEFAULT_SCORE`.
    """

    prepare: PipelineModel
    trees: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        scaling: Scaling,
        settings: ForestSettings = ForestSettings(),
    ) -> Forest:
        """Fit on the features of `scaling`.

        The result is reproducible if `train_df` comes from `repartition_deterministically`.
        """
        return cls.fit_prepared(train_df, scaling.transformer(), settings)

    @classmethod
    def fit_prepared(
        cls, train_df: DataFrame, preprocessor: PipelineModel, settings: ForestSettings
    ) -> Forest:
        """Fit on the `features` vector produced by `preprocessor`."""
        if train_df.isEmpty():
            return cls(preprocessor, None)
        return cls(
            preprocessor,
            fit_model(settings.estimator(), training_examples(train_df, preprocessor)),
        )

    @classmethod
    def load(cls, path: str) -> Forest:
        """Load a model written by `save`."""
        stages = PipelineModel.load(path).stages
        trees = (
            stages.pop()
            if isinstance(stages[-1], RandomForestClassificationModel)
            else None
        )
        return cls(PipelineModel(stages), trees)

    def save(self, path: str) -> None:
        """Save scaling, feature order and trees as one MLlib pipeline. `path` must not exist."""
        PipelineModel([*self.prepare.stages, *filter(None, [self.trees])]).save(path)

    @property
    def features(self) -> list[str]:
        return list(self.display_names)

    @property
    def display_names(self) -> dict[str, str]:
        """Each feature's display name for reports, in feature order."""
        features = (
            name.removeprefix("z_") for name in self.prepare.stages[-1].getInputCols()
        )
        return {feature: DISPLAY_NAMES.get(feature, feature) for feature in features}

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability of staying engaged, and `prediction`."""
        if self.trees is None:
            scored_df = df.withColumn("score", F.lit(DEFAULT_SCORE))
        else:
            scored_df = self.trees.transform(self.prepare.transform(df)).select(
                *df.columns, vector_to_array("probability")[1].alias("score")
            )
        return scored_df.select("*", *aliased_columns(prediction=PREDICTION))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by mean decrease in impurity, with its standard deviation across trees."""
        tree_importances = np.zeros((1, len(self.features)))
        if self.trees is not None:
            tree_importances = np.array(
                [tree.featureImportances.toArray() for tree in self.trees.trees]
            )
        return ranked_importances(spark, self.display_names, tree_importances)


def ranked_importances(
    spark: SparkSession, display_names: Mapping[str, str], tree_importances: np.ndarray
) -> DataFrame:
    """Return one ranked row per feature, given each tree's impurity importances in feature order."""
    importance = tree_importances.sum(axis=0) / (tree_importances.sum() or 1.0)
    ranked = sorted(
        zip(display_names, importance.tolist(), tree_importances.std(axis=0).tolist()),
        key=lambda entry: (-entry[1], entry[0]),
    )
    return create_small_dataframe(
        spark,
        [
            (feature, display_names[feature], mean, std, rank)
            for rank, (feature, mean, std) in enumerate(ranked, start=1)
        ],
        "feature string, display_name string, importance double, importance_std double, "
        "importance_rank int",
    )
