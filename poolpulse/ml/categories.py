"""A random forest that learns its pool category vocabulary and persists it with the model."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from poolpulse.functions.columns import aliased_columns, quoted
from poolpulse.ml.forest import Forest, ForestSettings
from poolpulse.ml.matrix import DISPLAY_NAMES, NUMERIC_FEATURES
from poolpulse.ml.scaling import Scaling
from poolpulse.sources.tables import create_small_dataframe

_CATEGORY_COLUMN = "pool_category"


class CategoryEncoder(
    Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """An MLlib estimator that one-hot encodes a string column as a sparse vector.

    Values are matched exactly and indexed in code point order, and no category is dropped. Null,
    empty and unseen values encode as all zeros. MLlib's built-in stages order by frequency or UTF-16
    code unit and fail on an empty vocabulary. The fitted model contains only built-in stages, so it
    loads wherever MLlib is available.
    """

    maxCategories = Param(
        Params._dummy(),
        "maxCategories",
        "more values are an error",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(maxCategories=100_000)._set(**params)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        input_col = self.getInputCol()
        output_col = self.getOutputCol()
        limit = self.getOrDefault(self.maxCategories)
        values_df = (
            dataset.select(*aliased_columns(value=quoted(input_col)))
            .where("value != ''")
            .distinct()
        )
        vocabulary = sorted(value for (value,) in values_df.take(limit + 1))
        if len(vocabulary) > limit:
            raise ValueError(
                f"Column {input_col} has over {limit} values, too many for indicators."
            )
        if not vocabulary:
            return PipelineModel([VectorAssembler(inputCols=[], outputCol=output_col)])
        # Out-of-vocabulary values map to an extra last index, which the encoder then drops.
        index_col = f"{output_col}_index"
        indexer = StringIndexerModel.from_labels(
            vocabulary, input_col, index_col, handleInvalid="keep"
        )
        encoder = OneHotEncoder(inputCol=index_col, outputCol=output_col, dropLast=True)
        return PipelineModel([indexer, encoder.fit(indexer.transform(dataset))])


class CategoryForest(Forest):
    """A `Forest` over numeric features and one-hot encoded `pool_category`, saved as one model."""

    @classmethod
    def learn(
        cls,
        known_users_df: DataFrame,
        train_df: DataFrame,
        settings: ForestSettings = ForestSettings(),
    ) -> CategoryForest:
        """Fit the vocabulary on `known_users_df`, and the scaler and trees on `train_df`."""
        encoder = CategoryEncoder(
            inputCol=_CATEGORY_COLUMN, outputCol="indicators"
        ).fit(known_users_df)
        scaler, assembler = Scaling.fit(train_df, NUMERIC_FEATURES).transformer().stages
        assembler.setInputCols([*assembler.getInputCols(), "indicators"])
        return cls.fit_prepared(
            train_df, PipelineModel([*encoder.stages, scaler, assembler]), settings
        )

    @property
    def vocabulary(self) -> list[str]:
        first_stage = self.prepare.stages[0]
        return (
            list(first_stage.labels)
            if isinstance(first_stage, StringIndexerModel)
            else []
        )

    @property
    def display_names(self) -> dict[str, str]:
        numeric = {feature: DISPLAY_NAMES[feature] for feature in NUMERIC_FEATURES}
        return numeric | {
            f"{_CATEGORY_COLUMN}_{category}": f"Category: {category}"
            for category in self.vocabulary
        }

    def categories(self, spark: SparkSession) -> DataFrame:
        """Return each learned `pool_category` with its `category_index` and `category_importance`."""
        importances = dict(
            self.importances(spark).select("feature", "importance").collect()
        )
        records = [
            (category, index, importances[f"{_CATEGORY_COLUMN}_{category}"])
            for index, category in enumerate(self.vocabulary)
        ]
        schema = (
            f"{_CATEGORY_COLUMN} string, category_index int, category_importance double"
        )
        return create_small_dataframe(spark, records, schema)
