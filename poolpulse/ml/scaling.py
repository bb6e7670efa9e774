"""Z-score scaling with the population standard deviation, which MLlib's scaler does not support."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dividing by a power of two is exact, and this one keeps the square of any double finite.
_OVERFLOW_SCALE = 2.0**600


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and standard deviation (0 if constant), in feature order."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute the moments in one pass, with a second pass for features whose squares overflow."""
        moments = cls._measure(df, features, unit=1.0)
        if overflowed := [
            name for name, stats in moments.items() if not np.isfinite(stats).all()
        ]:
            moments.update(cls._measure(df, overflowed, unit=_OVERFLOW_SCALE))
        return cls(moments)

    @classmethod
    def none(cls, features: Sequence[str]) -> Scaling:
        """Return the identity scaling, which leaves values unchanged."""
        return cls(dict.fromkeys(features, (0.0, 1.0)))

    @staticmethod
    @np.errstate(over="ignore", invalid="ignore")
    def _measure(
        df: DataFrame, features: Sequence[str], unit: float
    ) -> dict[str, tuple[float, float]]:
        """Compute means and standard deviations on values divided by `unit`, then scale them back.

        Partition summaries are merged in a fixed order. Otherwise floating-point rounding would
        depend on task timing, and could move a user across a tree's threshold between runs.
        """
        vector = array_to_vector(
            F.array(*(F.col(name).cast("double") / unit for name in features))
        )
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            vector
        )
        partition_stats_df = df.groupBy(F.spark_partition_id().alias("part")).agg(
            summary
        )
        partition_stats = [stats for _, stats in sorted(partition_stats_df.collect())]
        if not partition_stats:
            return dict.fromkeys(features, (0.0, 0.0))

        counts = np.array([[stats["count"]] for stats in partition_stats])
        means, variances, mins, maxs = (
            np.array([stats[metric].toArray() for stats in partition_stats])
            for metric in ("mean", "variance", "min", "max")
        )
        mean = (counts * means).sum(axis=0) / counts.sum()
        sum_of_squares = ((counts - 1) * variances + counts * (means - mean) ** 2).sum(
            axis=0
        )
        has_variance = mins.min(axis=0) < maxs.max(axis=0)
        std = np.where(has_variance, np.sqrt(sum_of_squares / counts.sum()), 0.0)
        return dict(zip(features, zip((mean * unit).tolist(), (std * unit).tolist())))

    @property
    def features(self) -> list[str]:
        return list(self.moments)

    def without(self, excluded: Sequence[str]) -> Scaling:
        """Return a copy of this scaling without the `excluded` features."""
        return Scaling(
            {
                name: stats
                for name, stats in self.moments.items()
                if name not in excluded
            }
        )

    def z_scores(self) -> dict[str, str]:
        """Return a SQL expression for each feature's z-score, exactly 0 for a constant feature."""
        return {
            feature: f"(({feature} - {mean!r}D) / {std!r}D)" if std else "0D"
            for feature, (mean, std) in self.moments.items()
        }

    def z_array(self) -> str:
        """Return a SQL expression for an array of all z-scores."""
        return f"array({', '.join(self.z_scores().values())})"

    def transformer(self) -> PipelineModel:
        """Build a pipeline that adds the z-score vector `features` and can be saved with a model."""
        columns_sql = ", ".join(
            f"{sql} AS z_{name}" for name, sql in self.z_scores().items()
        )
        scaler = SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")
        scaled_cols = [f"z_{name}" for name in self.moments]
        return PipelineModel(
            [scaler, VectorAssembler(inputCols=scaled_cols, outputCol="features")]
        )

    def long_table(self, df: DataFrame) -> DataFrame:
        """Unpivot to one row per user and feature, with the raw value and z-score."""
        stack_args = ", ".join(
            f"'{name}', DOUBLE({name}), {z}" for name, z in self.z_scores().items()
        )
        return df.selectExpr(
            "user_id",
            f"stack({len(self.moments)}, {stack_args}) AS (feature, raw_value, z_score)",
        )
