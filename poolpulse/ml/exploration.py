"""Exploratory feature analysis: correlations, principal components, drift and segmentation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.ml.forest import SEED, fit_model
from poolpulse.ml.scaling import Scaling
from poolpulse.operators.ordered import with_running_totals
from poolpulse.scratch import materialize
from poolpulse.sources.tables import create_small_dataframe


def standardized_covariance(df: DataFrame, variables: Sequence[str]) -> np.ndarray:
    """Compute the population covariance matrix of the z-scores with a distributed aggregation."""
    indices = range(len(variables))
    products_sql = ", ".join(f"avg(value * z[{i}])" for i in indices)
    covariance_df = (
        df.select(*aliased_columns(z=Scaling.fit(df, variables).z_array()))
        .selectExpr("z", "posexplode(z) AS (place, value)")
        .groupBy("place")
        .agg(*aliased_columns(products=f"array({products_sql})"))
    )
    matrix = np.zeros((len(variables), len(variables)))
    for i, covariances in covariance_df.collect():
        matrix[i] = covariances
    return (matrix + matrix.T) / 2


def correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each ordered pair of variables; null if either is constant."""
    matrix = standardized_covariance(df, variables).clip(-1, 1)
    has_variance = matrix.diagonal() > 0
    np.fill_diagonal(matrix, 1)
    records = [
        (
            variables[a],
            variables[b],
            float(value) if has_variance[a] and has_variance[b] else None,
        )
        for (a, b), value in np.ndenumerate(matrix)
    ]
    return create_small_dataframe(
        df.sparkSession,
        records,
        "variable_a string, variable_b string, correlation double",
    )


def principal_components(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each principal component's variance and loadings, in descending order of variance.

    Each component's sign is chosen so that its loading with the largest magnitude is positive.
    """
    variances, eigenvectors = np.linalg.eigh(standardized_covariance(df, features))
    variances = variances.clip(0)
    records = []
    for component, (variance, eigenvector) in enumerate(
        zip(variances[::-1], eigenvectors.T[::-1]), start=1
    ):
        variance_share = float(variance / variances.sum()) if variances.any() else None
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        records += [
            (component, feature, float(variance), variance_share, loading)
            for feature, loading in zip(features, loadings.tolist())
        ]
    return create_small_dataframe(
        df.sparkSession,
        records,
        "component int, feature string, eigenvalue double, variance_share double, loading double",
    )


def drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Measure each feature's drift between established users and those flagged `is_new`.

    `ks_distance` is the exact Kolmogorov-Smirnov distance: the maximum difference between the two
    groups' empirical CDFs, 0 for identical distributions and 1 for non-overlapping ranges.
    """
    value_counts_df = (
        df.unpivot(["is_new"], list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(*aliased_columns(n_old="count_if(NOT is_new)", n_new="count_if(is_new)"))
    )
    return (
        with_running_totals(
            value_counts_df, ["feature"], ["value"], old="n_old", new="n_new"
        )
        .groupBy("feature")
        .agg(
            *aliased_columns(
                n_established="sum(n_old)",
                n_new="sum(n_new)",
                mean_established="try_divide(sum(value * n_old), sum(n_old))",
                mean_new="try_divide(sum(value * n_new), sum(n_new))",
                ks_distance="max(abs(try_divide(old, old_total) - try_divide(new, new_total)))",
            )
        )
    )


def segments(df: DataFrame, features: Sequence[str], k: int = 5) -> DataFrame:
    """Segment users by k-means on z-scores, with centroid distance and segment engagement rate.

    Segments are numbered in order of their minimum user id. `df` must come from
    `repartition_deterministically`.
    """
    points_df = df.select(
        "user_id", "label", *aliased_columns(z=Scaling.fit(df, features).z_array())
    )
    clustered_df = points_df.withColumn("cluster", F.lit(0))
    if not points_df.isEmpty():
        vectors_df = points_df.withColumn("features", array_to_vector("z"))
        k_means = KMeans(
            k=k, seed=SEED, maxIter=100, tol=0.005, predictionCol="cluster"
        )
        clustered_df = materialize(
            fit_model(k_means, vectors_df).transform(vectors_df).drop("features")
        )

    # k-means can leave a cluster empty. Seed a new one with the point farthest from its centroid.
    for new_cluster_id in range(k, 2 * k):
        segments_df, n_clusters = _describe_clusters(clustered_df, len(features))
        if n_clusters == k:
            break
        outliers = (
            segments_df.where("is_mixed").orderBy(F.desc("distance"), "user_id").take(1)
        )
        if not outliers:
            break
        updated_cluster = F.when(
            F.col("z") == F.lit(outliers[0].z), new_cluster_id
        ).otherwise(F.col("cluster"))
        clustered_df = clustered_df.withColumn("cluster", updated_cluster)
    return segments_df.select(
        "user_id", "label", "segment", "distance", "segment_engaged_rate"
    )


def _describe_clusters(
    clustered_df: DataFrame, n_features: int
) -> tuple[DataFrame, int]:
    """Add each point's segment, segment engagement rate and centroid distance; count the clusters."""
    centroid_sql = ", ".join(f"avg(z[{i}])" for i in range(n_features))
    summaries_df = clustered_df.groupBy("cluster").agg(
        *aliased_columns(
            centre=f"array({centroid_sql})",
            rate="avg(label)",
            is_mixed="min(z) != max(z)",
            least_id="min(user_id)",
        )
    )
    summaries = sorted(summaries_df.collect(), key=lambda row: row.least_id)
    clusters_df = create_small_dataframe(
        clustered_df.sparkSession,
        [
            (row.cluster, segment, row.centre, row.rate, row.is_mixed)
            for segment, row in enumerate(summaries)
        ],
        "cluster int, segment int, centre array<double>, segment_engaged_rate double, "
        "is_mixed boolean",
    )
    squared_distance_sql = " + ".join(
        f"pow(z[{i}] - centre[{i}], 2)" for i in range(n_features)
    )
    segments_df = clustered_df.join(F.broadcast(clusters_df), "cluster")
    return segments_df.select(
        "*", *aliased_columns(distance=f"sqrt({squared_distance_sql})")
    ), len(summaries)
