"""Tests for the nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest

from poolpulse.ml import lookalikes
from poolpulse.ml.matrix import FEATURES
from poolpulse.plans import models
from poolpulse.plans.stages import PipelineStages
from poolpulse.sources.tables import create_small_dataframe


def make_points_df(spark, points):
    return create_small_dataframe(
        spark, enumerate(points.tolist()), "id long, point array<double>"
    )


def search(spark, queries, candidates, k, **options):
    neighbours_df = lookalikes.nearest(
        make_points_df(spark, queries), make_points_df(spark, candidates), k, **options
    )
    return neighbours_df.toPandas().sort_values(["id", "place"])


def compute_pairwise_distances(queries, candidates):
    return np.linalg.norm(queries[:, None] - candidates, axis=2)


@pytest.mark.parametrize("sample_rows", [1_000, 12])
def test_search_without_slack_is_exact_despite_duplicates_ties_and_outliers(
    spark, sample_rows
):
    rng = np.random.default_rng(0)
    points = np.round(rng.standard_cauchy((800, 4)))
    points[::3] = 1
    queries, candidates = points[:200], points[200:]
    neighbours_pdf = search(
        spark, queries, candidates, 3, cell_rows=32, sample_rows=sample_rows
    )
    distances = compute_pairwise_distances(queries, candidates)
    assert list(neighbours_pdf.neighbour_id) == list(
        distances.argsort(kind="stable")[:, :3].ravel()
    )
    assert np.allclose(neighbours_pdf.distance, np.sort(distances)[:, :3].ravel())


def test_search_prunes_most_cells(spark, monkeypatch):
    probe_counts = []
    original_compare = lookalikes._compare

    def spy_compare(queries_df, *args):
        probe_counts.append(queries_df.count())
        return original_compare(queries_df, *args)

    monkeypatch.setattr(lookalikes, "_compare", spy_compare)
    points = np.random.default_rng(1).normal(size=(4_196, 3))
    search(spark, points[:100], points[100:], 5, slack=1.05, cell_rows=64)
    assert sum(probe_counts) < 0.1 * 100 * 64


@pytest.mark.parametrize("n_queries, n_candidates", [(3, 2), (3, 0), (0, 3)])
def test_search_handles_small_or_empty_inputs(spark, n_queries, n_candidates):
    neighbours_pdf = search(
        spark, np.zeros((n_queries, 2)), np.ones((n_candidates, 2)), 5
    )
    assert list(neighbours_pdf.neighbour_id) == list(range(n_candidates)) * n_queries


def test_each_new_user_gets_five_approximate_nearest_established_neighbours(
    spark, medium_dir
):
    users_pdf = (
        PipelineStages.read(spark, medium_dir)
        .rows_by_recency.toPandas()
        .set_index("user_id")
    )
    features_pdf = users_pdf[list(FEATURES)].astype(float)
    z_scores = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    new_pdf = z_scores[users_pdf.is_new].sort_index()
    established_pdf = z_scores[~users_pdf.is_new]
    exact_distances = np.sort(
        compute_pairwise_distances(new_pdf.to_numpy(), established_pdf.to_numpy())
    )[:, :5].ravel()

    neighbours_pdf = models.lookalike_users(spark, medium_dir).toPandas()
    neighbours_pdf = neighbours_pdf.sort_values(["user_id", "distance", "neighbour_id"])
    differences = (
        z_scores.loc[neighbours_pdf.user_id].to_numpy()
        - established_pdf.loc[neighbours_pdf.neighbour_id].to_numpy()
    )
    assert list(neighbours_pdf.neighbour_rank) == [1, 2, 3, 4, 5] * len(new_pdf)
    assert np.allclose(
        neighbours_pdf.distance, np.linalg.norm(differences, axis=1), rtol=0, atol=1e-9
    )
    assert (neighbours_pdf.distance <= 1.05 * exact_distances + 1e-9).all()
    assert list(neighbours_pdf.neighbour_label) == list(
        users_pdf.label[neighbours_pdf.neighbour_id]
    )
    expected_shares = neighbours_pdf.groupby("user_id").neighbour_label.transform(
        "mean"
    )
    assert np.allclose(neighbours_pdf.engaged_share, expected_shares)
