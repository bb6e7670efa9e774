import math
from collections import Counter

import numpy as np
import pytest

from poolpulse.llm import queries
from poolpulse.llm.centroids import MAX_REPLICAS, Centroids, l2_normalize
from poolpulse.llm.neighbours import VectorIndex
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import read_rows


def make_embeddings_df(spark, rows):
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    return embeddings_df.selectExpr(
        "*", "'extra' AS cell", "'extra' AS score", "'extra' AS query_id"
    )


def make_clustered_vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 12))[rng.integers(40, size=n)] + 0.35 * rng.normal(
        size=(n, 12)
    )


def validate_and_compute_recall(results, ids, vectors):
    """Validate scores and ranking, and return recall@5 against the exact nearest neighbours."""
    points, ids, hits = l2_normalize(np.array(vectors, np.float64)), np.array(ids), []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        cosines = np.where(
            ids == ids[query_idx], -2, (points * points[query_idx]).sum(axis=1)
        )
        neighbours = sorted(
            (row for row in results if row.query_id == ids[query_idx]),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        exact_scores = [cosines[ids == row.vec_id][0] for row in neighbours]
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores, abs=1e-14
        )
        hits += [
            row.vec_id in ids[np.lexsort((ids, -cosines))[:5]] for row in neighbours
        ]
    return np.mean(hits)


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    points = l2_normalize(make_clustered_vectors(6000))
    centroids = Centroids.fit(points, 150)
    nearest = np.argmax(points @ centroids.vectors.T, axis=1)
    assignments = centroids.lists_holding(points)
    assert assignments[np.arange(len(points)), nearest].all()
    assert 1 < assignments.sum(axis=1).max() <= MAX_REPLICAS
    assert assignments.sum(axis=0).max() < 4 * assignments.sum(axis=0).mean()
    probe_mask = centroids.lists_to_search(points[:300], ratio=1.5)
    assert probe_mask[np.arange(300), nearest[:300]].mean() > 0.99
    assert probe_mask.mean() < 0.1


def test_index_trained_on_sample_meets_recall_with_many_duplicates(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df, sample_rows=800)
    assert index.recall >= 0.97
    assert index.postings.select("vec_id").distinct().count() == len(vectors)
    results = index.search(
        embeddings_df.where("vec_id % 50 = 0"), tile_vectors=300, tile_queries=15
    ).collect()
    assert validate_and_compute_recall(results, range(len(vectors)), vectors) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 150) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (1, [0.0, 2.0]),
        (3, [0.0, -1.0]),
        (3, [0.0, -1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 50)]
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id = 0 OR vec_id >= 50")
    )
    assert_same_rows(
        result_df.collect(), [(0, 1, 2, 0.6), (0, 2, 1, 0.0), (0, 3, 3, 0.0)]
    )


def test_search_only_compares_vectors_of_same_dimension(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (50, [0.0, 0.0, 1.0])]
    embeddings_df = make_embeddings_df(spark, [*rows, (51, [0.0, 3.0, 4.0])])
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 50 = 0")
    )
    assert_same_rows(
        result_df.collect(), [(0, 1, 1, 1.0), (0, 2, 2, 0.0), (50, 1, 51, 0.8)]
    )


def test_hierarchical_index_bounds_posting_list_size(spark):
    vectors = make_clustered_vectors(6000)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(
        embeddings_df, list_vectors=32, fan_out=40, sample_rows=400, test_queries=60
    )
    assert len(index.spaces[0].levels) == 1 and index.recall >= 0.97
    postings = index.postings.drop("embedding").collect()
    list_sizes = Counter(
        (row.cell, bit) for row in postings for bit in range(16) if row.lists >> bit & 1
    )
    assert (
        len({row.vec_id for row in postings}) == len(vectors)
        and max(list_sizes.values()) < 8 * 32
    )
    results = index.search(embeddings_df.where("vec_id % 50 = 0")).collect()
    assert validate_and_compute_recall(results, range(len(vectors)), vectors) >= 0.9


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert VectorIndex.build(embeddings_df).search(embeddings_df).count() == 0


def test_recall_on_sample_embeddings(spark, large_dir):
    results = queries.nearest_embeddings(spark, large_dir).collect()
    assert (
        validate_and_compute_recall(
            results, *zip(*read_rows(large_dir, "embeddings", "vec_id", "embedding"))
        )
        >= 0.9
    )
