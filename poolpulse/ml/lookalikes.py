"""Nearest-neighbour search by Euclidean distance, without a full cross join.

A k-d tree partitions the candidates into cells. Each query searches its own cell first to get a
search radius, then only the cells whose bounding box intersects that radius. The tree is built from
a bounded sample, but every candidate is assigned to a cell, so the sample affects only the cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.ml.matrix import FEATURES
from poolpulse.ml.scaling import Scaling
from poolpulse.operators.skew import first_n_per_group, skew_join
from poolpulse.scratch import ScratchTable

_CELL_ASSIGNMENT_SCHEMA = "id long, point array<double>, cell long"


class _KDTree(NamedTuple):
    """A k-d tree stored as parallel arrays indexed by node id.

    Node `n` routes values at or below its threshold to `child[n]`, and others to `child[n] + 1`.
    The root is node 0. A cell is a leaf node, marked by a `child` of 0.
    """

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray


def find_lookalikes(df: DataFrame, k: int = 5, slack: float = 1.05) -> DataFrame:
    """Find the `k` established users nearest to each user flagged `is_new`, by z-scores."""
    point_sql = Scaling.fit(df, FEATURES).z_array()
    points = df.select("is_new", *aliased_columns(id="user_id", point=point_sql))
    neighbours_df = nearest(
        points.where("is_new"), points.where("NOT is_new"), k, slack
    )
    labels_df = df.select(
        *aliased_columns(neighbour_id="user_id", neighbour_label="label")
    )
    return skew_join(neighbours_df, labels_df, "neighbour_id").select(
        *aliased_columns(user_id="id", neighbour_rank="place"),
        *("neighbour_id", "distance", "neighbour_label"),
        *aliased_columns(engaged_share="avg(neighbour_label) OVER (PARTITION BY id)"),
    )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slack: float = 1.0,
    cell_rows: int = 1_024,
    sample_rows: int = 200_000,
) -> DataFrame:
    """Return up to `k` nearest candidates per query, with `neighbour_id`, `distance` and `place`.

    Both inputs must have a unique `id` and a `point`, an array of finite doubles.

    Args:
        slack: Approximation factor. The distance at each rank is at most this many times the
            exact distance at that rank.
        cell_rows: Approximate maximum number of queries, and of candidates, compared at a time.
        sample_rows: Maximum number of candidates sampled to build the tree, which bounds its size.
    """
    # Among duplicate points, only the first `k` by id can be selected as neighbours.
    pruned_df = first_n_per_group(candidates, ["point"], ["id"], k).select(
        "id", "point"
    )
    candidate_table = ScratchTable(pruned_df, n="count(*)")
    n = candidate_table.measures["n"]
    sample = _sample_points(candidate_table.rows, n, sample_rows)
    tree = _build_kd_tree(sample, cell_rows * len(sample) // max(n, 1), k)

    candidate_cells_df = ScratchTable(_assign_to_cells(candidate_table.rows, tree)).rows
    candidate_table.discard()
    query_cells_df = ScratchTable(
        _assign_to_cells(queries.select("id", "point"), tree)
    ).rows
    same_cell_df = ScratchTable(
        _top_k_neighbours(_compare(query_cells_df, candidate_cells_df, k, cell_rows), k)
    ).rows

    radii_df = same_cell_df.groupBy("id").agg(
        *aliased_columns(radius=f"max(distance) / {slack}D")
    )
    probe_table = ScratchTable(
        _replicate_to_nearby_cells(
            query_cells_df.join(radii_df, "id"),
            candidate_cells_df,
            tree,
            sample.shape[1],
        )
    )
    cross_cell_df = _compare(probe_table.rows, candidate_cells_df, k, cell_rows)
    return _top_k_neighbours(same_cell_df.drop("place").unionByName(cross_cell_df), k)


def _top_k_neighbours(pairs_df: DataFrame, k: int) -> DataFrame:
    return first_n_per_group(pairs_df, ["id"], ["distance", "neighbour_id"], k)


def _sample_points(points: DataFrame, n: int, sample_rows: int) -> np.ndarray:
    """Sample at most `sample_rows` of the `n` points, hashing the id for reproducibility."""
    sampled_df = points.where(f"pmod(xxhash64(id), {max(n, 1)}) < {sample_rows}")
    table = sampled_df.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    values = table["point"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // max(len(table), 1))


def _build_kd_tree(sample: np.ndarray, cell_size: int, k: int) -> _KDTree:
    """Build a k-d tree by splitting on the highest-variance axes, with at least `k` points per cell."""
    nodes, subsets = [], [np.arange(len(sample))]
    for indices in subsets:
        split = (
            _find_split(sample[indices], k)
            if len(indices) > max(cell_size, 2 * k - 1)
            else None
        )
        nodes.append((*split, len(subsets)) if split else (0, 0.0, 0))
        if split:
            is_left = sample[indices, split[0]] <= split[1]
            subsets += [indices[is_left], indices[~is_left]]
    return _KDTree(*map(np.array, zip(*nodes)))


def _find_split(points: np.ndarray, k: int) -> tuple[int, float] | None:
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values, counts = np.unique(points[:, axis], return_counts=True)
        min_child_sizes = np.minimum(counts.cumsum(), len(points) - counts.cumsum())
        if min_child_sizes.max() >= k:
            return axis, values[min_child_sizes.argmax()]
    return None


def _assign_to_cells(points: DataFrame, tree: _KDTree) -> DataFrame:
    axis, threshold, child = tree

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            node_ids = np.zeros(len(batch), np.int64)
            while len(active_rows := np.flatnonzero(child[node_ids])):
                parents = node_ids[active_rows]
                node_ids[active_rows] = child[parents] + (
                    values[active_rows, axis[parents]] > threshold[parents]
                )
            yield batch.append_column("cell", pa.array(node_ids))

    return points.mapInArrow(assign_cells, _CELL_ASSIGNMENT_SCHEMA)


def _bounding_boxes(
    placed: DataFrame, tree: _KDTree, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper corners of the bounding box of the candidates under each node."""
    corners = (
        F.array(*(agg_fn(F.col("point")[axis]) for axis in range(n_dims)))
        for agg_fn in (F.min, F.max)
    )
    mins, maxs = np.zeros((2, len(tree.child), n_dims))
    for cell, cell_min, cell_max in placed.groupBy("cell").agg(*corners).collect():
        mins[cell], maxs[cell] = cell_min, cell_max
    for node in np.flatnonzero(tree.child)[::-1]:
        children = slice(tree.child[node], tree.child[node] + 2)
        mins[node], maxs[node] = mins[children].min(axis=0), maxs[children].max(axis=0)
    return mins, maxs


def _replicate_to_nearby_cells(
    queries: DataFrame, placed: DataFrame, tree: _KDTree, n_dims: int
) -> DataFrame:
    """Replicate each query to all cells, except its own, that may hold a point within its `radius`."""
    (mins, maxs), child = _bounding_boxes(placed, tree, n_dims), tree.child
    # Traverse the tree in chunks to bound memory use, even if every query reaches every cell.
    chunk_rows = max(2**19 // len(child), 1)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                values = chunk["point"].flatten().to_numpy().reshape(len(chunk), -1)
                query_cell = chunk["cell"].to_numpy()
                radius = chunk["radius"].to_numpy()
                row = np.arange(len(chunk))
                node = np.zeros(len(chunk), np.int64)
                while len(row):
                    box_offsets = values[row] - values[row].clip(mins[node], maxs[node])
                    is_near = (np.linalg.norm(box_offsets, axis=1) <= radius[row]) & (
                        node != query_cell[row]
                    )
                    should_emit = is_near & (child[node] == 0)
                    should_descend = is_near & (child[node] > 0)
                    matched_queries = chunk.select(["id", "point"]).take(
                        row[should_emit]
                    )
                    yield matched_queries.append_column(
                        "cell", pa.array(node[should_emit])
                    )
                    children = child[node[should_descend], None] + [0, 1]
                    row = row[should_descend].repeat(2)
                    node = children.ravel()

    return queries.mapInArrow(route_queries, _CELL_ASSIGNMENT_SCHEMA)


def _compare(
    queries: DataFrame, placed: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    """Find each query's nearest candidates in its `cell`.

    Oversized cells are split into blocks by salting both the queries and the candidates.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / cell_rows).alias(output_col)
        )

    bucket_counts_df = count_buckets(queries, "n_lanes").join(
        count_buckets(placed, "n_tiles"), "cell"
    )

    def group_by_block(df: DataFrame, **salt_exprs: str):
        salted_df = skew_join(df, bucket_counts_df, "cell").select(
            "id", "point", *aliased_columns(area="cell", **salt_exprs)
        )
        return salted_df.groupBy("area", "lane", "tile")

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by("id")
        squared_distances = np.zeros((len(query_block), len(candidate_block)))
        if squared_distances.size:
            query_coords, candidate_coords = (
                block["point"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(block), -1)
                .T.copy()
                for block in (query_block, candidate_block)
            )
            for query_values, candidate_values in zip(query_coords, candidate_coords):
                squared_distances += (
                    np.subtract.outer(query_values, candidate_values) ** 2
                )
        distances = np.sqrt(squared_distances)
        top_k_indices = distances.argsort(axis=1, kind="stable")[:, :k]
        return pa.table(
            {
                "id": query_block["id"].to_numpy().repeat(top_k_indices.shape[1]),
                "neighbour_id": candidate_block["id"].to_numpy()[top_k_indices].ravel(),
                "distance": np.take_along_axis(
                    distances, top_k_indices, axis=1
                ).ravel(),
            }
        )

    hash_salt = "pmod(xxhash64(id), {})".format
    explode_salts = "explode(sequence(0L, {} - 1))".format
    return (
        group_by_block(
            queries, lane=hash_salt("n_lanes"), tile=explode_salts("n_tiles")
        )
        .cogroup(
            group_by_block(
                placed, lane=explode_salts("n_lanes"), tile=hash_salt("n_tiles")
            )
        )
        .applyInArrow(search_block, "id long, neighbour_id long, distance double")
    )
