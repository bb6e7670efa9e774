"""Approximate cosine nearest-neighbour search using balanced posting lists (Chen et al. 2021).

Centroids are fitted on a bounded sample and held in memory. Each vector is assigned to its nearest
posting list, and boundary vectors are replicated to several. A query traverses the centroid graph
and probes the lists within a ratio of the nearest centroid's distance. The ratio is calibrated at
build time so that sample queries reach the target recall against a brute-force search of all rows.

Neighbouring lists are stored together in cells. Each cell's vectors and queries are salted into
buckets (lanes) and cogrouped by bucket pair (tile), which bounds group size regardless of skew.

If one level of centroids would leave the lists too long, each list is split recursively using its
own centroids. These are stored in a table and cogrouped with that list's vectors and queries.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.llm.arrays import flatten_lists, run_offsets, mix_hashes
from poolpulse.llm.centroids import Centroids, l2_normalize
from poolpulse.operators.skew import first_n_per_group, skew_join
from poolpulse.scratch import ScratchTable
from poolpulse.shipping import ship_package

TILE_VECTORS = 4096
TILE_QUERIES = 4096

_LISTS_PER_CELL = 16
_BATCH_ROWS = 512
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Matrix products round differently from row to row, so scores within this tolerance are recomputed.
_ROUNDING_TOLERANCE = 1e-12
_EMPTY_IDS = np.zeros(0, np.int64)


@dataclass(frozen=True)
class VectorIndex:
    """An index with one `VectorSpace` per dimension, as only equal-length vectors are comparable."""

    spaces: list[VectorSpace]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        list_vectors: int = 64,
        fan_out: int = 8192,
        sample_rows: int = 65_536,
        test_queries: int = 256,
    ) -> VectorIndex:
        """Index the valid rows of `vectors` (`vec_id`, `embedding`) for top-`k` search.

        Creates one posting list per `list_vectors` rows, with enough levels that no centroid set
        exceeds `fan_out`. Each set is fitted on at most about `sample_rows` rows, and
        `test_queries` rows are used to calibrate the distance ratio.

        A row is skipped if its id is null, or its vector is null, zero, or has a null or
        non-finite component. Other columns are ignored. Empty input gives an index that returns no
        results.
        """
        ship_package(vectors.sparkSession)

        def build_space(dim: int, n_rows: int) -> VectorSpace:
            valid_df = _filter_valid_vectors(vectors, dim)
            sampled_df = valid_df.where(
                F.pmod(F.xxhash64("vec_id"), max(1, n_rows)) < sample_rows
            )
            sample = (
                sampled_df.orderBy(F.hash("vec_id"), "vec_id")
                .limit(sample_rows)
                .toArrow()
            )
            unit_vectors = (
                l2_normalize(_to_scaled_matrix(sample))
                if len(sample)
                else np.ones((1, dim))
            )

            n_lists = max(1, n_rows // list_vectors)
            n_levels = max(1, math.ceil(math.log(n_lists, fan_out)))
            branching_factor = math.ceil(n_lists ** (1 / n_levels))
            centroids = Centroids.fit(
                unit_vectors, min(branching_factor, len(unit_vectors))
            )
            queries = sample[:test_queries]
            ratio, measured_recall = _calibrate(
                centroids, valid_df, queries, k, 1 - (1 - recall) / n_levels
            )
            postings = ScratchTable(
                _assign_to_cells(valid_df, centroids.lists_holding)
            ).rows
            space = VectorSpace(postings, centroids, ratio, measured_recall)
            for levels_below in reversed(range(n_levels - 1)):
                space = space.divided(
                    list_vectors * branching_factor**levels_below, fan_out, sample_rows
                )
            return (
                space.calibrated(valid_df, queries, k, recall)
                if space.levels
                else space
            )

        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding"))
            .count()
            .collect()
        )
        return cls(
            [build_space(dim, n_rows) for dim, n_rows in sorted(dim_counts) or [(1, 0)]]
        )

    @property
    def postings(self) -> DataFrame:
        return functools.reduce(
            DataFrame.union, (space.postings for space in self.spaces)
        )

    @property
    def recall(self) -> float:
        return min(space.recall for space in self.spaces)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        tile_vectors: int = TILE_VECTORS,
        tile_queries: int = TILE_QUERIES,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each valid query, excluding its own id.

        Returns `query_id`, `rank` (1-based), `vec_id` and the exact cosine similarity as `score`.
        Ties go to the smaller id. Rows with the same id are deduplicated, keeping the best score.
        """
        candidates = (
            space.matches(queries, k, tile_vectors, tile_queries)
            for space in self.spaces
        )
        return _rank_neighbours(functools.reduce(DataFrame.union, candidates), k)


@dataclass(frozen=True)
class VectorSpace:
    """Postings (`cell`, `lists`, `vec_id`, `embedding`) and centroids for one embedding dimension.

    Each entry in `levels` holds the centroids that split the lists of its parent level, and is
    searched with `inner_ratio`. `recall` is the recall measured at the calibrated ratios.
    """

    postings: DataFrame
    centroids: Centroids
    ratio: float
    recall: float
    levels: tuple[DataFrame, ...] = ()
    inner_ratio: float = np.inf

    def divided(self, list_vectors: int, fan_out: int, sample_rows: int) -> VectorSpace:
        """Add a level splitting each list into up to `fan_out` lists of about `list_vectors` rows."""

        def fit_centroids(sample: pa.Table) -> pa.Table:
            n_lists = max(
                1, min(sample["count"][0].as_py() // list_vectors, fan_out, len(sample))
            )
            centroids = Centroids.fit(
                l2_normalize(_to_scaled_matrix(sample.sort_by("vec_id"))), n_lists
            )
            columns = {
                "vectors": [centroids.vectors.ravel()],
                "links": [centroids.links.ravel()],
            }
            return pa.table({"list": sample["list"][:1], **columns})

        exploded = _explode_posting_lists(self.postings)
        list_sizes = exploded.groupBy("list").agg(
            *aliased_columns(count="count(*)", first="min(vec_id)")
        )
        is_sampled = f"pmod(xxhash64(vec_id), count) < {sample_rows} OR vec_id = first"
        sample = (
            skew_join(exploded, list_sizes, "list")
            .where(is_sampled)
            .dropDuplicates(["list", "vec_id"])
        )
        schema = "list bigint, vectors array<double>, links array<bigint>"
        level = ScratchTable(
            sample.groupBy("list").applyInArrow(fit_centroids, schema)
        ).rows
        postings = ScratchTable(
            _assign_to_child_lists(self.postings, level, Centroids.lists_holding)
        ).rows
        return replace(self, postings=postings, levels=(*self.levels, level))

    def calibrated(
        self, vectors: DataFrame, queries: pa.Table, k: int, recall: float
    ) -> VectorSpace:
        """Increase `inner_ratio` until end-to-end searches for `queries` reach the target recall."""
        ground_truth = set(
            exact_neighbours(vectors, queries, k).select("query_id", "vec_id").collect()
        )
        queries_df = vectors.sparkSession.createDataFrame(queries)
        for ratio in (1.1, 1.25, 1.6, 2.5, np.inf):
            results = _rank_neighbours(
                replace(self, inner_ratio=ratio).matches(queries_df, k), k
            )
            missed = ground_truth.difference(
                results.select("query_id", "vec_id").collect()
            )
            if (
                measured_recall := 1 - len(missed) / max(len(ground_truth), 1)
            ) >= recall:
                break
        return replace(self, inner_ratio=ratio, recall=measured_recall)

    def matches(
        self,
        queries: DataFrame,
        k: int,
        tile_vectors: int = TILE_VECTORS,
        tile_queries: int = TILE_QUERIES,
    ) -> DataFrame:
        """Return the top `k` candidates per probed tile for each query of this dimension."""
        valid_queries = _filter_valid_vectors(queries, self.centroids.vectors.shape[1])
        select_lists = functools.partial(
            self.centroids.lists_to_search, ratio=self.ratio
        )
        probes = ScratchTable(_assign_to_cells(valid_queries, select_lists)).rows
        for level in self.levels:
            select_child_lists = functools.partial(
                Centroids.lists_to_search, ratio=self.inner_ratio
            )
            probes = ScratchTable(
                _assign_to_child_lists(probes, level, select_child_lists)
            ).rows
        bucket_counts = ScratchTable(
            _count_salt_buckets(self.postings, "vector_lanes", tile_vectors).join(
                _count_salt_buckets(probes, "query_lanes", tile_queries), "cell"
            )
        ).rows
        tile_keys = ("cell", "vector_lane", "query_lane")
        return (
            _replicate_to_tiles(probes, bucket_counts, "query", "vector")
            .groupBy(*tile_keys)
            .cogroup(
                _replicate_to_tiles(
                    self.postings, bucket_counts, "vector", "query"
                ).groupBy(*tile_keys)
            )
            .applyInArrow(
                lambda tile_probes, postings: _search_tile(tile_probes, postings, k),
                _RESULT_SCHEMA,
            )
        )


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run a batched brute-force search for a small table of queries, as ground truth for recall."""
    ship_package(vectors.sparkSession)
    # Copy the rows, since serialising a slice would send its whole parent table to the tasks.
    queries = queries.take(np.arange(len(queries)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_VECTORS):
                chunk = batch[start : start + TILE_VECTORS]
                cosines = (
                    l2_normalize(_to_scaled_matrix(queries))
                    @ l2_normalize(_to_scaled_matrix(chunk)).T
                )
                yield from _top_k_neighbours(queries, chunk, cosines, k).to_batches()

    return _rank_neighbours(
        _filter_valid_vectors(vectors, _to_scaled_matrix(queries).shape[1]).mapInArrow(
            search_partition, _RESULT_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame, dim: int | None = None) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors.selectExpr("bigint(vec_id)", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df if dim is None else valid_df.where(F.size("embedding") == dim)


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return embeddings as doubles, each scaled exactly by a power of two to prevent overflow."""
    vectors = (
        flatten_lists(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _calibrate(
    centroids: Centroids, vectors: DataFrame, queries: pa.Table, k: int, recall: float
) -> tuple[float, float]:
    """Return a distance ratio at which `queries` reach the target recall, and the measured recall."""
    if len(set(queries["vec_id"].to_pylist())) < 2:
        return np.inf, 1.0
    ground_truth = exact_neighbours(vectors, queries, k)
    neighbours = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .dropDuplicates(ground_truth.columns)
        .toArrow()
    )
    query_vectors = l2_normalize(_to_scaled_matrix(queries))
    query_indices = pc.index_in(neighbours["query_id"], queries["vec_id"]).to_numpy()
    min_ratios = centroids.ratios_to_reach(
        query_vectors[query_indices], l2_normalize(_to_scaled_matrix(neighbours))
    )
    assignments = centroids.lists_holding(l2_normalize(_to_scaled_matrix(neighbours)))
    for ratio in (
        *np.quantile(min_ratios, np.linspace(recall, 1, 4), method="higher"),
        np.inf,
    ):
        measured_recall = (
            (
                centroids.lists_to_search(query_vectors, ratio)[query_indices]
                & assignments
            )
            .any(axis=1)
            .mean()
        )
        if measured_recall >= recall:
            break
    return float(ratio), float(measured_recall)


def _assign_to_cells(
    df: DataFrame, select_lists: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Emit each row once per assigned `cell`, with its posting `lists` in that cell as a bitmask."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            postings
            for batch in batches
            for postings in _build_posting_batches(batch, select_lists)
        )

    return df.mapInArrow(
        assign_partition, f"{df.schema.toDDL()}, cell bigint, lists bigint"
    )


def _build_posting_batches(
    batch: pa.RecordBatch,
    select_lists: Callable[[np.ndarray], np.ndarray],
    first_cell: int = 0,
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), _BATCH_ROWS):
        chunk = batch[start : start + _BATCH_ROWS]
        row_indices, list_ids = np.nonzero(
            select_lists(l2_normalize(_to_scaled_matrix(chunk)))
        )
        cells, bits = np.divmod(
            first_cell * _LISTS_PER_CELL + list_ids, _LISTS_PER_CELL
        )
        run_starts = run_offsets(row_indices, cells)[:-1]
        postings = chunk.take(row_indices[run_starts]).append_column(
            "cell", pa.array(cells[run_starts])
        )
        yield postings.append_column(
            "lists", pa.array(np.add.reduceat(1 << bits, run_starts))
        )


def _explode_posting_lists(postings: DataFrame) -> DataFrame:
    """Explode the output of `_assign_to_cells` into one row per vector and posting `list`."""
    bits = f"explode(filter(sequence(0, {_LISTS_PER_CELL - 1}), bit -> getbit(lists, bit) = 1))"
    return postings.select("*", *aliased_columns(bit=bits)).select(
        "vec_id", "embedding", *aliased_columns(list=f"cell * {_LISTS_PER_CELL} + bit")
    )


def _assign_to_child_lists(
    postings: DataFrame,
    level: DataFrame,
    select_lists: Callable[[Centroids, np.ndarray], np.ndarray],
) -> DataFrame:
    """Reassign the output of `_assign_to_cells` from each parent list to the selected child lists."""

    def assign_group(rows: pa.Table, list_centroids: pa.Table) -> pa.Table:
        vectors = flatten_lists(list_centroids["vectors"])[0].reshape(
            -1, len(rows["embedding"][0])
        )
        centroids = Centroids(
            vectors, flatten_lists(list_centroids["links"])[0].reshape(len(vectors), -1)
        )
        # Cell ids start at the parent list's hash. A collision would only slow down a search.
        first_cell = (
            int(mix_hashes(list_centroids["list"].to_numpy().astype(np.uint64))[0]) >> 8
        )
        (batch,) = rows.select(["vec_id", "embedding"]).combine_chunks().to_batches()
        select_child_lists = functools.partial(select_lists, centroids)
        return pa.Table.from_batches(
            _build_posting_batches(batch, select_child_lists, first_cell)
        )

    exploded = _explode_posting_lists(postings)
    group_keys = ("list", "lane")
    with_counts = skew_join(exploded, exploded.groupBy("list").count(), "list")
    salted = with_counts.select(
        "*",
        *aliased_columns(lane=f"pmod(xxhash64(vec_id), count DIV {TILE_VECTORS} + 1)"),
    )
    # Re-alias the columns, since each side of a cogroup needs distinct column references.
    centroids_df = level.join(salted.select(*group_keys).distinct(), "list")
    centroids_df = centroids_df.toDF(*centroids_df.columns).groupBy(*group_keys)
    return (
        salted.groupBy(*group_keys)
        .cogroup(centroids_df)
        .applyInArrow(assign_group, postings.schema)
    )


def _count_salt_buckets(df: DataFrame, output_col: str, bucket_size: int) -> DataFrame:
    return df.groupBy("cell").agg(
        *aliased_columns(**{output_col: f"int(ceil(count(*) / {bucket_size}))"})
    )


def _replicate_to_tiles(
    df: DataFrame, bucket_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt one side of each cell, and replicate it for every salt bucket of the other side."""
    return skew_join(df, bucket_counts, "cell").selectExpr(
        *df.columns,
        f"int(pmod(xxhash64(vec_id), {side}_lanes)) AS {side}_lane",
        f"explode(sequence(0, {other_side}_lanes - 1)) AS {other_side}_lane",
    )


def _search_tile(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    results = [
        pa.table({"query_id": _EMPTY_IDS, "vec_id": _EMPTY_IDS, "score": np.zeros(0)})
    ]
    for start in range(0, len(queries) if len(postings) else 0, _BATCH_ROWS):
        query_batch = queries[start : start + _BATCH_ROWS]
        query_vectors = l2_normalize(_to_scaled_matrix(query_batch))
        vectors = l2_normalize(_to_scaled_matrix(postings))
        cosines = np.full((len(query_batch), len(postings)), -np.inf)
        for bit in range(_LISTS_PER_CELL):
            query_indices = np.flatnonzero(query_batch["lists"].to_numpy() >> bit & 1)
            vec_indices = np.flatnonzero(postings["lists"].to_numpy() >> bit & 1)
            cosines[np.ix_(query_indices, vec_indices)] = (
                query_vectors[query_indices] @ vectors[vec_indices].T
            )
        results.append(_top_k_neighbours(query_batch, postings, cosines, k))
    return pa.concat_tables(results)


def _top_k_neighbours(
    queries: pa.Table, rows: pa.Table, cosines: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top `k` rows among those with finite `cosines`, rescored exactly."""
    query_ids, vec_ids = (np.asarray(table["vec_id"]) for table in (queries, rows))
    query_vectors = _to_scaled_matrix(queries)
    vectors = _to_scaled_matrix(rows)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cosines[query_ids[:, None] == vec_ids] = -np.inf
    n_candidates = min(len(rows), k + len(rows) - len(set(vec_ids.tolist())))
    cutoffs = (
        np.maximum(np.partition(cosines, -n_candidates, axis=1)[:, -n_candidates], -1)
        - _ROUNDING_TOLERANCE
    )
    results = []
    for query_id, query, query_cosines, cutoff in zip(
        query_ids.tolist(), query_vectors, cosines, cutoffs
    ):
        candidates = np.flatnonzero(query_cosines >= cutoff)
        query_norm = np.sqrt((query * query).sum())
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * query_norm
        )
        best_scores: dict[int, float] = {}
        for idx in np.lexsort((vec_ids[candidates], -scores))[:n_candidates].tolist():
            best_scores.setdefault(vec_ids.item(candidates[idx]), scores.item(idx))
        results += [(query_id, *pair) for pair in best_scores.items()][:k]
    records = np.array(results, [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")])
    return pa.table({name: records[name] for name in records.dtype.names})


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = first_n_per_group(best_scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")
