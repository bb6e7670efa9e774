"""An exact Jaccard self-join on word shingles, by set-relation skipping (Wang et al., VLDB 2017).

Shingles are sorted by corpus frequency, rarest first, for prefix filtering: two similar sets must
share a shingle in their prefixes, and each prefix shingle has a posting list of its sets. Sets that
differ only in shingles unique to them are equally similar to every other set, so they are
deduplicated before the join. This covers exact duplicates and templates filled with unique numbers.

The smallest set in a posting list is its pivot, and lists with the same pivot are searched
together. Large groups are salted into buckets (lanes), and each pair of buckets forms a tile of
bounded size. Two optimisations reduce the work per tile:

* Within a list, sets of the same size form a block sorted by the shingle's position. Once an
  entry's position is too high to reach the threshold, the rest of its block is skipped.
* Only the pivot is intersected with the other sets. All other overlaps are derived from each set's
  small delta from the pivot, so deltas are shuffled to the tiles instead of full sets.

A tile returns a spanning forest and match counts rather than all pairs. Shingles are 56-bit hashes.

Clustering needs no extra edges between sets that are already connected. A pivot's buckets are
therefore compared in a ring first, which connects a dense group in linear time. A second pass
compares the sets in its largest component only with the sets outside that component.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.graph.components import label_components
from poolpulse.llm import arrays
from poolpulse.llm.census import DocumentBlocks, KeyOccurrences, resolve_key_frequencies
from poolpulse.llm.tasks import CHUNK_BYTES
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable, passing_tables

# Approximate limits on the sets and shingles per bucket. A tile compares two buckets of one pivot.
SETS_PER_BUCKET = 512
SHINGLES_PER_BUCKET = 2_000_000

# A token stores a shingle's hash in its low bits and its frequency class in its high bits.
# Class 0 means the shingle occurs in only one document.
_HASH_BITS = 56

_Materializer = Callable[[DataFrame], DataFrame]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = CHUNK_BYTES,
    lane_sets: int = SETS_PER_BUCKET,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_shingles` and `component_id` (the minimum id in
    its connected component). `count_links` adds `n_links`, the number of documents it matches
    directly, which takes quadratic time in the size of a group of distinct near-duplicates.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with too few words yields one
    shingle. A null or blank text yields none and matches nothing. The threshold is inclusive. Rows
    with the same id form one document with the union of their shingles, and rows with a null id
    are dropped. Other columns are ignored, and empty input gives empty output. Each text is loaded
    in full and needs about 30 times its size in memory. Intermediate shingle sets are released
    once the result is materialised.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word.")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    blocks = DocumentBlocks(docs, block_bytes)
    sets = blocks.revisit(
        blocks.census(lambda block: _hash_shingles(block, shingle_words)),
        lambda block, frequencies: _build_ordered_sets(
            block, frequencies, shingle_words, min_similarity
        ),
        "doc_id bigint, size bigint, digest binary, n_indexed bigint, tokens array<bigint>",
    )
    with passing_tables() as materialize:
        return ScratchTable(
            _cluster_sets(
                materialize(sets), min_similarity, lane_sets, count_links, materialize
            )
        ).rows


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, with all its columns.

    Rows with the same id, including duplicate rows, form one document and are kept or dropped
    together. Rows with a null or blank text or a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    duplicate_ids = clusters.where("component_id != doc_id").select("doc_id")
    return skew_join(docs, duplicate_ids, "doc_id", "anti")


def _cluster_sets(
    sets: DataFrame,
    least: Fraction,
    lane_sets: int,
    count_links: bool,
    materialize: _Materializer,
) -> DataFrame:
    """Deduplicate and cluster `sets`, then join the cluster ids back to the documents."""
    first_aggs = {name: f"first({name})" for name in ("size", "n_indexed", "tokens")}
    union_size = "(2 * size - size(tokens))"
    copies_match = (
        f"size(tokens) * {least.denominator}L >= {union_size} * {least.numerator}"
    )
    distinct_sets = materialize(
        sets.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased_columns(id="min(doc_id)", copies="count(*)", **first_aggs))
        .select("*", *aliased_columns(n_links=f"IF({copies_match}, copies - 1, 0)"))
    )
    edges, components = _link_similar_sets(
        distinct_sets, least, lane_sets, count_links, materialize
    )
    clusters = (
        distinct_sets.selectExpr("id", "digest", "id AS least", "n_links")
        .unionByName(edges.drop("root"), allowMissingColumns=True)
        .unionByName(
            components.withColumnRenamed("node", "id"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            *aliased_columns(
                digest="max(digest)", least="min(least)", n_links="sum(n_links)"
            )
        )
    )
    doc_digests = sets.selectExpr("doc_id", "size AS n_shingles", "digest")
    joined = skew_join(doc_digests.where("digest IS NOT NULL"), clusters, "digest")
    count_cols = aliased_columns(n_links="coalesce(n_links, 0)") if count_links else []
    return joined.unionByName(
        doc_digests.where("digest IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        *aliased_columns(component_id="IF(n_links > 0, least, doc_id)"),
        *count_cols,
    )


def _hash_shingles(block: pa.Table, width: int) -> KeyOccurrences:
    vocabulary, word_ids, offsets = arrays.split_words(
        pc.ascii_lower(block["text"].combine_chunks())
    )
    word_bytes = arrays.to_python_values(vocabulary.cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    padded = np.insert(word_hashes[word_ids], np.repeat(offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        arrays.mix_hashes(hashes)

    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = offsets[:-1] + (width - 1) * np.arange(len(counts))
    doc_indices = np.cumsum(arrays.run_start_mask(block["doc_id"].to_numpy())) - 1
    return KeyOccurrences(
        hashes[arrays.concat_ranges(starts, counts)], np.repeat(doc_indices, counts)
    )


def _build_ordered_sets(
    block: pa.Table, frequencies: pa.Table, width: int, least: Fraction
) -> pa.Table:
    """Return each document's set size, plus its sorted shared tokens if its prefix contains any."""
    keys = _hash_shingles(block, width)
    freq_class = np.minimum(
        4 * np.log2(resolve_key_frequencies(keys, frequencies).totals), 127
    ).astype(np.int64)
    tokens = freq_class << _HASH_BITS | (
        keys.hashes >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)
    doc_ids = arrays.distinct(block["doc_id"].to_numpy())
    rows = []
    for doc_tokens in np.split(
        tokens, np.searchsorted(keys.owners, np.arange(1, len(doc_ids)))
    ):
        doc_tokens = arrays.distinct(doc_tokens)
        shared = doc_tokens[doc_tokens.searchsorted(1 << _HASH_BITS) :]
        # The prefix is all but the last ceil(least * size) - 1 tokens.
        n_indexed = (
            len(shared) + (-len(doc_tokens) * least.numerator // least.denominator) + 1
        )
        if n_indexed > 0 and len(doc_tokens):
            digest = xxhash.xxh3_128_digest(shared, seed=len(doc_tokens))
            rows.append((len(doc_tokens), digest, n_indexed, shared))
        else:
            rows.append((len(doc_tokens), None, 0, None))
    sizes, digests, n_indexed, shared = zip(*rows)
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "n_indexed": n_indexed,
            "tokens": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _link_similar_sets(
    sets: DataFrame,
    least: Fraction,
    lane_sets: int,
    count_links: bool,
    materialize: _Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges (`id`, `root`, `n_links`) and connected components (`node`, `least`)."""

    def find_edges(
        members: DataFrame, layout: DataFrame, lane: str, others: str
    ) -> DataFrame:
        return materialize(
            _tiles(sets, members, layout, lane, others)
            .groupBy("pivot", "low_lane", "high_lane")
            .applyInArrow(
                lambda tile: _search_tile(tile, least),
                "id long, root long, n_links long",
            )
        )

    def n_buckets_sql(n_sets: str, n_shingles: str) -> str:
        return f"int(ceil(greatest(({n_sets}) / {lane_sets}, ({n_shingles}) / {SHINGLES_PER_BUCKET})))"

    members, salt_sql = (
        materialize(_members(sets)),
        "int(pmod(xxhash64(id, pivot), {}))".format,
    )
    layout = members.groupBy("pivot").agg(
        *aliased_columns(n_lanes=n_buckets_sql("count(*)", "sum(size)"))
    )
    adjacent_buckets = (
        "array_distinct(array(pmod(lane - 1, n_lanes), lane, pmod(lane + 1, n_lanes)))"
    )
    other_buckets = "sequence(0, n_lanes - 1)" if count_links else adjacent_buckets
    edges = find_edges(members, layout, salt_sql("n_lanes"), other_buckets)
    components = label_components(edges.selectExpr("id AS a", "root AS b"))
    # With at most three buckets, the ring already covers every pair.
    if count_links or (large_groups := layout.where("n_lanes > 3")).isEmpty():
        return edges, components

    labels = components.withColumnRenamed("node", "id")
    members = skew_join(members, large_groups, "pivot", "semi").join(
        labels, "id", "left"
    )
    members = materialize(members.withColumn("least", F.coalesce("least", "id")))
    layout = materialize(
        members.groupBy("pivot", "least")
        .agg(*aliased_columns(n="count(*)", size="sum(size)"))
        .groupBy("pivot")
        .agg(
            *aliased_columns(
                main="max(struct(n, size, least))", n="sum(n)", size="sum(size)"
            )
        )
        .where("n > main.n")
        .select(
            *aliased_columns(
                pivot="pivot",
                main="main.least",
                n_main=n_buckets_sql("main.n", "main.size"),
            ),
            *aliased_columns(n_apart=n_buckets_sql("n - main.n", "size - main.size")),
        )
    )
    if layout.isEmpty():
        return edges, components
    bucket = f"IF(least = main, n_apart + {salt_sql('n_main')}, {salt_sql('n_apart')})"
    new_edges = find_edges(
        members,
        layout,
        bucket,
        "sequence(0, n_apart - 1 + IF(least = main, 0, n_main))",
    )
    merged_edges = components.toDF("a", "b").union(new_edges.select("id", "root"))
    return edges.union(new_edges), label_components(merged_edges)


def _members(sets: DataFrame) -> DataFrame:
    """Return one row per set and `pivot`, with the tokens to probe for that pivot in `searched`."""
    postings = sets.selectExpr(
        "id", "size", "explode(slice(tokens, 1, n_indexed)) AS token"
    )
    token_pivots = (
        postings.groupBy("token")
        .agg(*aliased_columns(pivot="min(struct(size, id)).id", n_sets="count(*)"))
        .where("n_sets > 1")
    )
    return (
        skew_join(postings, token_pivots, "token")
        .groupBy("pivot", "id", "size")
        .agg(*aliased_columns(searched="collect_list(token)"))
    )


def _tiles(
    sets: DataFrame, members: DataFrame, layout: DataFrame, lane: str, others: str
) -> DataFrame:
    """Replicate each member to the tiles pairing its bucket (`lane`) with each bucket in `others`.

    Both are SQL expressions over the pivot's `layout`. Sets are encoded as deltas from the pivot.
    """
    pivots = layout.join(
        sets.selectExpr("id AS pivot", "tokens AS pivot_tokens"), "pivot"
    )
    deltas = (
        skew_join(skew_join(members.drop("size"), sets, "id"), pivots, "pivot")
        .select("*", *aliased_columns(lane=lane))
        .select(
            *("pivot", "lane", "id", "size", "copies", "searched"),
            *aliased_columns(
                others=others,
                n_private="size - size(tokens)",
                prefix="slice(tokens, 1, n_indexed)",
                pivot_size="size(pivot_tokens)",
                lost="array_except(pivot_tokens, tokens)",
                gained="array_except(tokens, pivot_tokens)",
            ),
        )
    )
    return (
        deltas.withColumn("other", F.explode("others"))
        .select(
            "*",
            *aliased_columns(
                low_lane="least(lane, other)", high_lane="greatest(lane, other)"
            ),
        )
        .drop("other", "others")
    )


class _BlockIndex:
    """An inverted index over the sets in a tile, which are numbered in order of size.

    Each block stores a token's positions in the sets of one size, in ascending order, with a
    cumulative bitmask of the sets up to each entry. Skipping the rest of a block takes one binary
    search.
    """

    def __init__(self, tile: pa.Table, least: Fraction):
        self._sizes = tile["size"].to_pylist()
        self._n_private = tile["n_private"].to_pylist()
        self._prefixes = arrays.to_python_lists(tile["prefix"])
        self._searched = arrays.to_python_lists(tile["searched"])
        self._share = (least / (1 + least)).as_integer_ratio()
        self._lists = defaultdict(lambda: defaultdict(lambda: ([], [0])))

        tokens, offsets = arrays.flatten_lists(tile["prefix"])
        set_indices = arrays.offsets_to_run_ids(offsets)
        positions = arrays.concat_ranges(tile["n_private"].to_numpy(), np.diff(offsets))
        postings = np.column_stack(
            [tokens, tile["size"].to_numpy()[set_indices], positions, set_indices]
        )
        for token, size, position, set_idx in postings[
            np.lexsort(postings.T[[2, 1]])
        ].tolist():
            block_positions, masks = self._lists[token][size]
            block_positions.append(position)
            masks.append(masks[-1] | 1 << set_idx)

    def candidates(self, set_idx: int, eligible_mask: int) -> int:
        """Return a bitmask of the sets in `eligible_mask` that are candidate matches for `set_idx`.

        A pair belongs to the pivot of its first matching token. Posting lists of other pivots are
        probed only to exclude the pairs that those pivots handle.
        """
        size = self._sizes[set_idx]
        probe_tokens = set(self._searched[set_idx])
        candidate_mask = 0
        numerator, denominator = self._share
        for position, token in enumerate(
            self._prefixes[set_idx], self._n_private[set_idx]
        ):
            if not eligible_mask:
                break
            hit_mask = 0
            for other_size, (block_positions, masks) in self._lists[token].items():
                min_overlap = -(-(size + other_size) * numerator // denominator)
                if size - position < min_overlap:
                    break
                hit_mask |= masks[
                    bisect.bisect_right(block_positions, other_size - min_overlap)
                ]
            if token in probe_tokens:
                candidate_mask |= hit_mask & eligible_mask
            eligible_mask &= ~hit_mask
        return candidate_mask


class _DerivedOverlaps:
    """Intersection sizes within a tile, derived from each set's delta from the pivot.

    For pivot P, |A & B| = |P & B| - |P - A| + the number of delta tokens that A and B share.
    """

    def __init__(self, tile: pa.Table):
        removed, added = (
            arrays.flatten_lists(tile[name]) for name in ("lost", "gained")
        )
        self._n_lost = np.diff(removed[1])
        self._with_pivot = tile["pivot_size"].to_numpy() - self._n_lost
        set_indices = np.append(
            arrays.offsets_to_run_ids(removed[1]), arrays.offsets_to_run_ids(added[1])
        )
        delta_ids = np.unique(np.append(removed[0], added[0]), return_inverse=True)[1]
        self._holders = set_indices[np.argsort(delta_ids)]
        self._first_holders = arrays.lengths_to_offsets(np.bincount(delta_ids))
        self._changes = np.split(
            delta_ids[np.argsort(set_indices)], (removed[1] + added[1])[1:-1]
        )

    def of(self, set_idx: int) -> np.ndarray:
        """Return the intersection size of set `set_idx` with each set in the tile."""
        starts, stops = (
            self._first_holders[self._changes[set_idx] + shift] for shift in (0, 1)
        )
        set_indices = self._holders[arrays.concat_ranges(starts, stops - starts)]
        n_shared_deltas = np.bincount(set_indices, minlength=len(self._n_lost))
        return self._with_pivot - self._n_lost[set_idx] + n_shared_deltas


def _search_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    """Return each matched set's component root and matching document count within the tile."""
    tile = tile.sort_by([("size", "ascending"), ("id", "ascending")])
    ids, sizes, copies = (tile[name].to_numpy() for name in ("id", "size", "copies"))
    low_indices, high_indices = (
        np.flatnonzero(pc.equal(tile["lane"], tile[side])).tolist()
        for side in ("low_lane", "high_lane")
    )
    index = _BlockIndex(tile, least)
    overlaps = _DerivedOverlaps(tile)
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    unprobed_mask = sum(1 << set_idx for set_idx in high_indices)
    for set_idx in low_indices:
        unprobed_mask &= ~(1 << set_idx)
        if not (mask := index.candidates(set_idx, unprobed_mask)):
            continue
        bits = np.frombuffer(mask.to_bytes(len(ids) // 8 + 1, "little"), np.uint8)
        candidates = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        overlap_sizes = overlaps.of(set_idx)[candidates]
        union_sizes = sizes[set_idx] + sizes[candidates] - overlap_sizes
        candidates = candidates[
            overlap_sizes * least.denominator >= union_sizes * least.numerator
        ]
        n_links[set_idx] += copies[candidates].sum()
        n_links[candidates] += copies[set_idx]
        should_merge = np.zeros(len(ids), bool)
        should_merge[roots[candidates]] = True
        roots[should_merge[roots]] = roots[set_idx]
    return pa.table({"id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )
