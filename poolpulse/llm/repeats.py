"""Exact substring deduplication across documents, using a sharded suffix array.

A window is a substring of `window` bytes. Corpus suffixes are partitioned so that those starting
with the same window go to the same shard. Each shard is sorted with the difference-cover
algorithm, and adjacent prefixes are compared to find the first occurrence of each window.

Partitioning is based on anchors (minimizers). A window's anchor is the minimum hash of its
half-length substrings, so equal windows always share an anchor and adjacent windows usually do.
Routing depends on the anchor's corpus-wide frequency:

* An anchor found in only one document cannot be duplicated, so its suffixes are not sorted. This
  covers most of a corpus.
* An anchor found in a few documents is routed, with its surrounding text, to the shard of one of
  those documents. A shared passage is therefore shuffled as a single record.
* A common anchor is partitioned by its own hash, and a hot anchor is partitioned per window.
  Anchors are weighted by the bytes around all their occurrences, which bounds each route's size.

Hashes are used only for routing. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.llm import arrays
from poolpulse.llm.census import DocumentBlocks, KeyOccurrences, resolve_key_frequencies
from poolpulse.llm.suffix_array import eight_byte_words, equal_to_previous, suffix_array
from poolpulse.llm.tasks import CHUNK_BYTES

# Thresholds above which an anchor is common or hot, measured in passages two windows long. Each
# document containing the anchor counts as at least one passage.
COMMON_PASSAGES = 64
HOT_KEY_PASSAGES = 10_000

_ZONE_BYTES = 1 << 14
# Approximate bytes of text per hashing and sorting batch, sized to fit in the CPU cache.
_STRIP_BYTES = 1 << 15
_SORT_BATCH_BYTES = 1 << 17
_BATCH_WINDOWS = 1 << 19


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = CHUNK_BYTES,
    crowded: int = HOT_KEY_PASSAGES,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the `removed` byte ranges (`start`, `end`) and the remaining bytes
    (`kept`) for each row. Removal may split a multi-byte character. Matches are computed on the
    original input and never span documents. Null text is treated as empty. Rows with the same id
    are not deduplicated against each other, and rows with a null id are dropped. Other columns are
    ignored, and empty input gives empty output. Texts are loaded in full, and each needs about 30
    times its size in memory.
    """
    if window < 2:
        raise ValueError("A window has at least two bytes.")
    blocks = DocumentBlocks(docs, block_bytes)
    job = _SubstringDedupJob(window, COMMON_PASSAGES, crowded, blocks.count)
    anchor_counts = blocks.census(lambda block: job.anchors(block).keys)
    passages = blocks.revisit(
        anchor_counts,
        job.cut_passages,
        "shard bigint, route bigint, passage binary, doc_id bigint, block bigint, start bigint",
    )
    dedup_spec = Window.partitionBy("shard", "route", "passage").orderBy("doc_id")
    first_occurrences = (
        passages.repartition("shard")
        .withColumn("rank", F.rank().over(dedup_spec))
        .where("rank = 1")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: job.first_occurrences(shard),
            "block bigint, start bigint, stop bigint",
        )
    )
    return blocks.revisit(
        anchor_counts.unionByName(first_occurrences, allowMissingColumns=True),
        job.remove,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


@dataclass(frozen=True)
class _Anchors:
    """A block's bytes, text offsets and runs of windows (`starts` to `stops`) sharing an anchor."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    keys: KeyOccurrences


@dataclass(frozen=True)
class _SubstringDedupJob:
    window: int
    common: int
    crowded: int
    n_shards: int

    def anchors(self, block: pa.Table) -> _Anchors:
        data, offsets = arrays.flatten_bytes(block["text"])
        run_starts = [np.zeros(0, np.int64)]
        run_hashes = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.window + 1, _STRIP_BYTES):
            min_hashes = self._least_hashes(
                data[start : start + _STRIP_BYTES + self.window - 1]
            )
            positions = np.flatnonzero(arrays.run_start_mask(min_hashes))
            run_starts.append(start + positions)
            run_hashes.append(min_hashes[positions])
        run_starts = np.concatenate(run_starts)
        run_hashes = np.concatenate(run_hashes)

        boundaries = arrays.distinct(np.append(run_starts, offsets))
        doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        stops = np.minimum(boundaries[1:], offsets[doc_indices + 1] - self.window + 1)
        has_window = stops > boundaries[:-1]
        starts = boundaries[:-1][has_window]
        stops = stops[has_window]
        doc_indices = doc_indices[has_window]
        hashes = arrays.mix_hashes(
            run_hashes[np.searchsorted(run_starts, starts, "right") - 1]
        )
        zones = (doc_indices + (starts - offsets[doc_indices]) // _ZONE_BYTES).astype(
            np.uint8
        )
        weights = (stops - starts + self.window - 1) / (2 * self.window)
        return _Anchors(
            data,
            offsets,
            starts,
            stops,
            KeyOccurrences(hashes, doc_indices, zones, weights),
        )

    def cut_passages(self, block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        """Extract a block's candidate duplicate passages, each with its routing key."""
        anchors = self.anchors(block)
        frequencies = resolve_key_frequencies(anchors.keys, anchor_counts)
        routes = np.where(
            frequencies.totals > self.common, anchors.keys.hashes, frequencies.homes
        )
        is_passage = (frequencies.totals > 1) & (frequencies.totals <= self.crowded)
        starts = anchors.starts[is_passage]
        stops = anchors.stops[is_passage]
        routes = routes[is_passage]
        skipped_bytes = starts - arrays.lengths_to_offsets(stops - starts)[:-1]
        runs = arrays.run_offsets(routes, skipped_bytes)
        starts = starts[runs[:-1]]
        stops = stops[runs[1:] - 1]
        routes = routes[runs[:-1]]

        hot_batches = self._crowded_windows(anchors, frequencies.totals)
        hot_starts = np.concatenate(
            [
                starts[:0],
                *(
                    positions[positions == first_positions]
                    for positions, first_positions in hot_batches
                ),
            ]
        )
        words = [
            word[hot_starts] for word in eight_byte_words(anchors.data, self.window)
        ]
        routes = arrays.mix_hashes(np.append(routes, _hash_words(words))).view(np.int64)
        lengths = np.append(stops - starts, np.ones_like(hot_starts)) + self.window - 1
        starts = np.append(starts, hot_starts)

        content = anchors.data[arrays.concat_ranges(starts, lengths)]
        passages = arrays.to_binary_array(content, arrays.lengths_to_offsets(lengths))
        doc_ids = block["doc_id"].to_numpy()[
            np.searchsorted(anchors.offsets, starts, "right") - 1
        ]
        columns = {
            "shard": routes % self.n_shards,
            "route": routes,
            "passage": passages,
            "doc_id": doc_ids,
            "block": np.full(len(starts), block["block"][0].as_py()),
            "start": starts,
        }
        passage_ids = passages.dictionary_encode().indices.to_numpy()
        return pa.table(columns).filter(_is_earliest(doc_ids, passage_ids))

    def first_occurrences(self, shard: pa.Table) -> pa.Table:
        """Return the runs of windows in a shard that occur in no document with a smaller id."""
        shard = shard.sort_by("route")
        route_offsets = arrays.run_offsets(shard["route"].to_numpy())
        route_sizes = np.diff(arrays.flatten_bytes(shard["passage"])[1][route_offsets])
        return pa.concat_tables(
            self._sort_and_compare(
                shard[route_offsets[batch.start] : route_offsets[batch.stop]]
            )
            for batch in arrays.slices_by_weight(route_sizes, _SORT_BATCH_BYTES)
        )

    def remove(self, block: pa.Table, metadata: pa.Table) -> pa.Table:
        """Remove the candidate windows that their shard did not report as first occurrences."""
        anchors = self.anchors(block)
        data, offsets = anchors.data, anchors.offsets
        first_occurrences = metadata.filter(metadata["counter"].is_null())
        totals = resolve_key_frequencies(
            anchors.keys, metadata.filter(metadata["counter"].is_valid())
        ).totals
        is_duplicate = arrays.ranges_to_mask(
            anchors.starts[totals > 1], anchors.stops[totals > 1], len(data)
        )
        first_runs = (
            first_occurrences["start"].to_numpy(),
            first_occurrences["stop"].to_numpy(),
        )
        is_duplicate &= ~arrays.ranges_to_mask(*first_runs, len(data))
        for positions, first_positions in self._crowded_windows(anchors, totals):
            doc_ids = block["doc_id"].to_numpy()[
                np.searchsorted(offsets, [positions, first_positions], "right") - 1
            ]
            is_duplicate[positions] = is_duplicate[first_positions] | (
                doc_ids[0] != doc_ids[1]
            )

        starts, stops = arrays.mask_to_ranges(is_duplicate)
        ends = stops + self.window - 1
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = arrays.run_start_mask(doc_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_indices = doc_indices[is_span_start]
        span_offsets = np.searchsorted(starts, offsets)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        deduped_offsets = (
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        deduped_bytes = data[~arrays.ranges_to_mask(starts, ends, len(data))]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(deduped_bytes, deduped_offsets),
            }
        )

    def _crowded_windows(
        self, anchors: _Anchors, totals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of hot-anchor window positions and their first occurrences in the batch.

        Only the first occurrences are shuffled. Results for the other windows are derived from them.
        """
        is_hot = totals > max(1, self.crowded)
        starts = anchors.starts[is_hot]
        stops = anchors.stops[is_hot]
        hot_positions = arrays.concat_ranges(starts, stops - starts)
        for batch_start in range(0, len(hot_positions), _BATCH_WINDOWS):
            positions = hot_positions[batch_start : batch_start + _BATCH_WINDOWS]
            content = np.lib.stride_tricks.sliding_window_view(
                anchors.data, self.window
            )[positions]
            windows = arrays.to_binary_array(
                content, np.arange(len(positions) + 1) * self.window
            )
            window_ids = windows.dictionary_encode().indices.to_numpy()
            yield positions, positions[np.unique(window_ids, return_index=True)[1]][
                window_ids
            ]

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        length = (self.window + 1) // 2
        min_hashes = _hash_words(eight_byte_words(data, length))
        width = 1
        while (step := min(width, self.window - length + 1 - width)) > 0:
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes

    def _sort_and_compare(self, passages: pa.Table) -> pa.Table:
        data, offsets = arrays.flatten_bytes(passages["passage"])
        passage_indices = arrays.offsets_to_run_ids(offsets)
        has_window = arrays.ranges_to_mask(
            offsets[:-1], offsets[1:] - self.window + 1, len(data)
        )
        suffixes = suffix_array(data)
        suffixes = suffixes[has_window[suffixes]]
        window_ids = np.cumsum(~equal_to_previous(data, suffixes, self.window)) - 1
        is_first = np.zeros(len(data), bool)
        doc_ids = passages["doc_id"].to_numpy()[passage_indices[suffixes]]
        is_first[suffixes] = _is_earliest(doc_ids, window_ids)

        starts, stops = arrays.mask_to_ranges(is_first)
        shift = (passages["start"].to_numpy() - offsets[:-1])[passage_indices[starts]]
        block_ids = passages["block"].to_numpy()[passage_indices[starts]]
        return pa.table(
            {"block": block_ids, "start": starts + shift, "stop": stops + shift}
        )


def _hash_words(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(words[0]), np.uint64)
    for word in words:
        hashes += word
        arrays.mix_hashes(hashes)
    return hashes


def _is_earliest(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag the rows with the smallest document id in their group. Group ids start at 0."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids == min_doc_ids[group_ids]
