"""Compute the document frequency of every key in each document, shuffling a few bytes per key.

Documents have hundreds of keys such as shingles, so one Spark row per key would be many times the
size of the corpus. Instead, documents are hash-partitioned by id into blocks of a few megabytes. A
block sends each distinct key once, packed in arrays, to the reducer (`counter`) for that key, and
receives the totals in the same order. Even a hot key therefore costs only one entry per block.

With millions of blocks, each would have almost no keys to batch per reducer. Fan-out is therefore
capped at `MAX_FAN` reducers, which merge their input and forward it in the same way. One shuffle
stage handles 16 GB of text, two handle 64 TB, and each reducer holds about as many keys as a block.

Block assignment depends only on ids, so a retried task sees exactly the same block.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.llm.arrays import (
    to_binary_array,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
)
from poolpulse.llm.tasks import CHUNK_BYTES, release_memory_after
from poolpulse.shipping import ship_package

MAX_FAN = 4096

# Per-row overhead on top of the text, so that many empty texts are also spread across blocks.
_ROW_BYTES = 32
# An encoded count uses the upper 31 bits. The lowest bit marks keys found in multiple documents.
_MAX_COUNT = np.iinfo(np.int32).max

# `block` identifies the sender of a report, which is itself a reducer after the first stage.
_REPORT_SCHEMA = (
    "block bigint, counter bigint, keys binary, counts binary, homes binary"
)
_REPLY_SCHEMA = "block bigint, counter bigint, totals binary, homes binary"


@dataclass(frozen=True)
class KeyOccurrences:
    """The 64-bit hash and block-local document index (`owners`) of each key occurrence in a block.

    `zones` optionally splits the block into at most 256 sub-partitions, used to assign each key a
    canonical location. If weights are given in `loads`, a key's count is the greater of its total
    weight and its document count.
    """

    hashes: np.ndarray
    owners: np.ndarray
    zones: np.ndarray | None = None
    loads: np.ndarray | None = None


@dataclass(frozen=True)
class KeyFrequencies:
    """The document frequency (`totals`) and canonical location (`homes`) for each key occurrence.

    A shared key's location identifies one zone of one block that contains it. Both values are the
    same for all occurrences of a key. Reducers compare only 32 bits of a key, so collisions can
    occasionally overcount, but never undercount. A key in only one document has a total of 1,
    regardless of its weight.
    """

    totals: np.ndarray
    homes: np.ndarray


class DocumentBlocks:
    """`doc_id` and `text` partitioned into blocks. Null text becomes empty; null ids are dropped."""

    def __init__(self, docs: DataFrame, block_bytes: int = CHUNK_BYTES):
        ship_package(docs.sparkSession)
        valid_docs = docs.where("doc_id IS NOT NULL").selectExpr(
            "bigint(doc_id)", "coalesce(text, '') AS text"
        )
        total_bytes = (
            valid_docs.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(parallelism, -(-total_bytes // block_bytes))
        self._rows = valid_docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), self.count)
        )

    def census(self, extract_keys: Callable[[pa.Table], KeyOccurrences]) -> DataFrame:
        """Count keys across all blocks and return the replies for `resolve_key_frequencies`."""
        n_stages = next(n for n in itertools.count(1) if MAX_FAN**n >= self.count)
        fan_out = next(n for n in itertools.count(1) if n**n_stages >= self.count)
        first_stage = _ShuffleStage(fan_out, n_before=0, n_after=n_stages - 1)

        def build_reports(block: pa.Table) -> pa.Table:
            sender = block["block"][0].as_py()
            return release_memory_after(
                first_stage.send(sender, *_count_keys(extract_keys(_sort_block(block))))
            )

        return first_stage.answer(
            self._rows.groupBy("block").applyInArrow(build_reports, _REPORT_SCHEMA)
        )

    def revisit(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `side_input` and apply `func` to each id-sorted block and its matching rows."""
        return (
            self._rows.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(
                lambda block, side_rows: release_memory_after(
                    func(_sort_block(block), side_rows)
                ),
                schema,
            )
        )


def resolve_key_frequencies(keys: KeyOccurrences, replies: pa.Table) -> KeyFrequencies:
    """Map the frequencies and locations in a block's replies back to its key occurrences."""
    totals, homes = _decode_replies(replies)
    key_indices = np.unique(keys.hashes, return_inverse=True)[1]
    return KeyFrequencies(totals[key_indices], homes[key_indices])


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle, in which each group of `fan` senders splits its key range over `fan` reducers."""

    fan: int
    n_before: int
    n_after: int

    def answer(self, reports: DataFrame) -> DataFrame:
        """Aggregate `reports` through this and all later stages, and return a reply to each."""
        by_reducer = reports.groupBy("counter")
        if not self.n_after:
            return by_reducer.applyInArrow(
                lambda group: release_memory_after(self._reply(group, None)),
                _REPLY_SCHEMA,
            )
        next_stage = _ShuffleStage(self.fan, self.n_before + 1, self.n_after - 1)

        def forward_reports(group: pa.Table) -> pa.Table:
            return release_memory_after(
                next_stage.send(group["counter"][0].as_py(), *self._merged(group)[1:])
            )

        def build_replies(group: pa.Table, next_replies: pa.Table) -> pa.Table:
            return release_memory_after(self._reply(group, next_replies))

        next_replies = next_stage.answer(
            by_reducer.applyInArrow(forward_reports, _REPORT_SCHEMA)
        ).groupBy("block")
        return by_reducer.cogroup(next_replies).applyInArrow(
            build_replies, _REPLY_SCHEMA
        )

    def send(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, homes: np.ndarray
    ) -> pa.Table:
        """Range-partition a sender's sorted keys into one report per reducer. `homes` may be empty."""
        n_ranges = self.fan ** (self.n_before + 1)
        range_ids = ((keys >> np.uint64(32)).astype(np.int64) * n_ranges) >> 32
        offsets = run_offsets(range_ids)
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, sender),
                "counter": sender // n_ranges * n_ranges + range_ids[offsets[:-1]],
                "keys": to_binary_array(keys.astype(self._key_type), offsets),
                "counts": to_binary_array(counts, offsets),
                "homes": to_binary_array(homes, np.minimum(offsets, len(homes))),
            }
        )

    @property
    def _key_type(self) -> type:
        """The key dtype. The upper 32 bits are only for routing, so the last stage drops them."""
        return np.uint64 if self.n_after else np.uint32

    def _merged(self, reports: pa.Table) -> tuple[np.ndarray, ...]:
        """Merge reports into inverse indices, distinct keys, encoded totals and locations."""
        keys, key_indices = np.unique(
            _unpack_column(reports, "keys", self._key_type), return_inverse=True
        )
        counts = _unpack_column(reports, "counts", np.uint32)
        totals = _encode_counts(
            np.bincount(key_indices, counts >> 1),
            np.bincount(key_indices, 1 + counts % 2),
        )
        if self.n_before:
            homes = _unpack_column(reports, "homes", np.uint64)
        else:
            zones, offsets = flatten_bytes(reports["homes"])
            homes = (
                np.repeat(reports["block"].to_numpy(), np.diff(offsets)) << 8 | zones
            )
        return (
            key_indices,
            keys,
            totals,
            _max_home_per_key(homes.astype(np.uint64), key_indices),
        )

    def _reply(self, reports: pa.Table, next_replies: pa.Table | None) -> pa.Table:
        key_indices, _, totals, homes = self._merged(reports)
        has_homes = len(homes) > 0
        if next_replies is None:
            totals = np.where(totals % 2, totals >> 1, 1).astype(np.uint32)
        else:
            totals, homes = _decode_replies(next_replies)
        offsets = flatten_bytes(reports["counts"])[1] // 4
        home_mask = (totals[key_indices] > 1) & has_homes
        return pa.table(
            {
                "block": reports["block"],
                "counter": reports["counter"],
                "totals": to_binary_array(totals[key_indices], offsets),
                "homes": to_binary_array(
                    homes[key_indices[home_mask]],
                    lengths_to_offsets(home_mask)[offsets],
                ),
            }
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _count_keys(keys: KeyOccurrences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct keys, their encoded counts and the highest zone containing each."""
    hashes, key_indices = np.unique(keys.hashes, return_inverse=True)
    n_documents = np.bincount(distinct(key_indices << 32 | keys.owners) >> 32)
    weights = 0 if keys.loads is None else np.ceil(np.bincount(key_indices, keys.loads))
    counts = _encode_counts(np.maximum(n_documents, weights), n_documents)
    zones = np.zeros(0, np.uint8) if keys.zones is None else keys.zones
    return hashes, counts, _max_home_per_key(zones, key_indices)


def _encode_counts(totals: np.ndarray, n_documents: np.ndarray) -> np.ndarray:
    return np.minimum(totals, _MAX_COUNT).astype(np.uint32) << 1 | (n_documents > 1)


def _max_home_per_key(homes: np.ndarray, places: np.ndarray) -> np.ndarray:
    if not len(homes):
        return homes
    max_homes = np.zeros(places.max() + 1, homes.dtype)
    np.maximum.at(max_homes, places, homes)
    return max_homes


def _unpack_column(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(table[column])[0].view(dtype)


def _decode_replies(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the total and location of each reported key. Only shared keys can have a location."""
    replies = replies.sort_by("counter")
    totals = _unpack_column(replies, "totals", np.uint32)
    shared_homes = _unpack_column(replies, "homes", np.uint64)
    homes = np.zeros(len(totals), np.uint64)
    homes[totals > 1] = shared_homes if len(shared_homes) else 0
    return totals, homes
