"""Extract collocations using dynamic itemset counting (Brin et al. 1997).

The corpus is split into a few shards that are scanned cyclically, with one Spark job per step. Words
are counted from the first step. A longer phrase gets a counter as soon as both of its (n-1)-word
subphrases reach the threshold, so phrases of all lengths are counted concurrently. A counter closes
after one full cycle, when its count is exact, and is pruned if it is below the threshold. Most long
phrases never get a counter.

There are hundreds of counters per document, so they are hash-partitioned into buckets of bounded
size and shuffled as packed arrays. Scan tasks look up frequent phrases in a fixed-size broadcast
array, which stores for each hash slot the step when one of its phrases first reached the threshold.
A hash collision can open counters for a phrase's extensions early or unnecessarily. These still run
for exactly one cycle, so collisions add work but never change the result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.llm import arrays
from poolpulse.llm.ngrams import NGrams, WordSequence
from poolpulse.llm.tasks import iter_chunks, sanitize_text
from poolpulse.operators.ordered import with_distributed_row_numbers
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable, passing_folder
from poolpulse.shipping import ship_package
from poolpulse.sources.files import get_folder_size

UNKNOWN_LANGUAGE = "und"

# Byte lookup tables. Segment delimiters end a phrase; spaces and tabs only end a word.
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_SEGMENT_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))

_NEVER_FREQUENT = np.iinfo(np.uint8).max
# Bytes of stored text per bucket, and the maximum number of counters per packed row.
_BUCKET_BYTES = 8 << 20
_COUNTERS_PER_ROW = 256
_BUCKET_KEYS = ("lang", "n_words", "bucket")
_PACKED_COUNTERS_SCHEMA = "lang string, n_words int, bucket bigint, phrases binary, opened binary, counts binary"


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    n_shards: int = 3,
    n_slots: int = 1 << 24,
) -> DataFrame:
    """Return each `lang` and `phrase` with `n_words` <= `max_words` and count `n` >= `min_count`.

    The empty phrase holds the total word count of its language. Phrases never cross punctuation or
    line breaks, may overlap, and have A-Z lowercased. `n_shards` and `n_slots` (the bytes broadcast
    per step) affect only performance.

    Null text is treated as empty and a null language as `UNKNOWN_LANGUAGE`. Duplicate rows are all
    counted, other columns are ignored, and empty input gives empty output. Each text is processed
    whole and needs about 40 times its size in memory.
    """
    if (
        min(min_count, max_words, n_shards, n_slots) < 1
        or max_words * n_shards >= _NEVER_FREQUENT
    ):
        raise ValueError(
            f"Settings must be positive, and words times shards under {_NEVER_FREQUENT}."
        )
    spark = docs.sparkSession
    sc = docs.sparkSession.sparkContext
    ship_package(spark)
    sharded_docs = docs.select(
        sanitize_text().alias("text"),
        *aliased_columns(
            lang=f"make_valid_utf8(coalesce(string(lang), '{UNKNOWN_LANGUAGE}'))",
            shard=f"int(monotonically_increasing_id() % {n_shards})",
        ),
    )
    with passing_folder(spark, "shards") as folder:
        sharded_docs.write.partitionBy("shard").parquet(folder, mode="append")
        shards = spark.read.schema(sharded_docs.schema).parquet(folder)
        n_buckets = max(
            get_folder_size(spark, folder) // _BUCKET_BYTES, sc.defaultParallelism
        )
        frequent_since, last_open_step, counters = (
            np.full(n_slots, _NEVER_FREQUENT, np.uint8),
            0,
            None,
        )
        for step in itertools.count():
            slots_broadcast = sc.broadcast(frequent_since)
            counting_pass = _CountingPass(
                step, n_shards, n_buckets, min_count, max_words, slots_broadcast
            )
            previous, counters = counters, ScratchTable(
                counting_pass.run(shards, counters and counters.rows)
            )
            slots_broadcast.destroy()
            if previous:
                previous.discard()

            frequent = counters.rows.selectExpr("lang", "n_words", "inline(frequent)")
            extensible = frequent.where(f"n_words > 0 AND n_words < {max_words}")
            if (
                newly_frequent := _occupied_slot_mask(extensible, n_slots)
                & (frequent_since == _NEVER_FREQUENT)
            ).any():
                frequent_since[newly_frequent] = last_open_step = step + 1
            if step + 1 == last_open_step + n_shards:
                return frequent.select("lang", "phrase", "n_words", "n")


def score_phrases(phrases: DataFrame, absorbed_share: float = 0.5) -> DataFrame:
    """Score each multi-word phrase from `frequent_phrases` by its lowest-scoring split.

    Splitting a phrase with count `n` into parts with counts `n_left` and `n_right` scores
    1,000,000 * n**2 / (n_left * n_right), computed exactly and rounded down. Ties go to the earliest
    split. A phrase is dropped if a single longer phrase accounts for at least `absorbed_share` of
    its occurrences.
    """
    multiword = phrases.where("n_words > 1").select(
        "*", *aliased_columns(words="split(phrase, ' ')")
    )

    def slice_phrase(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    splits = multiword.select(
        "*", *aliased_columns(cut="explode(sequence(1, n_words - 1))")
    ).select(
        *("lang", "phrase", "n", "cut"),
        *aliased_columns(
            left_part=slice_phrase("1", "cut"),
            right_part=slice_phrase("cut + 1", "n_words"),
        ),
    )
    for side in ("left", "right"):
        counts = phrases.selectExpr("lang", f"phrase AS {side}_part", f"n AS n_{side}")
        splits = skew_join(splits, counts, ["lang", f"{side}_part"])
    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    score = f"({to_decimal('n')} * n * 1000000) DIV ({to_decimal('n_left')} * n_right)"
    scored = splits.select(
        "lang",
        "phrase",
        *aliased_columns(cut=f"struct({score} AS score, cut, n, n_left, n_right)"),
    )

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is enough.
    subphrases = f"explode(array({slice_phrase('1', 'n_words - 1')}, {slice_phrase('2', 'n_words')}))"
    extension_counts = multiword.where("n_words > 2").select(
        "lang", *aliased_columns(phrase=subphrases, n_around="n")
    )
    share = Fraction(str(absorbed_share))
    is_subsumed = f"{to_decimal('n_around')} * {share.denominator} >= {to_decimal('cut.n')} * {share.numerator}"
    return (
        scored.unionByName(extension_counts, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(*aliased_columns(cut="min(cut)", n_around="max(n_around)"))
        .where(f"({is_subsumed}) IS NOT TRUE")
        .select("lang", "phrase", "cut.n", "cut.n_left", "cut.n_right", "cut.score")
    )


def rank_collocations(
    phrases: DataFrame, top: int, absorbed_share: float = 0.5
) -> DataFrame:
    """Return the `top` phrases per language from `score_phrases`, with `rank` and `n_all_words`.

    Ties are broken by descending frequency, then by phrase in byte order.
    """
    order = [F.desc("score"), F.desc("n"), "phrase"]
    scored = ScratchTable(score_phrases(phrases, absorbed_share))
    ranked = with_distributed_row_numbers(scored.rows, ["lang"], order, "rank").where(
        f"rank <= {top:d}"
    )
    scored.discard()
    totals = phrases.where("n_words = 0").selectExpr("lang", "n AS n_all_words")
    return ranked.join(totals, "lang")


class _PhraseCounters(NamedTuple):
    """Counts for phrases of one language and length, each accumulated since its `opened` step."""

    phrases: pa.StringArray
    opened: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: WordSequence, ngrams: NGrams, opened: np.ndarray
    ) -> tuple[_PhraseCounters, np.ndarray]:
        """Return a counter and a CRC for each distinct n-gram."""
        counts = np.bincount(ngrams.ids)
        ids = np.flatnonzero(counts)
        representatives = np.zeros(len(counts), np.int64)
        representatives[ngrams.ids] = np.arange(len(ngrams.ids))
        phrases = words.spelt(ngrams.starts[representatives[ids]], ngrams.size)
        return cls(phrases, opened[representatives[ids]], counts[ids]), ngrams.crcs[ids]

    def take(self, places: np.ndarray) -> _PhraseCounters:
        return _PhraseCounters(*(column.take(places) for column in self))

    def plus(self, packed: pa.RecordBatch) -> _PhraseCounters:
        """Merge these counters with a batch of packed counters, summing counts by phrase."""
        batch_phrases = (
            pc.split_pattern(packed["phrases"], "\n").flatten().cast(pa.string())
        )
        encoded = pa.concat_arrays([self.phrases, batch_phrases]).dictionary_encode()
        ids = encoded.indices.to_numpy()
        n = len(encoded.dictionary)
        opened = np.zeros(n, np.uint8)
        counts = np.zeros(n, np.int64)
        opened[ids] = np.append(self.opened, arrays.flatten_bytes(packed["opened"])[0])
        batch_counts = arrays.flatten_bytes(packed["counts"])[0].view(np.int64)
        np.add.at(counts, ids, np.append(self.counts, batch_counts))
        return _PhraseCounters(encoded.dictionary, opened, counts)

    def packed(self, lang: str, n_words: int, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack consecutive counters in the same bucket into rows of at most `_COUNTERS_PER_ROW`."""
        offsets = arrays.run_offsets(
            buckets, np.arange(len(buckets)) // _COUNTERS_PER_ROW
        )
        phrases = pc.binary_join(arrays.to_list_array(self.phrases, offsets), "\n")
        columns = {
            "lang": pa.repeat(lang, len(phrases)),
            "n_words": np.full(len(phrases), n_words, np.int32),
            "bucket": buckets[offsets[:-1]],
            "phrases": phrases.cast(pa.binary()),
            "opened": arrays.to_binary_array(self.opened, offsets),
            "counts": arrays.to_binary_array(self.counts, offsets),
        }
        return pa.record_batch(columns)


@dataclass(frozen=True)
class _CountingPass:
    """One pass over a shard. `reached` holds the first step at which each slot is known frequent."""

    number: int
    n_shards: int
    n_buckets: int
    min_count: int
    max_words: int
    reached: Broadcast

    def run(self, shards: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """Return the packed counters after this step, with each row's `frequent` phrases unpacked."""

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield self._merge(batches)

        shard = shards.where(f"shard = {self.number % self.n_shards}")
        counters = shard.mapInArrow(self._scan, _PACKED_COUNTERS_SCHEMA)
        if earlier is not None:
            counters = counters.unionByName(earlier.drop("frequent"))
        frequent_field = "frequent array<struct<phrase: string, n: bigint>>"
        return counters.groupBy(*_BUCKET_KEYS).applyInArrow(
            merge, f"{_PACKED_COUNTERS_SCHEMA}, {frequent_field}"
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for lang in pc.unique(chunk["lang"]):
                words = _words(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
                yield from self._open_counts(words, lang.as_py())

    def _open_counts(self, words: WordSequence, lang: str) -> Iterator[pa.RecordBatch]:
        """Yield packed counts for the phrases whose counters are open."""
        frequent_since = self.reached.value
        ngrams = words.singles(f"{lang} ".encode())
        opened = np.zeros(len(ngrams.starts), np.uint8)
        if self.number < self.n_shards:
            total = _PhraseCounters(
                pa.array([""]), np.zeros(1, np.uint8), np.array([len(opened)])
            )
            yield total.packed(lang, 0, np.zeros(1, np.int64))
        while True:
            # Counters for frequent n-word phrases are all closed after n cycles.
            if self.number < ngrams.size * self.n_shards:
                is_open = opened >= max(self.number + 1 - self.n_shards, 0)
                counters, crcs = _PhraseCounters.of(
                    words, ngrams.where(is_open), opened[is_open]
                )
                order = np.argsort(crcs % self.n_buckets)
                yield counters.take(order).packed(
                    lang, ngrams.size, crcs[order] % self.n_buckets
                )
            if ngrams.size == self.max_words:
                return
            extensible_since = np.maximum(
                opened, frequent_since[ngrams.crcs % len(frequent_since)][ngrams.ids]
            )
            ngrams, prefix_indices = words.longer(
                ngrams.where(extensible_since != _NEVER_FREQUENT)
            )
            extensible_since = extensible_since[extensible_since != _NEVER_FREQUENT]
            opened = np.maximum(
                extensible_since[prefix_indices], extensible_since[prefix_indices + 1]
            )

    def _merge(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Aggregate a bucket batch by batch, and prune counters that close below the threshold."""
        counters = _PhraseCounters(
            pa.array([], pa.string()), np.zeros(0, np.uint8), np.zeros(0, int)
        )
        for batch in batches:
            counters = counters.plus(batch)
        stays_open = counters.opened >= max(self.number + 2 - self.n_shards, 0)
        counters = counters.take(
            np.flatnonzero(stays_open | (counters.counts >= self.min_count))
        )

        lang, n_words, bucket = (batch[name][0].as_py() for name in _BUCKET_KEYS)
        packed = counters.packed(lang, n_words, np.full(len(counters.counts), bucket))
        frequent_indices = np.flatnonzero(counters.counts >= self.min_count)
        phrases, _, counts = counters.take(frequent_indices)
        frequent = pa.StructArray.from_arrays([phrases, counts], ["phrase", "n"])
        offsets = frequent_indices.searchsorted(
            np.arange(len(packed) + 1) * _COUNTERS_PER_ROW
        )
        return packed.append_column("frequent", arrays.to_list_array(frequent, offsets))


def _words(texts: pa.StringArray) -> WordSequence:
    """Tokenize texts into words, grouped into segments delimited by punctuation and line breaks."""
    data, _ = arrays.flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
    )
    in_word = _IS_WORD_BYTE[data]
    starts, stops = arrays.mask_to_ranges(in_word)
    segment_ids = np.cumsum(_IS_SEGMENT_DELIMITER[data], dtype=np.int32)[starts]
    return WordSequence(
        arrays.to_binary_array(
            data[in_word], arrays.lengths_to_offsets(stops - starts)
        ),
        segment_ids,
    )


def _occupied_slot_mask(phrases: DataFrame, n_slots: int) -> np.ndarray:
    """Return a mask of the hash slots of `phrases`, collected as a bitmap to bound its size."""
    bitmap_words = (
        phrases.select(
            *aliased_columns(slot=f"crc32(lang || ' ' || phrase) % {n_slots}")
        )
        .groupBy(*aliased_columns(address="int(slot DIV 64)"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(-(-n_slots // 64), "<i8")
    bitmap[bitmap_words["address"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return np.unpackbits(bitmap.view(np.uint8), count=n_slots, bitorder="little").view(
        bool
    )
