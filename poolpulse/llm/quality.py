"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from language-independent word-shape features of the line and its two
neighbours. A document's score is the length-weighted mean of its lines' probabilities of being
good, taken from the forward-backward marginals.

Labels are document-level, so lines inherit their document's label. Some training documents are
concatenated in pairs so that the model sees sequences with label transitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import unique_column_name
from poolpulse.llm import arrays
from poolpulse.llm.corpus import labelled_sample
from poolpulse.llm.crf import ChainCrf
from poolpulse.llm.tasks import with_text_columns

# Each pattern gives one feature: the fraction of a line's words that match it.
_WORD_SHAPES = {
    "plain": r"^\p{P}?[\p{L}\p{M}]+\p{P}?$",
    "capitals": r"\p{Lu}\p{Lu}",
    "digits": r"\p{N}",
    "only_signs": r"^[\p{P}\p{S}]+$",
    "run_of_signs": r"[\p{P}\p{S}]{2}",
}
_N_FEATURES = len(_WORD_SHAPES) + 7

# Every Nth training document is concatenated with the next one.
_CONCAT_INTERVAL = 8


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 3000,
    max_sample_lines: int = 200,
    penalty: float = 0.1,
) -> ChainCrf:
    """Fit the line-quality CRF on `labels` (`doc_id`, `label`; 1 is good).

    Samples at most `per_class` documents per label and drops those with more than
    `max_sample_lines` lines. Null labels and blank texts are ignored. With no training data, every
    line scores 0.5.
    """

    def extract_features(texts: pa.StringArray) -> list[pa.Array]:
        features, _, offsets = _line_features(texts)
        return [
            arrays.to_list_array(
                features.astype(np.float32).ravel(), offsets * _N_FEATURES
            )
        ]

    sample = (
        with_text_columns(
            labelled_sample(docs, labels, per_class),
            extract_features,
            "lines array<float>",
        )
        .where(F.size("lines").between(1, max_sample_lines * _N_FEATURES))
        .withColumn("draw", F.hash("doc_id"))
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    values, offsets = arrays.flatten_lists(sample["lines"])
    offsets //= _N_FEATURES
    line_labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
    chain_offsets = np.delete(offsets, np.arange(1, len(sample), _CONCAT_INTERVAL))
    features = _add_neighbour_features(values.reshape(-1, _N_FEATURES), chain_offsets)
    return ChainCrf.fit(features, line_labels, chain_offsets, penalty)


def with_quality_scores(
    docs: DataFrame, model: ChainCrf, keep_text: bool = False
) -> DataFrame:
    """Add `quality_score` (0 to 1) and `line_scores` (one per non-blank line).

    Texts are never truncated. A null or blank text has no lines and scores 0. Rows are scored
    independently, other columns pass through, and empty input gives empty output.
    """
    schema = "quality_score double, line_scores array<float>"
    return with_text_columns(
        docs, lambda texts: _score_texts(texts, model), schema, keep_text
    )


def filter_by_quality(docs: DataFrame, model: ChainCrf, threshold: float) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, without adding columns."""
    score_col = unique_column_name("_score", docs.columns)
    scored = with_text_columns(
        docs, lambda texts: _score_texts(texts, model)[:1], f"{score_col} double", True
    )
    return scored.where(F.col(score_col) >= threshold).drop(score_col)


def _score_texts(texts: pa.StringArray, model: ChainCrf) -> tuple[np.ndarray, pa.Array]:
    features, lengths, offsets = _line_features(texts)
    line_scores = model.marginals(_add_neighbour_features(features, offsets), offsets)
    doc_indices = arrays.offsets_to_run_ids(offsets)
    n_chars = np.maximum(np.bincount(doc_indices, lengths, len(texts)), 1)
    scores = np.bincount(doc_indices, lengths * line_scores, len(texts)) / n_chars
    return scores, arrays.to_list_array(line_scores.astype(np.float32), offsets)


def _line_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each non-blank line, and each text's line offset."""
    split = pc.split_pattern(texts, "\n")
    vocabulary, word_ids, word_offsets = arrays.split_words(split.flatten())
    has_words = np.diff(word_offsets) > 0
    lines, word_offsets = split.flatten().filter(has_words), arrays.distinct(
        word_offsets
    )
    offsets = arrays.lengths_to_offsets(has_words)[split.offsets.to_numpy()]
    n_words = np.diff(word_offsets)
    line_indices = arrays.offsets_to_run_ids(word_offsets)

    def match_vocabulary(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return arrays.run_sums(word_values, word_offsets) / n_words

    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    line_word_keys = line_indices << 32 | word_ids
    doc_line_keys = (
        arrays.offsets_to_run_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate_line = np.ones(len(lines), bool)
    is_duplicate_line[np.unique(doc_line_keys, return_index=True)[1]] = False
    features = [
        *(
            mean_per_line(match_vocabulary(pattern)[word_ids])
            for pattern in _WORD_SHAPES.values()
        ),
        mean_per_line(word_lengths <= 3),
        mean_per_line(np.minimum(word_lengths, 20)) / 10,
        mean_per_line(~arrays.run_start_mask(line_word_keys)),
        mean_per_line(~arrays.run_start_mask(np.sort(line_word_keys))),
        np.minimum(np.log(n_words) / 5, 1),
        match_vocabulary(r"[\p{L}\p{N}][.?!。]\p{P}?$")[word_ids[word_offsets[1:] - 1]],
        is_duplicate_line,
    ]
    return np.column_stack(features), pc.utf8_length(lines).to_numpy(), offsets


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term and the adjacent lines' features, with edge padding at chain boundaries."""
    line_indices = np.arange(len(features))
    chain_ids = arrays.offsets_to_run_ids(offsets)
    prev_indices = np.maximum(line_indices - 1, offsets[chain_ids])
    next_indices = np.minimum(line_indices + 1, offsets[chain_ids + 1] - 1)
    return np.column_stack(
        [
            np.ones(len(line_indices)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
