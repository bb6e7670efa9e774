"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

The lexicon holds words that occur in documents labelled toxic but rarely in others. Each word of a
text is matched by a Levenshtein automaton intersected with the lexicon's trie. A hit's weight is
the confidence in its spelling times a context score, which is lower in quotations or reported
speech and higher when addressing the reader. Logistic regression maps the sum to a probability.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.llm import arrays
from poolpulse.llm.corpus import labelled_sample
from poolpulse.llm.fuzzy import FuzzyLexicon
from poolpulse.llm.optimise import minimise, sigmoid
from poolpulse.llm.tasks import with_text_columns
from poolpulse.scratch import ScratchTable

# Hit multipliers per context, and the window sizes (in words) for quotation marks and cue words.
QUOTED, REPORTED, ADDRESSED = 0.15, 0.5, 2.0
QUOTE_WINDOW, CUE_WINDOW = 30, 4

# Matches from an opening quote to its closing quote, ignoring elision apostrophes as in 'em.
_QUOTATION = re.compile(
    r"""(?<!\w)(?: "\S.*?(?<=\S)" | “.*?” | „.*?[“”] | «.*?» | »\w.*?«
                 | ['‘](?!(?:em|tis|til|cause|bout|n|\d\ds?)\b)\S.*?(?<=\S)['’] )(?!\w)""",
    re.VERBOSE,
)
# Cue words for reported speech and second-person address in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes quoted quotes called calling word words term insult
    sagte schrieb nannte wort dit écrit mot dijo escribió llamó palabra""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you you're your dich dir bist tu toi vous tú eres usted".split()
)

# Assumed fraction of toxic documents among those containing a true toxic term.
_TERM_PURITY = 0.9
# Prior log-odds of being a toxic term: for an arbitrary word, for a spelling variant of a term, and
# for a caller-supplied seed term.
_WORD_ODDS = -7.0
_SPELLING_ODDS = 1.5
_NAMED_ODDS = 5.0
# Words below this log-odds threshold are excluded from the lexicon.
_MIN_LOG_ODDS = -3.0
# Initial weights, also the centre of the L2 penalty: intercept, log evidence and log length.
_INITIAL_WEIGHTS = (-3.0, 4.0, 0.0)

_TRIMMED_TOKEN = re.compile(r"[^\W_](?:\S*[^\W_])?")
_ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")
_HITS_SCHEMA = "array<struct<place: bigint, word: string, term: string, edits: int, context: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Confidence scores for each `known` spelling and for each term's `unseen` variants."""

    known: Mapping[str, float]
    unseen: Mapping[str, float]

    def weigh(self, texts: pa.StringArray) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the logistic regression features and the lexicon hits for each text."""
        automaton = _get_automaton(frozenset(self.unseen))
        vocabulary, word_ids, offsets = arrays.split_words(pc.utf8_lower(texts))
        tokens = vocabulary.to_numpy(zero_copy_only=False)
        matches = [_match_token(token, automaton) for token in tokens]
        positions = np.flatnonzero(
            np.fromiter(map(bool, matches), bool, len(matches))[word_ids]
        )

        evidence = np.zeros(len(texts))
        hits = [[] for _ in range(len(texts))]
        for pos, text_idx in zip(
            positions.tolist(), np.searchsorted(offsets, positions, "right") - 1
        ):
            first = max(offsets[text_idx], pos - QUOTE_WINDOW)
            last = pos + QUOTE_WINDOW
            window = tokens[
                word_ids[first : min(offsets[text_idx + 1], last + 1)]
            ].tolist()
            context_weight = context_score(window, pos - first)
            for word, edits, term in matches[word_ids[pos]]:
                evidence[text_idx] += context_weight * self.known.get(
                    word, self.unseen[term]
                )
                hits[text_idx].append(
                    (pos - offsets[text_idx], word, term, edits, context_weight)
                )
        log_length = np.log1p(np.diff(offsets)) - 5
        return (
            np.column_stack([np.ones(len(texts)), np.log1p(evidence), log_length]),
            hits,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights (`curve`) for its features."""

    lexicon: Lexicon
    curve: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, terms: Iterable[str] = (), per_class: int = 5000
) -> ToxicityModel:
    """Fit a model from `labels` (`doc_id`, `label`; 1 is toxic) and optional seed `terms`.

    Samples at most `per_class` documents per label and keeps every term and spelling variant
    learned from them. Null labels are ignored; with no labels, only `terms` are matched.
    """
    sample_df = ScratchTable(labelled_sample(docs, labels, per_class)).rows
    term_counts = _TermCounts(sample_df, frozenset(term.lower() for term in terms))

    # Use leave-one-out counts so that each training document is scored as if it were unseen.
    def build_features(label: int) -> DataFrame:
        lexicon = term_counts.lexicon(leave_out=label)
        class_df = sample_df.where(f"label = {label}")
        return with_text_columns(
            class_df, lambda texts: [list(lexicon.weigh(texts)[0])], "x array<double>"
        )

    features = build_features(0).union(build_features(1)).toArrow().sort_by("doc_id")
    x = arrays.flatten_lists(features["x"])[0].reshape(-1, 3)
    y = features["label"].to_numpy()

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        delta = weights - _INITIAL_WEIGHTS
        log_odds = x @ weights
        loss = (np.logaddexp(0, log_odds) - y * log_odds).sum() + delta @ delta / 2
        return loss, (sigmoid(log_odds) - y) @ x + delta

    return ToxicityModel(
        term_counts.lexicon(), minimise(loss_and_gradient, np.array(_INITIAL_WEIGHTS))
    )


def with_toxicity_scores(
    docs: DataFrame, model: ToxicityModel, keep_text: bool = False
) -> DataFrame:
    """Add `toxicity_score` (0 to 1) and `toxic_hits`, the lexicon matches by word position.

    Texts are scored without truncation. A null or empty text has no hits and a low score. Rows are
    processed independently, other columns pass through, and empty input stays empty.
    """

    def score_texts(texts: pa.StringArray) -> tuple[np.ndarray, list]:
        features, hits = model.lexicon.weigh(texts)
        return sigmoid(features @ model.curve), hits

    return with_text_columns(
        docs,
        score_texts,
        f"toxicity_score double, toxic_hits {_HITS_SCHEMA}",
        keep_text,
    )


def context_score(tokens: list[str], pos: int) -> float:
    """Weight the hit at `pos` in lowercase `tokens`: higher for direct abuse, lower if quoted."""
    char_offset = (
        len(" ".join([*tokens[:pos], ""]))
        + _ALPHANUMERIC_RUN.search(tokens[pos]).start()
    )
    quotations = _QUOTATION.finditer(" ".join(tokens))
    cues = _TRIMMED_TOKEN.findall(
        " ".join(tokens[max(0, pos - CUE_WINDOW) : pos + CUE_WINDOW + 1])
    )
    score = 1.0 if _REPORTED_SPEECH_WORDS.isdisjoint(cues) else REPORTED
    if any(span.start() < char_offset < span.end() for span in quotations):
        return score * QUOTED
    return score if _SECOND_PERSON_WORDS.isdisjoint(cues) else score * ADDRESSED


class _TermCounts:
    """Toxic and clean document frequencies of each term and spelling variant in a sample.

    Occurrences are deduplicated by their two neighbouring words, so duplicate texts count once.
    """

    def __init__(self, sample_df: DataFrame, seed_terms: frozenset[str]):
        schema = "uses array<struct<word: string, between: bigint>>"
        counts = ScratchTable(
            with_text_columns(sample_df, _hash_first_contexts, schema)
            .selectExpr("label", "inline(uses)")
            .distinct()
            .groupBy("word")
            .agg(
                *aliased_columns(
                    n_toxic="count_if(label = 1)", n_clean="count_if(label = 0)"
                )
            ),
            n_toxic="coalesce(sum(n_toxic), 0) + 1",
            n_all="coalesce(sum(n_toxic + n_clean), 0) + 2",
        )
        base_rate = counts.measures["n_toxic"] / counts.measures["n_all"]
        purity = max(_TERM_PURITY, (1 + base_rate) / 2)
        self._per_use = float(np.log((1 - purity) / (1 - base_rate))), float(
            np.log(purity / base_rate)
        )
        self._named = seed_terms

        clean_weight, toxic_weight = self._per_use
        log_odds = (
            _WORD_ODDS
            + F.col("n_clean") * clean_weight
            + F.col("n_toxic") * toxic_weight
        )
        candidates_df = counts.rows.where(log_odds >= _MIN_LOG_ODDS)
        terms = seed_terms.union(row.word for row in candidates_df.collect())

        def find_nearest_terms(words: pa.StringArray) -> list[list]:
            matches = map(_get_automaton(terms).nearest, arrays.to_python_values(words))
            return [[match and match[1] for match in matches]]

        words_df = counts.rows.selectExpr("*", "word AS text")
        matched_df = with_text_columns(
            words_df, find_nearest_terms, "term string"
        ).where("term IS NOT NULL")
        seed_rows = [
            Row(word=term, n_toxic=0, n_clean=0, term=term) for term in seed_terms
        ]
        self._spellings = {
            row.word: row for row in (*seed_rows, *sorted(matched_df.collect()))
        }
        counts.discard()

    def lexicon(self, leave_out: int | None = None) -> Lexicon:
        """Convert counts to confidences, excluding one occurrence of label `leave_out` from each.

        Confidence in unseen variants is estimated from the variants observed exactly once.
        """

        def log_likelihood_ratio(row: Row) -> float:
            counts = (row.n_clean, row.n_toxic)
            return sum(
                max(0, counts[k] - (k == leave_out)) * self._per_use[k] for k in (0, 1)
            )

        rows = self._spellings.values()
        term_probs = {
            row.term: sigmoid(
                log_likelihood_ratio(row)
                + (_NAMED_ODDS if row.term in self._named else _WORD_ODDS)
            )
            for row in rows
            if row.word == row.term
        }
        variant_log_odds = Counter(dict.fromkeys(term_probs, _SPELLING_ODDS))
        for row in rows:
            if row.word != row.term and row.n_toxic + row.n_clean == 1:
                variant_log_odds[row.term] += self._per_use[row.n_toxic]
        variant_probs = {
            row.word: term_probs[row.term]
            * sigmoid(variant_log_odds[row.term] + log_likelihood_ratio(row))
            for row in rows
        }
        return Lexicon(
            variant_probs | term_probs,
            {t: term_probs[t] * sigmoid(variant_log_odds[t]) for t in term_probs},
        )


def _hash_first_contexts(texts: pa.StringArray) -> list[list]:
    """Return each text's distinct words, each with a hash of its first occurrence's neighbours."""
    contexts = []
    for text in arrays.to_python_values(pc.utf8_lower(texts)):
        words = ["", *reversed(_TRIMMED_TOKEN.findall(text)), ""]
        neighbours = dict(zip(words[1:-1], zip(words, words[2:])))
        contexts.append(
            [
                (word, zlib.crc32(" ".join(pair).encode()))
                for word, pair in neighbours.items()
            ]
        )
    return [contexts]


def _match_token(token: str, automaton: FuzzyLexicon) -> list[tuple[str, int, str]]:
    """Match a token with surrounding punctuation stripped, falling back to its alphanumeric runs."""
    if token.isalnum():
        return [(token, *match)] if (match := automaton.nearest(token)) else []
    matches = []
    for trimmed in _TRIMMED_TOKEN.findall(token):
        if match := automaton.nearest(trimmed):
            matches.append((trimmed, *match))
        elif not trimmed.isalnum():
            matches += [
                (part, *hit)
                for part in _ALPHANUMERIC_RUN.findall(trimmed)
                if (hit := automaton.nearest(part))
            ]
    return matches


@functools.lru_cache(maxsize=2)
def _get_automaton(terms: frozenset[str]) -> FuzzyLexicon:
    return FuzzyLexicon(terms)
