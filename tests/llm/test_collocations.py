import random
import re
from collections import Counter

import duckdb
import pytest

from poolpulse.llm import collocations, queries, queries_sql
from poolpulse.llm.collocations import (
    rank_collocations,
    frequent_phrases,
    score_phrases,
)
from poolpulse.scratch import ScratchTable
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, generate_text


def make_corpus_df(spark, rows):
    docs = create_small_dataframe(spark, rows, "lang string, text string")
    return docs.selectExpr(
        "*", "'extra' AS shard", "'extra' AS phrase", "'extra' AS `a.b`"
    )


def make_phrases_df(spark, counts):
    rows = [("en", phrase, len(phrase.split()), n) for phrase, n in counts.items()]
    return create_small_dataframe(
        spark, rows, "lang string, phrase string, n_words int, n bigint"
    )


def count_phrases_reference(rows, min_count, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(r"[^\x20\x09]+", segment.decode())
            for n_words in range(max_words + 1):
                for start in range(len(words) - max(n_words, 1) + 1):
                    phrase = " ".join(words[start : start + n_words])
                    counts["und" if lang is None else lang, phrase, n_words] += 1
    return [(*key, n) for key, n in counts.items() if n >= min_count]


@pytest.mark.parametrize(
    "min_count, max_words, n_shards, n_slots",
    [(4, 3, 3, 1 << 20), (3, 4, 2, 2000), (5, 3, 1, 1)],
)
def test_counts_are_exact_despite_hash_collisions(
    spark, min_count, max_words, n_shards, n_slots
):
    rng = random.Random(12)
    parts = [
        "New York",
        "new\tyork  city",
        "ha ha ha ha",
        "É é",
        "a b",
        ",",
        "!\n",
        "\v",
        "'",
    ]
    rows = [
        (
            rng.choice(["en", "en", "dé", "", None]),
            " ".join(rng.sample([*parts, generate_text(rng, 9)], 6)),
        )
        for _ in range(200)
    ]
    rows += [("und", text) for _, text in make_edge_case_rows()]
    actual = frequent_phrases(
        make_corpus_df(spark, rows), min_count, max_words, n_shards, n_slots
    )
    assert_same_rows(
        actual.collect(), count_phrases_reference(rows, min_count, max_words)
    )


def test_pipelines_ngram_lengths_and_prunes_infrequent_candidates(spark, monkeypatch):
    snapshots = []

    def spy_scratch_table(df):
        table = ScratchTable(df)
        snapshots.append({})
        for row in table.rows.collect():
            counts = memoryview(row.counts).cast("q")
            snapshots[-1].update(zip(row.phrases.decode().split("\n"), counts))
        return table

    monkeypatch.setattr(collocations, "ScratchTable", spy_scratch_table)
    rows = [("en", f"a b c. a b c once{shard}. late comer") for shard in range(3)]
    frequent_phrases(make_corpus_df(spark, rows).coalesce(1), min_count=2, n_shards=3)
    history = {
        phrase: [snapshot.get(phrase) for snapshot in snapshots]
        for phrase in set().union(*snapshots)
    }
    assert history["a"][:5] == [2, 4, 6, 6, 6]
    assert history["a b"][:5] == [None, 2, 4, 6, 6]
    assert history["a b c"][:5] == [None, None, 2, 4, 6]
    assert history["late comer"] == [None, None, 1, 2, 3, 3, 3]
    assert history["once0"][:3] == [1, 1, None] and "c once0" not in history


def test_ranks_by_lowest_scoring_split_and_drops_subsumed_phrases(spark):
    counts = {"": 999, "a": 40, "b": 50, "c": 40, "d": 30, "é": 30, "z": 30}
    counts |= {
        "a b": 20,
        "b c": 21,
        "a b c": 10,
        "d d": 25,
        "d d d": 12,
        "z é": 15,
        "é z": 15,
    }
    ranked = rank_collocations(make_phrases_df(spark, counts), top=5).orderBy("rank")
    assert ranked.drop("lang").collect() == [
        ("d d", 25, 30, 30, 694_444, 1, 999),
        ("z é", 15, 30, 30, 250_000, 2, 999),
        ("é z", 15, 30, 30, 250_000, 3, 999),
        ("b c", 21, 50, 40, 220_500, 4, 999),
        ("d d d", 12, 30, 25, 192_000, 5, 999),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    n = 10**15
    counts = {"a": 2 * n - 1, "b": 2 * n + 1, "a b": n, "c": n + 1, "d": n, "c d": n}
    scores = score_phrases(make_phrases_df(spark, counts)).select("phrase", "score")
    assert dict(scores.collect()) == {"a b": 250_000, "c d": 999_999}


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_tables_without_words_have_no_collocations(spark, rows):
    assert (
        rank_collocations(frequent_phrases(make_corpus_df(spark, rows)), top=5).count()
        == 0
    )


def test_sample_corpus_collocations_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.execute(queries_sql.TOP_COLLOCATIONS).fetchall()
    actual = queries.top_collocations(spark, medium_dir)
    assert actual.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert len(expected) > 500
    assert_same_rows(actual.collect(), expected)
