import itertools
import random
from collections import defaultdict
from fractions import Fraction

import duckdb
import pyarrow.parquet as pq
import pytest

from poolpulse import scratch
from poolpulse.llm import jaccard, queries, queries_sql
from poolpulse.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def cluster_duplicates_reference(rows, shingle_words, threshold):
    shingles = defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] |= {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    shingles.pop(None, None)
    component, degree = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(shingles.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(set_a) + len(set_b) - overlap
        ):
            degree[id_a] += 1
            degree[id_b] += 1
            low, high = sorted((component[id_a], component[id_b]))
            component = {
                key: low if root == high else root for key, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus():
    """Build a corpus with edit chains and one text whose exact and near duplicates form a third of the rows."""
    rng = random.Random(5)

    def apply_random_edits(text):
        words = text.split()
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [[], ["edit"], [words[index], generate_text(rng, 1)]]
            )
        return rng.choice([" ", "\n", "\t "]).join(words)

    texts = [generate_text(rng, rng.randint(30, 120)) for _ in range(25)]
    for _ in range(130):
        texts.append(apply_random_edits(rng.choice(texts)))
    hot_text = generate_text(rng, 90)
    texts += [apply_random_edits(hot_text) for _ in range(90)]
    # Templates with one, two and many slots. Only the single-slot variants are all pairwise similar.
    for n_slots in (1, 2, 6):
        template = " {0} ".join(
            generate_text(rng, 90 // (n_slots + 1)) for _ in range(n_slots + 1)
        )
        texts += [template.format(serial) for serial in (1, 2, 3, 4, 5, 5)]
    texts += [
        "one",
        "ONE",
        "one two",
        " One\x0btwo ",
        "one two",
        "É",
        "é",
        "",
        "one one one one",
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        *make_edge_case_rows(),
        (rows[0][0], "another text under a taken id"),
    ]


@pytest.mark.parametrize(
    "width, threshold, lane_sets", [(3, 0.9, 16), (5, 0.8, 512), (1, 0.35, 32)]
)
def test_clusters_and_edge_counts_match_brute_force(spark, width, threshold, lane_sets):
    rows = make_near_duplicate_corpus()
    result_df = cluster_near_duplicates(
        make_documents_df(spark, rows), width, threshold, 40_000, lane_sets, True
    )
    assert_same_rows(
        result_df.collect(), cluster_duplicates_reference(rows, width, threshold)
    )


def test_clusters_include_edges_between_non_adjacent_lanes(spark):
    rows = make_near_duplicate_corpus()
    result_df = cluster_near_duplicates(
        make_documents_df(spark, rows), 3, 0.9, lane_sets=1
    )
    assert_same_rows(
        result_df.collect(),
        [row[:3] for row in cluster_duplicates_reference(rows, 3, 0.9)],
    )


def test_tile_rows_scale_roughly_linearly_with_near_duplicates(spark, monkeypatch):
    rng = random.Random(6)
    tile_row_counts = []
    original_tiles = jaccard._tiles
    words = generate_text(rng, 200).split()

    def tiles_spy(*args):
        tile_row_counts[-1] += original_tiles(*args).count()
        return original_tiles(*args)

    def make_near_duplicate():
        edit_indices = rng.sample(range(len(words)), 2)
        return " ".join(
            "edit" if index in edit_indices else word
            for index, word in enumerate(words)
        )

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    for n_docs in (600, 2400):
        tile_row_counts.append(0)
        docs_df = make_documents_df(
            spark, [(doc_id, make_near_duplicate()) for doc_id in range(n_docs)]
        )
        assert {
            row.component_id
            for row in cluster_near_duplicates(docs_df, lane_sets=32).collect()
        } == {0}
    assert tile_row_counts[1] < 6 * tile_row_counts[0]


def test_deduplication_keeps_smallest_id_and_threshold_is_inclusive(spark):
    rows = [
        (3, "a b c d"),
        (2, "a b c d e"),
        (1, "a b c x y"),
        (4, None),
        (5, None),
        (None, "a b c d"),
    ]
    rows += [(6, "the same row")] * 3
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.8)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), rows[1:])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_clusters_match_sql_reference(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        expected = connection.execute(queries_sql.SIMILARITY_CLASSES).fetchall()
    assert_same_rows(queries.similar_documents(spark, small_dir).collect(), expected)


def test_leaves_no_shingle_sets_in_scratch_directory(spark, tmp_path, monkeypatch):
    scratch.shared_root(spark)
    monkeypatch.setattr(scratch, "shared_root", lambda session: str(tmp_path))
    text = generate_text(random.Random(8), 200)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, [(1, text), (2, f"{text} more"), (3, "other")])
    )
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    stored_columns = {
        name
        for file in tmp_path.glob("*/*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "component_id" in stored_columns and stored_columns.isdisjoint(
        {"tokens", "searched"}
    )
