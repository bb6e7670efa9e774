import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from poolpulse.llm import arrays, census
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize("fan, with_homes", [(4096, True), (6, False), (4, True)])
def test_occurrences_resolve_to_document_frequency_and_one_home_per_key(
    spark, monkeypatch, fan, with_homes
):
    monkeypatch.setattr(census, "MAX_FAN", fan)
    rng = random.Random(10)
    words_by_doc = [
        [7, 7, *rng.choices(range(1, 9000), k=rng.randint(0, 30))] for _ in range(400)
    ]
    rows = [
        (doc_id, " ".join(map(str, doc_words)))
        for doc_id, doc_words in enumerate(words_by_doc)
    ]
    blocks = census.DocumentBlocks(
        make_documents_df(spark, [*rows, (400, None), (None, "7")]), block_bytes=1500
    )
    assert 16 < blocks.count <= 36

    def extract_words(block):
        vocabulary, word_ids, offsets = arrays.split_words(
            block["text"].combine_chunks()
        )
        return vocabulary.take(word_ids).cast(
            pa.int64()
        ).to_numpy(), arrays.offsets_to_run_ids(offsets)

    def extract_keys(block):
        words, doc_indices = extract_words(block)
        zones = doc_indices.astype(np.uint8) if with_homes else None
        return census.KeyOccurrences(
            arrays.mix_hashes(words.astype(np.uint64)), doc_indices, zones
        )

    def build_frequency_table(block, replies):
        frequencies = census.resolve_key_frequencies(extract_keys(block), replies)
        columns = [extract_words(block)[0], frequencies.totals, frequencies.homes]
        return pa.table(
            [column.astype(np.int64) for column in columns], ["word", "total", "home"]
        )

    actual = blocks.revisit(
        blocks.census(extract_keys),
        build_frequency_table,
        "word long, total long, home long",
    )
    actual = actual.collect()
    expected_frequencies = Counter(
        word for doc_words in words_by_doc for word in set(doc_words)
    )
    assert len(actual) == sum(map(len, words_by_doc))
    assert sorted(row[:2] for row in set(actual)) == sorted(
        expected_frequencies.items()
    )
    assert (len({row.home for row in actual}) > 100) == with_homes
