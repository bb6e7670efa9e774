from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from poolpulse.llm.corpus import read_corpus_table
from poolpulse.llm.encoding import resolve_tokenizer_path
from poolpulse.scratch import ScratchTable
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_rows

STORY_TEXT = (
    "The mill by the river had stood empty for years, and the wheel no longer turned. In the "
    "spring a family came to mend the roof, clear the stream and plant a row of pear trees along "
    "the old wall. By the end of the summer there was flour on the floor again, and the road was "
    "busy with carts."
)
# Dummy password, used only for testing.
TEXT_WITH_SECRET = "Keep this note to yourself, as it has the password=0f3a9c7712be44d0 for the shed in it."


def test_pipeline_filters_and_redacts_injected_documents(spark, small_dir, tmp_path):
    benchmark_text = max(
        (text for (text,) in read_rows(small_dir, "benchmark", "text")), key=len
    )
    injected_docs = {
        5000: STORY_TEXT,
        5001: STORY_TEXT.replace("carts", "wagons"),
        5002: "BUY!! NOW!! WIN!! BIG!! " * 20,
        5003: f"This is how the exam began. {benchmark_text}",
        5004: TEXT_WITH_SECRET,
        5005: None,
    }
    rows = [
        *read_rows(small_dir, "documents", "doc_id", "text"),
        *injected_docs.items(),
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    for table in ("labels", "benchmark"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    decoded_texts = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
        if piece.doc_id in injected_docs
    }
    assert decoded_texts == {
        5000: STORY_TEXT,
        5004: TEXT_WITH_SECRET.replace("0f3a9c7712be44d0", "[REDACTED]"),
    }
    assert len({piece.doc_id for piece in pieces}) > len(rows) / 2


def test_each_stage_retains_expected_edge_case_rows(spark, small_dir):
    rows = [
        (1, TEXT_WITH_SECRET),
        (2, STORY_TEXT),
        (2, STORY_TEXT),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "bigint(length(text)) AS n_chars", "*"
    )
    *filtered_dfs, pieces_df = (
        stage(spark, docs_df, small_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    original, high_quality, deduped, decontaminated, redacted = (
        Counter(df.collect()) for df in (docs_df, *filtered_dfs)
    )

    high_quality_ids = Counter(row.doc_id for row in high_quality.elements())
    assert (
        high_quality <= original
        and high_quality_ids[2] == 2
        and high_quality_ids.keys().isdisjoint([9000, 9001, 9002])
    )
    assert deduped == decontaminated == original
    assert redacted.total() == len(rows) and {
        row.doc_id for row in redacted - original
    } == {1, 9006}
    assert all(
        row.n_chars == len(row.text) < len(TEXT_WITH_SECRET)
        for row in redacted - original
    )
    first_pieces = pieces_df.where("piece = 0").select("doc_id").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_all_stages_handle_empty_input(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = ScratchTable(stage(spark, docs_df, small_dir)).rows
    assert docs_df.count() == 0
