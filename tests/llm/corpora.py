"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from poolpulse.functions.columns import quoted
from poolpulse.sources.tables import create_small_dataframe

# Extra columns whose names collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = """block size score start piece offset words hash label secrets shard weight rank place
    document _score _REDACTED _key _text _0 _other_doc_id meta.url it`s""".split()

_SYLLABLES = "ka lo mi ren tu sha be dor in val ès ño qui zu per an".split()


def generate_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, non-Latin and very long text, a duplicate and a null id."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\r\n ",
        "x",
        "日本語 😀 é\x00",
        generate_text(rng, 30_000),
        "a" * 20_000,
    ]
    duplicate_row = (first_id + len(texts), generate_text(rng, 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 20)),
    ]


def make_documents_df(spark, rows):
    docs = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return docs.selectExpr(
        "*", *(f"'extra' AS {quoted(name)}" for name in CONFLICTING_COLUMNS)
    )


def read_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
