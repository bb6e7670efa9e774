import random
import re

import pytest

from poolpulse.llm import queries
from poolpulse.llm.corpus import read_corpus_table
from poolpulse.llm.decontamination import find_benchmark_matches, drop_contaminated
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

# Synthetic questions written for these tests.
QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market, and {1} walks twice as far as {4}. On the way home {5} stops "
    "after {6} {3}. How much farther does {7} still have to walk before reaching the house?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", "Jon", 12, "km", "Mara", "Jon", 5, "Jon"
)
VARIANT_QUESTION = QUESTION_TEMPLATE.format(
    "Priya", "Óscar", "3.5", "miles", "Priya", "Óscar", "two", "Óscar"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "Bob", 12, "km", "Cy", "Di", 5, "Ed"
)
SHORT_QUESTION = "Name the longest river there."


def items(spark, rows):
    return create_small_dataframe(
        spark, rows, "item_id bigint, text string"
    ).selectExpr("*", "1 AS doc_id")


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_detects_copies_and_consistent_variants(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (1, f"Some words before {ORIGINAL_QUESTION} and some after."),
        (1, f"Some words before {ORIGINAL_QUESTION} and some after."),
        (2, VARIANT_QUESTION),
        (3, INCONSISTENT_QUESTION),
        (4, ORIGINAL_QUESTION.upper().replace(" ", " |\n")),
        (5, "filler " * 20_000 + " ".join(ORIGINAL_QUESTION.split()[:17])),
        (6, "They still have to walk before reaching the house."),
        (7, f"Quiz. {SHORT_QUESTION}"),
        (8, "Yes, and no."),
        (9, QUESTION_TEMPLATE.format("Ann", "Bob", 12, "km", "Cy", "Di", 7, "Ed")),
    ]
    benchmark = items(
        spark,
        [
            (10, ORIGINAL_QUESTION),
            (10, ORIGINAL_QUESTION),
            (11, SHORT_QUESTION),
            (12, None),
            (13, "Yes"),
        ],
    )
    matches = find_benchmark_matches(
        make_documents_df(spark, rows + make_edge_case_rows()),
        benchmark,
        broadcast_bytes=broadcast_bytes,
    )
    n_tokens = len(ORIGINAL_QUESTION.split())
    expected = [
        (1, 10, n_tokens, 1.0, 1.0, False),
        (2, 10, n_tokens, 1.0, 1.0, True),
        # Inconsistent name substitutions rule out a variant, but two windows still match verbatim.
        (3, 10, 16, 16 / n_tokens, 1.0, False),
        (4, 10, n_tokens, 1.0, 1.0, False),
        (5, 10, 17, 17 / n_tokens, 1.0, False),
        (7, 11, 5, 1.0, 1.0, False),
        (8, 13, 1, 1.0, 1.0, False),
    ]
    assert_same_rows(matches.collect(), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_detects_variants_of_items_with_many_slots(spark, broadcast_bytes):
    # Synthetic questions and variants written for this test.
    texts = [
        "Tom drives 120 km in 2 hours and 90 km in 3 hours. What is his average speed?",
        "Tom runs 5 km a day.",
        "Tom adds 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12 and 13.",
        "2 3 5 7 11",
    ]
    speed_variant = "Ann drives 150 miles in 4 hours and 60 miles in 5 hours. What is her average speed?"
    rows = [
        (1, speed_variant),
        (2, "They say that Ann runs 3 miles a week, in any weather."),
        (3, "Ann adds 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32 and 33."),
        (4, speed_variant.split(".")[0]),
        (5, speed_variant.removeprefix("Ann drives ")),
        (6, "Ann swims 3 miles a week."),
        (7, "21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32 and 33"),
        (8, "primes: 2 3 5 7 11"),
        (None, "Bob runs 9 km a month."),
        (None, "Nothing of the kind is said here."),
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows),
        items(spark, [*enumerate(texts)]),
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (1, 0, 18, 1.0, 1.0, True),
        (2, 1, 6, 1.0, 1.0, True),
        (3, 2, 16, 1.0, 1.0, True),
        (4, 0, 13, 13 / 18, 1.0, True),
        (5, 0, 16, 16 / 18, 1.0, True),
        (8, 3, 5, 1.0, 1.0, False),
        (None, 1, 6, 1.0, 1.0, True),
    ]
    assert_same_rows(matches.collect(), expected)


def test_detects_variant_followed_by_inconsistent_slot_values(spark):
    # Synthetic question and variant written for this test.
    question = "{} wants to know the mean of all the marks that the class got: {}"
    benchmark = items(spark, [(10, question.format("Tom", "1 2 3 4 1 1 1 1 1"))])
    docs = make_documents_df(spark, [(1, question.format("Ann", "9 8 7 6 5 4 3 2 1"))])
    matches = find_benchmark_matches(docs, benchmark)
    assert_same_rows(matches.collect(), [(1, 10, 18, 18 / 23, 1.0, True)])


def test_matches_verbatim_windows_when_repeated_value_is_edited_once(spark):
    # Synthetic questions and edited copies written for this test.
    questions = [
        "Tom has 12 marbles in a bag and gives some of them to a friend on the way home from "
        "school. How many marbles does {} still have?",
        "Tom bakes a tray of buns for the fair, and {} sells all of them before the rain begins.",
    ]
    benchmark = items(
        spark, [(i, text.format("Tom")) for i, text in enumerate(questions)]
    )
    docs = make_documents_df(
        spark, [(i, text.format("Tim")) for i, text in enumerate(questions)]
    )
    expected = [(0, 0, 25, 25 / 28, 1.0, False), (1, 1, 18, 18 / 19, 1.0, False)]
    assert_same_rows(find_benchmark_matches(docs, benchmark).collect(), expected)


def test_handles_short_items_unsegmented_scripts_and_math_operators(spark):
    # Synthetic questions written for this test.
    chinese = "小明有十二个苹果，他给了朋友五个，请问他还剩下几个苹果？"
    texts = [
        "Define photosynthesis briefly.\n",
        chinese,
        "What is 12 + 7?",
        "Is 3 < 4?",
    ]
    cases = {
        "Next: Define photosynthesis briefly. Thanks": [0],
        "we define photosynthesis briefly here": [],
        f"练习题{chinese}答案如下": [1],
        "小明有一只猫": [],
        "What is 30+4?": [2],
        "What is 9 / 3?": [],
        "Say what is 2019, 2020 or any later year": [],
        "Is 8 < 9?": [3],
        "Is 8 > 9?": [],
    }
    matches = find_benchmark_matches(
        make_documents_df(spark, enumerate(cases)), items(spark, enumerate(texts))
    )
    expected = [
        (doc_id, item_id)
        for doc_id, item_ids in enumerate(cases.values())
        for item_id in item_ids
    ]
    assert_same_rows(matches.select("doc_id", "item_id").collect(), expected)


def test_shared_instruction_prefix_alone_does_not_match(spark):
    # Synthetic instruction and questions written for this test.
    rng, n = random.Random(5), 300
    instruction = "read the question below with care and then put your answer on the line that follows"
    texts = [
        f"{instruction} {generate_text(rng, rng.randint(4, 20))}" for _ in range(n)
    ]
    texts += [f"{instruction} add {number} and {number + 1}" for number in range(n)]
    rows = [(doc_id, f"{instruction} {generate_text(rng, 30)}") for doc_id in range(n)]
    rows += [(1000 + item_id, texts[item_id]) for item_id in range(0, n, 7)]
    rows += [
        (2000 + number, f"{instruction} add {number}.5 and 0.1") for number in range(n)
    ]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows), items(spark, enumerate(texts))
    )
    expected = [(doc_id, min(doc_id - 1000, n)) for doc_id, _ in rows[n:]]
    assert_same_rows(matches.select("doc_id", "item_id").collect(), expected)


def test_random_templates_match_reference_implementation(spark):
    rng = random.Random(8)
    slots = [
        ["1", "25", "3.5", "ten"],
        ["Ann", "Bob", "Cy", "Di"],
        ["km", "kg", "hours", "%"],
    ]
    slot_types = {
        value: slot_type for slot_type, values in enumerate(slots) for value in values
    }

    def fill_template(template):
        return [
            rng.choice(token) if isinstance(token, list) else token
            for token in template
        ]

    def contains_item(doc, item):
        for offset in range(len(doc) - len(item) + 1):
            pairs = set(zip(item, doc[offset:]))
            if all(
                slot_types.get(source, source) == slot_types.get(target, target)
                for source, target in pairs
            ):
                pairs = [pair for pair in pairs if pair[0] in slot_types]
                if all(len(set(tokens)) >= 0.8 * len(pairs) for tokens in zip(*pairs)):
                    return True
        return False

    templates = [
        [*generate_text(rng, n).split(), *rng.choices(slots, k=4)] for n in range(3, 15)
    ]
    templates = [rng.sample(template, len(template)) for template in templates]
    texts = [fill_template(template) for template in templates]
    docs = []
    for _ in range(300):
        docs.append(
            [
                *generate_text(rng, rng.randrange(4)).split(),
                *fill_template(rng.choice(templates)),
                "end",
            ]
        )
        if rng.random() < 0.3:
            docs[-1][rng.randrange(len(docs[-1]))] = rng.choice(["edited", *slot_types])
    matches = find_benchmark_matches(
        make_documents_df(spark, enumerate(map(" ".join, docs))),
        items(spark, enumerate(map(" ".join, texts))),
        min_tokens=99,
    )
    expected = [
        (d, i)
        for d in range(300)
        for i in range(12)
        if contains_item(docs[d], texts[i])
    ]
    assert 50 < len(expected) < 200
    assert_same_rows(matches.select("doc_id", "item_id").collect(), expected)


def test_shuffles_only_candidate_documents(spark, small_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs, benchmark = (
        read_corpus_table(spark, small_dir, t) for t in ("documents", "benchmark")
    )
    for result in (
        find_benchmark_matches(docs, benchmark),
        drop_contaminated(docs, benchmark),
    ):
        plan = result._jdf.queryExecution().executedPlan().toString()
        *above_scans, _ = re.split(r"FileScan parquet \[doc_id#\d+L,text", plan)
        assert above_scans
        assert all(
            "BroadcastHashJoin" in part.rsplit("Exchange", 1)[-1]
            for part in above_scans
        )


def test_drops_only_contaminated_rows_and_handles_empty_inputs(spark):
    docs = make_documents_df(spark, [(1, VARIANT_QUESTION), *make_edge_case_rows()])
    benchmark = items(spark, [(10, ORIGINAL_QUESTION)])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text").collect(), make_edge_case_rows()
    )
    assert drop_contaminated(docs, items(spark, [])).count() == docs.count()
    assert find_benchmark_matches(make_documents_df(spark, []), benchmark).count() == 0


def test_detects_sample_corpus_contamination_without_python_udfs(spark, medium_dir):
    matches = queries.benchmark_contamination(spark, medium_dir)
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    benchmark = read_rows(medium_dir, "benchmark", "item_id", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
        for item_id, passage in benchmark
        if passage[:80] in text or passage[-80:] in text
    }
    assert (
        expected
        and {(row.doc_id, row.item_id) for row in matches.collect()} == expected
    )
