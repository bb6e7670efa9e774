"""Tests for ordered operations on groups that span multiple range blocks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from poolpulse.operators.ordered import (
    with_range_blocks,
    with_skew_aware_row_numbers,
    with_running_totals,
)
from poolpulse.plans import evaluation, insights, network
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.test_queries_against_sql import REFERENCE_SQL

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = [1] * 8 + [None] * 3 + [2, 3, 4]
    records = [(rng.choice(keys), n, rng.randint(-2, 2)) for n in range(900)]
    return create_small_dataframe(spark, records, "k int, n int, v int")


def test_large_group_is_split_into_balanced_blocks(rows):
    sizes = (
        with_range_blocks(rows, ["k"], ["n"])
        .where("k = 1")
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(sizes) >= 5 and max(size for _, size in sizes) < 200


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_match_window_function(rows, keys):
    window = Window.partitionBy(*keys)
    expected = rows.select(
        "*", F.sum("v").over(window.orderBy(F.desc("n"))), F.sum("v").over(window)
    )
    assert_same_rows(
        with_running_totals(rows, keys, [F.desc("n")], s="v").collect(),
        expected.collect(),
    )


def test_hot_key_duplicates_break_ties_consistently_across_orderings(rows):
    orders = {"up": ["v"], "down": [F.desc("v")]}
    ranks = [
        F.row_number().over(Window.partitionBy("k").orderBy(*o, "n"))
        for o in orders.values()
    ]
    numbered_df = with_skew_aware_row_numbers(
        rows.drop("n"), "k", orders, window_rows=100
    )
    assert_same_rows(numbered_df.collect(), rows.select("k", "v", *ranks).collect())


@pytest.mark.parametrize(
    "query",
    [evaluation.roc_curve, insights.invitation_conversion, network.point_in_time_reach],
)
def test_queries_do_not_depend_on_block_boundaries(spark, messy_dir, query):
    assert_matches_sql(query(spark, messy_dir), messy_dir, REFERENCE_SQL[query])
