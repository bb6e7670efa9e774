"""Tests for the stored early-pool lookup and invitee suggestions from the same network."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from poolpulse.graph.suggestions import suggestions
from poolpulse.plans import network
from poolpulse.plans.activity_sql import POOL_MEMBERSHIP
from poolpulse.sources.tables import create_small_dataframe
from tests import platforms
from tests.helpers import get_physical_plan, run_sql


def make_edges_df(spark, pairs):
    return create_small_dataframe(spark, pairs, "pool_id bigint, user_id bigint")


def assert_best_suggestions(actual_rows, memberships, targets, invited):
    pools = defaultdict(set)
    for pool, user in memberships:
        pools[pool].add(user)
    ranked = defaultdict(list)
    for row in sorted(actual_rows):
        ranked[row.pool_id].append(row)
    assert ranked and ranked.keys() <= set(targets)
    for target in targets:
        affinity = Counter()
        for member in pools.get(target, ()):
            for co_members in (users for users in pools.values() if member in users):
                affinity.update(dict.fromkeys(co_members, Fraction(1, len(co_members))))
        affinity = {
            user: float(a)
            for user, a in affinity.items()
            if (target, user) not in invited
        }
        rows, expected = ranked[target], sorted(affinity.values(), reverse=True)[:5]
        assert [row.suggestion_rank for row in rows] == list(
            range(1, len(expected) + 1)
        )
        assert [row.affinity for row in rows] == pytest.approx(expected, rel=1e-12)
        assert [affinity.pop(row.user_id) for row in rows] == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize("most_listed", [3, None])
def test_suggestions_match_brute_force_with_large_pools_and_hubs(spark, most_listed):
    rng = random.Random(4)
    sizes = [150, 120, 90, *(rng.randint(1, 5) for _ in range(90))]
    members = [
        (pool, user)
        for pool, n in enumerate(sizes)
        for user in rng.sample(range(400), n)
    ]
    members += [(pool, hub) for hub in (-1, -2) for pool in rng.sample(range(93), 40)]
    invited = members + [
        (pool, user) for pool in range(0, 90, 3) for user in range(pool * 3)
    ]
    targets = [pool for pool in range(95) if pool % 10 != 1]
    result_df = suggestions(
        make_edges_df(spark, members),
        create_small_dataframe(spark, zip(targets), "pool_id bigint"),
        make_edges_df(spark, [*invited, (None, 1), (1, None)]),
        most_listed=most_listed,
    )
    assert_best_suggestions(result_df.collect(), members, targets, set(invited))


def test_partitioned_path_aggregation_has_no_downstream_join(spark, monkeypatch):
    monkeypatch.setattr("poolpulse.graph.suggestions.LANE_PATHS", 7)
    monkeypatch.setattr("poolpulse.graph.suggestions.LISTED_MEMBERS", 8)
    rng = random.Random(1)
    sizes = [60, 9, *(rng.randint(1, 8) for _ in range(40))]
    members = [
        (pool, user)
        for pool, n in enumerate(sizes)
        for user in rng.sample(range(99), n)
    ]
    targets = create_small_dataframe(spark, zip(range(42)), "pool_id bigint")
    result_df = suggestions(
        make_edges_df(spark, members), targets, make_edges_df(spark, members)
    )
    post_agg_plan = get_physical_plan(result_df).split("Aggregate")[0]
    assert "Join" not in post_agg_plan and post_agg_plan.count("Exchange") == 1
    assert_best_suggestions(result_df.collect(), members, list(range(42)), set(members))


def test_suggestions_match_brute_force_on_dirty_tables(spark, messy_dir):
    tables = platforms.make_dirty_tables()
    assert_best_suggestions(
        network.invitee_suggestions(spark, messy_dir).collect(),
        [row[:2] for row in run_sql(messy_dir, POOL_MEMBERSHIP)[1]],
        [pool for pool, *_ in tables["pools"]],
        {(pool, user) for _, user, pool, *_ in tables["invitations"]},
    )
