"""Tests for the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from poolpulse.graph import adjacency
from poolpulse.graph.communities import detect_communities, propagate_labels
from poolpulse.graph.components import connected_components
from poolpulse.graph.core import bipartite_core
from poolpulse.graph.distances import hops_to_nearest
from poolpulse.graph.influence import influence
from poolpulse.graph.overlap import overlapping_pools
from poolpulse.plans import network
from poolpulse.plans.activity_sql import POOL_MEMBERSHIP
from poolpulse.plans.labels_sql import ENGAGEMENT_LABEL
from poolpulse.scratch import ScratchTable
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, get_physical_plan, run_sql

MEMBERSHIP_SCHEMA = "user_id bigint, pool_id bigint"


@pytest.fixture(scope="module")
def edges(messy_dir):
    return run_sql(messy_dir, f"SELECT user_id, pool_id FROM ({POOL_MEMBERSHIP})")[1]


@pytest.fixture(scope="module")
def labels(messy_dir):
    return dict(
        run_sql(messy_dir, f"SELECT user_id, churn FROM ({ENGAGEMENT_LABEL})")[1]
    )


def group_pairs(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return groups


def compute_distances_from(source, edges):
    pools = group_pairs(edges).values()
    distances = {source: 0}
    queue = [source]
    for current in queue:
        for neighbour in (
            set().union(*(pool for pool in pools if current in pool)) - distances.keys()
        ):
            distances[neighbour] = distances[current] + 1
            queue.append(neighbour)
    return distances


def make_path_graph(n_users):
    """Return the users and edges of a path graph with shuffled ids. Adjacent users share one pool."""
    users, pools = (
        random.Random(seed).sample(range(n_users), n_users) for seed in (0, 1)
    )
    return users, [
        (users[i + offset], pools[i]) for i in range(n_users - 1) for offset in (0, 1)
    ]


def test_components(spark, messy_dir, edges):
    expected = []
    for user in dict(edges):
        component = compute_distances_from(user, edges)
        expected.append(
            (
                user,
                min(component),
                len(component),
                len({p for u, p in edges if u in component}),
            )
        )
    assert_same_rows(network.member_components(spark, messy_dir).collect(), expected)


def test_components_with_long_path_and_isolated_users(spark):
    users, memberships = make_path_graph(2000)
    result_df = connected_components(
        create_small_dataframe(
            spark, [*memberships, (-1, 5000), (5000, -1), (5000, -2)], MEMBERSHIP_SCHEMA
        )
    )
    expected = [(user, 0, 2000, 1999) for user in users] + [
        (-1, -1, 1, 1),
        (5000, 5000, 1, 2),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_influence_matches_exact_pagerank(spark, messy_dir, edges):
    users = sorted(dict(edges))
    pools = list(group_pairs(edges).values())
    incidence = np.array(
        [[user in pool for pool in pools] for user in users], dtype=float
    )
    transition_matrix = (
        incidence / incidence.sum(axis=0) @ (incidence.T / incidence.sum(axis=1))
    )
    expected = np.linalg.solve(
        np.eye(len(users)) - 0.85 * transition_matrix, np.full(len(users), 0.15)
    )

    actual = sorted(network.member_influence(spark, messy_dir).collect())
    assert [(row.user_id, row.n_pools) for row in actual] == list(
        zip(users, incidence.sum(axis=1))
    )
    assert [row.influence for row in actual] == pytest.approx(expected, rel=0.001)
    assert np.mean([row.influence for row in actual]) == pytest.approx(1)


def test_isolated_users_have_influence_of_one(spark):
    result_df = influence(
        create_small_dataframe(spark, [(1, 1), (1, 2), (2, 3)], MEMBERSHIP_SCHEMA)
    )
    assert sorted(result_df.collect()) == [(1, 2, 1.0), (2, 1, 1.0)]


def test_hops_to_engaged(spark, messy_dir, edges, labels):
    expected = []
    for user in dict(edges):
        reachable_targets = [
            (hops, target)
            for target, hops in compute_distances_from(user, edges).items()
            if labels.get(target)
        ]
        expected.append((user, *min(reachable_targets, default=(None, None))))
    assert_same_rows(network.hops_to_engaged(spark, messy_dir).collect(), expected)


def test_hops_on_path_graph_with_tie_and_unreachable_user(spark):
    users, memberships = make_path_graph(11)
    endpoints = [users[0], users[-1]]
    targets_df = create_small_dataframe(spark, zip(endpoints), "user_id bigint")
    result_df = hops_to_nearest(
        create_small_dataframe(spark, [*memberships, (99, 99)], MEMBERSHIP_SCHEMA),
        targets_df,
    )
    expected = [
        (user, *min(zip((i, 10 - i), endpoints))) for i, user in enumerate(users)
    ]
    assert_same_rows(result_df.collect(), [*expected, (99, None, None)])


def compute_k_core_reference(edges):
    while True:
        user_degrees, pool_degrees = Counter(u for u, _ in edges), Counter(
            p for _, p in edges
        )
        remaining_edges = [
            (u, p) for u, p in edges if user_degrees[u] >= 3 and pool_degrees[p] >= 3
        ]
        if remaining_edges == edges:
            return [(u, p, user_degrees[u], pool_degrees[p]) for u, p in edges]
        edges = remaining_edges


def test_k_core_matches_reference(spark, small_dir):
    memberships = run_sql(
        small_dir, f"SELECT user_id, pool_id FROM ({POOL_MEMBERSHIP})"
    )[1]
    expected = compute_k_core_reference(memberships)
    assert 0 < len(expected) < len(memberships)
    assert_same_rows(network.membership_core(spark, small_dir).collect(), expected)


def test_k_core_is_empty_when_one_missing_edge_cascades(spark):
    incomplete_core = [
        (user, (user + offset) % 8) for user in range(8) for offset in range(3)
    ][1:]
    assert (
        bipartite_core(
            create_small_dataframe(spark, incomplete_core, MEMBERSHIP_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("min_common", [2, 4])
def test_overlaps_with_high_degree_users_split_into_buckets(spark, min_common):
    rng = random.Random(0)
    memberships = [
        (user, pool) for user in range(30) for pool in rng.sample(range(40), user + 1)
    ]
    pools = group_pairs(memberships)
    expected = [
        (a, b, len(x & y), len(x), len(y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(pools.items()), 2)
        if len(x & y) >= min_common
    ]
    result_df = overlapping_pools(
        create_small_dataframe(spark, memberships, MEMBERSHIP_SCHEMA),
        min_common,
        lane_size=8,
    )
    assert_same_rows(result_df.collect(), expected)


def test_overlaps_avoid_pair_explosion_with_two_users_in_every_pool(spark):
    members_df = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, greatest(id, 1))) AS user_id", "id AS pool_id"
    )
    assert overlapping_pools(members_df).collect() == [(0, 1, 3, 3, 3, 1.0)]


def test_recovers_planted_communities_despite_large_cross_community_pool(spark):
    rng = random.Random(0)
    planted_communities = [range(start, start + 8) for start in range(0, 480, 8)]
    pools = [
        rng.sample(community, 5) for community in planted_communities for _ in range(8)
    ]
    pools += [rng.sample(range(480), 2) for _ in range(40)] + [range(0, 520, 2)]
    memberships = [
        (user, pool_id) for pool_id, pool in enumerate(pools) for user in pool
    ]

    detected_communities = group_pairs(
        detect_communities(
            create_small_dataframe(spark, memberships, MEMBERSHIP_SCHEMA)
        ).collect()
    ).values()
    assert (
        sum(set(community) in detected_communities for community in planted_communities)
        >= 54
    )
    assert max(map(len, detected_communities)) <= 16


def test_community_statistics_match_members(spark, messy_dir, edges, labels):
    rows = network.member_communities(spark, messy_dir).collect()
    assert sorted(row.user_id for row in rows) == sorted(dict(edges))
    communities = group_pairs((row.user_id, row.community_id) for row in rows)
    for row in rows:
        members = communities[row.community_id]
        member_labels = [labels[user] for user in members if user in labels]
        engagement_rate = (
            sum(member_labels) / len(member_labels) if member_labels else None
        )
        assert row[1:] == (
            min(members),
            len(members),
            len(member_labels),
            sum(member_labels),
            engagement_rate,
        )


def test_label_propagation_runs_to_convergence(spark, medium_dir):
    memberships = run_sql(
        medium_dir, f"SELECT user_id, pool_id FROM ({POOL_MEMBERSHIP})"
    )[1]
    members_df = create_small_dataframe(spark, memberships, MEMBERSHIP_SCHEMA)
    assert (
        propagate_labels(members_df, detect_communities(members_df))
        .where("circle != before")
        .isEmpty()
    )


def test_label_propagation_converges_without_inertia_on_oscillation_prone_graphs(spark):
    pair = [(0, 1)]
    ring = [(10 + i, 10 + (i + 1) % 12) for i in range(12)]
    complete_bipartite = [(a, b) for a in range(30, 35) for b in range(40, 45)]
    memberships = [
        (user, pool)
        for pool, users in enumerate(pair + ring + complete_bipartite)
        for user in users
    ]
    members_df = create_small_dataframe(spark, memberships, MEMBERSHIP_SCHEMA)
    communities_df = detect_communities(members_df, inertia=0)
    assert (
        propagate_labels(members_df, communities_df, inertia=0)
        .where("circle != before")
        .isEmpty()
    )
    assert {0, 1} in group_pairs(communities_df.collect()).values()


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of every scratch table written during the test."""
    row_counts = []
    original_init = ScratchTable.__init__

    def spy_init(table, df, **metrics):
        original_init(table, df, **metrics)
        row_counts.append(table.rows.count())

    monkeypatch.setattr(ScratchTable, "__init__", spy_init)
    return row_counts


DENSE_MEMBERSHIPS = [
    (user, pool) for user in range(100, 200) for pool in range(100, 103)
]


def test_bfs_iteration_writes_only_its_frontier(spark, rows_written):
    users, memberships = make_path_graph(4)
    targets_df = create_small_dataframe(spark, [users[:1]], "user_id bigint")
    hops_to_nearest(
        create_small_dataframe(
            spark, memberships + DENSE_MEMBERSHIPS, MEMBERSHIP_SCHEMA
        ),
        targets_df,
    )
    assert rows_written == [len(memberships + DENSE_MEMBERSHIPS), 1, 1, 1, 1, 0]


def test_k_core_peeling_writes_only_decreased_degrees(spark, rows_written):
    result_df = bipartite_core(
        create_small_dataframe(
            spark, make_path_graph(5)[1] + DENSE_MEMBERSHIPS, MEMBERSHIP_SCHEMA
        ),
        min_pools=2,
        min_members=2,
    )
    assert_same_rows(
        result_df.collect(), [(user, pool, 3, 100) for user, pool in DENSE_MEMBERSHIPS]
    )
    assert rows_written[2:] == [2, 2, 2, 1, 0]


@pytest.fixture
def shuffles(monkeypatch, configure):
    """Record the shuffle count in each scratch table's plan, with auto broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_counts = []
    original_init = ScratchTable.__init__

    def spy_init(table, df, **metrics):
        shuffle_counts.append(get_physical_plan(df).count("Exchange"))
        original_init(table, df, **metrics)

    monkeypatch.setattr(ScratchTable, "__init__", spy_init)
    monkeypatch.setattr(adjacency, "_PARTITION_ROWS", 40)
    return shuffle_counts


def test_influence_iteration_does_not_shuffle_memberships(spark, edges, shuffles):
    influence(create_small_dataframe(spark, edges, MEMBERSHIP_SCHEMA), tolerance=0.5)
    assert shuffles[-1] <= 5


def test_hot_keys_receive_values_without_adjacency_list(spark, edges, monkeypatch):
    monkeypatch.setattr(adjacency, "LIST_ROWS", 3)
    pool_adjacency = adjacency.Adjacency(
        create_small_dataframe(spark, edges, MEMBERSHIP_SCHEMA), "pool_id", "user_id"
    )
    values_df = create_small_dataframe(
        spark, [(p, -p) for p in group_pairs(edges)], "pool_id bigint, value bigint"
    )
    assert_same_rows(
        pool_adjacency.send(values_df).collect(), [(p, -p, user) for user, p in edges]
    )


def test_label_propagation_step_uses_at_most_four_shuffles_and_is_unchanged_by_hot_keys(
    spark, edges, shuffles, monkeypatch
):
    members_df = create_small_dataframe(spark, edges, MEMBERSHIP_SCHEMA)
    initial_labels_df = create_small_dataframe(
        spark, [(u, u % 7) for u in dict(edges)], "user_id bigint, circle bigint"
    )
    expected = ScratchTable(
        propagate_labels(members_df, initial_labels_df)
    ).rows.collect()
    assert shuffles[-1] <= 4
    monkeypatch.setattr(adjacency, "LIST_ROWS", 3)
    assert_same_rows(
        propagate_labels(members_df, initial_labels_df).collect(), expected
    )
