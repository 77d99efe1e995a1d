"""Test basket and household analytics against brute-force references that enumerate every pair."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from tests.support import LARGE_DATA_CONF, duck, sorted_rows, make_sales_df, settings
from tillrank.analytics import baskets, customers
from tillrank.operators.components import connected_components
from tillrank.operators.cooccurrence import (
    SHARD_SIZE,
    find_frequent_pairs,
    drop_singleton_groups,
    count_neighbours,
)
from tillrank.sources.warehouse import read_sales
from tillrank.workspace import checkpoint


def query_baskets(warehouse) -> list[set]:
    sql = "SELECT list(ss_item_sk) FROM store_sales WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL"
    return [
        set(items)
        for (items,) in duck(warehouse)
        .sql(f"{sql} GROUP BY ss_ticket_number")
        .fetchall()
    ]


def make_memberships_df(spark, groups):
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    return checkpoint(spark.createDataFrame(rows, "group bigint, member bigint"))


def reference_components(nodes, edges) -> list[set]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


@pytest.fixture
def mixed_groups():
    """Return small groups plus enough overlapping large ones that members skip pair expansion in different groups."""
    rng = random.Random(5)
    sizes = [rng.randrange(1, 7) for _ in range(150)] + [
        SHARD_SIZE + extra for extra in (0, 1, 1, 9, 40, 90, 200)
    ]
    return [set(rng.sample(range(-100, 300), size)) for size in sizes]


@pytest.mark.parametrize("min_shared", [1, 2, 3, 5])
def test_frequent_pairs_match_brute_force(spark, mixed_groups, min_shared):
    pair_counts = Counter(
        pair for group in mixed_groups for pair in combinations(sorted(group), 2)
    )
    degree = Counter(member for group in mixed_groups for member in group)
    expected = [
        (a, b, degree[a], degree[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]
    with settings(spark, LARGE_DATA_CONF):
        pairs = find_frequent_pairs(
            make_memberships_df(spark, mixed_groups), min_shared
        )
        assert sorted_rows(
            pairs.select("a", "b", "groups_a", "groups_b", "shared")
        ) == sorted_rows(expected)


def test_count_neighbours_deduplicates_across_groups(spark, mixed_groups):
    edges = {pair for group in mixed_groups for pair in permutations(group, 2)}
    with settings(spark, LARGE_DATA_CONF):
        counts = count_neighbours(
            drop_singleton_groups(make_memberships_df(spark, mixed_groups))
        )
        assert dict(counts.collect()) == Counter(a for a, _ in edges)


def test_large_group_avoids_materializing_all_pairs(spark):
    size = 100_000
    # Each member belongs to one large group (about five billion pairs) and two small groups with the same partner.
    memberships = checkpoint(
        spark.range(size).selectExpr(
            f"explode(array(-1L, id DIV 2, {size} + id DIV 2)) AS group", "id AS member"
        )
    )
    assert find_frequent_pairs(memberships, 3).groupBy("shared").count().collect() == [
        (3, size // 2)
    ]
    assert count_neighbours(drop_singleton_groups(memberships)).groupBy(
        "neighbour_count"
    ).count().collect() == [(size - 1, size)]


def test_count_neighbours_is_exact_for_large_overlapping_groups_with_sparse_keys(spark):
    # Four blocks of 50,000 members: each large group spans two adjacent blocks. Small groups pair the outer blocks.
    group_exprs = "IF(id < 150000, id DIV 50000, NULL), IF(id >= 50000, id DIV 50000 - 1, NULL), 9 + id % 150000"
    memberships = spark.range(200_000).selectExpr(
        f"explode(array({group_exprs})) AS group", "xxhash64(id) AS member"
    )
    counts = (
        count_neighbours(drop_singleton_groups(checkpoint(memberships.dropna())))
        .groupBy("neighbour_count")
        .count()
    )
    assert sorted(counts.collect()) == [(100_000, 100_000), (149_999, 100_000)]


def test_copurchase_rank_matches_pagerank_on_explicit_edges(
    spark, any_warehouse, monkeypatch
):
    # Shrink the salt buckets so hot items and tickets in these small tables are split as they would be at scale.
    monkeypatch.setattr("tillrank.operators.cooccurrence.LANE_SIZE", 20)
    adjacency = defaultdict(Counter)
    for ticket in query_baskets(any_warehouse):
        for a, b in permutations(ticket, 2):
            adjacency[a][b] += 1
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(10):
        score_per_weight = {
            item: scores[item] / adjacency[item].total() for item in adjacency
        }
        scores = {
            item: 0.15 / len(adjacency)
            + 0.85
            * sum(score_per_weight[src] * weight for src, weight in weights.items())
            for item, weights in adjacency.items()
        }
    ranked_rows = baskets.item_copurchase_rank(
        read_sales(spark, any_warehouse)
    ).collect()
    assert sorted(row[:2] for row in ranked_rows) == sorted(
        (item, len(weights)) for item, weights in adjacency.items()
    )
    assert {row.item_sk: row.score for row in ranked_rows} == pytest.approx(
        scores, rel=1e-9
    )


def test_frequent_item_sets_match_depth_first_search(spark, any_warehouse):
    tickets = query_baskets(any_warehouse)
    min_support = max(5, math.ceil(len(tickets) / 500))
    ticket_ids_by_item = defaultdict(set)
    for ticket_id, ticket in enumerate(tickets):
        for item in ticket:
            ticket_ids_by_item[item].add(ticket_id)

    def mine_item_sets(prefix, candidates):
        frequent = [
            (item, ticket_ids)
            for item, ticket_ids in candidates
            if len(ticket_ids) >= min_support
        ]
        for index, (item, ticket_ids) in enumerate(frequent):
            yield [*prefix, item], len(prefix) + 1, len(ticket_ids)
            yield from mine_item_sets(
                [*prefix, item],
                [(other, ticket_ids & ids) for other, ids in frequent[index + 1 :]],
            )

    result_df = baskets.frequent_item_sets(read_sales(spark, any_warehouse))
    assert sorted_rows(result_df) == sorted_rows(
        list(mine_item_sets([], sorted(ticket_ids_by_item.items())))
    )


def test_frequent_item_sets_use_unrounded_min_support_over_all_tickets(spark):
    rows = [(ticket, item) for ticket in range(3) for item in (10, 9, 8, 8)]
    rows += [(ticket, ticket) for ticket in range(20, 26)]
    sales = make_sales_df(spark, "ticket_number item_sk", rows)
    assert max(
        baskets.frequent_item_sets(sales, 1, Fraction(3, 9)).collect(),
        key=lambda row: row.set_size,
    ) == ([8, 9, 10], 3, 3)
    assert baskets.frequent_item_sets(sales, 1, Fraction(301, 900)).collect() == []


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(11)
    edges = [(node, node + 1) for node in range(400)] + [
        (1000, leaf) for leaf in range(1001, 1400)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(300)
    ]
    actual = defaultdict(set)
    edges_with_self_loop = spark.createDataFrame(
        [*edges, (5000, 5000)], "a long, b long"
    )
    for node, component in connected_components(edges_with_self_loop).collect():
        actual[component].add(node)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_households_match_union_find_on_shared_addresses(spark, any_warehouse):
    sql = "SELECT ss_customer_sk, ss_addr_sk, ss_net_paid FROM store_sales WHERE ss_customer_sk IS NOT NULL"
    revenue_by_customer = defaultdict(Decimal)
    first_customer_by_address = {}
    edges = []
    for customer, address, amount in duck(any_warehouse).sql(sql).fetchall():
        revenue_by_customer[customer] += amount or 0
        if address is not None:
            edges.append(
                (customer, first_customer_by_address.setdefault(address, customer))
            )
    expected = [
        (
            customer,
            min(household),
            len(household),
            sum(revenue_by_customer[member] for member in household),
        )
        for household in reference_components(revenue_by_customer, edges)
        for customer in household
    ]
    assert sorted(
        customers.household_revenue(read_sales(spark, any_warehouse)).collect()
    ) == sorted(expected)
