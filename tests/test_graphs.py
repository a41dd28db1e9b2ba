"""Test connected components and hop counts against an in-memory breadth-first search."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from tests.support import row_multiset, make_df, run_spec_query
from tieout.operators import graphs
from tieout.operators.graphs import find_connected_groups, compute_hops_to_root
from tieout.plans.breaks import break_cases
from tieout.plans.funds import fund_identity_clusters


def search(edges):
    """Map each member to its component root and hop count using breadth-first search."""
    values_by_member = defaultdict(set)
    members_by_value = defaultdict(set)
    for member, value in edges:
        values_by_member[member].add(value)
        members_by_value[value].add(member)
    visited = {}
    for root in sorted(values_by_member):
        queue = [] if root in visited else [root]
        visited.setdefault(root, (root, 0))
        for member in queue:
            for neighbor in {
                other
                for value in values_by_member[member]
                for other in members_by_value.pop(value, ())
            }:
                if neighbor not in visited:
                    visited[neighbor] = (root, visited[member][1] + 1)
                    queue.append(neighbor)
    return visited


def reference_clusters(edges):
    bfs_result = search(edges)
    sizes = Counter(root for root, _ in bfs_result.values())
    return row_multiset(
        (member, root, sizes[root], hops) for member, (root, hops) in bfs_result.items()
    )


def run_clustering(spark, edges, kind="int", **options):
    edges_df = make_df(spark, edges, member=kind, value=kind)
    groups_df = find_connected_groups(edges_df, "member", "value", **options)
    hops_df = compute_hops_to_root(edges_df, groups_df, "member", "value", **options)
    return row_multiset(hops_df.select("member", "group_id", "group_members", "hops"))


@pytest.mark.parametrize("links_per_shard", [100_000, 5000])
def test_long_chain_ending_in_high_degree_node(spark, links_per_shard):
    chain = random.Random(0).sample(range(2000), 2000)
    edges = [
        (member, i + offset) for i, member in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(member, value) for member in range(5000, 8000) for value in (0, member)]
    edges += [(9000, -2), (9000, -2)]
    assert run_clustering(
        spark, edges, links_per_shard=links_per_shard
    ) == reference_clusters(edges)


def test_iterations_scale_with_shard_count_not_hop_count(spark):
    chain = random.Random(0).sample(range(2000), 2000)
    edges = [
        (member, i + offset) for i, member in enumerate(chain) for offset in (0, 1)
    ]
    with patch.object(graphs, "staged", wraps=graphs.staged) as staged_spy:
        assert run_clustering(spark, edges, links_per_shard=500) == reference_clusters(
            edges
        )
    iterations = sum(call.args[1] == "walked" for call in staged_spy.call_args_list)
    assert 1 < iterations <= 3 * len(edges) / 500


def test_strings_differing_after_nul_byte_remain_distinct(spark):
    edges = [("a\0x", "v\0x"), ("b", "v\0x"), ("b", "v\0y"), ("c", "v\0y")]
    edges += [("a\0y", "w"), ("d", "w")]
    assert run_clustering(spark, edges, kind="string") == reference_clusters(edges)


def test_single_edge_shards_connect_chain_within_each_scope(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        ("whole", member, i + offset)
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [("cut", member, value) for _, member, value in edges if value != 100]
    edges_df = make_df(spark, edges, scope="string", member="int", value="int")
    groups_df = find_connected_groups(
        edges_df, "member", "value", ["scope"], links_per_shard=1
    )
    bfs_result = search(
        ((scope, member), (scope, value)) for scope, member, value in edges
    )
    expected = [(*member, root[1]) for member, (root, _) in bfs_result.items()]
    assert row_multiset(
        groups_df.select("scope", "member", "group_id")
    ) == row_multiset(expected)


def test_components_larger_than_one_shard(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(40)) for _ in range(110)]
    assert run_clustering(spark, edges, links_per_shard=25) == reference_clusters(edges)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_break_cases(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    breaks = run_spec_query(
        data_dir,
        "reconcile_holders",
        "as_of_date, tax_id, instrument_code",
        "diff <> 0",
    )
    bfs_result = search(((day, tax_id), (day, code)) for day, tax_id, code in breaks)
    holder_counts = Counter(root for root, _ in bfs_result.values())
    case_by_break = {row: bfs_result[row[:2]][0] for row in breaks}
    break_counts = Counter(case_by_break.values())
    expected = [
        (*row, case[1], break_counts[case], holder_counts[case])
        for row, case in case_by_break.items()
    ]
    assert row_multiset(break_cases(spark, data_dir)) == row_multiset(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_fund_identity_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = run_spec_query(
        data_dir,
        "read_fund_registry",
        "tax_id, account, fund_short_name",
        "tax_id IS NOT NULL",
    )
    edges = [
        (row[0], (col_index, value))
        for row in records
        for col_index, value in enumerate(row)
        if value
    ]
    assert row_multiset(fund_identity_clusters(spark, data_dir)) == reference_clusters(
        edges
    )
