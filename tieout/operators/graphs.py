"""Connected components and shortest-path distances within them.

Most callers pass a link table that maps each ``member`` to its ``link_key`` values. Members that
share a key are never expanded into all pairs, so a key shared by millions still costs one row per
link. The same algorithm runs for every graph size; each task holds one shard of links at a time.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    least,
    struct,
    zeroifnull,
)

from tieout.operators.batches import factorize_rows, rebatch
from tieout.operators.joins import semi_join, lookup
from tieout.operators.rows import union_all
from tieout.workspace import staged

EDGES_PER_SHARD = 200_000


def find_connected_components(
    edges: DataFrame, within: Sequence[str] = (), links_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Label each edge endpoint (``node``, ``neighbour``) with its component's ``root`` node.

    Components are computed separately for each value of the ``within`` columns. Sorting a
    component's nodes by ``path`` keeps neighbours close together.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration runs
    union-find on every shard of edges and merges each node into the lowest-hash node that any
    shard connects it to, until all shards agree. However the edges are partitioned, each iteration
    eliminates a constant fraction of the nodes, and no task needs all the edges of a node.
    """
    edges = (
        edges.select(*within, "node", "neighbour")
        .filter("node <> neighbour")
        .distinct()
    )
    parent_maps = []
    while True:
        edges = staged(edges, "edges")
        parents = staged(
            _choose_parents(edges, within, len(parent_maps), links_per_shard), "parents"
        )
        parent_maps.append(parents.drop("disputed"))
        if parents.filter("disputed").isEmpty():
            break
        edges = _contract_edges(edges, parents, within)
    # Compose the mappings from smallest to largest, so that each is joined once at its own size.
    roots = parent_maps.pop()
    for parents in reversed(parent_maps):
        ancestors = roots.selectExpr(
            "node AS root", *within, "root AS top", "path AS top_path"
        )
        roots = lookup(parents, ancestors, ["root", *within]).selectExpr(
            *within,
            "node",
            "ifnull(top, root) AS root",
            "ifnull(top_path || path, path) AS path",
        )
    return roots


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    root_map = roots.selectExpr(f"node AS {column}", *within, "root AS moved_to")
    joined = lookup(df, root_map, [column, *within])
    return joined.withColumn(column, coalesce("moved_to", column)).drop("moved_to")


def find_connected_groups(
    links: DataFrame,
    member: str,
    link_key: str,
    within: Sequence[str] = (),
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Group members that are connected by shared link keys, returning one row per member.

    ``group_id`` is the group's lowest member. ``group_members`` and ``group_links`` count its
    members and link rows, and ``path`` comes from `find_connected_components`. ``links`` is read
    several times, so materialise it first.
    """
    roots = find_connected_components(
        _build_star_edges(links, member, link_key, within), within, links_per_shard
    )
    members = links.groupBy(member, *within).agg(count("*").alias("links"))
    members = lookup(
        members, roots.withColumnRenamed("node", member), [member, *within]
    )
    members = staged(members.withColumn("root", coalesce("root", member)), "members")
    groups = members.groupBy("root", *within).agg(
        F.min(member).alias("group_id"),
        count("*").alias("group_members"),
        F.sum("links").alias("group_links"),
    )
    return lookup(members, groups, ["root", *within], "inner").drop("root", "links")


def compute_hops_to_root(
    links: DataFrame,
    groups: DataFrame,
    member: str,
    link_key: str,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Add ``hops``, the shortest distance from each member to its ``group_id`` member.

    ``groups`` is the output of `find_connected_groups`. Links are range-partitioned by ``path`` so
    that neighbours share a shard. Each iteration computes shortest paths within every shard, then
    exchanges distances between shards and drops the groups that have converged. The iteration
    count grows with the number of shards that a path crosses, not with its length.
    """
    groups = staged(groups, "groups")
    distinct_links = links.select(member, col(link_key).alias("via")).distinct()
    sort_cols = ["group_id", "path", "via"]
    state = (
        lookup(distinct_links, groups.filter("group_members > 1"), [member], "inner")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "group_id",
            f"{member} AS member",
            "via",
            f"monotonically_increasing_id() DIV {links_per_shard} AS shard",
            f"IF({member} = group_id, 0, NULL) AS hops",
        )
    )
    state = staged(state, "shards")
    iteration_results = []
    while not iteration_results or not state.isEmpty():
        relaxed = state.groupBy("shard").applyInArrow(
            _relax_shard_distances, state.schema
        )
        iteration_results.append(staged(relaxed, "walked"))
        state = staged(_find_unconverged_groups(iteration_results[-1]), "shards")
    distances = union_all(*iteration_results).withColumnRenamed("member", member)
    min_hops = distances.groupBy(member).agg(F.min("hops").alias("hops"))
    return lookup(groups, min_hops, [member]).withColumn("hops", zeroifnull("hops"))


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the lowest node in its component."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _build_star_edges(
    links: DataFrame, member: str, link_key: str, within: Sequence[str]
) -> DataFrame:
    """Build an edge from each member to the lowest member of each of its link keys."""
    centres = links.groupBy(link_key, *within).agg(F.min(member).alias("neighbour"))
    edges = lookup(links, centres, [link_key, *within], "inner")
    return edges.select(*within, col(member).alias("node"), "neighbour")


def _choose_parents(
    edges: DataFrame, within: Sequence[str], iteration: int, links_per_shard: int
) -> DataFrame:
    """Choose each node's ``root`` for this iteration, with ``path`` as its sort key under it."""

    def find_shard_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch(batches, links_per_shard):
            columns = [*within, "node", "rank"]
            dst_nodes = shard.select([*within, "neighbour", "far_rank"]).rename_columns(
                columns
            )
            endpoints = pa.concat_tables(
                [shard.select(columns), dst_nodes], promote_options="default"
            )
            ranks = endpoints["rank"].to_numpy()
            ids, first_indices = factorize_rows(*endpoints.columns[:-1])
            rank_order = np.argsort(ranks[first_indices])
            nodes = endpoints.take(first_indices[rank_order])
            src, dst = np.split(np.argsort(rank_order)[ids], 2)
            root = union_find(len(nodes), src, dst)
            # Offset by a hash so that different shards' sort keys under one root do not overlap.
            sort_keys = (
                (ranks[0] >> 2) + (ranks[-1] >> 2) + _dfs_preorder(src, dst, root)
            )
            result = {name: nodes[name] for name in columns[:-1]}
            result |= {
                "root": nodes["node"].take(root),
                "rank": nodes["rank"].take(root),
            }
            yield from pa.table(result | {"place": sort_keys}).to_batches()

    ranked = edges.selectExpr(
        "*",
        f"xxhash64({iteration}, node) AS rank",
        f"xxhash64({iteration}, neighbour) AS far_rank",
    )
    schema = ranked.selectExpr(
        *within, "node", "node AS root", "rank", "rank AS place"
    ).schema
    return (
        ranked.mapInArrow(find_shard_roots, schema.toNullable())
        .groupBy(*within, "node")
        .agg(
            F.min(struct("rank", "root", "place")).alias("best"),
            (F.min("root") != F.max("root")).alias("disputed"),
        )
        .selectExpr(
            *within, "node", "best.root", "array(best.place) AS path", "disputed"
        )
    )


def _contract_edges(
    edges: DataFrame, parents: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Replace endpoints with their parents, then drop self-loops and duplicate edges."""
    for endpoint in ("node", "neighbour"):
        edges = replace_with_roots(edges, endpoint, parents, within)
    endpoints = [
        "greatest(node, neighbour) AS node",
        "least(node, neighbour) AS neighbour",
    ]
    return edges.filter("node <> neighbour").selectExpr(*within, *endpoints).distinct()


def _build_adjacency_list(sources: np.ndarray, targets: np.ndarray) -> list[list[int]]:
    """Return the targets of each source, indexed by zero-based source id."""
    adjacency = [[] for _ in range(sources.max() + 1)]
    for source, target in zip(sources.tolist(), targets.tolist(), strict=True):
        adjacency[source].append(target)
    return adjacency


def _dfs_preorder(src: np.ndarray, dst: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Return each node's preorder index in a depth-first search from the roots."""
    neighbours = _build_adjacency_list(np.r_[src, dst], np.r_[dst, src])
    visited, stack = {}, np.unique(root).tolist()
    while stack:
        node = stack.pop()
        if node not in visited:
            visited[node] = None
            stack += neighbours[node]
    return np.argsort(list(visited))


def _relax_shard_distances(shard: pa.Table) -> pa.Table:
    """Update ``hops`` by running multi-source Dijkstra over the links in one shard."""
    member_ids, first_indices = factorize_rows(shard["member"])
    key_ids, _ = factorize_rows(shard["via"])
    keys_by_member = _build_adjacency_list(member_ids, key_ids)
    members_by_key = _build_adjacency_list(key_ids, member_ids)
    initial_hops = np.full(len(first_indices), np.inf)
    np.fmin.at(initial_hops, member_ids, shard["hops"].cast(pa.float64()).to_numpy())
    hops = initial_hops.tolist()
    heap = sorted(
        (hops[node], node)
        for node in np.flatnonzero(np.isfinite(initial_hops)).tolist()
    )
    while heap:
        distance, current = heapq.heappop(heap)
        for key_id in keys_by_member[current]:
            neighbours, members_by_key[key_id] = members_by_key[key_id], []
            for neighbour in neighbours:
                if hops[neighbour] > distance + 1:
                    hops[neighbour] = distance + 1
                    heapq.heappush(heap, (distance + 1, neighbour))
    row_hops = np.array(hops)[member_ids]
    column = pa.array(row_hops, mask=np.isinf(row_hops)).cast(pa.int32())
    return shard.set_column(shard.column_names.index("hops"), "hops", column)


def _find_unconverged_groups(state: DataFrame) -> DataFrame:
    """Return the groups where another shard found a shorter path, with ``hops`` updated."""
    hops_by_member = state.groupBy("member").agg(F.min("hops").alias("own"))
    hops_by_key = state.groupBy("via").agg((F.min("hops") + 1).alias("through"))
    candidates = lookup(lookup(state, hops_by_member, ["member"]), hops_by_key, ["via"])
    min_hops = least("own", "through")
    improved = candidates.filter(~equal_null(min_hops, "hops"))
    unconverged = semi_join(candidates, improved, ["group_id"])
    return unconverged.withColumn("hops", min_hops).select(state.columns)
