"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Vectors are hash-partitioned into shards, so clusters of similar vectors cannot cause skew. Each
block of queries is searched against every shard, and only the top results per shard are shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, size, struct

from tieout.llm.frames import apply_per_group, repartition_for_compute, materialize
from tieout.llm.proximity_graph import BATCH_SIZE, beam_search, build_graph
from tieout.llm.vectors import (
    to_scaled_matrix,
    to_unit_vectors,
    deduplicate_vectors,
    assign_hash_blocks,
    valid_vector_or_null,
)
from tieout.operators.joins import lookup

VECTORS_PER_SHARD = 4096
QUERIES_PER_BLOCK = 16_384
DEGREE, BUILD_BEAM, ALPHA = 32, 48, 1.2
SEARCH_BEAM_WIDTH = 128

SEARCH_RESULT_SCHEMA = "query_id long, node long, first_id long, score double"


class NeighbourIndex(NamedTuple):
    """A nearest neighbour index stored as two DataFrames that can be saved and reloaded.

    ``graph`` has one row per distinct vector, with its ``shard``, its ``slot`` in that shard and
    the slots of its ``neighbours``. ``members`` maps every indexed ``vec_id`` to its ``node``.
    """

    graph: DataFrame
    members: DataFrame


def build_index(
    vectors_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_vectors: int = VECTORS_PER_SHARD,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM,
    alpha: float = ALPHA,
) -> NeighbourIndex:
    """Index rows with an id that pass `valid_vector_or_null`. Identical vectors share a node."""
    nodes_df, members_df = deduplicate_vectors(
        _select_valid_vectors(vectors_df, id_column, vector_column)
    )
    shards_df = assign_hash_blocks(nodes_df, shard_vectors).selectExpr(
        "dimension",
        "block AS shard",
        "node",
        "first_id",
        "vector",
        "xxhash64(1, vector) AS slot",
    )

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("slot").drop_columns("slot")
        graph = build_graph(
            to_unit_vectors(shard["vector"]).astype(np.float32),
            degree,
            beam_width,
            alpha,
        )
        shard = shard.append_column("slot", pa.array(np.arange(len(shard))))
        return shard.append_column("neighbours", pa.array(list(graph.astype(np.int32))))

    schema = shards_df.withColumn(
        "neighbours", lit(None).cast("array<int>")
    ).schema.toNullable()
    graph_df = apply_per_group(
        shards_df, ["dimension", "shard"], build_shard_graph, schema
    )
    return NeighbourIndex(materialize(graph_df, "graph"), members_df.distinct())


def find_nearest_neighbours(
    index: NeighbourIndex,
    queries_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1. The score is the double-precision cosine similarity of the original vectors,
    with ties broken by the smaller id. Results exclude the query's own id and vectors of a
    different dimension. Queries with a null id or an invalid vector return no rows, and queries
    with the same id are ranked together.
    """
    valid_queries_df = _select_valid_vectors(
        queries_df, id_column, vector_column
    ).withColumnRenamed("vec_id", "query_id")
    valid_queries_df = valid_queries_df.distinct().withColumn(
        "dimension", size("vector")
    )
    valid_queries_df = materialize(
        assign_hash_blocks(
            valid_queries_df, block_queries, struct("query_id", "vector")
        ),
        "queries",
    )
    last_shard_df = index.graph.groupBy("dimension").agg(
        F.max("shard").alias("last_shard")
    )
    shard_queries_df = lookup(
        valid_queries_df, last_shard_df, ["dimension"], "inner"
    ).selectExpr(
        "dimension",
        "explode(sequence(0, last_shard)) AS shard",
        "block",
        "query_id",
        "vector",
    )
    block_counts_df = valid_queries_df.select("dimension", "blocks").distinct()
    shard_graphs_df = lookup(index.graph, block_counts_df, ["dimension"], "inner")
    shard_graphs_df = shard_graphs_df.withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )

    def search_block(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k + 1, max(beam_width, k + 1))

    cogroup_keys = ["dimension", "shard", "block"]
    # Both sides derive from the same two tables, so re-alias their columns to avoid ambiguity.
    aliased_dfs = (df.toDF(*df.columns) for df in (shard_queries_df, shard_graphs_df))
    shard_queries_df, shard_graphs_df = (
        repartition_for_compute(df, *cogroup_keys).groupBy(*cogroup_keys)
        for df in aliased_dfs
    )
    shard_results_df = shard_queries_df.cogroup(shard_graphs_df).applyInArrow(
        search_block, SEARCH_RESULT_SCHEMA
    )

    # Keep k + 1 rows at both steps, because one of them may be the query's own row.
    top_nodes_df = _top_k_per_key(
        shard_results_df, "query_id", [desc("score"), "first_id"], k + 1
    ).drop("rank")
    top_members_df = _top_k_per_key(index.members, "node", ["vec_id"], k + 1).drop(
        "rank"
    )
    candidates_df = lookup(top_nodes_df, top_members_df, ["node"], "inner").filter(
        "vec_id <> query_id"
    )
    nearest_df = _top_k_per_key(candidates_df, "query_id", [desc("score"), "vec_id"], k)
    return nearest_df.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vec_id = col(id_column).cast("long").alias("vec_id")
    return df.select(
        vec_id, valid_vector_or_null(vector_column).alias("vector")
    ).dropna()


def _top_k_per_key(df: DataFrame, key: str, order_by: list, k: int) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Spark limits groups pre-shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return each query's top ``k`` nodes in the shard, rescoring its beam in double precision."""
    query_indices = [np.empty(0, int)]
    slots = [np.empty(0, int)]
    scores = [np.empty(0)]
    shard = shard.sort_by("slot")
    if len(query_block) and len(shard):
        graph = (
            shard["neighbours"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        first_ids = shard["first_id"].to_numpy()
        shard_matrix, shard_norms = to_scaled_matrix(shard["vector"])
        query_matrix, query_norms = to_scaled_matrix(query_block["vector"])
        unit_points, unit_queries = (
            to_unit_vectors(table["vector"]).astype(np.float32)
            for table in (shard, query_block)
        )
        for batch_indices in np.split(
            np.arange(len(query_block)), range(BATCH_SIZE, len(query_block), BATCH_SIZE)
        ):
            for query_idx, candidates in zip(
                batch_indices,
                beam_search(
                    unit_points, graph, unit_queries[batch_indices], beam_width
                ),
                strict=True,
            ):
                candidates = np.unique(candidates)
                dot_products = (shard_matrix[candidates] * query_matrix[query_idx]).sum(
                    axis=1
                )
                cosines = dot_products / (
                    shard_norms[candidates] * query_norms[query_idx]
                )
                top_k = np.lexsort((first_ids[candidates], -cosines))[:k]
                query_indices.append(np.full(len(top_k), query_idx))
                slots.append(candidates[top_k])
                scores.append(cosines[top_k])
    results = shard.select(["node", "first_id"]).take(np.concatenate(slots))
    results = results.add_column(
        0, "query_id", query_block["query_id"].take(np.concatenate(query_indices))
    )
    return results.append_column("score", pa.array(np.concatenate(scores)))
