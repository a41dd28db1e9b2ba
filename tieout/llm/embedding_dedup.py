"""Exact near-duplicate detection by cosine similarity, with a tiled int8 prefilter.

If unit vectors u and v have quantisation errors with norms e and f, their cosine differs from the
quantised dot product by at most e + f + ef. The prefilter adds this bound, so it has no false
negatives. Only the int8 codes are replicated to every tile; full vectors are joined back for the
few candidates. Pairs are never shuffled: each tile emits a link count and a root per vector.

Because the search is exact, the prefilter needs one matrix product per pair of blocks, and shuffle
size grows with vectors times blocks. Set ``block_vectors`` as high as task memory allows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tieout.llm.frames import apply_per_group, materialize, split_tile_indices
from tieout.llm.vectors import (
    to_scaled_matrix,
    to_unit_vectors,
    deduplicate_vectors,
    assign_hash_blocks,
    valid_vector_or_null,
)
from tieout.operators.graphs import (
    find_connected_components,
    replace_with_roots,
    union_find,
)
from tieout.operators.joins import lookup

MIN_COSINE = 0.9
VECTORS_PER_BLOCK = 8192
DOT_PRODUCTS_PER_CHUNK = 1 << 20
# Allows for rounding error in the float32 scaling; the integer dot products themselves are exact.
ROUNDING_TOLERANCE = 1e-6

TILE_KEYS = ["dimension", "low", "high"]
QUANTISED_SCHEMA = """
    dimension int, block long, blocks long, node long, codes binary, scale double, error double
"""
CANDIDATE_SCHEMA = "dimension int, low long, high long, block long, node long"
EDGE_SCHEMA = "node long, neighbour long, links long"


def find_embedding_duplicates(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine`` or
    their vectors are equal. ``component_id`` is the smallest id in the connected component, and
    rows with that id are marked as kept. Null, empty and zero vectors, and vectors with a null or
    non-finite element, have no links. Vectors of different dimensions are never linked. Duplicate
    rows link to each other, and null ids are ignored when choosing the smallest id.
    """
    input_df = vectors_df.select(
        col(id_column).alias("vec_id"),
        valid_vector_or_null(vector_column).alias("vector"),
    )
    nodes_df, members_df = deduplicate_vectors(input_df)
    grouped_blocks = assign_hash_blocks(nodes_df, block_vectors).groupBy(
        "dimension", "block"
    )
    tiles_df = (
        grouped_blocks.applyInArrow(_quantise_block, QUANTISED_SCHEMA)
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )
    candidates_df = apply_per_group(
        tiles_df,
        TILE_KEYS,
        lambda tile: _find_candidate_nodes(tile, min_cosine),
        CANDIDATE_SCHEMA,
    )
    candidate_vectors_df = lookup(
        candidates_df, nodes_df.select("node", "vector", "copies"), ["node"]
    )
    edges_df = apply_per_group(
        candidate_vectors_df,
        TILE_KEYS,
        lambda tile: _verify_candidates(tile, min_cosine),
        EDGE_SCHEMA,
    )
    edges_df = materialize(edges_df, "links")

    components_df = replace_with_roots(
        nodes_df.withColumn("root", col("node")),
        "root",
        find_connected_components(edges_df),
    )
    components_df = lookup(
        components_df,
        edges_df.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
    )
    components_df = materialize(components_df.drop("vector"), "components")
    min_ids_df = components_df.groupBy("root").agg(F.min("first_id").alias("lowest"))
    return lookup(
        members_df, lookup(components_df, min_ids_df, ["root"]), ["node"]
    ).selectExpr(
        "vec_id",
        "ifnull(links, 0) + ifnull(copies - 1, 0) AS n_links",
        "ifnull(lowest, vec_id) AS component_id",
        "ifnull(lowest, vec_id) <=> vec_id AS kept",
    )


def quantise(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the int8 codes, scale factor and quantisation error norm of each row."""
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def _quantise_block(block: pa.Table) -> pa.Table:
    codes, scales, errors = quantise(to_unit_vectors(block["vector"]))
    passthrough_columns = {
        name: block[name] for name in ("dimension", "block", "blocks", "node")
    }
    packed_codes = [row.tobytes() for row in codes]
    return pa.table(
        passthrough_columns | {"codes": packed_codes, "scale": scales, "error": errors}
    )


def _iter_candidate_pairs(
    tile: pa.Table,
    codes: np.ndarray,
    scales: np.ndarray,
    errors: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the low-block indices, high-block indices and candidate pair mask for each chunk."""
    # Float matrix multiplication is fastest, and exact while the integer sums fit in the mantissa.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 1 << 24 else float)
    all_left_idx, right_idx = split_tile_indices(tile)
    right_codes = codes[right_idx].T
    right_errors = errors[right_idx]
    right_scales = scales[right_idx].astype(codes.dtype)

    def may_reach_threshold(
        products: np.ndarray, row_idx: np.ndarray, other_errors: np.ndarray
    ) -> np.ndarray:
        error_bound = (
            errors[row_idx, None] + other_errors + errors[row_idx, None] * other_errors
        )
        return (
            products * scales[row_idx, None] + error_bound
            >= min_cosine - ROUNDING_TOLERANCE
        )

    chunk_size = max(DOT_PRODUCTS_PER_CHUNK // max(len(right_idx), 1), 1)
    for left_idx in np.split(
        all_left_idx, range(chunk_size, len(all_left_idx), chunk_size)
    ):
        products = codes[left_idx] @ right_codes
        products *= right_scales
        _, self_pair_rows, self_pair_cols = np.intersect1d(
            left_idx, right_idx, True, return_indices=True
        )
        products[self_pair_rows, self_pair_cols] = -np.inf
        max_products = products.max(axis=1, keepdims=True, initial=-np.inf)
        row_mask = may_reach_threshold(max_products, left_idx, errors.max())[:, 0]
        left_idx = left_idx[row_mask]
        yield left_idx, right_idx, may_reach_threshold(
            products[row_mask], left_idx, right_errors
        )


def _find_candidate_nodes(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the tile's nodes that appear in any pair from `_iter_candidate_pairs`."""
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    scales = tile["scale"].to_numpy()
    errors = tile["error"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    for left_idx, right_idx, pair_mask in _iter_candidate_pairs(
        tile, codes, scales, errors, min_cosine
    ):
        is_candidate[left_idx[pair_mask.any(axis=1)]] = is_candidate[
            right_idx[pair_mask.any(axis=0)]
        ] = True
    return tile.select([*TILE_KEYS, "block", "node"]).filter(is_candidate)


def _verify_candidates(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node's count of linked rows and its union-find root within the tile.

    Rerunning the prefilter on the candidates is cheaper than shuffling their pairs. Cosine
    similarity is computed in double precision only for the pairs that pass.
    """
    matrix, norms = to_scaled_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    quantised = quantise(matrix / norms[:, None])
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left_idx, right_idx, pair_mask in _iter_candidate_pairs(
        tile, *quantised, min_cosine
    ):
        is_linked = np.zeros_like(pair_mask)
        for row, left in enumerate(left_idx):
            candidate_idx = right_idx[pair_mask[row]]
            cosines = (
                matrix[candidate_idx]
                @ matrix[left]
                / (norms[left] * norms[candidate_idx])
            )
            is_linked[row, pair_mask[row]] = cosines >= min_cosine
        link_counts[left_idx] += is_linked @ copy_counts[right_idx]
        if tile["low"][0] != tile["high"][0]:
            link_counts[right_idx] += copy_counts[left_idx] @ is_linked
        edge_rows, edge_cols = np.nonzero(
            is_linked & (roots[left_idx, None] != roots[right_idx])
        )
        roots = union_find(
            len(tile), roots[left_idx[edge_rows]], roots[right_idx[edge_cols]]
        )[roots]
    return pa.table(
        {"node": nodes, "neighbour": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
