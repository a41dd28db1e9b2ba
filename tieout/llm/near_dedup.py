"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Buckets are never expanded into all candidate pairs. Each document is first verified against the
pivots of its buckets, which connects most of a duplicate cluster at linear cost. Only buckets
that still span multiple components are then compared exhaustively, in tiles of bounded size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    struct,
)

from tieout.llm.frames import (
    DOCUMENT_KEYS,
    with_document_keys,
    materialize_with_ids,
    apply_per_group,
    materialize,
    split_tile_indices,
    limit_arrow_batch_size,
    unwrap_with_results,
)
from tieout.llm.superminhash import (
    MAX_SLOTS,
    compute_band_hashes,
    compute_shingle_sets,
    compute_signatures,
)
from tieout.llm.words import run_start_mask, iter_text_slices
from tieout.operators.graphs import (
    find_connected_components,
    replace_with_roots,
    union_find,
)
from tieout.operators.joins import semi_join, lookup

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_SLOTS = 32, 5
MAX_PIVOTS_PER_NODE = 2
DOCUMENTS_PER_BLOCK = 1000
# When sizing blocks, a document counts as ceil(shingle count / SHINGLES_PER_PLACE) documents.
SHINGLES_PER_PLACE = 400
PRODUCT_COLUMNS, STRIP_ROWS = 2048, 128

SKETCH_SCHEMA = "doc_id long, doc_key long, text_key long, size long, set_key binary, bands array<long>"


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = MIN_SIMILARITY,
    bands: int = BANDS,
    band_slots: int = BAND_SLOTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, `DOCUMENT_KEYS`, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``similarity``. Every edge is verified on the full sets. Banding misses a pair with similarity
    s with probability about (1 - s ** band_slots) ** bands, which by default is three in a million
    at 0.8. ``component_id`` is the smallest id in the connected component, and that document is
    kept; ties on id are broken by the text hash. A text that is null or contains no words has no
    shingles and matches no other document.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must lie in (0, 1]"
        )
    if not 0 < bands * band_slots <= MAX_SLOTS:
        raise ValueError(f"a signature has 1 to {MAX_SLOTS} slots")
    limit_arrow_batch_size(docs_df.sparkSession)
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts_df = with_document_keys(docs_df, id_column, text_column).drop("row")
    sketch_fn = partial(
        _compute_sketches, width=shingle_words, bands=bands, band_slots=band_slots
    )
    sketches_df = materialize_with_ids(
        texts_df.mapInArrow(sketch_fn, SKETCH_SCHEMA), "node", "sketches"
    )

    # Collapse documents with identical shingle sets into a single node.
    representative = F.min(struct(*DOCUMENT_KEYS, "node", "bands")).alias("first")
    nodes_df = (
        sketches_df.filter("size > 0")
        .groupBy("set_key")
        .agg(representative)
        .select("set_key", "first.*")
    )
    nodes_df = materialize(nodes_df, "distinct-sets")
    members_df = materialize(_find_candidate_buckets(nodes_df), "buckets")
    candidates_df = semi_join(
        nodes_df.select(*DOCUMENT_KEYS, "node"), members_df, ["node"]
    )
    candidate_texts_df = (
        texts_df.dropDuplicates(DOCUMENT_KEYS)
        .join(candidates_df, DOCUMENT_KEYS)
        .select("node", "text")
    )
    shingle_fn = partial(_compute_shingle_sets, width=shingle_words)
    shingles_df = materialize(
        candidate_texts_df.mapInArrow(
            shingle_fn, "node long, size long, shingles binary"
        ),
        "sets",
    )

    pivot_components_df = materialize(
        find_connected_components(
            _find_pivot_edges(members_df, shingles_df, threshold)
        ).drop("path"),
        "stars",
    )
    member_roots_df = replace_with_roots(
        members_df.withColumn("root", col("node")), "root", pivot_components_df
    )
    merged_components_df = find_connected_components(
        _find_remaining_edges(member_roots_df, shingles_df, threshold, block_documents)
    )

    roots_df = nodes_df.selectExpr("set_key", "node AS root")
    roots_df = replace_with_roots(
        replace_with_roots(roots_df, "root", pivot_components_df),
        "root",
        merged_components_df,
    )
    doc_roots_df = lookup(sketches_df, roots_df, ["set_key"]).selectExpr(
        "doc_id", *DOCUMENT_KEYS, "size", "ifnull(root, node) AS root"
    )
    doc_roots_df = materialize(doc_roots_df, "components")
    canonical_df = doc_roots_df.groupBy("root").agg(
        F.min(struct(*DOCUMENT_KEYS, "doc_id")).alias("keeper")
    )
    return lookup(doc_roots_df, canonical_df, ["root"]).selectExpr(
        "doc_id",
        *DOCUMENT_KEYS,
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "doc_key = keeper.doc_key AND text_key = keeper.text_key AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep one input row per `find_near_duplicates` cluster, even if that row is repeated."""
    clusters_df = find_near_duplicates(
        docs_df, id_column=id_column, text_column=text_column, **options
    )
    keyed_df = with_document_keys(docs_df, id_column, text_column).select(
        *DOCUMENT_KEYS, "row"
    )
    keyed_df = keyed_df.dropDuplicates(DOCUMENT_KEYS)
    return unwrap_with_results(
        keyed_df.join(clusters_df.filter("kept"), DOCUMENT_KEYS, "left_semi")
    )


def _find_candidate_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with the smallest node as its ``pivot``."""
    members_df = nodes_df.select("node", explode("bands").alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    return lookup(members_df, buckets_df.filter("n > 1").drop("n"), ["bucket"], "inner")


def _find_pivot_edges(
    members_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified edges from each node to the pivots it shares the most buckets with."""

    def is_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        results = []
        for left, right in zip(left_sets, right_sets, strict=True):
            combined = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.uint64))
            results.append(
                _meets_jaccard_threshold(
                    np.count_nonzero(combined[1:] == combined[:-1]),
                    len(combined),
                    threshold,
                )
            )
        return pa.array(results, pa.bool_())

    pivot_rank_window = Window.partitionBy("node").orderBy(desc("count"), "neighbour")
    pairs_df = (
        members_df.filter("node <> pivot")
        .groupBy("node", col("pivot").alias("neighbour"))
        .count()
        .withColumn("choice", row_number().over(pivot_rank_window))
        .filter(col("choice") <= MAX_PIVOTS_PER_NODE)
    )
    pivot_shingles_df = shingles_df.selectExpr(
        "node AS neighbour", "shingles AS others"
    )
    pair_shingles_df = lookup(
        lookup(pairs_df, shingles_df, ["node"]), pivot_shingles_df, ["neighbour"]
    )
    return pair_shingles_df.filter(
        arrow_udf(is_similar, "boolean")("shingles", "others")
    )


def _find_remaining_edges(
    member_roots_df: DataFrame,
    shingles_df: DataFrame,
    threshold: Fraction,
    block_documents: int,
) -> DataFrame:
    """Find edges between roots whose nodes still share a bucket, by exhaustive comparison.

    These buckets are grouped into a ``cell`` by their most frequent root, so a duplicate cluster is
    fetched once rather than once per band. That root's own nodes go into negative-numbered blocks,
    which are not compared with each other, so a large cluster with few other nodes has linear cost.
    """
    member_roots_df = materialize(member_roots_df.drop("pivot"), "placed")
    cells_df = (
        member_roots_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("cell"),
            count("*").alias("roots"),
        )
        .filter("roots > 1")
    )
    cell_nodes_df = (
        lookup(member_roots_df, cells_df, ["bucket"], "inner")
        .select("cell", "node", "root")
        .distinct()
    )
    cell_nodes_df = materialize(
        lookup(cell_nodes_df, shingles_df.select("node", "size"), ["node"]), "cells"
    )
    weight_expr = f"ceil(size / {SHINGLES_PER_PLACE})"
    block_counts_df = cell_nodes_df.groupBy("cell").agg(
        expr(
            f"ceil(sum(IF(root = cell, {weight_expr}, 0)) / {block_documents}) AS inside"
        ),
        expr(
            f"ceil(sum(IF(root = cell, 0, {weight_expr})) / {block_documents}) AS outside"
        ),
    )
    block_expr = "IF(root = cell, -1 - pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    tiles_df = (
        lookup(
            lookup(cell_nodes_df, block_counts_df, ["cell"]),
            shingles_df.drop("size"),
            ["node"],
        )
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other", expr("explode(sequence(IF(block < 0, 0, -inside), outside - 1))")
        )
        .selectExpr(
            "cell",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "root",
            "shingles",
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold)

    return apply_per_group(
        tiles_df, ["cell", "low", "high"], compare_tile, "node long, neighbour long"
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the edges between the roots in a tile's two blocks."""
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    roots, root_idx = np.unique(tile["root"].to_numpy(), return_inverse=True)

    # Only shingles shared across roots matter; skip sets with too few to reach the threshold.
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    set_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    shingle_idx = np.cumsum(run_start_mask(all_shingles[order])) - 1
    is_shared = (
        np.bincount(shingle_idx, run_start_mask(shingle_idx, root_idx[set_idx])) > 1
    )[shingle_idx]
    set_idx = set_idx[is_shared]
    shingle_idx = np.cumsum(run_start_mask(shingle_idx[is_shared])) - 1
    shared_counts = np.bincount(set_idx, minlength=len(shingle_sets))
    is_candidate = _meets_jaccard_threshold(
        shared_counts, shared_counts + sizes, threshold
    )
    left_idx, right_idx = (
        side[is_candidate[side]] for side in split_tile_indices(tile)
    )

    intersections = np.zeros((len(left_idx), len(right_idx)), np.int32)
    if intersections.size:
        chunk_starts = np.flatnonzero(run_start_mask(shingle_idx // PRODUCT_COLUMNS))[
            1:
        ]
        for rows, columns in zip(
            np.split(set_idx, chunk_starts),
            np.split(shingle_idx, chunk_starts),
            strict=True,
        ):
            incidence = np.zeros(
                (len(shingle_sets), columns[-1] - columns[0] + 1), np.float32
            )
            incidence[rows, columns - columns[0]] = 1
            intersections += (incidence[left_idx] @ incidence[right_idx].T).astype(
                np.int32
            )
    labels = np.arange(len(roots))
    for start in range(0, len(left_idx), STRIP_ROWS):
        strip_idx = left_idx[start : start + STRIP_ROWS]
        strip_intersections = intersections[start : start + STRIP_ROWS].astype(int)
        left_matches, right_matches = np.nonzero(
            _meets_jaccard_threshold(
                strip_intersections,
                sizes[strip_idx, None] + sizes[right_idx],
                threshold,
            )
        )
        endpoints = (
            labels[root_idx[strip_idx[left_matches]]],
            labels[root_idx[right_idx[right_matches]]],
        )
        labels = union_find(len(roots), *endpoints)[labels]
    is_merged = labels != np.arange(len(roots))
    return pa.table({"node": roots[is_merged], "neighbour": roots[labels[is_merged]]})


def _meets_jaccard_threshold(
    intersection_size: np.ndarray | int,
    total_size: np.ndarray | int,
    threshold: Fraction,
) -> np.ndarray:
    """Check Jaccard similarity >= ``threshold``; ``total_size`` is the sum of both set sizes."""
    return (
        intersection_size * threshold.denominator
        >= (total_size - intersection_size) * threshold.numerator
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, band_slots: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            shingle_sets = compute_shingle_sets(
                batch["text"][row_slice].to_pylist(), width
            )
            band_hashes = compute_band_hashes(
                compute_signatures(shingle_sets, bands * band_slots), bands
            )
            yield pa.record_batch(
                {name: batch[name][row_slice] for name in ("doc_id", *DOCUMENT_KEYS)}
                | {"size": [len(shingles) for shingles in shingle_sets]}
                | {
                    "set_key": [
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ]
                }
                | {"bands": list(band_hashes)}
            )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            shingle_sets = compute_shingle_sets(
                batch["text"][row_slice].to_pylist(), width
            )
            yield pa.record_batch(
                {
                    "node": batch["node"][row_slice],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "shingles": [shingles.tobytes() for shingles in shingle_sets],
                }
            )
