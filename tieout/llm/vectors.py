"""Shared helpers for the embedding operators: validation, deduplication, blocking and scaling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    exists,
    forall,
    pmod,
    size,
    when,
    xxhash64,
)

from tieout.llm.frames import materialize_with_ids
from tieout.operators.joins import lookup


def valid_vector_or_null(vector: Column | str) -> Column:
    """Return the vector, or null if it is empty, zero, or has a null or non-finite component."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(is_finite & exists(vector, lambda value: value != 0), coalesce(vector))


def deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the input (``vec_id``, ``vector``) into one node per distinct vector.

    Returns the nodes (``node``, ``vector``, ``dimension``, ``first_id``, ``copies``) and a mapping
    from each row's ``vec_id`` to its ``node``, which is null if the vector is null.
    """
    nodes = (
        df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    nodes = materialize_with_ids(
        nodes.withColumn("dimension", size("vector")), "node", "vectors"
    )
    return nodes, lookup(df, nodes.select("vector", "node"), ["vector"]).select(
        "vec_id", "node"
    )


def assign_hash_blocks(
    df: DataFrame, block_size: int, key: Column | str = "vector"
) -> DataFrame:
    """Hash-partition the rows of each dimension into blocks of up to roughly ``block_size`` rows.

    Adds ``block``, the row's block index, and ``blocks``, the block count for its dimension.
    """
    counts = df.groupBy("dimension").agg(ceil(count("*") / block_size).alias("blocks"))
    block = pmod(xxhash64(key), "blocks")
    return lookup(df, counts, ["dimension"]).withColumn("block", block)


def to_scaled_matrix(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors of equal dimension to a float64 matrix and return it with its row norms.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents
    overflow or underflow in the sum of squares.
    """
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension."""
    matrix, norms = to_scaled_matrix(vectors)
    return matrix / norms[:, None]
