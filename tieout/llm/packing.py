"""Bin-pack document pieces into training sequences without splitting the pieces further."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tieout.llm.bin_search import best_fit_decreasing, improve_packing
from tieout.llm.frames import (
    wrap_input_columns,
    materialize_with_ids,
    repartition_for_compute,
    unwrap_with_results,
)
from tieout.llm.words import run_start_mask

PIECES_PER_GROUP = 16_000
LOCAL_SEARCH_SWEEPS = 3


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    length_column: str = "length",
    group_pieces: int = PIECES_PER_GROUP,
    sweeps: int = LOCAL_SEARCH_SWEEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from offset 0.

    Only the lengths are hash-partitioned into groups of about ``group_pieces``. Each group is a
    random sample of all lengths and is packed independently, at the cost of one partly filled
    sequence per group. Every row is assigned, including duplicates. Null and negative lengths count
    as 0, and a length above ``capacity`` raises ``ValueError``.
    """
    length = greatest(col(length_column).cast("long"), lit(0))
    items_df = materialize_with_ids(
        wrap_input_columns(pieces_df, length=length), "item", "pieces"
    )
    num_pieces, max_length = items_df.agg(
        count("*"), zeroifnull(F.max("length"))
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens cannot fit a sequence of {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        lengths = group["length"].to_numpy()
        bins = improve_packing(
            lengths, best_fit_decreasing(lengths, capacity), capacity, sweeps
        )
        order = np.argsort(bins, kind="stable")
        is_bin_start = run_start_mask(bins[order])
        group_offsets = np.cumsum(lengths[order]) - lengths[order]
        sequence_idx = np.cumsum(is_bin_start) - 1
        return pa.table(
            {
                "item": group["item"].take(order),
                "sequence_id": group["group"][0].as_py() << 32 | sequence_idx,
                "offset": group_offsets - group_offsets[is_bin_start][sequence_idx],
            }
        )

    group_id = pmod(xxhash64("item"), lit(num_pieces // group_pieces + 1))
    grouped = repartition_for_compute(
        items_df.select("item", "length", group_id.alias("group")), "group"
    ).groupBy("group")
    assignments_df = grouped.applyInArrow(
        pack_group, "item long, sequence_id long, offset long"
    )
    return unwrap_with_results(
        items_df.join(assignments_df, "item"),
        sequence_id="sequence_id",
        offset="offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` rows into ``tokens`` and ``pieces`` per sequence."""
    piece = struct("offset", "length", "doc_id", "piece")
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(piece)).alias("pieces"),
        expr("listagg(tokens) WITHIN GROUP (ORDER BY offset)").alias("tokens"),
    )
