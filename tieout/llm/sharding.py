"""Split rows into contiguous shards of roughly equal byte size using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tieout.llm.frames import wrap_input_columns, materialize, unwrap_with_results


def line_size_bytes(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one for the newline."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard by ``order_by``.

    The cumulative size is split into equal ranges, and each row goes to the range containing its
    midpoint. A shard therefore deviates from the mean size by at most the largest row, and is
    empty only if some row exceeds that mean. Each range partition computes a local running sum,
    offset by the totals of the preceding partitions, so no task reads more than its own range.

    Null and negative sizes count as 0, and null keys sort first. Ties in ``order_by`` are broken
    by size, and duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    # Sort by input partition id last so that many identical rows can span range partitions.
    sort_keys = ["key", "size", "origin"]
    sized = wrap_input_columns(
        df,
        key=struct(*order_by),
        size=greatest(size.cast("long"), lit(0)),
        origin=spark_partition_id(),
    )
    # Range bounds are sampled, so materialize once to give every consumer the same partitioning.
    ranged = sized.repartitionByRange(*sort_keys).withColumn(
        "part", spark_partition_id()
    )
    partitioned = materialize(ranged, "parts")
    offsets, total_bytes = _compute_partition_offsets(partitioned)

    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = partitioned.join(broadcast(offsets), "part").withColumns(
        {
            "end": col("bytes_before") + F.sum("size").over(running_window),
            "position": col("rows_before") + row_number().over(running_window),
        }
    )
    shard_expr = f"CAST(2 * end - size AS DECIMAL(20)) * {num_shards} DIV {2 * max(total_bytes, 1)}"
    positioned = positioned.withColumn(
        "shard", expr(f"CAST(least({shard_expr}, {num_shards - 1}) AS INT)")
    )
    shard_starts = positioned.groupBy("shard").agg(F.min("position").alias("first"))
    joined = positioned.join(broadcast(shard_starts), "shard")
    return unwrap_with_results(
        joined, shard="shard", slot=col("position") - col("first")
    )


def write_shards(sharded: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Each task writes a range
    of slots, so even a few large shards use the whole cluster.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").format(file_format).save(path)


def _compute_partition_offsets(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of byte and row offsets per range partition, and the total byte size."""
    totals = partitioned.groupBy("part").agg(F.sum("size"), count("*")).collect()
    offsets, total_bytes, total_rows = [], 0, 0
    for partition_id, num_bytes, num_rows in sorted(totals) or [(0, 0, 0)]:
        offsets.append(f"({partition_id}, {total_bytes}L, {total_rows}L)")
        total_bytes = total_bytes + num_bytes
        total_rows = total_rows + num_rows
    query = f"VALUES {', '.join(offsets)} AS carries(part, bytes_before, rows_before)"
    return partitioned.sparkSession.sql(query), total_bytes
