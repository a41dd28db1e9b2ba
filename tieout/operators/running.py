"""Running sums and maxima over groups of any size.

A plain window sorts each group in one task, which fails on skewed groups such as a whole day's
book or the most widely held instrument. These operators range-partition the rows evenly, run a
window within each partition, and carry each group's state across partitions in a small table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tieout.functions.amounts import zero_if_null
from tieout.workspace import checkpoint_df, staged


def running_sum(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add each value's cumulative sum within its group, including the current row.

    Each sum keeps the data type of its value. Group columns and values must not be null, and
    ``order`` should have no ties.
    """
    return _running_aggregate(
        rows,
        groups,
        order,
        values,
        F.sum,
        lambda local, carry: local + zero_if_null(carry),
    )


def running_max(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Like `running_sum`, but add the cumulative maximum, ignoring nulls."""
    return _running_aggregate(rows, groups, order, values, F.max, greatest)


def add_row_numbers(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 without gaps. Ties are numbered consecutively."""
    # The tie-breaker lets a heavily skewed sort key span partitions. It is materialized before the
    # shuffle so that a retried task cannot generate different values.
    unsorted_df = staged(
        rows.withColumn("tie_breaker", monotonically_increasing_id()), "unsorted"
    )
    sort_keys = [*groups, *order, "tie_breaker"]
    sorted_df = (
        unsorted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie_breaker")
    )
    index_cols = {
        "range_no": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    partitioned_df = staged(sorted_df.withColumns(index_cols), "sorted")
    return renumber_across_partitions(
        partitioned_df, groups, "range_no", output_col
    ).drop("range_no")


def renumber_across_partitions(
    rows: DataFrame, groups: Sequence[str], partition_col: str, index_col: str
) -> DataFrame:
    """Convert ``index_col``, consecutive per group and partition, to 1-based group row numbers.

    The rows are read twice and never shuffled: one offset per group and partition is broadcast.
    """
    partition_key = struct(*groups, partition_col)
    preceding_count = F.sum("size").over(
        Window.partitionBy(*groups).orderBy(partition_col)
    ) - col("size")
    offsets_df = (
        rows.groupBy(*groups, partition_col)
        .agg(count("*").alias("size"), F.min(index_col).alias("first"))
        .select(
            partition_key.alias("part_key"),
            (preceding_count + 1 - col("first")).alias("part_offset"),
        )
    )
    return (
        rows.join(broadcast(offsets_df), partition_key == col("part_key"))
        .withColumn(index_col, col(index_col) + col("part_offset"))
        .drop("part_key", "part_offset")
    )


def _running_aggregate(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned_df = checkpoint_df(
        rows.repartitionByRange(*groups, *order).withColumn(
            "range_no", spark_partition_id()
        )
    )
    carry_window = (
        Window.partitionBy(*groups)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned_df.groupBy(*groups, "range_no")
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            *groups,
            "range_no",
            count("*").over(carry_window).alias("earlier_ranges"),
            *(
                agg_func(name).over(carry_window).alias(f"carried_{name}")
                for name in values
            ),
        )
        .filter("earlier_ranges > 0")
        .drop("earlier_ranges")
    )
    running_window = (
        Window.partitionBy(*groups, "range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_agg_df = partitioned_df.withColumns(
        {name: agg_func(value).over(running_window) for name, value in values.items()}
    )
    # Cast first: Spark widens decimal sums, and adding two widened sums would lose a decimal place.
    combined_cols = {
        name: combine_func(
            col(name).cast(dtype), col(f"carried_{name}").cast(dtype)
        ).cast(dtype)
        for name, (_, dtype) in zip(
            values, partitioned_df.select(*values.values()).dtypes, strict=True
        )
    }
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one
    # row per shuffle partition.
    return (
        local_agg_df.join(broadcast(carry_df), [*groups, "range_no"], "left")
        .withColumns(combined_cols)
        .drop("range_no", *(f"carried_{name}" for name in values))
    )
