"""Interleave sources so that every prefix of the mixture matches the target proportions.

A row's rank within its source determines its block, and `build_fair_schedule` assigns each block
a slot. In any prefix, each source deviates from its exact share by less than one block.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tieout.llm.frames import wrap_input_columns, materialize, unwrap_with_results
from tieout.llm.pfair import SourceWeights, build_fair_schedule
from tieout.operators.joins import lookup
from tieout.operators.rows import union_all

MAX_SOURCES = 10_000
SAMPLING_KEYS = ["draw", "source"]

SourceName = str | None


def mix_sources(
    df: DataFrame,
    weights: Mapping[SourceName, float],
    block_rows: int = 1,
    max_rows: int | None = None,
    source_column: str = "source",
    shuffle_by: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``block``, ``release``, ``deadline``, ``position`` and ``selected`` to every row.

    Each source is shuffled by a hash of ``shuffle_by`` and split into blocks of ``block_rows``. The
    mixture ends as soon as a source cannot fill its next block, or at ``max_rows``. Rows up to that
    point are selected, without replacement, and get consecutive positions starting at 0.

    Null is treated as a regular source. Sources with no weight are not selected, and weights of
    empty sources are ignored. Weights are never rounded. Only selected rows have a release time,
    deadline and position; tied and duplicate rows each get their own position.
    """
    if block_rows < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError("blocks need a row, and weights must not be negative")
    spark = df.sparkSession
    row_counts = count_rows_by_source(df, source_column)
    block_counts = {
        source: size // block_rows
        for source, size in row_counts.items()
        if weights.get(source)
    }
    source_weights = SourceWeights([weights[source] for source in block_counts])
    num_slots = min(
        [
            sum(block_counts.values()),
            *map(
                source_weights.deadline, range(len(block_counts)), block_counts.values()
            ),
        ]
    )
    num_slots = (
        num_slots if max_rows is None else min(num_slots, max_rows // block_rows)
    )

    sources = pa.table(
        {
            "number": pa.array(range(len(block_counts)), pa.int64()),
            "name": pa.array(list(block_counts), pa.string()),
            "stock": pa.array(block_counts.values(), pa.int64()),
        }
    )
    sources = broadcast(spark.createDataFrame(sources))
    schedule_df = materialize(
        build_fair_schedule(spark, source_weights, num_slots).join(sources, "number"),
        "schedule",
    )
    (end_slot,) = (
        schedule_df.filter("block >= stock")
        .selectExpr(f"ifnull(min(slot), {num_slots})")
        .first()
    )
    served_df = schedule_df.filter(col("slot") < end_slot).withColumn(
        "source", struct("name")
    )

    hashed_df = wrap_input_columns(
        df,
        source=struct(col(source_column).cast("string").alias("name")),
        draw=xxhash64(lit(seed), *shuffle_by),
    )
    blocks_df = _rank_within_source(hashed_df.drop("row")).withColumn(
        "block", expr(f"rank DIV {block_rows}")
    )
    position = expr(f"slot * {block_rows} + rank % {block_rows} AS position")
    assignment = struct("block", "release", "deadline", position).alias("place")
    assignments_df = lookup(blocks_df, served_df, ["source", "block"]).select(
        *SAMPLING_KEYS, assignment
    )
    return unwrap_with_results(
        _assign_schedule_slots(hashed_df, assignments_df),
        block="place.block",
        release="place.release",
        deadline="place.deadline",
        position="place.position",
        selected=isnotnull("place.position"),
    )


def sample_mixture(
    df: DataFrame,
    weights: Mapping[SourceName, float],
    source_column: str = "source",
    shuffle_by: Sequence[str] = ("doc_id", "text"),
    **options,
) -> DataFrame:
    """Return the input rows selected by `mix_sources`, unchanged and ordered by position."""
    wrapped_df = wrap_input_columns(
        df, source=col(source_column), key=xxhash64(*shuffle_by)
    )
    mixed_df = mix_sources(wrapped_df, weights, shuffle_by=["key"], **options)
    return unwrap_with_results(mixed_df.filter("selected").orderBy("position"))


def compute_temperature_weights(
    row_counts: Mapping[SourceName, int], exponent: float, budget: float
) -> dict[SourceName, int]:
    """Return per-source row quotas for a mixture of ``budget`` times the total row count.

    Each source is weighted by its size raised to ``exponent``, so values below 1 favour small
    sources. Quotas are capped at the source size, and any shortfall is redistributed to the rest.
    """
    remaining_rows = budget * sum(row_counts.values())
    quotas = {}
    remaining_weight = sum(size**exponent for size in row_counts.values())
    for source, size in sorted(
        row_counts.items(), key=lambda item: item[1] ** (1 - exponent)
    ):
        quotas[source] = min(
            size, max(round(remaining_rows * size**exponent / remaining_weight), 1)
        )
        remaining_rows = remaining_rows - quotas[source]
        remaining_weight = remaining_weight - size**exponent
    return quotas


def count_rows_by_source(
    df: DataFrame, source_column: str = "source"
) -> dict[SourceName, int]:
    """Return row counts ordered by source name. Raise if there are over `MAX_SOURCES` sources."""
    counts_df = df.groupBy(col(source_column).cast("string").alias("source")).count()
    row_counts = dict(counts_df.orderBy("source").limit(MAX_SOURCES + 1).collect())
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"{source_column} has more than {MAX_SOURCES} values; group them first"
        )
    return row_counts


def _rank_within_source(hashed_df: DataFrame) -> DataFrame:
    """Compute each row's zero-based ``rank`` within its source, ordered by the ``draw`` hash.

    The hashes are uniform, so equal-width ranges partition even the largest source without skew.
    Each range is ranked independently, then offset by the row count of the preceding ranges.
    """
    num_ranges = 4 * int(
        hashed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed_df = hashed_df.withColumn(
        "range", expr(f"struct(source, draw DIV {2**64 // num_ranges} AS at)")
    )
    source_window = Window.partitionBy("range.source").orderBy("range.at")
    range_offset = F.sum("count").over(source_window) - col("count")
    offsets_df = (
        hashed_df.groupBy("range").count().select("range", range_offset.alias("before"))
    )
    rank_in_range = row_number().over(Window.partitionBy("range").orderBy("draw"))
    ranked_df = hashed_df.withColumn("in_range", rank_in_range).join(
        offsets_df, "range"
    )
    return ranked_df.selectExpr(*SAMPLING_KEYS, "before + in_range - 1 AS rank")


def _assign_schedule_slots(
    hashed_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Match rows one-to-one with the ``place`` assignments that share their sampling key.

    Each key has as many assignments as rows. Numbering tied rows and then joining would shuffle
    the texts twice; a union followed by window functions shuffles them once.
    """
    combined_df = union_all(hashed_df, assignments_df).repartition(*SAMPLING_KEYS)
    tie_index = row_number().over(
        Window.partitionBy(*SAMPLING_KEYS, isnull("row")).orderBy("draw")
    )
    assignment = first("place", ignorenulls=True).over(
        Window.partitionBy(*SAMPLING_KEYS, "copy")
    )
    return (
        combined_df.withColumn("copy", tie_index)
        .withColumn("place", assignment)
        .filter("row IS NOT NULL")
    )
