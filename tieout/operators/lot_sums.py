"""Find up to three lots that sum to a target, for groups with any number of lots."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    pmod,
)

from tieout.functions.amounts import QUANTITY_TYPE
from tieout.operators.joins import lookup
from tieout.operators.rows import union_all
from tieout.workspace import checkpoint_df, staged

SIZES_PER_BUCKET = 1024
HASH_PRIME = 2_147_483_647
HASH_MULTIPLIER = 1_327_217_885
EXACT_DIGITS = 40


def find_min_lot_combination(
    sizes: DataFrame, keys: Sequence[str], sizes_per_bucket: int = SIZES_PER_BUCKET
) -> DataFrame:
    """Return each key's ``lot_count`` and its best match's ``lots_needed`` and ``largest_lot``.

    The last two are null if no combination sums to the target. ``sizes`` has one row per key and
    distinct positive ``quantity``, with the number of lots of that size in ``copies`` and the
    key's ``target``. It is read several times, so materialize it first.
    """
    keys = list(keys)
    within_target = col("quantity") <= col("target")
    # Union the combinations with the sizes so that one aggregation computes all per-key stats.
    key_stats_df = staged(
        union_all(sizes, _match_up_to_two_sizes(sizes.filter(within_target), keys))
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("lot_count"),
            expr("min(choice) AS choice"),
            count_if(within_target).alias("sizes"),
            bool_or(within_target & expr("quantity * 3 > target")).alias(
                "within_reach"
            ),
        )
    )
    search_keys_df = key_stats_df.filter(
        "sizes >= 3 AND within_reach AND ifnull(choice.lots, 3) = 3"
    ).select(*keys, ceil(col("sizes") / sizes_per_bucket).alias("buckets"))
    triples_df = _match_three_sizes(
        lookup(sizes.filter(within_target), search_keys_df, keys, "inner"), keys
    )
    return key_stats_df.join(triples_df, keys, "left").selectExpr(
        *keys,
        "lot_count",
        "least(choice, triple).lots AS lots_needed",
        "-least(choice, triple).negated_largest AS largest_lot",
    )


def _combination_struct(lots: str, largest: str) -> Column:
    """Build a struct that sorts combinations by fewest lots, then by largest lot descending."""
    return expr(f"struct({lots} AS lots, -{largest} AS negated_largest)")


def _match_up_to_two_sizes(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match one to three lots of one size, looking up any remainder among the other sizes."""
    candidates_df = sizes.selectExpr(
        "*", "explode(sequence(1, int(least(copies, 3)))) AS taken"
    )
    remainder = expr("target - quantity * CAST(taken AS decimal(1))").try_cast(
        QUANTITY_TYPE
    )
    candidates_df = candidates_df.withColumn("rest", remainder)
    one_size_df = candidates_df.filter("rest = 0").select(
        *keys, _combination_struct("taken", "quantity").alias("choice")
    )
    two_sizes_df = (
        candidates_df.filter(
            "rest > 0 AND (taken = 1 AND rest < quantity OR taken = 2)"
        )
        .filter("rest <> quantity")
        .join(sizes.withColumnRenamed("quantity", "rest"), [*keys, "rest"], "left_semi")
        .select(
            *keys,
            _combination_struct("taken + 1", "greatest(quantity, rest)").alias(
                "choice"
            ),
        )
    )
    return union_all(one_size_df, two_sizes_df)


def _match_three_sizes(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best ``triple`` of distinct sizes for each key."""
    search_udf = arrow_udf(_search_bucket_triples, QUANTITY_TYPE)
    return (
        search_cells(sizes, keys)
        .withColumn("found", search_udf("target", "largest", "middle", "smallest"))
        .groupBy(*keys)
        .agg(F.max("found").alias("largest_lot"))
        .filter("largest_lot IS NOT NULL")
        .select(*keys, _combination_struct("3", "largest_lot").alias("triple"))
    )


def search_cells(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split the search into cells of bounded ``largest``, ``middle`` and ``smallest`` size lists.

    Together the cells cover every triple. No known 3SUM algorithm is much faster than quadratic,
    so a large group is bucketed with an almost linear hash (Baran, Demaine and Patrascu, 2005):
    the buckets of two sizes narrow the third to three adjacent buckets. A typical group fits in a
    single cell.
    """
    buckets_df = checkpoint_df(
        sizes.groupBy(
            *keys, "target", "buckets", _hash_bucket("quantity").alias("bucket")
        ).agg(collect_list("quantity").alias("sizes"))
    )
    cells_df = (
        buckets_df.withColumn("largest", expr("filter(sizes, a -> a * 3 > target)"))
        .filter("size(largest) > 0")
        .withColumn("middle_bucket", expr("explode(sequence(0, buckets - 1))"))
        .withColumn(
            "smallest_bucket",
            pmod(
                _hash_bucket("target") - col("bucket") - col("middle_bucket"), "buckets"
            ),
        )
        .drop("sizes")
    )
    middle_df = buckets_df.selectExpr(
        *keys, "bucket AS middle_bucket", "sizes AS middle"
    )
    adjacent_buckets_sql = (
        "array_distinct(transform(sequence(0, 2), carry -> (bucket + carry) % buckets))"
    )
    smallest_df = (
        buckets_df.selectExpr(
            *keys, f"explode({adjacent_buckets_sql}) AS smallest_bucket", "sizes"
        )
        .groupBy(*keys, "smallest_bucket")
        .agg(flatten(collect_list("sizes")).alias("smallest"))
    )
    # Cells are small but CPU-heavy. Set the partition count so AQE won't coalesce them to one task.
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        cells_df.join(middle_df, [*keys, "middle_bucket"])
        .repartition(num_partitions, *keys, "smallest_bucket")
        .join(smallest_df.hint("shuffle_hash"), [*keys, "smallest_bucket"])
    )


def _search_bucket_triples(
    targets: pa.Array, largest: pa.Array, middle: pa.Array, smallest: pa.Array
) -> pa.Array:
    cells = zip(targets, largest, middle, smallest, strict=True)
    results = [
        _find_largest_in_triple(*(value.as_py() for value in cell)) for cell in cells
    ]
    return pa.array(results, largest.type.value_type)


def _find_largest_in_triple(
    target: Decimal,
    largest: list[Decimal],
    middle: list[Decimal],
    smallest: list[Decimal],
) -> Decimal | None:
    """Return the greatest a with a + b + c = target and a > b > c, taking one size per list."""
    with localcontext(prec=EXACT_DIGITS):
        complements, middle = {target - c for c in smallest}, sorted(middle)
        for a in sorted(largest, reverse=True):
            low = bisect_right(middle, (target - a) / 2)
            high = bisect_left(middle, min(a, target - a))
            if any(a + b in complements for b in middle[low:high]):
                return a
    return None


def _hash_bucket(quantity: str) -> Column:
    units_sql = f"CAST({quantity} * 100000000 % {HASH_PRIME} AS bigint)"
    return expr(
        f"({units_sql} * {HASH_MULTIPLIER} % {HASH_PRIME}) * buckets DIV {HASH_PRIME}"
    )
