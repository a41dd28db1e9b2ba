"""Skew-tolerant joins between a large table and a dimension table."""

from collections.abc import Sequence
from operator import eq

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tieout.workspace import checkpoint_with_metric

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
FIXED_FIELD_BYTES = 16
SIEVE_WORDS = 2**20


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split a skewed key in ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. This fails when the dimension was just aggregated
    on the join keys, or the result is grouped by them. Also joining on a hash of the keys gives
    the join its own partitioning and a 64-bit sort prefix. The hash appears only in the join
    condition: as a column, it would add eight incompressible bytes to every shuffled row. Spark
    can still broadcast a small dimension. ``how`` must be an inner or left join type.

    Equal values of different types hash differently, so the keys are cast to their common type
    before hashing.
    """
    aliases = {key: f"dimension_{key}" for key in keys}
    left_keys = [col(key) for key in keys]
    right_keys = [col(aliases[key]) for key in keys]
    if any(rows.schema[key].dataType != dimension.schema[key].dataType for key in keys):
        common_schema = rows.select(*keys).union(dimension.select(*keys)).schema
        left_keys = [col(key.name).cast(key.dataType) for key in common_schema]
        right_keys = [
            col(aliases[key.name]).cast(key.dataType) for key in common_schema
        ]
    conditions = [
        xxhash64(*left_keys) == xxhash64(*right_keys),
        *map(eq, left_keys, right_keys),
    ]
    joined = rows.select(
        *keys, *(name for name in rows.columns if name not in keys)
    ).join(dimension.withColumnsRenamed(aliases), conditions, how)
    return joined.drop(*aliases.values())


def bloom_prefilter(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may occur in ``listed``, without shuffling ``rows``.

    Broadcasts a bounded-size Bloom filter built from the keys in ``listed``. Rows with equal keys
    are kept or dropped together, so aggregates by those keys stay exact. False positives increase
    as ``listed`` grows to tens of millions of keys; there are no false negatives.
    """
    common_schema = rows.select(*keys).union(listed.select(*keys)).schema
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in common_schema))
    word_idx = pmod(shiftright(key_hash, 18), lit(SIEVE_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", expr("1L"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = listed.groupBy(word_idx.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    conditions = [
        word_idx == col("sieve_word"),
        mask.bitwiseAND(col("sieve_bits")) == mask,
    ]
    return rows.join(broadcast(bloom_df), conditions, "left_semi")


def semi_join(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``listed``."""
    return lookup(rows, listed.select(*keys).distinct(), keys, "left_semi")


def drop_listed(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` against ``listed``. Null keys never match, so those rows are kept."""
    return lookup(rows, listed.select(*keys).distinct(), keys, "left_anti")


def flag_matching_keys(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's keys occur in ``listed``."""
    flagged_keys = listed.select(*keys).distinct().withColumn(flag, lit(True))
    return lookup(rows, flagged_keys, keys).withColumn(flag, isnotnull(flag))


def materialize_dimension(dimension: DataFrame) -> DataFrame:
    """Checkpoint a derived dimension with a flat schema and broadcast it if it measures small.

    Spark's size estimates can be wrong in either direction. It assumes that an aggregate of a
    large table is large, and shuffles the other side before runtime statistics are available; it
    also assumes that an exploded table is no larger than its input. If the dimension exceeds the
    limit or broadcasts are disabled, a sort-merge join is hinted instead.
    """
    dtypes = dimension.dtypes
    size_exprs = [str(FIXED_FIELD_BYTES * len(dtypes))]
    size_exprs += [
        f"ifnull(octet_length({name}), 0)"
        for name, dtype in dtypes
        if dtype == "string"
    ]
    df, size_bytes = checkpoint_with_metric(
        dimension, expr(f"ifnull(sum({' + '.join(size_exprs)}), 0)")
    )
    threshold = dimension.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if size_bytes <= BROADCAST_LIMIT_BYTES and not threshold.startswith("-"):
        return broadcast(df)
    return df.hint("merge")
