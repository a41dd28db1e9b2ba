"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tieout.workspace import staged

DOCUMENT_KEYS = ["doc_key", "text_key"]
MAX_ID = 2**63 - 1
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def wrap_input_columns(input_df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_columns = (column.alias(name) for name, column in working_columns.items())
    return input_df.select(struct("*").alias("row"), *aliased_columns)


def unwrap_with_results(wrapped_df: DataFrame, **results: Column | str) -> DataFrame:
    """Undo `wrap_input_columns`. Each result replaces the same-named input column or is appended."""
    input_names = wrapped_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in input_names}
    for name, result in results.items():
        columns[name.lower()] = (
            col(result) if isinstance(result, str) else result
        ).alias(name)
    return wrapped_df.select(*columns.values())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES` for the session, unless a limit is already set.

    Each task holds several off-heap copies of a batch. With whole documents, Spark's 64 MB default
    adds up to hundreds of megabytes per core. Rows larger than the limit are never split.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def with_document_keys(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Wrap the input columns and add ``doc_id``, binary ``text`` and non-null `DOCUMENT_KEYS`."""
    doc_id = col(id_column).cast("long")
    return wrap_input_columns(
        docs_df,
        doc_id=doc_id,
        doc_key=coalesce(doc_id, lit(MAX_ID)),
        text_key=xxhash64(to_utf8_bytes(text_column)),
        text=to_utf8_bytes(text_column),
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with `staged`, letting Spark delete shuffle files once it is stored.

    The files would otherwise accumulate on the executors until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_ids(df: DataFrame, id_column: str, label: str) -> DataFrame:
    """Add a unique row id and materialize the result so that retries cannot change the ids."""
    return materialize(df.withColumn(id_column, monotonically_increasing_id()), label)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply a compute-heavy Arrow function to each group. The caller must bound the group sizes."""
    return repartition_for_compute(df, *keys).groupBy(*keys).applyInArrow(func, schema)


def split_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's ``low`` block and of its ``high`` block."""
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(block_ids == low), np.flatnonzero(block_ids == high)
