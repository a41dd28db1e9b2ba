"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is held only in executor memory or on an executor's disk, so losing an executor costs a
task retry and no more. The library deletes nothing here: give the folder an expiry rule.
"""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tieout.errors import WorkspaceError

Result = TypeVar("Result")

# Only Spark reads these files, so they can use delta encodings that some readers don't support.
STAGING_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting it if needed.

    Only local sessions may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path in current_dir
    ):
        return current_dir
    if not configured_dir and sc.master.partition("[")[0] != "local":
        raise WorkspaceError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tieout-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def staged(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back for reuse by multiple queries.

    Each query then benefits from column pruning, and the planner uses the actual table size when
    choosing between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, label)
    rows.write.options(**STAGING_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage. Cheaper than `staged` if the data is read in full.

    Iterative code must use `staged`: a checkpoint inherits its plan's size estimate, which every
    join multiplies, until computing the estimate itself stalls the planner.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(
    rows: DataFrame, metric: Column, condition: Column | str = "true"
) -> tuple[DataFrame, Any]:
    """Checkpoint rows matching ``condition`` and compute ``metric`` over all rows in one pass."""
    observation = Observation()
    filtered_df = checkpoint_df(
        rows.observe(observation, metric.alias("metric")).filter(condition)
    )
    return filtered_df, observation.get["metric"]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
