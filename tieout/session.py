"""Spark session configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fail on sum overflow instead of returning a null that would be mistaken for "no position".
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming aggregations accept arbitrarily late data, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily job alone exceeds the default codegen cache size of 100 classes, and per-session
    # class loaders would recompile each class for every stream.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure resources via ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("tieout")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
