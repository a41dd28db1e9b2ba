"""Base classes for streaming jobs, providing an output folder, checkpointing and idempotent restarts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.keyed import KeyedTable
from tieout.sources.schemas import TableSchema
from tieout.sources.tables import TableFolder
from tieout.workspace import make_unique_path


class StreamJob(ABC):
    """A streaming job that stores both its checkpoint and its output in ``folder``.

    Restarting it with the same folder resumes from the checkpoint.
    """

    def __init__(self, source: TableFolder, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = source.spark
        self.source = source
        self.folder = folder
        self.rules = rules

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> DataFrame:
        """Stream all data in a folder of tables to a new output location and return the result."""
        return cls(
            TableFolder(spark, data_dir), make_unique_path(spark, "stream"), rules
        ).catch_up()

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` by default."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a keyed table, tracked by batch ID.

    No watermark is set because late data must never be dropped.
    """

    layout: TableSchema
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    newest_by: Sequence[str] = ()

    @property
    def table(self) -> KeyedTable:
        path = f"{self.folder}/table"
        return KeyedTable(
            self.spark, path, self.layout, self.keys, self.partition_by, self.newest_by
        )

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame. For aggregations, each batch contains the updated groups."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Write ``table`` last, since that marks the batch as committed."""
        self.table.upsert(batch_df, batch_id)

    def writer(self) -> DataStreamWriter:
        return (
            self.changes()
            .writeStream.outputMode("update")
            .foreachBatch(self._merge_once)
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Already written before a restart. The batch must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.merge(batch_df, batch_id)
