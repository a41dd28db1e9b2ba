"""A Parquet table with idempotent upserts, for jobs that must resume without double counting."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tieout.files import is_file, list_entries, escape_glob, read_text, write_text
from tieout.operators.rows import union_all
from tieout.sources.schemas import TableSchema, conform_types, to_ddl, empty_table

METADATA_SCHEMA: TableSchema = {"_present": "boolean", "batch": "bigint"}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as changes in ``base=B/batch=N`` folders.

    An upsert writes only the changed rows, and a read returns the latest row per key. A batch is
    committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table
    unchanged. After ``compact_every`` batches, the modified partitions are compacted into a new
    base, whose ``_inherited`` manifest lists the folders of the unmodified partitions. Everything
    else in older bases can be expired. Concurrent writers are not supported.

    Attributes:
        partition_by: Key columns that partition each batch, enabling partition pruning on read.
        newest_by: Ordering columns that select the latest row per key. Batch number breaks ties.
    """

    spark: SparkSession
    path: str
    layout: TableSchema
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    compact_every: int = 16

    def history(self) -> Iterator[int]:
        """Iterate over the committed, unexpired batch numbers, latest first."""
        return (batch for batches in self._bases() for batch in reversed(batches))

    def last_batch(self) -> int | None:
        """Return the last committed batch number, or None for a new table."""
        return next(self.history(), None)

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        latest_batch = self.last_batch()
        return latest_batch is not None and latest_batch >= batch

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of a batch in `history` (inclusive).

        Later upserts do not affect the returned DataFrame.
        """
        batches = next(
            (b for b in self._bases() if as_of_batch is None or as_of_batch in b), []
        )
        batches = [
            batch for batch in batches if as_of_batch is None or batch <= as_of_batch
        ]
        changes_df = self._changes(self._folders(batches))
        # The first batch of a base has unique keys and no tombstones, so it needs no shuffle.
        snapshot_df = self._newest(changes_df) if len(batches) > 1 else changes_df
        return snapshot_df.selectExpr(*self.layout)

    def upsert(
        self, df: DataFrame, batch: int | None = None, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``, which must have unique keys.

        Batch numbers must increase; the default is the next number. Replaying a batch is a no-op.
        """
        batches = next(self._bases(), [])
        if batch is None:
            batch = max(batches, default=-1) + 1
        elif batches and batch <= batches[-1]:
            return
        changes_df = self._as_changes(df)
        if removed is not None and batches:
            changes_df = union_all(
                changes_df, removed.selectExpr(*self.keys, "false AS _present")
            )
        batches.append(batch)
        self._write(changes_df, batches[0], batch)
        if len(batches) > self.compact_every:
            self._compact(batches)

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Atomically overwrite the table with ``df``. ``batch`` must be later than all others."""
        batch = next(self.history(), -1) + 1 if batch is None else batch
        self._write(self._as_changes(df), batch, batch)

    def _compact(self, batches: Sequence[int]) -> None:
        folders = self._folders(batches)
        if self.partition_by:
            base_partitions, *delta_partitions = (
                self._partitions(folder) for folder in folders[-len(batches) :]
            )
            modified_partitions = {
                _folder_name(folder)
                for partitions in delta_partitions
                for folder in partitions
            }
            folders = [
                *folders[: -len(batches)],
                *base_partitions,
                *(f for partitions in delta_partitions for f in partitions),
            ]
            inherited_folders = [
                folder
                for folder in folders
                if _folder_name(folder) not in modified_partitions
            ]
            folders = [
                folder
                for folder in folders
                if _folder_name(folder) in modified_partitions
            ]
            write_text(
                self.spark, self._inherited(batches[-1]), "\n".join(inherited_folders)
            )
        self._write(self._newest(self._changes(folders)), batches[-1], batches[-1])

    def _as_changes(self, df: DataFrame) -> DataFrame:
        return conform_types(df, self.layout).withColumn("_present", lit(True))

    def _write(self, changes_df: DataFrame, base: int, batch: int) -> None:
        (
            # Safe to overwrite: any existing files are from a failed attempt at the same batch.
            changes_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .parquet(f"{self.path}/base={base}/batch={batch}")
        )

    def _bases(self) -> Iterator[list[int]]:
        """Yield the sorted committed batch numbers of each base that has any, latest base first."""
        base_paths = [
            entry.path for entry in list_entries(self.spark, self.path, "base=*")
        ]
        for base_path in sorted(base_paths, key=_folder_number, reverse=True):
            if markers := list(list_entries(self.spark, base_path, "batch=*/_SUCCESS")):
                yield sorted(_folder_number(marker.parent) for marker in markers)

    def _inherited(self, base: int) -> str:
        return f"{self.path}/base={base}/_inherited"

    def _folders(self, batches: Sequence[int]) -> list[str]:
        """Return table-relative paths of a base's inherited partitions, then of its batches."""
        batch_folders = [f"base={batches[0]}/batch={batch}" for batch in batches]
        if (
            batch_folders
            and self.partition_by
            and is_file(self.spark, self._inherited(batches[0]))
        ):
            return (
                read_text(self.spark, self._inherited(batches[0])).splitlines()
                + batch_folders
            )
        return batch_folders

    def _partitions(self, folder: str) -> list[str]:
        entries = list_entries(
            self.spark, f"{self.path}/{folder}", f"{self.partition_by[0]}=*"
        )
        return [f"{folder}/{entry.name}" for entry in entries]

    def _changes(self, folders: Sequence[str]) -> DataFrame:
        schema = {**self.layout, **METADATA_SCHEMA}
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(
            *(escape_glob(f"{self.path}/{folder}") for folder in folders)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.layout if name not in self.keys]
        latest_record = max_by(
            struct(*value_columns, "_present"),
            struct(*self.newest_by, "batch", "_present"),
        )
        latest_df = changes_df.groupBy(*self.keys).agg(latest_record.alias("newest"))
        return latest_df.select(*self.keys, "newest.*").filter("_present")


def _folder_name(path: str) -> str:
    return path.rpartition("/")[2]


def _folder_number(path: str) -> int:
    return int(path.rpartition("=")[2])
