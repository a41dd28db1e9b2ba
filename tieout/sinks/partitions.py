"""Partitioned table I/O in which a rerun overwrites only its own partitions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.files import FileEntry, get_first_entry, escape_glob
from tieout.sources.schemas import TableSchema, to_ddl, empty_table


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    covered: Iterable[Sequence[object]] = (),
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions present in ``rows``.

    ``covered`` lists the partition values this write is responsible for. Any of these partitions
    that has existing data but receives no new rows is truncated, since dynamic partition overwrite
    alone would leave stale rows. Empty partitions that never had data are not created.
    """
    spark = rows.sparkSession
    partition_folders = [
        "/".join(
            f"{name}={value}" for name, value in zip(partition_by, values, strict=True)
        )
        for values in covered
    ]
    existing_files = _first_file_per_folder(spark, path, partition_folders)
    _overwrite(rows, path, partition_by, file_format, "dynamic")
    stale_files = existing_files and existing_files & _first_file_per_folder(
        spark, path, partition_folders
    )
    for folder in {entry.parent for entry in stale_files}:
        _overwrite(rows.limit(0), folder, partition_by, file_format, "static")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: TableSchema
) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if nothing was written."""
    if not get_first_entry(spark, path, "[^_.]*"):
        return empty_table(spark, schema)
    return (
        spark.read.schema(to_ddl(schema)).parquet(escape_glob(path)).selectExpr(*schema)
    )


def _first_file_per_folder(
    spark: SparkSession, path: str, folders: Sequence[str]
) -> set[FileEntry]:
    """Return one data file per non-empty folder. File names are unique to each write."""
    if not folders or not get_first_entry(spark, path, "*=*"):
        return set()
    return {get_first_entry(spark, path, f"{folder}/part-*") for folder in folders} - {
        None
    }


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str,
    overwrite_mode: str,
) -> None:
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    if file_format == "parquet":
        writer = writer.option("compression", "zstd")
    writer.partitionBy(*partition_by).format(file_format).save(path)
