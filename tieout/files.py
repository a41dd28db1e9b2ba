"""Helpers for listing files and for small text file I/O on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder, with its size in bytes and its modification time in milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> str:
        return self.path.rpartition("/")[0]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_entries(spark: SparkSession, folder: str, pattern: str) -> Iterator[FileEntry]:
    """Yield the entries under ``folder`` that match a Hadoop glob, or nothing if it is missing."""
    for status in _glob(spark, f"{escape_glob(folder)}/{pattern}"):
        yield FileEntry(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )


def get_first_entry(spark: SparkSession, folder: str, pattern: str) -> FileEntry | None:
    """Return the first match in name order, without fetching the rest from the JVM."""
    return next(list_entries(spark, folder, pattern), None)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    return any(status.isFile() for status in _glob(spark, escape_glob(path)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _glob(spark: SparkSession, pattern: str) -> Iterable:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
