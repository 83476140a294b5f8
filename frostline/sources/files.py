"""File format definitions and directory operations for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


_RFC_4180_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
TEXT_LINES = FileFormat("text")
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if nullValue is
# non-empty, so use a random sentinel that never appears in the data.
CSV = FileFormat(
    "csv",
    _RFC_4180_OPTIONS,
    {**_RFC_4180_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
)


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified directory URI, including the file system scheme."""
        return self._file_system.makeQualified(self._entry("")).toString()

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists. Check the directory itself if ``name`` is omitted."""
        return self._file_system.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """List entry names in this directory or the given subdirectory. Return an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(name))
        ]

    def usage(self, name: str) -> tuple[int, int]:
        """Return an entry's total size in bytes and file count, including subdirectories."""
        summary = self._file_system.getContentSummary(self._entry(name))
        return summary.getLength(), summary.getFileCount()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory."""
        if not self._file_system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory."""
        self._file_system.delete(self._entry(name), True)
