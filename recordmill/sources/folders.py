"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode

_SCHEME_AND_HOST = re.compile(r"\A[^:/]+:(//[^/]*)?")


class Usage(NamedTuple):
    files: int
    bytes: int


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark's readers do not treat them as wildcards."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def scanned_file(self) -> Column:
        """Return each row's source file path relative to this folder, for a scan of files under it."""
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        return substr(path, lit(len(self.qualified()) + 2))

    def relative(self, paths: Iterable[str]) -> list[str]:
        """Convert absolute paths under this folder to relative paths."""
        prefix_length = len(_SCHEME_AND_HOST.sub("", self.qualified())) + 1
        return [_SCHEME_AND_HOST.sub("", path)[prefix_length:] for path in paths]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def usage(self) -> Usage:
        """Return the folder's file count and total size in bytes, including subfolders."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return Usage(summary.getFileCount(), summary.getLength())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _resolve(self) -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
