"""Readers for the landed files of the smaller feeds, in either of two storage layouts.

<data>/landed_files.parquet     a table with one row per file, including its full text
<data>/landed_files/<feed>/     the raw files, plain or gzipped
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from recordmill.sources import delimited
from recordmill.sources.delimited import HeaderNames, Normalizer
from recordmill.sources.deliveries import stream_reader
from recordmill.sources.folders import Folder
from recordmill.sources.json_files import read_json_texts
from recordmill.sources.raw_tables import LANDED_FILES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

# Column names, in positional order, for feeds whose files have no header line.
HEADERLESS_FEEDS = {
    "daily_weather": [
        "station_id",
        "obs_date",
        "element",
        "value",
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
    ],
}

_DELIMITED_GLOB = "*.{csv,tsv}{,.gz}"


def open_landed(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> LandedFiles:
    """Return the landed files of one feed, or of all feeds by default. Other feeds' files are never opened."""
    if LANDED_FILES.is_delivered(spark, data_dir):
        folder = Folder(spark, data_dir) / LANDED_FILES.name
        source_folder = folder / feed if feed else folder
        return _LandedFolder(
            folder, [source_folder.pattern] if source_folder.exists() else []
        )
    files = LANDED_FILES.read(spark, data_dir)
    return _LandedTable(files.filter(col("feed") == feed) if feed else files)


def stream_json_texts(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None
) -> DataFrame:
    """Return a feed's `LandedFiles.json_texts` as a streaming DataFrame that picks up new files."""
    if LANDED_FILES.is_delivered(spark, data_dir):
        folder = Folder(spark, data_dir) / LANDED_FILES.name
        # The braces make the path a glob, so the feed's folder does not have to exist yet.
        return read_json_texts(
            stream_reader(spark, files_per_batch),
            folder,
            f"{folder.pattern}/{{{feed}}}",
        )
    return _LandedTable(
        LANDED_FILES.stream(spark, data_dir, files_per_batch).filter(
            col("feed") == feed
        )
    ).json_texts()


def has_header() -> Column:
    return ~col("feed").isin(*HEADERLESS_FEEDS)


class LandedFiles(ABC):
    """A set of landed files. Every returned DataFrame has a `file_path` column prefixed with the feed name."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return (file_path, feed, is_delimited) for every file, including empty files."""

    @abstractmethod
    def not_stored(self, warehouse: Warehouse, table: Table) -> LandedFiles:
        """Return only the files that have no rows in `table` yet."""

    @abstractmethod
    def json_texts(self) -> DataFrame:
        """Return (file_path, landed_at, file_text) for each JSON file."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return every non-empty `line` with its 1-based `line_no`."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return each delimited file's `feed`, `separator` and `header` (first line, or predefined if headerless)."""

    @abstractmethod
    def _lines_with_layout(
        self, columns: HeaderNames, normalize: Normalizer | None
    ) -> DataFrame: ...

    def data_lines(
        self, columns: HeaderNames, normalize: Normalizer | None = None
    ) -> DataFrame:
        """Parse all data lines of the delimited files into the requested string columns and a `well_formed` flag."""
        lines = self._lines_with_layout(columns, normalize)
        return delimited.parse_records(
            lines.filter((col("line_no") > 1) | ~has_header()), list(columns)
        )

    def records(
        self, columns: HeaderNames | Sequence[str], normalize: Normalizer | None = None
    ) -> DataFrame:
        """Return (file_path, line_no, *columns) for the well-formed lines of the delimited files.

        `columns` lists header names, or maps each output column to its header aliases. Columns missing
        from a file are null, and columns that were not requested are ignored. `normalize` is applied
        to a file's header names before they are matched.
        """
        aliases = (
            columns
            if isinstance(columns, Mapping)
            else {name: [name] for name in columns}
        )
        return (
            self.data_lines(aliases, normalize)
            .filter("well_formed")
            .select("file_path", "line_no", *aliases)
        )


@dataclass(frozen=True)
class _LandedTable(LandedFiles):
    files: DataFrame

    def listing(self) -> DataFrame:
        return self.files.select(
            "file_path", "feed", _has_extension("csv|tsv").alias("is_delimited")
        )

    def not_stored(self, warehouse: Warehouse, table: Table) -> LandedFiles:
        return _LandedTable(warehouse.not_stored(table, self.files, "file_path"))

    def json_texts(self) -> DataFrame:
        return self.files.filter(_has_extension("json|geojson"))

    def lines(self) -> DataFrame:
        lines = split(replace("file_text", lit("\r\n"), lit("\n")), "\n")
        numbered = self.files.select(
            "*", posexplode(lines).alias("line_no", "line")
        ).drop("file_text")
        return numbered.filter("line != ''").withColumn("line_no", col("line_no") + 1)

    def headers(self) -> DataFrame:
        first_line = regexp_replace(substring_index("file_text", "\n", 1), r"\r\z", "")
        return _with_header(self.files.filter(_has_extension("csv|tsv")), first_line)

    def _lines_with_layout(
        self, columns: HeaderNames, normalize: Normalizer | None
    ) -> DataFrame:
        return _LandedTable(
            delimited.with_layout(self.headers(), columns, normalize)
        ).lines()


@dataclass(frozen=True)
class _LandedFolder(LandedFiles):
    """The files at `paths` under the landing `folder`. Text is read line by line, so file size is not limited."""

    folder: Folder
    paths: list[str]

    def listing(self) -> DataFrame:
        # Use inputFiles() because it includes empty files, which a scan would skip.
        file_uris = self.folder.spark.read.text(
            self.paths, recursiveFileLookup=True
        ).inputFiles()
        relative_paths = pa.array(
            self.folder.relative(map(unquote, file_uris)), pa.string()
        )
        files = _with_feed(
            self.folder.spark.createDataFrame(pa.table({"source_file": relative_paths}))
        )
        return files.select(
            "file_path",
            "feed",
            _has_extension(r"(csv|tsv)(\.gz)?").alias("is_delimited"),
        )

    def not_stored(self, warehouse: Warehouse, table: Table) -> LandedFiles:
        if not warehouse.exists(table):
            return self
        pending = warehouse.not_stored(table, self.listing(), "file_path").collect()
        return _LandedFolder(
            self.folder, [(self.folder / file.file_path).pattern for file in pending]
        )

    def json_texts(self) -> DataFrame:
        return read_json_texts(self.folder.spark.read, self.folder, self.paths)

    def lines(self) -> DataFrame:
        lines, splits = delimited.read_lines(self.folder, self.paths)
        return _with_int_line_numbers(lines, _with_feed(splits))

    def headers(self) -> DataFrame:
        first_splits = delimited.scan_lines(
            self.folder, self.paths, _DELIMITED_GLOB
        ).filter("split = 0")
        files = first_splits.groupBy("source_file").agg(
            min_by("line", "position").alias("header")
        )
        return _with_header(_with_feed(files), col("header"))

    def _lines_with_layout(
        self, columns: HeaderNames, normalize: Normalizer | None
    ) -> DataFrame:
        lines, splits = delimited.read_lines(self.folder, self.paths, _DELIMITED_GLOB)
        splits_with_header = _with_header(_with_feed(splits), col("header"))
        return _with_int_line_numbers(
            lines, delimited.with_layout(splits_with_header, columns, normalize)
        )


def _has_extension(extension_pattern: str) -> Column:
    return col("file_path").rlike(rf"\.({extension_pattern})\z")


def _with_feed(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "file_path": col("source_file"),
            "feed": substring_index("source_file", "/", 1),
        }
    )


def _with_header(files: DataFrame, first_line: Column) -> DataFrame:
    separator = delimited.infer_separator(col("file_path"))
    header = when(has_header(), first_line)
    for feed, names in HEADERLESS_FEEDS.items():
        header = header.when(
            col("feed") == feed, replace(lit(",".join(names)), lit(","), separator)
        )
    return files.withColumns({"separator": separator, "header": header})


def _with_int_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    numbered = delimited.with_line_numbers(lines.filter("line != ''"), splits)
    return numbered.withColumn("line_no", col("line_no").cast("int"))
