"""Read raw datasets from a data directory, in either of two formats.

    <data>/<name>.parquet     a Parquet file or folder with the declared columns
    <data>/<name>/            the source files in their publisher's original format

Source headers are matched to declared columns ignoring case, spaces and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, lower, regexp_replace
from pyspark.sql.streaming import DataStreamReader

from recordmill.errors import DataQualityError
from recordmill.functions.expressions import any_of
from recordmill.functions.parsing import build_column_parsers
from recordmill.operators.frames import with_columns_once
from recordmill.sources.delimited import (
    has_unclosed_quote,
    parse_header,
    read_lines,
    parse_records,
    merge_multiline_records,
    with_layout,
    with_line_numbers,
)
from recordmill.sources.folders import Folder
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

_NON_ALPHANUMERIC = "[^a-z0-9]"
_LINEAGE_COLUMNS = ("source_file", "line_no")

# More undeclared columns than this indicates that data rows were parsed as headers.
MAX_EXTRA_COLUMNS = 1000


def normalize_header(name: str) -> str:
    """Lowercase a header and remove all non-alphanumeric characters."""
    return re.sub(_NON_ALPHANUMERIC, "", name.lower())


def to_snake_case(header: str) -> str:
    """Convert a header such as 'OriginAirportID' or 'Fare (low)' to a snake_case column name."""
    return re.sub(
        f"{_NON_ALPHANUMERIC}+", "_", re.sub("(?<=[a-z])(?=[A-Z])", "_", header).lower()
    ).strip("_")


def _normalize_header_column(name: Column) -> Column:
    return regexp_replace(lower(name), _NON_ALPHANUMERIC, "")


class IngestResult(NamedTuple):
    """An ingested dataset and its data quality diagnostics.

    `as_delivered` has every record with its raw values, and `rows` every record cast to its
    declared types, with nulls for unparseable values. `sound_rows` excludes malformed records, and
    `malformed` counts them per file (source_file, num_malformed). `extra_columns` lists the undeclared
    headers (source_file, column_name).
    """

    as_delivered: DataFrame
    rows: DataFrame
    sound_rows: DataFrame
    malformed: DataFrame
    extra_columns: DataFrame


@dataclass(frozen=True)
class RawTable:
    """A raw dataset delivered as plain or gzipped CSV or TSV files, each with its own header.

    `columns` maps names to types; `aliases` maps column names to their source headers where the two differ.
    Quoted values may contain line breaks.
    """

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all records with the declared schema. Unparseable, NaN and infinite values become null."""
        if self.is_delivered(spark, data_dir):
            return self._read_files(Folder(spark, data_dir) / self.name)
        return self._finite(
            spark.read.schema(self.schema).parquet(self._parquet(data_dir))
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame that picks up Parquet files as they are added."""
        if self.is_delivered(spark, data_dir):
            raise FileNotFoundError(
                f"Only Parquet can be streamed, and {self._parquet(data_dir)} does not exist"
            )
        # Use a glob because, unlike a plain path, it can also refer to a single file.
        path_glob = f"{data_dir}/{self.name}.{{parquet}}"
        return self._finite(
            stream_reader(spark, files_per_batch).schema(self.schema).parquet(path_glob)
        )

    def attach(self, warehouse: Warehouse, data_dir: str) -> str:
        """Register the output of `read` as a source view and return its qualified name. Parquet is not copied."""
        spark = warehouse.spark
        table = Table(
            f"{self.name}_files", f"The files of the raw data set {self.name}."
        )
        df = self.read(spark, data_dir)
        if self.is_delivered(spark, data_dir):
            warehouse.replace(table, df)
        else:
            warehouse.define_table(
                table, Folder(spark, self._parquet(data_dir)).qualified(), df.schema
            )
        query = f"SELECT {', '.join(self._finite_columns())} FROM {warehouse.qualified(table.name)}"
        warehouse.define_view(
            f"{self.name}_source", f"The raw data set {self.name}.", query
        )
        return warehouse.qualified(f"{self.name}_source")

    def is_delivered(self, spark: SparkSession, data_dir: str) -> bool:
        """Check whether the dataset is stored as original source files rather than Parquet."""
        if Folder(spark, self._parquet(data_dir)).exists():
            return False
        if Folder(spark, f"{data_dir}/{self.name}").exists():
            return True
        raise FileNotFoundError(
            f"{data_dir} holds neither {self.name}.parquet nor a folder {self.name}"
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def _parquet(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def _spellings(self, name: str) -> list[str]:
        return [
            normalize_header(header)
            for header in dict.fromkeys([name, self.aliases.get(name, name)])
        ]

    def _finite_columns(self) -> list[str]:
        return [
            (
                f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
                if data_type == "double"
                else name
            )
            for name, data_type in self.columns.items()
        ]

    def _finite(self, df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(*self._finite_columns())
            if "double" in self.columns.values()
            else df
        )

    def _read_files(self, folder: Folder) -> DataFrame:
        records_df = self._records(*read_lines(folder, [folder.pattern]))
        return with_columns_once(
            records_df, **build_column_parsers(self._delivered_columns)
        ).select(*self.columns)

    @property
    def _delivered_columns(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in _LINEAGE_COLUMNS
        }

    def _records(self, lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
        """Parse lines into records with string columns, skipping headers and empty lines."""
        header_names = {name: self._spellings(name) for name in self._delivered_columns}
        records_df = merge_multiline_records(
            with_line_numbers(
                lines_df, with_layout(splits_df, header_names, _normalize_header_column)
            )
        )
        data_df = records_df.filter("line_no > 1 AND line != ''").withColumn(
            "is_cut", has_unclosed_quote()
        )
        return parse_records(data_df, list(header_names))


@dataclass(frozen=True)
class LineageTable(RawTable):
    """A dataset that tracks row lineage in `source_file` and `line_no`, and counts malformed records.

    A record is malformed if a typed column cannot be parsed, if it has an unclosed quote or, unless
    `jagged` is set, if its field count differs from the header's. Undeclared columns are dropped, unless
    `type_of_extra` is given to infer their types from their names.
    """

    jagged: bool = False
    type_of_extra: Callable[[str], str] | None = None

    def receive(self, spark: SparkSession, data_dir: str) -> IngestResult:
        if self.is_delivered(spark, data_dir):
            return self._receive_files(Folder(spark, data_dir) / self.name)
        df = self.read(spark, data_dir)
        extra_names = [
            name
            for name in spark.read.parquet(self._parquet(data_dir)).columns
            if name not in self.columns
        ]
        extra_columns_df = spark.range(1).select(
            lit(f"{self.name}.parquet").alias("source_file"),
            explode(lit(extra_names).cast("array<string>")).alias("column_name"),
        )
        empty_malformed_df = df.select(
            "source_file", lit(0).cast("bigint").alias("num_malformed")
        ).limit(0)
        return IngestResult(
            df, df, df, empty_malformed_df, extra_columns_df.limit(len(extra_names))
        )

    def _read_files(self, folder: Folder) -> DataFrame:
        return self._receive_files(folder).rows

    def _receive_files(self, folder: Folder) -> IngestResult:
        lines_df, splits_df = read_lines(folder, [folder.pattern])
        declared_headers = [
            header for name in self.columns for header in self._spellings(name)
        ]
        column_name = explode(parse_header("header", "separator")).alias("column_name")
        headers_df = splits_df.filter("split = 0").select("source_file", column_name)
        extra_columns_df = headers_df.filter(
            ~_normalize_header_column(col("column_name")).isin("", *declared_headers)
        )
        if self.type_of_extra is None:
            return self._parse(lines_df, splits_df, extra_columns_df)
        extra_headers = sorted(
            row.column_name
            for row in extra_columns_df.select("column_name")
            .distinct()
            .take(MAX_EXTRA_COLUMNS + 1)
        )
        if len(extra_headers) > MAX_EXTRA_COLUMNS:
            raise DataQualityError(
                f"The files of {self.name} have over {MAX_EXTRA_COLUMNS} undeclared columns"
            )
        extra_names = {
            normalize_header(header): to_snake_case(header) for header in extra_headers
        }.values()
        extended_table = replace(
            self,
            columns={
                **self.columns,
                **{name: self.type_of_extra(name) for name in extra_names},
            },
        )
        return extended_table._parse(lines_df, splits_df, extra_columns_df)

    def _parse(
        self, lines_df: DataFrame, splits_df: DataFrame, extra_columns_df: DataFrame
    ) -> IngestResult:
        records_df = self._records(lines_df, splits_df)
        parsers = build_column_parsers(self._delivered_columns)
        parsed_df = with_columns_once(
            records_df, **{f"_read_{name}": expr for name, expr in parsers.items()}
        )
        error_conditions = [
            col("is_cut"),
            *(
                col(name).isNotNull() & col(f"_read_{name}").isNull()
                for name in parsers
            ),
        ]
        is_malformed = any_of(
            error_conditions
            if self.jagged
            else [*error_conditions, ~col("well_formed")]
        )
        typed_df = parsed_df.withColumns(
            {
                "is_malformed": is_malformed,
                **{name: col(f"_read_{name}") for name in parsers},
            }
        )
        return IngestResult(
            as_delivered=records_df.select(*self.columns, "header", "line"),
            rows=typed_df.select(*self.columns),
            sound_rows=typed_df.filter("NOT is_malformed").select(*self.columns),
            malformed=typed_df.filter("is_malformed")
            .groupBy("source_file")
            .agg(count("*").alias("num_malformed")),
            extra_columns=extra_columns_df,
        )


class JsonTable(RawTable):
    """A dataset delivered as newline-delimited JSON."""

    def _read_files(self, folder: Folder) -> DataFrame:
        return folder.spark.read.json(
            folder.pattern, self.schema, mode="FAILFAST", recursiveFileLookup=True
        )


class LandingTable(RawTable):
    """A table with one row per landed file. A source folder cannot be read this way, as its files may be arbitrarily large."""

    def _read_files(self, folder: Folder) -> DataFrame:
        raise TypeError(
            f"{folder.path} is read feed by feed, with recordmill.sources.landed.open_landed"
        )


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    return spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
