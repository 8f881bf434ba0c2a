"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from recordmill.sources.deliveries import RawTable

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(dataset: RawTable, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(scale)}/{dataset.name}.parquet").to_pylist()


def to_arrow_table(dataset: RawTable, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the dataset's schema, filling missing columns with null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in dataset.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def add_rows(data_dir: Path, dataset: RawTable, rows: Iterable[Mapping]) -> str:
    """Append the rows to a dataset as a new Parquet file and return the data directory."""
    table_dir = data_dir / f"{dataset.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(dataset, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )
    return str(data_dir)


def rows_of(names: str, *lines: tuple, **defaults: object) -> list[dict]:
    """Build one row per tuple in `lines`, keyed by the space-separated `names` and merged over `defaults`."""
    return [defaults | dict(zip(names.split(), line)) for line in lines]


def add_lineage(rows: Iterable[dict]) -> list[dict]:
    return [
        row | {"source_file": "f", "line_no": line_no}
        for line_no, row in enumerate(rows)
    ]


def make_landed_rows(
    files: Mapping[str, str | None], landed_at: dt.datetime = dt.datetime(2021, 3, 1)
) -> list[dict]:
    return [
        {
            "file_path": path,
            "feed": path.split("/")[0],
            "landed_at": landed_at,
            "file_text": text,
        }
        for path, text in files.items()
    ]


def write_files(data_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files, compressing those whose names end in `.gz`, and return the data directory."""
    for name, text in files.items():
        path = data_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(query).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate `expression` for each of `values`, supplied in a column named `value`."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, _ARROW_TYPES[data_type])}),
        f"value {data_type}",
    )
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *sort_columns),
        to_sorted_tuples(expected, *sort_columns),
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def _values_match(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_data_files(output_dir: str) -> dict[Path, bytes]:
    """Return the contents of every part file under `output_dir`, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(output_dir.removeprefix("file:")).rglob("part-*")
    }
