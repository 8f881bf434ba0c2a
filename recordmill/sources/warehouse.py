"""Write-audit-publish: write to a staging folder, validate the output, and only then make it visible.

    <root>/<table>/v000002/                  the highest version is the current one
    <root>/<table>/v000002/load_id=7/        an appendable table has one folder per load
    <root>/<table>/year=2020/v000003/        a table overwritten by partition is versioned per partition

Data is committed with a single rename, so a failed job leaves the table unchanged. Nothing is
ever deleted; `Warehouse.obsolete_folders` lists what a retention policy may remove. Concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from recordmill.concurrency import run_concurrently
from recordmill.operators.frames import range_partition
from recordmill.operators.joins import broadcast_if_small
from recordmill.scratch import new_scratch_folder
from recordmill.sources.catalog import Catalog
from recordmill.sources.folders import Folder
from recordmill.sources.tables import LOAD_ID, Table

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v\d+")
_STAGING_PREFIX = "staging-"


class _StagedWrite(NamedTuple):
    """A staging folder, the rows read back from it, and the expected row count if known."""

    folder: Folder
    rows: DataFrame
    expected_rows: int | None


class Warehouse(Catalog):
    """A root folder of published tables and the catalog database they are registered in."""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared checkpoint folder, for runs that specify no destination."""
        root = new_scratch_folder(spark)
        return cls(spark, root, root.rsplit("/", 1)[1])

    def exists(self, table: Table) -> bool:
        return self.location(table.name) is not None

    def location(self, name: str) -> str | None:
        """Return the path of the current version of a table or export, or None if it is unpublished."""
        folder = _current_version(self.root / name)
        return folder.path if folder else None

    def loads(self, table: Table) -> list[int]:
        """Return the load IDs of an appendable table in ascending order."""
        folder = _current_version(self.root / table.name)
        names = folder.names() if folder else []
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith(f"{LOAD_ID}=")
        )

    def read(self, table: Table, schema: StructType | None = None) -> DataFrame:
        """Read the current version. With a `schema`, select only its columns and treat a missing table as empty."""
        folder = _current_version(self.root / table.name)
        if folder:
            return self._load(table, folder, schema)
        if schema is None:
            raise FileNotFoundError(
                f"Table {table.name} has not been published under {self.root.path}"
            )
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def not_stored(self, table: Table, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` (e.g. a file name) is not in the table yet, so a stopped job can resume."""
        if not self.exists(table):
            return rows
        existing_keys = broadcast_if_small(
            self.read(table, rows.select(key).schema).distinct()
        )
        return rows.join(existing_keys, key, "left_anti").select(*rows.columns)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        expected_rows: int | None = None,
        load_id: int = 0,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the published data."""
        staged = self._stage(table, rows, expected_rows)
        table.audit(staged.rows, self.read, staged.expected_rows)
        return self._promote(table, staged.folder, rows.schema, load_id)

    def replace_together(
        self, table_dfs: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Overwrite several tables, publishing them only after all have been staged and passed their audits."""
        writes = dict(
            zip(
                table_dfs,
                run_concurrently(
                    self.spark, lambda item: self._stage(*item), table_dfs.items()
                ),
            )
        )

        def read_table(table: Table) -> DataFrame:
            return writes[table].rows if table in writes else self.read(table)

        def audit(table: Table) -> None:
            table.audit(writes[table].rows, read_table, writes[table].expected_rows)

        run_concurrently(self.spark, audit, table_dfs)
        return {
            table: self._promote(table, staged.folder, staged.rows.schema)
            for table, staged in writes.items()
        }

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *,
        expected_rows: int | None = None,
        load_id: int | None = None,
    ) -> None:
        """Append `rows` atomically. Replaying the latest `load_id` is idempotent and adds no rows."""
        last_id = max(self.loads(table), default=-1)
        load_id = last_id + 1 if load_id is None else load_id
        if load_id < last_id:
            raise ValueError(
                f"{table.name} is at load {last_id}, beyond load {load_id}; was a stream's progress lost?"
            )
        version = _current_version(self.root / table.name)
        if version is None:
            self.replace(table, rows, expected_rows=expected_rows, load_id=load_id)
            return
        if load_id > last_id:
            staged = self._stage(table, rows, expected_rows)
            table.audit(staged.rows, self.read, staged.expected_rows)
            staged.folder.move_to(version / f"{LOAD_ID}={load_id}")
        # Register the previous load too, in case its run stopped between the rename and this step.
        self.define_loads(table, version, rows.schema, {last_id, load_id})

    def replace_partition(self, table: Table, value: int, rows: DataFrame) -> None:
        """Overwrite one partition. `rows` must omit the integer partition column. See `define_partitions`."""
        self.export(f"{table.name}/{table.partition_by[0]}={value}", rows.write.parquet)

    def define_partitions(self, table: Table, schema: StructType) -> str:
        """Register the current version of every partition written by `replace_partition` as a single table."""
        table_dir = self.root / table.name
        partitions = {
            entry: path
            for entry in table_dir.names()
            if (path := self.location(f"{table.name}/{entry}"))
        }
        return self.define_table(table, table_dir.path, schema, partitions)

    def report(
        self, name: str, description: str, metrics: Mapping[str, int | float]
    ) -> None:
        """Log a run's metrics and publish them as a single-row table."""
        log.info("%s: %s", name, dict(metrics))
        df = self.spark.range(1, numPartitions=1).select(
            *(lit(value).alias(key) for key, value in metrics.items())
        )
        self.replace(Table(name, description), df)

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a staging path, publish the output without a catalog entry, and return its path."""
        staging = self._staging(name)
        write_fn(staging.path)
        target = _next_version(self.root / name)
        staging.move_to(target)
        log.info("Published %s", target.path)
        return target.path

    def obsolete_folders(self, name: str) -> list[str]:
        """List superseded versions and orphaned staging folders. The table or export must have no active writer."""
        table_dir = self.root / name
        current_path = self.location(name)
        obsolete_paths = []
        for entry in table_dir.names():
            if "=" in entry:
                obsolete_paths += self.obsolete_folders(f"{name}/{entry}")
            elif (
                _VERSION_PATTERN.fullmatch(entry) or entry.startswith(_STAGING_PREFIX)
            ) and (table_dir / entry).path != current_path:
                obsolete_paths.append((table_dir / entry).path)
        return obsolete_paths

    def _staging(self, name: str) -> Folder:
        return self.root / name / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"

    def _stage(
        self, table: Table, rows: DataFrame, expected_rows: int | None = None
    ) -> _StagedWrite:
        if table.cluster_by:
            sort_columns = [*table.partition_by, *table.cluster_by]
            rows = range_partition(rows, *sort_columns).sortWithinPartitions(
                *sort_columns
            )
        elif table.partition_by and table.gathered:
            # Rebalance so that tasks do not each write a small file per partition. Large partitions are still split.
            rows = rows.hint("rebalance", *table.partition_by)
        staging = self._staging(table.name)
        observation = Observation()
        writer = (
            rows.observe(observation, count("*").alias("rows"))
            if table.counted
            else rows
        ).write
        writer.partitionBy(*table.partition_by).save(
            staging.path, table.format, **table.options
        )
        expected_rows = (
            observation.get["rows"]
            if table.counted and expected_rows is None
            else expected_rows
        )
        return _StagedWrite(
            staging, self._load(table, staging, rows.schema), expected_rows
        )

    def _promote(
        self, table: Table, staging: Folder, schema: StructType, load_id: int = 0
    ) -> DataFrame:
        if table.appendable:
            load_dir = staging
            staging = self._staging(table.name)
            load_dir.move_to(staging / f"{LOAD_ID}={load_id}")
        version = _next_version(self.root / table.name)
        staging.move_to(version)
        self.define_table(table, version.path, schema)
        log.info("Published %s", version.path)
        return self._load(table, version, schema)

    def _load(
        self, table: Table, folder: Folder, schema: StructType | None
    ) -> DataFrame:
        rows = self.spark.read.load(folder.path, table.format, schema, **table.options)
        return rows.select(*schema.names) if schema else rows.drop(LOAD_ID)


def _latest_version_number(table_dir: Folder) -> int:
    return max(
        (
            int(name[1:])
            for name in table_dir.names()
            if _VERSION_PATTERN.fullmatch(name)
        ),
        default=0,
    )


def _current_version(table_dir: Folder) -> Folder | None:
    version_number = _latest_version_number(table_dir)
    return table_dir / f"v{version_number:06d}" if version_number else None


def _next_version(table_dir: Folder) -> Folder:
    return table_dir / f"v{_latest_version_number(table_dir) + 1:06d}"
