"""Helpers for running streaming queries against a warehouse and upserting micro-batches into keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import DataType
from pyspark.sql.streaming import DataStreamWriter

from recordmill.operators.ranking import first_per_key
from recordmill.sources.tables import LOAD_ID, Table
from recordmill.sources.warehouse import Warehouse


def run_stream(
    warehouse: Warehouse,
    name: str,
    writer: DataStreamWriter,
    trigger_interval: str | None,
) -> None:
    """Process all available data and return, or keep running if given a trigger interval such as '5 minutes'.

    The checkpoint is stored in the warehouse under the stream's name, so a later run resumes where this one stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(
        checkpointLocation=(warehouse.root / "stream_progress" / name).path
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def affected_partitions_filter(df: DataFrame, partition_column: str) -> Column:
    """Build a pruning filter for the partitions in `df`, so a late row only triggers a scan of its own partition."""
    return col(partition_column).isin(
        [value for (value,) in df.select(partition_column).distinct().collect()]
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read streaming sink: a changelog of each micro-batch, and a view of the latest row per key.

    An upsert writes only the changed rows. They are stored under the batch ID, so replaying a batch
    after a failure is idempotent. Every `compact_after` batches the changelog is compacted into one
    load sorted by `key`, whose first column should be the one that lookups filter on. The changelog
    is partitioned by the key columns listed in `partition_by`.
    """

    warehouse: Warehouse
    name: str
    description: str
    key: Sequence[str]
    schema: str
    compact_after: int = 500
    partition_by: tuple[str, ...] = ()

    @property
    def _log_table(self) -> Table:
        description = f"The revisions of {self.name}, by micro-batch."
        return Table(
            f"{self.name}_log",
            description,
            partition_by=self.partition_by,
            appendable=True,
        )

    def revisions(self, before_batch: int | None = None) -> DataFrame:
        """Return all stored row revisions, optionally limited to batches earlier than `before_batch`."""
        changelog = self.warehouse.read(
            self._log_table, DataType.fromDDL(f"{self.schema}, {LOAD_ID} bigint")
        )
        return (
            changelog
            if before_batch is None
            else changelog.filter(col(LOAD_ID) < before_batch)
        )

    def current(
        self,
        before_batch: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda changelog: changelog,
    ) -> DataFrame:
        """Return the latest revision of each key. `only` filters the changelog on key columns before the shuffle."""
        df = only(self.revisions(before_batch))
        if len(self.warehouse.loads(self._log_table)) > 1:
            df = first_per_key(df, self.key, [desc(LOAD_ID)])
        return df.drop(LOAD_ID)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the output of a micro-batch. `df` must have at most one row per key."""
        load_ids = self.warehouse.loads(self._log_table)
        if len(load_ids) >= self.compact_after and load_ids[-1] < batch_id:
            clustered_log_table = replace(self._log_table, cluster_by=tuple(self.key))
            self.warehouse.replace(
                clustered_log_table, self.current(), load_id=load_ids[-1]
            )
        columns = DataType.fromDDL(self.schema).names
        self.warehouse.append(self._log_table, df.select(*columns), load_id=batch_id)
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {LOAD_ID} DESC)"
        ranked_sql = f"SELECT *, {row_number_sql} AS age FROM {self.warehouse.qualified(self._log_table.name)}"
        latest_sql = f"SELECT {', '.join(columns)} FROM ({ranked_sql}) WHERE age = 1"
        self.warehouse.define_view(self.name, self.description, latest_sql)
