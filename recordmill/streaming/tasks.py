"""Streaming jobs for crawled observations of the crowd-work market.

Rows can arrive out of order with unbounded delay, and a late row changes the diff of its successor. The
history needed to recompute diffs is stored in tables rather than in streaming state, where it would grow
without bound and a heavily observed task batch would skew a single Spark task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from recordmill.functions.clock import floor_hour
from recordmill.operators.frames import union_by_name
from recordmill.operators.joins import broadcast_if_small
from recordmill.plans.crowdwork.flows import (
    OBSERVATION_KEY,
    deduplicate_observations,
    hits_arrived,
    hits_completed,
    with_changes,
)
from recordmill.scratch import materialize
from recordmill.sources.raw_tables import TASK_OBSERVATIONS
from recordmill.sources.warehouse import Warehouse
from recordmill.streaming.running import (
    UpsertTable,
    run_stream,
    affected_partitions_filter,
)

DIFFS_TABLE = "task_diffs"
HOURLY_FLOW_TABLE = "task_hourly_flow"

_OBSERVATION_SCHEMA = (
    "group_id string, observation_time timestamp_ntz, hits_available bigint"
)
_CHANGE_SCHEMA = f"{_OBSERVATION_SCHEMA}, hits_diff bigint, seconds_since_previous bigint, previous_time timestamp_ntz, day date"
_LATEST_SCHEMA = f"{_OBSERVATION_SCHEMA}, days array<date>"
_FLOW_COLUMNS = ["hits_arrived", "hits_completed", "groups_arrived", "num_observations"]


class ChangeHistory:
    """Observation history, stored in two upsert tables.

    `changes` holds every observation with its diff, partitioned by day. `newest` holds each task batch's
    latest observation and the days on which it was observed.

    In-order rows need only `newest`. A late row also needs its successor, which is on the same day or on the
    task batch's next observed day, so it reads at most two partitions of `changes` however late it is.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.changes = UpsertTable(
            warehouse,
            name,
            "Observations with their changes.",
            OBSERVATION_KEY,
            _CHANGE_SCHEMA,
            partition_by=("day",),
        )
        description = (
            "Each batch's last observation, and the days on which it was observed."
        )
        self.newest = UpsertTable(
            warehouse,
            f"{name}_newest",
            description,
            ["group_id"],
            _LATEST_SCHEMA,
            compact_after=20,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a micro-batch and return the inserted or updated rows, with their previous values in the `old` struct."""
        incoming = deduplicate_observations(batch_df)
        if batch_id == 0:
            existing = self.changes.current(batch_id)
            latest = self.newest.current(batch_id)
        else:
            incoming = materialize(incoming)
            existing, latest = self._surroundings(incoming, batch_id)
        # Anchor rows only provide the baseline for the next observation's diff; their own diffs are not updated.
        anchors = union_by_name(
            [_derive_previous_observations(existing), latest]
        ).withColumn("is_anchor", lit(True))
        merged = (
            union_by_name([incoming, existing, anchors])
            .groupBy(*OBSERVATION_KEY)
            .agg(
                F.max("hits_available").alias("hits_available"),
                F.every(isnotnull("is_anchor")).alias("is_anchor"),
            )
        )
        recomputed = (
            with_changes(merged).filter("NOT is_anchor").select("*", _observation_day())
        )
        tracked_values = struct("hits_available", "hits_diff", "previous_time")
        old_values = existing.select(*OBSERVATION_KEY, tracked_values.alias("old"))
        updates = materialize(
            recomputed.join(old_values, OBSERVATION_KEY, "left").filter(
                ~tracked_values.eqNullSafe(col("old"))
            )
        )
        self.changes.upsert(updates, batch_id)
        self.newest.upsert(
            _summarize_task_batches(
                union_by_name([updates, latest.withColumn("day", explode("days"))])
            ),
            batch_id,
        )
        return updates

    def _surroundings(
        self, incoming: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return stored rows from the days that may hold late rows' successors, and each incoming task batch's latest row."""
        incoming_keys = broadcast_if_small(
            incoming.groupBy("group_id", _observation_day()).agg(
                F.min("observation_time").alias("since")
            )
        )
        latest = materialize(
            self.newest.current(
                batch_id, lambda log: log.join(incoming_keys, "group_id", "left_semi")
            )
        )
        late_arrivals = latest.join(incoming_keys, "group_id").filter(
            "since <= observation_time"
        )
        next_day = array_min(
            F.filter("days", lambda observed_day: observed_day > col("day"))
        )
        days_to_read = explode(array_compact(array("day", next_day))).alias("day")
        lookup_keys = broadcast_if_small(
            late_arrivals.select("group_id", days_to_read).distinct()
        )

        def filter_affected_rows(log: DataFrame) -> DataFrame:
            return log.filter(affected_partitions_filter(lookup_keys, "day")).join(
                lookup_keys, lookup_keys.columns, "left_semi"
            )

        return (
            materialize(self.changes.current(batch_id, only=filter_affected_rows)),
            latest,
        )


def _observation_day() -> Column:
    return col("observation_time").cast("date").alias("day")


def _derive_previous_observations(changes: DataFrame) -> DataFrame:
    """Reconstruct each stored row's previous observation from its diff, avoiding another table read."""
    return changes.filter("previous_time IS NOT NULL").selectExpr(
        "group_id",
        "previous_time AS observation_time",
        "hits_available - hits_diff AS hits_available",
    )


def _summarize_task_batches(observations: DataFrame) -> DataFrame:
    """Return each task batch's latest observation and the sorted `days` on which it was observed."""
    latest_observation = F.max(struct("observation_time", "hits_available")).alias(
        "newest"
    )
    task_batches = observations.groupBy("group_id").agg(
        latest_observation, sort_array(collect_set("day")).alias("days")
    )
    return task_batches.select("group_id", "newest.*", "days")


def stream_task_diffs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the diffs between consecutive observations of each task batch. A late row updates its successor's diff."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = ChangeHistory(warehouse, DIFFS_TABLE)
    observations = TASK_OBSERVATIONS.stream(spark, data_dir, files_per_batch)
    run_stream(
        warehouse,
        DIFFS_TABLE,
        observations.writeStream.foreachBatch(history.absorb),
        every,
    )
    return history.changes.current().drop("previous_time", "day")


def compute_flow_deltas(updates: DataFrame) -> DataFrame:
    """Return the deltas to the hourly totals: each upserted observation's new contribution minus its old one."""

    def build_flow_metrics(prefix: str) -> list[Column]:
        hits_diff = col(f"{prefix}hits_diff")
        is_first = hits_diff.isNotNull() & col(f"{prefix}previous_time").isNull()
        return [
            hits_arrived(hits_diff),
            hits_completed(hits_diff),
            is_first.cast("int"),
            hits_diff.isNotNull().cast("int"),
        ]

    deltas = (
        F.sum(new - old).alias(name)
        for name, new, old in zip(
            _FLOW_COLUMNS, build_flow_metrics(""), build_flow_metrics("old.")
        )
    )
    return updates.groupBy(floor_hour("observation_time").alias("hour_start")).agg(
        *deltas
    )


def stream_task_hourly_flow(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly totals of arrived and completed tasks. Late rows are counted in their event-time hour."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = ChangeHistory(warehouse, f"{HOURLY_FLOW_TABLE}_observations")
    schema = "hour_start timestamp_ntz, " + ", ".join(
        f"{column} bigint" for column in _FLOW_COLUMNS
    )
    flow_table = UpsertTable(
        warehouse,
        HOURLY_FLOW_TABLE,
        "Tasks arriving and completed per hour.",
        ["hour_start"],
        schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = compute_flow_deltas(history.absorb(batch_df, batch_id))
        existing_totals = flow_table.current(
            batch_id, only=lambda log: log.join(deltas, "hour_start", "left_semi")
        )
        grouped_by_hour = union_by_name([existing_totals, deltas]).groupBy("hour_start")
        flow_table.upsert(
            grouped_by_hour.agg(*(F.sum(name).alias(name) for name in _FLOW_COLUMNS)),
            batch_id,
        )

    observations = TASK_OBSERVATIONS.stream(spark, data_dir, files_per_batch)
    run_stream(
        warehouse,
        HOURLY_FLOW_TABLE,
        observations.writeStream.foreachBatch(process_batch),
        every,
    )
    return flow_table.current()
