"""Task availability, arrival and completion metrics derived from crawled batch observations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    hour,
    lit,
    when,
)

from recordmill.functions.clock import (
    floor_hour,
    to_epoch_hour,
    hour_start,
    seconds_between,
)
from recordmill.functions.expressions import total
from recordmill.operators.calendar import expand_range
from recordmill.operators.ranking import top_rows
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.sources.raw_tables import TASK_BATCHES, TASK_OBSERVATIONS
from recordmill.sources.warehouse import Warehouse

OBSERVATION_KEY = ["group_id", "observation_time"]

PANEL_VIEW = "task_panel"

# Partition by batch and day so a long-lived batch does not skew a single Spark task. Batch attributes and the
# opening count are attached to one row per day, which is then joined to that day's observations only.
_PANEL_SQL = """
    WITH observations AS (
        SELECT group_id, CAST(observation_time AS date) AS day, observation_time, max(hits_available) AS hits_available
        FROM {observations}
        WHERE hits_available IS NOT NULL
        GROUP BY ALL
    ),
    days AS (
        SELECT group_id, day, lag(closing, 1, 0) OVER (PARTITION BY group_id ORDER BY day) AS opening
        FROM (SELECT group_id, day, max_by(hits_available, observation_time) AS closing FROM observations GROUP BY ALL)
    ),
    changes AS (
        SELECT *, hits_available - coalesce(lag(hits_available) OVER within_day, opening) AS hits_diff
        FROM observations JOIN (SELECT * FROM days JOIN {batches} USING (group_id)) USING (group_id, day)
        WINDOW within_day AS (PARTITION BY group_id, day ORDER BY observation_time)
    )
    SELECT
        group_id,
        observation_time,
        requester_id,
        requester_name,
        reward_cents / 100 AS reward_usd,
        time_alloted_seconds,
        hits_available,
        hits_diff,
        greatest(hits_diff, 0) AS hits_arrived,
        greatest(-hits_diff, 0) AS hits_completed
    FROM changes
"""


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Drop null counts and deduplicate by batch and crawl, keeping the highest `hits_available`."""
    valid_observations = observations.filter(col("hits_available").isNotNull())
    return valid_observations.groupBy(*OBSERVATION_KEY).agg(
        F.max("hits_available").alias("hits_available")
    )


def _with_previous(
    observations: DataFrame, lag_columns: dict[str, Column]
) -> DataFrame:
    # A batch has one observation per crawl, so daily partitions stay small even for long-lived batches.
    day = col("observation_time").cast("date")
    return with_preceding_aggregates(
        observations, ["group_id"], ["observation_time"], latest=lag_columns, block=day
    )


def with_changes(observations: DataFrame) -> DataFrame:
    """Add `previous_time`, `previous_hits`, `hits_diff` and `seconds_since_previous` within each batch.

    For a batch's first observation, `hits_diff` is computed against 0.
    """
    time = col("observation_time")
    hits = col("hits_available")
    lagged = _with_previous(
        observations, {"previous_time": time, "previous_hits": hits}
    )
    return lagged.withColumns(
        {
            "hits_diff": hits - coalesce("previous_hits", lit(0)),
            "seconds_since_previous": seconds_between("previous_time", time),
        }
    )


def hits_arrived(hits_diff: Column) -> Column:
    return greatest(hits_diff, lit(0))


def hits_completed(hits_diff: Column) -> Column:
    """Return the decrease in available tasks. Crawls cannot distinguish completed tasks from withdrawn ones."""
    return greatest(-hits_diff, lit(0))


def _load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_changes(
        deduplicate_observations(TASK_OBSERVATIONS.read(spark, data_dir))
    )


def task_panel_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the modeling panel view: observations joined to batch attributes, with arrivals and completions.

    The view reads the raw Parquet directly, so new crawls appear as soon as their files are listed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    observations, batches = (
        table.attach(warehouse, data_dir) for table in (TASK_OBSERVATIONS, TASK_BATCHES)
    )
    query = _PANEL_SQL.format(observations=observations, batches=batches)
    return warehouse.define_view(
        PANEL_VIEW,
        "Observations of task batches with their attributes and flows.",
        query,
    )


def task_market_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of open tasks and batches per crawl for each day, across the whole market."""
    crawl_totals = (
        deduplicate_observations(TASK_OBSERVATIONS.read(spark, data_dir))
        .groupBy("observation_time")
        .agg(F.sum("hits_available").alias("hits"), count("*").alias("groups"))
    )
    return crawl_totals.groupBy(
        col("observation_time").cast("date").alias("crawl_date")
    ).agg(
        count("*").alias("num_crawls"),
        avg("hits").alias("avg_hits_available"),
        avg("groups").alias("avg_groups_available"),
    )


def task_intraday_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average task arrivals and completions by hour of day, counting only hours that were crawled."""
    hits_diff = col("hits_diff")
    hourly_totals = (
        _load_changes(spark, data_dir)
        .groupBy(floor_hour("observation_time").alias("hour"))
        .agg(
            F.sum(hits_arrived(hits_diff)).alias("arrived"),
            F.sum(hits_completed(hits_diff)).alias("completed"),
        )
    )
    return hourly_totals.groupBy(hour("hour").alias("hour_utc")).agg(
        count("*").alias("num_hours"),
        avg("arrived").alias("avg_hits_arrived"),
        avg("completed").alias("avg_hits_completed"),
    )


def task_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each batch to an hourly grid, forward-filling the latest observation at or before each hour.

    Each observation is exploded into the hours since the previous one, which avoids joining to a grid table.
    """
    time = col("observation_time")
    start_time = coalesce("previous_time", time - expr("INTERVAL 1 MICROSECOND"))
    grid = expand_range(
        _load_changes(spark, data_dir),
        to_epoch_hour(start_time) + 1,
        to_epoch_hour(time),
        "hour",
    )
    is_on_grid = col("grid_time") == time
    return grid.withColumn("grid_time", hour_start("hour")).select(
        "group_id",
        "grid_time",
        when(is_on_grid, time).otherwise(col("previous_time")).alias("observed_at"),
        when(is_on_grid, col("hits_available"))
        .otherwise(col("previous_hits"))
        .alias("hits_available"),
    )


def task_busiest_batches(
    spark: SparkSession, data_dir: str, *, observations_above: int = 300, top: int = 5
) -> DataFrame:
    """Return the top batches by peak open tasks, among those with more than `observations_above` observations."""
    batch_stats = (
        TASK_OBSERVATIONS.read(spark, data_dir)
        .groupBy("group_id")
        .agg(
            count("*").alias("observations"),
            F.max("hits_available").alias("peak_available"),
        )
    )
    long_lived_batches = batch_stats.filter(col("observations") > observations_above)
    return top_rows(
        long_lived_batches, [desc_nulls_last("peak_available"), "group_id"], top
    )


def task_top_requesters(
    spark: SparkSession, data_dir: str, *, top: int = 15
) -> DataFrame:
    """Return the top requester names by tasks posted, with reward totals that exclude unknown rewards."""
    batch_totals = (
        _load_changes(spark, data_dir)
        .groupBy("group_id")
        .agg(F.sum(hits_arrived(col("hits_diff"))).alias("posted"))
    )
    batches = (
        TASK_BATCHES.read(spark, data_dir)
        .filter(col("requester_name").isNotNull())
        .join(batch_totals, "group_id")
    )
    reward = col("reward_cents")
    requester_totals = batches.groupBy("requester_name").agg(
        F.sum("posted").alias("hits_posted"),
        count("*").alias("num_batches"),
        total(when(reward >= 0, col("posted") * reward)).alias("reward_cents_posted"),
    )
    return top_rows(requester_totals, [desc("hits_posted"), "requester_name"], top)


def task_batch_timeline(
    spark: SparkSession, data_dir: str, *, group_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return open tasks, rewards and their deltas per batch and crawl, optionally filtered to `group_ids`."""
    observations = TASK_OBSERVATIONS.read(spark, data_dir).filter(
        col("hits_available").isNotNull()
    )
    if group_ids is not None:
        observations = observations.filter(col("group_id").isin(*group_ids))
    metrics = {"hits_diff": "hits_available", "reward_diff": "rewards_available"}
    deduplicated = observations.groupBy(*OBSERVATION_KEY).agg(
        *(F.max(metric).alias(metric) for metric in metrics.values())
    )
    lagged = _with_previous(
        deduplicated, {diff: col(metric) for diff, metric in metrics.items()}
    )
    return lagged.withColumns(
        {diff: col(metric) - coalesce(diff, lit(0)) for diff, metric in metrics.items()}
    )


def task_market_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Return hourly batch arrivals, task arrivals and completions, and their rewards, for use in queueing models.

    Reward totals exclude batches with an unknown reward. Deltas are computed over the full history
    before filtering by date, so a batch that predates `first_day` is not counted as a new arrival.
    """
    hits_diff = col("hits_diff")
    reward = when(col("reward_cents") >= 0, col("reward_cents"))
    day = col("observation_time").cast("date")
    period_changes = _load_changes(spark, data_dir).filter(
        day.between(first_day or day, last_day or day)
    )
    hourly_batch_totals = period_changes.groupBy(
        "group_id", floor_hour("observation_time").alias("hour_start")
    ).agg(
        count_if(col("previous_time").isNull()).alias("groups_arrived"),
        F.sum(hits_arrived(hits_diff)).alias("hits_arrived"),
        F.sum(hits_completed(hits_diff)).alias("hits_completed"),
    )
    enriched = hourly_batch_totals.join(
        TASK_BATCHES.read(spark, data_dir), "group_id", "left"
    )
    return enriched.groupBy("hour_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("groups_arrived", "hits_arrived", "hits_completed")
        ),
        *(
            total(col(f"hits_{flow}") * reward).alias(f"reward_cents_{flow}")
            for flow in ("arrived", "completed")
        ),
    )
