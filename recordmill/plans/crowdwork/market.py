"""Market-wide time series: hourly backlog and daily requester ranking snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    greatest,
    lead,
    least,
    lit,
    max_by,
    try_divide,
    unix_date,
    when,
)

from recordmill.functions.clock import to_epoch_hour, hour_start
from recordmill.functions.expressions import total
from recordmill.operators.calendar import expand_range
from recordmill.operators.frames import union_by_name
from recordmill.operators.ranking import number_within_groups
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.plans.crowdwork.flows import (
    deduplicate_observations,
    hits_arrived,
    with_changes,
)
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.raw_tables import TASK_BATCHES, TASK_OBSERVATIONS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

BACKLOG = Table(
    "task_market_backlog",
    "The market's open and completed work per hour.",
    {
        "hour_start": "The hour, in UTC.",
        "covered_seconds": "The part of the hour between the first and the final crawl.",
        "groups_completed": "Batches that a crawl of this hour was the first to miss for good.",
        "avg_hits_available": "Open tasks, averaged over the covered time.",
        "avg_groups_available": "Open batches, averaged over the covered time.",
    },
)
SNAPSHOTS = Table(
    "task_requester_snapshots",
    "Every requester's totals and rank at the end of each day.",
    {
        "snapshot_date": "The day, in UTC.",
        "requester_id": "The requester.",
        "requester_name": "The lowest of the names on their batches.",
        "requester_rank": "Their place by tasks posted, from 1.",
        "hits_posted": "Tasks posted so far.",
        "reward_cents_posted": "What those tasks offered, where the reward is known.",
        "num_batches": "Batches observed so far.",
    },
)

_TOTAL_COLUMNS = ("hits_posted", "reward_cents_posted", "num_batches")


def compute_crawl_intervals(observations: DataFrame) -> DataFrame:
    """Return one row per interval from the previous crawl (`since`) to the current crawl (`until`).

    `hits` and `groups` count the tasks and batches open during the interval, and `completed` counts the batches
    that close at its end. Market totals are running sums of per-batch deltas, so a batch missing from some
    crawls needs no gap filling.
    """
    time = col("observation_time")
    changes = with_changes(observations).select(
        time, "hits_diff", col("previous_time").isNull().alias("is_first")
    )
    last_observations = observations.groupBy("group_id").agg(
        F.max(time).alias("observation_time"),
        max_by("hits_available", time).alias("last_hits"),
    )
    crawl_deltas = materialize(
        union_by_name([changes, last_observations])
        .groupBy(time.alias("until"))
        .agg(
            (total("hits_diff") - total("last_hits")).alias("net_hits"),
            (count_if("is_first") - count("last_hits")).alias("net_groups"),
            total("last_hits").alias("last_hits"),
            count("last_hits").alias("last_groups"),
        )
    )
    running_totals = with_preceding_aggregates(
        crawl_deltas,
        [],
        ["until"],
        latest={
            "since": col("until"),
            "completed_hits": col("last_hits"),
            "completed": col("last_groups"),
        },
        sums={"staying_hits": col("net_hits"), "staying_groups": col("net_groups")},
        block=col("until").cast("date"),
    )
    return running_totals.selectExpr(
        "coalesce(since, until) AS since",
        "until",
        "staying_hits + completed_hits AS hits",
        "staying_groups + completed AS groups",
        "completed",
    )


def task_market_backlog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish hourly counts of completed batches and exact time-weighted averages of open tasks and batches.

    A batch is open from its first observation until the first crawl after its last observation.
    Its latest task count is carried forward, including across crawler outages.
    """
    intervals = compute_crawl_intervals(
        deduplicate_observations(TASK_OBSERVATIONS.read(spark, data_dir))
    )
    hourly_intervals = expand_range(
        intervals, to_epoch_hour("since"), to_epoch_hour("until"), "hour"
    )
    hour = col("hour")
    overlap = least("until", hour_start(hour + 1)) - greatest("since", hour_start(hour))
    overlap_seconds = overlap.cast("decimal(10, 6)")
    covered_seconds = F.sum(overlap_seconds).cast("double")
    backlog = hourly_intervals.groupBy(hour_start(hour).alias("hour_start")).agg(
        covered_seconds.alias("covered_seconds"),
        total(when(hour == to_epoch_hour("until"), col("completed"))).alias(
            "groups_completed"
        ),
        *(
            try_divide(
                F.sum(col(metric) * overlap_seconds.cast("double")), covered_seconds
            ).alias(f"avg_{metric}_available")
            for metric in ("hits", "groups")
        ),
    )
    return (warehouse or Warehouse.scratch(spark)).replace(BACKLOG, backlog)


def task_requester_snapshots(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish daily snapshots of each requester's rank and cumulative tasks, rewards and batches.

    Snapshots start on the requester's first observed day. Tasks posted are a batch's initial count
    plus all later increases.
    """
    changes = with_changes(
        deduplicate_observations(TASK_OBSERVATIONS.read(spark, data_dir))
    )
    daily_batch_totals, metrics = materialize_with_metrics(
        changes.groupBy(
            "group_id", unix_date(col("observation_time").cast("date")).alias("day")
        ).agg(
            F.sum(hits_arrived(col("hits_diff"))).alias("hits_posted"),
            count_if(col("previous_time").isNull()).alias("num_batches"),
        ),
        last_day=F.max("day"),
    )
    batches = TASK_BATCHES.read(spark, data_dir).dropna(subset="requester_id")
    reward_posted = col("hits_posted") * greatest("reward_cents", lit(0))
    enriched = daily_batch_totals.join(batches, "group_id").withColumn(
        "reward_cents_posted", reward_posted
    )

    # There is one row per requester and day here, so window partition size is bounded by the number of days.
    requester_window = Window.partitionBy("requester_id").orderBy("day")
    running_totals = enriched.groupBy("requester_id", "day").agg(
        *(
            F.sum(F.sum(name)).over(requester_window).alias(name)
            for name in _TOTAL_COLUMNS
        ),
        coalesce(
            lead("day").over(requester_window) - 1, lit(metrics["last_day"])
        ).alias("holds_until"),
    )
    requester_names = batches.groupBy("requester_id").agg(
        F.min("requester_name").alias("requester_name")
    )
    daily_totals = expand_range(
        running_totals.join(requester_names, "requester_id"),
        col("day"),
        col("holds_until"),
        "day",
    )
    ranked = number_within_groups(
        daily_totals, "day", [desc("hits_posted"), "requester_id"], "requester_rank"
    )
    snapshots = ranked.withColumn("snapshot_date", date_from_unix_date("day")).select(
        *SNAPSHOTS.columns
    )
    return (warehouse or Warehouse.scratch(spark)).replace(SNAPSHOTS, snapshots)
