"""Streaming aggregation of points scored over sliding windows of game time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, lit, pmod, struct

from recordmill.functions.expressions import any_of
from recordmill.operators.calendar import expand_range
from recordmill.operators.joins import broadcast_if_small
from recordmill.plans.basketball.plays import (
    TICKS_PER_SECOND,
    read_plays,
    extract_scoring_plays,
)
from recordmill.sources.raw_tables import GAME_PLAYS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse
from recordmill.streaming.running import UpsertTable, run_stream

WINDOWS_TABLE = "sliding_scores"
SCORED_PLAYS = Table(
    "sliding_scores_plays",
    "Every play received that states a score.",
    partition_by=("game_bucket",),
    cluster_by=("game_id", "action_number"),
    appendable=True,
)

_NUM_GAME_BUCKETS = 32
_WINDOW_KEY = ["game_id", "window_start"]
_POINTS_COLUMNS = ["home_points", "away_points"]


def aggregate_sliding_windows(
    events: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Sum home and away points for each non-empty window [window_start, window_start + window_seconds)."""
    slide_ticks = slide_seconds * TICKS_PER_SECOND
    elapsed = col("elapsed")
    first_slide = greatest(
        floor((elapsed - window_seconds * TICKS_PER_SECOND) / slide_ticks) + 1, lit(0)
    )
    start = (col("slide_no") * slide_seconds).try_cast("int").alias("window_start")
    windows = expand_range(
        events, first_slide, floor(elapsed / slide_ticks), "slide_no"
    ).groupBy("game_id", start)
    return windows.agg(*(F.sum(name).alias(name) for name in _POINTS_COLUMNS))


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("game_bucket", pmod(F.hash("game_id"), lit(_NUM_GAME_BUCKETS)))


def _game_pruning_filter(games: DataFrame) -> Column:
    """Build a filter that prunes partitions by bucket and skips files outside each bucket's ID range in `games`."""
    bounds = (
        games.groupBy("game_bucket").agg(F.min("game_id"), F.max("game_id")).collect()
    )
    return any_of(
        (col("game_bucket") == bucket) & col("game_id").between(low, high)
        for bucket, low, high in bounds
    )


def stream_sliding_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    window_seconds: int = 120,
    slide_seconds: int = 10,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each game's points per sliding window, tolerating out-of-order and duplicate plays.

    Plays carry cumulative scores, so a late play changes the points credited to the next one. Each micro-batch
    therefore recomputes the affected games and upserts the changed windows, storing any emptied window as 0-0.
    Both tables are partitioned by a hash of the game ID, so a late play does not force a scan of all later games.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = UpsertTable(
        warehouse,
        WINDOWS_TABLE,
        "Each side's points per sliding window of game time.",
        _WINDOW_KEY,
        "game_id string, window_start int, home_points bigint, away_points bigint, net_points bigint, game_bucket int",
        partition_by=SCORED_PLAYS.partition_by,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(SCORED_PLAYS, batch_df, load_id=batch_id)
        affected_games = broadcast_if_small(
            batch_df.select("game_id", "game_bucket").distinct()
        )
        pruning_filter = _game_pruning_filter(affected_games)

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.filter(pruning_filter).join(
                affected_games, "game_id", "left_semi"
            )

        plays = filter_affected(warehouse.read(SCORED_PLAYS, batch_df.schema))
        existing = table.current(batch_id, only=filter_affected)
        joined = aggregate_sliding_windows(
            extract_scoring_plays(plays), window_seconds, slide_seconds
        ).join(
            existing.select(*_WINDOW_KEY, struct(*_POINTS_COLUMNS).alias("stored")),
            _WINDOW_KEY,
            "full",
        )
        changed = joined.fillna(0, _POINTS_COLUMNS).filter(
            ~struct(*_POINTS_COLUMNS).eqNullSafe(col("stored"))
        )
        table.upsert(
            _with_bucket(changed).withColumn(
                "net_points", expr("home_points - away_points")
            ),
            batch_id,
        )

    scored = read_plays(GAME_PLAYS.stream(spark, data_dir, files_per_batch)).dropna(
        how="all", subset=["home", "away"]
    )
    run_stream(
        warehouse,
        WINDOWS_TABLE,
        _with_bucket(scored).writeStream.foreachBatch(process_batch),
        every,
    )
    return (
        table.current().filter("home_points > 0 OR away_points > 0").drop("game_bucket")
    )
