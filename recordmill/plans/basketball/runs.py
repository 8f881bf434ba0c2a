"""Game-by-game results for each team's playoff run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number

from recordmill.functions.expressions import explode_alternatives
from recordmill.plans.basketball.plays import (
    SIDES,
    compute_game_lengths,
    extract_game_metadata,
    read_plays,
    extract_scoring_plays,
    to_seconds,
)
from recordmill.sources.raw_tables import GAME_PLAYS

PLAYOFF_RUN_KEY = ["league_id", "season", "team"]


def _team_perspective_columns(
    team_side: str, opponent_side: str
) -> dict[str, Column | bool]:
    return {
        "team": col(f"{team_side}_team"),
        "opponent": col(f"{opponent_side}_team"),
        "is_home": team_side == "home",
        "result": expr(
            f"CASE winner WHEN {team_side}_team THEN 'W' WHEN {opponent_side}_team THEN 'L' END"
        ),
        "team_points": col(f"{team_side}_points"),
        "opponent_points": col(f"{opponent_side}_points"),
    }


def team_playoff_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's playoff games, numbered by date, with both sides' points and the cumulative win-loss record.

    Results come from the game metadata and points from the scoring events. Games with no scoring events
    are excluded from the output and the win-loss record, leaving gaps in `game_no`.
    """
    raw_plays = GAME_PLAYS.read(spark, data_dir)
    point_sums = (F.sum(f"{side}_points").alias(f"{side}_points") for side in SIDES)
    game_totals = (
        extract_scoring_plays(read_plays(raw_plays))
        .groupBy("game_id")
        .agg(*point_sums)
        .join(compute_game_lengths(raw_plays), "game_id")
    )
    games = (
        extract_game_metadata(raw_plays)
        .dropna(subset=["home_team", "game_date"])
        .join(game_totals, "game_id", "left")
    )
    run_window = Window.partitionBy(*PLAYOFF_RUN_KEY).orderBy("game_date", "game_id")
    team_games = games.select(
        "*",
        explode_alternatives(
            [
                _team_perspective_columns("home", "away"),
                _team_perspective_columns("away", "home"),
            ]
        ),
    )
    numbered_games = team_games.withColumn("game_no", row_number().over(run_window))
    return numbered_games.dropna(subset="team_points").select(
        *PLAYOFF_RUN_KEY,
        "game_no",
        "game_id",
        "game_date",
        "round_name",
        "opponent",
        "is_home",
        "result",
        "team_points",
        "opponent_points",
        to_seconds("length").alias("length_seconds"),
        count_if(col("result") == "W").over(run_window).cast("int").alias("wins"),
        count_if(col("result") == "L").over(run_window).cast("int").alias("losses"),
    )
