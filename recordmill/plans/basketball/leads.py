"""Time in the lead for each side, per game and aggregated over each season's finals series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    lead,
    left,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from recordmill.functions.expressions import total
from recordmill.functions.parsing import to_integer
from recordmill.operators.calendar import expand_range
from recordmill.operators.distributions import describe_numbers
from recordmill.operators.joins import broadcast_if_small
from recordmill.operators.sequences import asof_join
from recordmill.plans.basketball.plays import (
    REGULATION_SECONDS,
    SIDES,
    TICKS_PER_SECOND,
    compute_game_lengths,
    extract_game_metadata,
    read_plays,
    compute_running_scores,
    to_seconds,
)
from recordmill.scratch import materialize
from recordmill.sources.raw_tables import GAME_PLAYS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

SEASON_KEY = ["league_id", "season"]

LEAD_TIMES = Table(
    "game_lead_times",
    "How long each side led in each game.",
    appendable=True,
    format="csv",
)
SERIES_SUMMARY = Table(
    "finals_lead_summary",
    "The median share of time that champions led, and the extreme series.",
)


def build_score_timeline(raw_plays: DataFrame) -> DataFrame:
    """Return (game_id, elapsed, home, away), the score after the last recorded play at each elapsed time."""
    timed_scores = compute_running_scores(read_plays(raw_plays)).dropna(
        subset="elapsed"
    )
    return timed_scores.groupBy("game_id", "elapsed").agg(
        *(max_by(side, "action_number").alias(side) for side in SIDES)
    )


def compute_lead_times(raw_plays: DataFrame) -> DataFrame:
    """Compute the length, final score and each side's time in the lead for every game with a timed play.

    A score applies from its play until the next one; time before the first play is not counted.
    """
    next_elapsed = lead("elapsed").over(
        Window.partitionBy("game_id").orderBy("elapsed")
    )
    spans = build_score_timeline(raw_plays).withColumn(
        "span", next_elapsed - col("elapsed")
    )

    def sum_seconds_where(condition: str) -> Column:
        return to_seconds(total(when(expr(condition), col("span"))))

    length_seconds = to_seconds(F.max("elapsed"))
    return spans.groupBy("game_id").agg(
        length_seconds.alias("length_seconds"),
        sum_seconds_where("home > away").alias("home_lead_seconds"),
        sum_seconds_where("home < away").alias("away_lead_seconds"),
        sum_seconds_where("home = away").alias("tie_seconds"),
        *(max_by(side, "elapsed").alias(f"{side}_points") for side in SIDES),
        (length_seconds > REGULATION_SECONDS).alias("overtime"),
    )


def game_lead_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally append lead times for games not yet in the CSV table, and return the full table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    new_lead_times = compute_lead_times(
        warehouse.not_stored(LEAD_TIMES, GAME_PLAYS.read(spark, data_dir), "game_id")
    )
    warehouse.append(LEAD_TIMES, new_lead_times)
    return warehouse.read(LEAD_TIMES, new_lead_times.schema)


def find_finals_series(game_metadata: DataFrame) -> DataFrame:
    """Return all games between the two teams in each season's last game, whose winner is the champion.

    Older game IDs do not encode the playoff round, so the series is inferred from the schedule.
    """
    loser = when(col("winner") == col("home_team"), col("away_team")).otherwise(
        col("home_team")
    )
    games = game_metadata.dropna(subset=["game_date", "winner"]).withColumn(
        "loser", loser
    )
    finalists = struct(col("winner").alias("champion"), col("loser").alias("opponent"))
    seasons = games.groupBy(*SEASON_KEY).agg(
        max_by(finalists, struct("game_date", "game_id")).alias("finalists")
    )
    return (
        games.join(seasons.select(*SEASON_KEY, "finalists.*"), SEASON_KEY)
        .filter("champion IN (winner, loser) AND opponent IN (winner, loser)")
        .withColumns(
            {
                "champion_home": expr("champion = home_team"),
                "champion_won": expr("champion = winner"),
            }
        )
        .select(
            "game_id",
            *SEASON_KEY,
            "champion",
            "opponent",
            "champion_home",
            "champion_won",
        )
    )


def build_finals_games(raw_plays: DataFrame) -> DataFrame:
    """Return each finals game from the champion's perspective. Lead times are computed only for these games."""
    series = broadcast_if_small(find_finals_series(extract_game_metadata(raw_plays)))
    games = compute_lead_times(raw_plays.join(series, "game_id", "left_semi")).join(
        series, "game_id"
    )

    def select_by_champion_side(col_if_home: str, col_if_away: str) -> Column:
        return when(col("champion_home"), col(col_if_home)).otherwise(col(col_if_away))

    return games.select(
        "game_id",
        *SEASON_KEY,
        row_number()
        .over(Window.partitionBy(*SEASON_KEY).orderBy("game_id"))
        .alias("game_no"),
        "champion",
        "opponent",
        "champion_home",
        "champion_won",
        select_by_champion_side("home_points", "away_points").alias("champion_points"),
        select_by_champion_side("away_points", "home_points").alias("opponent_points"),
        "overtime",
        "length_seconds",
        select_by_champion_side("home_lead_seconds", "away_lead_seconds").alias(
            "led_seconds"
        ),
        select_by_champion_side("away_lead_seconds", "home_lead_seconds").alias(
            "trailed_seconds"
        ),
        col("tie_seconds").alias("tied_seconds"),
    )


def finals_game_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's champion and list the finals games from the champion's perspective."""
    return build_finals_games(GAME_PLAYS.read(spark, data_dir))


def compute_series_lead_shares(games: DataFrame) -> DataFrame:
    """Compute the percentage of playing time that the champion led, was tied and trailed in each finals series."""
    champion_won = col("champion_won")
    finals_year = (to_integer(left("season", lit(4)), "int") + 1).alias("finals_year")
    return games.groupBy(
        *SEASON_KEY,
        finals_year,
        concat_ws(" d. ", "champion", "opponent").alias("matchup"),
    ).agg(
        concat_ws("-", count_if(champion_won), count_if(~champion_won)).alias(
            "series_score"
        ),
        count("*").alias("num_games"),
        *(
            try_divide(100 * F.sum(f"{state}_seconds"), F.sum("length_seconds")).alias(
                f"{state}_pct"
            )
            for state in ("led", "tied", "trailed")
        ),
    )


def finals_series_lead_share(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each champion's share of time in the lead, and publish a summary of the median, highest and lowest."""
    shares = materialize(compute_series_lead_shares(finals_game_table(spark, data_dir)))
    series_struct = struct("led_pct", *SEASON_KEY, "matchup")
    median = (
        describe_numbers(shares, ["led_pct"], {"median": 0.5}).select("median").scalar()
    )
    extremes = shares.dropna(subset="led_pct").agg(
        F.max(series_struct).alias("highest"), F.min(series_struct).alias("lowest")
    )
    summary = extremes.select(median.alias("median_led_pct"), "*")
    (warehouse or Warehouse.scratch(spark)).replace(SERIES_SUMMARY, summary)
    return shares


def game_margin_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's margin after each full minute of every game, including plays exactly on the minute."""
    raw_plays = GAME_PLAYS.read(spark, data_dir)
    ticks_per_minute = 60 * TICKS_PER_SECOND
    margins = build_score_timeline(raw_plays).selectExpr(
        "game_id", "elapsed", "bigint(home) - away AS home_margin"
    )
    minutes = expand_range(
        compute_game_lengths(raw_plays),
        lit(1),
        floor(col("length") / ticks_per_minute),
        "minute",
    )
    matched = asof_join(
        minutes.withColumn("elapsed", col("minute") * ticks_per_minute),
        margins,
        ["game_id"],
        "elapsed",
    )
    return matched.select("game_id", "minute", "home_margin").fillna(0)
