"""Derive running scores and scoring events from raw play-by-play data, indexed by elapsed game time.

Times are integer microseconds (*ticks*), so sums and comparisons are exact. Steps that sort a game's
rows by time first aggregate to one row per timestamp, so the game clock bounds the partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    min_by,
    regexp_extract,
    rint,
    struct,
    substring,
    substring_index,
    try_subtract,
    when,
)

from recordmill.functions.cleaning import holds, recode, nullify_tokens
from recordmill.functions.expressions import ColumnOrName, as_column
from recordmill.functions.parsing import to_date, to_integer, full_match_pattern
from recordmill.operators.frames import with_columns_once
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.sources.raw_tables import GAME_PLAYS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

TICKS_PER_SECOND = 1_000_000
REGULAR_PERIODS = 4
PERIOD_SECONDS = 720
OVERTIME_SECONDS = 300
REGULATION_SECONDS = REGULAR_PERIODS * PERIOD_SECONDS
SIDES = ("home", "away")

# Maps characters 6 to 8 of a game ID to the playoff round.
ROUND_NAMES = {"001": "R1", "002": "ConfSemis", "003": "ConfFinals", "004": "Finals"}

EVENTS = Table(
    "game_scoring_events", "Every play that scored, on one game clock.", format="csv"
)

_CLOCK_PATTERN = full_match_pattern(r"PT[0-9]{1,9}M[0-9]{1,9}(?:\.[0-9]+)?S")
_MATCHUP_PATTERN = r"\A([A-Z]+) (vs\.|@) (?!\1\z)([A-Z]+)\z"
_GAME_METADATA_COLUMNS = ["league_id", "season", "game_date", "matchup", "wl"]
_ACTIONS_PER_BLOCK = 4096


def to_seconds(ticks: ColumnOrName) -> Column:
    return as_column(ticks) / TICKS_PER_SECOND


def elapsed_ticks() -> Column:
    """Compute elapsed game time in ticks from a play's period and remaining time, or null if either is invalid."""
    period = col("period_no").cast("bigint")
    regular_periods = least(period, lit(REGULAR_PERIODS))
    period_end = (
        regular_periods * PERIOD_SECONDS + (period - regular_periods) * OVERTIME_SECONDS
    )
    minutes, seconds = (
        substring_index(substring_index("clock", end, 1), start, -1)
        for start, end in ("TM", "MS")
    )
    whole_seconds = period_end - minutes.try_cast("bigint") * 60
    remaining_ticks = rint(seconds.try_cast("double") * TICKS_PER_SECOND).cast("bigint")
    return when(
        (period >= 1) & col("clock").rlike(_CLOCK_PATTERN),
        whole_seconds * TICKS_PER_SECOND - remaining_ticks,
    )


def read_plays(raw_plays: DataFrame) -> DataFrame:
    """Parse raw plays into (game_id, action_number, elapsed, home, away), with null for missing scores.

    Older seasons record 0-0 on non-scoring plays, so that is also treated as missing.
    """
    parsed_plays = with_columns_once(
        raw_plays, **{side: to_integer(f"score_{side}", "int") for side in SIDES}
    )
    is_not_placeholder = ~holds((col("home") == 0) & (col("away") == 0))
    score_cols = (when(is_not_placeholder, col(side)).alias(side) for side in SIDES)
    return parsed_plays.select(
        "game_id", "action_number", elapsed_ticks().alias("elapsed"), *score_cols
    )


def compute_running_scores(plays: DataFrame) -> DataFrame:
    """Deduplicate plays and forward-fill the scores after (`home`, `away`) and before (`home_before`, `away_before`) each."""
    with_previous_scores = with_preceding_aggregates(
        plays.distinct(),
        ["game_id"],
        ["action_number"],
        latest={f"{side}_before": col(side) for side in SIDES},
        block=floor(col("action_number") / _ACTIONS_PER_BLOCK),
    ).fillna(0, [f"{side}_before" for side in SIDES])
    return with_previous_scores.withColumns(
        {side: coalesce(side, f"{side}_before") for side in SIDES}
    )


def extract_scoring_plays(plays: DataFrame) -> DataFrame:
    """Return scoring plays that have a valid time, with each side's points. Score decreases are clamped to zero."""
    scores = compute_running_scores(plays.dropna(how="all", subset=list(SIDES)))
    score_deltas = (
        greatest(try_subtract(side, f"{side}_before"), lit(0)).alias(f"{side}_points")
        for side in SIDES
    )
    events = scores.select("game_id", "action_number", "elapsed", *score_deltas)
    return events.filter("elapsed IS NOT NULL AND (home_points > 0 OR away_points > 0)")


def compute_game_lengths(raw_plays: DataFrame) -> DataFrame:
    """Compute each game's `length` as the maximum elapsed time of its plays."""
    return raw_plays.groupBy("game_id").agg(F.max(elapsed_ticks()).alias("length"))


def round_name() -> Column:
    return recode(substring("game_id", 6, 3), ROUND_NAMES)


def extract_game_metadata(raw_plays: DataFrame) -> DataFrame:
    """Extract each game's metadata, teams and winner from its first play. Unparseable values become null."""
    variants = raw_plays.groupBy("game_id", *_GAME_METADATA_COLUMNS).agg(
        F.min("action_number").alias("first_action")
    )
    metadata = variants.groupBy("game_id").agg(
        min_by(struct(*_GAME_METADATA_COLUMNS), "first_action").alias("listing")
    )
    first_team, separator, second_team = (
        nullify_tokens(regexp_extract("listing.matchup", _MATCHUP_PATTERN, group), "")
        for group in (1, 2, 3)
    )
    return metadata.select(
        "game_id",
        "listing.league_id",
        "listing.season",
        to_date("listing.game_date").alias("game_date"),
        round_name().alias("round_name"),
        when(separator == "@", second_team).otherwise(first_team).alias("home_team"),
        when(separator == "@", first_team).otherwise(second_team).alias("away_team"),
        when(col("listing.wl") == "W", first_team)
        .when(col("listing.wl") == "L", second_team)
        .alias("winner"),
    )


def game_scoring_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Extract scoring events from play-by-play data and write them as CSV. Reuse existing output unless `refresh` is set."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_plays = GAME_PLAYS.read(spark, data_dir)
    games = extract_game_metadata(raw_plays).join(
        compute_game_lengths(raw_plays), "game_id"
    )
    scoring_plays = extract_scoring_plays(read_plays(raw_plays)).join(games, "game_id")
    events = scoring_plays.select(
        "game_id",
        "action_number",
        "round_name",
        "home_team",
        "away_team",
        to_seconds("elapsed").alias("elapsed_seconds"),
        "home_points",
        "away_points",
        to_seconds("length").alias("game_length"),
    )
    if warehouse.exists(EVENTS) and not refresh:
        return warehouse.read(EVENTS, events.schema)
    return warehouse.replace(EVENTS, events)
