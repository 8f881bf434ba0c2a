"""Net points over sliding windows of game time.

A window (a, a + L] contains an event at t if and only if a is in [t - L, t). Net points are therefore
a step function of a: the event's points are added at t - L and subtracted at t. A cumulative sum of
these deltas gives the exact function, so shares of all window positions can be computed without sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from recordmill.functions.expressions import explode_alternatives, total
from recordmill.operators.calendar import expand_range
from recordmill.operators.frames import spread, union_by_name
from recordmill.plans.basketball.plays import (
    REGULATION_SECONDS,
    ROUND_NAMES,
    TICKS_PER_SECOND,
    compute_game_lengths,
    extract_game_metadata,
    read_plays,
    round_name,
    extract_scoring_plays,
    to_seconds,
)
from recordmill.sources.raw_tables import GAME_PLAYS

WINDOW_MINUTES = (1, 2, 3, 4, 6, 8, 12)
ALL_ROUNDS = "All rounds"


def net_points(raw_plays: DataFrame) -> DataFrame:
    """Return (game_id, elapsed, net, length), where `net` is home minus away points at each scoring timestamp."""
    net = F.sum(col("home_points") - col("away_points")).alias("net")
    return (
        extract_scoring_plays(read_plays(raw_plays))
        .groupBy("game_id", "elapsed")
        .agg(net)
        .join(compute_game_lengths(raw_plays), "game_id")
    )


def compute_window_ranges(
    net_events: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Compute the ranges [start, end) of window start times with constant `net`, per game and window length.

    Valid start times run from 0 to `axis`, but the ranges are not clipped to those bounds. Outside the ranges, `net` is 0.
    """
    window_ticks = col("window_min").cast("bigint") * (60 * TICKS_PER_SECOND)
    event_time, net = col("elapsed"), col("net")
    entry_exit_deltas = explode_alternatives(
        [
            {"start": event_time - window_ticks, "step": net},
            {"start": event_time, "step": -net},
        ]
    )
    # Repartition by game before exploding so that later steps need no shuffle.
    deltas = (
        spread(net_events, "game_id")
        .withColumn("window_min", explode(lit(sorted(set(window_minutes)))))
        .withColumn("axis", col("length") - window_ticks)
        .filter("axis >= 0")
        .select("game_id", "window_min", "axis", entry_exit_deltas)
    )
    ordered_window = Window.partitionBy("game_id", "window_min").orderBy("start")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    ranges = deltas.withColumns(
        {
            "net": F.sum("step").over(cumulative_window),
            "end": lead("start").over(ordered_window),
        }
    )
    return ranges.dropna(subset="end")


def _sum_ticks_where(condition: Column) -> Column:
    clipped_ticks = least("end", "axis") - greatest("start", lit(0))
    return total(when(condition & (clipped_ticks > 0), clipped_ticks))


def _rounded_seconds(ticks: Column) -> Column:
    return F.round(to_seconds(ticks), 2)


def compute_game_shares(
    net_events: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Sum the seconds of window start times won by each side or tied, per game and window length shorter than the game."""
    home_ticks = _sum_ticks_where(col("net") > 0)
    away_ticks = _sum_ticks_where(col("net") < 0)
    axis = col("axis")
    durations = {
        "axis": axis,
        "home": home_ticks,
        "tie": axis - home_ticks - away_ticks,
        "away": away_ticks,
    }
    return (
        compute_window_ranges(net_events, window_minutes)
        .filter(axis > 0)
        .groupBy("game_id", "window_min", "axis")
        .agg(
            *(
                _rounded_seconds(ticks).alias(f"{name}_seconds")
                for name, ticks in durations.items()
            )
        )
        .withColumn("home_pct", try_divide(100 * col("home_seconds"), "axis_seconds"))
        .drop("axis")
    )


def rolling_window_game_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: Sequence[int] = WINDOW_MINUTES,
) -> DataFrame:
    """Compute the exact share of window positions won by each side, per game and window length."""
    return compute_game_shares(
        net_points(GAME_PLAYS.read(spark, data_dir)), window_minutes
    )


def rolling_window_round_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: Sequence[int] = WINDOW_MINUTES,
    team: str | None = None,
) -> DataFrame:
    """Aggregate window shares over each team's playoff run, by round and overall, for every window length.

    If `team` is given, return that team's win shares instead, pivoted to a row per window length and a column per round.
    """
    raw_plays = GAME_PLAYS.read(spark, data_dir)
    games = compute_game_shares(net_points(raw_plays), window_minutes).join(
        extract_game_metadata(raw_plays).dropna(subset="home_team"), "game_id"
    )
    team_perspectives = (
        {
            "team": col(f"{team_side}_team"),
            "win": col(f"{team_side}_seconds"),
            "loss": col(f"{opponent_side}_seconds"),
        }
        for team_side, opponent_side in (("home", "away"), ("away", "home"))
    )
    share_cols = (
        try_divide(100 * F.sum(outcome), F.sum("axis_seconds")).alias(f"{outcome}_pct")
        for outcome in ("win", "tie", "loss")
    )
    round_shares = (
        games.select(
            "*",
            explode_alternatives(team_perspectives),
            col("tie_seconds").alias("tie"),
        )
        .withColumn("round_name", explode(array("round_name", lit(ALL_ROUNDS))))
        .groupBy("league_id", "season", "team", "round_name", "window_min")
        .agg(count("*").alias("num_games"), *share_cols)
    )
    return (
        round_shares if team is None else pivot_team_shares_by_round(round_shares, team)
    )


def pivot_team_shares_by_round(
    round_shares: DataFrame, team: str, measure: str = "win_pct"
) -> DataFrame:
    """Pivot one team's `rolling_window_round_sweep` shares by round, with a row per league, season and window length."""
    group_keys = ["league_id", "season", "window_min"]
    grouped_shares = round_shares.filter(col("team") == team).groupBy(*group_keys)
    return (
        grouped_shares.pivot("round_name", [*ROUND_NAMES.values(), ALL_ROUNDS])
        .max(measure)
        .orderBy(*group_keys)
    )


def rolling_window_grid_check(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: int = 2,
    step_seconds: Sequence[int] = (30, 10, 5, 1),
) -> DataFrame:
    """Compare the exact share of windows won by home teams with estimates sampled at each grid step size."""
    home_wins_window = col("net") > 0
    axis = col("axis")

    def count_grid_points(step: int, start: Column, end: Column) -> Column:
        """Count the multiples of `step` seconds that fall within both [start, end) and [0, axis]."""
        step_ticks = step * TICKS_PER_SECOND
        end_index = ceil(least(end, axis + 1) / step_ticks)
        start_index = ceil(greatest(start, lit(0)) / step_ticks)
        return greatest(end_index - start_index, lit(0))

    agg_exprs = {}
    for step in step_seconds:
        agg_exprs[f"all_{step}"] = count_grid_points(step, lit(0), axis + 1)
        agg_exprs[f"home_{step}"] = F.sum(
            when(home_wins_window, count_grid_points(step, col("start"), col("end")))
        )
    agg_exprs |= {
        "axis_seconds": _rounded_seconds(axis),
        "home_seconds": _rounded_seconds(_sum_ticks_where(home_wins_window)),
    }
    ranges = compute_window_ranges(
        net_points(GAME_PLAYS.read(spark, data_dir)), [window_minutes]
    )
    game_totals = ranges.groupBy("game_id", "axis").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    overall_totals = game_totals.agg(*(total(name).alias(name) for name in agg_exprs))
    grid_rows = (
        {
            "step_seconds": step,
            "num_positions": col(f"all_{step}"),
            "home_positions": col(f"home_{step}"),
        }
        for step in step_seconds
    )
    return overall_totals.select(
        explode_alternatives(grid_rows), "home_seconds", "axis_seconds"
    ).selectExpr(
        "step_seconds",
        "num_positions",
        "home_positions",
        "try_divide(100 * home_positions, num_positions) AS grid_pct",
        "try_divide(100 * home_seconds, axis_seconds) AS exact_pct",
    )


def centered_window_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    half_window_seconds: int = 60,
    step_seconds: int = 10,
) -> DataFrame:
    """Compute the home teams' mean net points in a window centered on each position in regulation time.

    A game contributes only where it covers the full window. Scope 'all' includes every game; 'finals' only the finals.
    """
    step_ticks = step_seconds * TICKS_PER_SECOND
    window_ticks = 2 * half_window_seconds * TICKS_PER_SECOND
    last_position = (REGULATION_SECONDS - 2 * half_window_seconds) // step_seconds
    scopes = when(round_name() == "Finals", lit(["all", "finals"])).otherwise(
        lit(["all"])
    )
    last_covered_position = least(
        floor((col("length") - window_ticks) / step_ticks), lit(last_position)
    )
    is_first_event = (
        row_number().over(Window.partitionBy("game_id").orderBy("elapsed")) == 1
    )

    # Each event and each game contributes to a range of positions. Pre-aggregate identical ranges before expanding them.
    event_range = {
        "first": greatest(ceil((col("elapsed") - window_ticks) / step_ticks), lit(0)),
        "last": least(ceil(col("elapsed") / step_ticks) - 1, last_covered_position),
        "net": col("net"),
        "games": 0,
    }
    game_range = {
        "first": 0,
        "last": last_covered_position,
        "net": 0,
        "games": col("is_first").cast("int"),
    }
    ranges = (
        net_points(GAME_PLAYS.read(spark, data_dir))
        .withColumn("is_first", is_first_event)
        .withColumn("scope", explode(scopes))
        .select("scope", explode_alternatives([event_range, game_range]))
        .groupBy("scope", "first", "last")
        .agg(F.sum("net").alias("net"), F.sum("games").alias("games"))
    )
    full_ranges = spark.sql(
        f"SELECT explode(array('all', 'finals')) AS scope, 0L AS first, {last_position}L AS last"
    )
    center = (
        (col("position") * step_seconds + half_window_seconds)
        .cast("int")
        .alias("center_seconds")
    )
    return (
        expand_range(
            union_by_name([ranges, full_ranges]), col("first"), col("last"), "position"
        )
        .groupBy("scope", center)
        .agg(
            F.sum("games").alias("num_games"),
            try_divide(F.sum("net"), F.sum("games")).alias("avg_net"),
        )
        .fillna(0)
    )
