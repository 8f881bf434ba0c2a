import pytest

from recordmill import streaming
from recordmill.plans import basketball
from recordmill.sources.raw_tables import GAME_PLAYS
from tests.support import rows_of


def make_game(game_id, day, matchup, outcome, *plays):
    """Build first-period play rows from (elapsed seconds or None, home score, away score) tuples."""
    game_fields = {
        "game_id": game_id,
        "game_date": f"2026-06-0{day}",
        "matchup": matchup,
        "wl": outcome,
    }
    game_fields |= {"league_id": "L", "season": "2025-26", "period_no": 1}
    rows = (
        (i, elapsed and f"PT0M{720 - elapsed}S", str(home), str(away))
        for i, (elapsed, home, away) in enumerate(plays)
    )
    return rows_of("action_number clock score_home score_away", *rows, **game_fields)


def test_margin_handles_score_corrections_and_null_clock(given, result):
    plays = [(60, 3, 0), (61, 2, 0), (None, 2, 3), (150, "", ""), (240, 2, 3)]
    given(GAME_PLAYS, make_game("G", 1, "AA vs. BB", "L", *plays))
    assert result(basketball.game_margin_by_minute, "minute home_margin") == [
        (1, 3),
        (2, 2),
        (3, -1),
        (4, -1),
    ]
    assert result(basketball.game_lead_time, "home_points away_points") == [(2, 3)]


def test_finals_and_playoff_runs(given, result):
    given(
        GAME_PLAYS,
        make_game("1", 1, "AA vs. CC", "W", (10, 2, 0)) * 2
        + make_game("2", 2, "AA vs. CC", "W", (10, 0, 0)),
    )
    given(
        GAME_PLAYS,
        make_game("3", 3, "AA vs. BB", "L", (10, 2, 0), (40, 2, 3), (100, 2, 3)),
    )
    given(
        GAME_PLAYS,
        make_game("4", 3, "AA @ BB", "W", (10, 1, 1), (30, 1, 4), (90, 1, 3)),
    )
    given(
        GAME_PLAYS,
        make_game("5", 4, "AA @ DD", None, (10, 0, 1))
        + make_game("6", 5, "AA at EE", "L", (10, 9, 0)),
    )
    finals_columns = "game_no game_id champion champion_home champion_won led_seconds trailed_seconds tied_seconds"
    assert result(basketball.finals_game_table, finals_columns) == [
        (1, "3", "AA", True, False, 30, 60, 0),
        (2, "4", "AA", False, True, 60, 0, 20),
    ]
    assert result(
        basketball.team_playoff_runs,
        "team game_no result team_points opponent_points wins losses",
    ) == [
        ("AA", 1, "W", 2, 0, 1, 0),
        ("AA", 3, "L", 2, 3, 1, 1),
        ("AA", 4, "W", 4, 1, 2, 1),
        ("AA", 5, None, 1, 0, 2, 1),
        ("BB", 1, "W", 3, 2, 1, 0),
        ("BB", 2, "L", 1, 4, 1, 1),
        ("CC", 1, "L", 0, 2, 0, 1),
        ("DD", 1, None, 0, 1, 0, 0),
    ]


def test_sliding_windows_with_two_scoring_plays(given, result):
    given(
        GAME_PLAYS,
        make_game("G", 1, "AA vs. BB", "L", (25, 2, 0), (170, 2, 3), (180, 2, 3)),
    )
    grid_checks = result(
        basketball.rolling_window_grid_check,
        "step_seconds num_positions home_positions exact_pct",
    )
    exact_pct = pytest.approx(100 * 25 / 60)
    assert grid_checks == [
        (1, 61, 25, exact_pct),
        (5, 13, 5, exact_pct),
        (10, 7, 3, exact_pct),
        (30, 3, 1, exact_pct),
    ]
    profile = result(basketball.centered_window_profile)
    assert [row[2:] for row in profile[:8]] == [
        *[(1, 2)] * 3,
        *[(1, 0)] * 2,
        *[(1, -3)] * 2,
        (0, 0),
    ]
    streamed_scores = result(streaming.stream_sliding_scores, "window_start net_points")
    assert streamed_scores == [
        (0, 2),
        (10, 2),
        (20, 2),
        *((start, -3) for start in range(60, 171, 10)),
    ]
