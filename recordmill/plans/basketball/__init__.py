"""Basketball play-by-play: time in the lead and rolling scoring windows."""

from recordmill.plans.basketball.leads import (
    finals_game_table,
    finals_series_lead_share,
    game_lead_time,
    game_margin_by_minute,
)
from recordmill.plans.basketball.plays import game_scoring_events
from recordmill.plans.basketball.runs import team_playoff_runs
from recordmill.plans.basketball.windows import (
    centered_window_profile,
    rolling_window_game_shares,
    rolling_window_grid_check,
    rolling_window_round_sweep,
)

__all__ = [
    "centered_window_profile",
    "finals_game_table",
    "finals_series_lead_share",
    "game_lead_time",
    "game_margin_by_minute",
    "game_scoring_events",
    "rolling_window_game_shares",
    "rolling_window_grid_check",
    "rolling_window_round_sweep",
    "team_playoff_runs",
]
