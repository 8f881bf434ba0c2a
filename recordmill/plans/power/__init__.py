"""Hourly electricity load."""

from recordmill.plans.power.load import (
    power_load_daily_means,
    power_load_file_checks,
    power_load_gaps,
    power_load_publish,
    power_load_statistics,
    power_load_year_overlay,
)

__all__ = [
    "power_load_daily_means",
    "power_load_file_checks",
    "power_load_gaps",
    "power_load_publish",
    "power_load_statistics",
    "power_load_year_overlay",
]
