"""Hourly and daily station weather."""

from recordmill.plans.weather.daily import daily_weather_load, daily_weather_publish
from recordmill.plans.weather.hourly import (
    hourly_weather_extract,
    hourly_weather_local_view,
)

__all__ = [
    "daily_weather_load",
    "daily_weather_publish",
    "hourly_weather_extract",
    "hourly_weather_local_view",
]
