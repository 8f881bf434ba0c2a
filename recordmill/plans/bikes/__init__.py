"""Bike-share jobs: unify trips from two source schemas and analyze ridership by weather."""

from recordmill.plans.bikes.exposure import riding_weather_exposure
from recordmill.plans.bikes.rentals import (
    bike_demand_by_conditions,
    bike_rentals_publish,
)
from recordmill.plans.bikes.ridership import (
    bike_trips_with_weather,
    hourly_ridership_weather,
    ridership_weather_model,
)
from recordmill.plans.bikes.trips import bike_model_usage, bike_trips_unify

__all__ = [
    "bike_demand_by_conditions",
    "bike_model_usage",
    "bike_rentals_publish",
    "bike_trips_unify",
    "bike_trips_with_weather",
    "hourly_ridership_weather",
    "ridership_weather_model",
    "riding_weather_exposure",
]
