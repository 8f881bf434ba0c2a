"""Air travel jobs: ticket samples, fares and flight times."""

from recordmill.plans.flights.fares import (
    airport_directory,
    airport_quarter_trends,
    fare_carrier_statistics,
    fare_top_routes,
    route_concentration,
    route_ticket_prices,
)
from recordmill.plans.flights.loading import (
    city_pair_fares_publish,
    fare_file_checks,
    fare_markets_load,
)
from recordmill.plans.flights.schedule import flight_times_localize, flights_publish

__all__ = [
    "airport_directory",
    "airport_quarter_trends",
    "city_pair_fares_publish",
    "fare_carrier_statistics",
    "fare_file_checks",
    "fare_markets_load",
    "fare_top_routes",
    "flight_times_localize",
    "flights_publish",
    "route_concentration",
    "route_ticket_prices",
]
