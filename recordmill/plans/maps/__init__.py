"""Geospatial jobs for area polygons and building footprints."""

from recordmill.plans.maps.buildings import buildings_by_neighborhood, buildings_publish
from recordmill.plans.maps.land import land_outlines_exact, land_without_water
from recordmill.plans.maps.shapes import (
    borough_dissolve,
    borough_outlines,
    shapes_publish,
    water_connected_bodies,
)

__all__ = [
    "borough_dissolve",
    "borough_outlines",
    "buildings_by_neighborhood",
    "buildings_publish",
    "land_outlines_exact",
    "land_without_water",
    "shapes_publish",
    "water_connected_bodies",
]
