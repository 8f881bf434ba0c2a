"""Convert Lambert conformal conic coordinates to longitude and latitude.

The formulas are from Snyder, "Map Projections: A Working Manual" (1987), chapters 3 and 15.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, atan2, degrees, hypot, sin


@dataclass(frozen=True)
class LambertConformalConic:
    """A northern-hemisphere projection with two standard parallels. Angles are in degrees, lengths in metres."""

    semi_major_axis: float
    inverse_flattening: float
    standard_parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float
    metres_per_unit: float

    def to_degrees(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Convert projected coordinates to longitude and latitude, without a datum shift."""
        south, north = self.standard_parallels
        cone_constant = math.log(
            self._parallel_radius(south) / self._parallel_radius(north)
        ) / (self._isometric_latitude(north) - self._isometric_latitude(south))
        equator_radius = (
            self.semi_major_axis
            * self._parallel_radius(south)
            * math.exp(cone_constant * self._isometric_latitude(south))
            / cone_constant
        )
        origin_radius = equator_radius * math.exp(
            -cone_constant * self._isometric_latitude(self.origin_latitude)
        )

        apex_dx = x * self.metres_per_unit - self.false_easting
        apex_dy = origin_radius + self.false_northing - y * self.metres_per_unit
        longitude = (
            degrees(atan2(apex_dx, apex_dy) / cone_constant) + self.origin_longitude
        )
        conformal_lat = math.pi / 2 - 2 * atan(
            F.pow(hypot(apex_dx, apex_dy) / equator_radius, 1 / cone_constant)
        )
        corrections = (
            coeff * sin(2 * order * conformal_lat)
            for order, coeff in enumerate(self._series(), start=1)
        )
        return longitude, degrees(sum(corrections, conformal_lat))

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _parallel_radius(self, latitude: float) -> float:
        angle = math.radians(latitude)
        return math.cos(angle) / math.sqrt(
            1 - (self._eccentricity * math.sin(angle)) ** 2
        )

    def _isometric_latitude(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        return math.atanh(sin_lat) - self._eccentricity * math.atanh(
            self._eccentricity * sin_lat
        )

    def _series(self) -> tuple[float, ...]:
        """Return the sine series coefficients for converting conformal to geodetic latitude without iteration."""
        e2, e4, e6, e8 = (self._eccentricity**power for power in (2, 4, 6, 8))
        return (
            e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
            7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
            7 * e6 / 120 + 81 * e8 / 1120,
            4279 * e8 / 161280,
        )


# EPSG:2263, the Long Island state plane on GRS80, in US survey feet.
LONG_ISLAND_STATE_PLANE = LambertConformalConic(
    semi_major_axis=6378137.0,
    inverse_flattening=298.257222101,
    standard_parallels=(40 + 40 / 60, 41 + 2 / 60),
    origin_latitude=40 + 10 / 60,
    origin_longitude=-74.0,
    false_easting=300000.0,
    false_northing=0.0,
    metres_per_unit=1200 / 3937,
)
