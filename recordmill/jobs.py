"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from recordmill import streaming
from recordmill.plans import (
    audits,
    basketball,
    bikes,
    bonds,
    collisions,
    complaints,
    crowdwork,
    feeds,
    flights,
    inspections,
    maps,
    power,
    weather,
)

PACKAGES = (
    audits,
    basketball,
    bikes,
    bonds,
    collisions,
    complaints,
    crowdwork,
    feeds,
    flights,
    inspections,
    maps,
    power,
    weather,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
