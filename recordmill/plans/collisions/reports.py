"""Helpers for parsing and geocoding raw crash reports: casualty counts, vehicle slots and coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from recordmill.functions.parsing import to_integer, to_number
from recordmill.operators.frames import with_columns_once
from recordmill.operators.spatial import locate_points
from recordmill.plans.maps.shapes import build_map_layer

DATE_LAYOUT, TIME_LAYOUT = "MM/dd/yyyy", "H:mm"
VEHICLE_SLOTS = range(1, 6)

# Maps each casualty group's published name to its name in the raw column headers.
_CASUALTY_GROUPS = {
    "persons": "persons",
    "pedestrians": "pedestrians",
    "cyclists": "cyclist",
    "motorists": "motorist",
}
COUNT_COLUMNS = {
    f"{group}_{outcome}": f"number_of_{raw_group}_{outcome}"
    for group, raw_group in _CASUALTY_GROUPS.items()
    for outcome in ("injured", "killed")
}


def slot_columns(slot: int) -> dict[str, Column]:
    """Return the contributing factor and vehicle type columns for a vehicle slot."""
    return {
        "cause": col(f"contributing_factor_vehicle_{slot}"),
        "vehicle_type": col(f"vehicle_type_code_{slot}"),
    }


def with_counts(reports: DataFrame) -> DataFrame:
    """Add the eight casualty counts (0 if unparseable), `num_vehicles` (populated slots) and `last_slot` (the highest)."""
    populated_flags = {
        slot: coalesce(*slot_columns(slot).values()).isNotNull().cast("int")
        for slot in VEHICLE_SLOTS
    }
    last_slot = greatest(*(flag * slot for slot, flag in populated_flags.items()))
    counts = {
        name: coalesce(to_integer(raw_name, "int"), lit(0))
        for name, raw_name in COUNT_COLUMNS.items()
    }
    return with_columns_once(reports, **counts).withColumns(
        {"num_vehicles": sum(populated_flags.values()), "last_slot": last_slot}
    )


def has_sum_mismatch(outcome: str) -> Column:
    """Check whether the pedestrian, cyclist and motorist counts fail to sum to the total injured or killed."""
    total_persons, *group_counts = (
        col(f"{group}_{outcome}").cast("bigint") for group in _CASUALTY_GROUPS
    )
    return sum(group_counts) != total_persons


def with_coordinates(reports: DataFrame) -> DataFrame:
    """Parse longitude and latitude into the numeric columns `x` and `y`."""
    return with_columns_once(reports, x=to_number("longitude"), y=to_number("latitude"))


def geocode_points(
    points: DataFrame,
    shapes: DataFrame,
    layers: tuple[str, ...] = ("neighborhood", "zip"),
) -> DataFrame:
    """Add an `in_<layer>` array per layer with the shapes that strictly contain the point, sorted by shape_id."""
    areas = build_map_layer(
        shapes,
        list(layers),
        ["shape_id", "layer", "geo_code", "shape_name", "boro_name"],
    )
    geocoded = locate_points(points, "x", "y", areas, "_shapes", borders=False)

    def filter_by_layer(layer: str) -> Column:
        return F.filter("_shapes", lambda shape: shape["layer"] == layer)

    return with_columns_once(
        geocoded, **{f"in_{layer}": filter_by_layer(layer) for layer in layers}
    ).drop("_shapes")
