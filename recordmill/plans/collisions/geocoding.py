"""Geocoding quality checks: match rates and mismatches between reported and geocoded crash locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    size,
    when,
)

from recordmill.functions.cleaning import normalize_text, holds
from recordmill.functions.expressions import total
from recordmill.operators.distributions import crosstab_with_margins
from recordmill.operators.ranking import top_rows
from recordmill.plans.collisions.reports import geocode_points, with_coordinates
from recordmill.scratch import materialize
from recordmill.sources.raw_tables import COLLISIONS, MAP_SHAPES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

# City bounding box, in degrees.
LATITUDE_RANGE = (40.4, 40.95)
LONGITUDE_RANGE = (-74.3, -73.65)

ZIP_MISMATCHES = Table(
    "crash_zip_mismatches",
    "The most frequent pairs of a reported and a different detected ZIP code.",
)


def _in_city_bounds() -> Column:
    return col("y").between(*LATITUDE_RANGE) & col("x").between(*LONGITUDE_RANGE)


def _geocode_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode_points(
        with_coordinates(COLLISIONS.read(spark, data_dir)),
        MAP_SHAPES.read(spark, data_dir),
        ("neighborhood",),
    )


def _normalized_borough_columns() -> list[Column]:
    detected_borough = get("in_neighborhood", 0)["boro_name"]
    return [
        normalize_text("borough").alias("reported_borough"),
        normalize_text(detected_borough).alias("detected_borough"),
    ]


def collision_geocode_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    zip_pairs: int = 20,
) -> DataFrame:
    """Count reports, borough and ZIP code mismatches, and filled-in ZIP codes per geocoding status."""
    geocoded = geocode_points(
        with_coordinates(COLLISIONS.read(spark, data_dir)),
        MAP_SHAPES.read(spark, data_dir),
    )
    status = (
        when(~holds((col("x") != 0) & (col("y") != 0)), "no_coordinates")
        .when(~_in_city_bounds(), "outside_box")
        .when(size("in_neighborhood") == 0, "unmatched")
        .otherwise("matched")
    )
    zip_columns = [
        col("zip_code").alias("reported_zip"),
        get("in_zip", 0)["geo_code"].alias("detected_zip"),
    ]
    geocode_counts = materialize(
        geocoded.groupBy(
            status.alias("status"), *_normalized_borough_columns(), *zip_columns
        ).count()
    )

    def count_where(condition: str) -> Column:
        return total(when(expr(condition), col("count")))

    mismatches = geocode_counts.filter("reported_zip != detected_zip")
    pair_counts = mismatches.groupBy("reported_zip", "detected_zip").agg(
        total("count").alias("num_rows")
    )
    top_pairs = top_rows(
        pair_counts, [desc("num_rows"), "reported_zip", "detected_zip"], zip_pairs
    )
    (warehouse or Warehouse.scratch(spark)).replace(ZIP_MISMATCHES, top_pairs)
    return geocode_counts.groupBy("status").agg(
        total("count").alias("num_rows"),
        count_where("reported_borough != detected_borough").alias("borough_mismatches"),
        count_where("reported_zip != detected_zip").alias("zip_mismatches"),
        count_where("reported_zip IS NULL AND detected_zip IS NOT NULL").alias(
            "zips_filled"
        ),
    )


def collision_borough_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate mismatched reported and detected boroughs, with totals labelled 'All'."""
    mismatches = (
        _geocode_neighborhoods(spark, data_dir)
        .select(*_normalized_borough_columns())
        .filter("reported_borough != detected_borough")
    )
    return crosstab_with_margins(mismatches, "reported_borough", "detected_borough")


def collision_unmatched_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes inside the city bounding box that match no neighborhood, per grid cell of about 100 metres."""
    unmatched = _geocode_neighborhoods(spark, data_dir).filter(
        _in_city_bounds() & (size("in_neighborhood") == 0)
    )
    # Round as decimals, since an exact midpoint may be stored slightly below the midpoint as a double.
    rounded_coords = (
        F.round(col(name).try_cast("decimal(38,34)"), 3).alias(name)
        for name in ("latitude", "longitude")
    )
    return (
        unmatched.groupBy(*rounded_coords)
        .count()
        .select(
            concat(lit("("), concat_ws(", ", "latitude", "longitude"), lit(")")).alias(
                "location_label"
            ),
            col("latitude").cast("double"),
            col("longitude").cast("double"),
            col("count").alias("num_rows"),
        )
    )
