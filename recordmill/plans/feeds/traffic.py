"""Traffic counts per street segment at 15-minute intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    try_make_timestamp_ntz,
    when,
    year,
)

from recordmill.functions.geometry import point_from_wkt
from recordmill.functions.parsing import to_integer
from recordmill.functions.projection import LONG_ISLAND_STATE_PLANE
from recordmill.operators.calendar import fill_periods
from recordmill.operators.frames import with_columns_once
from recordmill.sources.landed import LandedFiles, open_landed

FEED = "traffic"

_TIME_PARTS = ["Yr", "M", "D", "HH", "MM"]


def parse_traffic_counts(files: LandedFiles) -> DataFrame:
    """Parse the segment ID, timestamp and volume of each well-formed record. Unparseable values become null."""
    records = files.records(["SegmentID", *_TIME_PARTS, "Vol", "Direction", "WktGeom"])
    with_time_parts = records.withColumns(
        {name: to_integer(name, "int") for name in _TIME_PARTS}
    )
    count_time = when(
        col("Yr").between(1, 9999), try_make_timestamp_ntz(*_TIME_PARTS, lit(0))
    )
    return with_columns_once(
        with_time_parts,
        segment_id=to_integer("SegmentID"),
        count_time=count_time,
        volume=to_integer("Vol"),
    )


def traffic_counts_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a timestamp to each traffic count and reproject its State Plane coordinates to longitude and latitude."""
    x, y = point_from_wkt("WktGeom")
    longitude, latitude = LONG_ISLAND_STATE_PLANE.to_degrees(col("x"), col("y"))
    return with_columns_once(
        parse_traffic_counts(open_landed(spark, data_dir, FEED)), x=x, y=y
    ).select(
        "file_path",
        "line_no",
        "segment_id",
        "count_time",
        "volume",
        col("Direction").alias("direction"),
        longitude.alias("longitude"),
        latitude.alias("latitude"),
    )


def traffic_yearly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average volume per segment and year, weighting each distinct timestamp equally.

    Missing years are filled in so that all segments cover the same year range.
    """
    yearly_volumes = (
        parse_traffic_counts(open_landed(spark, data_dir, FEED))
        .dropna(subset=["segment_id", "count_time", "volume"])
        .groupBy("segment_id", "count_time")
        .agg(avg("volume").alias("volume"))
        .groupBy("segment_id", year(col("count_time").cast("date")).alias("count_year"))
        .agg(count("*").alias("num_times"), avg("volume").alias("avg_volume"))
    )
    return fill_periods(
        yearly_volumes, ["segment_id"], "count_year", lit(1), common_span=True
    ).fillna(0, ["num_times"])
