"""Daily weather features weighted by ridership at each hour of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, when

from recordmill.operators.ranking import first_per_key
from recordmill.plans.bikes.trips import unify_trips
from recordmill.plans.weather.hourly import with_local_columns, observations
from recordmill.sources.raw_tables import BIKE_TRIPS, WEATHER_REPORTS


def _ride_weighted_mean(column_name: str) -> Column:
    value, weight = col(column_name), col("trips")
    return F.sum(value * weight) / F.sum(when(value.isNotNull(), weight))


def riding_weather_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    afternoon_from: int = 12,
    afternoon_to: int = 17,
) -> DataFrame:
    """Compute daily ridership model features per station: trip-weighted temperature, rain timing and wet-bulb temperature.

    Each local hour uses its latest report, weighted by the total number of trips that started at that
    hour of the day across the dataset. Hours without a report are not imputed.
    """
    trip_starts = unify_trips(BIKE_TRIPS.read(spark, data_dir), ["start_time"])
    weights = trip_starts.groupBy(F.hour("start_time").alias("hour_local")).agg(
        count("*").alias("trips")
    )
    reports = with_local_columns(
        observations(WEATHER_REPORTS.read(spark, data_dir), ["temp_c", "wetbulb_c"])
    )
    newest_first = [desc("obs_time_lst"), desc("report_type")]
    hourly_reports = first_per_key(
        reports, ["station", "date_local", "hour_local"], newest_first
    )
    hour = col("hour_local")
    # `weights` is small enough to broadcast: one row per hour of the day.
    grouped_reports = hourly_reports.join(
        broadcast(weights), "hour_local", "left"
    ).groupBy("station", "date_local")
    return grouped_reports.agg(
        count("*").alias("num_hours"),
        _ride_weighted_mean("temp_c").alias("riding_temp_c"),
        _ride_weighted_mean("is_raining").alias("rain_exposure"),
        F.min(when(col("is_raining") == 1, hour)).alias("first_rain_hour"),
        avg(when(hour.between(afternoon_from, afternoon_to), col("wetbulb_c"))).alias(
            "afternoon_wetbulb_c"
        ),
    )
