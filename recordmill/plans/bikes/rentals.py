"""Hourly and daily rental counts with calendar and weather features for demand modeling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, hour, month, weekday, when

from recordmill.functions.clock import to_epoch_hour, hour_start
from recordmill.plans.bikes.ridership import CITY_STATION, hourly_weather
from recordmill.plans.bikes.trips import unify_trips
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.raw_tables import BIKE_TRIPS, WEATHER_REPORTS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

# Maps each count column to its rider type label in the (legacy, current) source schemas.
RIDER_TYPES = {
    "casual_trips": ("Customer", "casual"),
    "member_trips": ("Subscriber", "member"),
}

# Public holidays for winter 2020-2021.
HOLIDAYS = (
    dt.date(2020, 11, 11),
    dt.date(2020, 11, 26),
    dt.date(2020, 12, 25),
    dt.date(2021, 1, 1),
    dt.date(2021, 1, 18),
    dt.date(2021, 2, 15),
)

_COUNT_COMMENTS = {
    "casual_trips": "Trips by riders without a membership.",
    "member_trips": "Trips by members.",
    "num_trips": "All trips, including those whose kind of rider is unknown.",
}
_READING_COMMENTS = {
    "temp_c": "Degrees Celsius.",
    "rh_pct": "Relative humidity in percent.",
    "wind_speed_ms": "Metres a second.",
}
_WEATHER_COMMENTS = _READING_COMMENTS | {
    "weather_class": "1 clear, 2 mist or fog, 3 rain or snow, 4 severe; a day has its worst."
}
_CALENDAR_COMMENTS = {
    "rental_date": "The day, on the local clock.",
    "weekday": "0 for Monday to 6 for Sunday.",
    "season": "1 for March to May, and so on to 4 for December to February.",
    "holiday": "Whether the day is a public holiday.",
    "working_day": "Monday to Friday, unless a holiday.",
}

HOURLY_RENTALS = Table(
    "bike_rentals_hourly",
    "Rentals and weather for every hour, with or without trips.",
    _CALENDAR_COMMENTS | _COUNT_COMMENTS | _WEATHER_COMMENTS,
)
DAILY_RENTALS = Table(
    "bike_rentals_daily",
    "Rentals per day, and the mean weather of all its hours.",
    HOURLY_RENTALS.columns,
)


def weather_class() -> Column:
    """Classify a report's `present_weather` codes by severity, from 1 (clear) to 4 (severe)."""
    codes = col("present_weather")
    is_severe = codes.rlike(r"\+RA|PL") | (codes.contains("SN") & codes.contains("FG"))
    return (
        when(is_severe, 4)
        .when(codes.rlike("RA|DZ|SN|SG|GS|TS"), 3)
        .when(codes.rlike("BR|FG"), 2)
        .otherwise(1)
    )


def build_hourly_rentals(
    spark: SparkSession, data_dir: str, station: str, holidays: Sequence[dt.date]
) -> DataFrame:
    """Build one row per local hour from the first trip to the last, with calendar features, trip counts and weather."""
    rider_type_flags = (
        (
            (col("usertype") == legacy_label) | (col("member_casual") == current_label)
        ).alias(name)
        for name, (legacy_label, current_label) in RIDER_TYPES.items()
    )
    trips = unify_trips(
        BIKE_TRIPS.read(spark, data_dir), ["start_time"], *rider_type_flags
    )
    hourly_counts, hour_bounds = materialize_with_metrics(
        trips.groupBy(to_epoch_hour("start_time").alias("hour")).agg(
            *(count_if(name).alias(name) for name in RIDER_TYPES),
            count("*").alias("num_trips"),
        ),
        first=F.min("hour"),
        beyond_last=F.max("hour") + 1,
    )
    weather = hourly_weather(
        WEATHER_REPORTS.read(spark, data_dir), station, list(_READING_COMMENTS)
    )
    date = col("local_hour").cast("date")
    calendar_cols = {
        "rental_date": date,
        "weekday": weekday(date),
        "season": ((month(date) + 9) % 12 / 3).cast("int") + 1,
        "holiday": date.isin(*holidays),
        "working_day": (weekday(date) < 5) & ~date.isin(*holidays),
    }
    return (
        spark.range(hour_bounds["first"] or 0, hour_bounds["beyond_last"] or 0)
        .select(col("id").alias("hour"), hour_start("id").alias("local_hour"))
        .join(hourly_counts, "hour", "left")
        .fillna(0, list(_COUNT_COMMENTS))
        .join(
            weather.withColumn("weather_class", weather_class()), "local_hour", "left"
        )
        .withColumns(calendar_cols)
        .select("local_hour", *HOURLY_RENTALS.columns)
    )


def bike_rentals_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    station: str = CITY_STATION,
    holidays: Sequence[dt.date] = HOLIDAYS,
) -> DataFrame:
    """Publish hourly and daily rentals by rider type, with calendar and weather features, and return the hourly table."""
    hourly_rentals = materialize(
        build_hourly_rentals(spark, data_dir, station, holidays)
    )
    daily_rentals = hourly_rentals.groupBy(*_CALENDAR_COMMENTS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COMMENTS),
        *(avg(name).alias(name) for name in _READING_COMMENTS),
        F.max("weather_class").alias("weather_class"),
    )
    published = (warehouse or Warehouse.scratch(spark)).replace_together(
        {HOURLY_RENTALS: hourly_rentals, DAILY_RENTALS: daily_rentals}
    )
    return published[HOURLY_RENTALS]


def bike_demand_by_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    station: str = CITY_STATION,
    holidays: Sequence[dt.date] = HOLIDAYS,
) -> DataFrame:
    """Aggregate casual and registered demand by season, day type, weather class and hour, including zero-trip hours."""
    group_keys = [
        "season",
        "holiday",
        "working_day",
        "weather_class",
        hour("local_hour").alias("hour_of_day"),
    ]
    hourly_rentals = build_hourly_rentals(spark, data_dir, station, holidays)
    return hourly_rentals.groupBy(*group_keys).agg(
        count("*").alias("num_hours"),
        F.sum("num_trips").alias("num_trips"),
        F.sum("member_trips").alias("num_registered"),
        F.sum("casual_trips").alias("num_casual"),
        avg("num_trips").alias("avg_trips"),
    )
