"""Join bike ridership with weather. Trips are logged in local time, so weather timestamps are converted to match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    desc,
    hour,
    lit,
    log,
    log1p,
    weekday,
    when,
)

from recordmill.functions.clock import floor_hour, local_to_utc, seconds_between
from recordmill.operators.frames import with_columns_once
from recordmill.operators.ranking import first_per_key
from recordmill.operators.sequences import asof_join
from recordmill.plans.bikes.trips import unify_trips
from recordmill.plans.weather.hourly import CITY_ZONE, with_local_columns, observations
from recordmill.scratch import materialize_with_metrics
from recordmill.sources.raw_tables import BIKE_TRIPS, WEATHER_REPORTS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

CITY_STATION = "ZZW00000001"
WEATHER_MEASURES = ("temp_c", "precip_mm", "wind_speed_ms")

MODEL_ERRORS = Table(
    "ridership_model_errors",
    "Mean squared errors of the model and its baseline on held-out hours.",
    {
        "fitted": "False if the training hours have no trip at all, so that the prediction is the baseline."
    },
)


def count_hourly_trips(raw_trips: DataFrame) -> DataFrame:
    """Count the trips that started in each local hour."""
    trip_starts = unify_trips(raw_trips, ["start_time"]).dropna(subset="start_time")
    return trip_starts.groupBy(floor_hour("start_time").alias("local_hour")).agg(
        count("*").alias("num_trips")
    )


def get_station_weather(
    reports: DataFrame, station: str, measures: Sequence[str]
) -> DataFrame:
    return with_local_columns(
        observations(reports.filter(col("station") == station), measures)
    )


def hourly_weather(
    reports: DataFrame, station: str, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Return a station's latest observation per local hour. Deduplicating by hour prevents fan-out in joins with trips."""
    station_reports = get_station_weather(reports, station, measures).withColumn(
        "local_hour", floor_hour("obs_time_local")
    )
    return first_per_key(
        station_reports, ["local_hour"], [desc("obs_time_lst"), desc("report_type")]
    )


def hourly_ridership_weather(
    spark: SparkSession, data_dir: str, *, station: str = CITY_STATION
) -> DataFrame:
    """Left join hourly trip counts with the station's hourly weather. Hours without trips are omitted."""
    weather = hourly_weather(WEATHER_REPORTS.read(spark, data_dir), station)
    joined = count_hourly_trips(BIKE_TRIPS.read(spark, data_dir)).join(
        weather, "local_hour", "left"
    )
    return joined.select("local_hour", "num_trips", "obs_time_lst", *WEATHER_MEASURES)


def bike_trips_with_weather(
    spark: SparkSession, data_dir: str, *, station: str = CITY_STATION
) -> DataFrame:
    """As-of join each trip to the station's latest weather report at its start time, and add the report's age.

    Weather columns are null if the start time is missing, unparseable or earlier than the first report.
    """
    weather_cols = ["temp_c", "precip_mm", "is_raining"]
    trips = unify_trips(BIKE_TRIPS.read(spark, data_dir))
    trips_utc = with_columns_once(
        trips, instant=local_to_utc("start_time", lit(CITY_ZONE))
    )
    reports = get_station_weather(
        WEATHER_REPORTS.read(spark, data_dir), station, ["temp_c", "precip_mm"]
    )
    deduped_reports = first_per_key(
        reports, ["obs_time_utc"], [desc("report_type")]
    ).select("obs_time_utc", *weather_cols)
    joined = asof_join(
        trips_utc,
        deduped_reports.withColumn("instant", col("obs_time_utc")),
        [],
        "instant",
    )
    report_age = seconds_between("obs_time_utc", "instant").alias("report_age_seconds")
    return joined.select(*trips.columns, report_age, *weather_cols)


def _ridership_features() -> list[Column]:
    def impute_reading(
        column_name: str, default: float, lower_bound: float, upper_bound: float
    ) -> Column:
        """Replace null or out-of-range readings with a typical value so the model does not extrapolate from them."""
        return when(
            col(column_name).between(lower_bound, upper_bound), col(column_name)
        ).otherwise(default)

    scaled_temp = impute_reading("temp_c", 10, -30, 45) / 10
    return [
        log("usual_trips"),
        col("is_weekend").cast("double"),
        scaled_temp,
        scaled_temp * scaled_temp,
        log1p(impute_reading("precip_mm", 0, 0, 100)),
        impute_reading("wind_speed_ms", 3, 0, 40) / 10,
        col("is_raining").cast("double"),
        col("is_snowing").cast("double"),
    ]


def predict_ridership(
    hourly_ridership: DataFrame, held_out: Column
) -> tuple[DataFrame, bool]:
    """Predict trips for the `held_out` rows, training on the rest. `hourly_ridership` must have one row per local hour.

    A Poisson regression adjusts the smoothed mean trips per hour of day and day type for the weather. The
    baseline is the training mean per hour of day. Returns the predictions and whether a model was fitted.
    """
    train_label = when(~held_out, col("num_trips"))
    features = _ridership_features()
    hour_window = Window.partitionBy(hour("local_hour"))
    hour_day_type_window = Window.partitionBy(hour("local_hour"), "is_weekend")
    # Smooth with one pseudo-observation near the hourly mean to keep the estimate positive for sparse groups.
    smoothed_trip_sum = (
        coalesce(F.sum(train_label).over(hour_day_type_window), lit(0))
        + col("baseline_trips")
        + 0.1
    )
    dataset = (
        hourly_ridership.withColumn(
            "is_weekend", weekday(col("local_hour").cast("date")) >= 5
        )
        .withColumn(
            "baseline_trips", coalesce(avg(train_label).over(hour_window), lit(0.0))
        )
        .withColumn(
            "usual_trips",
            smoothed_trip_sum / (count(train_label).over(hour_day_type_window) + 1),
        )
        .select(
            "local_hour",
            "num_trips",
            "baseline_trips",
            array_to_vector(array(*features)).alias("features"),
        )
    )
    dataset, train_metrics = materialize_with_metrics(dataset, trips=F.sum(train_label))
    prediction = col("baseline_trips")
    fitted = bool(train_metrics["trips"])
    if fitted:
        regression = GeneralizedLinearRegression(
            family="poisson", labelCol="num_trips", regParam=1e-3, tol=1e-3
        )
        dataset = regression.fit(dataset.filter(~held_out)).transform(dataset)
        prediction = col("prediction")
    return (
        dataset.filter(held_out)
        .withColumn("predicted_trips", prediction)
        .drop("features", "prediction"),
        fitted,
    )


def ridership_weather_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    station: str = CITY_STATION,
) -> DataFrame:
    """Train an hourly ridership model on weather and calendar features, publish its MSE and return the predictions.

    Every fifth day of the month is held out for prediction and evaluation.
    """
    weather = hourly_weather(WEATHER_REPORTS.read(spark, data_dir), station)
    hourly_ridership = weather.join(
        count_hourly_trips(BIKE_TRIPS.read(spark, data_dir)), "local_hour", "left"
    ).fillna(0, ["num_trips"])
    predictions, fitted = predict_ridership(
        hourly_ridership, held_out=dayofmonth(col("local_hour").cast("date")) % 5 == 0
    )
    error_metrics = predictions.agg(
        count("*").alias("num_hours"),
        avg((col("predicted_trips") - col("num_trips")) ** 2).alias("model_mse"),
        avg((col("baseline_trips") - col("num_trips")) ** 2).alias("baseline_mse"),
        lit(fitted).alias("fitted"),
    )
    (warehouse or Warehouse.scratch(spark)).replace(MODEL_ERRORS, error_metrics)
    return predictions
