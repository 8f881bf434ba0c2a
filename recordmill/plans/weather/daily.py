"""Daily station weather from headerless files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from recordmill.functions.parsing import to_date, to_integer
from recordmill.operators.frames import with_columns_once
from recordmill.sources.landed import HEADERLESS_FEEDS, open_landed
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

FEED = "daily_weather"

# Maps each output column to its source element code. Source values are in tenths of the output unit.
ELEMENTS = {"tmax_c": "TMAX", "tmin_c": "TMIN", "precip_mm": "PRCP"}

DAILY_WEATHER = Table(
    "daily_weather",
    "One row per station and day, from readings that passed the quality checks.",
    {
        "tmax_c": "The highest temperature in degrees Celsius.",
        "tmin_c": "The lowest temperature in degrees Celsius.",
        "precip_mm": "Precipitation in millimetres; 0 for a trace.",
        "tmax_f": "The highest temperature in degrees Fahrenheit.",
        "tmin_f": "The lowest temperature in degrees Fahrenheit.",
        "prcp_inches": "Precipitation in inches.",
    },
)


def daily_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily weather files, assigning column names by position. The files have no header, so line 1 is data."""
    records = open_landed(spark, data_dir, FEED).records(HEADERLESS_FEEDS[FEED])
    return with_columns_once(
        records,
        obs_date=to_date("obs_date", "yyyyMMdd"),
        value=to_integer("value", "int"),
    )


def daily_weather_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each station's daily temperatures and precipitation, in metric and imperial units.

    Readings with a quality flag are dropped. The rest are deduplicated, keeping the first by file path and line number.
    """
    element = col("element")
    readings = daily_weather_load(spark, data_dir).filter(
        col("q_flag").isNull() & element.isin(*ELEMENTS.values())
    )
    value_tenths = when((element == "PRCP") & (col("m_flag") == "T"), 0).otherwise(
        col("value")
    )
    measures = (
        (
            min_by(value_tenths, when(element == code, struct("file_path", "line_no")))
            / 10
        ).alias(name)
        for name, code in ELEMENTS.items()
    )
    daily = (
        readings.dropna(subset=["station_id", "obs_date", "value"])
        .groupBy("station_id", "obs_date")
        .agg(*measures)
    )
    imperial_cols = {
        f"{name}_f": F.round(col(f"{name}_c") * 9 / 5 + 32, 1)
        for name in ("tmax", "tmin")
    }
    imperial_cols["prcp_inches"] = F.round(col("precip_mm") / 25.4, 3)
    return (warehouse or Warehouse.scratch(spark)).replace(
        DAILY_WEATHER, daily.withColumns(imperial_cols)
    )
