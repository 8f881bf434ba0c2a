"""Hourly weather pipeline in three stages: ingest raw reports, extract typed observations by year, and publish them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim
from pyspark.sql.types import DataType

from recordmill.concurrency import run_concurrently
from recordmill.errors import PartialRunError
from recordmill.functions.cleaning import parse_weather_measurement, trim_to_null
from recordmill.functions.parsing import to_timestamp
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import broadcast_if_small
from recordmill.operators.ranking import first_per_key
from recordmill.sources.raw_tables import WEATHER_REPORTS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CITY_ZONE = "America/New_York"
STAGES = ("hold", "extract", "publish")
OBSERVATION_KEY = ["station", "obs_time_lst", "report_type"]

# Routine and special reports; the other types are daily and monthly summaries.
REPORT_TYPES = ("FM-15", "FM-16")

# Maps each typed measure to its raw source column.
MEASURES = {
    "temp_c": "dry_bulb_temperature",
    "dewpoint_c": "dew_point_temperature",
    "wetbulb_c": "wet_bulb_temperature",
    "rh_pct": "relative_humidity",
    "precip_mm": "precipitation",
    "slp_hpa": "sea_level_pressure",
    "station_pressure_hpa": "station_pressure",
    "altimeter_hpa": "altimeter_setting",
    "wind_speed_ms": "wind_speed",
    "wind_gust_ms": "wind_gust_speed",
    "wind_dir_deg": "wind_direction",
    "visibility_km": "visibility",
}
TRACE_VALUES = {"precip_mm": 0.0}

# The present-weather codes that set each flag.
WEATHER_CODES = {
    "is_raining": ("RA", "DZ"),
    "is_snowing": ("SN", "SG", "PL", "GS"),
    "is_foggy": ("FG",),
    "is_thunder": ("TS",),
    "is_hazy": ("HZ",),
}

# SQL for the view's derived columns. Stations report in standard time (UTC-5) all year, while local time observes DST.
_TIME_EXPRESSIONS = {
    "obs_time_utc": "obs_time_lst + INTERVAL 5 HOURS",
    "obs_time_local": f"convert_timezone('UTC', '{CITY_ZONE}', obs_time_utc)",
    "date_local": "CAST(obs_time_local AS date)",
    "hour_local": "hour(obs_time_local)",
}
_IMPERIAL_EXPRESSIONS = {
    **{
        f"{name}_f": f"round({name}_c * 9 / 5 + 32, 1)"
        for name in ("temp", "dewpoint", "wetbulb")
    },
    "prcp_inches": "round(precip_mm / 25.4, 3)",
    "wind_mph": "round(wind_speed_ms * 2.23694, 1)",
    "wind_gust_mph": "round(wind_gust_ms * 2.23694, 1)",
    "visibility_miles": "round(visibility_km / 1.609344, 1)",
}
_FLAG_EXPRESSIONS = {
    flag: f"int((present_weather RLIKE '{'|'.join(codes)}') IS TRUE)"
    for flag, codes in WEATHER_CODES.items()
}
LOCAL_COLUMNS = _TIME_EXPRESSIONS | _IMPERIAL_EXPRESSIONS | _FLAG_EXPRESSIONS

RAW_REPORTS = Table(
    "weather_reports_held",
    "Every line of every weather file received, unchanged, by the year it reports on.",
    partition_by=("obs_year",),
    appendable=True,
)
OBSERVATIONS = Table(
    "hourly_weather",
    "One typed observation per station, time and report type, in metric units.",
    {
        "obs_time_lst": "Local standard time (UTC-5) all year; see hourly_weather_local for the wall clock."
    },
    partition_by=("obs_year",),
)
OBSERVATION_SCHEMA = (
    "station string, obs_time_lst timestamp_ntz, report_type string, "
    + "".join(f"{name} double, " for name in MEASURES)
    + "sky_conditions string, present_weather string, source_file string, obs_year int"
)
LOCAL_VIEW = "hourly_weather_local"
SNAPSHOT = Table("hourly_weather_snapshot", "A stored copy of hourly_weather_local.")


def _parse_observation_time() -> Column:
    return to_timestamp("obs_date", "yyyy-MM-ddTHH:mm:ss")


def filter_hourly_reports(raw_df: DataFrame) -> DataFrame:
    """Return the routine and special reports that have a valid timestamp, parsed into `obs_time_lst`."""
    hourly_df = raw_df.withColumn("report_type", trim("report_type")).filter(
        col("report_type").isin(*REPORT_TYPES)
    )
    return with_columns_once(hourly_df, obs_time_lst=_parse_observation_time()).dropna(
        subset="obs_time_lst"
    )


def observations(
    raw_df: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return typed observations with the given measures, deduplicated to the first transmission of each report."""
    deduplicated_df = first_per_key(
        filter_hourly_reports(raw_df), OBSERVATION_KEY, ["source_file", "line_no"]
    )
    measure_columns = {
        name: parse_weather_measurement(MEASURES[name], TRACE_VALUES.get(name))
        for name in measures
    }
    return with_columns_once(deduplicated_df, **measure_columns).select(
        *OBSERVATION_KEY,
        *measures,
        trim_to_null("sky_conditions").alias("sky_conditions"),
        trim_to_null("present_weather_type").alias("present_weather"),
        "source_file",
    )


def with_local_columns(observations_df: DataFrame) -> DataFrame:
    """Add the view's local time columns and weather flags to the observations."""
    return observations_df.selectExpr(
        "*", *_alias_expressions(_TIME_EXPRESSIONS | _FLAG_EXPRESSIONS)
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def ingest_raw_reports(
    warehouse: Warehouse, raw_df: DataFrame, years: Sequence[int] | None = None
) -> None:
    """Append each file that has not been ingested yet and has a report in `years`, in full and unmodified."""
    reports_df = raw_df.withColumn("obs_year", F.year(_parse_observation_time()))
    if years is not None:
        matching_files_df = (
            reports_df.filter(col("obs_year").isin(*years))
            .select("source_file")
            .distinct()
        )
        reports_df = reports_df.join(
            broadcast_if_small(matching_files_df), "source_file", "left_semi"
        ).select(*reports_df.columns)
    warehouse.append(
        RAW_REPORTS, warehouse.not_stored(RAW_REPORTS, reports_df, "source_file")
    )


def extract_years(
    warehouse: Warehouse, years: Sequence[int] | None = None
) -> dict[int, Exception]:
    """Rebuild each year's observations partition from the raw reports, and return any failures by year."""
    raw_df = warehouse.read(
        RAW_REPORTS, DataType.fromDDL(f"{WEATHER_REPORTS.schema}, obs_year int")
    )
    if years is None:
        years = [
            row.obs_year
            for row in raw_df.select("obs_year").dropna().distinct().collect()
        ]
    failures: dict[int, Exception] = {}

    def extract_year(year: int) -> None:
        try:
            warehouse.replace_partition(
                OBSERVATIONS, year, observations(raw_df.filter(col("obs_year") == year))
            )
        except Exception as exc:
            log.exception("The weather of %d could not be extracted", year)
            failures[year] = exc

    run_concurrently(warehouse.spark, extract_year, sorted(set(years)))
    return failures


def publish_local_weather(warehouse: Warehouse, observations_table: str) -> DataFrame:
    """Replace the local time view over the observations table, then refresh and return its snapshot."""
    query = f"SELECT *, {', '.join(_alias_expressions(LOCAL_COLUMNS))} FROM {observations_table}"
    view_df = warehouse.define_view(
        LOCAL_VIEW,
        "Hourly weather with wall-clock time, imperial units and flags.",
        query,
    )
    return warehouse.replace(SNAPSHOT, view_df)


def hourly_weather_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    stages: Sequence[str] = ("hold", "extract"),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Convert raw weather reports to typed observations, running the given `stages` for the given `years`.

    Returns the observations table. A failed year does not stop the others; `PartialRunError` is raised at the end.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    warehouse = warehouse or Warehouse.scratch(spark)
    if "hold" in stages:
        ingest_raw_reports(
            warehouse, WEATHER_REPORTS.receive(spark, data_dir).as_delivered, years
        )
    failures = extract_years(warehouse, years) if "extract" in stages else {}
    observations_table = warehouse.define_partitions(
        OBSERVATIONS, DataType.fromDDL(OBSERVATION_SCHEMA)
    )
    if "publish" in stages:
        publish_local_weather(warehouse, observations_table)
    if failures:
        raise PartialRunError(
            f"The weather of {sorted(failures)} could not be extracted"
        ) from failures[min(failures)]
    return spark.table(observations_table).drop("obs_year")


def hourly_weather_local_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all stages, and return the published weather in local time and imperial units, with weather flags."""
    warehouse = warehouse or Warehouse.scratch(spark)
    hourly_weather_extract(spark, data_dir, warehouse, stages=STAGES)
    return warehouse.read(SNAPSHOT).select(*OBSERVATION_KEY, *LOCAL_COLUMNS)
