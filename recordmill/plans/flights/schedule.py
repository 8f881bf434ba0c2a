"""Parse flight records and convert their local times to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when

from recordmill.functions.cleaning import recode, nullify_outside_domain
from recordmill.functions.clock import hours_interval, is_time_zone, local_to_utc
from recordmill.functions.parsing import combine_date_and_time, to_date, to_number
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import broadcast_if_small
from recordmill.sources.landed import LandedFiles, open_landed
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

FEED = "ontime"

# Output column -> (source header, airport column that determines its time zone).
TIME_COLUMNS = {
    "sched_dep": ("CRS_DEP_TIME", "origin"),
    "actual_dep": ("DEP_TIME", "origin"),
    "sched_arr": ("CRS_ARR_TIME", "dest"),
    "actual_arr": ("ARR_TIME", "dest"),
}
_IDENTIFIER_COLUMNS = {
    "airline": ["OP_UNIQUE_CARRIER"],
    "flight_num": ["OP_CARRIER_FL_NUM"],
    "origin": ["ORIGIN"],
    "dest": ["DEST"],
}
_DELAY_COLUMNS = {"dep_delay": ["DEP_DELAY"], "arr_delay": ["ARR_DELAY"]}
_FLAG_COLUMNS = {"is_cancelled": ["CANCELLED"], "is_diverted": ["DIVERTED"]}
_SCHEDULE_COLUMNS = {"flight_date": ["FL_DATE"], "sched_minutes": ["CRS_ELAPSED_TIME"]}

FLIGHTS = Table(
    "flights",
    "Every delivered flight, cancelled and diverted ones included.",
    {
        "flight_date": "The day of departure, on the origin's clock.",
        **dict.fromkeys(
            TIME_COLUMNS,
            "UTC; null if the date, the time or the airport's zone is unknown.",
        ),
        **dict.fromkeys(_DELAY_COLUMNS, "Minutes; negative if early."),
        "sched_minutes": "The scheduled duration, as delivered.",
    },
    appendable=True,
)


def airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an (airport, zone) time zone lookup.

    Uses the lexicographically smallest zone listed for each airport, and drops the airport if that zone is invalid.
    """
    records = open_landed(spark, data_dir, "airport_zones").records(
        {"airport": ["iata_code"], "zone": ["iana_tz"]}
    )
    return (
        records.groupBy("airport")
        .agg(F.min("zone").alias("zone"))
        .filter(is_time_zone(spark, "zone"))
    )


def parse_flights(files: LandedFiles, time_zones: DataFrame) -> DataFrame:
    """Parse each well-formed flight record and convert its local times to UTC. Unparseable values become null."""
    time_headers = {name: [header] for name, (header, _) in TIME_COLUMNS.items()}
    flights = files.records(
        _SCHEDULE_COLUMNS
        | _IDENTIFIER_COLUMNS
        | time_headers
        | _DELAY_COLUMNS
        | _FLAG_COLUMNS
    )
    time_zones = broadcast_if_small(time_zones)
    for airport_column in ("origin", "dest"):
        flights = flights.join(
            time_zones.toDF(airport_column, f"{airport_column}_zone"),
            airport_column,
            "left",
        )
    flights = flights.withColumns(
        {name: recode(trim(name), {"2400": "0000"}) for name in TIME_COLUMNS}
    )
    local_times = {
        name: combine_date_and_time("flight_date", name, "yyyy-MM-dd", "HHmm")
        for name in TIME_COLUMNS
    }
    utc_times = {
        name: local_to_utc(name, f"{airport_column}_zone")
        for name, (_, airport_column) in TIME_COLUMNS.items()
    }
    utc_flights = with_columns_once(
        with_columns_once(flights, **local_times), **utc_times
    )
    arrival = col("sched_arr")
    adjusted_arrival = when(
        arrival < col("sched_dep"), arrival + hours_interval(24)
    ).otherwise(arrival)
    return utc_flights.withColumn("sched_arr", adjusted_arrival).select(
        "file_path",
        "line_no",
        to_date("flight_date").alias("flight_date"),
        *_IDENTIFIER_COLUMNS,
        *TIME_COLUMNS,
        *(to_number(name).alias(name) for name in _DELAY_COLUMNS),
        *(
            (nullify_outside_domain(to_number(name), (0, 1)) == 1).alias(name)
            for name in _FLAG_COLUMNS
        ),
        to_number("sched_minutes").alias("sched_minutes"),
    )


def flight_times_localize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local flight times to UTC using each airport's time zone, and correct overnight arrivals.

    All source times are relative to the departure date, with 2400 meaning 00:00 on that date. A scheduled
    arrival that precedes its departure after conversion is moved to the next day. Actual arrivals are not
    adjusted, since a delay can move the departure or arrival to any day.
    """
    return parse_flights(
        open_landed(spark, data_dir, FEED), airport_zones(spark, data_dir)
    ).drop(*_SCHEDULE_COLUMNS, *_FLAG_COLUMNS)


def flights_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally load new flight files into the flights table and return the full table.

    The append is atomic, so an interrupted run never leaves a file partially loaded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    new_files = open_landed(spark, data_dir, FEED).not_stored(warehouse, FLIGHTS)
    flights = parse_flights(new_files, airport_zones(spark, data_dir))
    warehouse.append(FLIGHTS, flights)
    return warehouse.read(FLIGHTS, flights.schema)
