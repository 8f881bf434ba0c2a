"""Unify bike-share trips from the legacy and current source schemas into one typed table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from recordmill.functions.cleaning import strip_decimal_suffix, nullify_tokens
from recordmill.functions.parsing import build_column_parsers, to_integer
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import LabelledRange, label_by_range
from recordmill.operators.quality import observe_rule_counts
from recordmill.sources.raw_tables import BIKE_TRIPS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

NULL_TOKENS = ("NULL", r"\N")
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss[.f]", "M/d/yyyy H:mm:ss")

# Maps each unified column to its data type, followed by its source columns (legacy schema first) if the names differ.
TRIP_COLUMNS = {
    "ride_id": ("string",),
    "rideable_type": ("string",),
    "trip_duration": ("bigint", "tripduration"),
    "start_time": ("timestamp_ntz", "starttime", "started_at"),
    "stop_time": ("timestamp_ntz", "stoptime", "ended_at"),
    "start_station_id": ("string",),
    "start_station_name": ("string",),
    "start_station_latitude": ("double", "start_station_latitude", "start_lat"),
    "start_station_longitude": ("double", "start_station_longitude", "start_lng"),
    "end_station_id": ("string",),
    "end_station_name": ("string",),
    "end_station_latitude": ("double", "end_station_latitude", "end_lat"),
    "end_station_longitude": ("double", "end_station_longitude", "end_lng"),
    "bike_id": ("string", "bikeid"),
    "user_type": ("string", "usertype"),
    "member_casual": ("string",),
    "birth_year": ("double",),
    "gender": ("bigint",),
}

# Inclusive bike ID ranges for each model. IDs starting with J9 are also second-generation.
MODEL_RANGES: tuple[LabelledRange, ...] = (
    (1, 9999, "gen1_3speed"),
    (10000, 13999, "gen2_3speed"),
    (14000, 19999, "continuous"),
    (20000, 29999, "gen2_3speed"),
    (30000, 35999, "continuous"),
    (36000, 38999, "gen1_electric"),
    (40000, 44999, "continuous"),
    (50000, 77999, "continuous"),
    (78000, 83999, "gen1_electric"),
    (84000, 87999, "continuous"),
)

TRIPS = Table(
    "bike_trips",
    "Trips of both file layouts. Columns that a trip's layout lacks are null.",
    {
        "trip_duration": "Seconds; old layout only.",
        "start_time": "Local wall clock.",
        "stop_time": "Local wall clock.",
    },
)
EXTRA_COLUMNS = Table(
    "bike_trip_extra_columns", "Delivered columns that neither layout declares."
)
FAILED_CONVERSIONS = "bike_trip_failed_conversions"


def _normalize_raw_columns(
    raw_trips: DataFrame, column_names: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    coalesced_cols = (
        coalesce(*(TRIP_COLUMNS[name][1:] or [name])).alias(name)
        for name in column_names
    )
    unified_trips = raw_trips.select("source_file", *coalesced_cols, *passthrough_cols)
    cleaned_trips = unified_trips.withColumns(
        {name: nullify_tokens(name, *NULL_TOKENS) for name in column_names}
    )
    return cleaned_trips.withColumns(
        {name: strip_decimal_suffix(name) for name in column_names}
    )


def _build_column_parsers(column_names: Iterable[str]) -> dict[str, Column]:
    return build_column_parsers(
        {name: TRIP_COLUMNS[name][0] for name in column_names}, *TIMESTAMP_FORMATS
    )


def unify_trips(
    raw_trips: DataFrame,
    column_names: Sequence[str] = tuple(TRIP_COLUMNS),
    *passthrough_cols: Column,
) -> DataFrame:
    """Parse raw trips into the requested unified columns. Unparseable values become null; no rows are dropped."""
    return with_columns_once(
        _normalize_raw_columns(raw_trips, column_names, *passthrough_cols),
        **_build_column_parsers(column_names),
    )


def bike_trips_unify(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish trips from both source schemas as one typed table, reporting unexpected columns and parse failures."""
    warehouse = warehouse or Warehouse.scratch(spark)
    batch = BIKE_TRIPS.receive(spark, data_dir)
    parsers = _build_column_parsers(TRIP_COLUMNS)
    normalized_trips = _normalize_raw_columns(batch.rows, list(TRIP_COLUMNS))
    flagged_trips = normalized_trips.withColumns(
        {f"had_{name}": col(name).isNotNull() for name in parsers}
    )
    typed_trips, parse_failures = observe_rule_counts(
        with_columns_once(flagged_trips, **parsers),
        {name: col(f"had_{name}") & col(name).isNull() for name in parsers},
    )
    published = warehouse.replace_together(
        {
            TRIPS: typed_trips.select(*normalized_trips.columns),
            EXTRA_COLUMNS: batch.extra_columns,
        }
    )
    warehouse.report(
        FAILED_CONVERSIONS,
        "Per trip column, the values that were present but unreadable.",
        parse_failures.get,
    )
    return published[TRIPS]


def bike_model_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Sequence[LabelledRange] = MODEL_RANGES,
) -> DataFrame:
    """Infer bike models from bike IDs and compute each model's trip count, bike count and average trip duration."""
    trips = unify_trips(
        BIKE_TRIPS.read(spark, data_dir), ["bike_id", "trip_duration"]
    ).dropna(subset="bike_id")
    bike_totals = trips.groupBy("bike_id").agg(
        count("*").alias("trips"),
        count("trip_duration").alias("timed_trips"),
        F.sum(col("trip_duration").cast("double")).alias("seconds"),
    )
    model_from_prefix = when(col("bike_id").startswith("J9"), "gen2_3speed")
    model = coalesce(
        model_from_prefix, label_by_range(to_integer("bike_id"), ranges), lit("unknown")
    )
    return bike_totals.groupBy(model.alias("model")).agg(
        F.sum("trips").alias("num_trips"),
        count("*").alias("num_bikes"),
        try_divide(F.sum("seconds"), F.sum("timed_trips")).alias("avg_duration"),
    )
