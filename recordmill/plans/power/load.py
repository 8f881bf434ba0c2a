"""Hourly electricity load from yearly files in three layouts. Timestamps are timezone-naive, in the grid's local time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    dayofyear,
    expr,
    hour,
    lit,
    make_date,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from recordmill.functions.clock import to_epoch_hour, hours_interval, round_to_hour
from recordmill.functions.parsing import to_number, to_timestamp
from recordmill.operators.calendar import fill_periods, find_gaps
from recordmill.operators.distributions import describe_numbers
from recordmill.operators.frames import with_columns_once
from recordmill.operators.ranking import first_per_key
from recordmill.scratch import materialize
from recordmill.sources.landed import LandedFiles, open_landed
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

FEED = "load"

# Current and legacy header names for each column.
TIME_HEADERS = ["Hour Ending", "HourEnding", "Hour_End"]
REGION_HEADERS = {
    "coast": ["COAST"],
    "east": ["EAST"],
    "fwest": ["FWEST", "FAR_WEST"],
    "north": ["NORTH"],
    "ncent": ["NCENT", "NORTH_C"],
    "south": ["SOUTH", "SOUTHERN"],
    "scent": ["SCENT", "SOUTH_C"],
    "west": ["WEST"],
    "total": ["TOTAL"],
}
REGIONS = list(REGION_HEADERS)

# Each of the two DST transitions in a year can add or remove a row.
ROW_COUNT_TOLERANCE = 2

HOURLY_LOAD = Table(
    "power_load",
    "Hourly electricity load per grid and region.",
    {
        "grid": "The grid.",
        "date_time": "The end of the hour, on the grid's own clock.",
        "coast": "Megawatts in the coastal region.",
        "east": "Megawatts in the east.",
        "fwest": "Megawatts in the far west.",
        "north": "Megawatts in the north.",
        "ncent": "Megawatts in the north-central region.",
        "south": "Megawatts in the south.",
        "scent": "Megawatts in the south-central region.",
        "west": "Megawatts in the west.",
        "total": "Megawatts in the whole grid.",
    },
    counted=True,
)
LOAD_SUMMARY = Table(
    "power_load_summary",
    "Rows, time range, and mean and peak load per grid, as stored.",
)


def _parse_hour_end(text: Column) -> Column:
    """Parse an hour-ending timestamp, allowing a ' DST' suffix on the repeated autumn hour and 24:00 for end of day."""
    cleaned = replace(text, lit(" DST"))
    end_of_day_pattern = r" 24(:00(?::00(?:\.0+)?)? *)\z"
    parsed = to_timestamp(
        regexp_replace(cleaned, end_of_day_pattern, " 00$1"),
        "MM/dd/yyyy HH:mm",
        "yyyy-MM-dd HH:mm:ss[.f]",
    )
    return parsed + when(
        cleaned.rlike(end_of_day_pattern), hours_interval(24)
    ).otherwise(hours_interval(0))


def parse_load_lines(files: LandedFiles) -> DataFrame:
    """Parse `hour_end` and the load columns from well-formed lines in any layout. Unparseable values become null."""
    lines = files.records({"hour_end": TIME_HEADERS} | REGION_HEADERS)
    timestamped = with_columns_once(lines, hour_end=_parse_hour_end(col("hour_end")))
    return timestamped.withColumns({name: to_number(name) for name in REGIONS})


def build_hourly_load(files: LandedFiles) -> DataFrame:
    """Round timestamps to correct spreadsheet drift, then deduplicate by grid and hour, keeping the earliest record."""
    grid = nullif(regexp_extract("file_path", r"\A[^/]*/([^/]+)/", 1), lit(""))
    valid_lines = parse_load_lines(files).dropna(subset="hour_end")
    keyed_lines = valid_lines.withColumns(
        {"grid": grid, "date_time": round_to_hour("hour_end")}
    )
    deduped = first_per_key(
        keyed_lines, ["grid", "date_time"], ["hour_end", "file_path", "line_no"]
    )
    return deduped.select(*HOURLY_LOAD.columns)


def power_load_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Combine the yearly load files into one hourly table, then verify and summarize the published data."""
    warehouse = warehouse or Warehouse.scratch(spark)
    published = warehouse.replace(
        HOURLY_LOAD, build_hourly_load(open_landed(spark, data_dir, FEED))
    )
    summary = published.groupBy("grid").agg(
        count("*").alias("num_rows"),
        F.min("date_time").alias("first_hour"),
        F.max("date_time").alias("last_hour"),
        avg("total").alias("mean_load"),
        F.max("total").alias("peak_load"),
    )
    warehouse.replace(LOAD_SUMMARY, summary)
    return published


def power_load_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each yearly file, including empty files, for missing hours, missing values and duplicate timestamps."""
    files = open_landed(spark, data_dir, FEED)
    per_file = parse_load_lines(files).groupBy("file_path")
    counts = per_file.agg(
        count("*").alias("num_rows"),
        sum(count("*") - count(name) for name in REGIONS).alias("missing_values"),
        (count("*") - count("hour_end")).alias("unreadable_times"),
        (count("hour_end") - count_distinct("hour_end")).alias("duplicate_times"),
    )
    file_stats = (
        files.listing().select("file_path").join(counts, "file_path", "left").fillna(0)
    )
    year = regexp_extract("file_path", r"(?:\A|/)([0-9]{4})\.csv\z", 1).try_cast("int")
    expected_rows = dayofyear(make_date(year, lit(12), lit(31))).cast("bigint") * 24
    row_diff = col("num_rows") - expected_rows
    return file_stats.select(
        "file_path",
        "num_rows",
        expected_rows.alias("expected_rows"),
        row_diff.alias("row_diff"),
        *counts.columns[2:],
        coalesce(F.abs(row_diff) > ROW_COUNT_TOLERANCE, lit(True)).alias("anomaly"),
    )


def power_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each grid's hourly series. The hour skipped at the spring DST transition is reported as a gap."""
    timestamps = materialize(
        build_hourly_load(open_landed(spark, data_dir, FEED)).select(
            "grid", "date_time"
        )
    )
    gaps = find_gaps(
        timestamps,
        ["grid"],
        "date_time",
        hours_interval(1),
        block=F.year(col("date_time").cast("date")),
    )
    gap_hours = to_epoch_hour("gap_end") - to_epoch_hour("gap_start")
    return gaps.select("grid", "gap_start", "gap_end", gap_hours).toDF(
        "grid", "date_time", "next_time", "gap_hours"
    )


def power_load_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean load per region, with a row for every day in each grid's date range."""
    daily_means = (
        build_hourly_load(open_landed(spark, data_dir, FEED))
        .groupBy("grid", col("date_time").cast("date").alias("load_date"))
        .agg(
            count("*").alias("num_hours"), *(avg(name).alias(name) for name in REGIONS)
        )
    )
    return fill_periods(
        daily_means, ["grid"], "load_date", expr("INTERVAL 1 DAY")
    ).fillna(0, ["num_hours"])


def power_load_year_overlay(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = (2018, 2019, 2020)
) -> DataFrame:
    """Pivot total load into one column per year in `years`, keyed by grid, day of year and hour."""
    date = col("date_time").cast("date")
    pivoted = (
        build_hourly_load(open_landed(spark, data_dir, FEED))
        .filter(F.year(date).isin(*years))
        .groupBy(
            "grid",
            dayofyear(date).alias("day_of_year"),
            hour("date_time").alias("hour_of_day"),
        )
        .agg(
            *(
                F.max(when(F.year(date) == year, col("total"))).alias(f"total_{year}")
                for year in years
            )
        )
    )
    year_position = (col("day_of_year") + col("hour_of_day") / 24).alias(
        "year_position"
    )
    return pivoted.select(*pivoted.columns[:3], year_position, *pivoted.columns[3:])


def power_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for each region's hourly load across all grids and years."""
    return describe_numbers(
        build_hourly_load(open_landed(spark, data_dir, FEED)), REGIONS
    )
