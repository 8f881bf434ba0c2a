"""Ingest and aggregate weekly restaurant foot traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count_distinct, desc_nulls_last

from recordmill.functions.parsing import build_column_parsers
from recordmill.operators.ranking import top_rows
from recordmill.sources.landed import LandedFiles, open_landed
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

FEED = "visits"
PLACE_COLUMNS = ["placekey", "location_name", "street_address", "city", "postal_code"]
COLUMN_TYPES = dict.fromkeys(PLACE_COLUMNS, "string") | {
    "date_range_start": "date",
    "raw_visit_counts": "bigint",
    "raw_visitor_counts": "bigint",
    "median_dwell": "double",
}

VISITS = Table(
    "restaurant_visits",
    "Weekly foot traffic per restaurant, under one schema for all files.",
    {
        "placekey": "The restaurant.",
        "date_range_start": "The first day of the week.",
        "raw_visit_counts": "Visits seen in the panel of devices.",
        "raw_visitor_counts": "Distinct devices among them.",
        "median_dwell": "The median stay in minutes.",
    },
    appendable=True,
    counted=True,
)


def visits(files: LandedFiles) -> DataFrame:
    return files.records(list(COLUMN_TYPES)).withColumns(
        build_column_parsers(COLUMN_TYPES)
    )


def foot_traffic_convert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally convert new weekly files to Parquet with a common schema, and return the full table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    new_visits = visits(
        open_landed(spark, data_dir, FEED).not_stored(warehouse, VISITS)
    )
    warehouse.append(VISITS, new_visits)
    return warehouse.read(VISITS, new_visits.schema)


def foot_traffic_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, visitors, distinct restaurants and dwell time by week."""
    visits_by_week = visits(open_landed(spark, data_dir, FEED)).groupBy(
        "date_range_start"
    )
    return visits_by_week.agg(
        F.sum("raw_visit_counts").alias("total_visits"),
        F.sum("raw_visitor_counts").alias("total_visitors"),
        count_distinct("placekey").alias("num_restaurants"),
        avg("raw_visit_counts").alias("avg_visits"),
        avg("median_dwell").alias("avg_median_dwell"),
    )


def foot_traffic_top_places(
    spark: SparkSession, data_dir: str, *, top: int = 50
) -> DataFrame:
    """Return the top restaurants ranked by total visits."""
    total_visits = F.sum("raw_visit_counts").alias("total_visits")
    place_totals = (
        visits(open_landed(spark, data_dir, FEED))
        .groupBy(*PLACE_COLUMNS)
        .agg(total_visits)
    )
    ranked = top_rows(
        place_totals,
        [desc_nulls_last("total_visits"), *map(asc_nulls_last, PLACE_COLUMNS)],
        top,
        "place_rank",
    )
    return ranked.select("place_rank", *place_totals.columns)
