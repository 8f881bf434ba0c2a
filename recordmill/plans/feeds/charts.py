"""Flatten and publish city music charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from recordmill.functions.parsing import to_date
from recordmill.sources.json_files import parse_documents
from recordmill.sources.landed import LandedFiles, open_landed
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

CHART_SCHEMA = """
    chart_date string,
    countries array<struct<
        id string,
        name string,
        cities array<struct<
            id string,
            name string,
            chart array<struct<key string, url string, heading struct<title string, subtitle string>>>
        >>
    >>
"""

CITY_CHARTS = Table(
    "city_charts", "The ranked tracks of each city's music chart.", format="csv"
)


def flatten_chart_entries(files: LandedFiles) -> DataFrame:
    countries = parse_documents(files.json_texts(), CHART_SCHEMA).select(
        "file_path",
        "document.chart_date",
        inline("document.countries").alias("country_id", "country", "cities"),
    )
    cities = countries.select(
        "*", inline("cities").alias("city_id", "city_name", "chart")
    )
    return cities.select("*", posexplode("chart").alias("place", "track")).select(
        "file_path",
        to_date("chart_date").alias("chart_date"),
        "country_id",
        "country",
        "city_id",
        "city_name",
        (col("place") + 1).alias("chart_rank"),
        col("track.key").alias("track_id"),
        col("track.heading.title").alias("song_title"),
        col("track.heading.subtitle").alias("artist"),
        "track.url",
    )


def city_charts_flatten(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten nested music charts into one ranked row per city and track, and publish them as CSV."""
    entries = flatten_chart_entries(open_landed(spark, data_dir, "charts"))
    (warehouse or Warehouse.scratch(spark)).replace(CITY_CHARTS, entries)
    return entries
