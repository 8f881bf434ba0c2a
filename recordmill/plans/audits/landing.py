"""Data quality checks on landed files before any feed is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    substring_index,
    transform,
    when,
)

from recordmill.operators.frames import union_by_name
from recordmill.operators.joins import broadcast_if_small
from recordmill.operators.ranking import number_within_groups
from recordmill.scratch import materialize
from recordmill.sources.delimited import parse_header
from recordmill.sources.landed import LandedFiles, has_header, open_landed
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

FEED_COLUMNS = Table(
    "feed_columns",
    "Every column that a feed ever had, in the order in which they first appeared.",
)


def parse_file_headers(files: LandedFiles) -> DataFrame:
    """Return (feed, file_path, names) for delimited files with a header line; unnamed columns are null."""
    headers = files.headers().filter(has_header()).filter("header != ''")
    return headers.select(
        "feed", "file_path", parse_header("header", "separator").alias("names")
    )


def merge_header_columns(headers: DataFrame) -> DataFrame:
    """Return (feed, column_name, column_position), numbering each feed's columns in order of first appearance."""
    columns = headers.select(
        "feed", "file_path", posexplode("names").alias("at", "column_name")
    ).dropna()
    first_seen = columns.groupBy("feed", "column_name").agg(
        F.min(struct("file_path", "at")).alias("debut")
    )
    return number_within_groups(first_seen, "feed", ["debut"], "column_position").drop(
        "debut"
    )


def landed_header_drift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the columns each file adds or drops relative to its feed's first file, and publish each feed's column list."""
    headers = materialize(parse_file_headers(open_landed(spark, data_dir)))
    (warehouse or Warehouse.scratch(spark)).replace(
        FEED_COLUMNS, merge_header_columns(headers)
    )
    baselines = broadcast_if_small(
        headers.groupBy("feed").agg(min_by("names", "file_path").alias("baseline"))
    )

    def diff_headers(header_col: str, other_col: str, change_type: str) -> Column:
        def build_change_struct(name: Column) -> Column:
            position = array_position(header_col, name).cast("int")
            return struct(
                name.alias("column_name"),
                lit(change_type).alias("change"),
                position.alias("column_position"),
            )

        return transform(
            array_except(array_compact(header_col), other_col), build_change_struct
        )

    changes = concat(
        diff_headers("names", "baseline", "added"),
        diff_headers("baseline", "names", "removed"),
    )
    return headers.join(baselines, "feed").select("feed", "file_path", inline(changes))


def landed_bad_line_audit(
    spark: SparkSession, data_dir: str, *, max_bad_lines: int = 100
) -> DataFrame:
    """Count the lines with the wrong number of fields per delimited file, and reject files above `max_bad_lines`."""
    files = open_landed(spark, data_dir)
    lines_and_files = union_by_name(
        [files.data_lines({}), files.listing().filter("is_delimited")]
    )
    is_well_formed = col("well_formed")
    audit = lines_and_files.groupBy("file_path", "feed").agg(
        count_if(is_well_formed).alias("good_lines"),
        count_if(~is_well_formed).alias("bad_lines"),
        F.min(when(~is_well_formed, col("line_no"))).alias("first_bad_line"),
    )
    return audit.withColumn("accepted", col("bad_lines") <= max_bad_lines)


def landed_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file names, which would collide if all files were copied into one directory."""
    by_name = (
        open_landed(spark, data_dir)
        .listing()
        .groupBy(substring_index("file_path", "/", -1).alias("base_name"))
    )
    return by_name.agg(
        count("*").alias("num_files"),
        F.min("file_path").alias("first_path"),
        F.max("file_path").alias("last_path"),
    ).filter("num_files > 1")
