"""Dataset-level checks: key constraints, freshness and catalog metadata."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from recordmill.functions.expressions import explode_alternatives
from recordmill.functions.parsing import to_date
from recordmill.operators.frames import union_by_name
from recordmill.operators.quality import check_foreign_key, check_primary_key
from recordmill.plans.bonds.trades import parse_trade_date
from recordmill.sources import raw_tables
from recordmill.sources.folders import Folder
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

BATCHES = Table("task_batches", "One row per batch of tasks on the crowd-work market.")
OBSERVATIONS = Table("task_observations", "What each crawl saw of each batch.")


def declared_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the declared but unenforced primary and foreign keys of the raw datasets."""
    batches = raw_tables.TASK_BATCHES.read(spark, data_dir)
    observations = raw_tables.TASK_OBSERVATIONS.read(spark, data_dir)
    return union_by_name(
        [
            check_primary_key(
                "collisions_pk",
                raw_tables.COLLISIONS.read(spark, data_dir),
                ["collision_id"],
            ),
            check_primary_key("task_batches_pk", batches, ["group_id"]),
            check_primary_key(
                "task_observations_pk", observations, ["group_id", "observation_time"]
            ),
            check_foreign_key(
                "task_observations_fk", observations, ["group_id"], batches
            ),
        ]
    )


def dataset_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = dt.date(2025, 1, 15),
    max_days_behind: int = 180,
) -> DataFrame:
    """Return each dataset's date range and whether it is stale. Dates after `as_of` are ignored as invalid."""
    dataset_date_exprs = [
        (raw_tables.BOND_TRADES, parse_trade_date("rtrs_publish_date")),
        (raw_tables.COLLISIONS, to_date("crash_date", "MM/dd/yyyy")),
        (raw_tables.COMPLAINTS, to_date("rpt_dt", "MM/dd/yyyy")),
        (raw_tables.INSPECTIONS, to_date("inspection_date", "MM/dd/yyyy")),
        (raw_tables.WEATHER_REPORTS, to_date("obs_date", "yyyy-MM-ddTHH:mm:ss")),
        (raw_tables.TASK_OBSERVATIONS, col("observation_time").cast("date")),
    ]
    valid_date = when(col("date") <= as_of, col("date"))
    agg_exprs = [
        count("*").alias("num_rows"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    ]
    date_ranges = union_by_name(
        dataset.read(spark, data_dir)
        .select(date_expr.alias("date"))
        .agg(lit(dataset.name).alias("table_name"), *agg_exprs)
        for dataset, date_expr in dataset_date_exprs
    )
    days_behind = datediff(lit(as_of), "last_date")
    return date_ranges.withColumns(
        {
            "days_behind": days_behind,
            "stale": coalesce(days_behind > max_days_behind, lit(True)),
        }
    )


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every table and view in the warehouse's database. Views have a null size."""
    spark = warehouse.spark

    def describe_table(name: str) -> DataFrame:
        table = spark.table(warehouse.qualified(name))
        location = warehouse.location(name)
        columns = (
            {
                "column_name": field.name,
                "ordinal": ordinal,
                "data_type": field.dataType.simpleString(),
            }
            for ordinal, field in enumerate(table.schema, start=1)
        )
        size_bytes = (
            lit(Folder(spark, location).usage().bytes if location else None)
            .cast("bigint")
            .alias("table_bytes")
        )
        row_count_df = table.agg(count("*").alias("table_rows"))
        return row_count_df.select(
            lit(name).alias("table_name"),
            explode_alternatives(columns),
            "table_rows",
            size_bytes,
        )

    entries = spark.sql(f"SHOW TABLES IN {warehouse.database}").collect()
    return union_by_name(
        describe_table(entry.tableName) for entry in entries if not entry.isTemporary
    )


def table_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the two crowd-work tables and return the catalog metadata: columns, types, row counts and sizes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sources = {
        BATCHES: raw_tables.TASK_BATCHES,
        OBSERVATIONS: raw_tables.TASK_OBSERVATIONS,
    }
    warehouse.replace_together(
        {table: dataset.read(spark, data_dir) for table, dataset in sources.items()}
    )
    return describe_catalog(warehouse)
