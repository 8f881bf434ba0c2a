"""Streaming deduplication of retransmitted weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordmill.operators.ranking import first_per_key
from recordmill.plans.weather.hourly import OBSERVATION_KEY, filter_hourly_reports
from recordmill.scratch import materialize
from recordmill.sources.raw_tables import WEATHER_REPORTS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse
from recordmill.streaming.running import run_stream, affected_partitions_filter

FIRST_REPORTS = Table(
    "weather_first_reports",
    "The first copy received of every weather report.",
    partition_by=("obs_day",),
    appendable=True,
)


def stream_weather_dedupe(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the first copy of each report, however late it arrives, and return the retained rows with their lineage.

    A watermark would either let late duplicates through or drop late reports, and without one the state is
    unbounded. Instead, each micro-batch is anti-joined with the target table, reading only the affected date partitions.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = filter_hourly_reports(
        WEATHER_REPORTS.stream(spark, data_dir, files_per_batch)
    )
    reports = reports.withColumn("obs_day", col("obs_time_lst").cast("date"))

    def append_new_reports(batch_df: DataFrame, batch_id: int) -> None:
        new_reports = first_per_key(
            batch_df, OBSERVATION_KEY, ["source_file", "line_no"]
        )
        if warehouse.exists(FIRST_REPORTS):
            new_reports = materialize(new_reports)
            existing = warehouse.read(FIRST_REPORTS, reports.schema).filter(
                affected_partitions_filter(new_reports, "obs_day")
            )
            new_reports = new_reports.join(existing, OBSERVATION_KEY, "left_anti")
        warehouse.append(
            FIRST_REPORTS, new_reports.select(*reports.columns), load_id=batch_id
        )

    run_stream(
        warehouse,
        FIRST_REPORTS.name,
        reports.writeStream.foreachBatch(append_new_reports),
        every,
    )
    deduplicated = warehouse.read(FIRST_REPORTS, reports.schema)
    return deduplicated.select(
        *OBSERVATION_KEY, "dry_bulb_temperature", "source_file", "line_no"
    )
