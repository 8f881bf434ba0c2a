"""Streaming jobs for the bike station status feed: snapshot archive, latest state per station and hourly availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    posexplode,
    struct,
    try_divide,
    when,
)

from recordmill.functions.clock import floor_hour, from_epoch_seconds
from recordmill.operators.frames import union_by_name
from recordmill.scratch import materialize
from recordmill.sources.json_files import parse_documents
from recordmill.sources.landed import stream_json_texts
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse
from recordmill.streaming.running import (
    UpsertTable,
    run_stream,
    affected_partitions_filter,
)

FEED = "station_status"
POLL_SCHEMA = """
    last_updated bigint,
    data struct<stations array<struct<
        station_id string, num_bikes_available int, num_docks_available int, is_renting int, last_reported bigint
    >>>
"""
STATUS_COLUMNS = ["num_bikes_available", "num_docks_available", "is_renting"]

ARCHIVE_TABLE = "station_archive"
HOURLY_TABLE = "station_hourly"
LATEST_STATE_TABLE = "station_latest_state"
LATE_ENTRIES = Table(
    "station_late_entries", "The entries of polls that landed late.", appendable=True
)

_HOUR_KEY = ["poll_date", "hour_start", "station_id"]
# Metrics stored per station and hour, each mapped to the function that merges its partial aggregates.
_HOURLY_AGGREGATIONS = {
    "on_time_entries": F.sum,
    "late_entries": F.sum,
    "bike_readings": F.sum,
    "total_bikes": F.sum,
    "min_bikes": F.min,
    "max_bikes": F.max,
}


def stream_station_entries(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Return a stream with one row per station entry in each poll, dropping polls without a timestamp."""
    entries = parse_documents(
        stream_json_texts(spark, data_dir, FEED, files_per_batch), POLL_SCHEMA
    ).select(
        "file_path",
        "landed_at",
        from_epoch_seconds("document.last_updated").alias("last_updated"),
        posexplode("document.data.stations").alias("at", "entry"),
    )
    valid_entries = entries.filter(col("last_updated").isNotNull()).withColumn(
        "entry_no", col("at") + 1
    )
    return valid_entries.select(
        "file_path", "entry_no", "entry.*", "last_updated", "landed_at"
    )


def stream_station_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Write each incoming poll exactly once to a date-partitioned Parquet archive and return the archive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    entries = stream_station_entries(spark, data_dir, files_per_batch).drop("landed_at")
    snapshots = entries.withColumn(
        "last_updated_date", col("last_updated").cast("date")
    )
    archive_dir = warehouse.root / ARCHIVE_TABLE
    writer = (
        snapshots.writeStream.format("parquet")
        .partitionBy("last_updated_date")
        .option("path", archive_dir.path)
    )
    run_stream(warehouse, ARCHIVE_TABLE, writer, every)
    # Unlike a catalog table, a view over the path respects the file sink's commit log. It requires at least one data file.
    if any(name.startswith("last_updated_date=") for name in archive_dir.names()):
        warehouse.define_view(
            ARCHIVE_TABLE,
            "Every station in every poll.",
            f"SELECT * FROM parquet.`{archive_dir.path}`",
        )
    return spark.read.schema(snapshots.schema).parquet(archive_dir.path)


def filter_latest_partition(archive: DataFrame) -> DataFrame:
    """Return the archive's rows for its latest date. The date is the partition column, so other partitions are pruned."""
    latest_date = archive.agg(F.max("last_updated_date")).scalar()
    return archive.filter(col("last_updated_date") == latest_date)


def station_latest_day(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the station archive and return its latest date partition."""
    return filter_latest_partition(
        stream_station_snapshots(spark, data_dir, warehouse)
    ).drop("is_renting", "last_reported")


def stream_station_latest_state(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest status of each station. A late-arriving poll never overwrites a newer status.

    The streaming state holds one row per station, and each micro-batch upserts only the stations it contains.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    latest_status = (
        stream_station_entries(spark, data_dir, files_per_batch)
        .dropna(subset="station_id")
        .groupBy("station_id")
        .agg(
            F.max(
                struct("last_updated", "file_path", "entry_no", *STATUS_COLUMNS)
            ).alias("newest")
        )
        .select("station_id", "newest.*")
        .drop("file_path", "entry_no")
    )
    description = "The newest known status of every bike station."
    table = UpsertTable(
        warehouse,
        LATEST_STATE_TABLE,
        description,
        ["station_id"],
        latest_status.schema.toDDL(),
        compact_after=20,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so that the streaming state is updated even for a replayed batch, which the upsert skips.
        table.upsert(materialize(batch_df), batch_id)

    run_stream(
        warehouse,
        LATEST_STATE_TABLE,
        latest_status.writeStream.outputMode("update").foreachBatch(upsert_batch),
        every,
    )
    return table.current()


def _aggregate_hourly(partial_aggregates: DataFrame) -> DataFrame:
    totals = partial_aggregates.groupBy(*_HOUR_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in _HOURLY_AGGREGATIONS.items())
    )
    return totals.withColumn("avg_bikes", try_divide("total_bikes", "bike_readings"))


def _to_partial_aggregates(entries: DataFrame) -> DataFrame:
    on_time_bikes = when(~col("is_late"), col("num_bikes_available"))
    return entries.withColumns(
        {
            "poll_date": col("last_updated").cast("date"),
            "hour_start": floor_hour("last_updated"),
            "on_time_entries": (~col("is_late")).cast("bigint"),
            "late_entries": col("is_late").cast("bigint"),
            "bike_readings": on_time_bikes.isNotNull().cast("bigint"),
            **dict.fromkeys(["total_bikes", "min_bikes", "max_bikes"], on_time_bikes),
        }
    )


def stream_station_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    late_after_seconds: int = 600,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly bike availability per station.

    Late entries are counted and appended to a separate table, but excluded from the availability metrics.
    Each micro-batch merges its counts, sums, minimums and maximums into the stored hourly aggregates, reading
    only the affected date partitions. The query is stateless and has no watermark, so no poll is dropped as late.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    is_late = col("landed_at") - col("last_updated") > make_dt_interval(
        secs=lit(late_after_seconds)
    )
    valid_entries = stream_station_entries(spark, data_dir, files_per_batch).dropna(
        subset="station_id"
    )
    entries = valid_entries.withColumn("is_late", is_late)
    schema = _aggregate_hourly(_to_partial_aggregates(entries)).schema.toDDL()
    table = UpsertTable(
        warehouse,
        HOURLY_TABLE,
        "Bikes per station and hour.",
        _HOUR_KEY,
        schema,
        partition_by=("poll_date",),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        warehouse.append(
            LATE_ENTRIES, batch_df.filter("is_late").drop("is_late"), load_id=batch_id
        )
        batch_totals = _aggregate_hourly(_to_partial_aggregates(batch_df))
        partition_filter = affected_partitions_filter(batch_totals, "poll_date")
        existing_totals = table.current(
            batch_id,
            only=lambda log: log.filter(partition_filter).join(
                batch_totals, _HOUR_KEY, "left_semi"
            ),
        )
        table.upsert(
            _aggregate_hourly(union_by_name([existing_totals, batch_totals])), batch_id
        )

    run_stream(
        warehouse, HOURLY_TABLE, entries.writeStream.foreachBatch(process_batch), every
    )
    return table.current().select(
        "station_id",
        "hour_start",
        "on_time_entries",
        "late_entries",
        "avg_bikes",
        "min_bikes",
        "max_bikes",
    )
