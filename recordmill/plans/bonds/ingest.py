"""Ingest bond trade files into a typed table: partition by year, merge versions, load and validate."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    lit,
    spark_partition_id,
    trim,
    when,
)

from recordmill.errors import DataQualityError, TableNotEmptyError
from recordmill.functions.expressions import total
from recordmill.functions.parsing import to_integer
from recordmill.operators.frames import union_by_name
from recordmill.operators.ranking import first_per_key
from recordmill.plans.bonds.trades import date_sql, parse_trade_date, time_sql
from recordmill.scratch import materialize_with_metrics
from recordmill.session import unsorted_writes
from recordmill.sources.raw_tables import BOND_TRADES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

FIRST_YEAR, LAST_YEAR = 1990, 2100
MAX_BAD_RECORDS = 1000
MIN_LINES_PER_FILE = 10_000

CANONICAL_COLUMNS = [
    name for name in BOND_TRADES.columns if name not in ("source_file", "line_no")
]
DATE_COLUMNS = [name for name in CANONICAL_COLUMNS if name.endswith("_date")]
TIME_COLUMNS = ["time_of_trade", "rtrs_publish_time"]
VERSION_KEY = ["trade_year", "rtrs_control_number", "version_number"]

EXTRACTS = "bond_trade_extracts"
EXTRA_COLUMNS = Table(
    "bond_trade_extra_columns", "Delivered columns that the yearly extracts leave out."
)
YEARLY_STORE = Table(
    "bond_trades_by_year",
    "Every version of every trade, once, by trade year.",
    partition_by=("trade_year",),
    appendable=True,
)
RAW_TRADES = Table(
    "bond_trades_raw",
    "Trade lines as delivered, with dates as text.",
    cluster_by=("cusip",),
    appendable=True,
)
TYPED_TRADES = "bond_trades_typed"
BAD_RECORDS = Table(
    "bond_trade_bad_records", "The malformed records per file that the latest load met."
)

# Quote values containing tabs, quotes or line breaks, and preserve leading and trailing whitespace.
EXTRACT_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def trade_year() -> Column:
    """Extract the leading year from `trade_date`, ignoring the rest. Return null if it is invalid or out of range."""
    # A four-character prefix containing a sign or space can never reach FIRST_YEAR, so the range check rejects it.
    year = to_integer(left(trim("trade_date"), lit(4)), "int")
    return when(year.between(FIRST_YEAR, LAST_YEAR), year)


def needs_repartition(num_rows: int, num_files: int) -> bool:
    """Return whether the average output file would be small enough to justify repartitioning by year first."""
    return num_rows < num_files * MIN_LINES_PER_FILE


def export_extracts(
    warehouse: Warehouse, name: str, trades_df: DataFrame, *, gathered: bool = True
) -> str:
    """Export gzipped TSV partitioned by `trade_year` and return the root path. Large partitions span several files.

    If `gathered` is True, rows are rebalanced by year before writing. Otherwise there is no shuffle,
    and each task streams its rows to one file per year.
    """
    writer = (
        trades_df.hint("rebalance", "trade_year") if gathered else trades_df
    ).write.partitionBy("trade_year")
    with unsorted_writes(trades_df.sparkSession, LAST_YEAR - FIRST_YEAR + 1):
        return warehouse.export(
            name, writer.options(compression="gzip", **EXTRACT_CSV_OPTIONS).csv
        )


def bond_trades_split_by_year(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split multi-year source files into one gzipped TSV extract per trade year, using the canonical columns.

    Returns row counts and line ranges per source file and year, with dropped rows under a null year.
    Raises `DataQualityError` before exporting if no row has a valid year.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    delivery = BOND_TRADES.receive(spark, data_dir)
    trades_df = delivery.as_delivered.withColumn("trade_year", trade_year())
    with_partition_id_df = trades_df.withColumn("task", spark_partition_id())
    per_year_df = with_partition_id_df.groupBy("source_file", "trade_year").agg(
        count("*").alias("num_rows"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.max("task").alias("last_task"),
    )
    audit_df, metrics = materialize_with_metrics(
        per_year_df,
        lines=total(when(col("trade_year").isNotNull(), col("num_rows"))),
        years=collect_set("trade_year"),
        tasks=F.max("last_task") + 1,
    )
    if not metrics["years"]:
        raise DataQualityError(
            f"No trade line has a year from {FIRST_YEAR} to {LAST_YEAR}"
        )

    extracts_df = trades_df.filter(col("trade_year").isNotNull()).select(
        *CANONICAL_COLUMNS, "trade_year"
    )
    should_repartition = needs_repartition(
        metrics["lines"], metrics["tasks"] * len(metrics["years"])
    )
    export_extracts(warehouse, EXTRACTS, extracts_df, gathered=should_repartition)
    warehouse.replace(EXTRA_COLUMNS, delivery.extra_columns)
    return audit_df.drop("last_task")


def merge_delivery(warehouse: Warehouse, trades_df: DataFrame) -> DataFrame:
    """Insert new trade versions into the year-partitioned table and return the full table.

    The first record received for each version is kept, so the merge is append-only and idempotent:
    existing files are never rewritten, and a failed merge leaves the table unchanged.
    Large batches are written as one file per task and year; small batches are repartitioned by year first.
    """
    with_year_df = trades_df.withColumn("trade_year", trade_year())
    valid_df = with_year_df.filter(col("trade_year").isNotNull())
    new_df = first_per_key(
        valid_df.fillna("", VERSION_KEY[1:]), VERSION_KEY, ["source_file", "line_no"]
    )
    if warehouse.exists(YEARLY_STORE):
        new_df, metrics = materialize_with_metrics(
            new_df, lines=count("*"), years=collect_set("trade_year")
        )
        existing_df = warehouse.read(YEARLY_STORE, valid_df.schema).filter(
            col("trade_year").isin(metrics["years"])
        )
        new_df = new_df.join(existing_df, VERSION_KEY, "left_anti").select(
            *valid_df.columns
        )
        # This is a lower bound, since each existing row matches at most one incoming row.
        estimated_new_rows = metrics["lines"] - existing_df.count()
        years = metrics["years"]
    else:
        estimated_new_rows, years = with_year_df.agg(
            count("trade_year"), collect_set("trade_year")
        ).first()
    num_partitions = int(
        trades_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    warehouse.append(
        replace(
            YEARLY_STORE,
            gathered=needs_repartition(estimated_new_rows, num_partitions * len(years)),
        ),
        new_df,
    )
    return warehouse.read(YEARLY_STORE, valid_df.schema)


def bond_trades_merge_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge source files into the yearly table, dropping duplicates and keeping corrections as separate versions."""
    merged_df = merge_delivery(
        warehouse or Warehouse.scratch(spark), BOND_TRADES.read(spark, data_dir)
    )
    return merged_df.select(
        *VERSION_KEY,
        "cusip",
        "trade_date",
        "par_traded",
        "dollar_price",
        "yield_pct",
        "source_file",
        "line_no",
    )


def publish_typed_trades(warehouse: Warehouse) -> DataFrame:
    """Create or replace a view of all rows in the raw table, with date and time columns parsed."""
    parsers = dict.fromkeys(DATE_COLUMNS, date_sql) | dict.fromkeys(
        TIME_COLUMNS, time_sql
    )
    select_exprs = (
        f"{parsers[name](name)} AS {name}" if name in parsers else name
        for name in BOND_TRADES.columns
    )
    query = (
        f"SELECT {', '.join(select_exprs)} FROM {warehouse.qualified(RAW_TRADES.name)}"
    )
    return warehouse.define_view(
        TYPED_TRADES, "Trade lines with dates and times read.", query
    )


def bond_trades_load_typed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    overwrite: bool = False,
    append: bool = False,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Atomically load the trade files into a raw table clustered by CUSIP, and publish a typed view over it.

    Loading into a non-empty table requires `overwrite` or `append`. Malformed records are
    skipped and counted per file, and the load fails if their total exceeds `max_bad_records`.
    """
    if overwrite and append:
        raise ValueError("overwrite and append exclude each other")
    warehouse = warehouse or Warehouse.scratch(spark)
    if (
        not (overwrite or append)
        and warehouse.exists(RAW_TRADES)
        and not warehouse.read(RAW_TRADES).isEmpty()
    ):
        raise TableNotEmptyError(
            f"{RAW_TRADES.name} has rows; choose overwrite or append"
        )
    delivery = BOND_TRADES.receive(spark, data_dir)
    num_bad_records = (
        warehouse.replace(BAD_RECORDS, delivery.malformed)
        .agg(total("num_malformed"))
        .first()[0]
    )
    if num_bad_records > max_bad_records:
        raise DataQualityError(
            f"{num_bad_records} malformed trade records, but at most {max_bad_records} are allowed"
        )

    (warehouse.append if append else warehouse.replace)(RAW_TRADES, delivery.sound_rows)
    return publish_typed_trades(warehouse)


def build_load_report(trades_df: DataFrame) -> DataFrame:
    """Report row, bond and null counts and the date range per four-character date prefix, plus a 'total' row."""
    null_count_cols = {
        "null_yields": "yield_pct",
        "null_prices": "dollar_price",
        "null_cusips": "cusip",
    }
    with_year_df = trades_df.withColumns(
        {
            "year_label": left("trade_date", lit(4)),
            "date": parse_trade_date("trade_date"),
        }
    )
    per_bond_df = with_year_df.groupBy("year_label", "cusip").agg(
        count("*").alias("num_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        *(
            count_if(col(column).isNull()).alias(name)
            for name, column in null_count_cols.items()
        ),
    )
    with_total_df = per_bond_df.withColumn(
        "year_label", explode(array("year_label", lit("total")))
    )
    empty_total_df = trades_df.sparkSession.sql("SELECT 'total' AS year_label")
    return (
        union_by_name([with_total_df.filter("year_label != ''"), empty_total_df])
        .groupBy("year_label")
        .agg(
            total("num_rows").alias("num_rows"),
            count_distinct("cusip").alias("num_cusips"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
            *(total(name).alias(name) for name in null_count_cols),
        )
    )


def bond_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality report for loaded trades, grouped by raw year prefix to expose malformed dates."""
    return build_load_report(BOND_TRADES.read(spark, data_dir))
