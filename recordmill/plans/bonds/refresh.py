"""End-to-end bond warehouse refresh: source files, yearly extracts, the raw table, its views and the market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    spark_partition_id,
    when,
)

from recordmill.errors import DataQualityError
from recordmill.functions.expressions import total
from recordmill.plans.bonds import ingest
from recordmill.plans.bonds.activity import is_active, publish_statistics
from recordmill.plans.bonds.trades import is_dealer_trade, parse_trade_date
from recordmill.sources.folders import Folder
from recordmill.sources.raw_tables import BOND_TRADES
from recordmill.sources.warehouse import Warehouse

MERGED_EXTRACTS = "bond_trade_merged_extracts"

_COUNT_COLUMNS = ["num_trades", "null_prices", "null_yields"]


def build_market_report(trades_df: DataFrame) -> DataFrame:
    """Count trades, bonds and active bonds per trade year, plus a grand total row with a null year.

    `trades_df` must contain merged records, which all have a valid year. Every row counts as a trade,
    but only rows with a CUSIP and a parseable date contribute to the bond metrics.
    """
    trade_date = when(col("cusip").isNotNull(), parse_trade_date("trade_date"))
    daily_df = trades_df.groupBy(
        "cusip", ingest.trade_year().alias("trade_year"), trade_date.alias("day")
    ).agg(
        count("*").alias("num_trades"),
        count_if(col("dollar_price").isNull()).alias("null_prices"),
        count_if(col("yield_pct").isNull()).alias("null_yields"),
        count_if(is_dealer_trade()).alias("d_trades"),
    )
    # One row per bond and day bounds the skew, so a single task can aggregate a bond's yearly and overall totals.
    with_total_df = daily_df.repartition("cusip").withColumn(
        "trade_year", explode(array("trade_year", lit(None)))
    )
    count_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    per_bond_df = with_total_df.groupBy("trade_year", "cusip").agg(
        *count_aggs,
        total(when(col("day").isNotNull(), col("d_trades"))).alias("d_trades"),
        count("day").alias("num_dates_traded"),
        (count("day") / (datediff(F.max("day"), F.min("day")) + 1)).alias(
            "fraction_days_traded"
        ),
        F.min("day").alias("first_trade"),
        F.max("day").alias("last_trade"),
    )
    return per_bond_df.groupBy("trade_year").agg(
        *count_aggs,
        count("first_trade").alias("num_bonds"),
        count_if(is_active()).alias("active_bonds"),
        F.min("first_trade").alias("earliest_trade"),
        F.max("last_trade").alias("latest_trade"),
    )


def bond_market_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge source files into yearly extracts, reload the raw table and its views, and return the market report.

    Resent records are deduplicated and corrections are kept as separate versions, so the refresh is
    idempotent and gives the same result whether files are loaded incrementally or in one batch.
    If the row count read back from the extracts does not match, the existing raw table is left unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    merged_df = ingest.merge_delivery(warehouse, BOND_TRADES.read(spark, data_dir))
    rows_per_file_df = merged_df.groupBy(spark_partition_id(), "trade_year").count()
    num_trades, num_files = rows_per_file_df.agg(total("count"), count("*")).first()
    if not num_trades:
        raise DataQualityError(
            f"No trade line has a year from {ingest.FIRST_YEAR} to {ingest.LAST_YEAR}"
        )
    should_repartition = ingest.needs_repartition(num_trades, num_files)
    extracts_dir = Folder(
        spark,
        ingest.export_extracts(
            warehouse, MERGED_EXTRACTS, merged_df, gathered=should_repartition
        ),
    )

    extracts_df = spark.read.options(**ingest.EXTRACT_CSV_OPTIONS).csv(
        extracts_dir.pattern, BOND_TRADES.schema, mode="FAILFAST"
    )
    loaded_df = warehouse.replace(
        ingest.RAW_TRADES,
        extracts_df.select(*BOND_TRADES.columns),
        expected_rows=num_trades,
    )
    ingest.publish_typed_trades(warehouse)
    publish_statistics(warehouse, warehouse.qualified(ingest.RAW_TRADES.name))
    return build_market_report(loaded_df)
