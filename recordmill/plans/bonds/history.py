"""Bond price and yield time series, and lookups by CUSIP."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, stddev_samp, year

from recordmill.operators.frames import with_columns_once
from recordmill.operators.ranking import top_per_group
from recordmill.plans.bonds.trades import (
    filter_dated_trades,
    is_dealer_trade,
    get_most_traded,
    parse_trade_date,
)
from recordmill.sources.raw_tables import BOND_TRADES


def compute_daily_history(trades_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of dealer prices and yields per bond and day.

    A trade may have a price but no yield, or vice versa.
    """
    return (
        filter_dated_trades(trades_df.filter(is_dealer_trade()))
        .groupBy("cusip", "trade_date")
        .agg(
            avg("dollar_price").alias("avg_price"),
            stddev_samp("dollar_price").alias("stddev_price"),
            avg("yield_pct").alias("avg_yield"),
            stddev_samp("yield_pct").alias("stddev_yield"),
            count("*").alias("num_trades"),
        )
    )


def pivot_history_by_bond(
    trades_df: DataFrame, cusips: Sequence[str], measure: str = "avg_price"
) -> DataFrame:
    """Pivot one measure from `compute_daily_history` to one row per date and one column per CUSIP."""
    history_df = compute_daily_history(trades_df.filter(col("cusip").isin(*cusips)))
    return (
        history_df.groupBy("trade_date")
        .pivot("cusip", list(cusips))
        .max(measure)
        .orderBy("trade_date")
    )


def bond_daily_history(
    spark: SparkSession,
    data_dir: str,
    *,
    side_by_side: Sequence[str] | None = None,
    measure: str = "avg_price",
) -> DataFrame:
    """Compute each bond's daily price and yield history from inter-dealer trades.

    If `side_by_side` lists CUSIPs, return `measure` pivoted to one row per date and one column per CUSIP instead.
    """
    trades_df = BOND_TRADES.read(spark, data_dir)
    return (
        compute_daily_history(trades_df)
        if side_by_side is None
        else pivot_history_by_bond(trades_df, side_by_side, measure)
    )


def bond_yield_curve(
    spark: SparkSession, data_dir: str, *, max_years: int = 30
) -> DataFrame:
    """Compute the mean yield by trade date and years to maturity (maturity year minus trade year)."""
    with_yield_df = BOND_TRADES.read(spark, data_dir).filter(
        col("yield_pct").isNotNull()
    )
    parsed_df = with_columns_once(
        with_yield_df,
        trade_date=parse_trade_date("trade_date"),
        maturity_date=parse_trade_date("maturity_date"),
    )
    return (
        parsed_df.withColumn(
            "years_to_maturity", year("maturity_date") - year("trade_date")
        )
        .filter(col("years_to_maturity").between(0, max_years))
        .groupBy("trade_date", "years_to_maturity")
        .agg(avg("yield_pct").alias("avg_yield"), count("*").alias("num_trades"))
    )


def get_security_details(
    trades_df: DataFrame, cusips: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct descriptions and terms for `cusips`, or for all bonds if None."""
    date_cols = (
        parse_trade_date(name).alias(name) for name in ("dated_date", "maturity_date")
    )
    filtered_df = trades_df.filter(
        col("cusip").isNotNull() if cusips is None else col("cusip").isin(*cusips)
    )
    return filtered_df.select(
        "cusip", "security_description", "coupon", *date_cols
    ).distinct()


def bond_security_details(
    spark: SparkSession, data_dir: str, *, cusips: Sequence[str] | None = None
) -> DataFrame:
    """Look up the distinct descriptions and terms of each bond, optionally filtered to `cusips`."""
    return get_security_details(BOND_TRADES.read(spark, data_dir), cusips)


def get_security_description(trades_df: DataFrame, cusip: str) -> str | None:
    """Return the bond's lexicographically first description, or None if it has none."""
    return (
        get_security_details(trades_df, [cusip])
        .agg(F.min("security_description"))
        .first()[0]
    )


def get_recent_trades(
    trades_df: DataFrame, cusips: Sequence[str], since: dt.date, per_bond: int
) -> DataFrame:
    """Return the latest `per_bond` trades for each CUSIP on or after `since`.

    Filter values are bound as query parameters, never interpolated into the SQL.
    """
    cusip_params = {f"cusip_{i}": cusip for i, cusip in enumerate(cusips)}
    placeholders = ", ".join(f":{name}" for name in cusip_params) or "NULL"
    filtered_df = trades_df.sparkSession.sql(
        f"SELECT * FROM {{trades}} WHERE cusip IN ({placeholders}) AND trade_date >= :since",
        args={**cusip_params, "since": since},
        trades=filter_dated_trades(trades_df),
    )
    newest_first = [desc("trade_date"), desc("source_file"), desc("line_no")]
    return top_per_group(
        filtered_df, ["cusip"], newest_first, per_bond, "recency"
    ).select(
        "cusip",
        "recency",
        "trade_date",
        "yield_pct",
        "dollar_price",
        "par_traded",
        "source_file",
        "line_no",
    )


def bond_recent_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    cusips: Sequence[str] | None = None,
    since: dt.date = dt.date(2020, 1, 1),
    per_bond: int = 100,
) -> DataFrame:
    """Look up the latest trades for `cusips`, defaulting to the ten bonds with the most trade records."""
    trades_df = BOND_TRADES.read(spark, data_dir)
    cusips = (
        get_most_traded(trades_df.groupBy("cusip").count(), 10)
        if cusips is None
        else cusips
    )
    return get_recent_trades(trades_df, cusips, since, per_bond)
