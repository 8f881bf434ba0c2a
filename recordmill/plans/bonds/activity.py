"""Per-bond trading activity metrics and their distribution across the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, desc

from recordmill.operators.distributions import describe_numbers, histogram
from recordmill.operators.ranking import number_rows, top_rows
from recordmill.plans.bonds.trades import date_sql, filter_dated_trades, is_dealer_trade
from recordmill.scratch import materialize
from recordmill.sources.raw_tables import BOND_TRADES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

MEASURES = [
    "num_trades",
    "d_trades",
    "num_dates_traded",
    "days_available",
    "fraction_days_traded",
]
QUANTILES = {
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "q80": 0.8,
    "q90": 0.9,
    "q95": 0.95,
    "q98": 0.98,
    "q99": 0.99,
    "q999": 0.999,
}

# Exclusive lower bounds on an active bond's dealer trades, trading days and fraction of days traded.
DEALER_TRADES_ABOVE = 100
DATES_ABOVE = 10
FRACTION_ABOVE = 0.1

STATISTICS_VIEW = "bond_statistics"
MARKET_SUMMARY = Table(
    "bond_market_summary",
    "The numbers of bonds and active bonds, and the span of their trades.",
)
MOST_TRADED = Table("bond_most_traded", "The ten bonds with most trades.")
UNIVERSE = Table(
    "bond_active_universe", "Bonds that trade often enough for time-series work."
)

# Pre-aggregate by bond, trade date and bond terms in a single scan, before parsing dates.
# This also keeps strings out of the first aggregate functions, where they would force a sort-based aggregation.
_STATISTICS_SQL = """
    WITH lines AS (
        SELECT
            cusip,
            trade_date AS date_text,
            security_description,
            maturity_date,
            dated_date,
            min(coupon) AS coupon,
            count(*) AS trades,
            count_if(trade_type_indicator = 'D') AS d_trades,
            count_if(trade_type_indicator = 'P') AS p_trades,
            count_if(trade_type_indicator = 'S') AS s_trades,
            struct(count(dollar_price) AS n, avg(dollar_price) AS mean, var_pop(dollar_price) AS variance) AS prices,
            struct(count(yield_pct) AS n, avg(yield_pct) AS mean, var_pop(yield_pct) AS variance) AS yields
        FROM {source}
        WHERE cusip IS NOT NULL
        GROUP BY ALL
    ),
    days AS (SELECT *, explode(array({date_text})) AS trade_date FROM lines)
    SELECT
        cusip,
        min(security_description) AS security_description,
        min({maturity_date}) AS maturity_date,
        min({dated_date}) AS dated_date,
        min(coupon) AS coupon,
        sum(trades) AS num_trades,
        sum(d_trades) AS d_trades,
        sum(p_trades) AS p_trades,
        sum(s_trades) AS s_trades,
        bigint(size(collect_set(trade_date))) AS num_dates_traded,
        min(trade_date) AS first_trade,
        max(trade_date) AS last_trade,
        datediff(last_trade, first_trade) + 1 AS days_available,
        num_dates_traded / days_available AS fraction_days_traded,
        try_divide(sum(prices.n * prices.mean), sum(prices.n)) AS avg_price,
        {price_deviation} AS stddev_price,
        try_divide(sum(yields.n * yields.mean), sum(yields.n)) AS avg_yield,
        {yield_deviation} AS stddev_yield,
        (num_trades - sum(prices.n)) / num_trades AS null_price_share,
        (num_trades - sum(yields.n)) / num_trades AS null_yield_share
    FROM days
    WHERE trade_date IS NOT NULL
    GROUP BY cusip
"""


def _pooled_stddev_sql(stats_col: str, overall_mean: str) -> str:
    """Build SQL for the overall sample standard deviation from per-group counts, means and variances.

    The between-group sum of squares is derived from covariances. This needs no second pass and, unlike
    subtracting sums of squares, is numerically stable when values are large and close together.
    """
    n, mean = f"{stats_col}.n", f"{stats_col}.mean"
    ss_within = f"sum({n} * {stats_col}.variance)"
    ss_between = f"count({mean}) * (covar_pop({n} * {mean}, {mean}) - {overall_mean} * covar_pop({n}, {mean}))"
    return f"sqrt(try_divide({ss_within} + greatest({ss_between}, 0), sum({n}) - 1))"


def is_active(
    dealer_trades_above: int = DEALER_TRADES_ABOVE,
    dates_above: int = DATES_ABOVE,
    fraction_above: float = FRACTION_ABOVE,
) -> Column:
    """Return a predicate for bonds that trade often enough for time-series analysis."""
    return (
        (col("d_trades") > dealer_trades_above)
        & (col("num_dates_traded") > dates_above)
        & (col("fraction_days_traded") > fraction_above)
    )


def compute_trading_activity(trades_df: DataFrame) -> DataFrame:
    """Compute each bond's trade and dealer trade counts, days traded, calendar span and fraction of days traded."""
    activity_df = (
        filter_dated_trades(trades_df)
        .groupBy("cusip")
        .agg(
            count("*").alias("num_trades"),
            count_if(is_dealer_trade()).alias("d_trades"),
            count_distinct("trade_date").alias("num_dates_traded"),
            (datediff(F.max("trade_date"), F.min("trade_date")) + 1).alias(
                "days_available"
            ),
        )
    )
    return activity_df.withColumn(
        "fraction_days_traded", col("num_dates_traded") / col("days_available")
    )


def publish_statistics(warehouse: Warehouse, source_table: str) -> DataFrame:
    """Replace the statistics view over a raw trades table and its two report tables, and return the view's rows."""
    date_exprs = {
        name: date_sql(name) for name in ("date_text", "maturity_date", "dated_date")
    }
    stddev_exprs = {
        f"{name}_deviation": _pooled_stddev_sql(f"{name}s", f"avg_{name}")
        for name in ("price", "yield")
    }
    query = _STATISTICS_SQL.format(source=source_table, **date_exprs, **stddev_exprs)
    stats_df = materialize(
        warehouse.define_view(
            STATISTICS_VIEW, "Counts, dates, prices and yields per bond.", query
        )
    )
    summary_df = stats_df.agg(
        count("*").alias("num_bonds"),
        count_if(is_active()).alias("active_bonds"),
        F.min("first_trade").alias("earliest_trade"),
        F.max("last_trade").alias("latest_trade"),
    )
    warehouse.replace_together(
        {
            MARKET_SUMMARY: summary_df,
            MOST_TRADED: top_rows(stats_df, [desc("num_trades"), "cusip"], 10),
        }
    )
    return stats_df


def bond_statistics_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the per-bond statistics view, a market summary and the ten most traded bonds."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return publish_statistics(warehouse, BOND_TRADES.attach(warehouse, data_dir))


def bond_active_universe(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    dealer_trades_above: int = DEALER_TRADES_ABOVE,
    dates_above: int = DATES_ABOVE,
    fraction_above: float = FRACTION_ABOVE,
) -> DataFrame:
    """Publish the bonds that trade often enough for time-series analysis, ranked by trade count."""
    activity_df = compute_trading_activity(BOND_TRADES.read(spark, data_dir))
    active_df = activity_df.filter(
        is_active(dealer_trades_above, dates_above, fraction_above)
    )
    ranked_df = number_rows(
        active_df.drop("days_available"), [desc("num_trades"), "cusip"], "activity_rank"
    )
    return (warehouse or Warehouse.scratch(spark)).replace(UNIVERSE, ranked_df)


def bond_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quantiles (up to p99.9) for each activity measure across all bonds."""
    stats_df = describe_numbers(
        compute_trading_activity(BOND_TRADES.read(spark, data_dir)), MEASURES, QUANTILES
    )
    return stats_df.withColumnsRenamed(
        {"column_name": "measure", "num_values": "num_bonds"}
    )


def bond_activity_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Compute the histogram and cumulative distribution of trades per bond."""
    trade_counts_df = (
        filter_dated_trades(BOND_TRADES.read(spark, data_dir))
        .groupBy("cusip")
        .agg(count("*").alias("num_trades"))
    )
    return histogram(trade_counts_df, "num_trades", bins).withColumnRenamed(
        "num_values", "num_bonds"
    )


def bond_trading_day_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Compute the histogram and cumulative distribution of trading days per bond."""
    activity_df = compute_trading_activity(BOND_TRADES.read(spark, data_dir))
    return histogram(activity_df, "num_dates_traded", bins).withColumnRenamed(
        "num_values", "num_bonds"
    )
