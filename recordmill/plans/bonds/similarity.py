"""Bond similarity based on the correlation of daily interdealer prices or yields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    unix_date,
    when,
)

from recordmill.operators.correlation import correlate_with_targets, correlation_matrix
from recordmill.operators.frames import union_by_name
from recordmill.operators.joins import broadcast_if_small
from recordmill.operators.ranking import top_per_group
from recordmill.plans.bonds.trades import (
    filter_dated_trades,
    is_dealer_trade,
    get_most_traded,
    parse_trade_date,
)
from recordmill.scratch import materialize
from recordmill.sources.raw_tables import BOND_TRADES


def build_daily_series(trades: DataFrame, measure: str = "dollar_price") -> DataFrame:
    """Aggregate dealer trades by bond (`key`) and day (`period`) into the mean measure (`value`) and trade `count`."""
    valid_trades = filter_dated_trades(
        trades.filter(is_dealer_trade() & col(measure).isNotNull())
    )
    daily_groups = valid_trades.groupBy(
        col("cusip").alias("key"), col("trade_date").alias("period")
    )
    # Averaging identical prices introduces floating-point error, which would give a constant series nonzero variance.
    mean = when(F.min(measure) == F.max(measure), F.min(measure)).otherwise(
        avg(measure)
    )
    return daily_groups.agg(mean.alias("value"), count("*").alias("count"))


def _get_most_traded_cusips(series: DataFrame, limit: int) -> list[str]:
    return get_most_traded(
        series.groupBy(col("key").alias("cusip")).agg(F.sum("count").alias("count")),
        limit,
    )


def bond_price_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    cusips: Sequence[str] | None = None,
    measure: str = "dollar_price",
    min_common_days: int = 50,
) -> DataFrame:
    """Compute pairwise correlations of daily bond series, by default for the 500 bonds with the most dealer trades."""
    series = build_daily_series(BOND_TRADES.read(spark, data_dir), measure)
    if cusips is None:
        series = materialize(series)
        cusips = _get_most_traded_cusips(series, 500)
    selected_series = series.filter(col("key").isin(*cusips)).select(
        "key", unix_date("period").alias("period"), "value"
    )
    matrix = correlation_matrix(selected_series, len(cusips), min_common_days)
    return matrix.toDF("cusip_a", "cusip_b", "common_days", "correlation")


def find_similar_peers(
    series: DataFrame,
    cusips: Sequence[str],
    num_peers: int,
    min_overlap: float,
    min_common_days: int,
) -> DataFrame:
    """Rank the most correlated peers of each target bond, with the target itself at rank 0.

    A peer must share at least a `min_overlap` fraction of the target's trading days, and at least `min_common_days`.
    """
    target_days = count("*").over(Window.partitionBy("key")).alias("own_days")
    targets = broadcast_if_small(
        series.filter(col("key").isin(*cusips)).select(
            "key", "period", "value", target_days
        )
    )
    target_day_counts = targets.select(
        col("key").alias("target"), "own_days"
    ).distinct()
    # Safe to broadcast: `target_day_counts` has one row per target bond.
    correlations = correlate_with_targets(series, targets).join(
        broadcast(target_day_counts), "target"
    )
    required_days = greatest(floor(col("own_days") * min_overlap), lit(min_common_days))
    candidates = correlations.filter(
        (col("common_periods") >= required_days) & col("correlation").isNotNull()
    )
    # Round so that equal correlations tie regardless of floating-point summation order.
    ranked = top_per_group(
        candidates,
        ["target"],
        [F.round("correlation", 12).desc(), "key"],
        num_peers,
        "peer_rank",
    )
    columns = ["cusip", "peer_rank", "peer_cusip", "similarity", "common_days"]
    return union_by_name(
        [
            ranked.select(
                "target", "peer_rank", "key", "correlation", "common_periods"
            ).toDF(*columns),
            target_day_counts.select(
                "target", lit(0), "target", lit(1.0), "own_days"
            ).toDF(*columns),
        ]
    )


def bond_similar_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    cusips: Sequence[str] | None = None,
    measure: str = "dollar_price",
    peers: int = 10,
    min_overlap: float = 0.25,
    min_common_days: int = 100,
) -> DataFrame:
    """Search all bonds for the most correlated peers of `cusips`, by default the ten with the most dealer trades."""
    trades = BOND_TRADES.read(spark, data_dir)
    series = materialize(build_daily_series(trades, measure))
    cusips = _get_most_traded_cusips(series, 10) if cusips is None else cusips
    ranked_peers = broadcast_if_small(
        find_similar_peers(series, cusips, peers, min_overlap, min_common_days)
    )
    details = (
        trades.withColumnRenamed("cusip", "peer_cusip")
        .join(ranked_peers, "peer_cusip", "left_semi")
        .groupBy("peer_cusip")
        .agg(
            F.min("security_description").alias("security_description"),
            F.min("coupon").alias("coupon"),
            F.min(parse_trade_date("maturity_date")).alias("maturity_date"),
        )
    )
    return details.join(ranked_peers, "peer_cusip").select(
        *ranked_peers.columns, *details.columns[1:]
    )
