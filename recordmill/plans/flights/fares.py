"""Route, carrier and airport statistics from a 10% sample of airline tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    stddev_samp,
    try_divide,
)

from recordmill.functions.expressions import round_half_away_from_zero
from recordmill.operators.ranking import top_per_group
from recordmill.sources.raw_tables import FARE_MARKETS
from recordmill.sources.warehouse import Warehouse

SAMPLE_EXPANSION_FACTOR = 10

ROUTE_PRICES = "route_ticket_prices"
AIRPORTS = "airports"

# Carrier codes '--' and '99' denote an unknown ticketing carrier and multiple carriers, respectively.
# Round to nine decimal places first so that exact halves round the same way regardless of summation order.
_ROUTE_PRICES_SQL = """
    SELECT
        origin,
        dest,
        carrier,
        round(mean_fare) AS fare,
        round(mean_per_mile, 3) AS fare_per_mile,
        passengers,
        round(mean_distance) AS distance
    FROM (
        SELECT
            origin,
            dest,
            tk_carrier AS carrier,
            round(try_divide(sum(passengers * mkt_fare), sum(passengers)), 9) AS mean_fare,
            round(try_divide(sum(try_divide(passengers * mkt_fare, mkt_distance)), sum(passengers)), 9)
                AS mean_per_mile,
            sum(passengers) AS passengers,
            round(avg(mkt_distance), 9) AS mean_distance
        FROM {markets}
        WHERE tk_carrier NOT IN ('--', '99')
        GROUP BY ALL
    )
    WHERE passengers > 20 AND round(mean_fare) > 50 AND round(mean_fare) < 5000
"""
_AIRPORTS_SQL = """
    SELECT DISTINCT airport, state, state_name
    FROM {markets}
    LATERAL VIEW stack(2, origin, origin_state, origin_state_name, dest, dest_state, dest_state_name) ends
        AS airport, state, state_name
"""


def estimated_passengers(alias: str = "estimated_passengers") -> Column:
    return (F.sum("passengers") * SAMPLE_EXPANSION_FACTOR).alias(alias)


def _mean_fare() -> Column:
    return round_half_away_from_zero(avg("mkt_fare"), 2).alias("avg_fare")


def _group_by_year_and_route(markets: DataFrame) -> GroupedData:
    return markets.filter(col("survey_year").isNotNull()).groupBy(
        "survey_year", "origin", "dest"
    )


def _rank_top_routes(routes: DataFrame, order_by: list[Column], top: int) -> DataFrame:
    order_by = [*order_by, asc_nulls_last("origin"), asc_nulls_last("dest")]
    ranked = top_per_group(routes, ["survey_year"], order_by, top, "route_rank")
    return ranked.select("survey_year", "route_rank", *routes.columns[1:])


def route_ticket_prices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a view of passenger-weighted fares per route and carrier, excluding low-volume markets and outliers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    query = _ROUTE_PRICES_SQL.format(markets=FARE_MARKETS.attach(warehouse, data_dir))
    return warehouse.define_view(
        ROUTE_PRICES, "Passenger-weighted fares per route and ticketing carrier.", query
    )


def airport_directory(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a view of origin and destination airports, with one row per distinct (airport, state, state_name)."""
    warehouse = warehouse or Warehouse.scratch(spark)
    query = _AIRPORTS_SQL.format(markets=FARE_MARKETS.attach(warehouse, data_dir))
    return warehouse.define_view(AIRPORTS, "Airports with their states.", query)


def fare_top_routes(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return each year's top directional routes by estimated passenger count."""
    routes = _group_by_year_and_route(FARE_MARKETS.read(spark, data_dir)).agg(
        estimated_passengers(), _mean_fare(), count("*").alias("num_tickets")
    )
    return _rank_top_routes(routes, [desc_nulls_last("estimated_passengers")], top)


def fare_carrier_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    quarter: int | None = None,
    tickets_above: int = 1000,
) -> DataFrame:
    """Compute paid-fare statistics for large ticketing carriers, optionally filtered by year and/or quarter."""
    paid_fares = FARE_MARKETS.read(spark, data_dir).filter("mkt_fare > 0")
    for column, filter_value in (("survey_year", year), ("survey_quarter", quarter)):
        paid_fares = (
            paid_fares
            if filter_value is None
            else paid_fares.filter(col(column) == filter_value)
        )
    carrier_stats = paid_fares.groupBy(col("tk_carrier").alias("carrier")).agg(
        count("*").alias("num_tickets"),
        _mean_fare(),
        round_half_away_from_zero(stddev_samp("mkt_fare"), 2).alias("fare_stddev"),
        estimated_passengers(),
    )
    return carrier_stats.filter(col("num_tickets") > tickets_above)


def airport_quarter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the destination count, estimated passengers and average fare per origin airport and quarter."""
    return (
        FARE_MARKETS.read(spark, data_dir)
        .filter(col("origin").isNotNull())
        .groupBy("origin", "survey_year", "survey_quarter")
        .agg(
            count_distinct("dest").alias("num_destinations"),
            estimated_passengers(),
            _mean_fare(),
        )
    )


def route_concentration(
    spark: SparkSession,
    data_dir: str,
    *,
    passengers_above: float = 100_000,
    top: int = 20,
) -> DataFrame:
    """Return each year's high-volume routes with the fewest competing carriers."""
    routes = (
        _group_by_year_and_route(FARE_MARKETS.read(spark, data_dir))
        .agg(
            count_distinct("tk_carrier").alias("num_carriers"),
            estimated_passengers("total_passengers"),
        )
        .filter(col("total_passengers") > passengers_above)
        .withColumn(
            "passengers_per_carrier",
            F.round(try_divide("total_passengers", "num_carriers")),
        )
    )
    return _rank_top_routes(
        routes, [asc("num_carriers"), desc("total_passengers")], top
    )
