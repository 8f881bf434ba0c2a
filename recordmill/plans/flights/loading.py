"""Load and validate the quarterly ticket files and the city-pair fare report."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from recordmill.errors import PartialRunError
from recordmill.functions.cleaning import holds
from recordmill.functions.expressions import total
from recordmill.functions.parsing import build_column_parsers
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import broadcast_if_small
from recordmill.plans.flights.fares import estimated_passengers
from recordmill.scratch import materialize_with_metrics
from recordmill.sources.landed import open_landed
from recordmill.sources.raw_tables import FARE_MARKETS
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPECTED_ROW_COUNT_RANGE = (10_000, 10_000_000)
CRITICAL_COLUMNS = ("origin", "dest", "passengers", "mkt_fare")

MARKETS = Table(
    "fare_markets",
    "One direction of each ticket in a 10% sample of air fares.",
    {
        "mkt_id": "This direction of the ticket.",
        "itin_id": "The ticket.",
        "mkt_coupons": "The number of flights in this direction.",
        "survey_year": "The year of travel.",
        "survey_quarter": "The quarter of travel, 1 to 4.",
        "origin": "The first airport.",
        "origin_state": "The code of its state.",
        "origin_state_name": "The name of its state.",
        "dest": "The last airport.",
        "dest_state": "The code of its state.",
        "dest_state_name": "The name of its state.",
        "airport_group": "All airports on the way, joined by colons.",
        "tk_carrier": "The airline that sold the ticket; '--' or '99' if unknown or several.",
        "op_carrier": "The airline that flew.",
        "bulk_fare": "1 for a fare sold in bulk.",
        "passengers": "Sampled passengers; ten times as many flew.",
        "mkt_fare": "Dollars per passenger for this direction.",
        "mkt_distance": "Miles travelled.",
        "source_file": "The delivery that brought the row.",
    },
    partition_by=("survey_year",),
    cluster_by=("origin", "dest", "survey_quarter"),
    appendable=True,
)
SUSPECT_FILES = Table(
    "fare_suspect_files",
    "Fare files that were loaded although they fail a check.",
    appendable=True,
)
MALFORMED_FILES = Table(
    "fare_malformed_files",
    "Every fare file of the latest run that has malformed records.",
    {
        "num_malformed": "The records that were not loaded.",
        "rejected": "Whether the whole file stayed out.",
    },
)

# Schema of the city-pair report: column name -> (data type, description).
_CITY_PAIR_COLUMNS = {
    "year": ("int", "The year of travel."),
    "quarter": ("int", "The quarter of travel, 1 to 4."),
    "citymarketid_1": ("string", "The id of the first city's group of airports."),
    "citymarketid_2": ("string", "The id of the second city's group of airports."),
    "city1": ("string", "The first city."),
    "city2": ("string", "The second city."),
    "nsmiles": ("double", "Miles of a nonstop flight."),
    "passengers": ("double", "Passengers per day, in both directions."),
    "fare": ("double", "The mean fare in dollars."),
    "carrier_lg": ("string", "The airline with most passengers."),
    "large_ms": ("double", "Its share of the passengers."),
    "fare_lg": ("double", "Its mean fare."),
    "carrier_low": ("string", "The airline with the lowest mean fare."),
    "lf_ms": ("double", "Its share of the passengers."),
    "fare_low": ("double", "Its mean fare."),
    "table_1_flag": ("string", "1 if the pair is among the largest markets."),
}
CITY_PAIRS = Table(
    "city_pair_fares",
    "Quarterly fares and traffic between pairs of cities.",
    {"file_path": "The file that brought the row.", "line_no": "Its line in that file."}
    | {name: description for name, (_, description) in _CITY_PAIR_COLUMNS.items()},
    counted=True,
)


def run_file_checks(markets: DataFrame) -> DataFrame:
    """Run data quality checks on each source file.

    A file passes if its row count is in the expected range, no critical column is entirely null,
    its year and quarter match the file name, and no passenger count is negative.
    """
    row_count, (min_rows, max_rows) = count("*"), EXPECTED_ROW_COUNT_RANGE

    def has_period_mismatch(column: str, group_index: int) -> Column:
        expected = regexp_extract(
            "source_file", r"\A([0-9]{4})_Q([0-9])\.csv\z", group_index
        ).try_cast("int")
        all_rows_match = (
            (count(column) == row_count)
            & (F.min(column) == expected)
            & (F.max(column) == expected)
        )
        return expected.isNull() | ((count(column) > 0) & ~holds(all_rows_match))

    checks = markets.groupBy("source_file").agg(
        row_count.alias("num_rows"),
        when(row_count < min_rows, "low")
        .when(row_count > max_rows, "high")
        .otherwise("ok")
        .alias("size_check"),
        concat_ws(
            ",", *(when(count(name) == 0, name) for name in CRITICAL_COLUMNS)
        ).alias("empty_columns"),
        has_period_mismatch("survey_year", 1).alias("year_mismatch"),
        has_period_mismatch("survey_quarter", 2).alias("quarter_mismatch"),
        count_if(col("passengers") < 0).alias("negative_passengers"),
    )
    failure_condition = "size_check != 'ok' OR empty_columns != '' OR year_mismatch OR quarter_mismatch OR negative_passengers > 0"
    return checks.withColumn("passed", ~expr(failure_condition))


def fare_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each quarterly fare file before it is loaded."""
    return run_file_checks(FARE_MARKETS.read(spark, data_dir))


def load_new_files(warehouse: Warehouse, markets: DataFrame) -> None:
    """Atomically append files not yet in the table. Files that fail a check are recorded but still loaded."""
    new_rows = warehouse.not_stored(MARKETS, markets, "source_file")
    is_suspect = ~col("passed")
    checks, metrics = materialize_with_metrics(
        run_file_checks(new_rows), rows=total("num_rows"), suspect=count_if(is_suspect)
    )
    if metrics["rows"]:
        warehouse.append(MARKETS, new_rows, expected_rows=metrics["rows"])
    if metrics["suspect"]:
        log.warning(
            "%d fare files fail a check; see %s", metrics["suspect"], SUSPECT_FILES.name
        )
        warehouse.append(SUSPECT_FILES, checks.filter(is_suspect))


def fare_markets_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    max_malformed: int = 100,
) -> DataFrame:
    """Incrementally load new quarterly files and summarize the table by file and quarter.

    Malformed records are skipped and counted per file. A file with more than `max_malformed` of them
    is rejected, and `PartialRunError` is raised after the remaining files are loaded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    batch = FARE_MARKETS.receive(spark, data_dir)
    malformed_files = batch.malformed.withColumn(
        "rejected", col("num_malformed") > max_malformed
    )
    rejected_files = (
        warehouse.replace(MALFORMED_FILES, malformed_files)
        .filter("rejected")
        .select("source_file")
    )
    if num_rejected := rejected_files.count():
        accepted_rows = batch.sound_rows.join(
            broadcast_if_small(rejected_files), "source_file", "left_anti"
        )
        load_new_files(warehouse, accepted_rows.select(*batch.rows.columns))
        first_rejected = rejected_files.agg(F.min("source_file")).first()[0]
        raise PartialRunError(
            f"{num_rejected} fare files were not loaded, from {first_rejected} on; {MALFORMED_FILES.name} lists all"
        )
    load_new_files(warehouse, batch.sound_rows)
    return (
        warehouse.read(MARKETS, batch.rows.schema)
        .groupBy("source_file", "survey_year", "survey_quarter")
        .agg(
            count("*").alias("num_rows"),
            count_distinct("itin_id").alias("num_tickets"),
            estimated_passengers(),
        )
    )


def _normalize_column_name(header: Column) -> Column:
    return lower(regexp_replace(translate(header, " ", "_"), r"\W", ""))


def city_pair_fares_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the city-pair fare report with normalized column names and numeric types.

    Unparseable numbers, such as '$120.50', become null.
    """
    column_types = {
        name: data_type for name, (data_type, _) in _CITY_PAIR_COLUMNS.items()
    }
    records = open_landed(spark, data_dir, "city_pairs").records(
        list(column_types), _normalize_column_name
    )
    parsed = with_columns_once(records, **build_column_parsers(column_types))
    return (warehouse or Warehouse.scratch(spark)).replace(CITY_PAIRS, parsed)
