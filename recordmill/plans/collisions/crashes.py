"""Jobs that publish and summarize the crash and vehicle tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    size,
    struct,
    upper,
)

from recordmill.functions.cleaning import RecodeRule, compose_rules, recode, zero_pad
from recordmill.functions.expressions import any_of, explode_alternatives
from recordmill.functions.parsing import combine_date_and_time
from recordmill.operators.frames import with_columns_once
from recordmill.operators.quality import observe_rule_counts
from recordmill.operators.ranking import find_duplicate_keys, top_rows
from recordmill.plans.collisions import reports
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.raw_tables import COLLISIONS, MAP_SHAPES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

# Rules that normalize truncated and variant spellings of vehicle types, applied in order.
VEHICLE_TYPE_RULES: tuple[RecodeRule, ...] = (
    (("AMB", "AMBUL"), "AMBULANCE"),
    (("BIKE",), "BICYCLE"),
    (("FB", "BOX"), "BOX TRUCK"),
    (("SCHOOL BUS",), "BUS"),
    (("FIRE", "FIRET"), "FIRE TRUCK"),
    (("FIRE TRUCK",), "FIRETRUCK"),
    (("PK",), "PICK-UP TRUCK"),
    (("4 DR SEDAN",), "SEDAN"),
    (("OTHER", "UNK", "UNK,"), "UNKNOWN"),
)

CRASHES = Table(
    "crashes",
    "Road crashes whose reports are consistent and can be placed on the map.",
    {
        "unique_key": "The report's id.",
        "date_time": "When the crash happened, on the local clock.",
        "latitude": "Degrees north.",
        "longitude": "Degrees east.",
        "zipcode": "The ZIP code found on the map, else the reported one.",
        "neighborhood": "The neighborhood found on the map.",
        "borough": "The borough of that neighborhood.",
        **{
            name: f"The number of {name.replace('_', ' ')}."
            for name in reports.COUNT_COLUMNS
        },
        "on_street_name": "The street of the crash.",
        "cross_street_name": "The nearest crossing street.",
        "off_street_name": "The address, for a crash away from a street.",
        "reported_zipcode": "The ZIP code as written in the report.",
        "reported_borough": "The borough as written in the report.",
    },
    primary_key=("unique_key",),
    required=("date_time", "latitude", "longitude", *reports.COUNT_COLUMNS),
)
VEHICLES = Table(
    "crash_vehicles",
    "The vehicles involved in published crashes.",
    {
        "unique_key": "The crash.",
        "vehicle": "The vehicle's number within the crash, from 1.",
        "cause": "What this vehicle contributed to the crash, in upper case.",
        "vehicle_type": "The canonical type of the vehicle.",
    },
    references=(CRASHES,),
)
RETENTION = "crash_retention"


def enrich_reports(raw_reports: DataFrame, shapes: DataFrame) -> DataFrame:
    """Parse and geocode every report, adding the columns required by `build_exclusion_rules`."""
    duplicate_ids = find_duplicate_keys(raw_reports, "collision_id").withColumn(
        "id_repeats", lit(True)
    )
    crash_timestamp = combine_date_and_time(
        "crash_date", "crash_time", reports.DATE_LAYOUT, reports.TIME_LAYOUT
    )
    parsed_reports = reports.with_coordinates(
        reports.with_counts(with_columns_once(raw_reports, date_time=crash_timestamp))
    )
    return reports.geocode_points(
        parsed_reports.join(duplicate_ids, "collision_id", "left"), shapes
    )


def build_exclusion_rules() -> dict[str, Column]:
    """Return the named conditions that exclude a report from publishing. A report may match several."""
    return {
        "no_id": col("collision_id").isNull(),
        "repeated_id": col("id_repeats").isNotNull(),
        "unreadable_time": col("date_time").isNull(),
        "injured_sum": reports.has_sum_mismatch("injured"),
        "killed_sum": reports.has_sum_mismatch("killed"),
        "no_vehicle": col("num_vehicles") == 0,
        "vehicle_numbering": col("num_vehicles") != col("last_slot"),
        "no_neighborhood": size("in_neighborhood") == 0,
        "ambiguous_place": (size("in_neighborhood") > 1) | (size("in_zip") > 1),
    }


def is_kept() -> Column:
    return ~any_of(build_exclusion_rules().values())


def build_crash_rows(valid_reports: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project reports onto the crash table schema. Geocoded locations take precedence over reported ones."""
    neighborhood = get("in_neighborhood", 0)
    column_mapping = {
        "unique_key": col("collision_id"),
        "latitude": col("y"),
        "longitude": col("x"),
        "zipcode": zero_pad(coalesce(get("in_zip", 0)["geo_code"], "zip_code"), 5),
        "neighborhood": neighborhood["shape_name"],
        "borough": neighborhood["boro_name"],
        "reported_zipcode": col("zip_code"),
        "reported_borough": col("borough"),
    }
    return valid_reports.select(
        *(column_mapping.get(name, col(name)).alias(name) for name in CRASHES.columns),
        *extra_columns,
    )


def build_vehicle_rows(
    valid_reports: DataFrame, type_rules: Sequence[RecodeRule] = VEHICLE_TYPE_RULES
) -> DataFrame:
    """Unpivot populated vehicle slots into rows, uppercase the cause and type, and recode the type."""
    slots = (
        {"vehicle": slot} | reports.slot_columns(slot) for slot in reports.VEHICLE_SLOTS
    )
    return (
        valid_reports.select(
            col("collision_id").alias("unique_key"), explode_alternatives(slots)
        )
        .dropna(how="all", subset=["cause", "vehicle_type"])
        .withColumns({"cause": upper("cause"), "vehicle_type": upper("vehicle_type")})
        .withColumn("vehicle_type", recode("vehicle_type", compose_rules(type_rules)))
    )


def _load_enriched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_reports(
        COLLISIONS.read(spark, data_dir), MAP_SHAPES.read(spark, data_dir)
    )


def collisions_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean, validate and geocode crash reports, publish the valid ones, and report exclusion counts per rule."""
    warehouse = warehouse or Warehouse.scratch(spark)
    observed_reports, rule_counts = observe_rule_counts(
        _load_enriched_reports(spark, data_dir),
        build_exclusion_rules() | {"rows_kept": is_kept()},
    )
    crashes = warehouse.replace(
        CRASHES, build_crash_rows(observed_reports.filter(is_kept()))
    )
    warehouse.report(
        RETENTION, "Crash reports read, excluded per reason, and kept.", rule_counts.get
    )
    return crashes


def collision_vehicles_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    type_rules: Sequence[RecodeRule] = VEHICLE_TYPE_RULES,
) -> DataFrame:
    """Publish the vehicle table together with the crash table so that the two stay consistent."""
    vehicle_columns = [
        column
        for slot in reports.VEHICLE_SLOTS
        for column in reports.slot_columns(slot).values()
    ]
    valid_crashes = materialize(
        build_crash_rows(
            _load_enriched_reports(spark, data_dir).filter(is_kept()),
            col("collision_id"),
            *vehicle_columns,
        )
    )
    tables = {
        CRASHES: valid_crashes.select(*CRASHES.columns),
        VEHICLES: build_vehicle_rows(valid_crashes, type_rules),
    }
    return (warehouse or Warehouse.scratch(spark)).replace_together(tables)[VEHICLES]


def collision_cause_type_crosstab(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Cross-tabulate the most frequent crash causes against the most frequent vehicle types, including zero counts."""
    vehicles = build_vehicle_rows(
        _load_enriched_reports(spark, data_dir).filter(is_kept())
    )
    pair_counts = materialize(
        vehicles.groupBy("cause", "vehicle_type").agg(count("*").alias("num_vehicles"))
    )

    def build_top_values_subquery(column_name: str, rank_column: str) -> Column:
        totals = (
            pair_counts.dropna(subset=column_name)
            .groupBy(column_name)
            .agg(F.sum("num_vehicles").alias("total"))
        )
        ranked = top_rows(totals, [desc("total"), column_name], top, rank_column)
        return ranked.agg(collect_list(struct(column_name, rank_column))).scalar()

    axes = spark.range(1).select(
        build_top_values_subquery("cause", "cause_rank").alias("causes"),
        build_top_values_subquery("vehicle_type", "type_rank").alias("types"),
    )
    grid = axes.select("types", inline("causes")).select(
        "cause", "cause_rank", inline("types")
    )
    return grid.join(pair_counts, ["cause", "vehicle_type"], "left").fillna(
        0, ["num_vehicles"]
    )


def collision_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution and mean of the number of vehicles per published crash."""
    distribution, totals = materialize_with_metrics(
        _load_enriched_reports(spark, data_dir)
        .filter(is_kept())
        .groupBy("num_vehicles")
        .agg(count("*").alias("num_collisions")),
        crashes=F.sum("num_collisions"),
        vehicles=F.sum(col("num_vehicles") * col("num_collisions")),
    )
    total_crashes = lit(totals["crashes"]).cast("double")
    return distribution.withColumns(
        {
            "share": col("num_collisions") / total_crashes,
            "overall_mean": lit(totals["vehicles"]) / total_crashes,
        }
    )


def collision_deadliest_days(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the (date, borough) pairs with the most fatalities, breaking ties by number of injuries."""
    crashes = build_crash_rows(
        _load_enriched_reports(spark, data_dir).filter(is_kept())
    )
    daily_totals = crashes.groupBy(
        col("date_time").cast("date").alias("crash_date"), "borough"
    ).agg(
        F.sum("persons_injured").alias("total_injured"),
        F.sum("persons_killed").alias("total_killed"),
    )
    sort_order = [
        desc("total_killed"),
        desc("total_injured"),
        "crash_date",
        asc_nulls_last("borough"),
    ]
    return top_rows(daily_totals, sort_order, top)
