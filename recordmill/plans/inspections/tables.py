"""Normalize the inspection log into four tables and compute rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    replace,
    sort_array,
)

from recordmill.errors import DataQualityError
from recordmill.functions.parsing import to_number
from recordmill.operators.quality import observe_rule_counts
from recordmill.operators.ranking import first_per_key, number_rows, top_rows
from recordmill.plans.inspections.rules import (
    TYPE_PREFIX,
    is_deleted,
    read_inspection_log,
)
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

INSPECTION_KEY = ["camis", "inspection_date"]
RESULT_COLUMNS = ["inspection_type", "action_taken", "score", "grade"]
_VIOLATION_COLUMNS = ["violation_code", "violation_description", "critical_flag"]

RESTAURANTS = Table(
    "restaurants",
    "Inspected restaurants, as described at their latest inspection.",
    {
        "camis": "The restaurant's permit number.",
        "dba": "The name it trades under.",
        "building": "The house number.",
        "street": "The street.",
        "zipcode": "The ZIP code.",
        "boro": "The borough.",
        "phone": "The telephone number.",
        "cuisine_description": "The cuisine.",
        "latitude": "Degrees north.",
        "longitude": "Degrees east.",
        "community_board": "The community board.",
        "council_district": "The council district.",
        "census_tract": "The census tract.",
        "nta": "The neighborhood's code.",
    },
    primary_key=("camis",),
)
ROUTINE_INSPECTIONS = Table(
    "inspections",
    "Routine inspections, at most one per restaurant and day.",
    {
        "inspection_id": "A number that rises with the date.",
        "camis": "The restaurant.",
        "inspection_date": "The day of the visit.",
        "inspection_type": "Initial inspection or re-inspection.",
        "action_taken": "The outcome.",
        "score": "Penalty points; lower is better.",
        "grade": "A up to 13 points, B up to 27, C beyond; null if none was given.",
    },
    primary_key=("inspection_id",),
    references=(RESTAURANTS,),
)
VIOLATION_CODES = Table(
    "violation_codes",
    "What each violation code means.",
    {
        "violation_code": "The code.",
        "description": "The rule that was broken.",
        "critical": "Whether it endangers health.",
    },
    primary_key=("violation_code",),
)
VIOLATIONS = Table(
    "violations",
    "The violations cited at each inspection.",
    {"inspection_id": "The inspection.", "violation_code": "The violation."},
    primary_key=("inspection_id", "violation_code"),
    references=(ROUTINE_INSPECTIONS, VIOLATION_CODES),
)
RETENTION_TABLE = "inspection_retention"


def filter_valid_rows(inspection_log: DataFrame) -> DataFrame:
    """Drop rows that match any deletion rule and strip the common prefix from `inspection_type`."""
    return inspection_log.filter(~is_deleted()).withColumn(
        "inspection_type", replace("inspection_type", lit(TYPE_PREFIX))
    )


def deduplicate_inspections(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate by restaurant and date, keeping the first row ordered by type, action, score and grade."""
    return first_per_key(
        valid_rows, INSPECTION_KEY, [asc_nulls_last(name) for name in RESULT_COLUMNS]
    )


def assign_inspection_ids(valid_rows: DataFrame) -> DataFrame:
    """Assign a surrogate key to each inspection, then apply `deduplicate_inspections`.

    IDs are assigned before same-day duplicates are dropped, so the sequence can have gaps.
    """
    columns = ["inspection_date", "camis", *RESULT_COLUMNS]
    with_ids = number_rows(
        valid_rows.select(*columns).distinct(),
        [asc_nulls_last(name) for name in columns],
        "inspection_id",
        0,
    )
    return deduplicate_inspections(with_ids).select(*ROUTINE_INSPECTIONS.columns)


def violation_codes(valid_rows: DataFrame) -> DataFrame:
    """Return one row per violation code, with its lexicographically smallest description and critical flag."""
    return (
        valid_rows.dropna(subset="violation_code")
        .groupBy("violation_code")
        .agg(
            F.min("violation_description").alias("description"),
            F.min("critical_flag").alias("critical"),
        )
    )


def _build_restaurants(valid_rows: DataFrame) -> DataFrame:
    latest = first_per_key(
        valid_rows,
        ["camis"],
        [desc("inspection_date"), *map(asc_nulls_last, RESTAURANTS.columns)],
    )
    with_coordinates = latest.withColumns(
        {name: to_number(name) for name in ("latitude", "longitude")}
    )
    return with_coordinates.select(*RESTAURANTS.columns)


def inspections_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the log and publish restaurants, inspections, violations and violation codes, validating key constraints.

    Returns the inspections, each with the violation codes cited for that restaurant and date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inspection_log, observation = observe_rule_counts(
        read_inspection_log(spark, data_dir), {"rows_deleted": is_deleted()}
    )
    required_columns = dict.fromkeys(
        [*RESTAURANTS.columns, *INSPECTION_KEY, *RESULT_COLUMNS, *_VIOLATION_COLUMNS]
    )
    valid_rows, metrics = materialize_with_metrics(
        filter_valid_rows(inspection_log).select(*required_columns),
        rows_kept=count("*"),
    )
    counts = observation.get | metrics
    if counts["rows_deleted"] + counts["rows_kept"] != counts["rows_read"]:
        raise DataQualityError(f"Cleaning the inspection log lost rows: {counts}")

    inspections = materialize(assign_inspection_ids(valid_rows))
    violations = (
        valid_rows.select(*INSPECTION_KEY, "violation_code").dropna().distinct()
    )
    published = warehouse.replace_together(
        {
            RESTAURANTS: _build_restaurants(valid_rows),
            ROUTINE_INSPECTIONS: inspections,
            VIOLATIONS: violations.join(
                inspections.hint("merge"), INSPECTION_KEY
            ).select(*VIOLATIONS.columns),
            VIOLATION_CODES: violation_codes(valid_rows),
        }
    )
    share_deleted = counts["rows_deleted"] / max(counts["rows_read"], 1)
    warehouse.report(
        RETENTION_TABLE,
        "Inspection rows read, deleted and kept.",
        counts | {"share_deleted": share_deleted},
    )

    codes_by_inspection = (
        published[VIOLATIONS]
        .groupBy("inspection_id")
        .agg(
            array_join(sort_array(collect_list("violation_code")), ",").alias(
                "violation_codes"
            ),
            count("*").cast("int").alias("num_violations"),
        )
    )
    with_codes = published[ROUTINE_INSPECTIONS].join(
        codes_by_inspection.hint("merge"), "inspection_id", "left"
    )
    return with_codes.fillna({"violation_codes": "", "num_violations": 0})


def restaurant_latest_inspection(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return the restaurants with the worst (highest) scores at their latest inspection."""
    valid_rows = filter_valid_rows(read_inspection_log(spark, data_dir))
    latest = first_per_key(
        valid_rows,
        ["camis"],
        [desc("inspection_date"), *map(asc_nulls_last, RESULT_COLUMNS)],
    )
    worst_scores = top_rows(
        latest.select(*INSPECTION_KEY, "score", "grade"),
        [desc_nulls_last("score"), "camis"],
        top,
    )
    detail_columns = ["dba", "boro", "cuisine_description"]
    with_details = valid_rows.select("camis", *detail_columns).join(
        broadcast(worst_scores), "camis"
    )
    return (
        with_details.groupBy(*worst_scores.columns)
        .agg(*(F.min(name).alias(name) for name in detail_columns))
        .select("camis", *detail_columns, "inspection_date", "score", "grade")
    )


def inspection_top_violations(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the most frequently cited violations, counting each at most once per restaurant and date."""
    valid_rows = filter_valid_rows(read_inspection_log(spark, data_dir))
    violation_counts = valid_rows.groupBy("violation_code").agg(
        count_distinct(*INSPECTION_KEY).alias("violation_count")
    )
    return top_rows(
        violation_codes(valid_rows).join(violation_counts, "violation_code"),
        [desc("violation_count"), "violation_code"],
        top,
    )


def cuisine_average_scores(
    spark: SparkSession, data_dir: str, *, min_restaurants: int = 100
) -> DataFrame:
    """Compute the average inspection score for each cuisine with at least `min_restaurants` scored restaurants.

    Each inspection counts once, regardless of how many violations it has.
    """
    valid_rows = filter_valid_rows(read_inspection_log(spark, data_dir))
    scored_inspections = deduplicate_inspections(valid_rows).dropna(subset="score")
    score_totals = scored_inspections.groupBy("camis").agg(
        F.sum("score").alias("points"), count("*").alias("inspections")
    )
    cuisines = valid_rows.groupBy("camis").agg(
        F.min("cuisine_description").alias("cuisine_description")
    )
    return (
        score_totals.join(cuisines, "camis")
        .groupBy("cuisine_description")
        .agg(
            count("*").alias("restaurant_count"),
            F.round(F.sum("points") / F.sum("inspections"), 1).alias("avg_score"),
        )
        .filter(col("restaurant_count") >= min_restaurants)
    )
