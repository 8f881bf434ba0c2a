"""Data quality rules and expectations for the inspection log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from recordmill.functions.cleaning import holds, recode
from recordmill.functions.expressions import any_of, explode_alternatives, total
from recordmill.functions.parsing import to_date, to_number
from recordmill.operators.frames import with_columns_once
from recordmill.operators.quality import count_by_rule, require_no_violations
from recordmill.scratch import materialize
from recordmill.sources.raw_tables import INSPECTIONS

TYPE_PREFIX = "Cycle Inspection / "
ROUTINE_TYPES = (f"{TYPE_PREFIX}Initial Inspection", f"{TYPE_PREFIX}Re-inspection")
OUTCOMES = ("Violations found", "No violations", "Establishment closed")
FOLLOW_UP_ACTIONS = ("Establishment re-opened", "Establishment re-closed")
PENDING_GRADES = ("Z", "P", "N", "Not Yet Graded")
MIN_INSPECTION_DATE = dt.date(2016, 1, 1)
RESTAURANT_COLUMNS = [
    "dba",
    "building",
    "street",
    "zipcode",
    "boro",
    "phone",
    "cuisine_description",
]

# Maps the full action text in the source files to a short label.
ACTION_LABELS = {
    "Violations were cited in the following area(s).": "Violations found",
    "No violations were recorded at the time of this inspection.": "No violations",
    "Establishment Closed by DOHMH. Violations were cited in the following area(s) and those requiring immediate "
    "action were addressed.": "Establishment closed",
    "Establishment re-opened by DOHMH.": "Establishment re-opened",
    "Establishment re-closed by DOHMH.": "Establishment re-closed",
}


def read_inspection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inspection log with short action labels, parsing `inspection_date` as a date and `score` as a number."""
    inspection_log = INSPECTIONS.read(spark, data_dir)
    if INSPECTIONS.is_delivered(spark, data_dir):
        inspection_log = inspection_log.withColumn(
            "action_taken", recode("action_taken", ACTION_LABELS)
        )
    return with_columns_once(
        inspection_log,
        inspection_date=to_date("inspection_date", "MM/dd/yyyy"),
        score=to_number("score"),
    )


def _any_null(*columns: str) -> Column:
    return any_of(col(name).isNull() for name in columns)


def _grade_contradicts_score() -> Column:
    grade, score = col("grade"), col("score")
    return (
        ((grade == "A") & (score > 13))
        | ((grade == "B") & ~score.between(14, 27))
        | ((grade == "C") & (score < 28))
    )


def deletion_rules() -> dict[str, Column]:
    """Return the named predicates that flag a row for deletion. A null score or grade is not treated as a conflict."""
    action = col("action_taken")
    score = col("score")
    rules = {
        "type": ~holds(col("inspection_type").isin(*ROUTINE_TYPES)),
        "address": _any_null("boro", "building", "street", "zipcode")
        | (col("boro") == "0"),
        "date": ~holds(col("inspection_date") >= MIN_INSPECTION_DATE),
        "action": action.isNull() | action.isin(*FOLLOW_UP_ACTIONS),
        "score": (score < 0)
        | ((score > 0) & (action == "No violations"))
        | ((score == 0) & (action == "Violations found")),
        "grade": _grade_contradicts_score() | col("grade").isin(*PENDING_GRADES),
        "calorie": col("violation_description").startswith("Caloric content"),
    }
    return {name: holds(rule) for name, rule in rules.items()}


def is_deleted() -> Column:
    return any_of(deletion_rules().values())


def inspection_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by each deletion rule, along with the total rows deleted and kept."""
    should_delete = is_deleted()
    return count_by_rule(
        read_inspection_log(spark, data_dir),
        deletion_rules() | {"deleted": should_delete, "kept": ~should_delete},
    )


def check_expectations(inspection_log: DataFrame) -> DataFrame:
    """Count the failures of five data quality checks before ('raw') and after ('kept') applying the deletion rules.

    Four checks count failing rows; 'restaurant_key' counts restaurants with conflicting attributes.
    All ten results come from a single scan, aggregated by restaurant and attributes, then by restaurant, then globally.
    """
    row_checks = {
        "required": _any_null(
            "inspection_type",
            "boro",
            "building",
            "street",
            "cuisine_description",
            "action_taken",
        ),
        "type_domain": deletion_rules()["type"],
        "action_domain": ~holds(col("action_taken").isin(*OUTCOMES)),
        "grade_band": _grade_contradicts_score(),
    }
    stage_filters = {"raw": lit(True), "kept": col("is_kept")}
    failure_conditions = {
        f"{stage}_{name}": in_stage & check
        for stage, in_stage in stage_filters.items()
        for name, check in row_checks.items()
    }
    counts_by_attributes = (
        inspection_log.withColumn("is_kept", ~is_deleted())
        .groupBy("camis", *RESTAURANT_COLUMNS)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            *(
                bool_or(in_stage).alias(stage)
                for stage, in_stage in stage_filters.items()
            ),
        )
    )
    counts_by_restaurant = counts_by_attributes.groupBy("camis").agg(
        *(F.sum(name).alias(name) for name in failure_conditions),
        *(
            (count_if(stage) > 1).cast("int").alias(f"{stage}_restaurant_key")
            for stage in stage_filters
        ),
    )
    totals = counts_by_restaurant.agg(
        *(total(name).alias(name) for name in counts_by_restaurant.columns[1:])
    )
    results = (
        {"stage": stage, "check_name": name, "failures": col(f"{stage}_{name}")}
        for stage in stage_filters
        for name in (*row_checks, "restaurant_key")
    )
    return totals.select(explode_alternatives(results)).withColumn(
        "passed", col("failures") == 0
    )


def inspection_assertions(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the data quality checks before and after cleaning. If `strict`, raise when any check fails after cleaning."""
    results = check_expectations(read_inspection_log(spark, data_dir))
    if strict:
        results = materialize(results)
        failed_checks = results.filter("stage = 'kept' AND NOT passed").select(
            "check_name", "failures"
        )
        require_no_violations(
            failed_checks, "The cleaned inspections fail their checks"
        )
    return results
