"""Data quality issues in crash reports: consistency checks, issue overlap and weekly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, trunc

from recordmill.functions.expressions import any_of
from recordmill.functions.parsing import to_date
from recordmill.operators.calendar import fill_periods, week_ending
from recordmill.operators.distributions import describe_numbers
from recordmill.operators.quality import count_flag_overlap
from recordmill.operators.ranking import top_rows
from recordmill.plans.collisions.reports import (
    COUNT_COLUMNS,
    DATE_LAYOUT,
    has_sum_mismatch,
    with_counts,
)
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.raw_tables import COLLISIONS
from recordmill.sources.warehouse import Warehouse

ISSUES = ["injured_sum", "killed_sum", "no_vehicle", "vehicle_numbering"]
ISSUE_TOTAL = "crash_issue_total"


def find_crashes_with_issues(raw_reports: DataFrame) -> DataFrame:
    """Return the collision IDs with any issue, with one flag per issue aggregated over all rows of the ID."""
    flagged = (
        with_counts(raw_reports.filter(col("collision_id").isNotNull()))
        .groupBy("collision_id")
        .agg(
            bool_or(has_sum_mismatch("injured")).alias("injured_sum"),
            bool_or(has_sum_mismatch("killed")).alias("killed_sum"),
            (F.sum("num_vehicles") == 0).alias("no_vehicle"),
            (F.sum("num_vehicles") != F.max("last_slot")).alias("vehicle_numbering"),
        )
    )
    return flagged.filter(any_of(map(col, ISSUES)))


def collision_issue_overlap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count crashes per quality issue and per pair of issues, and report the total with at least one issue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    invalid_crashes, metrics = materialize_with_metrics(
        find_crashes_with_issues(COLLISIONS.read(spark, data_dir)),
        ids_with_any_issue=count("*"),
    )
    warehouse.report(
        ISSUE_TOTAL, "The number of crash ids with any quality issue.", metrics
    )
    return count_flag_overlap(invalid_crashes, ISSUES).toDF(
        "issue_a", "issue_b", "num_collisions"
    )


def collision_issue_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid reports per week, zero-filling gaps and flagging weeks that end in the peak month."""
    raw_reports = COLLISIONS.read(spark, data_dir)
    # Pre-aggregate to keep duplicate reports out of the join.
    report_counts = raw_reports.groupBy("collision_id", "crash_date").count()
    invalid_counts = report_counts.join(
        find_crashes_with_issues(raw_reports), "collision_id", "left_semi"
    )
    counts_by_day = invalid_counts.groupBy(
        to_date("crash_date", DATE_LAYOUT).alias("day")
    ).agg(F.sum("count").alias("num_rows"))
    daily_counts = materialize(counts_by_day).dropna(subset="day")
    total_rows = F.sum("num_rows").alias("num_rows")
    monthly_counts = daily_counts.groupBy(trunc("day", "month").alias("month")).agg(
        total_rows
    )
    worst_month = (
        top_rows(monthly_counts, [desc("num_rows"), "month"], 1)
        .select("month")
        .scalar()
    )
    weekly_counts = daily_counts.groupBy(week_ending("day").alias("week_ending")).agg(
        total_rows
    )
    gap_filled_counts = fill_periods(
        weekly_counts, [], "week_ending", expr("INTERVAL 7 DAYS")
    ).fillna(0, ["num_rows"])
    return gap_filled_counts.withColumn(
        "in_worst_month", trunc("week_ending", "month") == worst_month
    )


def collision_casualty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the eight casualty counts in raw reports to expose negatives and outliers."""
    return describe_numbers(
        with_counts(COLLISIONS.read(spark, data_dir)), list(COUNT_COLUMNS)
    )
