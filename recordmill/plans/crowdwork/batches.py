"""Jobs on crowdwork task batches: keywords, rewards, requesters and raw crawler records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from recordmill.functions.documents import parse_json_document
from recordmill.functions.parsing import to_integer
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import label_by_range
from recordmill.operators.ranking import sample_with_replacement, top_rows
from recordmill.sources.raw_tables import TASK_BATCHES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

# Bucket bounds are in cents and labels are in dollars. Higher rewards fall into TOP_BUCKET.
REWARD_BUCKETS = (
    (0, 0, "0 (free)"),
    (1, 5, "(0, 0.05]"),
    (6, 25, "(0.05, 0.25]"),
    (26, 100, "(0.25, 1.00]"),
)
TOP_BUCKET = "> 1.00"

REWARD_COUNTS = Table(
    "task_reward_counts", "The number of batches at each reward up to three dollars."
)
REQUESTERS = Table("task_requesters", "Everyone who posted a batch of tasks.")

_RAW_RECORD_SCHEMA = "properties struct<locale struct<stringValue string>, maxAssignments struct<integerValue string>>"


def filter_known_rewards(batches: DataFrame) -> DataFrame:
    """Drop batches with a missing reward, which the crawler marks with the sentinel value -100."""
    return batches.filter("reward_cents >= 0")


def task_top_keywords(
    spark: SparkSession, data_dir: str, *, top: int = 25
) -> DataFrame:
    """Return the most frequent keywords, without normalization, as a rough task taxonomy."""
    keywords = (
        TASK_BATCHES.read(spark, data_dir)
        .select(explode("keywords").alias("keyword"))
        .filter("keyword != ''")
    )
    keyword_counts = keywords.groupBy("keyword").agg(count("*").alias("num_uses"))
    return top_rows(keyword_counts, [desc("num_uses"), "keyword"], top)


def task_reward_buckets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count batches per reward bucket, and publish the counts per exact reward up to 300 cents."""
    batches = filter_known_rewards(TASK_BATCHES.read(spark, data_dir))
    low_reward_counts = (
        batches.filter("reward_cents <= 300")
        .groupBy("reward_cents")
        .agg(count("*").alias("num_batches"))
    )
    (warehouse or Warehouse.scratch(spark)).replace(REWARD_COUNTS, low_reward_counts)
    bucket = coalesce(
        label_by_range("reward_cents", REWARD_BUCKETS), lit(TOP_BUCKET)
    ).alias("reward_bucket")
    bucket_counts = batches.groupBy(bucket).agg(
        F.min("reward_cents").alias("lowest"), count("*").alias("num_batches")
    )
    ordered_buckets = top_rows(
        bucket_counts, ["lowest"], len(REWARD_BUCKETS) + 1, "bucket_order"
    )
    return ordered_buckets.select("reward_bucket", "bucket_order", "num_batches")


def task_reward_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median reward using a mergeable quantile sketch with a rank error of at most 0.01%."""
    median_cents = approx_percentile("reward_cents", 0.5, 10_000)
    return filter_known_rewards(TASK_BATCHES.read(spark, data_dir)).agg(
        count("*").alias("num_batches"), (median_cents / 100).alias("median_reward_usd")
    )


def task_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields missing from the typed table from each batch's raw JSON record."""
    batches = with_columns_once(
        TASK_BATCHES.read(spark, data_dir),
        record=parse_json_document("raw_json", _RAW_RECORD_SCHEMA),
    )
    return batches.select(
        "group_id",
        col("record.properties.locale.stringValue").alias("locale"),
        to_integer("record.properties.maxAssignments.integerValue").alias(
            "max_assignments"
        ),
        col("content_html").isNotNull().alias("has_content"),
        array_join("keywords", ", ").alias("keyword_text"),
    )


def task_sample_per_requester(
    spark: SparkSession, data_dir: str, *, draws: int = 10, seed: int = 0
) -> DataFrame:
    """Sample the same number of batches per requester, with replacement, so that large requesters do not dominate."""
    batches = TASK_BATCHES.read(spark, data_dir).select("requester_id", "group_id")
    sample = sample_with_replacement(batches, "requester_id", "group_id", draws, seed)
    return sample.select("requester_id", "draw_no", "group_id")


def task_requester_directory(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per requester with their latest non-null name, batch count, and first and last activity."""
    name_sort_key = when(
        col("requester_name").isNotNull(), struct("first_seen", "group_id")
    )
    batches = TASK_BATCHES.read(spark, data_dir).filter(col("requester_id").isNotNull())
    requesters = batches.groupBy("requester_id").agg(
        max_by("requester_name", name_sort_key).alias("requester_name"),
        count("*").alias("num_batches"),
        F.min("first_seen").alias("first_activity"),
        F.max(greatest("first_seen", "last_seen")).alias("last_activity"),
    )
    return (warehouse or Warehouse.scratch(spark)).replace(REQUESTERS, requesters)
