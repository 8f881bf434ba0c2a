"""Predict a batch's task type from its text.

The model is a sparse naive Bayes classifier stored as a table. Labels are free text and the
vocabulary is unbounded, so neither is assumed to fit on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from recordmill.functions.cleaning import trim_to_null
from recordmill.functions.expressions import total
from recordmill.operators.frames import union_by_name
from recordmill.operators.joins import lookup_join
from recordmill.scratch import materialize, materialize_with_metrics
from recordmill.sources.raw_tables import TASK_BATCHES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

# Pseudocount added to each word, distributed across labels in proportion to their priors.
SMOOTHING = 5.0

ACCURACY = Table(
    "task_type_accuracy",
    "Accuracy of the task type model and of always answering the commonest type.",
)


def extract_labelled_words(batches: DataFrame) -> DataFrame:
    """Return each batch's `label` (its first keyword) and `words` tokenized from its title, description and HTML."""
    text_columns = [
        "title",
        "task_description",
        regexp_replace("content_html", "<[^<>]*+>", " "),
    ]
    # Deduplicate words within each field so that a long page does not outweigh the title.
    word_arrays = (
        array_distinct(
            regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
        )
        for text in text_columns
    )
    label = lower(trim_to_null(get("keywords", 0)))
    return batches.select(
        "group_id",
        "first_seen",
        label.alias("label"),
        concat(*word_arrays).alias("words"),
    )


def compute_word_log_ratios(
    training_batches: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return (word, label, prior, evidence) for every co-occurring word and label.

    `evidence` is the word's contribution to the label's log probability, relative to a label it never
    occurs with. Unseen pairs contribute zero, so omitting them keeps the table sparse without losing information.
    """
    word_counts = (
        training_batches.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    log_ratio = log1p(col("count") / (SMOOTHING * col("prior")))
    return lookup_join(word_counts, priors, ["label"]).select(
        "word", "label", "prior", log_ratio.alias("evidence")
    )


def classify(training_batches: DataFrame, scoring_batches: DataFrame) -> DataFrame:
    """Add `predicted_label` (most probable label) and `baseline_label` (majority class) to `scoring_batches`."""
    label_counts, metrics = materialize_with_metrics(
        training_batches.groupBy("label").count(),
        batches=total("count"),
        commonest=max_by("label", struct("count", "label")),
        highest_prior=F.max("count") / F.sum("count"),
    )
    priors = label_counts.select(
        "label", (col("count") / metrics["batches"]).alias("prior")
    )
    words = scoring_batches.select("group_id", explode("words").alias("word"))
    word_candidates = lookup_join(
        words, compute_word_log_ratios(training_batches, priors), ["word"]
    )
    # Labels with no matching words are scored by prior alone, so only the majority class needs to be considered.
    baseline = lit(metrics["commonest"]).cast("string")
    baseline_candidates = scoring_batches.select(
        "group_id",
        baseline.alias("label"),
        lit(metrics["highest_prior"]).alias("prior"),
    )
    predictions = (
        union_by_name([word_candidates, baseline_candidates])
        .groupBy("group_id", "label")
        .agg(F.round(total("evidence") + log(F.max("prior")), 6).alias("score"))
        .groupBy("group_id")
        .agg(max_by("label", struct("score", "label")).alias("predicted_label"))
    )
    return (
        scoring_batches.drop("words")
        .join(predictions.hint("merge"), "group_id")
        .withColumn("baseline_label", baseline)
    )


def task_type_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    train_before: dt.date = dt.date(2014, 6, 12),
) -> DataFrame:
    """Train on labelled batches first seen before `train_before`, classify the rest, and publish the accuracy."""
    batches = materialize(extract_labelled_words(TASK_BATCHES.read(spark, data_dir)))
    is_training = col("label").isNotNull() & (
        col("first_seen").cast("date") < train_before
    )
    predictions = materialize(
        classify(batches.filter(is_training), batches.filter(~is_training))
    )
    accuracy = predictions.agg(
        count("label").alias("num_labelled"),
        avg((col("predicted_label") == col("label")).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("baseline_label") == col("label")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    (warehouse or Warehouse.scratch(spark)).replace(ACCURACY, accuracy)
    return predictions.select("group_id", "label", "predicted_label")
