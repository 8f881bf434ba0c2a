"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage reads the full output of the previous one. `run` checkpoints every stage as Parquet in the
cluster's shared folder, so losing an executor recomputes at most part of one stage.

Rows pass through unchanged, including extra columns; only `shard` and `slot` are overwritten.
Null text is treated as empty, and a null source as a separate source. Near-dedup keeps one of any rows
with the same id and text (null-safe comparison). Empty input tables produce an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordmill.llm.corpus import read_table
from recordmill.llm.decontamination import drop_contaminated
from recordmill.llm.minhash_dedup import drop_near_duplicates
from recordmill.llm.mixing import cycling_weights, mix_documents
from recordmill.llm.quality import drop_low_quality, fit_quality_model
from recordmill.llm.queries import BUDGET_RATIO, MAX_EPOCHS, SHARDS, SOURCE_WEIGHTS
from recordmill.llm.sharding import shard_documents
from recordmill.llm.sketches import Similarity
from recordmill.scratch import new_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target weight."""
    return mix_documents(
        docs,
        cycling_weights(docs, SOURCE_WEIGHTS),
        budget_ratio=BUDGET_RATIO,
        max_epochs=MAX_EPOCHS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, balancing the shards by size in bytes."""
    return shard_documents(docs, shards=SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the result with `shard` and `slot` columns."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
