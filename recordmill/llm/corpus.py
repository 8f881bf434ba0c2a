"""Helpers for reading training corpus tables and selecting held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet: `documents`, `labels`, `benchmark` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return a predicate that is true when the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    Rows with a null id are never held out.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def row_identity() -> Column:
    """Return a composite join key of `doc_id` and a text hash, usable even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))
