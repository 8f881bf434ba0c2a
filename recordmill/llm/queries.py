"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recordmill.llm.corpus import held_out, read_table
from recordmill.llm.decontamination import find_leaks
from recordmill.llm.embedding_dedup import near_duplicate_vectors
from recordmill.llm.language_id import fit_language_profiles, language_mixture
from recordmill.llm.language_model import fit_class_model, score_texts
from recordmill.llm.minhash_dedup import near_duplicate_texts
from recordmill.llm.mixing import cycling_weights, plan_mix
from recordmill.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from recordmill.llm.secret_scan import scan_secrets
from recordmill.llm.sharding import assign_shards
from recordmill.llm.sketches import Similarity
from recordmill.llm.texts import word_count
from recordmill.llm.token_counts import length_histogram, token_count
from recordmill.scratch import materialize
from recordmill.sources.warehouse import Warehouse

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix of 1.5x the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    weights = cycling_weights(sizes_df, SOURCE_WEIGHTS)
    plan_df = plan_mix(
        sizes_df,
        weights,
        budget_ratio=BUDGET_RATIO,
        max_epochs=MAX_EPOCHS,
        size=col("size"),
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Compute the exact token length histogram, using the byte-level vocabulary in $TOKENIZER_DIR by default."""
    if not (vocabulary or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to a folder that holds {VOCABULARY_FILE}"
        )
    vocabulary = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return length_histogram(
        read_table(spark, data_dir, "documents"), token_count(vocabulary)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard."""
    manifest_df = assign_shards(read_table(spark, data_dir, "documents"), shards=SHARDS)
    return manifest_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9) and its connected component."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts with word-bigram Jaccard similarity >= 80%."""
    return near_duplicate_texts(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=2, percent=80),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing exact or near-exact copies of benchmark items, one row per document and item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    mixture = language_mixture(fit_language_profiles(docs.filter(~is_held_out)))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), mixture.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.mixture"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document probability and perplexity under a class-based model, holding out one of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = fit_class_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
