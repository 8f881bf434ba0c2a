"""Quality classifier: train a convolutional network on a bounded sample of labelled texts and score all documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from recordmill.functions.expressions import ColumnOrName
from recordmill.llm.convnet import Network, predict_probabilities, train
from recordmill.llm.texts import apply_text_udf, sanitize_text
from recordmill.operators.ranking import top_rows
from recordmill.scratch import materialize

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 800,
    seed: int = 0,
) -> Network:
    """Train a quality classifier on the documents labelled 0 or 1 in `labels` (doc_id, quality).

    The network is trained on a seeded sample of full texts, capped at `max_documents` rows and
    `max_bytes` bytes. The sample is independent of partitioning and row order. Null or invalid labels,
    null ids and labels with no matching document are ignored, and duplicate rows are sampled once.
    If there are no labelled documents, the model scores every text 0.5.
    """
    labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn(
        "draw", xxhash64(lit(seed).cast("bigint"), "doc_id", "text")
    )
    sizes_df = texts_df.select(
        "doc_id", "draw", octet_length("text").alias("size")
    ).filter(col("size") <= max_bytes)
    sort_cols = ["draw", "quality"]
    candidates_df = top_rows(
        sizes_df.distinct().join(labels_df, "doc_id"), sort_cols, max_documents
    )
    sample_keys_df = candidates_df.withColumn(
        "size", F.sum("size").over(Window.orderBy(*sort_cols))
    ).filter(col("size") <= max_bytes)

    sample_df = texts_df.join(
        broadcast(materialize(sample_keys_df)), ["doc_id", "draw"]
    ).dropDuplicates(sort_cols)
    table = (
        sample_df.select(*sort_cols, "text")
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
    return train(
        table["text"].combine_chunks(),
        table["quality"].to_numpy().astype(np.float64),
        steps,
        seed,
    )


def quality_score(model: Network, text: ColumnOrName = "text") -> Column:
    """Return the probability that a text is high quality, based only on its full content. Null is treated as empty."""
    # Round away floating-point noise, which depends on the other texts in the batch.
    return apply_text_udf(
        lambda texts: pa.array(predict_probabilities(model, texts).round(9)),
        "double",
        text,
    )


def drop_low_quality(
    docs: DataFrame, model: Network, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows that score at least `threshold`, preserving columns and duplicates."""
    return docs.filter(quality_score(model) >= threshold)
