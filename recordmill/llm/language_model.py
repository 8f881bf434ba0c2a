"""Text scoring with a class-based bigram model, based on Brown et al. (1992).

    P(word | previous) = P(class of word | class of previous) * P(word | its class)

Both factors use add-one smoothing, and every class reserves a slot for one unknown word. The
vocabulary is a table of all training tokens with their exact counts. Tasks hold only the most
frequent tokens in memory and look up the rest with joins. Tokens that are frequent in the training
data or in the scored texts are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from recordmill.functions.expressions import total
from recordmill.llm.arrays import list_array, sum_runs
from recordmill.llm.counting import collect_counts
from recordmill.llm.lexicon import (
    LOOKUP_BYTES,
    Lexicon,
    count_tokens,
    build_lexicon,
    tokenize,
)
from recordmill.llm.texts import apply_text_udf, sanitize_text
from recordmill.llm.word_classes import cluster_words
from recordmill.operators.joins import broadcast_if_small
from recordmill.scratch import materialize_with_metrics

# A token is a hot key if it exceeds this share of all lookups, so there are always fewer than 10,000 hot keys.
_HOT_TOKEN_SHARE = 1e-4


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `vocabulary` has columns (token, count), `transitions` holds the class bigram counts, and
    `class_words` holds the number of distinct tokens in each class.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    def log_transitions(self) -> np.ndarray:
        """Return log10(P(class | previous class) / smoothed class size).

        Adding log10(word count + 1) gives the full log probability of a word.
        """
        transition_probs = (self.transitions + 1) / (self.transitions + 1).sum(
            axis=1, keepdims=True
        )
        return np.log10(
            transition_probs / (self.transitions.sum(axis=0) + self.class_words + 1)
        )


def fit_class_model(
    docs: DataFrame,
    *,
    num_classes: int = 32,
    core_words: int = 1500,
    max_words: int = 200_000,
    min_count: int = 10,
) -> ClassModel:
    """Fit a model on the full text of every row of `docs`, including duplicates.

    The `max_words` most frequent words with at least `min_count` occurrences are clustered by their
    adjacent words, the first `core_words` of them one at a time. All other words are too rare to
    cluster individually and are grouped by suffix. Every word keeps its own count.

    Null text is treated as empty and contributes one end token. With no training text, every class
    is equally likely.
    """
    if not 3 <= num_classes <= 1024:
        raise ValueError("A model has 3 to 1024 classes")
    texts_df = docs.select(sanitize_text().alias("text"))
    vocabulary, metrics = materialize_with_metrics(
        count_tokens(texts_df), tokens=total("count"), distinct=count("*")
    )
    lexicon = build_lexicon(vocabulary, max_words, min_count)
    classes = cluster_words(texts_df, lexicon, num_classes, core_words)

    def get_transition_indices(batch: pa.RecordBatch) -> np.ndarray:
        class_ids = classes[lexicon.units(tokenize(batch["text"])[0])]
        return np.roll(class_ids, 1) * num_classes + class_ids

    def get_class_ids(batch: pa.RecordBatch) -> np.ndarray:
        return classes[lexicon.units(batch["text"].cast(pa.string()))]

    transitions = collect_counts(
        texts_df, get_transition_indices, (num_classes, num_classes), LOOKUP_BYTES
    )
    class_words = collect_counts(
        vocabulary.selectExpr("token AS text"),
        get_class_ids,
        (num_classes,),
        LOOKUP_BYTES,
    )
    return ClassModel(
        vocabulary,
        metrics["tokens"],
        metrics["distinct"],
        lexicon,
        classes,
        transitions,
        class_words,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for each row of `docs`.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. `score` is
    the log10 probability of the tokens under the class model, and `base_score` is the same under an
    add-one smoothed unigram baseline. `n_known` counts the tokens seen in training.

    Null text is treated as empty. Duplicate rows and rows with null ids are each scored, other
    columns are ignored, and empty input returns no rows.
    """
    partial_df = docs.select("doc_id", _score_with_lexicon(model).alias("partial"))
    rows_df, metrics = materialize_with_metrics(
        partial_df.select(
            monotonically_increasing_id().alias("row"), "doc_id", "partial.*"
        ),
        look_ups=total(size("others")),
    )
    tokens_df = rows_df.select("row", explode("others").alias("token"))
    token_counts_df = _join_token_counts(
        tokens_df, model.vocabulary, busy_above=_HOT_TOKEN_SHARE * metrics["look_ups"]
    )
    lookup_totals_df = token_counts_df.groupBy("row").agg(
        count("*").alias("other_known"),
        F.sum(log10(col("count") + 1)).alias("other_log_counts"),
    )
    log_counts = col("log_counts") + coalesce("other_log_counts", lit(0.0))
    base_score = log_counts - col("n_tokens") * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    score = log_counts + col("log_transitions")
    joined_df = rows_df.drop("others").join(lookup_totals_df, "row", "left")
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("other_known", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _join_token_counts(
    tokens_df: DataFrame, vocabulary: DataFrame, busy_above: float
) -> DataFrame:
    """Inner-join token occurrences to their training `count`. Hot keys use a broadcast join to avoid skew."""
    hot_keys_df = broadcast_if_small(
        tokens_df.groupBy("token")
        .count()
        .filter(col("count") > busy_above)
        .select("token")
    )
    hot_matches_df = tokens_df.join(
        broadcast_if_small(vocabulary.join(hot_keys_df, "token", "left_semi")), "token"
    )
    return hot_matches_df.unionByName(
        tokens_df.join(hot_keys_df, "token", "left_anti").join(
            vocabulary.hint("merge"), "token"
        )
    )


def _score_with_lexicon(model: ClassModel) -> Column:
    """Compute each text's partial score. Tokens missing from the lexicon are listed in `others` for a count lookup."""
    lexicon = model.lexicon
    classes = model.classes
    log_transitions = model.log_transitions()
    counts = np.pad(lexicon.counts, (0, lexicon.num_units - len(lexicon.counts)))

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, offsets = tokenize(texts)
        unit_ids = lexicon.units(tokens)
        missing_indices = np.flatnonzero(unit_ids >= len(lexicon.tokens))
        class_ids = classes[unit_ids]
        columns = {
            "n_tokens": np.diff(offsets),
            "known": sum_runs(np.sign(counts[unit_ids]), offsets),
            "log_counts": sum_runs(np.log10(counts + 1)[unit_ids], offsets),
            "log_transitions": sum_runs(
                log_transitions[np.roll(class_ids, 1), class_ids], offsets
            ),
            "others": list_array(
                tokens.take(missing_indices), np.searchsorted(missing_indices, offsets)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_tokens bigint, known bigint, log_counts double, log_transitions double, others array<string>"
    return apply_text_udf(score_batch, schema, "text", LOOKUP_BYTES)
