"""Tokenization for the language model, and the bounded subset of the vocabulary that tasks hold in memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from recordmill.llm.arrays import sliding_uint64_windows, mix64, lengths_to_offsets
from recordmill.llm.texts import pieces, utf8_bytes

# End-of-text token, also used as the context of the first word. Words are never empty, so it cannot collide.
END = ""
SUFFIX_BUCKETS = 4096
# Each lookup rebuilds a hash table of the lexicon, so use larger chunks than usual to amortize the cost.
LOOKUP_BYTES = 4 << 20

_SUFFIX_BYTES = 4


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into ASCII-lowercased words followed by END. Return the flat tokens and per-text offsets."""
    trimmed = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    tokens = pc.ascii_split_whitespace(trimmed)
    return tokens.flatten(), lengths_to_offsets(tokens.value_lengths().to_numpy())


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return (token, count) over all non-null texts.

    Counts are pre-aggregated map-side, so a frequent token is shuffled only once per chunk.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"], LOOKUP_BYTES):
                counts = pc.value_counts(tokenize(batch["text"][chunk])[0])
                yield pa.record_batch(counts.flatten(), names=["token", "count"])

    return (
        texts_df.mapInArrow(count_partition, "token string, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


class Lexicon(NamedTuple):
    """The most frequent `tokens`, END first, with their `counts`.

    Clustering operates on units. Each of these tokens is its own unit. Every other word, whether
    seen in training or not, is hashed by suffix into one of SUFFIX_BUCKETS additional units.
    """

    tokens: pa.Array
    counts: np.ndarray

    @property
    def num_units(self) -> int:
        return len(self.tokens) + SUFFIX_BUCKETS

    def units(self, tokens: pa.Array) -> np.ndarray:
        unit_ids = (
            pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy().astype(np.int64)
        )
        # Arrow's memory pool would otherwise retain the hash table's pages, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        missing_indices = np.flatnonzero(unit_ids < 0)
        data, offsets = utf8_bytes(tokens.take(missing_indices))
        lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
        suffixes = sliding_uint64_windows(data)[offsets[1:] - lengths] << (
            64 - 8 * lengths
        ).astype(np.uint64)
        unit_ids[missing_indices] = len(self.tokens) + mix64(suffixes) % SUFFIX_BUCKETS
        return unit_ids


def build_lexicon(vocabulary: DataFrame, max_words: int, min_count: int) -> Lexicon:
    is_end = col("token") == END
    ranked_df = vocabulary.filter(is_end | (col("count") >= min_count)).orderBy(
        ~is_end, desc("count"), "token"
    )
    table = ranked_df.limit(max_words + 1).toArrow()
    if not table.num_rows:
        return Lexicon(pa.array([END]), np.zeros(1, np.int64))
    return Lexicon(
        table["token"].combine_chunks().cast(pa.string()), table["count"].to_numpy()
    )
