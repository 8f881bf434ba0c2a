"""Token counts and an exact length histogram, with suffix sums for computing quantiles and truncation totals."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)

from recordmill.functions.expressions import ColumnOrName, explode_alternatives, total
from recordmill.llm.texts import pieces, sanitize_text
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.scratch import materialize_with_metrics

TokenCounter = Callable[[str], int]

# Pre-tokenization regex for byte-level BPE vocabularies loaded from rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a long whitespace run as SPLIT_PATTERN splits it. Only Python treats U+001C to U+001F as whitespace.
_LONG_WHITESPACE_PATTERN = re.compile(
    r"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{1000,})(?![\S\x1c-\x1f])"
)
_SAFE_LENGTH = 100_000
_LENGTHS_PER_BLOCK = 256


def token_count(vocabulary: str, text: ColumnOrName = "text") -> Column:
    """Count the tokens in each full text, without special tokens. Null and empty text count as 0.

    `vocabulary` is a `.tiktoken` rank file, a `.json` tokenizer or a SentencePiece `.model`. It is
    read on the driver and shipped in the UDF closure, so executors don't need access to the file.
    """
    path = Path(vocabulary)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"A vocabulary file ends in one of {', '.join(_LOADERS)}, unlike {vocabulary}"
        )
    load_counter = _LOADERS[path.suffix]
    content = path.read_bytes()

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(content)
        for texts in batches:
            yield pa.array(
                [
                    counter(text)
                    for chunk in pieces(texts)
                    for text in texts[chunk].to_pylist()
                ],
                pa.int64(),
            )

    return arrow_udf(count_tokens, "bigint")(sanitize_text(text))


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct length, with suffix sums over all documents at least that long.

    `documents_at_least` and `tokens_at_least` are the suffix sums, so the row for the shortest length has
    the corpus totals. `cumulative_share` is the fraction of documents with at most `n_tokens` tokens, and
    `truncated_tokens` is the corpus token count if every document is truncated to `n_tokens`.

    Duplicate rows are counted, and a null length is treated as 0. Only the columns used by `length`
    are read. Empty input returns no rows. A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths.
    """
    lengths_df = docs.select(coalesce(length, lit(0)).cast("bigint").alias("n_tokens"))
    documents = col("n_documents")
    tokens = col("n_documents") * col("n_tokens")
    histogram_df, corpus_totals = materialize_with_metrics(
        lengths_df.groupBy("n_tokens").agg(count("*").alias("n_documents")),
        documents=total(documents),
        tokens=total(tokens),
    )
    suffix_sums_df = with_preceding_aggregates(
        histogram_df.withColumn("shortness", -col("n_tokens")),
        [],
        ["shortness"],
        sums={"longer_documents": documents, "longer_tokens": tokens},
        block=floor(col("shortness") / _LENGTHS_PER_BLOCK),
    ).fillna(0)
    longer_documents = col("longer_documents")
    longer_tokens = col("longer_tokens")
    return suffix_sums_df.select(
        "n_tokens",
        "n_documents",
        (longer_documents + documents).alias("documents_at_least"),
        (longer_tokens + tokens).alias("tokens_at_least"),
        (
            (corpus_totals["documents"] - longer_documents)
            / max(corpus_totals["documents"], 1)
        ).alias("cumulative_share"),
        (
            corpus_totals["tokens"] - longer_tokens + longer_documents * col("n_tokens")
        ).alias("truncated_tokens"),
    )


def length_quantiles(histogram_df: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return (share, n_tokens): the smallest length whose cumulative share reaches each share, or null if none does."""
    quantile_cols = (
        F.min(when(col("cumulative_share") >= share, col("n_tokens")))
        for share in shares
    )
    return histogram_df.agg(array(*quantile_cols).alias("lengths")).select(
        explode_alternatives(
            {"share": float(share), "n_tokens": col("lengths")[index]}
            for index, share in enumerate(shares)
        )
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return (context_limit, documents_cut, tokens_kept) for each limit, which need not appear in the histogram."""

    def truncation_stats(limit: int) -> Column:
        longer_documents, longer_tokens = (
            coalesce(F.max(when(col("n_tokens") > limit, col(name))), lit(0))
            for name in ("documents_at_least", "tokens_at_least")
        )
        tokens_kept = (
            coalesce(F.max("tokens_at_least"), lit(0))
            - longer_tokens
            + longer_documents * limit
        )
        context_limit = lit(limit).cast("bigint").alias("context_limit")
        return struct(
            context_limit,
            longer_documents.alias("documents_cut"),
            tokens_kept.alias("tokens_kept"),
        )

    return histogram_df.agg(array(*map(truncation_stats, limits)).alias("cuts")).select(
        inline("cuts")
    )


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encode_text, encode_whitespace = (
        tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        for pattern in (SPLIT_PATTERN, r"\s+")
    )

    def count_tokens(text: str) -> int:
        # SPLIT_PATTERN's lookahead overflows the encoder's stack on very long whitespace runs, so split them out first.
        parts = (
            [text] if len(text) < _SAFE_LENGTH else _LONG_WHITESPACE_PATTERN.split(text)
        )
        return sum(len(encode_text(part)) for part in parts[::2]) + sum(
            len(encode_whitespace(part)) for part in parts[1::2]
        )

    return count_tokens


def _load_tokenizer_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_tokenizer_counter,
    ".model": _load_sentencepiece_counter,
}
