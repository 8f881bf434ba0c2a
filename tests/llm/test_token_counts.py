"""Check token counts against reference tokenizers and histogram suffix sums against plain Python."""

import math
import os
import random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordmill.llm import queries
from recordmill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from tests.llm.support import frame, sample, with_conflicting_columns
from tests.support import sample_data_dir, to_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's <|endoftext|> <s> 🚲",
    "a\n" + " \n" * 60_000 + " b\x1c" + " " * 2000,
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_lengths(name, texts):
    if name.endswith(".model"):
        return [
            len(ids)
            for ids in SentencePieceProcessor(model_file=vocabulary(name)).encode(texts)
        ]
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def histogram_of(lengths):
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in sorted(set(lengths))
    ]


def test_sample_histogram_matches_reference_tokenizer(spark):
    lengths = encoded_lengths(
        "byte_bpe_50k.json", [doc["text"] for doc in sample("documents", "sf0.001")]
    )
    assert to_sorted_tuples(
        queries.token_length_histogram(spark, sample_data_dir("sf0.001"))
    ) == histogram_of(lengths)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_count_handles_edge_cases_for_each_vocabulary_format(spark, name):
    counts = to_sorted_tuples(
        frame(spark, enumerate(EDGE_CASE_TEXTS)).select(
            "doc_id", token_count(vocabulary(name))
        )
    )
    assert counts == list(
        enumerate(encoded_lengths(name, [text or "" for text in EDGE_CASE_TEXTS]))
    )


def test_long_whitespace_run_does_not_overflow_encoder(spark):
    docs = frame(spark, [(1, "a" + " " * 1_500_000 + "b")])
    assert to_sorted_tuples(
        docs.select(token_count(vocabulary("byte_bpe_50k.tiktoken")))
    ) == [(1_500_001,)]


def test_quantiles_and_truncated_totals_for_arbitrary_limits(spark):
    raw_lengths = [
        None,
        *random.Random(1).choices([0, 1, 7, 255, 256, 257, 900, 10**9], k=99),
    ]
    lengths = sorted(length or 0 for length in raw_lengths)
    docs = with_conflicting_columns(
        spark.createDataFrame([(length,) for length in raw_lengths], "length bigint")
    )
    histogram = length_histogram(docs, col("length"))
    assert to_sorted_tuples(histogram) == histogram_of(lengths)
    quantiles = [0.01, 0.25, 0.5, 1.0]
    limits = [0, 7, 8, 2048, 10**10]
    assert to_sorted_tuples(length_quantiles(histogram, quantiles)) == [
        (q, lengths[math.ceil(100 * q) - 1]) for q in quantiles
    ]
    assert to_sorted_tuples(truncated_totals(histogram, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]


def test_length_statistics_handle_empty_input(spark):
    histogram = length_histogram(
        frame(spark, []), token_count(vocabulary("byte_bpe_50k.tiktoken"))
    )
    assert histogram.isEmpty()
    assert to_sorted_tuples(length_quantiles(histogram, [0.5])) == [(0.5, None)]
    assert to_sorted_tuples(truncated_totals(histogram, [8])) == [(8, 0, 0)]
