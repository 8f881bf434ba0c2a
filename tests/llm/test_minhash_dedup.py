"""Test MinHash deduplication against an all-pairs comparison of full shingle sets."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from recordmill.llm import expected_sql, queries, sketches
from recordmill.llm.minhash_dedup import drop_near_duplicates, near_duplicate_texts
from recordmill.llm.sketches import Similarity
from recordmill.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tests.llm.support import (
    frame,
    brute_force_components,
    random_text,
    meets_jaccard_threshold,
    perturb_words,
    build_shingles,
)
from tests.support import (
    assert_same_rows,
    run_sql,
    sample_data_dir,
    settings,
    to_sorted_tuples,
)


def brute_force_dedup(texts, shingle_words):
    shingle_sets = [build_shingles(text, shingle_words) for text in texts]
    component_ids = brute_force_components(
        range(len(shingle_sets)),
        lambda i, j: meets_jaccard_threshold(shingle_sets[i], shingle_sets[j]),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def test_sample_documents_match_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        queries.text_duplicates(spark, data_dir),
        run_sql(expected_sql.WORD_PAIR_COMPONENTS, data_dir),
    )


@pytest.mark.parametrize("shingle_words", [1, 2, 5])
def test_shingle_counts_match_python_reference(shingle_words):
    texts = [
        "",
        " \t\n",
        "a",
        "A  a\x0ba",
        "É é",
        "a b c",
        "x" * 8 + " " + "x" * 9,
        "a\0 a",
        "a b c d e a b c d e",
    ]
    texts += ["12345678abcdefgh abcdefgh12345678"]
    shingle_sets = sketches.shingle_sets(pa.array(texts), shingle_words)
    assert [len(shingles) for shingles in shingle_sets] == [
        len(build_shingles(text, shingle_words)) for text in texts
    ]


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_odd_sketches_estimate_high_similarities_without_false_negatives(shared):
    elements = np.random.default_rng(shared).integers(
        1 << 63, size=(500, 1000), dtype=np.uint64
    )
    unique_per_side = (1000 - shared) // 2
    left, right = (
        sketches.minhash_samples(list(side))
        for side in (elements[:, unique_per_side:], elements[:, :-unique_per_side])
    )
    distances = sketches.hamming_distance(
        sketches.odd_sketches(left), sketches.odd_sketches(right)
    )
    estimates = 1 + sketches.SKETCH_BITS / (4 * sketches.NUM_SAMPLES) * np.log(
        1 - 2 * distances / sketches.SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.004)
    assert estimates.std() < 1.3 * math.sqrt((1 - shared / 1000) / sketches.NUM_SAMPLES)
    assert distances.max() <= Similarity().max_odd_bits
    band_keys = [
        sketches.band_keys(side, *Similarity().banding) for side in (left, right)
    ]
    assert (band_keys[0] == band_keys[1]).any(axis=1).all()


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 150_000)
    shared_prefix = "a b c d e f g h i"
    texts = [
        None,
        None,
        "",
        " ",
        "one",
        "ONE",
        "É",
        "é",
        long_text,
        perturb_words(rng, long_text, 2000),
    ]
    texts += [
        f"{shared_prefix} x",
        f"{shared_prefix} y",
        "p q r s t u v w x",
        "p q r s t u v w y",
    ]
    expected = brute_force_dedup(texts, 2)
    assert [row[2] for row in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
        13,
    ]
    assert (
        to_sorted_tuples(
            near_duplicate_texts(frame(spark, enumerate(texts)), Similarity(2))
        )
        == expected
    )


def test_skewed_bucket_is_split_into_blocks_without_missing_duplicates(spark, events):
    rng = random.Random(2)
    base_text = random_text(rng, 100)
    texts = [perturb_words(rng, base_text, rng.randint(0, 7)) for _ in range(250)] + [
        base_text
    ] * 100
    texts += [perturb_words(rng, text, 5) for text in texts[:60]] + [
        random_text(rng, 100) for _ in range(40)
    ]
    rng.shuffle(texts)
    with settings(spark, {BROADCAST_LIMIT_SETTING: 0, ROWS_PER_SALT_SETTING: 20}):
        actual = to_sorted_tuples(
            near_duplicate_texts(
                frame(spark, enumerate(texts)), Similarity(2), block_documents=40
            )
        )
    assert actual == brute_force_dedup(texts, 2)
    assert 40 < sum(is_kept for *_, is_kept in actual) < 200
    assert "CartesianProduct" not in events.plans()


def test_skips_blockwise_comparison_for_texts_sharing_only_boilerplate(spark, events):
    rng = random.Random(3)
    boilerplate = random_text(rng, 140)
    bodies = [random_text(rng, 60) for _ in range(380)]
    texts = [
        f"{boilerplate} {body}"
        for body in bodies + [perturb_words(rng, body, 2) for body in bodies[:20]]
    ]
    actual = to_sorted_tuples(
        near_duplicate_texts(frame(spark, enumerate(texts)), block_documents=40)
    )
    assert (
        actual == brute_force_dedup(texts, 5)
        and sum(is_kept for *_, is_kept in actual) == 380
    )
    assert "loose_block" not in events.plans()


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (3, "c d"),
        (4, "c d"),
        (None, "e f"),
        (5, None),
        (5, None),
    ]
    docs_df = frame(spark, rows)
    assert to_sorted_tuples(
        near_duplicate_texts(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 3, False),
        *[(3, 3, True)] * 3,
        (4, 3, False),
        *[(5, 5, True)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "e f"),
        (3, "a b"),
        (3, "c d"),
        (5, None),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_texts(frame(spark, [])).isEmpty()
